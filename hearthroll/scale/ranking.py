"""Exact, skew-resistant row numbering within groups.

A window function would process each group in a single task. Range partitioning instead splits a large group into
evenly sized partitions (slices), so the per-group window only has to sum the slices' row counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from hearthroll.functions.sql import with_columns, over, aggregate_by
from hearthroll.scale.joins import null_safe_join, materialize_for_broadcast
from hearthroll.scale.scratch import materialize


def sort_into_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int | None = None,
    fan_out: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Range partition, sort and materialize the rows, adding a partition ID (``_slice``) and row ID (``_place``).

    Rows are sorted by ``group_by`` and ``order_by``, ascending with nulls last, and the ordering must have no ties.
    Range boundaries are sampled, so the result is materialized to keep them consistent across reads. If
    ``num_partitions`` is omitted, Spark chooses it from the data size.

    To shuffle a row only once when it belongs to several groups, pass a ``fan_out`` that explodes it into one row
    per group and adds the grouping columns.
    """
    sort_keys = {column: asc_nulls_last(column) for column in (*group_by, *order_by)}
    partition_keys = [key for column, key in sort_keys.items() if column in df.columns]
    partitioned = (
        df.repartitionByRange(num_partitions, *partition_keys)
        if num_partitions
        else df.repartitionByRange(*partition_keys)
    )
    sorted_rows = fan_out(partitioned).sortWithinPartitions(*sort_keys.values())
    return materialize(
        with_columns(
            sorted_rows,
            _slice="spark_partition_id()",
            _place="monotonically_increasing_id()",
        ),
        "sorted",
    )


def with_row_numbers_from_slices(
    sorted_rows: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based per-group ``row_no`` and ``group_size`` to `sort_into_slices` output. Groups must be complete."""
    slice_keys = [*group_by, "_slice"]
    offsets = aggregate_by(
        sorted_rows, slice_keys, last_place="max(_place)", row_count="count(*)"
    ).selectExpr(
        *slice_keys,
        f"sum(row_count) {over(group_by, '_slice')} - last_place AS _shift",
        f"sum(row_count) {over(group_by)} AS group_size",
    )
    joined = null_safe_join(
        sorted_rows, materialize_for_broadcast(offsets), slice_keys, "left"
    )
    return with_columns(joined, row_no="_place + _shift").drop(
        "_slice", "_place", "_shift"
    )


def with_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based per-group ``row_no`` and ``group_size``. ``order_by`` must be unique within each group."""
    return with_row_numbers_from_slices(
        sort_into_slices(df, group_by, order_by), group_by
    )
