"""Stateful deduplication that converts a stream of export rows into a changelog of deduplicated enrollments.

Enrollments are hashed into buckets. Each bucket's state is an Arrow table of the current top-ranked row per enrollment.
A batch is merged into it with a single sort, so Python overhead is per bucket, not per row, for any key distribution.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthroll.functions.indicators import EVENT_KEY
from hearthroll.functions.sql import with_columns
from hearthroll.functions.text import or_empty

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Cast ids to strings, because pandas converts an integer column with nulls to floats and loses precision.
_ENROLLMENT_KEY_EXPRS = {"client": "string(client_id)", "program_name": "program_name"}
_PRECEDENCE_EXPRS = {
    "unlabelled": "event_label IS NULL",
    "event_key": or_empty(EVENT_KEY),
    "src_row": "src_row",
}


def build_dedup_changelog(
    enrollments: DataFrame, columns: Sequence[str], buckets: int
) -> DataFrame:
    """Return the given columns plus ``change``: +1 for a new top-ranked row, and -1 to retract a superseded one.

    A micro-batch reads and rewrites only the buckets it has rows for. The bucket count must not change between runs.
    """
    keyed_df = with_columns(enrollments, **_ENROLLMENT_KEY_EXPRS, **_PRECEDENCE_EXPRS)
    keyed_df = keyed_df.select(
        *dict.fromkeys([*_ENROLLMENT_KEY_EXPRS, *_PRECEDENCE_EXPRS, *columns])
    )
    schema = to_arrow_schema(keyed_df.schema.toNullable())
    output_columns = [*columns, "change"]

    def update_bucket_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        current_rows = initial_rows = (
            pa.ipc.open_stream(bytes(state.get[0])).read_all()
            if state.exists
            else schema.empty_table()
        )
        for pdf in pdfs:
            best_rows, changes = merge_best_rows(
                current_rows, pa.Table.from_pandas(pdf, schema, preserve_index=False)
            )
            if len(changes):
                current_rows = best_rows
                yield changes.select(output_columns).to_pandas()
        if current_rows is not initial_rows:
            state.update((_serialize_table(current_rows),))

    candidates_df = keyed_df.mapInArrow(
        _deduplicate_batches, keyed_df.schema.toNullable()
    )
    grouped = with_columns(
        candidates_df,
        bucket=f"pmod(xxhash64({', '.join(_ENROLLMENT_KEY_EXPRS)}), {buckets:d})",
    ).groupBy("bucket")
    output_schema = (
        with_columns(keyed_df, change="0L").select(output_columns).schema.toNullable()
    )
    return grouped.applyInPandasWithState(
        update_bucket_state,
        output_schema,
        "best binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def merge_best_rows(
    current_rows: pa.Table, new_rows: pa.Table
) -> tuple[pa.Table, pa.Table]:
    """Return each enrollment's top-ranked row across both tables, and the inserts and retractions with ``change``."""
    rows = pa.concat_tables([current_rows, new_rows])
    is_best = _best_row_mask(rows)
    change = is_best.astype(np.int64) - (np.arange(len(rows)) < len(current_rows))
    return rows.filter(is_best), rows.append_column("change", pa.array(change)).filter(
        change != 0
    )


def _best_row_mask(rows: pa.Table) -> np.ndarray:
    """Return a boolean mask of each enrollment's highest-precedence row. Ties go to the earlier row."""
    indexed = rows.select([*_ENROLLMENT_KEY_EXPRS, *_PRECEDENCE_EXPRS]).append_column(
        "number", pa.array(np.arange(len(rows)))
    )
    ranked = indexed.sort_by([(column, "ascending") for column in _PRECEDENCE_EXPRS])
    first_per_key = ranked.group_by(
        list(_ENROLLMENT_KEY_EXPRS), use_threads=False
    ).aggregate([("number", "first")])
    return (
        np.bincount(first_per_key["number_first"].to_numpy(), minlength=len(rows)) > 0
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle to reduce skew, since stateful operators have no map-side combine."""
    for batch in batches:
        yield batch.filter(_best_row_mask(pa.table(batch)))


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()
