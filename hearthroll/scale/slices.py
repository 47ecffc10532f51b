"""Write-time row numbering for overlapping groups, with a single shuffle and no per-group materialization.

A materialized table is split into contiguous sort key ranges (slices), sized in bytes. The boundaries are fixed key
values, so they are consistent across scans. A first, column-pruned scan counts each group's rows per slice. A second
shuffles each row to its slice once, explodes it into its groups, and offsets its row number by the group's row count
in the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, when

from hearthroll.functions.sql import with_columns, literal, over, aggregate_by
from hearthroll.scale.joins import (
    estimated_bytes,
    lookup_join,
    null_safe_join,
    materialize_for_broadcast,
)
from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import materialize

SLICE_BYTES = 32 << 20
# Slices may shrink by up to this factor to use otherwise idle cores.
MAX_SPLIT_FACTOR = 8
# These cap the sample sorted by a single task and the boundaries held by every task. Past the cap, slices get larger.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 20


class SlicedTable:
    """A materialized table split into ranges of a sort key (ascending, nulls last) that must be unique within a scope.

    Attributes:
        count: The number of slices.
        rows: The table with an added ``_slice`` column.
    """

    def __init__(
        self,
        df: DataFrame,
        scope: Sequence[str],
        order: Sequence[str],
        slice_bytes: int = SLICE_BYTES,
    ):
        self._scope = scope
        self._order = order
        self._tasks = task_count(df.sparkSession)
        size_bytes = estimated_bytes(df)
        slices_for_parallelism = min(
            MAX_SPLIT_FACTOR * size_bytes // slice_bytes, self._tasks
        )
        self.count = min(
            max(-(-size_bytes // slice_bytes), slices_for_parallelism, 1), MAX_SLICES
        )
        self.rows = self._cut(df) if self.count > 1 else with_columns(df, _slice="0")

    def numbered(
        self,
        slice_counts: DataFrame,
        by: Sequence[str],
        group_names: Sequence[str],
        where: str = "true",
        **derived_columns: str,
    ) -> DataFrame:
        """Return each row once per ``group`` it belongs to, with a 1-based ``row_no`` within its scope and group.

        ``slice_counts`` holds the row count (``size``) for each combination of scope, ``_slice`` and the ``by``
        columns, possibly split over several rows, along with its ``groups``, a subset of ``group_names``.

        A single task outputs a group's rows for a slice, in sorted order. When there are fewer slices than tasks,
        the groups in each slice are distributed across buckets, each with its own task.

        ``where`` filters the scan and must be true for every row that belongs to a group. ``derived_columns`` are
        computed before the shuffle, so a caller that selects only those avoids shuffling their source columns.
        """
        join_keys = [*self._scope, "_slice", *by]
        num_buckets = max(min(self._tasks // self.count, len(group_names)), 1)
        bucket_expr = f"array_position(CAST({literal(group_names)} AS array<string>), group) % {num_buckets}"
        routes, offset_expr = self._with_starts(
            slice_counts.select(*join_keys, "groups").distinct(), slice_counts
        )
        routes = routes.selectExpr(
            *join_keys,
            f"""filter(transform(sequence(0, {num_buckets - 1}), lane -> named_struct(
                '_task', _slice * {num_buckets} + lane,
                '_groups', transform(filter(groups, group -> {bucket_expr} = lane),
                    group -> named_struct('group', group, '_earlier', {offset_expr}))
            )), route -> size(route._groups) > 0) AS _routes""",
        )
        routed = lookup_join(
            self.rows.filter(where),
            materialize_for_broadcast(routes),
            join_keys,
            self._order,
        )
        exploded = routed.selectExpr("*", "inline(_routes)").drop("_routes", "_slice")
        partitioned = with_columns(exploded, **derived_columns).repartitionById(
            self.count * num_buckets, "_task"
        )
        window = over(
            [*self._scope, "group", "_task"],
            ", ".join(f"{key} NULLS LAST" for key in self._order),
        )
        numbered = with_columns(
            partitioned.selectExpr("*", "inline(_groups)"),
            row_no=f"_earlier + row_number() {window}",
        )
        return numbered.drop("_groups", "_earlier", "_task")

    def _with_starts(
        self, routes: DataFrame, slice_counts: DataFrame
    ) -> tuple[DataFrame, str]:
        """Return the routes and a SQL expression over them for a ``group``'s offset (its rows in preceding slices)."""
        if self.count == 1:
            return routes, "0L"
        slice_keys = [*self._scope, "_slice"]
        group_counts = aggregate_by(
            with_columns(slice_counts, group="explode(groups)"),
            [*slice_keys, "group"],
            size="sum(size)",
        )
        group_counts = with_columns(
            group_counts,
            earlier=f"sum(size) {over([*self._scope, 'group'], '_slice')} - size",
        )
        offsets = aggregate_by(
            group_counts,
            slice_keys,
            starts="map_from_entries(collect_list(struct(group, earlier)))",
        )
        return null_safe_join(routes, offsets, slice_keys), "starts[group]"

    def _cut(self, df: DataFrame) -> DataFrame:
        """Pick evenly spaced range boundaries from a sample and assign each row's ``_slice`` by binary search."""
        sort_columns = [*self._scope, *self._order]
        keyed = with_columns(
            df,
            _key=f"struct({', '.join(f'{name} IS NULL, {name}' for name in sort_columns)})",
            _slice="0",
        )
        sample_modulus = -(
            -max(df.count(), 1) // (SAMPLES_PER_SLICE * max(self.count, 500))
        )
        sample = keyed.filter(f"pmod(xxhash64(_key), {sample_modulus}) = 0").selectExpr(
            "sort_array(collect_list(_key)) AS keys"
        )
        # Give each binary search step only the boundaries it can probe, so a task holds one copy of each boundary.
        steps = [1 << power for power in reversed(range((self.count - 1).bit_length()))]
        bound_expr = f"get(keys, int(bigint(n) * size(keys) DIV {self.count}))"
        bounds_by_step = with_columns(
            sample, step=f"explode({literal(steps)})"
        ).selectExpr(
            "step",
            f"transform(sequence(step, {self.count - 1}, 2 * step), n -> {bound_expr}) AS bounds",
        )
        bounds_by_step = materialize(bounds_by_step, "bounds")
        for step in steps:
            bounds = bounds_by_step.filter(f"step = {step}").select("bounds").scalar()
            is_at_or_above_bound = get(
                bounds, expr(f"int(_slice DIV {2 * step})")
            ) <= col("_key")
            keyed = keyed.withColumn(
                "_slice", col("_slice") + when(is_at_or_above_bound, step).otherwise(0)
            )
        return keyed.drop("_key")
