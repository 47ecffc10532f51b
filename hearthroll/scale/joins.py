"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthroll.functions.sql import all_of, with_columns, literals
from hearthroll.scale.scratch import materialize

HOT_KEY_FRACTION = 0.002
MAX_SALTS = 512


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the file size for a stored table. Does not trigger a job."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(frame) <= threshold


def materialize_for_broadcast(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table if its size estimate exceeds the broadcast threshold.

    Spark overestimates lookups that are much smaller than their sources. Materializing gives the optimizer the
    actual file size, and is cheap compared with an unnecessary shuffle of the fact table.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup, "lookup")


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality. Supports inner, left and left semi joins."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = all_of(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str] = ("src_row",),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join ``facts`` to ``lookup`` using null-safe equality, salting hot keys if needed.

    The lookup must have one row per key. A small lookup is broadcast to avoid shuffling the facts. Otherwise,
    one scan of the join keys finds those in more than `HOT_KEY_FRACTION` of the fact rows. These rows are salted
    with a hash of ``salt_columns``, and only the matching lookup rows are replicated across all salts.

    If given, ``key_source`` is scanned for hot keys instead of ``facts``. It should have a similar key distribution
    and be cheaper to compute. It affects only performance, never the result.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), join_keys, "left")
    is_hot = _hot_key_condition(facts if key_source is None else key_source, join_keys)
    num_salts = min(
        4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salted_facts = with_columns(
        facts,
        _salt=f"IF({is_hot}, int(pmod(xxhash64({', '.join(salt_columns)}), {num_salts})), 0)",
    )
    replicated_lookup = with_columns(
        lookup, _salt=f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    )
    return null_safe_join(
        salted_facts, replicated_lookup, [*join_keys, "_salt"], "left"
    ).drop("_salt")


def _hot_key_condition(df: DataFrame, join_keys: Sequence[str]) -> str:
    """Build a SQL predicate that matches every hot key and at most ``1 / HOT_KEY_FRACTION`` key hashes in total."""
    key_hash = f"xxhash64({', '.join(join_keys)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], HOT_KEY_FRACTION)
        .first()[0]
    )
    return f"{key_hash} IN ({literals(hot_hashes)})" if hot_hashes else "false"
