"""Prefix filtering: find sets that may meet a Jaccard threshold with a set in another group, without comparing pairs.

Sort each set's members by ascending frequency. Two sets of sizes m and n need an overlap of ``t / (1 + t) * (m + n)``,
all of it at or after their first shared member (Xiao et al., "Efficient similarity joins for near duplicate detection",
2008). Each position in a set therefore gives an upper bound (``room``) on the size of a matching set. Templated lines
that differ in a few words start with unique members, which lowers the bound enough to rule out matches between them.
"""

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, literal, over, aggregate_by
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

# Added to the size bound so that floating-point error never drops a pair exactly at the threshold.
_EPSILON = 1e-6


def find_candidate_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """Return the nodes that may be similar to a node with a different root. There are no false negatives.

    ``members`` is a materialized table with one row per ``node`` and set ``member``, plus the node's ``root`` and
    ``size``. ``can_be_smaller`` is true for every node that is the smaller or equal-sized side of some such pair.
    """
    shared_members = materialize(
        aggregate_by(members, ["member"], holders="count(*)").filter("holders > 1"),
        "shared",
    )
    with_frequency = lookup_join(members, shared_members, ["member"], ["node"]).filter(
        "holders IS NOT NULL"
    )
    suffix_length = f"row_number() {over(['node'], 'holders DESC, member')}"
    with_bounds = with_columns(
        with_frequency,
        room=f"{suffix_length} * {literal((1 + threshold) / threshold)} - size + {literal(_EPSILON)}",
    )
    prefixes = materialize(
        with_bounds.filter(f"room >= {literal(threshold)} * size").drop("holders"),
        "prefixes",
    )

    aggregations = {
        "smallest": "min(size)",
        "most_room": "max(room)",
        "is_mixed": "min(root) != max(root)",
    }
    member_stats = materialize(
        aggregate_by(prefixes, ["member"], **aggregations).filter("is_mixed"),
        "meetings",
    )
    candidates = lookup_join(prefixes, member_stats, ["member"], ["node"]).filter(
        "smallest <= room AND size <= most_room"
    )
    return aggregate_by(candidates, ["node"], can_be_smaller="bool_or(size <= room)")
