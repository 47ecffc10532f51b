"""Reassignment proposals that balance case managers' caseloads.

Within each program, enrollments that need a new case manager (offers) and open staff capacity (slots) form two
queues that are joined by row number. Both are numbered with a distributed sort, so neither a large program nor
a large queue is processed by a single task.
"""

from pyspark.sql import DataFrame

from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import LOGIN
from hearthroll.functions.sql import (
    with_columns,
    literal,
    over,
    aggregate_by,
    union_all,
)
from hearthroll.scale.joins import lookup_join, materialize_for_broadcast
from hearthroll.scale.ranking import (
    with_row_numbers_from_slices,
    with_group_row_numbers,
    sort_into_slices,
)
from hearthroll.scale.scratch import materialize

_QUEUE_KEYS = ["program_name", "is_offer"]

# Generate slots in blocks so that array sizes stay bounded regardless of the fair load.
_SLOTS_PER_BLOCK = 10_000


def propose_reassignments(
    survivors: DataFrame, directory: DataFrame, config: ReportConfig
) -> DataFrame:
    """Return one row per enrollment to reassign, with ``from_login``, ``to_login`` and ``reason``.

    Active staff are those on the roster with at least one enrollment. The fair load is the enrollment count divided
    by the active staff count, rounded up. Enrollments that are 'queued' (shared login), 'unassigned', or 'orphaned'
    (login not on the roster) are assigned first. Then 'overloaded' staff have their newest enrollments above the
    fair load reassigned to staff below it. This repeats until nobody above the fair load shares a program with
    someone below it.

    The new assignee always serves the program already. ``to_login`` is null only if the program has no active staff.
    """
    reason_expr = f"""CASE
        WHEN login_name = '' THEN 'unassigned'
        WHEN array_contains(CAST({literal(config.shared_logins)} AS array<string>), login_name) THEN 'queued'
        WHEN full_name IS NULL THEN 'orphaned'
    END"""
    classified = with_columns(
        lookup_join(
            with_columns(survivors, login_name=LOGIN), directory, ["login_name"]
        ),
        reason=reason_expr,
    )
    assignments = classified.selectExpr(
        "src_row",
        "client_id",
        "program_name",
        "login_name AS from_login",
        "IF(reason IS NULL, login_name, NULL) AS to_login",
        "coalesce(reason, 'overloaded') AS reason",
        "-unix_date(begin_date) AS age",
    )
    assignments = materialize(assignments, "files")
    enrollment_count, staff_count = assignments.selectExpr(
        "count(*)", "count(DISTINCT to_login)"
    ).first()
    # Every move either assigns an unstaffed enrollment or reduces an excess caseload, so the loop terminates.
    while not (
        moves := _plan_next_moves(
            assignments, fair_load=-(-enrollment_count // max(staff_count, 1))
        )
    ).isEmpty():
        updated = with_columns(
            assignments.join(moves, "src_row", "left"),
            to_login="coalesce(receiver, to_login)",
        )
        assignments = materialize(updated.drop("receiver"), "files")
    return assignments.filter("to_login IS DISTINCT FROM from_login").drop("age")


def _plan_next_moves(assignments: DataFrame, fair_load: int) -> DataFrame:
    program_loads = aggregate_by(
        assignments.filter("to_login IS NOT NULL"),
        ["program_name", "to_login"],
        load="count(*)",
    )
    staff_loads = materialize(
        with_columns(program_loads, load=f"sum(load) {over(['to_login'])}"), "loads"
    )
    offers = _select_reassignment_candidates(assignments, staff_loads, fair_load)
    queues = union_all(offers, _allocate_open_slots(staff_loads, offers, fair_load))
    return materialize(
        _match_offers_to_slots(
            sort_into_slices(
                queues, _QUEUE_KEYS, ["tier", "priority", "to_login", "src_row"]
            )
        ),
        "moves",
    )


def _select_reassignment_candidates(
    assignments: DataFrame, staff_loads: DataFrame, fair_load: int
) -> DataFrame:
    """Select enrollments to reassign: those without active staff, then the excess from the largest caseloads.

    Excess is taken only from programs with spare capacity. Already reassigned enrollments are chosen first, to limit
    the number of enrollments affected.
    """
    min_loads = aggregate_by(staff_loads, ["program_name"], lightest="min(load)")
    overloaded_staff = lookup_join(
        staff_loads.filter(f"load > {fair_load}"),
        min_loads,
        ["program_name"],
        ["to_login"],
    )
    overloaded_staff = materialize_for_broadcast(
        overloaded_staff.filter(f"lightest < {fair_load}")
    )
    eligible = lookup_join(
        assignments, overloaded_staff, ["program_name", "to_login"]
    ).filter("load IS NOT NULL")
    ranked = with_group_row_numbers(
        with_columns(eligible, stays="to_login = from_login"),
        ["to_login"],
        ["stays", "age", "src_row"],
    )
    excess = with_columns(
        ranked.filter(f"row_no <= load - {fair_load}"),
        tier="1",
        priority="row_no - load",
    )
    offers = union_all(
        with_columns(assignments.filter("to_login IS NULL"), tier="0"), excess
    )
    return offers.selectExpr(
        "program_name", "true AS is_offer", "tier", "priority", "src_row"
    )


def _allocate_open_slots(
    staff_loads: DataFrame, offers: DataFrame, fair_load: int
) -> DataFrame:
    """Generate open slots for enrollments, prioritizing the least loaded staff.

    Each person's capacity below the fair load is distributed round-robin over their programs that have offers, highest
    demand first. One standby slot per person and program follows, for enrollments that must be assigned regardless of load.
    """
    demand = materialize_for_broadcast(
        aggregate_by(offers, ["program_name"], demand="count(*)")
    )
    eligible_staff = lookup_join(
        staff_loads, demand, ["program_name"], ["to_login"]
    ).filter("demand > 0")
    available_staff = with_columns(
        eligible_staff.filter(f"load < {fair_load}"),
        nth=f"row_number() {over(['to_login'], 'demand DESC, program_name')}",
        programs=f"count(*) {over(['to_login'])}",
    ).filter(f"load + nth <= {fair_load}")
    blocks = with_columns(
        available_staff,
        start=f"explode(sequence(load + nth, {fair_load}, programs * {_SLOTS_PER_BLOCK}))",
    )
    block_end = f"least(start + programs * {_SLOTS_PER_BLOCK - 1}, {fair_load})"
    open_slots = with_columns(
        blocks, tier="0", priority=f"explode(sequence(start, {block_end}, programs))"
    )
    standby_slots = eligible_staff.selectExpr(
        "program_name", "to_login", "1 AS tier", "load AS priority"
    )
    return with_columns(
        open_slots.select(*standby_slots.columns).unionByName(standby_slots),
        is_offer="false",
    )


def _match_offers_to_slots(queues: DataFrame) -> DataFrame:
    """Return the new assignee (``receiver``) for each offered ``src_row`` that matches a slot."""
    offers = queues.filter("is_offer")
    slots = queues.filter("NOT is_offer")
    capacity = aggregate_by(
        slots, ["program_name"], room="count_if(tier = 0)", standby="count_if(tier = 1)"
    )
    slot_number_expr = "CASE WHEN row_no <= room THEN row_no WHEN tier = 0 THEN room + 1 + (row_no - room - 1) % standby END"
    ranked_offers = lookup_join(
        with_row_numbers_from_slices(offers, _QUEUE_KEYS),
        materialize_for_broadcast(capacity),
        ["program_name"],
    )
    matched_offers = with_columns(ranked_offers, opening=slot_number_expr).filter(
        "opening IS NOT NULL"
    )
    assignees = with_row_numbers_from_slices(slots, _QUEUE_KEYS).selectExpr(
        "program_name", "row_no AS opening", "to_login AS receiver"
    )
    return lookup_join(
        matched_offers,
        materialize_for_broadcast(assignees),
        ["program_name", "opening"],
    ).select("src_row", "receiver")
