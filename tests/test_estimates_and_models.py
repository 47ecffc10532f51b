"""Tests for approximate, heuristic and ML queries: error bounds, held-out accuracy and determinism."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import pstdev

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hearthroll import Tables
from hearthroll.analytics import estimates
from hearthroll.analytics.rebalancing import propose_reassignments
from hearthroll.learning.forecasts import predict_contact_lapse_risk
from hearthroll.learning.staff_segments import FEATURE_COLUMNS
from hearthroll.operators.archive import ExportTimeline
from hearthroll.operators.routing import build_routing_rule_set
from hearthroll.operators.staff import build_staff_directory
from hearthroll.queries.index import all_queries
from hearthroll.sources.tables import TABLE_FIELDS
from tests.builders import CONFIG, make_enrollment, frame, write_tables
from tests.comparing import assert_same_rows, query_expected_rows, rows

QUERIES = all_queries()


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reordered_dir(data_dir, tmp_path_factory):
    """Write each sample table in reverse row order, split round-robin across three files."""
    output_dir = tmp_path_factory.mktemp("reordered")
    for name in TABLE_FIELDS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for partition_id in range(3):
            partition = table.take(np.arange(len(table))[::-1][partition_id::3])
            pq.write_table(
                partition, output_dir / f"{name}.parquet" / f"{partition_id}.parquet"
            )
    return str(output_dir)


def area_under_roc(scored, label_col, score_col):
    labelled_pdf = pd.DataFrame([row for row in scored if row[label_col] is not None])
    positives = labelled_pdf[label_col].sum()
    rank_sum = labelled_pdf[score_col].rank()[labelled_pdf[label_col]].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labelled_pdf) - positives)
    )


@pytest.mark.parametrize(
    "name",
    [
        "peer_review_draw",
        "rebalance_staff_load",
        "segment_staff",
        "suggest_tabs",
        "predict_move_in",
        "predict_contact_lapse",
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, data_dir, reordered_dir, set_conf, name
):
    expected = rows(QUERIES[name](spark, data_dir))
    set_conf("spark.sql.shuffle.partitions", "5")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(QUERIES[name](spark, reordered_dir), expected)


def test_distinct_client_estimates_are_within_tolerance(spark, any_dir):
    clients = defaultdict(set)
    for row in query_expected_rows(any_dir, "archived_lines"):
        for period in (f"{row['export_date']:%Y-%m}", "all"):
            clients[row["tab_name"], period] |= {row["client_id"]} - {None}
    actual = {
        (tab, period): n
        for tab, period, n in QUERIES["approx_unduplicated_clients"](
            spark, any_dir
        ).collect()
    }
    assert actual == {
        key: pytest.approx(len(ids), rel=0.05, abs=2) for key, ids in clients.items()
    }


def test_client_sketch_size_is_bounded(spark):
    archive_df = spark.range(600_000).selectExpr(
        "id % 200000 AS client_id",
        "'' AS program_name",
        "'' AS office_location",
        "date_add('2026-05-01', int(id % 7)) AS export_date",
    )
    sketches_df = estimates.build_client_sketches(
        archive_df, build_routing_rule_set(frame(spark, "routing_rules", []))
    )
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    monthly, overall = (
        row.clients_estimate
        for row in estimates.estimate_distinct_clients(sketches_df).collect()
    )
    assert monthly == overall == pytest.approx(200_000, rel=0.03)


def test_quantiles_are_within_rank_error_bound(spark, any_dir):
    gaps = defaultdict(list)
    for row in query_expected_rows(any_dir, "site_reports"):
        if row["days_no_contact"] is not None:
            gaps[row["tab_name"]].append(row["days_no_contact"])
    actual = QUERIES["approx_contact_quantiles"](spark, any_dir).collect()
    assert {tab.tab_name: tab.gaps for tab in actual} == {
        name: len(values) for name, values in gaps.items()
    }
    for tab in actual:
        for q, estimate in ((0.5, tab.p50), (0.9, tab.p90), (0.99, tab.p99)):
            min_rank = max(math.floor((q - 0.002) * tab.gaps), 1)
            max_rank = math.ceil((q + 0.002) * tab.gaps)
            assert estimate in sorted(gaps[tab.tab_name])[min_rank - 1 : max_rank]


def test_detects_all_placeholder_keys(spark, any_dir):
    enrollments = pq.read_table(f"{any_dir}/enrollments.parquet")
    expected = [
        {"column_name": column, "key_value": str(value), "rows_estimate": count}
        for column in ("client_id", "assigned_staff", "program_name")
        for value, count in Counter(enrollments[column].to_pylist()).items()
        if value is not None and count >= 0.005 * len(enrollments)
    ]
    assert_same_rows(QUERIES["approx_placeholder_keys"](spark, any_dir), expected)


def test_peer_review_samples_ten_percent_per_pool_without_position_bias(spark, any_dir):
    pools = defaultdict(list)
    for row in sorted(
        query_expected_rows(any_dir, "report_rows"), key=lambda row: row["src_row"]
    ):
        if row["login_name"] and row["peer_review"] != "Yes":
            pools[row["login_name"]].append(row["src_row"])
    sample = QUERIES["peer_review_draw"](spark, any_dir).collect()
    expected = [
        (login, n + 1, len(pool))
        for login, pool in pools.items()
        for n in range(math.ceil(len(pool) / 10))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected)
    assert len({row.src_row for row in sample}) == len(sample)
    positions = [
        (pools[row.login_name].index(row.src_row) + 0.5) / row.pool_size
        for row in sample
    ]
    assert np.mean(positions) == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))


def test_lapse_labels_and_accuracy(spark, any_dir):
    archive = query_expected_rows(any_dir, "archived_survivors")
    gaps = {
        (row["export_date"], row["client_id"], row["program_name"]): row["gap"]
        for row in archive
    }
    expected = {}
    for (export_date, *key), gap in gaps.items():
        future_gap = gaps.get((export_date + timedelta(28), *key))
        if gap is not None and export_date >= date(2026, 4, 27):
            expected[export_date, *key] = (
                None if future_gap is None else future_gap > 30
            )
    scored = rows(QUERIES["predict_contact_lapse"](spark, any_dir))
    assert {
        tuple(row.values())[:3]: row["lapsed"] for row in scored
    } == expected and len(scored) == len(expected)
    assert all(0 <= row["risk"] <= 1 for row in scored)
    if sum(label is not None for label in expected.values()) >= 250:
        assert area_under_roc(scored, "lapsed", "risk") > 0.7


def test_lapse_risk_has_no_leakage_from_future_exports(spark, data_dir):
    def predict_risks(archive_df):
        scored_df = predict_contact_lapse_risk(
            ExportTimeline(archive_df), CONFIG, date(2026, 4, 27)
        )
        return scored_df.where("export_date = '2026-04-27'").drop("lapsed")

    archive_df = Tables(spark, data_dir).archive
    assert_same_rows(
        predict_risks(archive_df.where("export_date <= '2026-04-27'")),
        predict_risks(archive_df),
    )


def test_move_in_labels_and_accuracy(spark, any_dir):
    expected = {}
    for row in query_expected_rows(any_dir, "dedup_enrollments"):
        begin_date = row["begin_date"]
        move_in_date = row["move_in_date"]
        if (
            begin_date
            and begin_date >= date(2025, 12, 1)
            and "rrh" in (row["program_name"] or "").lower()
        ):
            expected[row["src_row"]] = (
                None
                if begin_date > date(2026, 3, 3)
                else bool(move_in_date) and (move_in_date - begin_date).days <= 90
            )
    scored = rows(QUERIES["predict_move_in"](spark, any_dir))
    assert {row["src_row"]: row["housed_in_90"] for row in scored} == expected and len(
        scored
    ) == len(expected)
    assert all(0 <= row["chance"] <= 1 for row in scored)
    if sum(label is not None for label in expected.values()) >= 500:
        assert area_under_roc(scored, "housed_in_90", "chance") > 0.64


def test_suggests_no_tab_without_training_examples(spark, tmp_path):
    input_dir = write_tables(tmp_path, enrollments=[make_enrollment(1, "-")])
    assert QUERIES["suggest_tabs"](spark, input_dir).collect() == [("-", 1, None, None)]


def test_segments_have_low_within_cluster_variance(spark, any_dir):
    report_pdf = pd.DataFrame(query_expected_rows(any_dir, "report_rows")).query(
        "login_name != ''"
    )
    flags = [
        report_pdf.overdue,
        report_pdf.days_no_contact.isna(),
        report_pdf.pqi_review == "Yes",
        report_pdf.peer_review == "Yes",
    ]
    by_login = pd.DataFrame(dict(zip(FEATURE_COLUMNS, flags, strict=True))).groupby(
        report_pdf.login_name
    )
    staff_pdf = pd.DataFrame(rows(QUERIES["segment_staff"](spark, any_dir)))
    expected_pdf = by_login.mean()[by_login.size() >= 10].reset_index()
    assert_same_rows(
        staff_pdf.drop(columns="segment").to_dict("records"),
        expected_pdf.to_dict("records"),
    )
    assert set(staff_pdf.segment) == {1, 2, 3, 4}
    within_cluster_sse = (
        (
            (
                staff_pdf[FEATURE_COLUMNS]
                - staff_pdf.groupby("segment")[FEATURE_COLUMNS].transform("mean")
            )
            ** 2
        )
        .sum()
        .sum()
    )
    assert (
        within_cluster_sse
        < 0.6
        * ((staff_pdf[FEATURE_COLUMNS] - staff_pdf[FEATURE_COLUMNS].mean()) ** 2)
        .sum()
        .sum()
    )


def test_reassignments_cover_unassigned_enrollments_and_balance_caseloads(
    spark, any_dir
):
    assignments = {
        row["src_row"]: (row["login_name"], row["program_name"])
        for row in query_expected_rows(any_dir, "report_rows")
    }
    staff_logins = {
        row["login_name"] for row in query_expected_rows(any_dir, "roster_last_wins")
    } - {"intake_queue"}
    staff_programs = {
        (login, program)
        for login, program in assignments.values()
        if login in staff_logins
    }
    loads_before = Counter(
        login for login, _ in assignments.values() if login in staff_logins
    )
    target_load = math.ceil(len(assignments) / len(loads_before))

    moves = QUERIES["rebalance_staff_load"](spark, any_dir).collect()
    assert len({move.src_row for move in moves}) == len(moves)
    unassigned_rows = {
        src_row
        for src_row, (login, _) in assignments.items()
        if login not in staff_logins
    }
    assert {
        move.src_row for move in moves if move.reason != "overloaded"
    } == unassigned_rows
    loads_after = loads_before.copy()
    overloaded_logins = {
        move.from_login for move in moves if move.reason == "overloaded"
    }
    for move in moves:
        assert (
            assignments[move.src_row] == (move.from_login, move.program_name)
            and move.to_login != move.from_login
        )
        if move.to_login is None:
            assert move.program_name not in {program for _, program in staff_programs}
            continue
        assert (move.to_login, move.program_name) in staff_programs
        loads_after[move.to_login] += 1
        if move.reason == "overloaded":
            assert loads_before[move.to_login] < target_load
            loads_after[move.from_login] -= 1
    # Staff can also become overloaded by receiving unassigned enrollments. Offloading never takes them below the target.
    assert all(loads_after[login] >= target_load for login in overloaded_logins)
    assert {
        login for login in overloaded_logins if loads_before[login] <= target_load
    } <= {move.to_login for move in moves}
    assert pstdev(loads_after.values()) < 0.6 * pstdev(loads_before.values())
    new_logins = {move.src_row: move.to_login for move in moves}
    final_assignments = [
        (new_logins.get(src_row, login), program)
        for src_row, (login, program) in assignments.items()
    ]
    overloaded_programs = {
        program
        for login, program in final_assignments
        if loads_after[login] > target_load
    }
    assert not overloaded_programs & {
        program for login, program in staff_programs if loads_after[login] < target_load
    }


def test_spare_capacity_is_allocated_to_overloaded_program(spark):
    assignments = (
        [("kim", "Ash")] * 29
        + [("lee", "Ash")]
        + [("lee", f"Solo {n}") for n in range(10)]
    )
    enrollments = [
        make_enrollment(n, program, assigned_staff=login)
        for n, (login, program) in enumerate(assignments[::-1])
    ]
    enrollments_df = frame(spark, "enrollments", enrollments)
    staff_directory = build_staff_directory(
        frame(spark, "staff_roster", [(1, "kim"), (2, "lee")])
    )
    assert propose_reassignments(enrollments_df, staff_directory, CONFIG).groupBy(
        "to_login"
    ).count().collect() == [("lee", 9)]


def test_reassigns_only_excess_enrollments_latest_first(spark):
    enrollments = [
        make_enrollment(n, "Ash", assigned_staff="kim", begin_date=date(2026, 1, n))
        for n in range(1, 6)
    ]
    enrollments_df = frame(
        spark,
        "enrollments",
        [*enrollments, make_enrollment(9, "Ash", assigned_staff="lee")],
    )
    staff_directory = build_staff_directory(
        frame(spark, "staff_roster", [(1, "kim"), (2, "lee")])
    )
    moves_df = propose_reassignments(enrollments_df, staff_directory, CONFIG).select(
        "client_id", "to_login"
    )
    assert sorted(moves_df.collect()) == [(4, "lee"), (5, "lee")]


def test_skewed_caseload_is_split_evenly(spark):
    enrollments_df = spark.range(50_000).selectExpr(
        "id AS src_row",
        "id AS client_id",
        "'Ash' AS program_name",
        "IF(id = 0, 'lee', 'kim') AS assigned_staff",
        "DATE '2026-01-01' AS begin_date",
    )
    staff_directory = build_staff_directory(
        frame(spark, "staff_roster", [(1, "kim"), (2, "lee")])
    )
    moves_df = propose_reassignments(enrollments_df, staff_directory, CONFIG)
    assert moves_df.groupBy("from_login", "to_login").count().collect() == [
        ("kim", "lee", 24_999)
    ]
