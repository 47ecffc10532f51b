"""Tests that the daily job writes the same rows however the report is sliced, and splits files by byte size."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from hearthroll import Tables
from hearthroll.functions.sql import with_columns, over, aggregate_by
from hearthroll.plans.daily import publish_site_reports
from hearthroll.plans.findings import log_messages
from hearthroll.scale.joins import estimated_bytes
from hearthroll.scale.scratch import materialize
from hearthroll.scale.slices import MAX_SPLIT_FACTOR, SlicedTable
from hearthroll.sinks.publication import Publication
from hearthroll.sinks.tabs import read_tabs
from tests.builders import CONFIG, make_enrollment, frame, tables
from tests.comparing import assert_same_rows, query_expected_rows


def read_row_numbers(publication: Publication) -> dict[str, list[list[int]]]:
    """Return the ``row_no`` values per file for each non-empty tab, with files sorted by name."""
    return {
        tab.tab_name: [
            pq.ParquetFile(file).read()["row_no"].to_pylist()
            for file in sorted(
                Path(publication.path(f"{tab.layout}_tabs"), f"tab={tab.tab}").glob(
                    "*.parquet"
                )
            )
        ]
        for tab in publication.read("manifest").where("row_count > 0").collect()
    }


def test_small_report_writes_one_sorted_file_per_tab(spark, data_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("report-*"))
    for [row_numbers] in read_row_numbers(
        publish_site_reports(Tables(spark, data_dir), str(tmp_path), CONFIG)
    ).values():
        assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert set(checkpoint_dir.glob("report-*")) == paths_before


def test_large_report_is_split_into_balanced_consecutive_files(
    spark, data_dir, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    publication = publish_site_reports(
        Tables(spark, data_dir), str(tmp_path), CONFIG, slice_bytes=25_000
    )
    assert_same_rows(
        read_tabs(publication.read), query_expected_rows(data_dir, "site_reports")
    )
    assert_same_rows(
        publication.read("audit"), query_expected_rows(data_dir, "run_audit")
    )
    row_numbers_by_tab = read_row_numbers(publication)
    for parts in row_numbers_by_tab.values():
        assert sum(parts, []) == list(range(1, sum(map(len, parts)) + 1))
    row_counts = list(map(len, row_numbers_by_tab["All"]))
    assert len(row_counts) > 8 and max(row_counts) < 1.5 * min(row_counts)


def test_large_lookups_are_computed_once_for_report_and_audit(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows_read = spark.sparkContext.accumulator(0)
    roster_df = frame(spark, "staff_roster", [(1, "ann", "Lee", "Ann", "Aide")])
    instrumented_df = roster_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        roster_df.schema,
    )
    inputs = Tables(
        spark,
        enrollments=frame(
            spark, "enrollments", [make_enrollment(1, "Ash", assigned_staff="ann")]
        ),
        legal_referrals=frame(spark, "legal_referrals", [(1, "1", "Approved")]),
        staff_roster=instrumented_df,
    )
    audit = publish_site_reports(inputs, str(tmp_path), CONFIG).read("audit").first()
    assert audit.roster_entries == audit.rows_with_job_type == audit.legal_matched == 1
    assert rows_read.value == 1


@pytest.mark.parametrize("scope", [[], ["export_date"]])
@pytest.mark.parametrize("wanted", [1, 3, 21])
def test_overlapping_groups_get_exact_row_numbers_with_one_shuffle(
    spark, scope, wanted
):
    df = spark.range(12_000).selectExpr(
        "nullif(id, 5) AS id",
        "id % 2 AS export_date",
        "CASE id % 3 WHEN 0 THEN 'popular' WHEN 1 THEN string(id % 50) END AS name",
        "slice(array('0', string(1 + id % 4)), 1, int(id % 7)) AS tabs",
    )
    materialized_df = materialize(df, "rows")
    size_bytes = estimated_bytes(materialized_df)
    slices = SlicedTable(
        materialized_df,
        scope,
        ["name", "id"],
        (MAX_SPLIT_FACTOR if wanted < 4 else 1) * size_bytes // wanted,
    )
    counts_df = aggregate_by(slices.rows, [*scope, "_slice", "tabs"], size="count(*)")
    numbered_df = slices.numbered(
        materialize(with_columns(counts_df, groups="tabs"), "census"),
        ["tabs"],
        list("01234"),
    )

    exploded_df = with_columns(materialized_df, group="explode(tabs)")
    expected_df = with_columns(
        exploded_df,
        row_no=f"row_number() {over([*scope, 'group'], 'name NULLS LAST, id NULLS LAST')}",
    )
    assert_same_rows(numbered_df, expected_df)
    plan = numbered_df._jdf.queryExecution().executedPlan().toString()
    post_shuffle_plan = plan[: plan.index("Exchange shufflepartitionidpassthrough")]
    assert (
        "Exchange" not in post_shuffle_plan and post_shuffle_plan.count("+- Sort") <= 1
    )
    if wanted > 4:
        partition_counts = (
            numbered_df.where("group = '0'")
            .groupBy(spark_partition_id())
            .count()
            .toPandas()["count"]
        )
        assert partition_counts.max() < 0.08 * partition_counts.sum()


def test_log_is_sorted_without_shuffling_to_single_partition(spark, set_conf, caplog):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    messages_df = spark.range(400).selectExpr(
        "string(id % 2) AS kind",
        "id AS row_count",
        "'' AS subject",
        "'info' AS level",
        "string(id) AS message",
    )
    spark.sparkContext.setJobGroup("messages", "")
    try:
        with caplog.at_level(logging.INFO, "hearthroll"):
            log_messages(messages_df)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert caplog.messages == [
        str(number) for start in (398, 399) for number in range(start, -1, -2)
    ]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("messages")) >= 8


@pytest.mark.parametrize("layouts", [("full", "full"), ("reduced", "full")])
def test_all_tab_supports_any_layout_and_unused_layouts_are_allowed(
    spark, tmp_path, layouts
):
    inputs = tables(
        spark,
        enrollments=[make_enrollment(2, "Ash"), make_enrollment(1, "Pilot")],
        report_tabs=[("All", 1, layouts[0]), ("Ash", 2, layouts[1])],
        routing_rules=[(1, "Ash", "prefix", "Ash")],
    )
    report_df = read_tabs(
        publish_site_reports(inputs, str(tmp_path), CONFIG).read
    ).select("tab_name", "row_no", "client_id")
    assert sorted(report_df.collect()) == [("All", 1, 2), ("All", 2, 1), ("Ash", 1, 2)]
