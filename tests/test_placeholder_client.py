"""Data skew test: results stay exact when a placeholder client ID has a third of the deduplicated rows, one per program."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthroll import Tables
from hearthroll.operators.report import Lookups, build_report
from tests.builders import CONFIG, make_enrollment, write_tables

WALK_IN, ROWS = 99_999, 3000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed tables with many enrollments per begin date and referrals before, on, between and after those dates."""

    def get_client_id(index: int) -> int:
        return index % 100 if index % 3 else WALK_IN

    def get_date(offset_days: int) -> date | None:
        return date(2025, 1, 1) + timedelta(offset_days) if offset_days else None

    enrollments = [
        make_enrollment(
            get_client_id(n), f"Ash {n * 7 % 1999}", begin_date=get_date(n % 11 * 3)
        )
        for n in range(ROWS)
    ]
    referrals = [
        (n, str(get_client_id(n)), "Approved", get_date(n % 37))
        for n in range(0, 600, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        enrollments=enrollments,
        legal_referrals=referrals,
    )


@pytest.fixture(autouse=True)
def as_on_a_cluster(set_conf):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large inputs."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_report_distributes_placeholder_client_across_partitions(spark, crowded_dir):
    tables = Tables(spark, crowded_dir)
    report = build_report(tables.enrollments, Lookups.of(tables, CONFIG), CONFIG)
    report_pdf = report.select(
        "client_id", "has_legal_aid", spark_partition_id().alias("task")
    ).toPandas()
    assert report_pdf.has_legal_aid[report_pdf.client_id == WALK_IN].tolist() == [
        True
    ] * (ROWS // 3)
    assert report_pdf.task.value_counts().max() < 0.25 * ROWS
