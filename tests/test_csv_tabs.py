"""Tests that the CSV job limits shuffle size and round-trips every cell and row number."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from hearthroll.plans import daily
from hearthroll.plans.daily import publish_csv_tabs
from hearthroll.sinks.csv_tabs import read_csv_tabs
from hearthroll.sinks.publication import Publication
from tests.builders import CONFIG, make_enrollment, tables


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute a DataFrame planned with AQE disabled and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(index)) for index in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_pagination_shuffle_size_is_well_below_output_size(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.enabled", "false")
    shuffle_bytes = []
    original_publish = Publication.publish

    def measure_and_publish(publication, datasets, **notes):
        shuffle_bytes.append(measure_shuffle_bytes(datasets["full_csv"].rows))
        original_publish(publication, datasets, **notes)

    monkeypatch.setattr(Publication, "publish", measure_and_publish)
    enrollments = [
        make_enrollment(
            n,
            "Ash RRH",
            first_name="a" * (n % 11),
            last_name="b" * (n % 17),
            days_enrolled=n % 400,
        )
        for n in range(5000)
    ]
    published = publish_csv_tabs(
        tables(spark, enrollments=enrollments), str(tmp_path), CONFIG
    )
    output_bytes = sum(
        file.stat().st_size for file in Path(published.path("full_csv")).rglob("*.csv")
    )
    assert 0 < sum(shuffle_bytes) < output_bytes * 2 / 3


@pytest.mark.parametrize("split_bytes", ["256", "1g"])
def test_pages_are_read_back_exactly_without_a_shuffle(
    spark, tmp_path, set_conf, monkeypatch, split_bytes
):
    monkeypatch.setattr(daily, "CSV_SLICE_BYTES", 2000)
    # These malformed names are synthetic test data.
    names = [
        "\x1f",
        "\x1b",
        "\x1b0",
        "\x1b1",
        "\x1b\x1f1",
        "a\x1f\x1fb",
        ' "a,\nb" ',
        "Zoë\\",
        "",
        None,
    ] * 3
    enrollments = [
        make_enrollment(n, "Ash", first_name=name, last_name=name)
        for n, name in enumerate(names, 1)
    ]
    published = publish_csv_tabs(
        tables(spark, enrollments=enrollments), str(tmp_path), CONFIG, rows_per_page=3
    )

    # Force Arrow batch boundaries inside pages, with each task reading either one page or several.
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.openCostInBytes", "0")
    actual_df = read_csv_tabs(published)
    assert not re.search(
        r"\b(Exchange|Sort)\b",
        actual_df._jdf.queryExecution().executedPlan().toString(),
    )

    header = ["Client ID", "First Name", "Last Name"]
    expected = [(tab, 0, header) for tab in ("All", "Ash", "Line", "Pond", "Idle")]
    expected += [
        (tab, n, [str(n), name or "", name or ""])
        for tab in ("All", "Ash")
        for n, name in enumerate(names, 1)
    ]
    assert sorted(
        (row.tab_name, row.row_no, row.cells[:3]) for row in actual_df.collect()
    ) == sorted(expected)
