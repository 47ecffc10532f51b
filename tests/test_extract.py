"""Tests for pseudonymization and suppression in the extract for external analysts."""

import hmac
import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hearthroll import Tables
from hearthroll.analytics.disclosure import hmac_sha256
from hearthroll.cli import main
from hearthroll.errors import InputError
from hearthroll.plans.extract import publish_extract
from hearthroll.queries.publishing import pseudonymous_extract
from hearthroll.sinks.publication import Publication
from tests.builders import CONFIG, make_enrollment, write_tables
from tests.comparing import assert_same_rows, query_expected_rows

# Dummy secret used only in tests.
SECRET = b"made-up secret of the tests"


def hash_client_id(client_id: int, secret: bytes = SECRET) -> str:
    return hmac.new(secret, str(client_id).encode(), "sha256").hexdigest()


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_extract_matches_reference_sql_and_files_are_sorted_by_token(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    expected = [
        {"client_token": hash_client_id(row.pop("client_id")), **row}
        for row in query_expected_rows(input_dir, "released_rows")
    ]
    assert_same_rows(
        pseudonymous_extract(spark, input_dir, str(tmp_path), secret=SECRET), expected
    )
    for file in tmp_path.glob("*/*/dataset=extract/*.parquet"):
        columns = pq.ParquetFile(file).read().to_pydict()
        assert list(columns) == list(expected[0]) and columns["client_token"] == sorted(
            columns["client_token"]
        )


@pytest.mark.parametrize("secret", [SECRET, SECRET * 3])
def test_tokens_match_hmac_and_query_plans_do_not_leak_key(spark, capsys, secret):
    tokens_df = spark.range(-1, 2).select(hmac_sha256(spark, "id", secret))
    assert [row[0] for row in tokens_df.collect()] == [
        hash_client_id(client_id, secret) for client_id in (-1, 0, 1)
    ]
    tokens_df.explain(extended=True)
    plans = capsys.readouterr().out.lower()
    assert not any(
        bytes(byte ^ padding for byte in secret[:8]).hex() in plans
        for padding in (0, 0x36, 0x5C)
    )
    assert "0x" not in plans and "made-up" not in plans


def test_suppresses_rare_quasi_identifiers_in_order_and_withholds_groups_with_few_clients(
    spark, tmp_path, caplog
):
    def make_row(client, program, year, members):
        return make_enrollment(
            770_000 + client,
            program,
            begin_date=year and date(year, 1, 1),
            family_members=members,
        )

    enrollments = [make_row(client, "Ash", 2024, 2 + client) for client in (1, 2, 3)]
    enrollments += [make_row(client, "Ash", 2024, client - 4) for client in (4, 5, 6)]
    enrollments += [
        make_row(client, "Ash", year, 1)
        for client, year in [(7, 2020), (8, 2021), (9, None)]
    ]
    enrollments += [
        make_row(client, program, 2024, 1)
        for client in (1, 2)
        for program in ("Pilot", "Trial", None)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        enrollments=[*enrollments, *enrollments, make_enrollment(None, "Pilot")],
    )
    (tmp_path / "secret").write_bytes(SECRET)
    options = [
        "--secret-file",
        str(tmp_path / "secret"),
        "--min-clients",
        "3",
        "--date",
        "2026-06-01",
    ]
    with caplog.at_level(logging.INFO, "hearthroll"):
        main(
            [
                "extract",
                "--input",
                input_dir,
                "--output",
                str(tmp_path / "out"),
                *options,
            ]
        )

    published = Publication.of_date(spark, str(tmp_path / "out"), CONFIG.report_date)
    expected_groups = [
        ("Ash", 2024, 3, 0),
        ("Ash", 2024, None, 1),
        ("Ash", None, None, 2),
    ]
    actual = {row.client_token: row[1:5] for row in published.read("extract").collect()}
    assert actual == {
        hash_client_id(770_001 + index): expected_groups[index // 3]
        for index in range(9)
    }
    assert (
        published.read("counts").collect() == [(9, 6)]
        and "Released 9 rows and withheld 6" in caplog.messages
    )
    assert "77000" not in caplog.text and SECRET.decode() not in caplog.text


def test_rejects_short_secret_before_writing_output(spark, odd_dir, tmp_path):
    with pytest.raises(InputError, match="at least 16 bytes"):
        publish_extract(Tables(spark, odd_dir), str(tmp_path), CONFIG, b"")
    assert not list(Path(tmp_path).iterdir())
