"""Compare each fixed-result query with its SQL or brute-force reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from hearthroll.queries.index import all_queries
from hearthroll.queries.sql import has_equivalent_sql
from tests.builders import write_tables
from tests.comparing import assert_same_rows, rows
from tests.plain_drops import expected_from_files

QUERIES = all_queries()
SQL_QUERIES = [name for name in QUERIES if has_equivalent_sql(name)]
FILE_QUERIES = [
    name for name, query in QUERIES.items() if "workbook" in query.__module__ + name
]
QUERIES_WITHOUT_FIXED_RESULT = [
    name for name in QUERIES if name not in SQL_QUERIES + FILE_QUERIES
]

cached_expected_from_files = cache(expected_from_files)


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "odd": odd_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since each is far too small to keep the cores busy."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, dataset: str) -> list[dict]:
        return rows(QUERIES[name](spark.newSession(), folders[dataset]))

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], case["tables"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", FILE_QUERIES)
def test_matches_brute_force(results, folders, name, tables):
    # Message wording is unspecified, so only check that messages are non-empty.
    actual = results[name, tables].result()
    actual = [
        row | {"message": bool(row["message"])} if "message" in row else row
        for row in actual
    ]
    assert_same_rows(actual, cached_expected_from_files(folders[tables])[name])


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_FIXED_RESULT)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result() == []
