"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hearthroll.queries.sql import equivalent_sql
from hearthroll.sources.tables import TABLE_FIELDS


def connect(
    data_dir: str, tables: Iterable[str] = TABLE_FIELDS
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    # DuckDB 2.0 intermittently fails an internal assertion when operator caching is enabled.
    connection.execute("SET enable_caching_operators = false")
    for table in tables:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def query_expected_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the query's equivalent SQL in DuckDB and return the rows."""
    with connect(data_dir) as connection:
        return connection.sql(equivalent_sql(query_name)).to_arrow_table().to_pylist()


def rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return f"{value + 0.0:.9g}"
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def _to_multiset(records: Iterable[Mapping]) -> Counter:
    return Counter(
        tuple((name, _normalize_value(value)) for name, value in record.items())
        for record in records
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that the rows match in any order. Duplicate counts, column names and column order must also match."""
    actual_rows, expected_rows = (
        _to_multiset(rows(side) if isinstance(side, DataFrame) else side)
        for side in (actual, expected)
    )
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if extra or missing:
        raise AssertionError(
            f"{extra.total()} unexpected and {missing.total()} missing of {expected_rows.total()} rows\n"
            f"unexpected: {[dict(row) for row in sorted(extra, key=repr)[:2]]}\n"
            f"missing: {[dict(row) for row in sorted(missing, key=repr)[:2]]}"
        )
