"""Helpers for writing DataFrame transformations with SQL expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_NEEDS_ESCAPE = re.compile(r"[^ -~]|['\\$]")


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Strings are fully escaped, so rule file values are safe to embed."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + _NEEDS_ESCAPE.sub(lambda match: _escape(match[0]), value) + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, Mapping):
        return f"named_struct({literals(part for entry in value.items() for part in entry)})"
    return f"array({literals(value)})"


def literals(values: Iterable[object]) -> str:
    """Render values as comma-separated SQL literals, e.g. for ``IN (...)``."""
    return ", ".join(literal(value) for value in values)


def _escape(char: str) -> str:
    return "".join(
        f"\\u{code_unit}" for code_unit in char.encode("utf-16-be").hex(" ", 2).split()
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; an empty input evaluates to false."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; an empty input evaluates to true."""
    return "(" + (" AND ".join(conditions) or "true") + ")"


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return df.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate_by(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the given columns and compute named aggregates."""
    return df.groupBy(*by).agg(
        *(expr(f"{expression} AS {name}") for name, expression in aggregates.items())
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def over(partition_by: Sequence[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause for a window function."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} {f'ORDER BY {order_by}' if order_by else ''} {frame})"


def labels_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the non-empty labels whose condition is true, preserving input order."""
    label_exprs = [
        f"IF({condition}, {literal(label)}, '')"
        for label, condition in conditions.items()
    ]
    return f"array_remove(array({', '.join(label_exprs) or literal('')}), '')"
