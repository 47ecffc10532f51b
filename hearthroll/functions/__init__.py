"""Spark SQL expression builders for the report's scalar logic.

Each function takes column names or SQL expressions and returns a SQL string for ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. The expressions use only built-in functions, never fail on malformed values, and
return the same results in any session time zone, with ANSI mode on or off.
"""
