"""Disclosure control for released data: keyed pseudonymization of ids and suppression of rare quasi-identifiers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, sha2, unhex

from hearthroll.errors import InputError
from hearthroll.functions.sql import with_columns, over, aggregate_by
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize

MIN_SECRET_BYTES = 16

# Attributes that could be used to re-identify a client. They are suppressed from last to first.
QUASI_IDENTIFIERS = {
    "program_name": "program_name",
    "begin_year": "year(begin_date)",
    "household": "IF(family_members >= 1, least(family_members, 3), NULL)",
}


def hmac_sha256(spark: SparkSession, column: str, secret: bytes) -> Column:
    """Return the hex HMAC-SHA256 (RFC 2104) of a column cast to string. Ids cannot be brute-forced without the secret.

    The key is passed as a row of data rather than a literal, so it never appears in printed or logged query plans.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise InputError(f"The secret must have at least {MIN_SECRET_BYTES} bytes")
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )

    def hash_with_key(pad_byte: int, message: Column) -> Column:
        padded_key = spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ pad_byte for byte in key)]})
        )
        return sha2(concat(padded_key.scalar(), message), 256)

    return hash_with_key(
        0x5C, unhex(hash_with_key(0x36, col(column).cast("string").cast("binary")))
    )


def suppress_quasi_identifiers(survivors: DataFrame, min_clients: int) -> DataFrame:
    """Null out the fewest `QUASI_IDENTIFIERS` needed to put each row in a group of at least ``min_clients`` (k-anonymity).

    Rows in undersized groups have one more attribute suppressed and are regrouped among themselves. ``hidden_traits``
    counts the suppressed attributes. It is null if the group is still too small with all of them suppressed; those rows
    must be withheld. Pass a materialized table with one row per client and program. Row counts then equal client counts
    as long as the program is unsuppressed, so suppression can be decided from the group counts alone.
    """
    columns = list(QUASI_IDENTIFIERS)
    groups = with_columns(
        aggregate_by(survivors, columns, clients="count(*)"), hidden_traits="int(NULL)"
    )
    for num_suppressed in range(len(columns)):
        group_size = f"sum(IF(hidden_traits IS NULL, clients, 0)) {over(columns[: len(columns) - num_suppressed])}"
        groups = with_columns(
            groups,
            hidden_traits=f"coalesce(hidden_traits, IF({group_size} >= {min_clients:d}, {num_suppressed}, NULL))",
        )
    annotated = lookup_join(
        survivors, materialize(groups.drop("clients"), "cells"), columns, ["client_id"]
    )

    remaining_clients = (
        annotated.filter("hidden_traits IS NULL").select("client_id").distinct().count()
    )
    if remaining_clients >= min_clients:
        annotated = annotated.fillna({"hidden_traits": len(columns)})
    mask_exprs = {
        column: f"IF(hidden_traits < {len(columns) - i}, {column}, NULL)"
        for i, column in enumerate(columns)
    }
    return with_columns(annotated, **mask_exprs)
