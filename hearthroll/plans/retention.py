"""Data retention: purge departed clients from the stored exports and referrals.

A client has departed if they appear in the archive, but not in the current export or any export on or after the cutoff.

The first purge initializes the store with only the retained rows. Each later purge reads the store itself and commits
the remaining rows as a new run. Hearthroll never deletes files written by earlier runs: their folders still contain
the purged rows until your retention job expires them. `folders_to_expire` lists these folders, and every purge logs a
warning for each until it is deleted.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame

from hearthroll.functions.sql import with_columns, literal, aggregate_by, union_all
from hearthroll.operators.referrals import REFERRAL_CLIENT_ID
from hearthroll.scale.joins import lookup_join
from hearthroll.scale.scratch import materialize, scratch_scope
from hearthroll.sinks.publication import Publication
from hearthroll.sources.tables import Tables

log = logging.getLogger(__name__)

# Maps each table containing personal data to the SQL expression for a row's client id.
CLIENT_ID_EXPR_BY_TABLE = {
    "enrollment_archive": "client_id",
    "legal_referrals": REFERRAL_CLIENT_ID,
}


@scratch_scope()
def purge_departed(tables: Tables, store_dir: str, cutoff: date) -> Publication:
    """Remove departed clients' rows from both stored tables. A new store is initialized from ``tables``.

    Table schemas are preserved. ``removed`` counts the purged rows and clients, and ``ledger`` records those counts
    for every purge, by ``purge_no`` and ``cutoff``. All datasets are committed atomically, so restarting an interrupted
    run neither loses nor duplicates rows. An existing store with no departed clients is left unchanged.
    """
    store = Publication(tables.spark, store_dir)
    sources = (
        read_stored_tables(store)
        if store.names
        else {name: tables.as_stored(name) for name in CLIENT_ID_EXPR_BY_TABLE}
    )
    departed_df = materialize(
        find_expired_clients(sources["enrollment_archive"], tables.enrollments, cutoff),
        "departed",
    )
    if not store.names or not departed_df.isEmpty():
        _publish_purged_tables(store, sources, departed_df, cutoff)
    for folder in folders_to_expire(store):
        log.warning(
            "%s is superseded, but may hold personal data of departed clients until it is expired",
            folder,
        )
    return store


def find_expired_clients(
    archive: DataFrame, enrollments: DataFrame, cutoff: date
) -> DataFrame:
    """Return each ``client_id`` found only in exports before the cutoff. Superseded export versions are included."""
    activity_df = union_all(
        archive.selectExpr(
            "client_id", f"export_date >= {literal(cutoff)} AS is_recent"
        ),
        enrollments.selectExpr("client_id", "true AS is_recent"),
    )
    clients_df = aggregate_by(
        activity_df.filter("client_id IS NOT NULL"),
        ["client_id"],
        is_recent="bool_or(is_recent)",
    )
    return clients_df.filter("NOT is_recent").select("client_id")


def folders_to_expire(store: Publication) -> list[str]:
    """List the store's superseded run folders. Once they are deleted, no file in the store contains a purged row."""
    return store.superseded_runs()


def read_stored_tables(store: Publication) -> dict[str, DataFrame]:
    """Read a store's tables, keyed by the names that `Tables` accepts."""
    return {name: store.read(name) for name in CLIENT_ID_EXPR_BY_TABLE}


def build_inventory(store: Publication) -> DataFrame:
    """Count the ``copies`` of each stored row, grouped by table, ``src_row`` and client id."""
    row_key_dfs = (
        df.selectExpr(
            f"'{name}' AS table_name",
            "src_row",
            f"{CLIENT_ID_EXPR_BY_TABLE[name]} AS client_id",
        )
        for name, df in read_stored_tables(store).items()
    )
    return aggregate_by(
        union_all(*row_key_dfs),
        ["table_name", "src_row", "client_id"],
        copies="count(*)",
    )


def _publish_purged_tables(
    store: Publication,
    sources: dict[str, DataFrame],
    departed_df: DataFrame,
    cutoff: date,
) -> None:
    flags_df = departed_df.selectExpr("client_id AS _client", "true AS _departed")
    keyed_tables = {
        name: with_columns(df, _client=CLIENT_ID_EXPR_BY_TABLE[name])
        for name, df in sources.items()
    }
    flagged_tables = {
        name: lookup_join(df, flags_df, ["_client"])
        for name, df in keyed_tables.items()
    }
    retained_tables = {
        name: df.filter("_departed IS NULL").drop("_client", "_departed")
        for name, df in flagged_tables.items()
    }

    count_exprs = (
        "count(*) AS removed_rows",
        "count(DISTINCT _client) AS removed_clients",
    )
    per_table_counts = (
        df.filter("_departed").selectExpr(f"'{name}' AS table_name", *count_exprs)
        for name, df in flagged_tables.items()
    )
    removed_counts_df = materialize(union_all(*per_table_counts), "removed")
    purge_no = store.notes.get("purge_no", 0) + 1
    ledger_df = removed_counts_df.selectExpr(
        f"{purge_no} AS purge_no", f"{literal(cutoff)} AS cutoff", "*"
    )
    if "ledger" in store.names:
        ledger_df = store.read("ledger").unionByName(ledger_df)
    store.publish(
        {**retained_tables, "removed": removed_counts_df, "ledger": ledger_df},
        cutoff=cutoff.isoformat(),
        purge_no=purge_no,
    )
