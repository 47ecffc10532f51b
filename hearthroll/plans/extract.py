"""Pseudonymized extract for external analysts: names removed, ids tokenized and rare quasi-identifiers suppressed."""

import logging

from hearthroll.analytics.disclosure import (
    QUASI_IDENTIFIERS,
    suppress_quasi_identifiers,
    hmac_sha256,
)
from hearthroll.config import ReportConfig
from hearthroll.functions.indicators import is_overdue
from hearthroll.functions.sql import with_columns
from hearthroll.operators.dedup import survivors
from hearthroll.operators.referrals import approved_clients, mark_legal_assistance
from hearthroll.operators.report import with_contact_gap, with_housed_status
from hearthroll.scale.scratch import materialize, scratch_scope
from hearthroll.sinks.publication import Publication
from hearthroll.sources.tables import Tables

log = logging.getLogger(__name__)

MIN_CLIENTS = 11
OUTCOME_COLUMNS = ("housed_status", "legal_assistance", "overdue")


@scratch_scope()
def publish_extract(
    tables: Tables,
    output_dir: str,
    config: ReportConfig,
    secret: bytes,
    min_clients: int = MIN_CLIENTS,
) -> Publication:
    """Publish a pseudonymized ``extract`` to ``<output_dir>/report_date=<date>``, replacing the entire partition.

    The extract has one row per deduplicated enrollment with a client id, excluding fully suppressed rows; ``counts``
    reports how many were ``released`` and ``withheld``. Extracts can be joined on token only if they share a secret.
    Rows are partitioned and sorted by token, since row order and file placement could otherwise leak information about
    ids and suppressed quasi-identifiers.
    """
    token = hmac_sha256(tables.spark, "client_id", secret)
    df = survivors(tables.enrollments.filter("client_id IS NOT NULL"))
    df = with_columns(
        with_housed_status(with_contact_gap(df, config)),
        overdue=is_overdue(config),
        **QUASI_IDENTIFIERS
    )
    df = mark_legal_assistance(
        df, approved_clients(tables.referrals), tables.enrollments
    )
    df = suppress_quasi_identifiers(
        materialize(
            df.select("client_id", *QUASI_IDENTIFIERS, *OUTCOME_COLUMNS), "traits"
        ),
        min_clients,
    )

    released_df = df.filter("hidden_traits IS NOT NULL")
    extract_df = released_df.select(
        token.alias("client_token"),
        *QUASI_IDENTIFIERS,
        "hidden_traits",
        *OUTCOME_COLUMNS
    )
    datasets = {
        "extract": extract_df.repartition("client_token").sortWithinPartitions(
            *extract_df.columns
        ),
        "counts": df.selectExpr(
            "count(hidden_traits) AS released",
            "count_if(hidden_traits IS NULL) AS withheld",
        ),
    }
    publication = Publication.of_date(tables.spark, output_dir, config.report_date)
    publication.publish(datasets, min_clients=min_clients)
    log.info("Released %d rows and withheld %d", *publication.read("counts").first())
    return publication
