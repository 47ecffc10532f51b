"""Logging of job results and of data quality findings in the input files."""

import logging

from pyspark.sql import DataFrame

from hearthroll.functions.sql import aggregate_by
from hearthroll.sinks.publication import Publication

log = logging.getLogger(__name__)


def log_findings(publication: Publication) -> None:
    """Log one warning per finding type, with its count, an example and the path to the published ``findings``."""
    example_expr = "min(concat_ws(' ', 'drop', drop_id, folder, file_name, detail))"
    for summary in aggregate_by(
        publication.read("findings"),
        ["finding"],
        cases="count(*)",
        example=example_expr,
    ).collect():
        log.warning(
            "%d x %s, as in: %s. See %s",
            summary.cases,
            summary.finding,
            summary.example,
            publication.path("findings"),
        )


def log_messages(messages: DataFrame) -> None:
    """Log a run's messages, ordered by kind and then by descending row count.

    The sort is range-partitioned and results are fetched one partition at a time, so neither a single task nor the
    driver has to hold every message in memory.
    """
    sorted_df = messages.orderBy("kind", messages.row_count.desc(), "subject")
    for entry in sorted_df.select("level", "message").toLocalIterator():
        log.log(
            logging.getLevelNamesMapping()[entry.level.upper()], "%s", entry.message
        )
