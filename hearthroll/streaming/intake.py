"""Streaming ingestion that decodes workbooks as they arrive."""

import logging
import threading
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthroll.functions.sql import with_columns
from hearthroll.scale.scratch import scratch_scope
from hearthroll.sources.files import get_candidate_workbooks
from hearthroll.sources.sheets import (
    IS_FILE_ROW,
    decode_cells,
    select_cell_rows,
    get_unreadable_files,
)
from hearthroll.streaming.inputs import update_arrival_journal, read_drop_folders_stream
from hearthroll.streaming.jobs import AppendJob

log = logging.getLogger(__name__)

LISTING_INTERVAL_SECONDS = 60


class WorkbookIntake(AppendJob):
    """A streaming job that decodes each new workbook exactly once.

    Cells, log entries and quarantined files are partitions of one table, so a micro-batch commits them atomically. An
    unreadable workbook is quarantined and never fails the stream.
    """

    def __init__(self, files: DataFrame, output_dir: str):
        partition_expr = f"CASE WHEN error IS NOT NULL THEN 'quarantine' WHEN {IS_FILE_ROW} THEN 'log' ELSE 'cells' END"
        super().__init__(
            with_columns(
                decode_cells(get_candidate_workbooks(files)), part=partition_expr
            ),
            output_dir,
            ["part"],
        )

    def result(self) -> DataFrame:
        """Return the ingestion log: one row per workbook with its ``readable`` flag, data row count and cell count."""
        files = with_columns(self._files(), readable="error IS NULL")
        return files.select(
            "file_id", "drop_id", "folder", "readable", "data_rows", "cell_count"
        )

    def cells(self) -> DataFrame:
        """Return the decoded cells of all readable workbooks."""
        return select_cell_rows(super().result().filter("part = 'cells'"))

    def quarantine(self) -> DataFrame:
        """Return the workbooks that failed to decode."""
        return get_unreadable_files(self._files())

    def _files(self) -> DataFrame:
        return super().result().filter("part != 'cells'")


class FolderIntake(WorkbookIntake):
    """A workbook ingestion job that polls ``<root>/<drop>/<folder>/`` for new files while it runs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        output_dir: str,
        every_seconds: float = LISTING_INTERVAL_SECONDS,
    ):
        self._root = root
        self._journal_dir = f"{output_dir}/arrivals"
        self._every_seconds = every_seconds
        super().__init__(
            read_drop_folders_stream(spark, root, self._journal_dir), output_dir
        )

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream. Polling stops when the query terminates."""
        query = super().start(**trigger)
        if "availableNow" not in trigger:
            poll_folders = inheritable_thread_target(self.spark)(self._follow)
            threading.Thread(
                target=poll_folders,
                args=[query],
                name=f"arrivals-{query.runId}",
                daemon=True,
            ).start()
        return query

    def _follow(self, query: StreamingQuery) -> None:
        # Stream failures reach the caller through the query handle, so suppress them in this thread.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(self._every_seconds):
                try:
                    with scratch_scope():
                        update_arrival_journal(
                            self.spark, self._root, self._journal_dir
                        )
                except Exception:
                    log.exception(
                        "Could not list %s; the next listing will pick up what it missed",
                        self._root,
                    )
