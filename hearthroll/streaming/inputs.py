"""Streaming sources: a landing folder, monitored drop folders, or a replay of a stored table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import new_scratch_path, create_temp_folder
from hearthroll.sources.files import list_drop_folders
from hearthroll.sources.tables import TABLE_FIELDS, Tables
from hearthroll.storage import Location

FILES_PER_BATCH = 1000


class LiveFolders(NamedTuple):
    """The directories where a recurring job reads new input and stores its output and checkpoint.

    Parquet files land in ``<landing_dir>/<table>``, and agencies' raw files in ``<landing_dir>/drops``.
    """

    landing_dir: str
    output_dir: str


class StreamIO:
    """The sources and output directory for one streaming run: live folders, or a replay into a scratch directory."""

    def __init__(self, tables: Tables, live: LiveFolders | None):
        self.tables = tables
        self.output_dir = (
            live.output_dir if live else new_scratch_path(tables.spark, "stream")
        )
        self._live = live

    def stream(self, table: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Return an input table as a streaming DataFrame."""
        if not self._live:
            return replay_table(self.tables, table, columns)
        if table == "export_files":
            root = f"{self._live.landing_dir}/drops"
            journal_dir = f"{self.output_dir}/arrivals"
            return read_drop_folders_stream(
                self.tables.spark, root, journal_dir
            ).select(*columns)
        return read_table_stream(
            self.tables.spark, table, f"{self._live.landing_dir}/{table}"
        ).select(*columns)


def read_table_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a landing folder using the input table's declared schema."""
    schema = ", ".join(f"{field.name} {field.type}" for field in TABLE_FIELDS[table])
    return (
        spark.readStream.schema(schema)
        .options(**_file_source_options(files_per_batch))
        .parquet(folder)
    )


def read_drop_folders_stream(
    spark: SparkSession,
    root: str,
    journal_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the listing of files in ``<root>/<drop>/<folder>/`` from the arrival journal.

    This call updates the journal once. `FolderIntake` also refreshes it periodically while its stream runs.
    """
    schema = update_arrival_journal(spark, root, journal_dir).schema
    return (
        spark.readStream.schema(schema)
        .options(**_file_source_options(files_per_batch))
        .parquet(journal_dir)
    )


def update_arrival_journal(
    spark: SparkSession, root: str, journal_dir: str
) -> DataFrame:
    """Append unrecorded files to the journal, regardless of age, size or name, and return the updated journal."""
    Location(spark, journal_dir).create_folder()
    listing_df = list_drop_folders(spark, root)
    journal_df = spark.read.schema(listing_df.schema).parquet(journal_dir)
    listing_df.join(journal_df, "file_id", "left_anti").hint("rebalance").write.mode(
        "append"
    ).parquet(journal_dir)
    return spark.read.schema(listing_df.schema).parquet(journal_dir)


def replay_table(
    tables: Tables, table: str, columns: Sequence[str] = ("*",), batches: int = 3
) -> DataFrame:
    """Replay columns of a stored input table as a stream of several micro-batches, as in a backfill.

    A table with enough files and a matching schema is streamed in place. Otherwise it is first split into temp files.
    """
    spark = tables.spark
    source_df = tables.read(table)
    folder = tables.exact_location(table)
    file_count = len(source_df.inputFiles())
    if folder is None or file_count < batches:
        folder = f"{create_temp_folder(spark, 'replay')}/{table}"
        file_count = _write_replay_files(
            source_df.select(*columns), folder, batches * task_count(spark)
        )
    source_options = _file_source_options(max(1, -(-file_count // batches)))
    return (
        spark.readStream.schema(source_df.schema)
        .options(**source_options)
        .parquet(folder)
        .select(*columns)
    )


def _write_replay_files(df: DataFrame, folder: str, target_file_count: int) -> int:
    """Write replay files and return their count. If ``received_at`` is present, they are streamed in that order."""
    has_received_at = "received_at" in df.columns
    if has_received_at:
        df.repartitionByRange(target_file_count, "received_at").write.parquet(folder)
    else:
        df.write.option(
            "maxRecordsPerFile", 1 + df.count() // target_file_count
        ).parquet(folder)
    part_files = [
        name
        for name in Location(df.sparkSession, folder).children()
        if name.startswith("part-")
    ]
    if has_received_at:
        for position, name in enumerate(part_files, 1):
            Location(df.sparkSession, f"{folder}/{name}").set_modified(seconds=position)
    return len(part_files)


def _file_source_options(files_per_batch: int) -> dict[str, str]:
    """Return file source options that limit the batch size and effectively disable ``maxFileAge``.

    By default the file source skips files over a week older than the newest, which could exclude copied files.
    """
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
