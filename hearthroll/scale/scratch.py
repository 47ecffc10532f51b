"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hearthroll.scale.parallel import is_single_machine
from hearthroll.storage import Location

_scoped_folders: ContextVar[list[Location]] = ContextVar("made_in_scope")
_compression: ContextVar[str | None] = ContextVar("compression", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthroll-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a checkpoint subfolder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = new_scratch_path(spark, prefix)
    location = Location(spark, folder)
    location.create_temporary_folder()
    _scoped_folders.get([]).append(location)
    return folder


@contextmanager
def scratch_scope(compression: str | None = None) -> Iterator[None]:
    """Delete the temporary folders created in this block or decorated function on exit.

    Intended for jobs that publish their results: DataFrames that read those folders must not be used after the
    block exits. Tables materialized in the scope use ``compression``, which defaults to the codec of the enclosing
    scope or the session.
    """
    temp_folders: list[Location] = []
    folders_token = _scoped_folders.set(temp_folders)
    compression_token = _compression.set(compression or _compression.get())
    try:
        yield
    finally:
        _scoped_folders.reset(folders_token)
        _compression.reset(compression_token)
        for location in temp_folders:
            location.release_temporary_folder()


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the DataFrame to a temporary Parquet table in shared storage and read it back.

    Unlike caching, this survives executor loss, truncates lineage, allows column pruning on each read, and gives
    the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_temp_folder(spark, prefix)}/rows"
    df.write.partitionBy(*partition_by).parquet(path, compression=_compression.get())
    return spark.read.schema(df.schema).parquet(path)
