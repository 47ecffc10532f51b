"""List all files in a directory tree, in parallel on the executors.

Spark's built-in listing skips empty files and names that start with '.' or '_'. Failed uploads and accidental copies
produce exactly those files, so this module queries the file system directly. No file is opened.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from hearthroll.errors import InputError
from hearthroll.scale.parallel import task_count
from hearthroll.storage import Location

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {
        "top": pa.string(),
        "folder": pa.string(),
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "file_uri": pa.string(),
    }
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every file at ``<root>/<top>/<folder>/<file_name>`` with its size, UTC modification time and ``file_uri``.

    ``folder`` is the path between the top-level folder and the file, so it may be empty or contain slashes.
    """
    location = Location(spark, root)
    if not location.exists():
        raise InputError(f"There is no folder {root}")
    top_folders = spark.range(1, numPartitions=1).mapInArrow(
        partial(_list_top_folders, location.uri()), "top string"
    )
    output_schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    return top_folders.repartition(task_count(spark), "top").mapInArrow(
        partial(_list_files_recursively, location.uri()), output_schema
    )


def _list_top_folders(
    uri: str, _: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    names = [
        entry.base_name
        for entry in fs.get_file_info(FileSelector(root))
        if entry.type == FileType.Directory
    ]
    yield pa.record_batch({"top": pa.array(names, pa.string())})


def _list_files_recursively(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for top_folder in (name for batch in batches for name in batch["top"].to_pylist()):
        prefix = f"{root.rstrip('/')}/{top_folder}/"
        rows = []
        for entry in fs.get_file_info(
            FileSelector(prefix[:-1], allow_not_found=True, recursive=True)
        ):
            if entry.is_file:
                path = entry.path.removeprefix(prefix)
                values = (
                    top_folder,
                    path.rpartition("/")[0],
                    entry.base_name,
                    entry.mtime,
                    entry.size,
                )
                rows.append(
                    dict(
                        zip(
                            _LISTING_SCHEMA.names,
                            (*values, f"{uri}/{quote(f'{top_folder}/{path}')}"),
                            strict=True,
                        )
                    )
                )
        yield pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)
