"""How the operators name documents, keep their intermediate results, and bring findings back to the rows."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from hearthroll.functions.sql import aggregate_by
from hearthroll.llm.arrays import Batches, columns_to_numpy
from hearthroll.scale.joins import estimated_bytes, null_safe_join
from hearthroll.scale.scratch import scratch_scope, create_temp_folder

# Ids may be null or repeat, so findings are filed under the id together with a hash of id and text.
DOC_KEY_COLUMNS = ["doc_id", "doc_key"]

# For steps that work on characters. Spark lets a string hold any bytes.
VALID_TEXT = "make_valid_utf8(string(text))"

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
COMPRESSION = "zstd"
REPARTITION_BYTES_RANGE = range(1 << 20, 256 << 20)
BUCKETS_PER_PARTITION = 8


def _doc_key_exprs() -> list[Column]:
    doc_id = col("doc_id").cast("long")
    return [
        doc_id.alias("doc_id"),
        xxhash64(doc_id, col("text").cast("string")).alias("doc_key"),
    ]


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Deal out a table that is one modest file, which would otherwise keep a single core busy."""
    if estimated_bytes(rows) in REPARTITION_BYTES_RANGE and len(rows.inputFiles()) == 1:
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def texts_of(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``doc_key`` and ``text``, with null read as empty."""
    return repartition_small_input(docs).select(
        *_doc_key_exprs(), coalesce(col("text").cast("string"), lit("")).alias("text")
    )


def sort_for_determinism(texts: DataFrame) -> DataFrame:
    """Fix the order within each partition, for a step that combines neighbouring rows before a shuffle.

    A task that is run again after an executor is lost then sends every reducer just what it sent the first time.
    """
    return texts.sortWithinPartitions("doc_key")


def bucket_count(texts: DataFrame, bytes_per_bucket: int) -> int:
    """Enough buckets that each stands for at most so many bytes of ``text``, and that all partitions get several."""
    size = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(size // bytes_per_bucket, BUCKETS_PER_PARTITION * partitions)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings to their documents. Each input row is packed into the struct ``doc``, so no name can clash."""
    return null_safe_join(
        docs.select(struct("*").alias("doc"), *_doc_key_exprs()),
        findings,
        DOC_KEY_COLUMNS,
        how,
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The input rows, unchanged, except those of the rejected documents."""
    return join_findings(
        docs, rejected.select(*DOC_KEY_COLUMNS).distinct(), "left_anti"
    ).select("doc.*")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with the code of its classes, which executors may not have."""

    class WithCode:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(WithCode())


def sum_partition_counts(
    rows: DataFrame, count: Callable[[Batches], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """The sum of all the arrays of ``size`` counts that ``count`` yields over the partitions of the rows."""

    def filled_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = sum(count(batches), np.zeros(size, np.int64)).astype(np.int64)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "n": counts[counts != 0]}
        )

    summed = aggregate_by(
        rows.mapInArrow(filled_cells, "cell long, n long"), ["cell"], n="sum(n)"
    )
    return np.bincount(
        *columns_to_numpy(summed.toArrow(), "cell", "n"), minlength=size
    ).astype(float)


@contextmanager
def lean_disk(spark: SparkSession) -> Iterator[None]:
    """Let a job of many steps use the disk of its largest step, not of all together.

    Within the block, a step's shuffle files go as soon as the step is stored. The stored steps go when it ends.
    """
    before = {key: spark.conf.get(key) for key in SHUFFLE_CLEANUP_CONF}
    try:
        for key, value in SHUFFLE_CLEANUP_CONF.items():
            spark.conf.set(key, value)
        with scratch_scope(COMPRESSION):
            yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def distilled(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function that boils a large frame down to a small one.

    It runs at once, with `lean_disk`, and only its result stays in the shared checkpoint folder.
    """

    @wraps(build)
    def run(frame: DataFrame, *args, **options) -> DataFrame:
        spark = frame.sparkSession
        path = f"{create_temp_folder(spark, build.__name__.strip('_'))}/rows"
        with lean_disk(spark):
            result = build(frame, *args, **options)
            result.write.parquet(path, compression=COMPRESSION)
        return spark.read.schema(result.schema).parquet(path)

    return run
