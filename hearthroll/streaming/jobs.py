"""Base classes and shared helpers for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthroll.scale.parallel import task_count
from hearthroll.scale.scratch import scratch_scope
from hearthroll.streaming.upserts import UpsertTable

# State never expires, so store it in RocksDB rather than on the heap, unless the session already sets a provider.
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the settings a query copies at startup. Its state partition count is fixed from then on."""
    partitions_key = "spark.sql.shuffle.partitions"
    original_partitions = spark.conf.get(partitions_key)
    unset = {
        key: value
        for key, value in ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    defaults = unset if STATE_PROVIDER in unset else {}
    for key, value in (
        defaults | {partitions_key: min(int(original_partitions), task_count(spark))}
    ).items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(partitions_key, original_partitions)
        for key in defaults:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for a streaming job that stores its output and checkpoint under ``output_dir``."""

    def __init__(self, stream: DataFrame, output_dir: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.output_dir = output_dir

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the writer for the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job, with a trigger such as ``processingTime="5 minutes"``."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.output_dir}/_checkpoint"
        )
        with _stream_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the `result`."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.stream.schema)


class AppendJob(StreamJob):
    """Appends each row of the stream to a Parquet table exactly once."""

    def __init__(
        self, stream: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(stream, output_dir)
        self._path = f"{output_dir}/rows"
        self._partition_by = partition_by

    def _writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.format("parquet")
            .option("path", self._path)
            .partitionBy(*self._partition_by)
        )

    def result(self) -> DataFrame:
        """Return all rows appended so far."""
        return self.spark.read.schema(self.stream.schema).parquet(self._path)


class UpsertJob(StreamJob):
    """Upserts the updated groups of a streaming aggregation, applying ``finish`` to each micro-batch first."""

    def __init__(
        self,
        aggregation: DataFrame,
        key: Sequence[str],
        output_dir: str,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(aggregation, output_dir)
        self._key = key
        self._finish = finish

    def _writer(self) -> DataStreamWriter:
        table = UpsertTable(self.spark, self.output_dir, self._key)

        @scratch_scope()
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # A replayed batch must still be executed, or the aggregation state is not updated.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.upsert(self._finish(batch_df), batch_id)

        return self.stream.writeStream.outputMode("update").foreachBatch(upsert_batch)

    def result(self) -> DataFrame:
        """Return the current contents of the output table."""
        table = UpsertTable(self.spark, self.output_dir, self._key)
        return self._finish(self._no_rows()) if table.is_empty else table.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task. Each
    Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
