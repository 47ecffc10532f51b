"""Helpers for choosing task parallelism and running Spark actions concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for stages that Spark cannot size adaptively.

    In local mode, more tasks than cores only add files and overhead. A cluster may scale up, so it uses the larger
    of the default parallelism and the configured number of shuffle partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently in the caller's context. Return results or raise the first failure."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
