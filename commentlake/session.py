"""SparkSession setup for the CLI, and helpers for working with any session."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recommended tuning for the jobs. Results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    return (
        SparkSession.builder.appName("commentlake")
        .config(map=RECOMMENDED_SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def observe_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Return an observed copy of ``df`` and the observation that holds ``metrics`` once that copy is written.

    In Spark 4.1, registering an observation makes a session unserializable, which breaks every MLlib model fitted in it
    afterwards. To avoid this, the DataFrame is observed in a cloned session.
    """
    spark = df.sparkSession
    observation = Observation()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_jdf = dataset_class.ofRows(
        spark._jsparkSession.cloneSession(), df._jdf.queryExecution().analyzed()
    )
    return DataFrame(cloned_jdf, spark).observe(observation, *metrics), observation


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
