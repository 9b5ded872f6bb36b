"""Exactly-once sinks for the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from commentlake.sources.batches import Batch, BatchStore
from commentlake.sources.storage import temporary_tables

# Unbounded state needs RocksDB to grow beyond the heap, and changelog checkpointing to avoid a full upload per batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[BatchStore, Batch, DataFrame], None]


def append_to_parquet(
    stream_df: DataFrame, output: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``output``. The sink's metadata log hides files from uncommitted batches."""
    return (
        _build_stream_writer(stream_df, output, trigger_interval)
        .format("parquet")
        .start(output)
    )


def write_batches(
    stream_df: DataFrame,
    output: str,
    batch_writer: BatchWriter,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Write each micro-batch of new or updated rows to the store ``output`` exactly once, using ``batch_writer``."""

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        store = BatchStore(batch_df.sparkSession, output)
        batch_name = f"stream-{batch_id}"
        if store.holds(batch_name):
            # The query stopped after writing this batch but before committing it. Consume the rows to update its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_tables(), store.new_batch(batch_name) as batch:
            batch_writer(store, batch, batch_df)

    with _apply_state_store_settings(stream_df.sparkSession):
        return (
            _build_stream_writer(stream_df, output, trigger_interval)
            .outputMode("update")
            .foreachBatch(write_once)
            .start()
        )


def _build_stream_writer(
    stream_df: DataFrame, output: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", f"{output}/_checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any state store settings the user has not set. A streaming query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
