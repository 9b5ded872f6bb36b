"""Streaming deduplication that tolerates hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Emit one row per key in the micro-batch where the key first appears. Write the result in update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a key to one task, whereas an aggregation combines them
    map-side first. The aggregation tracks the timestamps of the first and last batch containing each key; the key is
    new while the two are equal. If a key column has a watermark, a key's state is evicted once the watermark passes it.
    """
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    return (
        stream_df.selectExpr("*", "current_timestamp() AS _batch_time")
        .groupBy(*key_cols)
        .agg(
            F.expr(f"min(struct({', '.join(value_cols)})) AS sighting"),
            F.expr("min(_batch_time) = max(_batch_time) AS is_new"),
        )
        .filter("is_new")
        .selectExpr(*key_cols, "sighting.*")
    )
