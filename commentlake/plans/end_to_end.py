"""Resumable pipeline from API responses in the landing folder to per-video statistics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from commentlake.lexicon import Lexicon
from commentlake.operators.filters import filter_dated
from commentlake.operators.insights import video_stats
from commentlake.operators.preprocess import add_sentiment_labels, preprocess
from commentlake.plans.ingestion import ingest_runs, stored_comments
from commentlake.sources import storage
from commentlake.sources.batches import BatchStore

log = logging.getLogger(__name__)


def run_video_stats_pipeline(
    spark: SparkSession, landing: str, folder: str, lexicon: Lexicon
) -> DataFrame:
    """Write the ``raw``, ``processed`` and ``video_stats`` stages to ``folder``, each reading the previous output.

    When rerun on the same folder, the job resumes at the first incomplete stage.
    """
    raw_store = BatchStore(spark, f"{folder}/raw")
    if not raw_store.batches():
        ingest_runs(spark, landing, raw_store.root, with_snapshots=False)
    raw = stored_comments(spark, raw_store.root)
    processed = _run_stage(
        spark,
        f"{folder}/processed",
        lambda: preprocess(raw, lexicon, order="run_id, row_no"),
    )
    return _run_stage(
        spark,
        f"{folder}/video_stats",
        lambda: video_stats(filter_dated(add_sentiment_labels(processed))),
    )


def _run_stage(
    spark: SparkSession, output_path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    if storage.exists(spark, output_path):
        log.info("Skipping %s, which is finished", output_path)
        return spark.read.parquet(output_path)
    return storage.write_table_atomically(build(), output_path)
