"""Input datasets shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from commentlake.lexicon import Lexicon, load_lexicon
from commentlake.operators.preprocess import add_sentiment_labels, preprocess
from commentlake.sources.tables import read_table

# Default as-of timestamp for the queries. None of them reads the system clock.
AS_OF = datetime(2026, 4, 29, 12, tzinfo=UTC)


def raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the rows of all raw snapshots."""
    return read_table(spark, sf_dir, "raw_comments")


def processed(
    spark: SparkSession, sf_dir: str, lexicon: Lexicon | None = None
) -> DataFrame:
    """Preprocess all snapshots together, returning one cleaned row per distinct text."""
    return preprocess(raw(spark, sf_dir), lexicon or load_lexicon(spark, sf_dir))


def load_processed_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess the raw comments, deduplicating within each snapshot."""
    return preprocess(
        raw(spark, sf_dir), load_lexicon(spark, sf_dir), within=["file_id"]
    )


def load_labelled_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the processed comments with their sentiment labels and publication timestamps."""
    return add_sentiment_labels(processed(spark, sf_dir))
