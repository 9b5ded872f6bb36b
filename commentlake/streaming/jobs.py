"""Streaming jobs. Each ``start_`` function takes a streaming DataFrame and returns the running query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentlake.functions.times import utc_date
from commentlake.lexicon import Lexicon
from commentlake.ml.models import load_model
from commentlake.operators import dedup
from commentlake.operators.filters import filter_dated
from commentlake.operators.preprocess import clean_comments, add_sentiment_labels
from commentlake.plans.ingestion import add_pages, page_comments
from commentlake.plans.prediction import verdicts
from commentlake.sources.batches import AppendedTable, Batch, BatchStore, MergedTable
from commentlake.sources.tables import with_row_origin
from commentlake.streaming.sightings import deduplicate_stream
from commentlake.streaming.sinks import append_to_parquet, write_batches

_CLEANED_SCHEMA = (
    "row_id bigint, file_id bigint, video_id string, like_count bigint, published_at timestamp, cleaned_text string, "
    "sentiment string"
)


def start_page_flattening(
    thread_pages: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Flatten pages into comments, skipping duplicate pages however late they arrive, and quarantine failed pages.

    ``thread_pages`` must be a Parquet file stream.
    """
    return write_batches(with_row_origin(thread_pages), output, add_pages, every)


def read_page_comments(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_page_flattening`."""
    return page_comments(BatchStore(spark, output)).read()


def start_cleaning(
    raw: DataFrame, output: str, lexicon: Lexicon, every: str | None = None
) -> StreamingQuery:
    """Clean and label comments, and append those with non-empty cleaned text to the Parquet table ``output``."""
    columns = (
        "row_id",
        "file_id",
        "video_id",
        "like_count",
        "published_at",
        "cleaned_text",
        "sentiment",
    )
    return append_to_parquet(
        add_sentiment_labels(clean_comments(raw, lexicon)).selectExpr(*columns),
        output,
        every,
    )


def read_cleaned_comments(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_cleaning`."""
    return spark.read.schema(_CLEANED_SCHEMA).parquet(output)


def start_text_dedup(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream by text, storing the first occurrence of each.

    The stateful operator tracks SHA-256 digests and emits the new ones, while the texts bypass it. In the sink, a
    single aggregation deduplicates the texts (with map-side partial aggregation) and matches them to the new digests.
    """

    def append_new_texts(store: BatchStore, batch: Batch, batch_df: DataFrame) -> None:
        first_row = F.expr("min_by(struct(text, row_id, video_id), row_id) AS first")
        flagged = batch_df.groupBy("digest").agg(
            first_row, F.expr("any(text IS NULL) AS is_new")
        )
        batch.write({"texts": flagged.filter("is_new").select("first.*")})
        _deduplicated_texts_table(store).compact(batch)

    texts = raw.filter("text IS NOT NULL").selectExpr(
        f"{dedup.TEXT_DIGEST} AS digest", "text", "row_id", "video_id"
    )
    new_digests = deduplicate_stream(texts.select("digest", "row_id"), "digest").select(
        "digest"
    )
    return write_batches(
        texts.unionByName(new_digests, allowMissingColumns=True),
        output,
        append_new_texts,
        every,
    )


def read_deduplicated_texts(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_text_dedup`."""
    return _deduplicated_texts_table(BatchStore(spark, output)).read()


def start_latest_comments(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the most recently fetched version of each comment. The output table is the only state."""

    def upsert(store: BatchStore, batch: Batch, versions: DataFrame) -> None:
        _latest_comments_table(store).upsert(batch, versions)

    return write_batches(dedup.to_versions(raw), output, upsert, every)


def read_latest_comments(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_latest_comments`."""
    return _latest_comments_table(BatchStore(spark, output)).read()


def start_daily_sentiment(
    raw: DataFrame, output: str, lexicon: Lexicon, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts of distinct comments by publish date and sentiment.

    The deduplication state is keyed by each comment's SHA-256 digest, so its size does not depend on text length.
    """

    def update_counts(store: BatchStore, batch: Batch, new_comments: DataFrame) -> None:
        counts = new_comments.selectExpr("published_day", "sentiment", "1L AS comments")
        grouped = counts.unionByName(read_daily_sentiment(store.spark, output)).groupBy(
            "published_day", "sentiment"
        )
        # Repartition so only the final sums go to one task. With coalesce, it would build a hash table per shuffle partition.
        batch.write(
            {"counts": grouped.agg(F.expr("sum(comments) AS comments")).repartition(1)}
        )

    with_digest = raw.selectExpr("*", f"{dedup.COMMENT_DIGEST} AS digest")
    comments = filter_dated(
        add_sentiment_labels(clean_comments(with_digest, lexicon))
    ).selectExpr("digest", f"{utc_date('published_at')} AS published_day", "sentiment")
    return write_batches(
        deduplicate_stream(comments, "digest"), output, update_counts, every
    )


def read_daily_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_daily_sentiment`."""
    store = BatchStore(spark, output)
    return store.read(
        "counts",
        "published_day date, sentiment string, comments bigint",
        store.batches()[-1:],
    )


def start_verdicts(
    typed_texts: DataFrame,
    output: str,
    lexicon: Lexicon,
    model_root: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score non-blank submitted texts with the saved model and append predictions to the Parquet table ``output``."""
    model = load_model(typed_texts.sparkSession, model_root, lexicon)
    return append_to_parquet(
        verdicts(typed_texts, lexicon, model).drop("method"), output, every
    )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by :func:`start_verdicts`."""
    return spark.read.schema(
        "text_id bigint, cleaned_text string, sentiment string, confidence double"
    ).parquet(output)


def _deduplicated_texts_table(store: BatchStore) -> AppendedTable:
    return AppendedTable(store, "texts", "text string, row_id bigint, video_id string")


def _latest_comments_table(store: BatchStore) -> MergedTable:
    return MergedTable(store, dedup.VERSION_SCHEMA, dedup.latest)
