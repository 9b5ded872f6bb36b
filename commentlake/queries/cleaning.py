"""Queries that deduplicate, clean and label raw comments."""

from pyspark.sql import DataFrame, SparkSession

from commentlake.functions import text
from commentlake.functions.registry import register_sql_functions
from commentlake.functions.times import parse_time, utc_date
from commentlake.lexicon import load_lexicon
from commentlake.operators import dedup, preprocess
from commentlake.operators.ranking import top_n_per_group
from commentlake.plans import lemmas, preprocessing
from commentlake.queries.inputs import (
    load_labelled_comments,
    load_processed_snapshots,
    raw,
)
from commentlake.sources.storage import new_scratch_folder
from commentlake.sources.tables import read_table, ensure_parallelism, table_path


def parse_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each raw row's ``published_at`` and ``fetched_at`` as UTC timestamps; invalid values become null."""
    timestamp_exprs = [
        f"{parse_time(column)} AS {column}" for column in ("published_at", "fetched_at")
    ]
    parsed = raw(spark, sf_dir).selectExpr("row_id", *timestamp_exprs)
    return parsed.selectExpr("*", f"{utc_date('published_at')} AS published_day")


def dedup_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by text, returning the first row for each text with its occurrence count."""
    return dedup.deduplicate_with_counts(
        raw(spark, sf_dir).drop("published_at", "fetched_at", "view_count")
    )


def latest_comment_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate overlapping snapshots, keeping the most recently fetched version of each comment."""
    return dedup.get_latest_with_snapshot_counts(raw(spark, sf_dir))


def newest_comments_per_video(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 newest distinct comments per video."""
    return dedup.get_newest_per_video(raw(spark, sf_dir))


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each raw text: remove URLs, emoji, symbols and stop words, lowercase it and lemmatize nouns."""
    clean_expr = text.clean("text", load_lexicon(spark, sf_dir))
    return ensure_parallelism(raw(spark, sf_dir)).selectExpr(
        "row_id", f"{clean_expr} AS cleaned_text"
    )


def clean_text_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode HTML before cleaning each raw text, so that markup does not produce tokens such as "quot"."""
    decoded = ensure_parallelism(raw(spark, sf_dir)).selectExpr(
        "row_id", f"{text.decode_html('text')} AS plain_text"
    )
    return decoded.selectExpr(
        "*", f"{text.clean('plain_text', load_lexicon(spark, sf_dir))} AS cleaned_text"
    )


def comment_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tokens of each raw text with their cleaning outcome, for tuning the word lists."""
    return preprocess.explain_tokens(
        ensure_parallelism(raw(spark, sf_dir)), load_lexicon(spark, sf_dir)
    )


def derive_noun_lemmas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word retained by cleaning with its rule-based lemma and its lemma from the lookup table."""
    comments = ensure_parallelism(raw(spark, sf_dir).select("text"))
    root = new_scratch_folder(spark, "lemmas")
    return lemmas.derive_lemmas(comments, load_lexicon(spark, sf_dir), root)["words"]


def preprocess_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess all snapshots together into a new run folder and return the processed table."""
    source_path = table_path(sf_dir, "raw_comments")
    root = new_scratch_folder(spark, "processed")
    return preprocessing.preprocess_table(
        spark, source_path, root, load_lexicon(spark, sf_dir)
    ).comments


def preprocess_latest_snapshot(
    spark: SparkSession, sf_dir: str, keyword: str = "latest"
) -> DataFrame:
    """Preprocess the snapshot with the latest timestamp into a new run folder and return the processed table."""
    files = read_table(spark, sf_dir, "snapshot_files")
    root = new_scratch_folder(spark, "processed")
    run = preprocessing.preprocess_snapshot(
        files, raw(spark, sf_dir), root, load_lexicon(spark, sf_dir), keyword
    )
    return run.comments


def preprocess_each_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preprocess each snapshot in the backlog independently."""
    folder = new_scratch_folder(spark, "backlog")
    return preprocessing.preprocess_backlog(
        raw(spark, sf_dir), folder, load_lexicon(spark, sf_dir)
    )


def preprocess_drop_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that preprocessing loads, drops (by reason) and keeps for each snapshot."""
    return preprocess.count_dropped_rows(
        raw(spark, sf_dir), load_lexicon(spark, sf_dir)
    )


def processed_previews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of each processed snapshot with sentiment labels, for the file browser."""
    previews = preprocess.add_sentiment_labels(
        top_n_per_group(
            load_processed_snapshots(spark, sf_dir), ["file_id"], "row_id", 5
        )
    )
    return previews.select(
        "file_id", "place", "row_id", "video_id", "text", "cleaned_text", "sentiment"
    )


def label_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return processed comments with their sentiment and publication time, as input for dashboards and training."""
    columns = (
        "row_id",
        "video_id",
        "like_count",
        "view_count",
        "published_at",
        "cleaned_text",
        "score",
        "sentiment",
    )
    return load_labelled_comments(spark, sf_dir).select(*columns)


def sql_sentiment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all raw rows by sentiment in Spark SQL, using the registered functions."""
    register_sql_functions(spark, load_lexicon(spark, sf_dir))
    query = """
        WITH cleaned AS (SELECT clean_text(text) AS cleaned_text FROM {comments}),
             labelled AS (SELECT cleaned_text, sentiment(cleaned_text) AS sentiment FROM cleaned)
        SELECT sentiment, count(*) AS comments, count_if(cleaned_text = '') AS empty_comments
        FROM labelled
        GROUP BY sentiment"""
    return spark.sql(query, comments=ensure_parallelism(raw(spark, sf_dir)))
