"""Schemas and readers for the input tables. Each table is a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

COMMENT_COLUMNS = (
    "video_id",
    "author",
    "text",
    "like_count",
    "published_at",
    "fetched_at",
    "view_count",
)
COUNT_COLUMNS = ("like_count", "view_count")
COMMENT_SCHEMA = ", ".join(
    f"{name} {'bigint' if name in COUNT_COLUMNS else 'string'}"
    for name in COMMENT_COLUMNS
)

SCHEMAS = {
    "raw_comments": f"row_id bigint, file_id bigint, {COMMENT_SCHEMA}",
    "snapshot_files": "file_id bigint, file_path string, modified_at timestamp",
    "inbox_files": "inbox_id bigint, file_name string, modified_at timestamp, file_text string",
    "search_runs": (
        "run_id bigint, keyword string, started_at timestamp, max_comments int, "
        "hits array<struct<id: struct<kind: string, video_id: string>>>"
    ),
    "thread_pages": (
        "page_id bigint, run_id bigint, video_id string, page_token string, received_at timestamp, body string"
    ),
    "statistics_pages": (
        "response_id bigint, run_id bigint, received_at timestamp, "
        "entries array<struct<id: string, stats: struct<view_count: string, like_count: string>>>"
    ),
    "video_catalog": "video_id string, channel string, title string, description string, published_at timestamp",
    "typed_texts": "text_id bigint, submitted_at timestamp, text string",
    "stop_words": "word string, list_name string",
    "noun_lemmas": "word string, lemma string",
    "emoji_ranges": "first_code bigint, last_code bigint",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns that are missing from ``df``."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"The input lacks these columns: {', '.join(missing)}"
        )


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession, landing: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from the ``landing`` folder using the declared schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def with_row_origin(df: DataFrame) -> DataFrame:
    """Add ``origin`` to a Parquet scan or stream: a stable row ID that distinguishes even duplicate rows."""
    return df.selectExpr(
        "*",
        "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row) AS origin",
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if its input splits would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df
