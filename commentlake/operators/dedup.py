"""Deduplicate comment texts and reconcile comment versions across overlapping snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.times import parse_time
from commentlake.operators.ranking import first_per_group, top_n_per_group

# Comments have no ID, so these columns form the natural key, compared with null-safe equality.
COMMENT_KEY = ("video_id", "author", "text", "published_at")
COMMENT_DIGEST = f"unhex(sha2(to_json(array({', '.join(COMMENT_KEY)})), 256))"
TEXT_DIGEST = "unhex(sha2(text, 256))"

_VERSION_COLUMNS = (
    "row_id bigint, video_id string, author string, text string, published_at string, "
    "like_count bigint, view_count bigint"
)
VERSION_SCHEMA = f"{_VERSION_COLUMNS}, fetched_at timestamp"
HISTORY_SCHEMA = f"{_VERSION_COLUMNS}, first_fetched_at timestamp, last_fetched_at timestamp, sightings bigint"


def deduplicate_by_text(
    comments: DataFrame, group_columns: Sequence[str] = (), order: str = "row_id"
) -> DataFrame:
    """Keep the first row for each distinct non-null text, globally or per group of ``group_columns``."""
    return first_per_group(
        comments.filter("text IS NOT NULL"), [*group_columns, "text"], order
    )


def deduplicate_with_counts(comments: DataFrame) -> DataFrame:
    """Keep the first row for each distinct non-null text, with the text's occurrence count in ``copies``."""
    value_columns = [name for name in comments.columns if name != "text"]
    return (
        comments.filter("text IS NOT NULL")
        .groupBy(F.xxhash64("text"), "text")
        .agg(
            F.expr(f"min_by(struct({', '.join(value_columns)}), row_id) AS survivor"),
            F.expr("count(*) AS copies"),
        )
        .selectExpr(
            *(
                f"survivor.{name}" if name in value_columns else name
                for name in comments.columns
            ),
            "copies",
        )
    )


def to_versions(raw: DataFrame) -> DataFrame:
    """Convert raw rows to comment versions, parsing ``fetched_at`` as a timestamp."""
    fetched_at_expr = f"{parse_time('fetched_at')} AS fetched_at"
    return raw.selectExpr(
        "row_id", *COMMENT_KEY, "like_count", "view_count", fetched_at_expr
    )


def latest(comment_versions: DataFrame) -> DataFrame:
    """Return each comment's last fetched version. Invalid timestamps sort oldest; the highest ``row_id`` wins ties."""
    return first_per_group(
        comment_versions, COMMENT_KEY, "fetched_at DESC, row_id DESC"
    )


def get_latest_with_snapshot_counts(raw: DataFrame) -> DataFrame:
    """Return the latest version of each comment, with the number of ``snapshots`` that contain the comment.

    Version selection and file counting group by a digest of the comment key, so texts are shuffled at most once.
    """
    version = f"struct({parse_time('fetched_at')} AS fetched_at, row_id)"
    per_file = raw.groupBy(F.expr(f"{COMMENT_DIGEST} AS digest"), "file_id").agg(
        F.expr(f"max({version}) AS version")
    )
    latest_ids = per_file.groupBy("digest").agg(
        F.expr("max(version).row_id AS row_id"), F.expr("count(*) AS snapshots")
    )
    return to_versions(raw).join(latest_ids.drop("digest"), "row_id")


def to_histories(raw: DataFrame) -> DataFrame:
    """Convert each raw row to a comment history record with a single observation."""
    history_exprs = [
        "fetched_at AS first_fetched_at",
        "fetched_at AS last_fetched_at",
        "1L AS sightings",
    ]
    return to_versions(raw).selectExpr("* EXCEPT (fetched_at)", *history_exprs)


def merge_histories(comment_histories: DataFrame) -> DataFrame:
    """Merge histories into one row per comment: latest counts, first and last fetch times, and total ``sightings``."""
    return (
        comment_histories.groupBy(F.xxhash64(*COMMENT_KEY), *COMMENT_KEY)
        .agg(
            F.expr("max(struct(last_fetched_at, row_id, like_count, view_count)) AS v"),
            F.expr("min(first_fetched_at) AS first_fetched_at"),
            F.expr("sum(sightings) AS sightings"),
        )
        .selectExpr(
            "v.row_id",
            *COMMENT_KEY,
            "v.like_count",
            "v.view_count",
            "first_fetched_at",
            "v.last_fetched_at",
            "sightings",
        )
    )


def get_newest_per_video(raw: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recently published distinct comments per video, ranking null timestamps last."""
    deduplicated = latest(to_versions(raw)).withColumn(
        "published_at", F.expr(parse_time("published_at"))
    )
    newest_comments = top_n_per_group(
        deduplicated, ["video_id"], "published_at DESC, row_id", limit
    )
    return newest_comments.select(
        "video_id", "place", "row_id", "author", "text", "like_count", "published_at"
    )
