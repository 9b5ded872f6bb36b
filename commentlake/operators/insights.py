"""KPIs and per-video statistics for labelled comments.

All aggregations use map-side partial aggregation, so a hot video contributes only one row per task to the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.functions.sentiment import SENTIMENTS, polarity
from commentlake.functions.times import utc_date
from commentlake.operators.ranking import top, top_n_per_group

KPI_COLUMNS = ("total_comments", "unique_videos", "total_likes", "sentiment_score")

_TOTAL_LIKES = "coalesce(sum(like_count), 0) AS total_likes"
_SENTIMENT_SCORE = (
    "(try_divide(sum(balance), sum(comments)) + 1) / 2 * 100 AS sentiment_score"
)


def build_sentiment_count_columns(
    suffix: str = "", order: Sequence[str] = SENTIMENTS
) -> list[Column]:
    """Build one count aggregate per sentiment, aliased as the sentiment name plus ``suffix``."""
    return [
        F.expr(f"count_if(sentiment = '{name}') AS {name}{suffix}") for name in order
    ]


def compute_kpis(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute comment, video and like totals and the mean sentiment on a 0 to 100 scale, overall or per group.

    ``first_day`` and ``last_day`` give the publication date range, and are null if the input has no dates.
    """
    day_expr = (
        utc_date("published_at") if "published_at" in labelled.columns else "date(NULL)"
    )
    per_video = labelled.groupBy(*by, "video_id").agg(
        *_tallies(),
        F.expr(f"min({day_expr}) AS first_day"),
        F.expr(f"max({day_expr}) AS last_day"),
    )
    return per_video.groupBy(*by).agg(
        *_build_kpi_columns(),
        F.expr("min(first_day) AS first_day"),
        F.expr("max(last_day) AS last_day"),
    )


def headline_by_filter(labelled: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of video, day and sentiment filters, where null means all values.

    Days and sentiments are rolled up per video first. Each video then appears once per combination, which avoids a
    distinct count, and the grouping sets expand only pre-aggregated rows.
    """
    day_column = F.expr(f"{utc_date('published_at')} AS published_day")
    aggregated = labelled.groupBy("video_id", day_column, "sentiment").agg(*_tallies())
    grouping_sets = [
        ["published_day", "sentiment"],
        ["published_day"],
        ["sentiment"],
        [],
    ]
    keys = ["video_id", "published_day", "sentiment"]
    per_video = aggregated.groupingSets(
        [["video_id", *grouping_set] for grouping_set in grouping_sets], *keys
    ).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("comments", "like_count", "balance")
        )
    )
    return per_video.groupingSets([keys, keys[1:]], *keys).agg(*_build_kpi_columns())


def sentiment_breakdown(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the comment count and percentage for each sentiment, including zero counts, overall or per group."""
    counts = labelled.groupBy(*by).agg(
        F.expr("count(*) AS total"), *build_sentiment_count_columns()
    )
    return counts.unpivot(
        [*by, "total"], list(SENTIMENTS), "sentiment", "comments"
    ).selectExpr(
        *by,
        "sentiment",
        "comments",
        "coalesce(try_divide(100D * comments, total), 0) AS percentage",
    )


def video_stats(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute comment, like and sentiment counts per video. Null like counts are excluded from the mean."""
    return labelled.groupBy(*by, "video_id").agg(
        F.expr("count(*) AS comments"),
        F.expr(_TOTAL_LIKES),
        F.expr("avg(like_count) AS avg_likes"),
        *build_sentiment_count_columns("_comments", order=("good", "bad", "neutral")),
    )


def get_top_videos(labelled: DataFrame, limit: int = 10) -> DataFrame:
    """Return the videos with the most comments."""
    top_videos = top(video_stats(labelled), "comments DESC, video_id", limit)
    return top_videos.select("video_id", "place", "comments", "total_likes")


def get_top_videos_by_likes(
    comments: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top videos by total comment likes, overall or per group. ``comment_count`` excludes null texts.

    The mean is rounded half to even using decimal arithmetic, which represents halfway values exactly.
    """
    avg_likes_expr = (
        "try_divide(CAST(sum(like_count) AS decimal(19, 0)), count(like_count))"
    )
    video_stats = comments.groupBy(*by, "video_id").agg(
        F.expr("count(text) AS comment_count"),
        F.expr(_TOTAL_LIKES),
        F.expr(f"double(bround({avg_likes_expr}, 2)) AS avg_likes"),
        F.expr("max(like_count) AS max_likes"),
    )
    top_videos = _select_top_rows(video_stats, "total_likes DESC, video_id", limit, by)
    return top_videos.select(
        *by,
        "video_id",
        "place",
        "total_likes",
        "avg_likes",
        "max_likes",
        "comment_count",
    )


def build_sentiment_heatmap(
    labelled: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return sentiment counts for the first ``limit`` videos ordered by ID, overall or per group."""
    counts = labelled.groupBy(*by, "video_id").agg(*build_sentiment_count_columns())
    return _select_top_rows(counts, "video_id", limit, by).select(
        *by, "video_id", "place", *SENTIMENTS
    )


def _select_top_rows(
    rows: DataFrame, order: str, limit: int, by: Sequence[str]
) -> DataFrame:
    return top_n_per_group(rows, by, order, limit) if by else top(rows, order, limit)


def _tallies() -> list[Column]:
    """Build additive aggregates that can be rolled up; ``balance`` is the good minus the bad comment count."""
    return [
        F.expr("count(*) AS comments"),
        F.expr("sum(like_count) AS like_count"),
        F.expr(f"sum({polarity('sentiment')}) AS balance"),
    ]


def _build_kpi_columns() -> list[Column]:
    """Build the KPI aggregates over :func:`_tallies` results that have one row per video."""
    count_exprs = (
        "coalesce(sum(comments), 0) AS total_comments",
        "count(*) AS unique_videos",
    )
    kpi_exprs = *count_exprs, _TOTAL_LIKES, _SENTIMENT_SCORE
    return [F.expr(expr) for expr in kpi_exprs]
