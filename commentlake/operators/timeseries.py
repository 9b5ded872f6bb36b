"""Daily time series of dated comments. Windows run over one row per day, so their size is bounded by the date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from commentlake.functions.sentiment import SENTIMENTS
from commentlake.functions.times import utc_date
from commentlake.operators.insights import build_sentiment_count_columns

# 2^14 registers per HyperLogLog sketch: a standard error of 0.8 percent, and nearly exact counts at low cardinality.
SKETCH_BITS = 14


def daily_comments(comments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count comments per day, overall or per group, zero-filling missing days between the first and the last."""
    return _fill_gaps(
        _group_by_day(comments, by).agg(F.expr("count(*) AS comments")), by
    )


def count_daily_comments_per_video(labelled: DataFrame) -> DataFrame:
    """Return a gap-filled daily series of comment and sentiment counts for each video."""
    counts = _group_by_day(labelled, ["video_id"]).agg(
        F.expr("count(*) AS comments"), *build_sentiment_count_columns()
    )
    return _fill_gaps(counts, ["video_id"])


def compute_sentiment_trend_wide(
    labelled: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per day with comments, with a count column for each sentiment."""
    return _group_by_day(labelled, by).agg(*build_sentiment_count_columns())


def sentiment_trend(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count every observed sentiment on each day with comments, including zeros so stacked area charts align."""
    wide = compute_sentiment_trend_wide(labelled, by)
    counts = wide.unpivot(
        [*by, "published_day"], list(SENTIMENTS), "sentiment", "comments"
    )
    flagged = counts.selectExpr(
        "*",
        f"max(comments) OVER (PARTITION BY {', '.join([*by, 'sentiment'])}) > 0 AS occurs",
    )
    return flagged.filter("occurs").drop("occurs")


def estimate_daily_reach(comments: DataFrame) -> DataFrame:
    """Return daily row counts and approximate distinct counts of videos and texts. Only sketches are shuffled."""

    def approx_distinct_sql(column: str) -> str:
        # Sketches ignore empty strings, so hash the values to include them.
        hashed = f"if({column} IS NOT NULL, xxhash64({column}), NULL)"
        return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))"

    return _group_by_day(comments).agg(
        F.expr("count(*) AS raw_rows"),
        F.expr(f"{approx_distinct_sql('video_id')} AS unique_videos"),
        F.expr(f"{approx_distinct_sql('text')} AS unique_texts"),
    )


def _group_by_day(comments: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    return comments.groupBy(
        *keys, F.expr(f"{utc_date('published_at')} AS published_day")
    )


def _fill_gaps(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add zero-filled rows for the missing days between consecutive observations in each series."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    measures = [name for name in counts.columns if name not in (*keys, "published_day")]
    gap_end = f"coalesce(date_sub(lead(observed_day) OVER ({partition_clause} ORDER BY observed_day), 1), observed_day)"
    return (
        counts.withColumnRenamed("published_day", "observed_day")
        .selectExpr("*", f"{gap_end} AS until_day")
        .selectExpr(
            "*", "explode(sequence(0, datediff(until_day, observed_day))) AS days_later"
        )
        .selectExpr(
            *keys,
            "date_add(observed_day, days_later) AS published_day",
            *(f"if(days_later = 0, {name}, 0) AS {name}" for name in measures),
        )
    )
