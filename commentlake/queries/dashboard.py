"""Dashboard queries. Unless noted otherwise, undated comments are excluded, matching the date filter."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from commentlake.functions.times import parse_time
from commentlake.operators import filters, insights, timeseries, words
from commentlake.operators.filters import CommentFilter, filter_dated
from commentlake.operators.preprocess import add_sentiment_labels
from commentlake.plans import reports
from commentlake.queries.inputs import (
    AS_OF,
    load_labelled_comments,
    processed,
    load_processed_snapshots,
    raw,
)
from commentlake.sources.storage import (
    materialize,
    new_scratch_folder,
    temporary_tables,
)
from commentlake.sources.tables import read_table

_LISTED_COLUMNS = (
    "row_id",
    "video_id",
    "published_at",
    "like_count",
    "cleaned_text",
    "sentiment",
)


def insights_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the insight tables with the default filters and return the KPIs."""
    report = reports.write_insights(
        processed(spark, sf_dir), new_scratch_folder(spark, "insights")
    )
    return report["headline"].select(*insights.KPI_COLUMNS)


def filtered_insights_report(
    spark: SparkSession, sf_dir: str, choice: CommentFilter | None = None
) -> DataFrame:
    """Write the insight tables filtered by ``choice`` (default: :func:`opinions_on_updates`) and return the KPIs."""
    choice = choice or opinions_on_updates(spark, sf_dir)
    return reports.write_insights(
        processed(spark, sf_dir), new_scratch_folder(spark, "insights"), choice
    )["headline"]


def filter_comments(
    spark: SparkSession, sf_dir: str, choice: CommentFilter | None = None
) -> DataFrame:
    """Filter comments by the sentiments, videos and dates in ``choice`` (default: :func:`opinions_on_updates`)."""
    choice = choice or opinions_on_updates(spark, sf_dir)
    return choice.apply(load_labelled_comments(spark, sf_dir)).select(*_LISTED_COLUMNS)


def opinions_on_updates(spark: SparkSession, sf_dir: str) -> CommentFilter:
    """Build a filter for good and bad comments from 10 March through 10 April 2026 on videos with "update" in the title."""
    videos = filters.filter_videos_by_title(
        read_table(spark, sf_dir, "video_catalog"), "update"
    )
    return CommentFilter(("good", "bad"), videos, date(2026, 3, 10), date(2026, 4, 10))


def advanced_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the word, heatmap and engagement tables for all comments and return them in long format."""
    columns = (
        "row_id",
        "video_id",
        "left(text, 0) AS text",
        "like_count",
        "cleaned_text",
    )
    with temporary_tables():
        comments = materialize(processed(spark, sf_dir).selectExpr(*columns))
        return reports.unpivot_advanced(
            reports.write_advanced(comments, new_scratch_folder(spark, "advanced"))
        )


def snapshot_dashboard_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write time series, video statistics, heatmap and engagement per processed snapshot; return them in long format."""
    report = reports.write_snapshot_dashboards(
        load_processed_snapshots(spark, sf_dir), new_scratch_folder(spark, "snapshots")
    )
    return reports.unpivot_snapshot_dashboards(report)


def kpis_by_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a lookup table of KPIs, precomputed as a cube over video, day and sentiment."""
    return reports.write_filter_lookup(
        processed(spark, sf_dir), new_scratch_folder(spark, "lookup")
    )["kpis_by_filter"]


def sentiment_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and percentage of comments per sentiment."""
    return insights.sentiment_breakdown(
        filter_dated(load_labelled_comments(spark, sf_dir))
    )


def daily_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count comments per publication date, filling missing dates with zero."""
    return timeseries.daily_comments(
        filter_dated(load_labelled_comments(spark, sf_dir))
    )


def daily_comments_per_video(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily comment and sentiment counts per video."""
    return timeseries.count_daily_comments_per_video(
        filter_dated(load_labelled_comments(spark, sf_dir))
    )


def sentiment_trend_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily comment counts in wide format, with one column per sentiment."""
    return timeseries.compute_sentiment_trend_wide(
        filter_dated(load_labelled_comments(spark, sf_dir))
    )


def sentiment_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily sentiment counts in long format for the trend chart."""
    return timeseries.sentiment_trend(
        filter_dated(load_labelled_comments(spark, sf_dir))
    )


def video_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return comment, like and sentiment counts per video."""
    return insights.video_stats(filter_dated(load_labelled_comments(spark, sf_dir)))


def top_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten videos by comment count."""
    return insights.get_top_videos(filter_dated(load_labelled_comments(spark, sf_dir)))


def engagement_top10(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten videos by total comment likes, including undated comments."""
    return insights.get_top_videos_by_likes(processed(spark, sf_dir))


def video_sentiment_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment counts for the first ten videos by ID, including undated comments."""
    return insights.build_sentiment_heatmap(load_labelled_comments(spark, sf_dir))


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent words across all processed comments."""
    return words.top_words(processed(spark, sf_dir))


def top_words_per_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most frequent words across all comments in each processed snapshot."""
    return words.top_words(load_processed_snapshots(spark, sf_dir), by=["file_id"])


def date_bounds(spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the date filter's default range and the number of undated comments it excludes."""
    return filters.get_date_bounds(load_labelled_comments(spark, sf_dir), as_of.date())


def video_filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the video filter options: the distinct videos across all processed comments, by first appearance."""
    return filters.get_video_options(processed(spark, sf_dir))


def recent_comments(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return comments published within the last day, relative to ``as_of``."""
    return filters.filter_recent(load_labelled_comments(spark, sf_dir), as_of).select(
        *_LISTED_COLUMNS
    )


def snapshot_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute KPIs per processed snapshot so that snapshots can be compared."""
    return insights.compute_kpis(
        filter_dated(add_sentiment_labels(load_processed_snapshots(spark, sf_dir))),
        by=["file_id"],
    )


def snapshot_sentiment_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sentiment counts and percentages per processed snapshot, including undated comments."""
    return insights.sentiment_breakdown(
        add_sentiment_labels(load_processed_snapshots(spark, sf_dir)), by=["file_id"]
    )


def approx_unique_videos(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of videos and texts per day across all raw rows, for a quick overview."""
    comments = raw(spark, sf_dir).selectExpr(
        "video_id", "text", f"{parse_time('published_at')} AS published_at"
    )
    return timeseries.estimate_daily_reach(filter_dated(comments))


def approx_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the top 20 words per sentiment across all comments; counts are within 1/2,000 of its total word count."""
    return words.estimated_top_words(load_labelled_comments(spark, sf_dir))
