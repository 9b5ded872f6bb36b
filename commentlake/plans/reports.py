"""Jobs that write the dashboard tables. Each run publishes all its tables atomically to a timestamped folder."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from commentlake.functions.sentiment import SENTIMENTS
from commentlake.operators import catalog, insights, timeseries
from commentlake.operators.filters import CommentFilter, filter_dated
from commentlake.operators.preprocess import add_sentiment_labels
from commentlake.operators.words import top_words
from commentlake.sources import storage
from commentlake.sources.tables import require_columns

log = logging.getLogger(__name__)

# Maps each section of the advanced report to its table, key column and measure columns.
_ADVANCED_SECTIONS = {
    "words": ("top_words", "word", ("frequency",)),
    "heatmap": ("video_sentiment_heatmap", "video_id", SENTIMENTS),
    "engagement": (
        "engagement_top10",
        "video_id",
        ("total_likes", "avg_likes", "max_likes", "comment_count"),
    ),
}
# Maps each section of the per-snapshot report to its table.
_SNAPSHOT_SECTIONS = {
    "daily": "daily_comments",
    "trend": "sentiment_trend",
    "videos": "video_stats",
    "heatmap": "video_sentiment_heatmap",
    "engagement": "engagement_top10",
}


@dataclass(frozen=True)
class Report:
    """The output tables of one run. Use ``report[name]`` to read a table."""

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType]

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            f"{self.folder}/{name}"
        )


def publish_report(
    spark: SparkSession, root: str, tables: Mapping[str, DataFrame]
) -> Report:
    """Write ``tables`` to a new run folder under ``root``."""
    folder = storage.new_run_folder(root)
    with storage.publishing(spark, folder) as staging:
        storage.write_tables(spark, staging, tables)
    log.info("Wrote %s to %s", ", ".join(tables), folder)
    return Report(spark, folder, {name: table.schema for name, table in tables.items()})


@storage.temporary_tables()
def write_insights(
    processed: DataFrame, root: str, choice: CommentFilter = CommentFilter()
) -> Report:
    """Write the KPIs, sentiment breakdown, daily series and video statistics for comments matching ``choice``.

    Undated comments are excluded from every date range. Time series are skipped if there is no ``published_at`` column.
    """
    require_columns(processed, ["cleaned_text", "video_id", "like_count"])
    filtered = choice.apply(add_sentiment_labels(processed))
    columns = ["video_id", "like_count", "sentiment"]
    has_dates = "published_at" in processed.columns
    labelled = storage.materialize(
        filter_dated(filtered).select(*columns, "published_at")
        if has_dates
        else filtered.select(*columns)
    )
    tables = {
        "headline": insights.compute_kpis(labelled),
        "sentiment_breakdown": insights.sentiment_breakdown(labelled),
        "video_stats": insights.video_stats(labelled),
    }
    if has_dates:
        tables["daily_comments"] = timeseries.daily_comments(labelled)
        tables["sentiment_trend"] = timeseries.sentiment_trend(labelled)
    return publish_report(processed.sparkSession, root, tables)


def write_filter_lookup(processed: DataFrame, root: str) -> Report:
    """Write ``kpis_by_filter``, a lookup table of precomputed KPIs for any video, day and sentiment filter."""
    require_columns(
        processed, ["cleaned_text", "video_id", "like_count", "published_at"]
    )
    kpis = insights.headline_by_filter(
        filter_dated(add_sentiment_labels(processed))
    ).sortWithinPartitions("video_id", "published_day")
    return publish_report(processed.sparkSession, root, {"kpis_by_filter": kpis})


def write_advanced(processed: DataFrame, root: str) -> Report:
    """Write the top words, sentiment heatmap and engagement ranking, reusing the ``sentiment`` column if present.

    Each output scans a few columns of ``processed`` separately, so it should be a materialized table.
    """
    require_columns(
        processed, ["row_id", "text", "cleaned_text", "video_id", "like_count"]
    )
    labelled = (
        processed
        if "sentiment" in processed.columns
        else add_sentiment_labels(processed)
    )
    tables = {
        "top_words": top_words(processed),
        "video_sentiment_heatmap": insights.build_sentiment_heatmap(labelled),
        "engagement_top10": insights.get_top_videos_by_likes(processed),
    }
    return publish_report(processed.sparkSession, root, tables)


def unpivot_advanced(report: Report) -> DataFrame:
    """Unpivot the :func:`write_advanced` tables to one row per section, rank and measure."""
    sections = (
        report[table]
        .unpivot(["place", key_column], list(measures), "measure", "amount")
        .selectExpr(
            f"'{section}' AS section",
            "place",
            "measure",
            f"{key_column} AS subject",
            "double(amount) AS amount",
        )
        for section, (table, key_column, measures) in _ADVANCED_SECTIONS.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), sections)


@storage.temporary_tables()
def write_snapshot_dashboards(
    backlog: DataFrame,
    root: str,
    file_id: int | None = None,
    choice: CommentFilter = CommentFilter(),
) -> Report:
    """Write time series, video statistics, heatmap and engagement for every processed snapshot, or just ``file_id``.

    Each snapshot is aggregated independently. ``choice`` filters the time series and video statistics, which also
    exclude undated comments. The tables are sorted by ``file_id``, so filters on it benefit from data skipping.
    """
    require_columns(
        backlog,
        ["file_id", "text", "cleaned_text", "video_id", "like_count", "published_at"],
    )
    if file_id is not None:
        backlog = backlog.filter(f"file_id = {file_id:d}")
        if backlog.isEmpty():
            raise FileNotFoundError(
                f"There is no processed snapshot with the file_id {file_id}"
            )
    columns = (
        "row_id",
        "file_id",
        "video_id",
        "like_count",
        "published_at",
        "sentiment",
        "left(text, 0) AS text",
    )
    labelled = storage.materialize(add_sentiment_labels(backlog).selectExpr(*columns))
    by = ["file_id"]
    filtered = filter_dated(choice.apply(labelled))
    tables = {
        "daily_comments": timeseries.daily_comments(filtered, by),
        "sentiment_trend": timeseries.sentiment_trend(filtered, by),
        "video_stats": insights.video_stats(filtered, by),
        "video_sentiment_heatmap": insights.build_sentiment_heatmap(labelled, by=by),
        "engagement_top10": insights.get_top_videos_by_likes(labelled, by=by),
    }
    return publish_report(
        backlog.sparkSession,
        root,
        {name: table.orderBy(by) for name, table in tables.items()},
    )


def unpivot_snapshot_dashboards(report: Report) -> DataFrame:
    """Unpivot the :func:`write_snapshot_dashboards` tables to one row per file, section, subject and measure."""

    def unpivot_section(section: str, table_name: str) -> DataFrame:
        table = report[table_name]
        keys = [
            column
            for column in table.columns
            if column in ("file_id", "published_day", "video_id", "place")
        ]
        if "sentiment" in table.columns:
            measures = table.withColumnsRenamed(
                {"sentiment": "measure", "comments": "amount"}
            )
        else:
            measures = table.unpivot(keys, None, "measure", "amount")
        rank_column = "place" if "place" in keys else "int(NULL) AS place"
        label_columns = f"'{section}' AS section", f"string({keys[1]}) AS subject"
        return measures.selectExpr(
            "file_id",
            *label_columns,
            "measure",
            rank_column,
            "double(amount) AS amount",
        )

    return reduce(
        lambda acc, df: acc.unionByName(df),
        starmap(unpivot_section, _SNAPSHOT_SECTIONS.items()),
    )


@storage.temporary_tables()
def write_file_explorer(
    files: DataFrame, comments: DataFrame, root: str, as_of: datetime
) -> Report:
    """Write the catalog of CSV snapshots, their counts by date, and their totals."""
    file_catalog = storage.materialize(
        catalog.build_file_catalog(files, comments, as_of)
    )
    tables = {
        "catalog": file_catalog,
        "files_by_date": catalog.summarize_files_by_date(file_catalog, as_of),
        "snapshot_totals": catalog.compute_snapshot_totals(file_catalog, as_of),
    }
    return publish_report(files.sparkSession, root, tables)
