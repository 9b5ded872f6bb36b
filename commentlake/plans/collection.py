"""Job that collects stored comments on a topic by searching videos by keyword and selecting their newest comments."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.times import parse_time, time_literal
from commentlake.operators.answers import get_latest_view_counts
from commentlake.operators.dedup import COMMENT_KEY
from commentlake.operators.ingest import summarize_runs
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import (
    first_per_group,
    add_row_numbers,
    top_n_per_group,
)
from commentlake.operators.search import search_videos
from commentlake.plans.reports import Report
from commentlake.plans.snapshots import with_folder_names, write_snapshots
from commentlake.sources import storage
from commentlake.sources.tables import COMMENT_COLUMNS, read_table, ensure_parallelism


@dataclass(frozen=True)
class SearchLimits:
    """Limits on the lookback period, videos per keyword, and comments per video (``None`` means all comments)."""

    days_back: int = 60
    max_videos: int = 50
    max_comments: int | None = 100


@storage.temporary_tables()
def collect_comments(
    keywords: DataFrame,
    tables: str,
    root: str,
    as_of: datetime,
    limits: SearchLimits = SearchLimits(),
) -> Report:
    """Write a raw snapshot for each ``keyword`` that yields comments to a new run folder under ``root``.

    ``tables`` is the folder containing ``video_catalog``, ``raw_comments`` and ``statistics_pages``. Snapshots are
    written under ``csv`` and ``json``. The ``comments`` table holds all their rows, numbered by video and then by age,
    with current view counts. The ``keywords`` table holds video and comment counts per keyword, even with no matches.
    """
    spark = keywords.sparkSession
    catalog, raw, statistics = (
        read_table(spark, tables, name)
        for name in ("video_catalog", "raw_comments", "statistics_pages")
    )
    run_id = F.expr("shiftrightunsigned(xxhash64(keyword), 1)")
    search_results = search_videos(
        keywords,
        ensure_parallelism(catalog),
        as_of,
        limits.days_back,
        limits.max_videos,
    )
    videos = storage.materialize(search_results.drop("published_at"))
    matched_comments = lookup_join(
        raw,
        videos.select("video_id").distinct(),
        ["video_id"],
        "left_semi",
        spread_by="row_id",
    )
    ranked_comments = storage.materialize(
        _rank_newest_comments(
            matched_comments.drop("file_id", "view_count"), limits.max_comments
        )
    )

    comment_counts = ranked_comments.groupBy("video_id").agg(
        F.expr("count(*) AS comments"), F.expr("min(position) AS first_position")
    )
    hits = videos.join(comment_counts, "video_id", "left").join(
        get_latest_view_counts(statistics), "video_id", "left"
    )
    row_offset = F.expr(
        "sum(comments) OVER (PARTITION BY keyword ORDER BY place) - comments"
    )
    hits = storage.materialize(
        hits.fillna(0).withColumns({"rows_before": row_offset, "run_id": run_id})
    )
    comments = lookup_join(
        ranked_comments, hits, ["video_id"], "inner", spread_by="row_id"
    ).selectExpr(
        "keyword",
        "rows_before + position - first_position + 1 AS row_no",
        "row_id",
        *COMMENT_COLUMNS,
    )
    started_at = F.expr(f"{time_literal(as_of)} AS started_at")
    runs = keywords.select("keyword", run_id.alias("run_id"), started_at).distinct()
    results = {
        "comments": comments,
        "keywords": with_folder_names(summarize_runs(runs, hits), root),
    }

    folder = storage.new_run_folder(root)
    schemas = {name: table.schema for name, table in results.items()}
    with storage.publishing(spark, folder) as staging:
        storage.write_tables(spark, staging, results)
        staged_report = Report(spark, staging, schemas)
        write_snapshots(
            staged_report["comments"].withColumn("run_id", run_id),
            staged_report["keywords"],
            staging,
        )
    return Report(spark, folder, schemas)


def _rank_newest_comments(raw: DataFrame, limit: int | None) -> DataFrame:
    """Return the latest versions of each video's newest comments, with a consecutive ``position`` within each video."""
    with_timestamps = raw.selectExpr(
        "*",
        f"{parse_time('fetched_at')} AS fetched",
        f"{parse_time('published_at')} AS published",
    )
    latest_versions = first_per_group(
        with_timestamps, COMMENT_KEY, "fetched DESC, row_id DESC"
    )
    if limit is None:
        return add_row_numbers(
            latest_versions, "video_id, published DESC, row_id", rank="position"
        )
    return top_n_per_group(
        latest_versions, ["video_id"], "published DESC, row_id", limit, rank="position"
    )
