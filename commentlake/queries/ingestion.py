"""Queries over the landed video API responses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commentlake.lexicon import load_lexicon
from commentlake.operators import answers, ingest, paging, search
from commentlake.plans import collection, end_to_end, ingestion
from commentlake.queries.inputs import AS_OF, raw
from commentlake.sources.storage import new_scratch_folder
from commentlake.sources.tables import read_table, ensure_parallelism, with_row_origin


def video_search(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 50 newest catalog videos from the last 60 days for each search keyword."""
    keywords_df = read_table(spark, sf_dir, "search_runs")
    return search.search_videos(
        keywords_df,
        ensure_parallelism(read_table(spark, sf_dir, "video_catalog")),
        as_of,
    )


def collect_keyword_comments(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Collect the newest stored comments on each search keyword's videos and save them as a raw snapshot."""
    keywords_df = read_table(spark, sf_dir, "search_runs")
    return collection.collect_comments(
        keywords_df, sf_dir, new_scratch_folder(spark, "collected"), as_of
    )["comments"]


def search_video_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the videos in each run's search response, ranked by relevance."""
    hits_df = answers.explode_search_hits(read_table(spark, sf_dir, "search_runs"))
    return hits_df.select("run_id", "hit_no", "keyword", "video_id")


def video_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the view count that each run received for each video."""
    return answers.get_view_counts_per_run(
        read_table(spark, sf_dir, "statistics_pages")
    )


def flatten_thread_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the landed pages into one row per comment, quarantining failed pages."""
    return ingestion.load_pages(
        with_row_origin(read_table(spark, sf_dir, "thread_pages")),
        new_scratch_folder(spark, "pages"),
    )


def failed_thread_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each failed page, the reason, and whether a retry superseded it. If not, it may be worth refetching."""
    return answers.build_failure_report(read_table(spark, sf_dir, "thread_pages"))


def follow_page_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the pages of each run and video by following their next-page tokens."""
    return paging.build_page_chains(
        read_table(spark, sf_dir, "thread_pages")
    ).selectExpr(
        "run_id",
        "video_id",
        "page_no",
        "page_id",
        "problem IS NULL AS is_good",
        "comments",
        "comments_before",
    )


def fetch_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the comment fetch outcome for each video found, such as complete, capped, disabled or failed."""
    return ingest.get_fetch_outcomes(_load_hits_with_outcomes(spark, sf_dir))


def ingest_run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's video count, fetched comment count and snapshot name."""
    return ingest.summarize_runs(
        read_table(spark, sf_dir, "search_runs"),
        _load_hits_with_outcomes(spark, sf_dir),
    )


def ingest_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each run's comments with view counts, in fetch order, and save them as CSV and JSON snapshots."""
    return ingestion.ingest_runs(spark, sf_dir, new_scratch_folder(spark, "ingested"))


def responses_to_video_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-video statistics from the landed responses, saving the raw and processed stages."""
    output_dir = new_scratch_folder(spark, "stages")
    return end_to_end.run_video_stats_pipeline(
        spark, sf_dir, output_dir, load_lexicon(spark, sf_dir)
    )


def backfill_view_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing view counts in the raw rows so that legacy-schema snapshots can be used for training."""
    backfilled_df = answers.backfill_view_counts(
        raw(spark, sf_dir), read_table(spark, sf_dir, "statistics_pages")
    )
    return backfilled_df.select("row_id", "video_id", "view_count", "origin")


def _load_hits_with_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    page_chains_df = paging.build_page_chains(read_table(spark, sf_dir, "thread_pages"))
    return ingest.get_hits_with_outcomes(
        read_table(spark, sf_dir, "search_runs"), page_chains_df
    )
