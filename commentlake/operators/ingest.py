"""Build the ordered comments, per-video fetch outcomes and summary of each search run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.times import format_filename_timestamp
from commentlake.operators import answers
from commentlake.operators.joins import lookup_join
from commentlake.operators.paging import FETCH_KEY
from commentlake.sources.storage import materialize

SNAPSHOT_NAME = f"concat('comments_', replace(keyword, ' ', '_'), '_', {format_filename_timestamp('started_at')})"


def materialize_parsed_pages(thread_pages: DataFrame) -> DataFrame:
    """Parse each body once at read time and materialize the result. ``delivery`` distinguishes duplicate pages."""
    return materialize(
        answers.parse_pages(thread_pages).selectExpr(
            "*", "monotonically_increasing_id() AS delivery"
        )
    )


def with_response_counts(
    search_runs: DataFrame, thread_pages: DataFrame, statistics_pages: DataFrame
) -> DataFrame:
    """Add ``answers``, the number of distinct responses received for each run."""
    page_ids = thread_pages.selectExpr("run_id", "page_id AS id", "true AS is_page")
    responses = page_ids.union(
        statistics_pages.selectExpr("run_id", "response_id", "false")
    ).distinct()
    runs_with_counts = search_runs.join(
        responses.groupBy("run_id").count(), "run_id", "left"
    )
    return runs_with_counts.selectExpr(
        *search_runs.columns, "coalesce(count, 0) AS answers"
    )


def get_hits_with_outcomes(search_runs: DataFrame, chains: DataFrame) -> DataFrame:
    """Return each search hit with its fetch ``outcome`` and the number of ``comments`` the run retains.

    The outcome is ``capped`` if the run's limit was reached, ``missing`` if there is no first page, ``disabled`` or
    ``failed`` according to the last page's error, ``broken`` if its next token is dangling or forms a cycle, and
    ``complete`` otherwise.
    """
    status_expr = """
        CASE WHEN problem = 'disabled' THEN 'disabled' WHEN problem IS NOT NULL THEN 'failed'
             WHEN next_token IS NOT NULL THEN 'broken' ELSE 'complete' END"""
    fetches = chains.groupBy(*FETCH_KEY).agg(
        F.expr("sum(comments) AS received"),
        F.expr(f"max_by({status_expr}, page_no) AS ending"),
    )
    hits = answers.explode_search_hits(search_runs).join(
        fetches, list(FETCH_KEY), "left"
    )
    return hits.fillna({"received": 0, "ending": "missing"}).selectExpr(
        "run_id",
        "hit_no",
        "video_id",
        "if(received >= max_comments, 'capped', ending) AS outcome",
        "greatest(least(received, max_comments), 0) AS comments",
    )


def get_fetch_outcomes(hits: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`get_hits_with_outcomes` to one row per run and video."""
    return hits.drop("hit_no").distinct()


def summarize_runs(search_runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each run's video count, comment count and snapshot name (null if the run has no comments)."""
    totals = hits.groupBy("run_id").agg(
        F.expr("count(*) AS videos_found"), F.expr("sum(comments) AS comments")
    )
    return search_runs.join(totals, "run_id", "left").selectExpr(
        "run_id",
        "keyword",
        "coalesce(videos_found, 0) AS videos_found",
        "coalesce(comments, 0) AS comments",
        f"if(comments > 0, {SNAPSHOT_NAME}, NULL) AS snapshot_name",
    )


def get_run_comments(
    hits: DataFrame,
    chains: DataFrame,
    parsed_pages: DataFrame,
    statistics_pages: DataFrame,
) -> DataFrame:
    """Return each run's retained comments with their video's view count, numbered in ``row_no`` by hit, page and item.

    Offsets and limits are computed from page metadata alone. Comment data is shuffled only in the join that selects
    pages from :func:`materialize_parsed_pages`, and the only window covers the hits of a single search response.
    """
    hit_offsets = hits.selectExpr(
        *FETCH_KEY,
        "comments AS kept",
        "sum(comments) OVER (PARTITION BY run_id ORDER BY hit_no) - comments AS rows_before",
    )
    hits_with_views = hit_offsets.join(
        answers.get_view_counts_per_run(statistics_pages).drop("received_at"),
        list(FETCH_KEY),
        "left",
    )
    page_slices = lookup_join(
        chains, hits_with_views, FETCH_KEY, "inner", spread_by="page_id"
    ).selectExpr(
        "page_id",
        "rows_before + comments_before AS rows_before",
        "least(comments, kept - comments_before) AS taken",
        "coalesce(view_count, 0) AS view_count",
    )
    first_deliveries = parsed_pages.groupBy("page_id").agg(
        F.expr("min(delivery) AS delivery")
    )
    pages = parsed_pages.join(
        page_slices.filter("taken > 0")
        .join(first_deliveries, "page_id")
        .drop("page_id"),
        "delivery",
    )
    return pages.selectExpr(
        "*", "posexplode(slice(items, 1, int(taken))) AS (position, item)"
    ).selectExpr(
        "run_id",
        "rows_before + position + 1 AS row_no",
        "video_id",
        *answers.ITEM_COLUMNS,
        "received_at AS fetched_at",
        "view_count",
    )


def with_revisions(initial: DataFrame, final: DataFrame) -> DataFrame:
    """Return the ``final`` comments with each run's ``initial`` comment count and whether its rows have changed."""
    combined = initial.selectExpr("*", "true AS is_first").unionByName(
        final.selectExpr("*", "false AS is_first")
    )
    diffs = combined.groupBy(final.columns).agg(
        F.expr("count_if(is_first) AS at_first"), F.expr("count(*) = 1 AS differs")
    )
    runs = diffs.groupBy("run_id").agg(
        F.expr("sum(at_first) AS first_comments"), F.expr("any(differs) AS is_revised")
    )
    return lookup_join(
        final, materialize(runs), ["run_id"], "inner", spread_by="row_no"
    )
