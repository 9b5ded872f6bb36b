"""Parse ingested video service responses: search results, view counts and comment pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.literals import evaluate_once
from commentlake.functions.parsing import parse_json_strict, parse_bigint
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import first_per_group
from commentlake.sources.storage import materialize

PAGE_COMMENT_SCHEMA = (
    "page_id bigint, item_no int, run_id bigint, video_id string, author string, text string, like_count bigint, "
    "published_at string, fetched_at timestamp"
)
FAILED_PAGE_SCHEMA = "page_id bigint, run_id bigint, video_id string, fetched_at timestamp, problem string"

_COMMENT_TYPE = "struct<authorDisplayName: string, textDisplay: string, likeCount: bigint, publishedAt: string>"
_ITEM_TYPE = (
    f"struct<snippet: struct<topLevelComment: struct<snippet: {_COMMENT_TYPE}>>>"
)

# Expressions that extract the comment columns from a page item, which must be aliased as "item".
ITEM_COLUMNS = (
    "item.snippet.topLevelComment.snippet.authorDisplayName AS author",
    "item.snippet.topLevelComment.snippet.textDisplay AS text",
    "item.snippet.topLevelComment.snippet.likeCount AS like_count",
    "item.snippet.topLevelComment.snippet.publishedAt AS published_at",
)


def explode_search_hits(search_runs: DataFrame) -> DataFrame:
    """Return one row per search hit that has a video ID, with the run's columns and the 1-based position ``hit_no``."""
    hits = search_runs.selectExpr(
        "* EXCEPT (hits)", "posexplode(hits.id.video_id) AS (position, video_id)"
    )
    return hits.filter("video_id IS NOT NULL").selectExpr(
        "* EXCEPT (position)", "position + 1 AS hit_no"
    )


def get_view_counts_per_run(statistics_pages: DataFrame) -> DataFrame:
    """Return the latest view count per run and video, defaulting to 0 if it cannot be parsed as an integer."""
    entries = statistics_pages.selectExpr(
        "* EXCEPT (entries)", "posexplode(entries) AS (position, entry)"
    ).selectExpr(
        "* EXCEPT (entry)",
        "entry.id AS video_id",
        f"coalesce({parse_bigint('entry.stats.view_count')}, 0) AS view_count",
    )
    valid_entries = entries.filter("video_id IS NOT NULL")
    latest_entries = first_per_group(
        valid_entries, ["run_id", "video_id"], "response_id DESC, position DESC"
    )
    return latest_entries.select("run_id", "video_id", "view_count", "received_at")


def get_latest_view_counts(statistics_pages: DataFrame) -> DataFrame:
    """Return the most recently received view count for each video across all runs."""
    latest = first_per_group(
        get_view_counts_per_run(statistics_pages),
        ["video_id"],
        "received_at DESC, run_id DESC",
    )
    return latest.select("video_id", "view_count")


def backfill_view_counts(raw: DataFrame, statistics_pages: DataFrame) -> DataFrame:
    """Fill null view counts with the video's latest count, or 0, and record each value's source in ``origin``."""
    latest_counts = get_latest_view_counts(statistics_pages).withColumnRenamed(
        "view_count", "known_count"
    )
    return lookup_join(
        raw, latest_counts, ["video_id"], "left", spread_by="row_id"
    ).selectExpr(
        *(name for name in raw.columns if name != "view_count"),
        "coalesce(view_count, known_count, 0) AS view_count",
        "CASE WHEN view_count IS NOT NULL THEN 'snapshot' WHEN known_count IS NOT NULL THEN 'statistics' "
        "ELSE 'default' END AS origin",
    )


def parse_pages(thread_pages: DataFrame, open_items: bool = True) -> DataFrame:
    """Parse ``body`` into ``items``, ``comments`` (the item count), ``next_token``, ``error`` and ``problem``.

    ``problem`` is null for a successful page, otherwise ``disabled``, ``timeout``, ``malformed`` or ``error``. Failed
    pages have no items or next token. If ``open_items`` is false, items are counted but their comments are not parsed.
    """
    item_type = _ITEM_TYPE if open_items else "struct<kind: string>"
    response_expr = parse_json_strict(
        "body",
        f"struct<nextPageToken: string, error: string, items: array<{item_type}>>",
    )
    problem_expr = """
        CASE WHEN answer IS NOT NULL AND answer.error IS NULL THEN NULL
             WHEN contains(body, 'commentsDisabled') THEN 'disabled'
             WHEN body IS NULL THEN 'timeout'
             WHEN answer IS NULL THEN 'malformed'
             ELSE 'error' END"""
    return (
        thread_pages.selectExpr("*", f"{evaluate_once(response_expr)} AS answer")
        .selectExpr("* EXCEPT (body)", f"{problem_expr} AS problem")
        .selectExpr(
            "* EXCEPT (answer)",
            "if(problem IS NULL, nullif(answer.nextPageToken, ''), NULL) AS next_token",
            "coalesce(if(problem IS NULL, answer.items, NULL), array()) AS items",
            "answer.error",
        )
        .selectExpr("*", "bigint(size(items)) AS comments")
    )


def build_failure_report(thread_pages: DataFrame) -> DataFrame:
    """Return each failed page with its ``problem`` and the service's error ``code`` and ``reason``.

    ``is_superseded`` flags pages whose request was later retried successfully.
    """
    pages = parse_pages(thread_pages, open_items=False).selectExpr(
        "page_id",
        "struct(run_id, video_id, page_token) AS request",
        "problem",
        "try_cast(get_json_object(error, '$.code') AS int) AS code",
        "get_json_object(error, '$.errors[0].reason') AS reason",
    )
    pages = materialize(pages)
    last_successes = (
        pages.filter("problem IS NULL")
        .groupBy("request")
        .agg(F.expr("max(page_id) AS last_good"))
    )
    failed_pages = (
        pages.filter("problem IS NOT NULL")
        .distinct()
        .join(last_successes, "request", "left")
    )
    superseded_expr = "coalesce(last_good > page_id, false) AS is_superseded"
    return failed_pages.selectExpr(
        "page_id", "request.*", "problem", "code", "reason", superseded_expr
    )


def flatten_pages(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per comment and one row with a ``problem`` per failed page, keeping ``passthrough_columns``."""
    items = parse_pages(pages).selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (position, item)"
    )
    return items.filter("position IS NOT NULL OR problem IS NOT NULL").selectExpr(
        "page_id",
        "position + 1 AS item_no",
        "run_id",
        "video_id",
        *ITEM_COLUMNS,
        "received_at AS fetched_at",
        "problem",
        *passthrough_columns,
    )
