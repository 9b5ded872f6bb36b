"""Reconstruct the order of a video's comment pages by following next-page tokens.

A fetch is the set of pages that one run received for one video. Nearly all fetches are short and are traversed as an
array within a single row. The rest, which may account for any share of all pages, use pointer-doubling joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.operators.answers import parse_pages
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import first_per_group
from commentlake.sources.storage import materialize

FETCH_KEY = ("run_id", "video_id")
MAX_PAGES_PER_ROW = 1000

_CHAIN_COLUMNS = (
    *FETCH_KEY,
    "page_no",
    "page_id",
    "problem",
    "next_token",
    "comments",
    "comments_before",
)


def build_page_chains(
    thread_pages: DataFrame, max_pages_per_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Return the pages reachable from the first page of each fetch, numbered in ``page_no``.

    Only the latest response for each page token is used. A chain ends at a failed page, or when the next token is
    missing, has no response or forms a cycle. ``comments_before`` sums the ``comments`` of the chain's earlier pages.
    """
    return build_chains_from_parsed(
        parse_pages(thread_pages, open_items=False), max_pages_per_row
    )


def build_chains_from_parsed(
    parsed_pages: DataFrame, max_pages_per_row: int = MAX_PAGES_PER_ROW
) -> DataFrame:
    """Build the same chains as :func:`build_page_chains` from already parsed pages."""
    page_metadata = parsed_pages.select(
        *FETCH_KEY, "page_token", "page_id", "problem", "next_token", "comments"
    )
    pages = materialize(
        first_per_group(page_metadata, [*FETCH_KEY, "page_token"], "page_id DESC")
    )
    long_fetches = (
        pages.groupBy(*FETCH_KEY)
        .count()
        .filter(f"count > {max_pages_per_row}")
        .drop("count")
    )
    if long_fetches.isEmpty():
        return _traverse_short_chains(pages)
    short_fetch_pages = lookup_join(
        pages, long_fetches, FETCH_KEY, "left_anti", spread_by="page_id"
    )
    long_fetch_pages = lookup_join(
        pages, long_fetches, FETCH_KEY, "left_semi", spread_by="page_id"
    )
    return _traverse_short_chains(short_fetch_pages).unionByName(
        _traverse_by_pointer_doubling(materialize(long_fetch_pages))
    )


def _traverse_short_chains(pages: DataFrame) -> DataFrame:
    """Build chains for fetches that are small enough to collect into a single row."""
    chain_expr = """
        aggregate(pages, filter(pages, page -> page.page_token IS NULL), (chain, step) -> concat(chain, filter(
            pages,
            page -> page.page_token = try_element_at(chain, -1).next_token
                    AND NOT array_contains(chain.page_id, page.page_id))))"""
    running_total_expr = (
        "sum(comments) OVER (PARTITION BY run_id, video_id ORDER BY page_no)"
    )
    return (
        pages.groupBy(*FETCH_KEY)
        .agg(
            F.expr(
                "collect_list(struct(page_token, page_id, problem, next_token, comments)) AS pages"
            )
        )
        .selectExpr(*FETCH_KEY, f"posexplode({chain_expr}) AS (position, page)")
        .selectExpr(*FETCH_KEY, "position + 1 AS page_no", "page.*")
        .selectExpr(
            *_CHAIN_COLUMNS[:-1], f"{running_total_expr} - comments AS comments_before"
        )
    )


def _traverse_by_pointer_doubling(pages: DataFrame) -> DataFrame:
    """Build chains of any length in O(log n) joins, where n is the length of the longest chain.

    ``visited`` holds the first ``stride`` pages of each chain, and ``pointers`` maps each page to the one ``stride``
    pages ahead, with the number of comments skipped. Following the pointers from all visited pages reaches the next
    ``stride`` pages.
    """
    token_lookup = pages.selectExpr(
        *FETCH_KEY, "page_token AS next_token", "page_id AS target"
    )
    edges = lookup_join(
        pages, token_lookup, [*FETCH_KEY, "next_token"], "inner", spread_by="page_id"
    )
    pointers = edges.selectExpr("page_id", "target", "comments AS passed")
    visited = pages.filter("page_token IS NULL").selectExpr(
        "page_id", "1 AS page_no", "0L AS comments_before"
    )
    stride = 1
    while not visited.filter(f"page_no = {stride}").isEmpty():
        pointers = materialize(pointers)
        reached = visited.join(pointers, "page_id").selectExpr(
            "target AS page_id",
            f"page_no + {stride} AS page_no",
            "comments_before + passed AS comments_before",
        )
        # A token cycle revisits pages; the first visit has the minimum of both page_no and comments_before.
        first_visit_aggs = F.expr("min(page_no) AS page_no"), F.expr(
            "min(comments_before) AS comments_before"
        )
        visited = materialize(
            visited.unionByName(reached).groupBy("page_id").agg(*first_visit_aggs)
        )
        next_pointers = pointers.selectExpr(
            "page_id AS target", "target AS next_target", "passed AS next_passed"
        )
        pointers = lookup_join(
            pointers, next_pointers, ["target"], "inner", spread_by="page_id"
        ).selectExpr(
            "page_id", "next_target AS target", "passed + next_passed AS passed"
        )
        stride *= 2
    return pages.join(visited, "page_id").select(*_CHAIN_COLUMNS)
