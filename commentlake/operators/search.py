"""Keyword search in the video catalog."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.literals import complex_literal
from commentlake.functions.times import time_literal
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import top_n_per_group
from commentlake.sources.storage import materialize

# Each keyword is indexed by its longest prefix that has one of these lengths.
PREFIX_WIDTHS = (0, 1, 2, 4, 8)
PIECE_LENGTH = 1000
# Caps the Bloom filter at 1 MiB. False positives rise beyond a few million prefixes, but there are no false negatives.
MAX_FILTER_WORDS = 1 << 17


def search_videos(
    keywords: DataFrame,
    catalog: DataFrame,
    as_of: datetime,
    days_back: int = 60,
    limit: int = 50,
) -> DataFrame:
    """Return the newest videos within ``days_back`` whose title or description contains each keyword, ignoring case."""
    normalized = materialize(
        keywords.select("keyword")
        .distinct()
        .selectExpr("keyword", "lower(keyword) AS phrase")
    )
    recent_videos = catalog.filter(
        f"published_at >= {time_literal(as_of - timedelta(days=days_back))}"
    )
    texts = recent_videos.selectExpr(
        "video_id", "published_at", "array(lower(title), lower(description)) AS texts"
    )
    matches = _match_phrases(texts, normalized.select("phrase").distinct()).distinct()
    newest_matches = top_n_per_group(
        matches, ["phrase"], "published_at DESC, video_id", limit
    )
    return normalized.join(newest_matches, "phrase").select(
        "keyword", "place", "video_id", "published_at"
    )


def _match_phrases(videos: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match videos to each ``phrase`` their ``texts`` contain, using equi-joins instead of a cross join.

    Each text position is checked within its row against a Bloom filter of phrase prefixes, and only the hits are
    exploded into rows. For each prefix match, a substring is extracted for every phrase length with that prefix and
    semi-joined to the phrases. The work per text does not grow with the number of phrases.
    """
    width_expr = (
        f"array_max(filter(array{PREFIX_WIDTHS}, width -> width <= length(phrase)))"
    )
    prefixes = phrases.selectExpr(
        f"left(phrase, {width_expr}) AS prefix", "length(phrase) AS phrase_length"
    ).distinct()
    width_stats = prefixes.groupBy(F.length("prefix")).agg(
        F.max("phrase_length"), F.count("*")
    ).collect() or [(0, 0, 1)]
    widths, max_lengths, prefix_counts = zip(*width_stats)

    might_contain = _build_bloom_filter_expr(
        prefixes, "window", words=min(sum(prefix_counts), MAX_FILTER_WORDS)
    )
    hit_struct = f"struct(window AS prefix, substring(piece, position + 1, {max(max_lengths)}) AS rest)"
    ngram_exprs = (
        f"regexp_extract_all(piece, '(?s)(?=(.{{{width}}})).?', 1)" for width in widths
    )
    hit_exprs = (
        f"array_compact(transform({expr}, (window, position) -> if({might_contain}, {hit_struct}, NULL)))"
        for expr in ngram_exprs
    )
    bloom_hits = _split_into_chunks(videos, max(max_lengths)).selectExpr(
        "* EXCEPT (piece)", f"inline(concat({', '.join(hit_exprs)}))"
    )
    prefix_matches = lookup_join(
        materialize(bloom_hits), prefixes, ["prefix"], "inner", spread_by="video_id"
    )
    candidates = prefix_matches.selectExpr(
        "video_id", "published_at", "left(rest, phrase_length) AS phrase"
    )
    return lookup_join(
        candidates, phrases, ["phrase"], "left_semi", spread_by="video_id"
    )


def _build_bloom_filter_expr(prefixes: DataFrame, value: str, words: int) -> str:
    """Build a SQL predicate that tests ``value`` against a Bloom filter of ``prefixes`` with ``64 * words`` bits."""
    bit_positions = prefixes.selectExpr(f"pmod(hash(prefix), {64 * words}) AS slot")
    bitmasks = dict(
        bit_positions.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, slot % 64))"))
        .collect()
    )
    bit_array = complex_literal(
        [bitmasks.get(word_index, 0) for word_index in range(words)], "array<bigint>"
    )
    position_expr = f"pmod(hash({value}), {64 * words})"
    return (
        f"getbit({bit_array}[shiftright({position_expr}, 6)], {position_expr} % 64) = 1"
    )


def _split_into_chunks(videos: DataFrame, overlap: int) -> DataFrame:
    """Split ``texts`` into overlapping chunks, because seeking to a character offset takes linear time."""
    step = max(PIECE_LENGTH, overlap)
    split_expr = (
        f"regexp_extract_all(text, '(?s)(?=(.{{1,{step + overlap}}})).{{1,{step}}}', 1)"
    )
    chunks_expr = f"flatten(transform(array_compact(texts), text -> if(length(text) > {step}, {split_expr}, array(text))))"
    return videos.selectExpr(
        "video_id", "published_at", f"explode({chunks_expr}) AS piece"
    )
