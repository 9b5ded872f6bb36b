"""Exact substring deduplication: removes long repeated byte strings from a corpus using distributed prefix doubling.

One row per byte would make each round about 40 times the size of the corpus, so the suffix array is sparse. Suffixes
start at *synchronising positions*, about one every ``min_bytes / 6`` bytes. These depend only on the bytes that follow
them, so all copies of a string have them at the same offsets. A *phrase* is the range from one such position to the
next, including the lookahead bytes that determine the next.

1. Sort suffixes by their first phrase. A suffix's rank is the position of one representative with the same prefix.
2. Pair each rank with the rank 1, 2, 4, ... phrases ahead, then sort and rerank the pairs. A suffix is finished when it
   is unique, or when its prefix exceeds the length threshold. In the latter case the prefix covers every ``min_bytes``
   window that starts in its first phrase, so all of those windows are duplicates.
3. Resolve the two edges of each repeat, where only some of a phrase's windows may be duplicates. A window contains the
   entire next phrase, so these windows are compared, at every byte offset, with those preceding phrases of equal rank.

Phrases and windows are compared by 64-bit hash. Hash collisions cannot cause false negatives.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import (
    DOCUMENT_KEY,
    HOT_KEY_MIN_SAMPLED_ROWS,
    SAMPLED_ROWS_PER_PARTITION,
    explode_texts,
    get_sample_partition_count,
    store,
    stores_result,
    make_arrow_udf,
    unwrap_documents,
    with_leader,
    wrap_documents,
)

EDGES_PER_GROUP = 200

_GRAM_BYTES = 8
_SAMPLED_TEXTS_PER_PARTITION = 20
_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]


def remove_repeated_strings(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in ``documents``.

    Adds ``removed_spans``, the maximal removed ranges as UTF-8 byte offsets, and ``kept_bytes``, the remaining bytes,
    which may start or end mid-character. Existing columns with these names are overwritten. All occurrences are
    removed, including the first. Occurrences may overlap or be in the same text, but never cross text boundaries.

    Null text is treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are not truncated.
    Duplicate rows count as repeats of each other; ids may be null or non-unique. Empty input gives empty output.
    """
    if min_bytes < _GRAM_BYTES + 2:
        raise ValueError(f"min_bytes must be at least {_GRAM_BYTES + 2}")
    df = wrap_documents(documents).withColumn(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text"))
    )
    df = df.join(
        _repeated_spans(df.select(*DOCUMENT_KEY, "text"), min_bytes),
        DOCUMENT_KEY,
        "left",
    )
    remove_udf = make_arrow_udf(
        partial(_remove_repeated_spans, min_bytes=min_bytes),
        "spans array<struct<start: int, end: int>>, kept binary",
    )
    result = remove_udf(F.when(F.col("spans").isNotNull(), F.col("text")), "spans")
    kept_bytes = F.coalesce(result["kept"], F.col("text").cast("binary"), F.lit(b""))
    return unwrap_documents(
        df, {"removed_spans": result["spans"], "kept_bytes": kept_bytes}
    )


@stores_result
def _repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the possibly overlapping ``spans`` to remove from each text with repeats, as packed (start, end) bigints."""
    runs = _runs_of_windows(texts, min_bytes)
    confirmed = runs.filter("is_settled").selectExpr(
        *DOCUMENT_KEY, "start", f"start + windows + {min_bytes - 1} AS end"
    )
    spans = confirmed.unionByName(
        _find_repeats_at_edges(texts, _select_edge_runs(runs), min_bytes)
    )
    return spans.groupBy(DOCUMENT_KEY).agg(
        F.expr("collect_set(shiftleft(bigint(start), 32) + end) AS spans")
    )


@stores_result
def _runs_of_windows(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the run of windows before each duplicate phrase: its ``start``, ``windows`` count and that phrase's ``rank``.

    ``is_settled`` marks runs whose windows were all confirmed as duplicates by prefix doubling. ``is_copy`` marks all
    but one run in each group of identical settled runs.
    """
    schema = "start int, reach int, windows_before int, prefix bigint"

    def build_suffixes(df: DataFrame) -> DataFrame:
        # All phrases of a text come from one task, so their positions are consecutive. Sorting the texts keeps the
        # numbering deterministic across task retries.
        df = df.sortWithinPartitions(DOCUMENT_KEY)
        phrases = explode_texts(
            df, partial(_build_sparse_suffixes, min_bytes=min_bytes), schema
        )
        return phrases.withColumn("position", F.monotonically_increasing_id())

    sample = build_suffixes(
        _sample_for_broadcast(texts, texts.count(), _SAMPLED_TEXTS_PER_PARTITION)
    )
    candidates = _rerank(
        build_suffixes(texts), sample.selectExpr("prefix", "-1 - position AS position")
    )
    confirmed = _run_prefix_doubling(candidates.select("position", "reach", "rank"))
    predecessors = confirmed.selectExpr(
        "position + 1 AS position", "rank != position AS is_copy"
    )
    return (
        candidates.filter("windows_before > 0")
        .join(predecessors, "position", "left")
        .selectExpr(
            *DOCUMENT_KEY,
            "start - windows_before AS start",
            "windows_before AS windows",
            "rank",
            "is_copy IS NOT NULL AS is_settled",
            "is_copy IS TRUE AS is_copy",
        )
    )


def _run_prefix_doubling(ranked: DataFrame) -> DataFrame:
    """Return the suffixes whose first ``reach`` phrases match those of another suffix, ranked by that prefix."""
    length, finished = 1, []
    while count := (active := ranked.filter(f"reach > {length}")).count():
        finished.append(ranked.filter(f"reach <= {length}"))
        sample = F.broadcast(
            _sample_for_broadcast(active, count, SAMPLED_ROWS_PER_PARTITION)
        )
        ranked = _rerank(
            _pair_ranks(active, ranked, length), _pair_ranks(sample, ranked, length)
        )
        length *= 2
    return reduce(lambda left, right: left.unionByName(right), finished, ranked)


def _pair_ranks(suffixes: DataFrame, ranked: DataFrame, length: int) -> DataFrame:
    """Pair each rank with the rank ``length`` phrases ahead, clamping the last step to end exactly at ``reach``."""
    with_offset = suffixes.withColumn(
        "offset", F.expr(f"least({length}, reach - {length})")
    )
    later_ranks = ranked.selectExpr("position AS later_position", "rank AS later_rank")
    paired = with_offset.join(later_ranks, F.expr("later_position = position + offset"))
    return paired.selectExpr(
        "position", "reach", "struct(rank, later_rank, offset) AS prefix"
    )


def _rerank(suffixes: DataFrame, sample: DataFrame) -> DataFrame:
    """Sort suffixes by ``prefix`` and materialise the non-unique ones, replacing ``prefix`` with ``rank``.

    To avoid skew, hot keys (the most frequent prefixes in ``sample``, at most ten per partition) take their rank from
    the sample. Their suffixes then need not be co-located and are spread evenly across partitions.
    """
    counts = sample.groupBy("prefix").agg(
        F.expr("count(*) AS sightings"), F.expr("min(position) AS hot_rank")
    )
    frequent = counts.filter(f"sightings >= {HOT_KEY_MIN_SAMPLED_ROWS}").orderBy(
        F.desc("sightings")
    )
    hot_keys = frequent.limit(
        10 * get_sample_partition_count(sample.sparkSession)
    ).drop("sightings")
    over_prefix = "OVER (PARTITION BY sort_key, prefix)"
    return store(
        suffixes.join(F.broadcast(hot_keys), "prefix", "left")
        .selectExpr(
            "*", "if(hot_rank IS NULL, hash(prefix), hash(position)) AS sort_key"
        )
        .selectExpr(
            "*",
            f"min(position) {over_prefix} AS first",
            f"count(*) {over_prefix} AS copies",
        )
        .filter("copies > 1 OR hot_rank IS NOT NULL")
        .selectExpr(
            *suffixes.drop("prefix").columns, "coalesce(hot_rank, first) AS rank"
        )
    )


def _sample_for_broadcast(
    df: DataFrame, row_count: int, per_partition: int
) -> DataFrame:
    """Return a sample small enough to broadcast, regardless of table or cluster size."""
    return df.sample(
        min(
            1.0,
            per_partition
            * get_sample_partition_count(df.sparkSession)
            / max(row_count, 1),
        ),
        seed=0,
    )


def _select_edge_runs(runs: DataFrame) -> DataFrame:
    """Collect, per text, the ``runs`` of windows that must be compared at every byte offset.

    These are the runs that prefix doubling left unresolved, plus one representative of each group of identical settled
    runs that they could match. Runs that precede a frequent phrase are salted across several shards.
    """
    candidates = with_leader(runs.filter("NOT is_copy"), "rank", "is_settled").filter(
        "NOT leader AND group_size > 1"
    )
    num_shards = f"ceil(group_size / {EDGES_PER_GROUP})"
    shard = f"if({num_shards} > 1, pmod(xxhash64(doc_id, start), {num_shards}), NULL) AS shard"
    return candidates.groupBy(DOCUMENT_KEY).agg(
        F.expr(f"collect_list(struct(start, windows, rank, {shard})) AS runs")
    )


def _find_repeats_at_edges(
    texts: DataFrame, edges: DataFrame, min_bytes: int
) -> DataFrame:
    """Find the spans of duplicate windows in ``edges``, first within each shard, then across a phrase's shards."""
    excerpts = texts.join(edges, DOCUMENT_KEY).mapInArrow(
        partial(_extract_excerpts, min_bytes=min_bytes),
        "doc_id bigint, text_hash int, start int, rank bigint, shard bigint, excerpt binary",
    )
    runs = F.collect_list(F.struct(*DOCUMENT_KEY, "start", "excerpt")).alias("runs")
    compared = (
        excerpts.repartition("rank", "shard")
        .groupBy("rank", "shard")
        .agg(runs)
        .mapInArrow(
            partial(_compare_windows, min_bytes=min_bytes),
            "doc_id bigint, text_hash int, start int, end int, window bigint",
        )
    )
    compared = store(compared)
    cross_shard = with_leader(
        compared.filter("window IS NOT NULL"), "window", "start"
    ).filter("group_size > 1")
    return (
        compared.filter("window IS NULL")
        .select(_SPAN_COLUMNS)
        .unionByName(cross_shard.select(_SPAN_COLUMNS))
    )


def _find_syncmer_positions(data: np.ndarray, gap: int) -> np.ndarray:
    """Return the closed syncmers: positions where the first or last of the next ``gap + 1`` n-grams has the minimum hash.

    Any ``gap`` consecutive positions contain at least one.
    """
    positions = []
    for offset in range(0, len(data) - gap - _GRAM_BYTES + 1, arrays.SLICE_BYTES):
        grams = arrays.uint64_view(
            data[offset : offset + arrays.SLICE_BYTES + gap + _GRAM_BYTES - 1]
        )
        hashes = (grams * arrays.GOLDEN_RATIO >> np.uint64(32)).astype(np.uint32)
        min_hashes = arrays.sliding_reduce(np.minimum, hashes, gap + 1)
        positions.append(
            offset
            + np.flatnonzero(
                (min_hashes == hashes[:-gap]) | (min_hashes == hashes[gap:])
            )
        )
    return np.concatenate([np.empty(0, np.int64), *positions])


class _Phrases(NamedTuple):
    """Byte ranges and hashes of consecutive phrases. ``owners`` holds the index of each phrase's text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _make_phrase_parser(
    data: np.ndarray, min_bytes: int
) -> Callable[[np.ndarray, np.ndarray], _Phrases]:
    """Return a function that splits texts in ``data``, given their offsets, into phrases. Short texts yield none."""
    # A window must contain its first two synchronising positions and the lookahead bytes that determine the second.
    gap = (min_bytes + 1 - _GRAM_BYTES) // 3
    overlap = gap + _GRAM_BYTES - 1
    boundaries = _find_syncmer_positions(data, gap) + 1

    def parse(text_starts: np.ndarray, text_ends: np.ndarray) -> _Phrases:
        starts = np.sort(np.append(text_starts, boundaries))
        text_ids = np.searchsorted(text_starts, starts, "right") - 1
        is_long = (text_ends - text_starts >= min_bytes)[text_ids]
        is_valid = (
            arrays.is_run_start(starts)
            & is_long
            & (starts + overlap <= text_ends[text_ids])
        )
        starts = starts[is_valid]
        text_ids = text_ids[is_valid]
        ends = np.where(
            np.roll(arrays.is_run_start(text_ids), -1),
            text_ends[text_ids],
            np.roll(starts, -1) + overlap,
        )
        return _Phrases(text_ids, starts, ends, arrays.span_hashes(data, starts, ends))

    return parse


def _find_periodic_interiors(
    phrases: _Phrases, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the interiors of periodic regions, which need no suffixes.

    A region with a short period, such as a single repeated word, has one or two phrases per period. After the first
    window and period, every window duplicates an earlier one, except those that extend past the end of the region.
    """
    text_ids, starts, ends, hashes = phrases
    recurring = (
        np.flatnonzero((hashes[2:] == hashes[:-2]) & (text_ids[2:] == text_ids[:-2]))
        + 2
    )
    run_starts, run_ends = arrays.merge_spans(recurring, recurring + 1)
    interior_starts = starts[run_starts] + min_bytes
    interior_ends = ends[run_ends - 1] - min_bytes + 1
    return (
        interior_starts[interior_starts < interior_ends],
        interior_ends[interior_starts < interior_ends],
    )


def _build_sparse_suffixes(texts: pa.Array, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Build one suffix per phrase, excluding the periodic interiors of the texts.

    ``reach`` is the number of phrases needed to exceed the length threshold. ``windows_before`` is the number of
    windows that start in the previous phrase, or 0 if the first of them does not fit.
    """
    data, text_starts, text_ends = arrays.pack_texts(texts)
    parse = _make_phrase_parser(data, min_bytes)
    phrases = parse(text_starts, text_ends)
    interior_starts, interior_ends = _find_periodic_interiors(phrases, min_bytes)
    part_starts = np.sort(np.append(text_starts, interior_ends))
    part_ends = np.sort(np.append(text_ends, interior_starts))
    part_ids, starts, ends, hashes = (
        parse(part_starts, part_ends) if len(interior_starts) else phrases
    )

    indices = np.arange(len(starts))
    part_last = np.searchsorted(part_ids, part_ids, "right") - 1
    next_starts = np.roll(starts, -1)
    previous_starts = np.roll(starts, 1)
    prefix_last = np.where(
        indices == part_last,
        part_last,
        np.minimum(np.searchsorted(ends, next_starts - 1 + min_bytes), part_last),
    )
    follows_window = ~arrays.is_run_start(part_ids) & (
        previous_starts + min_bytes <= part_ends[part_ids]
    )
    windows_before = (starts - previous_starts) * follows_window
    text_ids = np.searchsorted(text_ends, starts)
    return (
        text_ids,
        starts - text_starts[text_ids],
        prefix_last - indices + 1,
        windows_before,
        hashes.view(np.int64),
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes covered by each run of windows."""
    for input_batch in batches:
        for batch_slice in arrays.iter_batch_slices(
            arrays.value_lengths(input_batch["text"])
        ):
            batch = input_batch[batch_slice]
            contents = batch["text"].cast(pa.binary()).to_pylist()
            text_ids, _ = arrays.expand_groups(arrays.value_lengths(batch["runs"]))
            starts, windows, ranks, shards = batch["runs"].flatten().flatten()
            excerpts = [
                contents[text_id][start : start + count - 1 + min_bytes]
                for text_id, start, count in zip(
                    text_ids.tolist(),
                    starts.to_numpy().tolist(),
                    windows.to_numpy().tolist(),
                )
            ]
            columns = [
                *batch.select(DOCUMENT_KEY).take(text_ids).columns,
                starts,
                ranks,
                shards,
                pa.array(excerpts),
            ]
            yield pa.record_batch(
                columns, [*DOCUMENT_KEY, "start", "rank", "shard", "excerpt"]
            )


def _compare_windows(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans duplicated within a group and, for sharded groups, each distinct ``window`` hash."""
    for batch in batches:
        sizes = arrays.value_lengths(batch["runs"])
        for batch_slice in arrays.iter_batch_slices(sizes.astype(np.int64) * min_bytes):
            runs = batch["runs"][batch_slice].flatten()
            data, excerpt_starts, excerpt_ends = arrays.pack_texts(
                runs.field("excerpt")
            )
            run_ids, offsets = arrays.expand_groups(
                excerpt_ends - excerpt_starts - min_bytes + 1
            )
            starts = excerpt_starts[run_ids] + offsets
            hashes = arrays.window_hashes(
                arrays.mix64(arrays.uint64_view(data).copy()), min_bytes, covered=8
            )[starts]
            order = np.argsort(hashes)
            is_first = arrays.is_run_start(hashes[order])
            repeats = np.sort(starts[order[~(is_first & np.roll(is_first, -1))]])
            yield _map_spans_to_texts(
                runs,
                excerpt_starts,
                *arrays.merge_spans(repeats, repeats + min_bytes),
                None,
            )

            is_sharded = np.repeat(
                batch["shard"][batch_slice].is_valid().to_numpy(zero_copy_only=False),
                sizes[batch_slice],
            )
            distinct = order[is_first & is_sharded[run_ids[order]]]
            yield _map_spans_to_texts(
                runs,
                excerpt_starts,
                starts[distinct],
                starts[distinct] + min_bytes,
                hashes[distinct].view(np.int64),
            )


def _map_spans_to_texts(
    runs: pa.StructArray,
    excerpt_starts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    hashes: np.ndarray | None,
) -> pa.RecordBatch:
    """Convert byte ranges in the packed excerpt buffer to ranges in the source texts."""
    run_ids = np.searchsorted(excerpt_starts, starts, "right") - 1
    shift = runs.field("start").to_numpy()[run_ids] - excerpt_starts[run_ids]
    columns = {name: runs.field(name).take(run_ids) for name in DOCUMENT_KEY}
    columns |= {
        "start": (starts + shift).astype(np.int32),
        "end": (ends + shift).astype(np.int32),
    }
    return pa.record_batch(
        columns
        | {"window": pa.nulls(len(run_ids), pa.int64()) if hashes is None else hashes}
    )


def _remove_repeated_spans(
    texts: pa.Array, spans: pa.Array, min_bytes: int
) -> list[dict]:
    """Remove ``spans`` and periodic interiors from the texts.

    A text with a periodic interior always has a span too, at the start of the periodic region.
    """
    data, text_starts, text_ends = arrays.pack_texts(texts)
    interior_starts, interior_ends = _find_periodic_interiors(
        _make_phrase_parser(data, min_bytes)(text_starts, text_ends), min_bytes
    )
    text_ids, _ = arrays.expand_groups(arrays.value_lengths(spans))
    starts, ends = (
        np.divmod(spans.flatten().to_numpy(), 1 << 32) + text_starts[text_ids]
    )
    ends = np.minimum(ends, text_ends[text_ids])
    starts, ends = arrays.merge_spans(
        np.append(starts, interior_starts),
        np.append(ends, interior_ends + min_bytes - 1),
    )

    results = [{"spans": []}] * len(texts)
    for text_id in np.unique(text_ids):
        text_start = text_starts[text_id]
        text_end = text_ends[text_id]
        span_slice = slice(*np.searchsorted(starts, [text_start, text_end]))
        span_starts = starts[span_slice] - text_start
        span_ends = ends[span_slice] - text_start
        kept_bytes = arrays.remove_spans(
            data[text_start:text_end].tobytes(), span_starts, span_ends
        )
        results[text_id] = {
            "spans": list(zip(span_starts.tolist(), span_ends.tolist())),
            "kept": kept_bytes,
        }
    return results
