"""Aligns a text range with a source range to find the passages they share.

A lossless prefilter first drops pairs with too little word overlap. In the remaining pairs, each seed is matched only
to the occurrence nearest its expected position, so there is at most one match per word to chain. Other occurrences of
repeated seeds are not enumerated: an exact search finds the few positions where they could produce a passage.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from commentlake.llm import arrays
from commentlake.llm.chaining import Alignment, Fragment, align_chain, chain_fragments
from commentlake.llm.edit_distances import REPORT_INTERVAL, find_matching_windows
from commentlake.llm.passage_search import (
    TOLERANCE,
    PassageSearchConfig,
    find_ranges_within_edit_rate,
)
from commentlake.llm.seeds import extract_seeds

_FILTER_BITS = 20
_WINDOW_BATCH_SIZE = 256


def align_ranges(
    words: pa.Array,
    sources: pa.Array,
    shifts: pa.Array,
    cut: pa.Array,
    search: PassageSearchConfig,
) -> tuple:
    """Return the row index and alignment fields of each passage that ``words`` shares with ``sources``.

    ``shifts`` is the expected offset of the passage in the source. ``cut`` is a nullable mask with one byte per word,
    set to 1 if the word is already removed. Passages made up only of removed words are not searched for.
    """
    rows = np.arange(len(words))
    for ngram_size in range(1, min(search.seed_words, 2) + 1):
        candidates = _filter_candidate_rows(words, sources, ngram_size, search)
        rows, words, sources = (
            rows[candidates],
            words.take(candidates),
            sources.take(candidates),
        )
    row_ids, positions, source_positions, is_repeated = _match_seeds(
        words, sources, shifts.to_numpy()[rows], search
    )
    merged = _merge_seed_matches((row_ids << 32) + positions, source_positions, search)
    fragments = list(map(Fragment, *(merged & 0xFFFFFFFF).tolist()))
    repeated_positions = positions[is_repeated]
    row_slices = (
        _iter_row_slices(ids, len(rows))
        for ids in (row_ids, merged[0] >> 32, row_ids[is_repeated])
    )
    row_values = zip(words.to_pylist(), sources.to_pylist(), cut.take(rows).to_pylist())
    results = []
    for row, values, seed_slice, fragment_slice, repeated_slice in zip(
        rows.tolist(), row_values, *row_slices
    ):
        if seed_slice.stop - seed_slice.start >= search.least_seeds:
            pair = _RangePair(*values, search)
            for chain in chain_fragments(
                fragments[fragment_slice], search.least_seeds + search.seed_words - 1
            ):
                pair.align(chain)
            if repeated_slice.stop > repeated_slice.start:
                pair.search_around(repeated_positions[repeated_slice])
            results += [
                (row, *passage) for passage in drop_nested_alignments(pair.passages)
            ]
    return tuple(np.array(results, np.int32).reshape(-1, 6).T)


def drop_nested_alignments(alignments: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the ``alignments`` not contained in another, in text order. For equal ranges, the fewest edits wins."""
    max_end = 0
    for alignment in sorted(
        alignments,
        key=lambda alignment: (alignment[0], -alignment[1], *alignment[4:], alignment),
    ):
        if alignment[1] > max_end:
            max_end = alignment[1]
            yield alignment


def _filter_candidate_rows(
    words: pa.Array, sources: pa.Array, ngram_size: int, search: PassageSearchConfig
) -> np.ndarray:
    """Return the rows with a long enough range whose n-grams missing from the source fit within the edit budget."""
    salts = arrays.random_bits(len(words), seed=0)
    source_bitmap = np.zeros(1 << _FILTER_BITS, bool)

    def hash_to_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        row_ids, _, hashes = extract_seeds(column, ngram_size)
        return row_ids, (
            (hashes + salts[row_ids]) >> np.uint64(64 - _FILTER_BITS)
        ).view(np.int64)

    source_bitmap[hash_to_buckets(sources)[1]] = True
    row_ids, buckets = hash_to_buckets(words)
    max_miss_rate = ngram_size * search.max_edit_share
    min_ngrams = search.min_words - ngram_size + 1
    scores = max_miss_rate - ~source_bitmap[buckets]
    # Offset each row's prefix sums far below the previous row's, so that no range can start in an earlier row.
    prefix_sums = np.cumsum(scores) - 4.0 * len(buckets) * row_ids
    best_scores = (
        prefix_sums[min_ngrams - 1 :]
        - np.minimum.accumulate(prefix_sums - scores)[
            : max(len(buckets) - min_ngrams + 1, 0)
        ]
    )
    candidates = row_ids[min_ngrams - 1 :][
        best_scores + max_miss_rate * (ngram_size - 1) + TOLERANCE >= 0
    ]
    return candidates[arrays.is_run_start(candidates)]


def _match_seeds(
    words: pa.Array, sources: pa.Array, shifts: np.ndarray, search: PassageSearchConfig
) -> tuple:
    """Return each shared seed's row, position, nearest source position and whether it is repeated in the source."""
    salts = arrays.random_bits(len(words), seed=0)
    source_row_ids, source_positions, source_seeds = extract_seeds(
        sources, search.seed_words
    )
    source_seeds += salts[source_row_ids]
    order = arrays.argsort_hashes(source_seeds)
    is_group_start = arrays.is_run_start(source_seeds[order])
    distinct_seeds = source_seeds[order[is_group_start]]
    bounds = np.append(np.flatnonzero(is_group_start), len(order))
    occurrences = (np.cumsum(is_group_start) - 1 << 32) + source_positions[order]

    row_ids, positions, seeds = extract_seeds(words, search.seed_words)
    seeds += salts[row_ids]
    order = arrays.argsort_hashes(seeds)
    seed_ids = np.empty(len(seeds), np.int64)
    seed_ids[order] = np.searchsorted(distinct_seeds, seeds[order])
    shared = np.flatnonzero(seed_ids < len(distinct_seeds))
    shared = shared[distinct_seeds[seed_ids[shared]] == seeds[shared]]
    row_ids = row_ids[shared]
    positions = positions[shared]
    seed_ids = seed_ids[shared]
    nearest = occurrences[bounds[seed_ids]]
    is_repeated = np.diff(bounds)[seed_ids] > 1

    seed_ids = seed_ids[is_repeated]
    expected = (seed_ids << 32) + positions[is_repeated] + shifts[row_ids[is_repeated]]
    right_index = np.minimum(
        np.searchsorted(occurrences, expected), bounds[seed_ids + 1] - 1
    )
    right = occurrences[right_index]
    left = occurrences[np.maximum(right_index - 1, bounds[seed_ids])]
    nearest[is_repeated] = np.where(right - expected <= expected - left, right, left)
    return row_ids, positions, nearest & 0xFFFFFFFF, is_repeated


class _RangePair:
    """A text range and a source range, with the ``passages`` aligned between them so far."""

    def __init__(
        self,
        words: bytes,
        source: bytes,
        cut: bytes | None,
        search: PassageSearchConfig,
    ):
        self.passages: list[Alignment] = []
        self._words = np.frombuffer(words, np.uint32)
        self._source = np.frombuffer(source, np.uint32)
        # Two views of the same coverage mask: the bytearray is faster to search and the NumPy array faster to index.
        self._marks = bytearray(cut or len(self._words))
        self._is_covered = np.frombuffer(self._marks, bool)
        self._search = search

    def align(self, chain: list[Fragment]) -> None:
        """Record the passages along ``chain``, unless it has too few seeds or is already fully covered."""
        search = self._search
        num_seeds = sum([fragment.length for fragment in chain]) - (
            search.seed_words - 1
        ) * len(chain)
        if (
            num_seeds < search.least_seeds
            or self._marks.find(0, chain[0].start, chain[-1].end) < 0
        ):
            return
        for steps in align_chain(
            chain,
            memoryview(self._words),
            memoryview(self._source),
            search.max_gap_edits,
        ):
            ranges = [(0, -1)]
            if steps[-1].edits - steps[0].edits > search.max_edit_share * (
                steps[-1].end - steps[0].start
            ):
                starts, ends, _, _, edits = np.array(steps).T
                ranges = zip(
                    *find_ranges_within_edit_rate(
                        starts, ends, edits, search.max_edit_share
                    )
                )
            for first, last in ((steps[first], steps[last]) for first, last in ranges):
                if last.end - first.start >= search.min_words:
                    edits = last.edits - first.edits
                    self.passages.append(
                        first._replace(
                            end=last.end, source_end=last.source_end, edits=edits
                        )
                    )
                    self._is_covered[first.start : last.end] = True

    def search_around(self, seed_positions: np.ndarray) -> None:
        """Search the whole source for each window of ``min_words`` words that contains a given, uncovered seed."""
        window_size = self._search.min_words
        seed_words = self._search.seed_words
        seed_positions = seed_positions[
            ~(
                self._is_covered[seed_positions]
                & self._is_covered[seed_positions + seed_words - 1]
            )
        ]
        if not len(seed_positions):
            return
        starts = np.arange(len(self._words) - window_size + 1)
        starts = starts[
            seed_positions.searchsorted(starts)
            < seed_positions.searchsorted(starts + window_size - seed_words, "right")
        ]
        sorted_source = np.sort(self._source)
        missing_counts = np.concatenate(
            [
                [0],
                sorted_source[sorted_source[:-1].searchsorted(self._words)]
                != self._words,
            ]
        ).cumsum()
        starts = starts[
            missing_counts[starts + window_size] - missing_counts[starts]
            <= self._search.max_edits
        ].tolist()
        while starts := self._open(starts):
            batch, starts = starts[:_WINDOW_BATCH_SIZE], starts[_WINDOW_BATCH_SIZE:]
            windows = self._words[np.add.outer(batch, np.arange(window_size))]
            for source_end, rows in find_matching_windows(
                windows, self._source.tolist(), self._search.max_edits
            ):
                matched = self._open([batch[row] for row in rows.tolist()])
                # Adjacent windows match through the same alignment, so align only one per group.
                group_starts = [
                    i
                    for i, start in enumerate(matched)
                    if i == 0 or start != matched[i - 1] + 1
                ]
                for group_start, group_end in zip(
                    group_starts, [*group_starts[1:], len(matched)]
                ):
                    self._align_window(
                        matched[(group_start + group_end) // 2], source_end
                    )
                if matched and not self._open(batch):
                    break

    def _open(self, starts: list[int]) -> list[int]:
        """Return the ``starts`` of the windows that still contain an uncovered word."""
        find = self._marks.find
        window_size = self._search.min_words
        return [start for start in starts if find(0, start, start + window_size) >= 0]

    def _align_window(self, start: int, source_end: int) -> None:
        """Align the best chain of seed matches between a window and the source region it approximately matches.

        Repeated words produce many fragments that are nested in a longer one in both texts. These are dropped, since
        extending the longer fragment covers them.
        """
        search = self._search
        source_start = max(
            source_end - search.min_words - search.max_edits - REPORT_INTERVAL, 0
        )
        is_match = (
            self._words[start : start + search.min_words, None]
            == self._source[source_start:source_end]
        )
        for _ in range(search.seed_words - 1):
            is_match = is_match[:-1, :-1] & is_match[1:, 1:]
        positions, source_positions = is_match.nonzero()
        diagonals = (
            source_positions
            - positions
            - (source_end - source_start - search.min_words)
        )
        (in_band,) = (
            (diagonals <= search.max_edits)
            & (diagonals >= -REPORT_INTERVAL - search.max_edits)
        ).nonzero()
        if len(in_band):
            order = in_band[diagonals[in_band].argsort(kind="stable")]
            fragments = _merge_seed_matches(
                start + positions[order], source_start + source_positions[order], search
            )
            start_diff, source_diff, length_diff = (
                fragments[:, :, None] - fragments[:, None, :]
            )
            is_nested = (np.minimum(start_diff, source_diff) >= 0) & (
                np.maximum(start_diff, source_diff) + length_diff <= 0
            )
            maximal_fragments = fragments[:, is_nested.sum(axis=1) == 1]
            self.align(
                next(
                    chain_fragments(sorted(map(Fragment, *maximal_fragments.tolist())))
                )
            )


def _merge_seed_matches(
    positions: np.ndarray, source_positions: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Merge consecutive seed matches into fragments and return their starts, source starts and lengths."""
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (positions[1:] - positions[:-1] != 1) | (
        source_positions[1:] - source_positions[:-1] != 1
    )
    (boundaries,) = is_boundary.nonzero()
    run_starts = boundaries[:-1]
    return np.array(
        [
            positions[run_starts],
            source_positions[run_starts],
            boundaries[1:] - run_starts + (search.seed_words - 1),
        ]
    )


def _iter_row_slices(row_ids: np.ndarray, num_rows: int) -> Iterator[slice]:
    """Return the slice of ``row_ids`` that belongs to each row. ``row_ids`` must be sorted in ascending order."""
    bounds = np.searchsorted(row_ids, np.arange(num_rows + 1)).tolist()
    return map(slice, bounds, bounds[1:])
