"""Defines repeated passages and uses shared seeds to generate the candidate document ranges to compare.

One edit affects at most ``seed_words`` seeds, so the number of seeds missing between two shared seeds gives a lower
bound on the edits in that gap. A range is pruned only if this lower bound exceeds a passage's edit budget.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from commentlake.llm import arrays
from commentlake.llm.seeds import RUN_DTYPE, SOURCE_BLOCK_WORDS, unpack_binary

SIGNATURE_WORDS = 8
# Floating-point tolerance for comparing sums of edits.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds that define a repeated passage and control the search.

    A passage has at least ``min_words`` words, an edit rate against its source of at most ``max_edit_share``, and at
    most ``max_gap_edits`` edits between two seeds. Beyond its outermost seeds, edits may not outnumber matching words.

    If its seeds span ``min_words``, all earlier documents are searched until the seeds at both of its ends are removed.
    If edits near its ends shorten that span, but it still reaches ``min_seeded_words``, only the documents where those
    seeds first occur are searched.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    max_gap_edits: int = 20
    min_seeded_words: int = 20

    def __post_init__(self):
        if not (
            0 <= self.max_edit_share < 1
            and 1 <= self.min_seeded_words <= self.min_words
        ):
            raise ValueError(
                "Expected 0 <= max_edit_share < 1 and 1 <= min_seeded_words <= min_words"
            )

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact match guaranteed in every passage, however its edits are distributed."""
        lengths = np.arange(self.min_words, 2 * self.min_words + 1)
        edits = np.floor(self.max_edit_share * lengths + TOLERANCE)
        return int(np.ceil((lengths - edits) / (edits + 1)).min())

    @cached_property
    def max_edits(self) -> int:
        """Maximum number of edits in a minimum-length passage."""
        return int(self.max_edit_share * self.min_words + TOLERANCE)

    @cached_property
    def least_seeds(self) -> int:
        """Number of seeds that a minimum-length passage is guaranteed to share with its source."""
        return max(self.min_words + 1 - self.seed_words * (self.max_edits + 1), 1)

    @property
    def core_words(self) -> int:
        """Length above which a passage can be split at a seed into two parts, one of which is itself a passage."""
        return 2 * self.min_words + self.seed_words * (self.max_gap_edits - 1)


class _Runs(NamedTuple):
    """Runs of shared seeds from multiple rows, flattened into parallel arrays."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    sources: np.ndarray
    holders: np.ndarray
    source_starts: np.ndarray

    @classmethod
    def of(cls, runs: pa.Array, with_own: bool = True) -> "_Runs":
        """Unpack ``runs``. If ``with_own`` is false, keep only those whose source is an earlier document."""
        records = unpack_binary(runs, RUN_DTYPE)
        row_ids = np.repeat(
            np.arange(len(runs)), arrays.value_lengths(runs) // RUN_DTYPE.itemsize
        )
        unpacked = cls(
            row_ids,
            *(
                records[name].astype(np.int64)
                for name in RUN_DTYPE.names
                if name != "is_own"
            ),
        )
        return (
            unpacked if with_own else unpacked.take(np.flatnonzero(~records["is_own"]))
        )

    def take(self, indices: np.ndarray) -> "_Runs":
        return _Runs(*(field[indices] for field in self))

    def names(self) -> np.ndarray:
        """Return each run's key: a hash of the fields its seeds have in common, identical wherever one of them occurs."""
        run_keys = np.zeros(len(self.owners), np.uint64)
        for field in (
            self.sources,
            self.holders,
            self.source_starts // SOURCE_BLOCK_WORDS,
        ):
            run_keys = arrays.mix64(
                run_keys + field.view(np.uint64) + arrays.GOLDEN_RATIO
            )
        return run_keys.view(np.int64)


def first_trials(shared_runs: pa.Array, search: PassageSearchConfig) -> tuple:
    """Return the row, range, first-occurrence source, source range and expected shift of each alignment candidate.

    Within each span that could contain passages, runs with the same source and a similar offset form one candidate.
    The candidate with the most seeds is extended to the whole span, because a copy also contains everything that its
    source copied from other documents.
    """
    runs = _Runs.of(shared_runs, with_own=False)
    first_runs, last_runs = _find_candidate_spans(runs, search)
    span_starts = runs.starts[first_runs]
    span_ends = runs.ends[last_runs]
    span_ids, index_in_span = arrays.expand_groups(last_runs - first_runs + 1)
    runs = runs.take(first_runs[span_ids] + index_in_span)
    runs = runs.take(
        np.lexsort([runs.source_starts - runs.starts, runs.sources, span_ids])
    )
    offsets = runs.source_starts - runs.starts
    seed_counts = runs.ends - runs.starts - search.seed_words + 1
    is_group_start = arrays.is_run_start(span_ids) | arrays.is_run_start(runs.sources)
    is_group_start |= offsets - np.roll(offsets, 1) > search.max_gap_edits
    group_starts = np.flatnonzero(is_group_start)

    starts = np.minimum.reduceat(runs.starts, group_starts)
    ends = np.maximum.reduceat(runs.ends, group_starts)
    seed_totals = np.add.reduceat(seed_counts, group_starts)
    best_groups = np.lexsort([starts, -seed_totals, span_ids[group_starts]])[
        arrays.is_run_start(span_ids[group_starts])
    ]
    starts[best_groups], ends[best_groups], seed_totals[best_groups] = (
        span_starts,
        span_ends,
        search.least_seeds,
    )
    starts = np.maximum(starts - search.min_words, 0)
    ends = ends + search.min_words
    source_starts = np.maximum(starts + offsets[group_starts] - search.max_gap_edits, 0)
    source_ends = (
        ends + np.maximum.reduceat(offsets, group_starts) + search.max_gap_edits
    )
    longest_runs = np.lexsort([runs.starts, -seed_counts, np.cumsum(is_group_start)])[
        group_starts
    ]
    source_fields = runs.sources[group_starts], source_starts, source_ends
    fields = (
        runs.owners[group_starts],
        starts,
        ends,
        *source_fields,
        starts + offsets[longest_runs] - source_starts,
    )
    return tuple(field[seed_totals >= search.least_seeds] for field in fields)


def wanted_pairs(
    shared_runs: pa.Array, cut: pa.ListArray, search: PassageSearchConfig
) -> tuple:
    """Return the endpoint pairs with an endpoint not covered by ``cut``, each with the run key of its rarer endpoint.

    See :func:`_find_endpoint_pairs`.
    """
    runs = _Runs.of(shared_runs, with_own=False)
    starts = (runs.owners << 32) + runs.starts
    row_offsets = arrays.expand_groups(arrays.value_lengths(cut))[0] << 32
    bounds = (
        np.append(-1, row_offsets + cut.flatten().field(name).to_numpy())
        for name in ("start", "end")
    )
    cut_starts, cut_ends = arrays.merge_spans(*bounds)
    is_uncovered = (
        cut_ends[np.searchsorted(cut_starts, starts, "right") - 1]
        < (runs.owners << 32) + runs.ends
    )
    first_runs, last_runs = _find_endpoint_pairs(
        runs, is_uncovered, search, as_source=False
    )
    rarer_runs = np.where(
        runs.holders[first_runs] <= runs.holders[last_runs], first_runs, last_runs
    )
    return (
        *_describe_pairs(runs, first_runs, last_runs, search),
        runs.names()[rarer_runs],
    )


def run_names(shared_runs: pa.Array) -> tuple:
    """Return the distinct run keys of each row, with their row indices."""
    runs = _Runs.of(shared_runs)
    _, distinct_indices = np.unique(runs.names() + runs.owners, return_index=True)
    return runs.owners[distinct_indices], runs.names()[distinct_indices]


def held_pairs(
    shared_runs: pa.Array,
    anchors: pa.ListArray,
    keys: pa.Array,
    words: pa.Array,
    ranks: pa.Array,
    search: PassageSearchConfig,
) -> tuple:
    """Return the source-side endpoint pairs that match ``keys`` and have an endpoint in ``anchors``, with their words.

    ``keys`` are big-endian 64-bit integers. Pairs are deduplicated by their words: within a row the first is kept, and
    across rows with the same pair key the one with the lowest of ``ranks``. See :func:`_find_endpoint_pairs`.
    """
    runs = _Runs.of(shared_runs)
    is_anchor = np.isin(runs.names(), anchors.flatten().to_numpy())
    endpoints = _find_endpoint_pairs(runs, is_anchor, search, as_source=True)
    is_key_match = pc.is_in(
        _hash_pairs(runs, *endpoints),
        pa.array(unpack_binary(keys, ">i8").astype(np.int64)),
    )
    matched = np.flatnonzero(is_key_match.to_numpy(zero_copy_only=False))
    fields = _describe_pairs(
        runs, *(endpoint[matched] for endpoint in endpoints), search
    )
    texts, first_in_row = words.to_pylist(), {}
    for index, (row, _, start, end) in enumerate(
        zip(*(field.tolist() for field in fields[:4]))
    ):
        first_in_row.setdefault((row, texts[row][4 * start : 4 * end]), index)
    ranks, pair_keys, deduplicated = ranks.to_pylist(), fields[1].tolist(), {}
    for (_, content), index in sorted(
        first_in_row.items(), key=lambda item: ranks[item[0][0]]
    ):
        deduplicated.setdefault((pair_keys[index], content), index)
    return *(field[list(deduplicated.values())] for field in fields), [
        content for _, content in deduplicated
    ]


def word_signatures(words: pa.Array) -> pa.Array:
    """Return a bitset signature for each range of word hashes, setting one bit per (word, occurrence number).

    A bit set for a range but not for a source means that the source has too few occurrences of a word, which implies
    an edit.
    """
    keys = np.sort(
        (arrays.expand_groups(arrays.value_lengths(words) // 4)[0] << 32)
        + unpack_binary(words)
    )
    indices = np.arange(len(keys))
    occurrence_numbers = indices - np.maximum.accumulate(
        indices * arrays.is_run_start(keys)
    )
    bits = np.zeros((len(words), 64 * SIGNATURE_WORDS), bool)
    bits[
        keys >> 32,
        arrays.mix64(((keys << 32) + occurrence_numbers).view(np.uint64))
        % bits.shape[1],
    ] = True
    packed = np.packbits(bits, axis=1).view(np.int64).ravel()
    return pa.FixedSizeListArray.from_arrays(packed, SIGNATURE_WORDS).cast(
        pa.list_(pa.int64())
    )


def find_ranges_within_edit_rate(
    starts: np.ndarray, ends: np.ndarray, edits: np.ndarray, max_edit_rate: float
) -> tuple[np.ndarray, ...]:
    """Return the first and last index of each maximal series of ranges within ``max_edit_rate``. ``edits`` is cumulative."""
    min_excess = np.minimum.accumulate((edits - max_edit_rate * ends)[::-1])[::-1]
    last_indices = (
        np.searchsorted(min_excess, edits - max_edit_rate * starts + TOLERANCE, "right")
        - 1
    )
    first_indices = np.flatnonzero(
        arrays.is_run_start(np.maximum.accumulate(last_indices))
    )
    return first_indices, last_indices[first_indices]


def _find_endpoint_pairs(
    runs: _Runs, is_anchor: np.ndarray, search: PassageSearchConfig, as_source: bool
) -> tuple[np.ndarray, ...]:
    """Return the (first, last) run indices, at least one an anchor, that could bound a passage of up to ``core_words``."""
    starts = (runs.owners << 32) + runs.starts
    ends = (runs.owners << 32) + runs.ends
    max_distance = (
        int(search.core_words * (1 + search.max_edit_share * as_source))
        + 1
        - 2 * search.seed_words
    )
    indices = np.arange(len(starts))
    anchors = np.flatnonzero(is_anchor)
    nearest = np.maximum(
        np.searchsorted(ends, starts + search.min_words - search.max_edits * as_source),
        indices,
    )
    # Anchors pair with any run, and other runs only with anchors. The lookup array lists all runs, then the anchors.
    low, high = (
        np.where(is_anchor, bound, len(indices) + np.searchsorted(anchors, bound))
        for bound in (nearest, np.searchsorted(starts, ends + max_distance, "right"))
    )
    first_runs, offsets = arrays.expand_groups(np.maximum(high - low, 0))
    last_runs = np.append(indices, anchors)[low[first_runs] + offsets]
    edits = _cumulative_min_edits(runs, search, as_source)
    within_budget = (
        edits[last_runs] - edits[first_runs]
        <= search.max_edit_share * (ends[last_runs] - starts[first_runs]) + TOLERANCE
    )
    return first_runs[within_budget], last_runs[within_budget]


def _describe_pairs(
    runs: _Runs,
    first_runs: np.ndarray,
    last_runs: np.ndarray,
    search: PassageSearchConfig,
) -> tuple:
    """Return each pair's row, key, range and the inner range a passage must span. A passage shares its source's key."""
    inner_range = (
        runs.ends[first_runs] - search.seed_words,
        runs.starts[last_runs] + search.seed_words,
    )
    return (
        runs.owners[first_runs],
        _hash_pairs(runs, first_runs, last_runs),
        runs.starts[first_runs],
        runs.ends[last_runs],
        *inner_range,
    )


def _hash_pairs(
    runs: _Runs, first_runs: np.ndarray, last_runs: np.ndarray
) -> np.ndarray:
    run_keys = runs.names().view(np.uint64)
    return (run_keys[first_runs] * arrays.GOLDEN_RATIO + run_keys[last_runs]).view(
        np.int64
    )


def _cumulative_min_edits(
    runs: _Runs, search: PassageSearchConfig, as_source: bool = False
) -> np.ndarray:
    """Return the cumulative lower bound on the edits in the gaps between ``runs``.

    A gap that no passage can cross gets a penalty larger than any edit budget. On the source side, some edits may be
    insertions, which lengthen the passage and raise its budget, so they are discounted by ``max_edit_share``.
    """
    missing_seeds = runs.starts - np.roll(runs.ends, 1) + search.seed_words - 1
    edits = -(-missing_seeds // search.seed_words)
    is_break = arrays.is_run_start(runs.owners) | (edits > search.max_gap_edits)
    if as_source:
        edits = edits - search.max_edit_share * np.minimum(
            edits * search.seed_words - missing_seeds, edits
        )
    return np.cumsum(np.where(is_break, 2.0 * runs.ends.max(initial=0), edits))


def _find_candidate_spans(
    runs: _Runs, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last run index of each span that the seeds of passages could cover."""
    first_runs, last_runs = find_ranges_within_edit_rate(
        runs.starts,
        runs.ends,
        _cumulative_min_edits(runs, search),
        search.max_edit_share,
    )
    is_span_start = arrays.is_run_start(runs.owners[first_runs]) | (
        runs.starts[first_runs] >= np.roll(runs.ends[last_runs], 1)
    )
    first_runs = first_runs[is_span_start]
    last_runs = last_runs[np.roll(is_span_start, -1)]
    is_long_enough = (
        runs.ends[last_runs] - runs.starts[first_runs] >= search.min_seeded_words
    )
    return first_runs[is_long_enough], last_runs[is_long_enough]
