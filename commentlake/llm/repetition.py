"""Repetition-based quality filters, computed from a word-level suffix array.

The suffixes that start with a repeated word sequence form an interval of the suffix array, whose minimum longest common
prefix (LCP) is the sequence's length. The innermost interval containing a suffix therefore gives the longest repeat
starting there, and that repeat is maximal unless the one starting a word earlier extends as far. Metrics are computed
map-side, without a shuffle, using memory linear in the text length.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import make_arrow_udf, with_struct_fields

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRICS = (*BASE_METRICS, "n_repeats", "covered_chars", "longest_repeat")


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds that a text must satisfy to pass the repetition filters."""

    min_words: int = 10
    max_window_percent: int = 20
    min_repeat_words: int = 10
    max_covered_percent: int = 15
    max_repeat_words: int = 100


def check_repetition(
    documents: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics over each full ``text`` and check them against ``limits``. Adds these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by 5-grams that occur at least twice, including overlapping occurrences;
    - ``n_repeats`` and ``covered_chars``: occurrences of maximal repeats of at least ``min_repeat_words`` that are not
      contained in a longer repeat, and the code points of the words they cover;
    - ``longest_repeat``: the length of the longest repeat, in words;
    - ``base_failed``: the text has too few words, or too many in repeated 5-grams;
    - ``kept``: the text passes the base rules and the limits on repeat coverage and the longest repeat.

    A null or empty text has 0 for every metric and is not kept. Rows are processed independently, so duplicate rows get
    identical results and empty input produces empty output.
    """
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics_udf = make_arrow_udf(
        partial(_compute_metrics, min_repeat_words=limits.min_repeat_words), schema
    )
    with_metrics = with_struct_fields(documents, metrics_udf("text"))
    is_repetitive = 100 * F.col("n_repeat_words") > limits.max_window_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < limits.min_words) | is_repetitive
    within_coverage_limit = 100 * F.col(
        "covered_chars"
    ) <= limits.max_covered_percent * F.col("word_chars")
    within_repeat_limits = within_coverage_limit & (
        F.col("longest_repeat") <= limits.max_repeat_words
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_repeat_limits}
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    ranks = np.empty_like(order)
    offset = 1
    while len(tied):
        is_group_start = arrays.is_run_start(keys)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        starts = order[tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + offset]
        key_order = np.argsort(keys)
        order[tied], keys, offset = starts[key_order], keys[key_order], 2 * offset
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix array entry and its predecessor.

    A match that continues the match at the previous position has the same end, so only irreducible LCP values are
    computed by comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    last_index = len(symbols) - 1
    prev_suffix = np.empty_like(order)
    prev_suffix[order] = np.roll(order, 1)
    ends = np.arange(len(symbols))
    matches = (symbols == symbols[prev_suffix]) & (prev_suffix != ends)
    active = np.flatnonzero(
        matches & ~(np.roll(matches, 1) & (prev_suffix == np.roll(prev_suffix, 1) + 1))
    )
    step = 1
    while len(active):
        positions = ends[active, None] + np.arange(step)
        prev_positions = positions + (prev_suffix[active] - active)[:, None]
        is_equal = (
            symbols[np.minimum(positions, last_index)]
            == symbols[np.minimum(prev_positions, last_index)]
        )
        in_common_prefix = np.logical_and.accumulate(is_equal, axis=1)
        ends[active] += in_common_prefix.sum(axis=1)
        active = active[in_common_prefix[:, -1]]
        step = min(2 * step, len(symbols) // max(len(active), 1))
    return np.maximum.accumulate(ends)[order] - order


def _compute_metrics(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    data, text_starts, text_ends = packed = arrays.pack_texts(texts)
    words = arrays.find_words(packed)
    continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
    continuation_counts = np.bincount(
        np.searchsorted(words.ends, continuation_positions), minlength=len(words.ends)
    )
    char_counts = words.ends - words.starts - continuation_counts

    # All texts share one suffix array. Each ends in a unique sentinel and has its own disjoint symbol range.
    text_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
    symbols = np.insert(
        _factorize_spans(data, words.starts, words.ends) + 1, words.bounds[1:], 0
    ) + (text_indices << 32)
    char_offsets = np.append(0, np.cumsum(np.insert(char_counts, words.bounds[1:], 0)))
    starts, lengths = _find_maximal_repeats(symbols)

    def sum_by_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[positions], weights, len(texts)).astype(
            np.int64
        )

    def merge_repeats(min_length: int) -> tuple[np.ndarray, np.ndarray]:
        return arrays.merge_spans(
            starts[lengths >= min_length], (starts + lengths)[lengths >= min_length]
        )

    (window_starts, window_ends), (repeat_starts, repeat_ends) = merge_repeats(
        WINDOW_WORDS
    ), merge_repeats(min_repeat_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices[starts], lengths)
    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    )
    metrics = (
        words.counts,
        np.diff(char_offsets[words.bounds + np.arange(len(texts) + 1)]),
        np.searchsorted(symbol_positions, text_ends)
        - np.searchsorted(symbol_positions, text_starts),
        _count_duplicate_lines(packed, words),
        sum_by_text(window_starts, window_ends - window_starts),
        sum_by_text(starts[lengths >= min_repeat_words]),
        sum_by_text(
            repeat_starts, char_offsets[repeat_ends] - char_offsets[repeat_starts]
        ),
        longest_repeat,
    )
    return pa.StructArray.from_arrays(metrics, METRICS)


def _find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and lengths of the repeats that are not contained in a longer repeat."""
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _count_duplicate_lines(
    texts: arrays.PackedTexts, words: arrays.WordSpans
) -> np.ndarray:
    ends = np.flatnonzero(texts.data == 0x0A)
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    line_keys = np.sort(
        _factorize_spans(texts.data, starts, ends)
        + (np.searchsorted(texts.ends, ends) << 32)
    )
    return np.bincount(
        line_keys[~arrays.is_run_start(line_keys)] >> 32, minlength=len(texts.ends)
    )


def _factorize_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode ascending byte ranges. Two ranges get the same code if and only if their bytes are equal."""
    offsets = np.append(0, np.column_stack([starts, ends]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return pc.dictionary_encode(
        spans_and_gaps.take(np.arange(1, len(offsets), 2))
    ).indices.to_numpy()
