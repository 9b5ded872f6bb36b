"""Vectorized helpers that convert Arrow text batches to NumPy arrays of bytes, word spans and hashes.

All hashes are deterministic, so they are consistent across tasks, machines and runs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process batches in slices of about this size so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_SPAN_BATCH_SIZE = 1 << 13
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class PackedTexts(NamedTuple):
    """Newline-terminated texts in a single byte buffer. Text ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class WordSpans(NamedTuple):
    """Byte offsets of words. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def iter_batch_slices(row_sizes: np.ndarray) -> Iterator[slice]:
    """Split a batch into consecutive slices of whole rows, each about ``SLICE_BYTES``, given row sizes in bytes."""
    starts = np.flatnonzero(is_run_start(np.cumsum(row_sizes) // SLICE_BYTES)).tolist()
    return map(slice, starts, [*starts[1:], len(row_sizes)])


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls have length 0."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def pack_texts(texts: pa.Array) -> PackedTexts:
    """Pack a string or binary array into a single byte buffer, treating nulls as empty strings."""
    ends = np.cumsum(value_lengths(texts) + 1, dtype=np.int64) - 1
    # Pad the buffer so that an 8-byte read from any text offset stays in bounds.
    joined = b"\n".join(
        [*texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), b"\n" * 8]
    )
    return PackedTexts(
        np.frombuffer(joined, np.uint8), np.append(0, ends + 1)[:-1], ends
    )


def find_words(texts: PackedTexts) -> WordSpans:
    """Split ``texts`` on ASCII whitespace and return the word spans."""
    in_word = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return WordSpans(starts, ends, np.append(0, np.searchsorted(starts, texts.ends)))


def hash_words(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return the word spans of ``texts`` and the hash of each word."""
    packed = pack_texts(texts)
    words = find_words(packed)
    return words, span_hashes(packed.data, words.starts, words.ends)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` words has a single shingle of all its words. A text with no words has no shingles.
    """
    words, hashes = hash_words(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts still produce a full-width shingle.
    padded = np.insert(hashes, np.repeat(words.bounds[1:], width), 0)
    shingles = window_hashes(padded, width)
    starts = words.bounds[:-1] + width * np.arange(len(texts))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    ordered = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    )
    return [values[is_run_start(values)] for values in ordered]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_bits(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` pseudo-random 64-bit integers deterministically from ``seed``."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO
        + mix64(np.array([seed], np.uint64))
    )


def uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a strided view of ``data`` that reads a little-endian uint64 at every byte offset."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span to 64 bits by summing its 8-byte chunks, each mixed with the remaining length."""

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view(data)[offsets] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO)

    hashes = hash_chunks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    for batch_start in range(0, len(long_spans), _SPAN_BATCH_SIZE):
        batch = long_spans[batch_start : batch_start + _SPAN_BATCH_SIZE]
        span, pos = expand_groups((ends[batch] - starts[batch] - 1) >> 3)
        offsets = (starts[batch] + 8)[span] + (pos << 3)
        hashes[batch] += np.add.reduceat(
            hash_chunks(offsets, ends[batch][span] - offsets), np.flatnonzero(pos == 0)
        )
    return hashes


def window_hashes(hashes: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """Hash every sliding window of size ``width``, given the ``hashes`` of windows of size ``covered``."""
    multipliers = iter(random_bits(64, seed=0) << np.uint64(3) | np.uint64(5))
    return sliding_reduce(
        lambda left, right: left * next(multipliers) + right, hashes, width, covered
    )


def sliding_reduce(
    combine, values: np.ndarray, width: int, covered: int = 1
) -> np.ndarray:
    """Reduce every sliding window of size ``width`` by repeated doubling. The two combined halves may overlap."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def expand_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of consecutive groups."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that selects the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable argsort of uniformly distributed 64-bit ``hashes``.

    ``np.sort`` is several times faster than ``np.argsort``, so each index is packed into the low bits of its hash.
    The result is almost sorted, so the exact sort that follows takes linear time.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans and return them in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def remove_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the given spans from ``content``. The spans must be sorted and disjoint."""
    return b"".join(
        content[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), None])
    )
