"""Compact MinHash fingerprints for estimating the Jaccard similarity of two texts' shingle sets.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (one-permutation MinHash; Li,
Owen and Zhang, 2012). An empty bin probes the others in its own random order and copies the first non-empty one
(optimal densification; Shrivastava, 2017). Only the low bits of each bin are stored (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import make_arrow_udf


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Computes fingerprints of ``bins * bits`` bits. The default of 128 bytes has an estimation error of about 0.03."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.bins % 32 or not 0 < self.bins <= 4096:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and bins a multiple of 32 up to 4,096"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the hex-encoded fingerprint of the full text, or an empty string if it is null or has no words."""
        return make_arrow_udf(self._fingerprints, "string")(text)

    def similarity(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, from two fingerprints.

        The estimate is corrected for chance collisions in the low bits. Two texts with no words have similarity 1 with
        each other and 0 with any other text. Returns null if either fingerprint is null.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 32, self.bits))

        def xor_chunk(start: Column) -> Column:
            left, right = (
                F.conv(side.substr(start, F.lit(8)), 16, 10).cast("bigint")
                for side in (first, second)
            )
            return left.bitwiseXOR(right)

        def add_mismatches(acc: Column, diff: Column) -> Column:
            folded = diff
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftright(diff, shift))
            return acc + F.bit_count(folded.bitwiseAND(low_bit_mask))

        starts = F.sequence(F.lit(1), F.lit(self.bins * self.bits // 4), F.lit(8))
        mismatches = F.aggregate(
            F.transform(starts, xor_chunk), F.lit(0), add_mismatches
        )
        corrected = F.greatest(
            1 - mismatches / (self.bins * (1 - 0.5**self.bits)), F.lit(0.0)
        )
        return F.when((first != "") & (second != ""), corrected).otherwise(
            (first == second).cast("double")
        )

    def _fingerprints(self, texts: pa.Array) -> list[str]:
        shingle_sets = arrays.shingle_sets(texts, self.shingle_words)
        return [
            self._pack(self._densified_bins(shingles)) if len(shingles) else ""
            for shingles in shingle_sets
        ]

    def _densified_bins(self, shingles: np.ndarray) -> np.ndarray:
        """Return each bin's minimum of the sorted ``shingles``. Empty bins copy the first non-empty bin they probe."""
        bins = (shingles >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)
        is_bin_min = arrays.is_run_start(bins)
        minima = np.zeros(self.bins, np.uint64)
        minima[bins[is_bin_min]] = shingles[is_bin_min]
        probes, attempts = _build_probe_orders(self.bins)
        return minima[
            probes[np.arange(self.bins), attempts[bins[is_bin_min]].min(axis=0)]
        ]

    def _pack(self, minima: np.ndarray) -> str:
        # Rehash with the bin index so that a chance collision is not repeated in every bin copied by densification.
        low_bits = (
            arrays.mix64(minima + np.arange(self.bins, dtype=np.uint64)).astype(
                np.uint8
            )
            & (1 << self.bits) - 1
        )
        shifted = low_bits.reshape(-1, 8 // self.bits) << np.arange(
            0, 8, self.bits, dtype=np.uint8
        )
        return np.bitwise_or.reduce(shifted, axis=1).tobytes().hex()


def add_fingerprints(
    documents: DataFrame, minhash: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, without a shuffle.

    The fingerprint depends only on the ASCII-lowercased words, so identical texts and duplicate rows get the same one.
    A text shorter than the shingle size is treated as a single shingle. A text that is null or has no words gets an
    empty string. Empty input gives empty output.
    """
    return documents.withColumn("fingerprint", minhash.fingerprint("text"))


@lru_cache(maxsize=4)
def _build_probe_orders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the probe order of each bin and its inverse.

    Bin ``i`` probes ``probes[i, a]`` on attempt ``a``, starting with itself, and bin ``j`` on ``attempts[j, i]``.
    """
    sort_keys = arrays.random_bits(bins * bins, seed=0).reshape(bins, bins)
    np.fill_diagonal(sort_keys, 0)
    probes = np.argsort(sort_keys, axis=1).astype(np.int16)
    return probes, np.ascontiguousarray(np.argsort(probes, axis=1).T, np.int16)
