"""Test MinHash fingerprint estimates against exact Jaccard similarities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlake.llm.fingerprints import OnePermutationMinHash, add_fingerprints
from tests.llm.support import (
    collect_intact,
    make_documents_df,
    generate_text,
    shingles_of,
)
from tests.support import make_df


def estimate_similarities(spark, pairs, minhash=OnePermutationMinHash()):
    fingerprints_df = make_df(spark, pairs, "a string, b string").select(
        *(minhash.fingerprint(name).alias(name) for name in "ab")
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            minhash.similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


@pytest.mark.parametrize("bits", [1, 4])
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bits):
    sizes = [(0, 6), (8, 2), (30, 20), (0, 500), (1500, 500)]
    pairs = [
        tuple(
            f"{generate_text(num_shared, n)} {generate_text(num_unique, (n, side))}"
            for side in "ab"
        )
        for num_shared, num_unique in sizes
        for n in range(60)
    ]
    exact = [
        len(a & b) / len(a | b) for a, b in (map(shingles_of, pair) for pair in pairs)
    ]
    errors = (
        np.array(estimate_similarities(spark, pairs, OnePermutationMinHash(bits=bits)))
        - exact
    ).reshape(len(sizes), -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.04 / bits**0.5
    # Allow the binomial error of 256 bins, plus about 0.03 for bin collisions among the few shingles of a very short text.
    assert errors.std(axis=1).max() < np.hypot(0.5 / 256**0.5 / (1 - 0.5**bits), 0.03)


def test_similarity_is_defined_for_edge_case_texts(spark):
    pairs = [
        (None, " \n"),
        ("", "word"),
        ("One two", "one\ttwo"),
        (generate_text(200_000, "long"),) * 2,
    ]
    assert estimate_similarities(spark, pairs) == [1, 0, 1, 1]


def test_fingerprint_covers_full_text_and_is_independent_of_other_rows(spark):
    texts = [
        None,
        "a",
        generate_text(300, 0),
        "a",
        "a b",
        generate_text(300, 0),
        generate_text(400, 0),
    ]
    df = make_documents_df(spark, [(None, text) for text in texts])
    fingerprints = [
        row["fingerprint"] for row in collect_intact(add_fingerprints(df.coalesce(1)))
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        1,
        2,
        1,
        4,
        2,
        6,
    ]
    assert [len(fingerprint) for fingerprint in fingerprints] == [0] + [256] * 6
    assert add_fingerprints(df.limit(0)).collect() == []
