"""Test the GNAT index and product quantization codes against brute-force nearest-centroid search."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlake.llm import queries
from commentlake.llm.gnat import Gnat
from commentlake.llm.tables import SCHEMAS, read_corpus_table
from commentlake.llm.vector_codes import (
    compress_vectors,
    restore_vectors,
    train_codebooks,
)
from commentlake.sources.tables import table_path
from tests.llm.support import collect_intact, make_documents_df
from tests.support import make_df, sample_tables_path, values


def reference_nearest_centroids(points, centroids):
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_codes(rows):
    rows = sorted(
        row
        for row in rows
        if row[1] is not None and np.isfinite(np.array(row[1], float)).all()
    )
    subspaces = np.hsplit(
        np.floor(np.array([row[1] for row in rows], float) * 1024).astype(np.int64), 4
    )
    codebooks = [subvectors[:256].copy() for subvectors in subspaces]
    for subvectors, centroids in [*zip(subspaces, codebooks)] * 4:
        assignments, _ = reference_nearest_centroids(subvectors, centroids)
        for cluster in set(assignments):
            centroids[cluster] = (
                subvectors[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    assignments, errors = (
        np.array(
            [reference_nearest_centroids(*pair) for pair in zip(subspaces, codebooks)]
        )
        .transpose(1, 2, 0)
        .tolist()
    )
    error_by_label = Counter()
    for (_, _, label), row_errors in zip(rows, errors):
        error_by_label[label] += sum(row_errors)
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    return [
        (r[0], bytes(code).hex(), sum(row_errors), error_by_label[r[2]], digest)
        for r, code, row_errors in zip(rows, assignments, errors)
    ]


@pytest.mark.parametrize(
    ("width", "reach"), [(1, 40), (2, 3), (3, 20), (16, 500), (4, 400_000_000), (2, 0)]
)
@pytest.mark.parametrize("count", [1, 9, 256])
def test_gnat_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    width, reach, count
):
    rng = np.random.default_rng(0)
    centroids, points = (
        rng.integers(-reach, reach + 1, (num_rows, width)) for num_rows in (count, 2000)
    )
    result = Gnat(centroids).search(points)
    assert np.array_equal(result[:2], reference_nearest_centroids(points, centroids))


def test_gnat_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.integers(-900, 900, (40, 16))[
        rng.integers(40, size=3000)
    ] + rng.integers(-20, 20, (3000, 16))
    assert Gnat(points[:256]).search(points).comparisons.mean() < 256 / 5


def test_embedding_codes_match_reference_on_sample_and_edge_case_rows(spark, folder):
    rows = values(read_corpus_table(spark, sample_tables_path("sf0.1"), "embeddings"))
    invalid_vectors = [
        None,
        *(
            [invalid_value, *rows[0][1][1:]]
            for invalid_value in (None, float("nan"), float("inf"), -float("inf"))
        ),
    ]
    rows += [(-1 - n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(-100 - n, rows[7][1], None) for n in range(60)] + [
        (10**12 + n, rows[9][1], None) for n in range(900)
    ]
    make_df(spark, rows, SCHEMAS["embeddings"]).repartition(5).write.parquet(
        table_path(folder, "embeddings")
    )
    assert values(queries.embedding_codes(spark, folder)) == reference_codes(rows)


def test_small_input_with_short_and_duplicate_vectors_has_no_quantization_error(spark):
    rows = [
        (2, [0.5, -1.0, 2.0], 0),
        (2, [0.5, -1.0, 2.0], 0),
        (None, [-0.25], 0),
        (1, [], None),
        (3, None, 0),
    ]
    embeddings_df = make_documents_df(spark, rows, SCHEMAS["embeddings"]).withColumn(
        "code", F.lit("own")
    )
    codebooks = train_codebooks(embeddings_df, parts=2)
    restored = collect_intact(
        restore_vectors(compress_vectors(embeddings_df, codebooks), codebooks)
    )
    assert [(row["code"], row["error"], row["restored"]) for row in restored] == [
        *[(b"\1\1", 0, [0.5, -1, 2, 0])] * 2,
        (b"\3\0", 0, [-0.25, 0, 0, 0]),
        (b"\0\0", 0, [0, 0, 0, 0]),
    ]


def test_empty_input_returns_no_codes(spark, folder):
    make_df(spark, [], SCHEMAS["embeddings"]).write.parquet(
        table_path(folder, "embeddings")
    )
    assert values(queries.embedding_codes(spark, folder)) == []


def test_rejects_components_that_overflow_when_squared(spark):
    with pytest.raises(ValueError, match="too large"):
        train_codebooks(make_df(spark, [(1, [1e30, 0.0], 0)], SCHEMAS["embeddings"]))
