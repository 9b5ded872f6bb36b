"""Compresses embeddings to a few bytes each by product quantisation, in exact integer arithmetic.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
codebook, found with a GNAT. The codebooks are trained on all vectors with Lloyd's algorithm. Tasks compute partial sums
per centroid, so no vectors are shuffled and only the codebooks (at most 256 centroids each) pass through the driver.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import prepare_workers, make_arrow_udf, with_struct_fields
from commentlake.llm.gnat import Gnat

MAX_ENTRIES = 256

_NUM_ID_BUCKETS = 4 * MAX_ENTRIES


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Fixed-point centroids, indexed as ``entries[subvector, centroid, component]``, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all components in order, as comma-separated decimals, to identify compatible codes."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's ``code`` (one byte per subvector) and ``error`` (the sum of squared distances)."""
        results = [
            tree.search(subvectors)
            for tree, subvectors in zip(self._trees, self._parts(vectors))
        ]
        codes = np.column_stack([result.entries for result in results]).astype(np.uint8)
        columns = pa.array([code.tobytes() for code in codes], pa.binary()), sum(
            result.errors for result in results
        )
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    def decode(self, codes: pa.Array) -> list[np.ndarray | None]:
        """Reconstruct the approximate vector for each code."""
        part_indices = np.arange(len(self.entries))
        return [
            code and self.entries[part_indices, list(code)].ravel() / self.scale
            for code in codes.to_pylist()
        ]

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``total`` and ``count`` of the components assigned to each ``cell`` (flat index in ``entries``)."""
        totals = np.zeros_like(self.entries)
        counts = np.zeros_like(self.entries)
        for batch in batches:
            for rows in arrays.iter_batch_slices(arrays.value_lengths(batch[0])):
                for part_index, (tree, subvectors) in enumerate(
                    zip(self._trees, self._parts(batch[0][rows]))
                ):
                    nearest = tree.search(subvectors).entries
                    np.add.at(totals[part_index], nearest, subvectors)
                    counts[part_index] += np.bincount(
                        nearest, minlength=len(tree.entries)
                    )[:, None]
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": cells,
                "total": totals.ravel()[cells],
                "count": counts.ravel()[cells],
            }
        )

    @cached_property
    def _trees(self) -> list[Gnat]:
        return [Gnat(centroids) for centroids in self.entries]

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        return _to_integer_subvectors(
            vectors, len(self.entries), self.entries.shape[2], self.scale
        )


def train_codebooks(
    embeddings_df: DataFrame,
    parts: int = 4,
    num_centroids: int = MAX_ENTRIES,
    num_iterations: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a codebook for each of ``parts`` equal-length, consecutive subvectors of ``embedding`` on all valid rows.

    A component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialized from the vectors with the smallest
    ``vec_id`` (nulls last, ties broken by components); there are fewer centroids if there are too few vectors. Each
    iteration moves every centroid to the floored mean of its assigned subvectors, or leaves it in place if it has none.

    A vector is invalid if it is null or has a null, infinite or NaN component. Short vectors are zero-padded to the
    maximum length, rounded up to a multiple of ``parts``. Duplicate rows each count, and other columns are ignored.
    Raises ``ValueError`` if squared distances could overflow 64 bits. ``embeddings_df`` is read once per iteration.
    """
    if not (
        parts >= 1
        and 1 <= num_centroids <= MAX_ENTRIES
        and num_iterations >= 0
        and scale >= 1
    ):
        raise ValueError(
            f"Expected a part, a scale of 1 or more, and 1 to {MAX_ENTRIES} entries"
        )
    prepare_workers(embeddings_df.sparkSession)
    valid_df = embeddings_df.filter(_is_valid_embedding()).select("vec_id", "embedding")
    max_length, max_magnitude, id_bound = _compute_embedding_bounds(
        valid_df, num_centroids
    )
    if max_length * (2 * scale * max_magnitude + 2) ** 2 >= 2**62:
        raise ValueError(
            f"Components of up to {max_magnitude:g} are too large at the scale {scale}"
        )

    candidates_df = (
        valid_df if id_bound is None else valid_df.filter(F.col("vec_id") <= id_bound)
    )
    seeds = (
        candidates_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(num_centroids)
        .toArrow()["embedding"]
    )
    codebooks = Codebooks(
        _to_integer_subvectors(
            seeds.combine_chunks(), parts, math.ceil(max_length / parts), scale
        ),
        scale,
    )
    for _ in range(num_iterations if len(seeds) else 0):
        codebooks = _update_centroids(valid_df.select("embedding"), codebooks)
    return codebooks


def compress_vectors(embeddings_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return the rows with a valid ``embedding``, adding its ``code`` (one byte per subvector) and squared ``error``.

    Ties go to the first centroid. Short vectors are zero-padded, and a vector longer than the codebooks' dimension
    raises an error. Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    Other columns are kept, except any named ``code`` or ``error``.
    """
    encode_udf = make_arrow_udf(codebooks.encode, "code binary, error bigint")
    return with_struct_fields(
        embeddings_df.filter(_is_valid_embedding()), encode_udf("embedding")
    )


def restore_vectors(compressed_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``restored``, the vector reconstructed from ``code``, or null if the code is null."""
    return compressed_df.withColumn(
        "restored", make_arrow_udf(codebooks.decode, "array<double>")("code")
    )


def _is_valid_embedding() -> Column:
    return F.expr("forall(embedding, x -> coalesce(abs(x) < double('inf'), false))")


def _compute_embedding_bounds(
    valid_df: DataFrame, num_centroids: int
) -> tuple[int, float, int | None]:
    """Return the maximum length, the maximum absolute component, and an upper bound on the seed IDs (or ``None``).

    The seeds are the first ``num_centroids`` vectors by ``vec_id``. IDs are hashed into a fixed number of buckets, and
    the bound is taken from the per-bucket minimums. Little more than ``num_centroids`` IDs fall within it, so the scan
    for the seeds can skip files, and no single task has to merge the top rows of all the others.
    """
    bucket_stats_df = valid_df.groupBy(
        F.pmod(F.xxhash64("vec_id"), F.lit(_NUM_ID_BUCKETS))
    ).agg(
        F.expr("max(size(embedding)) AS length"),
        F.expr(
            "max(greatest(array_max(embedding), -array_min(embedding))) AS magnitude"
        ),
        F.expr("min(vec_id) AS least_id"),
    )
    id_bound_sql = f"get(sort_array(collect_list(least_id)), {num_centroids - 1})"
    return tuple(
        bucket_stats_df.selectExpr(
            "coalesce(max(length), 0)", "coalesce(max(magnitude), 0)", id_bound_sql
        ).first()
    )


def _to_integer_subvectors(
    vectors: pa.Array, parts: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Return the scaled and floored components in an array of shape ``(parts, len(vectors), subvector_dim)``."""
    matrix = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    matrix[arrays.expand_groups(arrays.value_lengths(vectors))] = np.floor(
        vectors.flatten().to_numpy().astype(np.float64) * scale
    )
    return np.ascontiguousarray(
        matrix.reshape(len(vectors), parts, subvector_dim).transpose(1, 0, 2)
    )


def _update_centroids(vectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    partial_sums_df = vectors_df.mapInArrow(
        codebooks.tally, "cell bigint, total bigint, count bigint"
    )
    sums_df = partial_sums_df.groupBy("cell").agg(
        F.expr("sum(total::decimal(20)) AS total"), F.expr("sum(count) AS count")
    )
    means = sums_df.selectExpr(
        "cell", "(total - pmod(total, count)) DIV count AS mean"
    ).toArrow()
    centroids = codebooks.entries.copy()
    centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return Codebooks(centroids, codebooks.scale)
