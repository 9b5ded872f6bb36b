"""Packs tokenized documents, in order, into training sequences with little padding and few split documents.

Documents are range-partitioned by id into shards. Each task tokenizes a shard's texts as a stream and chooses the
sequence boundaries (cuts) by dynamic programming. Texts are shuffled once, and tokens are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.bpe import Vocabulary
from commentlake.llm.frames import bounded_sample, prepare_workers, store
from commentlake.llm.window_cuts import (
    CutCosts,
    SentenceBoundaryDetector,
    find_optimal_cuts,
    find_candidate_cuts,
)
from commentlake.session import get_shuffle_partitions
from commentlake.sources.storage import temporary_tables

SEQUENCE_SCHEMA = (
    "sequence_id bigint, token_ids binary, n_tokens bigint, padding bigint, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

# Beyond this limit, shards grow in size instead of number, which bounds the id sample collected to the driver.
MAX_SHARDS = 1 << 16

_SAMPLED_IDS_PER_SHARD = 16
_MAX_DOC_ID = 2**63 - 1


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing: the end-of-document token id, cut ``costs`` and bytes of text per shard.

    Cuts are optimal within a shard. To bound task memory, a shard with more than ``tokens_at_once`` tokens is solved
    in chunks of that size, with each chunk's last sequence carried over to the next.
    """

    end_id: int
    costs: CutCosts = CutCosts()
    shard_bytes: int = 1 << 20
    tokens_at_once: int = 1 << 21

    def __post_init__(self):
        if self.tokens_at_once <= self.costs.window or self.shard_bytes < 1:
            raise ValueError(
                "A stretch must be longer than a window, and a shard must have a size"
            )


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, packing: PackingConfig
) -> DataFrame:
    """Pack documents into one row per sequence. ``sequence_id`` increases in ``doc_id`` order but is not consecutive.

    ``token_ids`` holds ``n_tokens`` little-endian 32-bit integers, excluding the ``padding`` needed to fill the window.
    Sequences whose length is a power of two can be batched by length and need no padding. ``pieces`` gives the
    ``offset`` and ``length`` of each document fragment, and its ``start`` within that document's ``doc_tokens``.

    Every token of every row belongs to exactly one piece. A null or empty text yields only the end-of-document token,
    long texts continue into subsequent sequences, and special token names are encoded as ordinary text. Null ids sort
    last, ties are broken by text, and duplicate rows are each packed. Other columns are ignored, and empty input gives
    no sequences. The result does not depend on partitioning.
    """
    prepare_workers(documents.sparkSession)
    df = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )
    sharded = df.withColumn("shard", _assign_shard(df, packing.shard_bytes))
    partitioned = sharded.repartitionById(
        get_shuffle_partitions(df.sparkSession), "shard"
    )
    ordered = partitioned.sortWithinPartitions(
        "shard", F.asc_nulls_last("doc_id"), "text"
    )
    return ordered.mapInArrow(
        partial(_pack_shards, vocabulary, packing), SEQUENCE_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output into one row per piece, with its ``sequence_id`` and own ``token_ids``."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    return pieces.withColumn(
        "token_ids",
        F.expr("substring(token_ids, int(4 * offset + 1), int(4 * length))"),
    )


def _assign_shard(df: DataFrame, shard_bytes: int) -> Column:
    """Return each row's shard number by id range. A skewed id that spans several ranges is salted across them."""
    range_key = F.coalesce("doc_id", F.lit(_MAX_DOC_ID)).alias("place")
    salt = F.hash("text").alias("draw")
    with temporary_tables():
        sizes = store(
            df.select(
                range_key, salt, F.expr("coalesce(octet_length(text), 0) + 1 AS size")
            )
        )
        num_shards = min(
            math.ceil((sizes.agg(F.sum("size")).first()[0] or 1) / shard_bytes),
            MAX_SHARDS,
        )
        sample = np.sort(
            bounded_sample(
                sizes, num_shards * _SAMPLED_IDS_PER_SHARD, "place", "draw"
            ).toArrow()["place"]
        )
    range_bounds = sample[np.arange(1, num_shards) * len(sample) // num_shards]

    def find_shard(range_keys: pa.Array, salts: pa.Array) -> pa.Array:
        first, last = (
            np.searchsorted(range_bounds, range_keys.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(first + salts.to_numpy() % (last - first + 1), pa.int32())

    return F.arrow_udf(find_shard, "int")(range_key, salt)


@dataclass(frozen=True)
class _Stretch:
    """A chunk of consecutive tokens and the documents they belong to. The first document may start before the chunk."""

    ids: np.ndarray
    doc_ids: pa.Array
    doc_tokens: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.doc_tokens) - (self.doc_tokens.sum() - len(self.ids))

    def after(self, position: int) -> "_Stretch":
        first_doc = np.searchsorted(self.ends, position, "right")
        return _Stretch(
            self.ids[position:], self.doc_ids[first_doc:], self.doc_tokens[first_doc:]
        )

    @staticmethod
    def joined(chunks: list["_Stretch"]) -> "_Stretch":
        ids, doc_ids, doc_tokens = zip(*(vars(chunk).values() for chunk in chunks))
        return _Stretch(
            np.concatenate(ids), pa.concat_arrays(doc_ids), np.concatenate(doc_tokens)
        )


def _pack_shards(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def tokenize_batches() -> Iterator[tuple[int, _Stretch]]:
        for batch in batches:
            shard_starts = np.flatnonzero(
                arrays.is_run_start(batch["shard"].to_numpy())
            ).tolist()
            for shard_rows in (
                batch[start:end]
                for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)])
            ):
                for row_slice in arrays.iter_batch_slices(
                    arrays.value_lengths(shard_rows["text"])
                ):
                    encoded = vocabulary.encode(shard_rows["text"][row_slice])
                    sizes = arrays.value_lengths(encoded).astype(np.int64)
                    ids = np.insert(
                        encoded.values.to_numpy(), np.cumsum(sizes), packing.end_id
                    )
                    yield shard_rows["shard"][0].as_py(), _Stretch(
                        ids, shard_rows["doc_id"][row_slice], sizes + 1
                    )

    for shard, parts in groupby(tokenize_batches(), lambda pair: pair[0]):
        sequence_id = shard << 32
        for chunk, cuts in _solve_cuts(
            (part for _, part in parts), _build_sentence_ends(vocabulary), packing
        ):
            yield _build_sequence_batch(chunk, cuts, sequence_id, packing.costs.window)
            sequence_id += len(cuts) - 1


def _solve_cuts(
    parts: Iterable[_Stretch],
    detector: SentenceBoundaryDetector,
    packing: PackingConfig,
) -> Iterator[tuple[_Stretch, np.ndarray]]:
    """Buffer a shard's ``parts`` into chunks and yield each chunk with the cuts that bound its completed sequences."""

    def compute_cuts(chunk: _Stretch, length: int) -> np.ndarray:
        candidates = find_candidate_cuts(
            np.minimum(chunk.ends, length),
            detector.find(chunk.ids[:length]),
            packing.costs,
        )
        return find_optimal_cuts(*candidates, packing.costs.window)

    buffer, buffered_tokens = [], 0
    for part in parts:
        buffer.append(part)
        buffered_tokens += len(part.ids)
        while buffered_tokens > packing.tokens_at_once:
            chunk = _Stretch.joined(buffer)
            cuts = compute_cuts(chunk, packing.tokens_at_once)[:-1]
            yield chunk, cuts
            buffer = [chunk.after(cuts[-1])]
            buffered_tokens = buffered_tokens - cuts[-1]
    chunk = _Stretch.joined(buffer)
    yield chunk, compute_cuts(chunk, buffered_tokens)


def _build_sequence_batch(
    chunk: _Stretch, cuts: np.ndarray, first_id: int, window: int
) -> pa.RecordBatch:
    doc_ends, sizes = chunk.ends, np.diff(cuts)
    piece_bounds = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_ends, starts, "right")
    seq_indices = np.searchsorted(cuts, starts, "right") - 1
    fields = {
        "doc_id": chunk.doc_ids.take(doc_indices),
        "start": starts - (doc_ends - chunk.doc_tokens)[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": chunk.doc_tokens[doc_indices],
        "offset": starts - cuts[seq_indices],
    }
    pieces = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    packed = chunk.ids[: cuts[-1]].astype("<u4")
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sizes)),
            "token_ids": pa.array(
                [packed[start:end].tobytes() for start, end in zip(cuts, cuts[1:])],
                pa.binary(),
            ),
            "n_tokens": sizes,
            "padding": np.where(sizes & (sizes - 1), window - sizes, 0),
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(piece_bounds, cuts).astype(np.int32), pieces
            ),
        }
    )


@lru_cache(maxsize=1)
def _build_sentence_ends(vocabulary: Vocabulary) -> SentenceBoundaryDetector:
    return SentenceBoundaryDetector(vocabulary.ranks())
