"""Finds every seed (short word n-gram) shared by two or more documents.

A corpus has as many seeds as words, so they are shuffled as packets of binary records instead of one row per seed. The
number of buckets scales with the corpus, and a task holds one bucket at a time. Hot seeds, which are frequent enough to
overload a task, bypass the buckets: their first occurrences are found by aggregation and matched map-side.

A seed's *place* packs its document number and word position into one integer, so the minimum is the first occurrence.
Its *holders* value is its document frequency.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import (
    HOT_KEY_MIN_SAMPLED_ROWS,
    SAMPLED_ROWS_PER_PARTITION,
    prepare_workers,
    get_sample_partition_count,
    store,
    materialize_in_passes,
    union_all,
)
from commentlake.session import get_shuffle_partitions
from commentlake.sources.storage import release

RUN_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("end", "<i4"),
        ("source", "<i8"),
        ("holders", "<i8"),
        ("source_start", "<i4"),
        ("is_own", "?"),
    ]
)
SOURCE_BLOCK_WORDS = 128

Batches = Iterator[pa.RecordBatch]

# Seeds are shuffled in at least this many sequential passes to limit peak disk usage.
_NUM_PASSES = 4
_RECORDS_PER_BUCKET = 1 << 18
# Starting a task costs about as much as matching one bucket, and every task adds a block to each map task's output.
_BUCKETS_PER_TASK = 4
_PACKET_SCHEMA = "bucket int, is_repeat boolean, records binary"
_RUNS_SCHEMA = "number bigint, runs binary"
_SEED_DTYPE = np.dtype([("seed", "<u8"), ("place", "<i8"), ("holders", "<i4")])
_MATCH_DTYPE = np.dtype([("place", "<i8"), ("first_place", "<i8"), ("holders", "<i8")])


class _SeedLayout(NamedTuple):
    """Words per seed, low bits of a place reserved for the position, buckets per pass, and number of passes."""

    seed_words: int
    position_bits: int
    buckets: int
    passes: int = _NUM_PASSES


class _Seeds(NamedTuple):
    """Seed occurrences in columnar form. ``holders`` is each occurrence's contribution to the document frequency."""

    seed: np.ndarray
    place: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, packets: pa.RecordBatch) -> "_Seeds":
        records = unpack_binary(packets["records"], _SEED_DTYPE)
        return cls(*(records[name] for name in cls._fields))

    @classmethod
    def joined(cls, parts: Iterable["_Seeds"]) -> "_Seeds":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray) -> "_Seeds":
        return _Seeds(*(field[indices] for field in self))

    def ascending(self) -> "_Seeds":
        return self.take(arrays.argsort_hashes(self.seed))

    def leaders(self) -> tuple["_Seeds", np.ndarray]:
        """Group sorted seeds by hash.

        Returns each seed's first occurrence with its total ``holders``, and the group index of every input occurrence.
        """
        is_group_start = arrays.is_run_start(self.seed)
        group_starts = np.flatnonzero(is_group_start)
        doc_counts = np.diff(
            np.cumsum(self.holders, dtype=np.int64)[np.roll(is_group_start, -1)],
            prepend=0,
        )
        return (
            _Seeds(
                self.seed[group_starts],
                np.minimum.reduceat(self.place, group_starts),
                doc_counts,
            ),
            np.cumsum(is_group_start) - 1,
        )


def find_shared_runs(
    documents: DataFrame, seed_words: int, least_frequent: int = _RECORDS_PER_BUCKET
) -> DataFrame:
    """Find the ``runs`` of shared seeds in each document.

    ``documents`` must be materialized and have a unique, zero-based ``number`` and hashed ``words``.

    A run is a word range whose seeds all have the same document frequency and first occur in the same block of one
    source document, which may be the document itself. ``source_start`` is the position of the run's first seed in the
    source. A document's runs are packed into one binary value of ``RUN_DTYPE`` records, which Spark transfers several
    times faster than an array of structs.

    Seeds with fewer than about ``least_frequent`` occurrences are never treated as hot. This threshold does not affect
    the result.
    """
    return union_all(materialize_shared_runs(documents, seed_words, 1, least_frequent))


def materialize_shared_runs(
    documents: DataFrame,
    seed_words: int,
    match_passes: int,
    least_frequent: int = _RECORDS_PER_BUCKET,
) -> list[DataFrame]:
    """Materialize :func:`find_shared_runs` in parts, shuffling matches by document in ``match_passes`` passes."""
    prepare_workers(documents.sparkSession)
    documents = documents.select("number", "words")
    stat_exprs = "sum(length(words)) DIV 4", "max(length(words)) DIV 4", "max(number)"
    total_words, max_words, max_doc_number = (
        stat or 0 for stat in documents.selectExpr(*stat_exprs).first()
    )
    # A seed record is five times the size of a word hash, so seeds need more passes than the steps that shuffle words.
    seed_passes = max(_NUM_PASSES, 2 * match_passes)
    buckets = _bucket_count(documents.sparkSession, total_words // seed_passes)
    layout = _SeedLayout(
        seed_words,
        max(max_words, SOURCE_BLOCK_WORDS).bit_length(),
        buckets,
        seed_passes,
    )
    if max_doc_number.bit_length() + layout.position_bits > 63:
        raise ValueError(
            f"The places in {max_doc_number} documents of up to {max_words} words do not fit 63 bits"
        )

    num_tasks = _task_count(documents.sparkSession, buckets)
    hot_seeds = _find_hot_seeds(documents, seed_words, total_words, least_frequent)
    parts = (
        [store(_match_hot_seeds_locally(documents, layout, hot_seeds))]
        if len(hot_seeds)
        else []
    )
    for pass_index in range(seed_passes):
        seeds = documents.mapInArrow(
            partial(_partition_seeds, layout, pass_index, hot_seeds), _PACKET_SCHEMA
        )
        parts.append(
            store(
                _apply_by_bucket(
                    seeds,
                    num_tasks,
                    _match_seeds,
                    _PACKET_SCHEMA,
                    partial(_partition_matches_by_document, layout),
                )
            )
        )
    matches = union_all(parts)
    build_runs = partial(_build_runs, layout)
    runs = materialize_in_passes(
        lambda is_due: _apply_by_bucket(
            matches.filter(is_due("bucket")), num_tasks, build_runs, _RUNS_SCHEMA
        ),
        match_passes,
    )
    release(*parts)
    return runs


def word_hashes(texts: pa.Array) -> pa.Array:
    """Encode each text as a binary value of 32-bit word hashes."""
    words, hashes = arrays.hash_words(texts)
    return _pack(hashes.astype("<u4"), words.bounds)


def unpack_binary(values: pa.Array, dtype: np.dtype | str = "<u4") -> np.ndarray:
    """Return the concatenated binary ``values`` as a flat array of ``dtype``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data[start:end] if end > start else b"", dtype)


def extract_seeds(
    words: pa.Array, seed_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position and hash of every seed in a column of :func:`word_hashes`."""
    counts = arrays.value_lengths(words) // 4
    row_indices, positions = arrays.expand_groups(
        np.maximum(counts - seed_words + 1, 0)
    )
    return (
        row_indices,
        positions,
        _hash_seed_windows(words, seed_words)[
            (np.cumsum(counts) - counts)[row_indices] + positions
        ],
    )


def _hash_seed_windows(words: pa.Array, seed_words: int) -> np.ndarray:
    """Hash every window of ``seed_words`` words in the concatenated rows, including those that cross row boundaries."""
    return arrays.window_hashes(
        arrays.mix64(unpack_binary(words).astype(np.uint64)), seed_words
    )


def _bucket_count(spark: SparkSession, seeds: int) -> int:
    """Return enough buckets to hold ``seeds`` records and keep all cores busy. More would only fragment the packets."""
    return max(
        seeds // _RECORDS_PER_BUCKET + 1,
        min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)),
    )


def _task_count(spark: SparkSession, buckets: int) -> int:
    """Return a task count for a few ``buckets`` each: a multiple of the cores, capped at the shuffle partitions."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(buckets // (_BUCKETS_PER_TASK * cores), 1) * cores,
        get_shuffle_partitions(spark),
    )


def _find_hot_seeds(
    documents: DataFrame, seed_words: int, size: int, least: int
) -> np.ndarray:
    """Detect hot seeds by systematic sampling of a corpus of ``size`` words.

    A seed is hot if it is estimated to occur at least ``least`` times and to fill a tenth of a partition.
    """
    if size < least:
        return np.zeros(0, np.uint64)
    max_samples = SAMPLED_ROWS_PER_PARTITION * get_sample_partition_count(
        documents.sparkSession
    )
    stride = max(size // max_samples, least // HOT_KEY_MIN_SAMPLED_ROWS) + 1
    first_position = f"pmod(xxhash64(number), {stride})"
    last_position = f"length(words) DIV 4 - {seed_words}"
    positions_expr = (
        f"explode(sequence({first_position}, {last_position}, {stride}L)) AS place"
    )
    sampled = documents.filter(f"{first_position} <= {last_position}").selectExpr(
        "words", positions_expr
    )
    seed_counts = sampled.groupBy(
        F.expr(f"substring(words, int(4 * place + 1), {4 * seed_words}) AS words")
    ).count()
    hot_ngrams = [
        words
        for words, _ in seed_counts.filter(
            f"count >= {HOT_KEY_MIN_SAMPLED_ROWS}"
        ).collect()
    ]
    return extract_seeds(pa.array(hot_ngrams, pa.binary()), seed_words)[2]


def _match_hot_seeds_locally(
    documents: DataFrame, layout: _SeedLayout, frequent: np.ndarray
) -> DataFrame:
    """Match the hot seeds in ``frequent`` map-side. Collects one row per shared seed to the driver."""
    iter_hot_chunks = partial(_iter_seed_chunks, layout, partial(_is_in, frequent))

    def find_first_occurrences(batches: Batches) -> Batches:
        for seeds in iter_hot_chunks(batches):
            yield pa.record_batch(
                [field.astype(np.int64) for field in seeds.leaders()[0]],
                names=_Seeds._fields,
            )

    partial_aggregates = documents.mapInArrow(
        find_first_occurrences, "seed bigint, place bigint, holders bigint"
    )
    shared_seeds = (
        partial_aggregates.groupBy("seed")
        .agg(F.min("place"), F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    hashes, places, doc_counts = (
        np.array(shared_seeds.collect(), np.int64).reshape(-1, 3).T
    )
    first_occurrences = _Seeds(hashes.astype(np.uint64), places, doc_counts).ascending()

    def match_batches(batches: Batches) -> Batches:
        return _partition_matches_by_document(
            layout,
            (_look_up(seeds, first_occurrences) for seeds in iter_hot_chunks(batches)),
        )

    return documents.filter(F.lit(len(hashes) > 0)).mapInArrow(
        match_batches, _PACKET_SCHEMA
    )


def _is_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return pc.is_in(hashes, pa.array(known)).to_numpy(zero_copy_only=False)


def _pack(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * items.itemsize).astype(np.int32)),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _build_records(kind: np.dtype, fields: Iterable[np.ndarray]) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(list(fields), dtype=kind))


def _assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition hashes into buckets, so sorted hashes get sorted bucket ids."""
    return ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))


def _build_packets(
    records: np.ndarray, buckets: np.ndarray, is_repeat: bool = False
) -> pa.RecordBatch:
    """Pack ``records`` into one row per bucket. ``buckets`` holds each record's bucket id and must be sorted."""
    bucket_starts = np.flatnonzero(arrays.is_run_start(buckets))
    key_columns = {
        "bucket": buckets[bucket_starts].astype(np.int32),
        "is_repeat": np.full(len(bucket_starts), is_repeat),
    }
    return pa.record_batch(
        key_columns
        | {"records": _pack(records, np.append(bucket_starts, len(records)))}
    )


def _apply_by_bucket(
    packets: DataFrame,
    num_tasks: int,
    func: Callable[[Batches], Iterator],
    schema: str,
    finalize: Callable[..., Batches] = iter,
) -> DataFrame:
    """Apply ``func`` to the packets of each bucket. Packets marked ``is_repeat`` come last, in separate batches.

    ``finalize`` converts the results of all buckets in a task into record batches.
    """

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            keys = 2 * batch["bucket"].to_numpy() + batch["is_repeat"].to_numpy(
                zero_copy_only=False
            )
            starts = np.flatnonzero(arrays.is_run_start(keys)).tolist()
            yield from (
                batch[start:end] for start, end in zip(starts, [*starts[1:], len(keys)])
            )

    def process_partition(batches: Batches) -> Batches:
        buckets = groupby(
            split_by_key(batches), lambda batch: batch["bucket"][0].as_py()
        )
        yield from finalize(
            result for _, bucket_batches in buckets for result in func(bucket_batches)
        )

    partitioned = packets.repartitionById(num_tasks, "bucket")
    return partitioned.sortWithinPartitions("bucket", "is_repeat").mapInArrow(
        process_partition, schema
    )


def _coalesce_chunks(parts: Iterable[_Seeds]) -> Iterator[_Seeds]:
    """Concatenate consecutive ``parts`` into chunks of roughly one bucket's size."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part.seed)
        if size >= _RECORDS_PER_BUCKET:
            yield _Seeds.joined(buffer)
            buffer, size = [], 0
    if size:
        yield _Seeds.joined(buffer)


def _iter_seed_chunks(
    layout: _SeedLayout, is_due: Callable[[np.ndarray], np.ndarray], batches: Batches
) -> Iterator[_Seeds]:
    """Yield sorted chunks of the seeds whose hash satisfies ``is_due``.

    Only a seed's first occurrence in each document counts towards ``holders``.
    """

    def iter_parts() -> Iterator[_Seeds]:
        for batch in batches:
            byte_lengths = arrays.value_lengths(batch["words"])
            base_places = batch["number"].to_numpy() << layout.position_bits
            for row_slice in arrays.iter_batch_slices(byte_lengths):
                hashes = _hash_seed_windows(
                    batch["words"][row_slice], layout.seed_words
                )
                ends = np.cumsum(byte_lengths[row_slice] // 4)
                selected = np.flatnonzero(is_due(hashes))
                counts = np.diff(np.searchsorted(selected, ends), prepend=0)
                within_document = selected + layout.seed_words <= np.repeat(
                    ends, counts
                )
                places = (
                    np.repeat(
                        base_places[row_slice] - ends + byte_lengths[row_slice] // 4,
                        counts,
                    )
                    + selected
                )[within_document]
                yield _Seeds(
                    hashes[selected[within_document]],
                    places,
                    np.zeros(len(places), bool),
                )

    for seeds in map(_Seeds.ascending, _coalesce_chunks(iter_parts())):
        yield seeds._replace(
            holders=arrays.is_run_start(seeds.seed)
            | arrays.is_run_start(seeds.place >> layout.position_bits)
        )


def _partition_seeds(
    layout: _SeedLayout, share: int, frequent: np.ndarray, batches: Batches
) -> Batches:
    """Bucket the seeds of pass number ``share``, excluding the hot seeds in ``frequent``.

    Every occurrence of a seed after its first in a chunk is marked as a repeat.
    """

    def should_include(hashes: np.ndarray) -> np.ndarray:
        in_pass = hashes.astype(np.uint16) // (0xFFFF // layout.passes + 1) == share
        return in_pass & ~_is_in(frequent, hashes) if len(frequent) else in_pass

    for seeds in _iter_seed_chunks(layout, should_include, batches):
        first_occurrences, group_indices = seeds.leaders()
        repeats = seeds.take(
            np.flatnonzero(seeds.place != first_occurrences.place[group_indices])
        )
        for subset in (first_occurrences, repeats):
            yield _build_packets(
                _build_records(_SEED_DTYPE, subset),
                _assign_buckets(subset.seed, layout.buckets),
                subset is repeats,
            )


def _match_seeds(packets: Batches) -> Iterator[np.ndarray]:
    """Yield the matches for a bucket's shared seeds. Repeats are streamed, so their number does not affect memory."""
    packet_groups = groupby(packets, lambda batch: batch["is_repeat"][0].as_py())
    seeds = _Seeds.joined(map(_Seeds.of, next(packet_groups)[1])).ascending()
    first_occurrences, group_indices = seeds.leaders()
    is_shared = first_occurrences.holders > 1
    if is_shared.any():
        shared_indices = np.flatnonzero(is_shared[group_indices])
        yield _build_matches(
            seeds.place[shared_indices],
            first_occurrences,
            group_indices[shared_indices],
        )
        first_occurrences = first_occurrences.take(np.flatnonzero(is_shared))
        repeats = (
            _Seeds.of(batch) for _, batches in packet_groups for batch in batches
        )
        yield from (
            _look_up(chunk.ascending(), first_occurrences)
            for chunk in _coalesce_chunks(repeats)
        )


def _look_up(seeds: _Seeds, first_occurrences: _Seeds) -> np.ndarray:
    """Return match records for the ``seeds`` found in ``first_occurrences``, which must be sorted by hash."""
    group_indices = np.searchsorted(first_occurrences.seed[:-1], seeds.seed)
    shared_indices = np.flatnonzero(first_occurrences.seed[group_indices] == seeds.seed)
    return _build_matches(
        seeds.place[shared_indices], first_occurrences, group_indices[shared_indices]
    )


def _build_matches(
    places: np.ndarray, first_occurrences: _Seeds, group_indices: np.ndarray
) -> np.ndarray:
    """Build match records that pair each of ``places`` with its seed's first occurrence and document frequency."""
    return _build_records(
        _MATCH_DTYPE,
        [
            places,
            first_occurrences.place[group_indices],
            first_occurrences.holders[group_indices],
        ],
    )


def _partition_matches_by_document(
    layout: _SeedLayout, parts: Iterable[np.ndarray]
) -> Batches:
    """Pack matches into packets bucketed by document, buffering a bucket's worth first to avoid small packets."""

    def to_packets(matches: np.ndarray) -> pa.RecordBatch:
        doc_hashes = arrays.mix64(
            (matches["place"] >> layout.position_bits).view(np.uint64)
        )
        buckets = _assign_buckets(doc_hashes, layout.passes * layout.buckets)
        order = np.argsort(buckets, kind="stable")
        return _build_packets(matches.take(order), buckets[order])

    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= _RECORDS_PER_BUCKET:
            yield to_packets(np.concatenate(buffer))
            buffer, size = [], 0
    if size:
        yield to_packets(np.concatenate(buffer))


def _build_runs(layout: _SeedLayout, packets: Batches) -> Batches:
    matches = unpack_binary(
        pa.concat_arrays([batch["records"] for batch in packets]), _MATCH_DTYPE
    )
    matches = matches.take(np.argsort(matches["place"]))
    is_boundary = arrays.is_run_start(
        matches["place"] - np.arange(len(matches))
    ) | arrays.is_run_start(matches["holders"])
    run_offsets = np.flatnonzero(
        is_boundary | arrays.is_run_start(matches["first_place"] // SOURCE_BLOCK_WORDS)
    )
    doc_numbers, starts = np.divmod(
        matches["place"][run_offsets], 1 << layout.position_bits
    )
    sources, source_starts = np.divmod(
        matches["first_place"][run_offsets], 1 << layout.position_bits
    )
    ends = starts + np.diff(run_offsets, append=len(matches)) + layout.seed_words - 1
    runs = _build_records(
        RUN_DTYPE,
        [
            starts,
            ends,
            sources,
            matches["holders"][run_offsets],
            source_starts,
            sources == doc_numbers,
        ],
    )
    doc_offsets = np.flatnonzero(arrays.is_run_start(doc_numbers))
    yield pa.record_batch(
        {
            "number": doc_numbers[doc_offsets],
            "runs": _pack(runs, np.append(doc_offsets, len(runs))),
        }
    )
