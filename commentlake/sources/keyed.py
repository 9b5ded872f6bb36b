"""Bucketed, Bloom-filtered tables that support key lookups without a full table scan.

Each batch writes a *segment*: one Parquet file per key-hash bucket, plus a Bloom filter for each file. A lookup reads
the filters of the buckets its keys hash to, then scans only the files whose filter matches a key. Keys do not need to
be ordered by time or anything else.

Each filter is a split-block Bloom filter stored as a table. The leading bits of a key's hash select a block of four
64-bit words, and the key sets two bits in each word, so building a filter is an aggregation and probing it is a join.
A filter uses four to eight bytes per key and has a false positive rate below 1 in 20,000.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.literals import complex_literal
from commentlake.operators.joins import lookup_join
from commentlake.sources import storage
from commentlake.sources.batches import Batch, BatchStore, compaction_span
from commentlake.sources.tables import empty_table

ROWS_PER_FILE = 1_000_000

_KEYS_PER_BLOCK = 8
_FILTER_WORD_COLUMNS = [f"word{i}" for i in range(4)]
_FILTER_SCHEMA = f"batch_no int, block_bits int, block bigint, {', '.join(f'{word} bigint' for word in _FILTER_WORD_COLUMNS)}"
# Probing a segment's Bloom filters only pays off if it has more than this many rows per lookup key.
_MIN_ROWS_PER_KEY = 4


@dataclass(frozen=True)
class _Segment:
    """Segment metadata: an upper bound on the row count and the hash prefix lengths for buckets and filter blocks."""

    batch_no: int
    size: int
    bucket_bits: int
    block_bits: int


@dataclass(frozen=True)
class KeyedTable:
    """A table that is appended to in batches and supports lookups on the ``key`` columns.

    Every ``fan_in``-th batch compacts the last ``fan_in`` batches into its segment, every ``fan_in ** 2``-th batch the
    last ``fan_in ** 2``, and so on. This keeps the segment count low and write amplification logarithmic in the number
    of batches. The optional ``merge`` function reduces the rows of each key and must be associative and commutative.
    Segments are immutable, so the table can be read as of any ``version`` (a count of committed batches).
    """

    store: BatchStore
    name: str
    schema: str
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    rows_per_file: int = ROWS_PER_FILE
    fan_in: int = 16
    version: int | None = None

    def as_of(self, version: int | None) -> "KeyedTable":
        """Return a read-only snapshot of the first ``version`` batches, or the current table if ``None``."""
        latest = len(self.store.batches())
        if version is not None and not 0 <= version <= latest:
            raise ValueError(
                f"{self.store.root} has the versions 0 to {latest}, not {version}"
            )
        return replace(self, version=version)

    def add(self, batch: Batch, df: DataFrame, size: int) -> None:
        """Write ``df`` to the segment for ``batch``. It must already be merged and have at most ``size`` rows."""
        if self.version is not None:
            raise ValueError("A fixed version of a table takes no rows")
        base_version = batch.number - compaction_span(batch.number, self.fan_in)
        if to_compact := self._segments(base_version):
            df = self._merged(
                df.unionByName(
                    self._scan([f"{folder}/rows" for folder in to_compact], self.schema)
                )
            )
            size += sum(segment.size for segment in to_compact.values())
        bucket_bits = (max(size - 1, 0) // self.rows_per_file).bit_length()
        segment = _Segment(
            batch.number,
            size,
            bucket_bits,
            max((size // _KEYS_PER_BLOCK).bit_length(), bucket_bits),
        )

        def repartition_by_bucket(hashed: DataFrame) -> DataFrame:
            bucketed = hashed.withColumn(
                "bucket", F.expr(f"int({_leading_bits_expr('_hash', bucket_bits)})")
            )
            return bucketed.repartitionById(1 << bucket_bits, "bucket")

        folder = f"{batch.folder}/table={self.name}"
        repartition_by_bucket(self._hashed(df)).drop("_hash").write.partitionBy(
            "bucket"
        ).parquet(f"{folder}/rows")
        # Seed each bucket with its minimum hash so even empty buckets get a filter and lookups need no existence check.
        min_hashes = self.store.spark.range(1 << bucket_bits, numPartitions=1).select(
            F.shiftleft("id", 64 - bucket_bits)
        )
        hashes = repartition_by_bucket(
            self._hashed(self._scan([f"{folder}/rows"], self.schema))
            .select("_hash")
            .union(min_hashes)
        )
        blocks = hashes.groupBy(
            "bucket",
            F.expr(f"{_leading_bits_expr('_hash', segment.block_bits)} AS block"),
        ).agg(
            *(
                F.expr(f"bit_or({_bloom_mask_expr(i)}) AS {word}")
                for i, word in enumerate(_FILTER_WORD_COLUMNS)
            )
        )
        filters = blocks.selectExpr(
            f"{batch.number} AS batch_no", f"{segment.block_bits} AS block_bits", "*"
        )
        filters.write.partitionBy("bucket").parquet(f"{folder}/filters")
        storage.write_json(
            self.store.spark,
            f"{folder}/segment.json",
            asdict(segment) | {"after": base_version},
        )

    def read(self) -> DataFrame:
        """Return the merged rows of all committed batches."""
        segments = self._segments()
        df = self._scan([f"{folder}/rows" for folder in segments], self.schema)
        return self._merged(df) if len(segments) > 1 else df

    def added_after(self, version: int) -> DataFrame:
        """Return the unmerged rows of the batches after ``version``, including older rows compacted into them."""
        return self._scan(
            [f"{folder}/rows" for folder in self._segments(version)], self.schema
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the unmerged rows whose key hash matches one of ``keys``. Evaluates ``keys`` multiple times."""
        hashes = self._hashed(keys).select("_hash")
        candidates = self._hashed(
            self._scan(self._promising_folders(hashes), self.schema)
        )
        return lookup_join(
            candidates, hashes, ["_hash"], "left_semi", spread_by="_hash"
        ).drop("_hash")

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. Keys must not be null."""
        return (
            df.join(self.lookup(df), list(self.key), "left_anti")
            if self._segments()
            else df
        )

    def _promising_folders(self, hashes: DataFrame) -> list[str]:
        """Return the data folders that may contain any of ``hashes``. Collects at most one row per stored file."""
        segments = self._segments()
        size_threshold = _MIN_ROWS_PER_KEY * hashes.count() if segments else 0
        to_probe = {
            folder: segment
            for folder, segment in segments.items()
            if segment.size > size_threshold
        }
        full_scan_folders = [
            f"{folder}/rows" for folder in segments if folder not in to_probe
        ]
        if not to_probe:
            return full_scan_folders

        max_bucket_bits = max(segment.bucket_bits for segment in to_probe.values())
        key_buckets = [
            row[0]
            for row in hashes.selectExpr(_leading_bits_expr("_hash", max_bucket_bits))
            .distinct()
            .collect()
        ]
        filter_paths = []
        for folder, segment in to_probe.items():
            segment_buckets = {
                bucket >> (max_bucket_bits - segment.bucket_bits)
                for bucket in key_buckets
            }
            filter_paths += [
                f"{folder}/filters/bucket={bucket}"
                for bucket in sorted(segment_buckets)
            ]

        block_bits_array = complex_literal(
            sorted({segment.block_bits for segment in to_probe.values()}), "array<int>"
        )
        probes = hashes.selectExpr(
            "_hash", f"explode({block_bits_array}) AS block_bits"
        )
        probes = probes.withColumn(
            "block", F.expr(_leading_bits_expr("_hash", "block_bits"))
        )
        joined = lookup_join(
            self._scan(filter_paths, _FILTER_SCHEMA),
            probes,
            ["block_bits", "block"],
            "inner",
            "batch_no",
        )
        matches = joined.filter(
            " AND ".join(
                f"{_bloom_mask_expr(i)} & ~{word} = 0"
                for i, word in enumerate(_FILTER_WORD_COLUMNS)
            )
        )
        by_batch_no = {
            segment.batch_no: (folder, max_bucket_bits - segment.bucket_bits)
            for folder, segment in to_probe.items()
        }
        hits = (
            matches.selectExpr("batch_no", _leading_bits_expr("_hash", max_bucket_bits))
            .distinct()
            .collect()
        )
        return full_scan_folders + sorted(
            {
                f"{by_batch_no[n][0]}/rows/bucket={bucket >> by_batch_no[n][1]}"
                for n, bucket in hits
            }
        )

    def _segments(self, after_version: int = 0) -> dict[str, _Segment]:
        """Return the non-overlapping segments that cover the batches after ``after_version``, keyed by folder."""
        batches, segments = self.store.batches(), {}
        batch_no = len(batches) if self.version is None else self.version
        while batch_no > after_version:
            folder = f"{self.store.root}/{batches[batch_no - 1]}/table={self.name}"
            if not storage.exists(self.store.spark, f"{folder}/segment.json"):
                raise FileNotFoundError(
                    f"{folder} holds no segment; was the store written by another job?"
                )
            metadata = storage.read_json(self.store.spark, f"{folder}/segment.json")
            batch_no = metadata.pop("after")
            segments[folder] = _Segment(**metadata)
        return segments

    def _hashed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", F.xxhash64(*self.key))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        if not folders:
            return empty_table(self.store.spark, schema)
        return self.store.spark.read.schema(schema).parquet(
            *map(storage.literal, folders), recursiveFileLookup=True
        )


def _leading_bits_expr(hash_expr: str, num_bits: int | str) -> str:
    """Build SQL for the leading ``num_bits`` bits of a hash. Shifts twice because a single shift by 64 is a no-op."""
    return f"shiftrightunsigned(shiftrightunsigned({hash_expr}, 1), 63 - {num_bits})"


def _bloom_mask_expr(word_index: int) -> str:
    """Build SQL for the two-bit mask that ``_hash`` sets in word ``word_index`` of its Bloom filter block."""
    first_bit, second_bit = (
        f"shiftleft(1L, int(shiftright(xxhash64(_hash), {12 * word_index + n}) & 63))"
        for n in (0, 6)
    )
    return f"({first_bit} | {second_bit})"
