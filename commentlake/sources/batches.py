"""Incrementally loaded tables, stored as one directory of Parquet files per batch.

The layout is ``<root>/batch=<number>-<name>/table=<table>/``, which plain Spark can also read. All tables in a batch
are committed atomically, so the data and the load log stay consistent. Each root supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from commentlake.sources import storage
from commentlake.sources.tables import empty_table


@dataclass(frozen=True)
class Batch:
    """An uncommitted batch staged in ``folder``. ``number`` and ``name`` identify it in the store once committed."""

    spark: SparkSession
    folder: str
    number: int = 1
    name: str = ""

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Write each DataFrame to this batch under its table name."""
        storage.write_tables(
            self.spark,
            self.folder,
            {f"table={name}": df for name, df in tables.items()},
        )

    def write_screened(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows with a non-null ``problem`` to the ``rejected`` table and the rest to ``comments`` in one pass."""
        routed_df = df.selectExpr(
            "*", "if(problem IS NULL, 'comments', 'rejected') AS `table`"
        )
        routed_df.write.mode("append").partitionBy("table", *partition_by).parquet(
            self.folder
        )

    def read(self, table: str, schema: str) -> DataFrame:
        """Read the rows written to ``table`` in this batch so far."""
        return _read(self.spark, self.folder, f"table={table}", schema)


@dataclass(frozen=True)
class BatchStore:
    """A store of committed batches under ``root``."""

    spark: SparkSession
    root: str

    def batches(self) -> list[str]:
        """List the directory names of the committed batches, oldest first."""
        return [
            name
            for name in storage.list_folder(self.spark, self.root)
            if name.startswith("batch=")
        ]

    def holds(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return storage.glob_exists(
            self.spark, f"{self.root}/batch=????????-{_validate_name(name)}"
        )

    @contextmanager
    def new_batch(self, name: str = "load") -> Iterator[Batch]:
        """Yield the next batch. It is committed and visible to readers only after the block exits without an error."""
        batch_number = len(self.batches()) + 1
        full_name = f"batch={batch_number:08d}-{_validate_name(name)}"
        with storage.publishing(self.spark, f"{self.root}/{full_name}") as staging_dir:
            yield Batch(self.spark, staging_dir, batch_number, full_name)

    def read(
        self, table: str, schema: str, batches: Sequence[str] = ("batch=*",)
    ) -> DataFrame:
        """Read ``table`` from the given batches, or from all batches by default."""
        if not batches:
            return empty_table(self.spark, schema)
        return _read(
            self.spark, self.root, f"{{{','.join(batches)}}}/table={table}", schema
        )


@dataclass(frozen=True)
class MergedTable:
    """A keyed merge-on-read table that supports upserts without a full rewrite for each batch.

    ``merge`` reduces rows to one per key and must be associative and commutative. Each batch stores its own merged rows
    as a delta (``changes``), and reads merge the deltas into the latest full snapshot (``whole``). After
    ``max_changes`` deltas, the next batch writes a new full snapshot to keep reads cheap. Tables that share a store
    must each use a distinct ``prefix``.
    """

    store: BatchStore
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    max_changes: int = 15
    prefix: str = ""

    def upsert(self, batch: Batch, df: DataFrame) -> None:
        """Insert the new keys in ``df`` and update the existing ones."""
        live_batches = self._live_batches()
        if live_batches and len(live_batches) <= self.max_changes:
            batch.write({f"{self.prefix}changes": self.merge(df)})
        else:
            batch.write(
                {
                    f"{self.prefix}whole": self.merge(
                        self._rows(live_batches).unionByName(df)
                    )
                }
            )

    def read(self) -> DataFrame:
        """Read the current state of the table, with one row per key."""
        live_batches = self._live_batches()
        return (
            self.merge(self._rows(live_batches))
            if len(live_batches) > 1
            else self._rows(live_batches)
        )

    def _rows(self, batches: Sequence[str]) -> DataFrame:
        return self.store.read(self.prefix + "{whole,changes}", self.schema, batches)

    def _live_batches(self) -> list[str]:
        live_batches = []
        for name in reversed(self.store.batches()):
            live_batches.append(name)
            if storage.exists(
                self.store.spark, f"{self.store.root}/{name}/table={self.prefix}whole"
            ):
                break
        return live_batches


@dataclass(frozen=True)
class AppendedTable:
    """An append-only table that uses tiered compaction to limit the number of directories scanned per read.

    Every ``fan_in``-th batch also stores a compacted copy of the last ``fan_in`` batches, every ``fan_in ** 2``-th of
    the last ``fan_in ** 2``, and so on. Write amplification is therefore logarithmic in the number of batches.
    """

    store: BatchStore
    name: str
    schema: str
    fan_in: int = 16

    def compact(self, batch: Batch) -> None:
        """Run compaction if it is due. Call this after ``batch`` has written its own rows."""
        previous_batches = self.store.batches()
        if (span := compaction_span(len(previous_batches) + 1, self.fan_in)) > 1:
            df = self._rows(
                previous_batches, after=len(previous_batches) + 1 - span
            ).unionByName(batch.read(self.name, self.schema))
            batch.write({f"packed_{self.name}": df})

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        return self._rows(self.store.batches(), after=0)

    def _rows(self, batches: Sequence[str], after: int) -> DataFrame:
        spark = self.store.spark
        root = self.store.root
        paths = []
        batch_number = len(batches)
        while batch_number > after:
            compacted_path = f"{batches[batch_number - 1]}/table=packed_{self.name}"
            span = compaction_span(batch_number, self.fan_in)
            is_compacted = span > 1 and storage.exists(
                spark, f"{root}/{compacted_path}"
            )
            paths.append(
                compacted_path
                if is_compacted
                else f"{batches[batch_number - 1]}/table={self.name}"
            )
            batch_number -= span if is_compacted else 1
        if not paths:
            return empty_table(spark, self.schema)
        return _read(spark, root, f"{{{','.join(paths)}}}", self.schema)


def compaction_span(batch_number: int, fan_in: int) -> int:
    """Return how many batches the given batch compacts, including itself.

    This is the largest power of ``fan_in`` that divides ``batch_number``.
    """
    return (
        fan_in * compaction_span(batch_number // fan_in, fan_in)
        if batch_number % fan_in == 0
        else 1
    )


def _validate_name(name: str) -> str:
    if not name or name != storage.sanitize_filename(name):
        raise ValueError(
            f"A batch name may hold only ASCII letters, digits, '_', '.' and '-': {name!r}"
        )
    return name


def _read(spark: SparkSession, base_path: str, pattern: str, schema: str) -> DataFrame:
    if not storage.glob_exists(spark, f"{base_path}/{pattern}"):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(f"{base_path}/{pattern}")
        .drop("batch", "table")
    )
