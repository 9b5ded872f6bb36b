"""A ledger that tracks which landing files a job has processed and which runs each file contains."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame

from commentlake.operators.joins import lookup_join
from commentlake.sources import storage
from commentlake.sources.batches import AppendedTable, Batch, BatchStore
from commentlake.sources.tables import SCHEMAS, empty_table, read_table, table_path

# The key includes size and modification time, so an overwritten file counts as new.
_FILE_KEY_COLUMNS = ["source", "file_path", "file_size", "file_modification_time"]
_LEDGER_SCHEMA = "source string, file_path string, file_size bigint, file_modification_time timestamp, run_id bigint"


@dataclass(frozen=True)
class LandingIncrement:
    """Ledger ``entries`` for new files, plus all rows (old and new) of the affected runs, keyed by table name."""

    entries: DataFrame
    tables: dict[str, DataFrame]


@dataclass(frozen=True)
class LandingLedger:
    """Tracks the files in ``landing`` processed by the batches of ``store``. All ``tables`` must have a ``run_id``."""

    store: BatchStore
    landing: str
    tables: Sequence[str]

    def arrivals(self) -> LandingIncrement | None:
        """Return the increment that has landed since the last batch, or ``None`` if there is no new data.

        New files are detected from the file listing alone. Processed files are reread only if the ledger shows that
        they share a run with a new file. Only these files' paths are collected to the driver, as in any scan of them.
        """
        spark = self.store.spark
        if not self.store.batches():
            tables = {
                name: read_table(spark, self.landing, name) for name in self.tables
            }
            return LandingIncrement(_build_ledger_entries(tables), tables)

        ledger = self._ledger().read()
        listings = {
            name: spark.read.load(table_path(self.landing, name), "binaryFile")
            for name in self.tables
        }
        files = _union_all(
            [_select_file_metadata(listing, name) for name, listing in listings.items()]
        )
        new_files = files.join(
            ledger.select(_FILE_KEY_COLUMNS).distinct(), _FILE_KEY_COLUMNS, "left_anti"
        ).collect()
        entries = (
            storage.materialize(_build_ledger_entries(self._read(new_files)))
            if new_files
            else None
        )
        if entries is None or entries.isEmpty():
            return None
        run_ids = entries.select("run_id").distinct()
        old_files = files.join(
            ledger.join(run_ids, "run_id", "left_semi"), _FILE_KEY_COLUMNS, "left_semi"
        ).collect()
        tables = {
            name: lookup_join(
                df, run_ids, ["run_id"], "left_semi", spread_by=df.columns[0]
            ).select(df.columns)
            for name, df in self._read([*new_files, *old_files]).items()
        }
        return LandingIncrement(entries, tables)

    def record(self, batch: Batch, increment: LandingIncrement) -> None:
        """Mark the files in ``increment`` as processed by ``batch``."""
        batch.write({"landed": increment.entries})
        self._ledger().compact(batch)

    def _ledger(self) -> AppendedTable:
        return AppendedTable(self.store, "landed", _LEDGER_SCHEMA)

    def _read(self, files: Sequence) -> dict[str, DataFrame]:
        spark, tables = self.store.spark, {}
        for name in self.tables:
            paths = [
                storage.literal(unquote(file.file_path))
                for file in files
                if file.source == name
            ]
            reader = spark.read.schema(SCHEMAS[name])
            tables[name] = (
                reader.parquet(*paths) if paths else empty_table(spark, SCHEMAS[name])
            )
        return tables


def _build_ledger_entries(tables: dict[str, DataFrame]) -> DataFrame:
    entries = [
        _select_file_metadata(df, name, "run_id")
        for name, df in tables.items()
        if df.inputFiles()
    ]
    return _union_all(
        [
            empty_table(next(iter(tables.values())).sparkSession, _LEDGER_SCHEMA),
            *entries,
        ]
    ).distinct()


def _select_file_metadata(df: DataFrame, source: str, *columns: str) -> DataFrame:
    return df.selectExpr(
        f"'{source}' AS source",
        *(f"_metadata.{name}" for name in _FILE_KEY_COLUMNS[1:]),
        *columns,
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
