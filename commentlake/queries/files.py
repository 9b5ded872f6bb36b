"""Queries that read, load, export and browse snapshot files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from commentlake.lexicon import load_lexicon
from commentlake.operators import catalog, inbox
from commentlake.plans import loading, preprocessing, reports, run_catalog
from commentlake.queries.inputs import AS_OF, raw
from commentlake.sources import formats
from commentlake.sources.storage import new_scratch_folder
from commentlake.sources.tables import SCHEMAS, read_table, ensure_parallelism


def read_csv_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the inbox CSV files into typed rows, quarantining malformed records."""
    return loading.store_records(
        inbox.csv_records(ensure_parallelism(_read_inbox_files(spark, sf_dir))),
        new_scratch_folder(spark, "records"),
    )


def read_json_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the inbox JSON files into one typed row per array element, quarantining malformed files."""
    return loading.store_records(
        inbox.json_records(_read_inbox_files(spark, sf_dir)),
        new_scratch_folder(spark, "records"),
    )


def check_snapshot_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each inbox CSV file for the columns that each job requires."""
    return inbox.check_columns(_read_inbox_files(spark, sf_dir))


def load_snapshot_inbox(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the inbox twice and return the stored raw table. Loading is idempotent, so the second run adds nothing."""
    output_dir = new_scratch_folder(spark, "inbox")
    loading.load_inbox(_read_inbox_files(spark, sf_dir), output_dir)
    return loading.load_inbox(_read_inbox_files(spark, sf_dir), output_dir)


def inbox_load_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the inbox and report each file's load status with its stored and rejected record counts."""
    output_dir = new_scratch_folder(spark, "inbox")
    loading.load_inbox(_read_inbox_files(spark, sf_dir), output_dir)
    return loading.read_loaded_files(spark, output_dir)


def export_csv_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw comments as CSV and read them back. The only change is that empty strings become null."""
    export_dir = loading.export_csv(
        raw(spark, sf_dir), new_scratch_folder(spark, "export")
    )
    return formats.read_csv(spark, export_dir, SCHEMAS["raw_comments"])


def export_json_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the raw comments as JSON and read them back. The round trip is lossless."""
    export_dir = loading.export_json(
        raw(spark, sf_dir), new_scratch_folder(spark, "export")
    )
    return formats.read_json_lines(spark, export_dir, SCHEMAS["raw_comments"])


def file_explorer_report(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the CSV snapshot catalog, daily counts and totals, and return the catalog ranked newest first."""
    output_dir = new_scratch_folder(spark, "explorer")
    return reports.write_file_explorer(
        _read_snapshot_listing(spark, sf_dir), raw(spark, sf_dir), output_dir, as_of
    )["catalog"]


def processed_runs_catalog(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Preprocess each day's snapshots as one run, and catalog the stored runs, newest first, with sentiment counts."""
    runs_dir = new_scratch_folder(spark, "processed")
    preprocessing.preprocess_daily(
        _read_snapshot_listing(spark, sf_dir),
        raw(spark, sf_dir),
        runs_dir,
        load_lexicon(spark, sf_dir),
    )
    return run_catalog.write_run_catalog(
        spark, runs_dir, new_scratch_folder(spark, "catalog"), as_of
    )["catalog"]


def latest_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest snapshot by modification time, by name and by filename timestamp, each with its row count."""
    return catalog.get_latest_files_with_counts(
        _read_snapshot_listing(spark, sf_dir), raw(spark, sf_dir)
    )


def files_by_date(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize CSV snapshots by modification date for the file browser."""
    return catalog.summarize_files_by_date(_read_snapshot_listing(spark, sf_dir), as_of)


def snapshot_totals(
    spark: SparkSession, sf_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the CSV snapshots, their comments, and the snapshots updated in the last day."""
    return catalog.compute_snapshot_totals(
        catalog.with_comment_counts(
            _read_snapshot_listing(spark, sf_dir), raw(spark, sf_dir)
        ),
        as_of,
    )


def snapshot_previews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first ten rows of every raw snapshot."""
    return catalog.get_file_previews(
        _read_snapshot_listing(spark, sf_dir), raw(spark, sf_dir)
    )


def _read_inbox_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "inbox_files")


def _read_snapshot_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "snapshot_files")
