"""Jobs that load snapshot files into stored raw tables, and export raw tables as files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.functions.literals import string_array
from commentlake.functions.times import utc_date
from commentlake.operators import inbox
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import add_row_numbers
from commentlake.plans.csv_files import read_csv_folder
from commentlake.session import get_shuffle_partitions
from commentlake.sources import folders, formats, storage
from commentlake.sources.batches import Batch, BatchStore
from commentlake.sources.tables import COMMENT_COLUMNS, read_table, table_path

STORED_RECORD_SCHEMA = f"{inbox.RECORD_SCHEMA}, snapshot_date date"
LOADED_FILE_SCHEMA = "inbox_id bigint, file_name string, modified_at timestamp, status string, comments bigint, rejected bigint"


def store_records(records: DataFrame, output: str) -> DataFrame:
    """Store parsed CSV or JSON records, quarantine the rejected ones, and return all accepted records."""
    store = BatchStore(records.sparkSession, output)
    with store.new_batch("records") as batch:
        batch.write_screened(records)
    return store.read("comments", inbox.RECORD_SCHEMA)


def load_inbox(inbox_files: DataFrame, output: str) -> DataFrame:
    """Load the snapshots not yet in ``output`` and return the stored table, which is partitioned by date.

    Each snapshot is loaded from its CSV file, falling back to the sibling JSON file if the CSV is missing or yields no
    rows. Once it is loaded, its other files are skipped, including late arrivals. A file that yielded no rows is
    retried if it is resubmitted with a new modification time.
    """
    store = BatchStore(inbox_files.sparkSession, output)
    seen_files = store.read("files", LOADED_FILE_SCHEMA)
    new_files = inbox_files.join(seen_files, ["file_name", "modified_at"], "left_anti")
    pending = new_files.selectExpr("*", f"{utc_date('modified_at')} AS snapshot_date")
    if not pending.isEmpty():
        with store.new_batch("inbox") as batch:
            skipped = _get_sibling_file_names(
                seen_files.filter("comments > 0"), ".csv", ".json"
            )
            _load_unskipped_files(batch, inbox.csv_records, pending, skipped)
            skipped = skipped.union(
                _get_sibling_file_names(
                    batch.read("comments", "file_name string"), ".json"
                )
            )
            _load_unskipped_files(batch, inbox.json_records, pending, skipped)
            batch.write({"files": _get_file_statuses(batch, pending, skipped)})
    return store.read("comments", STORED_RECORD_SCHEMA)


def read_loaded_files(spark: SparkSession, output: str) -> DataFrame:
    """Return every file that :func:`load_inbox` has seen, with its load status.

    The status is ``loaded``, ``twin`` (duplicate snapshot), ``rejected``, ``empty``, or ``ignored`` (not CSV or JSON).
    """
    return BatchStore(spark, output).read("files", LOADED_FILE_SCHEMA)


def read_rejected_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the records and files quarantined in ``output``. File-level rejections have no ``record_no``."""
    return (
        BatchStore(spark, output)
        .read("rejected", inbox.REJECTED_SCHEMA)
        .drop("snapshot_date")
    )


@storage.temporary_tables()
def import_folder(spark: SparkSession, raw_folder: str, output: str) -> None:
    """Build the ``snapshot_files`` and ``raw_comments`` tables in the new folder ``output`` from CSV snapshot files.

    Files are numbered oldest first. Each row ID packs the file ID (high bits) and the record number (low bits).
    Records that are unreadable or have no ``video_id`` go to ``rejected_records``.
    """
    with storage.publishing(spark, output) as staging:
        files = folders.list_files(spark, raw_folder)
        numbered_files = add_row_numbers(
            files, "modified_at, file_path", rank="file_id"
        )
        numbered_files.select("file_id", "file_path", "modified_at").write.parquet(
            table_path(staging, "snapshot_files")
        )
        file_ids = read_table(spark, staging, "snapshot_files").selectExpr(
            "file_id", "file_path AS file_name"
        )
        records = lookup_join(
            read_csv_folder(files, raw_folder),
            file_ids,
            ["file_name"],
            "inner",
            spread_by="record_no",
        )
        records = storage.materialize(records)
        validated = records.withColumn(
            "problem",
            F.expr("coalesce(problem, if(video_id IS NULL, 'no video', NULL))"),
        )
        tables = {
            "raw_comments.parquet": validated.filter("problem IS NULL").selectExpr(
                "shiftleft(file_id, 31) + record_no AS row_id",
                "file_id",
                *COMMENT_COLUMNS,
            ),
            "rejected_records.parquet": validated.filter("problem IS NOT NULL"),
        }
        storage.write_tables(spark, staging, tables)


def export_csv(comments: DataFrame, root: str) -> str:
    """Write ``comments`` as CSV files to a new timestamped folder under ``root``, and return the folder."""
    folder = storage.new_run_folder(root)
    with storage.publishing(comments.sparkSession, folder) as staging:
        formats.write_csv(comments, f"{staging}/csv")
    return f"{folder}/csv"


def export_json(comments: DataFrame, root: str) -> str:
    """Write ``comments`` as JSON Lines files to a new timestamped folder under ``root``, and return the folder."""
    folder = storage.new_run_folder(root)
    with storage.publishing(comments.sparkSession, folder) as staging:
        formats.write_json_lines(comments, f"{staging}/json")
    return f"{folder}/json"


def _get_sibling_file_names(files: DataFrame, *extensions: str) -> DataFrame:
    """Return the names of ``files`` with their extension replaced by each of ``extensions``."""
    names = (
        files.select("file_name")
        .distinct()
        .selectExpr("*", f"explode({string_array(extensions)}) AS ending")
    )
    return names.selectExpr(
        r"regexp_replace(file_name, r'\.(csv|json)\z', ending) AS file_name"
    )


def _load_unskipped_files(
    batch: Batch,
    parse: Callable[[DataFrame], DataFrame],
    files: DataFrame,
    skipped: DataFrame,
) -> None:
    files_to_load = files.join(skipped, "file_name", "left_anti").drop("modified_at")
    # Range partitioning keeps a low-volume date in one file and spreads a high-volume date across many tasks.
    partitioned = files_to_load.repartitionByRange(
        get_shuffle_partitions(batch.spark), "snapshot_date", "inbox_id"
    )
    batch.write_screened(parse(partitioned), partition_by=["snapshot_date"])


def _get_file_statuses(batch: Batch, files: DataFrame, skipped: DataFrame) -> DataFrame:
    for table in ("comments", "rejected"):
        counts = (
            batch.read(table, "file_name string")
            .groupBy("file_name")
            .agg(F.expr(f"count(*) AS {table}"))
        )
        files = files.join(counts, "file_name", "left")
    status = f"""
        CASE WHEN comments > 0 THEN 'loaded' WHEN is_twin THEN 'twin' WHEN rejected > 0 THEN 'rejected'
             WHEN {inbox.IS_CSV} OR {inbox.IS_JSON} THEN 'empty' ELSE 'ignored' END AS status"""
    flagged = files.join(
        skipped.selectExpr("file_name", "true AS is_twin"), "file_name", "left"
    )
    return flagged.selectExpr(
        "inbox_id", "file_name", "modified_at", status, "comments", "rejected"
    ).fillna(0)
