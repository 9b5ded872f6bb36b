"""Jobs that build and incrementally refresh a catalog of CSV snapshots in a folder tree that has no file listing."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.operators.inbox import UNREADABLE
from commentlake.operators.ranking import add_row_numbers
from commentlake.plans.csv_files import read_csv_folder
from commentlake.plans.reports import Report, publish_report
from commentlake.sources import folders, storage
from commentlake.sources.tables import empty_table

log = logging.getLogger(__name__)

_CATALOG_SCHEMA = (
    "rel_path string, modified_at timestamp, size_bytes bigint, comments bigint"
)
_PROBLEM_SCHEMA = "rel_path string, problem string"


@storage.temporary_tables()
def scan_folder(spark: SparkSession, folder: str, root: str) -> Report:
    """Scan ``folder`` recursively and write a ``catalog`` of its CSV files, newest first, and their ``totals``.

    Empty and hidden files are included, and ``comments`` counts a file's well-formed records. Unreadable files have a
    count of zero and are also listed in ``unreadable``, along with unreadable folders. The tree is never modified.
    """
    tree = folders.list_tree(spark, folder)
    return _publish_scan(
        tree, _count_file_comments(_filter_csv_files(tree), folder), folder, root
    )


@storage.temporary_tables()
def rescan_folder(spark: SparkSession, folder: str, root: str) -> Report:
    """Write the same tables as :func:`scan_folder`, reading only files changed since the last scan in ``root``.

    Files with the same path, size and modification time keep their counts. An extra ``changes`` table lists the rest,
    with old and new comment counts, as ``added``, ``modified``, ``retried`` (previously unreadable), or ``removed``
    (including files whose folder is now unreadable). If there is no previous scan, all files are ``added``.
    """
    tree = folders.list_tree(spark, folder)
    files = _filter_csv_files(tree)
    change_type = """
        CASE WHEN is_listed IS NULL THEN 'removed'
             WHEN known IS NULL THEN 'added'
             WHEN NOT (size_bytes <=> known.size_bytes AND modified_at <=> known.modified_at) THEN 'modified'
             WHEN known.problem IS NOT NULL OR modified_at IS NULL THEN 'retried' END AS change"""
    joined = files.withColumn("is_listed", F.lit(True)).join(
        _read_last_scan(spark, root), "file_path", "full"
    )
    diff = storage.materialize(
        joined.selectExpr(
            *files.columns, change_type, "known.comments AS comments_before"
        )
    )
    rescanned = _count_file_comments(diff.filter("change != 'removed'"), folder)
    unchanged = diff.filter("change IS NULL").withColumn(
        "comments", F.col("comments_before")
    )
    changed = rescanned.unionByName(
        diff.filter("change = 'removed'"), allowMissingColumns=True
    )
    changes = changed.selectExpr(
        "file_path AS rel_path", "change", "comments_before", "comments"
    )
    return _publish_scan(
        tree,
        rescanned.unionByName(unchanged, allowMissingColumns=True),
        folder,
        root,
        changes=changes,
    )


def _filter_csv_files(tree: DataFrame) -> DataFrame:
    return tree.filter("kind = 'file' AND endswith(file_path, '.csv')").drop("kind")


def _count_file_comments(files: DataFrame, folder: str) -> DataFrame:
    """Read ``files`` and add a ``comments`` count and an ``is_unreadable`` flag for each."""
    aggregations = F.expr("count_if(problem IS NULL) AS comments"), F.expr(
        f"any(problem = '{UNREADABLE}') AS is_unreadable"
    )
    file_counts = (
        read_csv_folder(files, folder)
        .groupBy(F.col("file_name").alias("file_path"))
        .agg(*aggregations)
    )
    return files.join(storage.materialize(file_counts), "file_path", "left").fillna(
        {"comments": 0}
    )


def _read_last_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest completed scan under ``root``, if any, as one ``known`` metadata struct per ``file_path``."""
    latest_run = storage.latest_run_folder(spark, root)
    catalog, problems = (
        (
            spark.read.schema(schema).parquet(storage.literal(f"{latest_run}/{name}"))
            if latest_run
            else empty_table(spark, schema)
        )
        for name, schema in (
            ("catalog", _CATALOG_SCHEMA),
            ("unreadable", _PROBLEM_SCHEMA),
        )
    )
    metadata_struct = "struct(modified_at, size_bytes, comments, problem) AS known"
    return catalog.join(problems, "rel_path", "left").selectExpr(
        "rel_path AS file_path", metadata_struct
    )


def _publish_scan(
    tree: DataFrame,
    file_counts: DataFrame,
    folder: str,
    root: str,
    **extra_tables: DataFrame,
) -> Report:
    ranked_files = add_row_numbers(file_counts, "modified_at DESC, file_path")
    path_columns = (
        "file_path AS rel_path",
        "substring_index(file_path, '/', -1) AS file_name",
    )
    catalog = ranked_files.selectExpr(
        *path_columns, "modified_at", "size_bytes", "place", "comments"
    )
    totals = catalog.selectExpr(
        "count(*) AS total_files",
        "coalesce(sum(comments), 0) AS total_comments",
        "coalesce(sum(size_bytes), 0) AS total_bytes",
        "max(modified_at) AS last_updated",
    )
    unreadable_folders = tree.filter("kind = 'unreadable folder'").selectExpr(
        "file_path AS rel_path", "kind AS problem"
    )
    unreadable = unreadable_folders.union(
        ranked_files.filter("is_unreadable").select("file_path", F.lit(UNREADABLE))
    )
    tables = {"catalog": catalog, "totals": totals, "unreadable": unreadable}
    report = publish_report(tree.sparkSession, root, tables | extra_tables)
    if not report["totals"].first().total_files:
        log.warning("There are no CSV files in %s", folder)
    if unreadable_count := report["unreadable"].count():
        log.warning(
            "%d files or folders in %s cannot be read", unreadable_count, folder
        )
    return report
