"""Job that catalogs stored preprocessing runs so that dashboard users can select one."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.functions.literals import string_array
from commentlake.functions.sentiment import SENTIMENTS
from commentlake.functions.times import is_recent, utc_date
from commentlake.operators.insights import build_sentiment_count_columns
from commentlake.operators.preprocess import add_sentiment_labels
from commentlake.operators.ranking import add_row_numbers
from commentlake.plans.reports import Report, publish_report
from commentlake.sources import storage
from commentlake.sources.tables import empty_table

log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("comments", "good_comments", "bad_comments", "neutral_comments")
_TABLE_GLOB = "cleaned_comments_*"
_REPORT_SCHEMA = (
    "`table` string, processed_at string, rows_kept bigint, "
    "sentiments struct<bad: bigint, good: bigint, neutral: bigint>"
)


@storage.temporary_tables()
def write_run_catalog(
    spark: SparkSession, processed: str, root: str, as_of: datetime
) -> Report:
    """Write the ``catalog`` of completed runs under ``processed`` (newest first), ``runs_by_date`` and ``totals``.

    Runs with an unreadable report, or whose row count does not match the report, are listed in ``unreadable_runs``
    instead. If there are no runs, the catalog is empty. Both cases are logged as warnings.
    """
    run_names = storage.list_completed_runs(spark, processed)
    if not run_names:
        log.warning("There are no processed runs in %s", processed)
    runs = storage.materialize(_read_validated_run_counts(spark, processed, run_names))
    unreadable_runs = runs.filter("NOT is_readable").select("run_name")
    if unreadable_count := unreadable_runs.count():
        log.warning(
            "%d runs in %s cannot be read and are left out", unreadable_count, processed
        )

    catalog = add_row_numbers(
        runs.filter("is_readable"), "processed_at DESC, run_name"
    ).selectExpr(
        "run_name",
        "int(place) AS place",
        "processed_at",
        f"{is_recent('processed_at', as_of)} AS is_recent",
        *_COUNT_COLUMNS,
    )
    processed_day = F.expr(f"{utc_date('processed_at')} AS processed_day")
    totals = catalog.selectExpr(
        "count(*) AS total_runs",
        "count_if(is_recent) AS recent_runs",
        "coalesce(sum(comments), 0) AS total_comments",
        "max(processed_at) AS last_updated",
    )
    runs_by_date = catalog.groupBy(processed_day).agg(F.expr("count(*) AS runs"))
    tables = {
        "catalog": catalog,
        "runs_by_date": runs_by_date,
        "totals": totals,
        "unreadable_runs": unreadable_runs,
    }
    return publish_report(spark, root, tables)


def _read_validated_run_counts(
    spark: SparkSession, processed: str, run_names: list[str]
) -> DataFrame:
    """Read each run's reported counts and validate them against the row counts in its Parquet footers."""
    runs_glob = f"{storage.literal(processed)}/[0-9]*"
    reports = _scan(
        spark, f"{runs_glob}/report.json", "json", _REPORT_SCHEMA
    ).selectExpr(
        "parents[0] AS run_name",
        "`table`",
        "try_cast(processed_at AS timestamp) AS processed_at",
        "rows_kept",
        *(f"sentiments.{label} AS {label}_comments" for label in SENTIMENTS),
    )
    reports = _backfill_sentiment_counts(storage.materialize(reports), processed)
    row_counts = _aggregate_by_table(
        _scan(spark, f"{runs_glob}/{_TABLE_GLOB}", "parquet", "row_id bigint"),
        F.expr("count(*) AS comments"),
    )
    runs = spark.sql(f"SELECT explode({string_array(run_names)}) AS run_name")
    run_counts = (
        runs.join(reports, "run_name", "left")
        .join(row_counts, ["run_name", "table"], "left")
        .fillna(0, _COUNT_COLUMNS)
    )
    # Legacy reports have no timestamp, so fall back to the one in the run name (second precision).
    processed_at = "coalesce(processed_at, try_to_timestamp(left(run_name, 15) || 'Z', 'yyyyMMdd_HHmmssX'))"
    return run_counts.withColumns(
        {
            "processed_at": F.expr(processed_at),
            "is_readable": F.expr("comments <=> rows_kept"),
        }
    )


def _backfill_sentiment_counts(reports: DataFrame, processed: str) -> DataFrame:
    """Backfill sentiment counts for legacy reports that lack them, labelling only the comments of those runs."""
    is_legacy = F.expr(
        "good_comments IS NULL AND rows_kept IS NOT NULL AND run_name RLIKE '^[0-9_]+$'"
    )
    if not (
        run_names := [
            row.run_name
            for row in reports.filter(is_legacy).select("run_name").collect()
        ]
    ):
        return reports
    tables_glob = (
        f"{storage.literal(processed)}/{{{','.join(run_names)}}}/{_TABLE_GLOB}"
    )
    texts = _scan(reports.sparkSession, tables_glob, "parquet", "cleaned_text string")
    sentiment_counts = _aggregate_by_table(
        add_sentiment_labels(texts), *build_sentiment_count_columns("_comments")
    )
    backfilled = (
        reports.filter(is_legacy)
        .drop(*_COUNT_COLUMNS)
        .join(sentiment_counts, ["run_name", "table"], "left")
    )
    return reports.filter(~is_legacy).unionByName(backfilled)


def _aggregate_by_table(df: DataFrame, *aggregations: Column) -> DataFrame:
    return df.groupBy(
        F.expr("parents[1] AS run_name"), F.expr("parents[0] AS `table`")
    ).agg(*aggregations)


def _scan(
    spark: SparkSession, pattern: str, file_format: str, schema: str
) -> DataFrame:
    """Read files matching ``pattern``, ignoring corrupt ones, and add ``parents`` (folder names, innermost first)."""
    if not storage.glob_exists(spark, pattern):
        return empty_table(spark, f"{schema}, parents array<string>")
    df = spark.read.load(
        pattern, file_format, schema, ignoreCorruptFiles=True, multiLine=True
    )
    return df.selectExpr(
        "*", "slice(reverse(split(_metadata.file_path, '/')), 2, 2) AS parents"
    )
