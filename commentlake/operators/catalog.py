"""List, summarize and select snapshot files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.times import (
    is_recent,
    utc_date,
    format_filename_timestamp,
    format_utc_timestamp,
)
from commentlake.operators.ranking import (
    first_per_group,
    add_row_numbers,
    top_n_per_group,
)

_IS_CSV = "endswith(file_path, '.csv')"
_IS_TOP_LEVEL_CSV = f"{_IS_CSV} AND NOT contains(file_path, '/')"


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest top-level CSV file for each ``chosen_by`` rule: ``modified``, ``name`` and ``stamp``.

    Only ``stamp``, the timestamp in the file name, reflects when comments were fetched: names sort by keyword first,
    and copying a file changes its modification time.
    """
    rules_expr = r"""
        inline(array(
            struct('modified' AS chosen_by, true AS applies, modified_at AS by_time, '' AS by_stamp),
            struct('name' AS chosen_by, is_snapshot AS applies, NULL AS by_time, '' AS by_stamp),
            struct('stamp' AS chosen_by, is_snapshot AND stamp != '' AS applies, NULL AS by_time, stamp AS by_stamp)
        ))"""
    candidates = files.filter(_IS_TOP_LEVEL_CSV).selectExpr(
        "*",
        "startswith(file_path, 'comments_') AS is_snapshot",
        r"regexp_extract(file_path, r'([0-9]{8}_[0-9]{6})\.csv\z', 1) AS stamp",
    )
    eligible_files = candidates.selectExpr("*", rules_expr).filter("applies")
    latest_files = first_per_group(
        eligible_files, ["chosen_by"], "by_time DESC, by_stamp DESC, file_path DESC"
    )
    return latest_files.select("chosen_by", "file_id", "file_path", "modified_at")


def get_latest_files_with_counts(files: DataFrame, comments: DataFrame) -> DataFrame:
    """Add ``comments`` counts to :func:`get_latest_files`, scanning only the rows of those files (at most three)."""
    latest_files = get_latest_files(files)
    file_ids = [row.file_id for row in latest_files.collect()]
    return with_comment_counts(
        latest_files, comments.filter(F.col("file_id").isin(file_ids))
    )


def assign_daily_runs(files: DataFrame) -> DataFrame:
    """Assign each CSV file to a daily run, timestamped and named after that day's latest modification time."""
    dated_files = files.filter(_IS_CSV).selectExpr(
        "file_id", "modified_at", f"{utc_date('modified_at')} AS day"
    )
    runs = dated_files.join(
        dated_files.groupBy("day").agg(F.expr("max(modified_at) AS processed_at")),
        "day",
    )
    return runs.selectExpr(
        "file_id",
        "processed_at",
        f"{format_filename_timestamp('processed_at')} AS run_name",
    )


def with_comment_counts(files: DataFrame, comments: DataFrame) -> DataFrame:
    """Add each file's ``comments`` count. Aggregating before the join keeps large files from causing skew."""
    files_with_counts = files.join(
        comments.groupBy("file_id").count(), "file_id", "left"
    )
    return files_with_counts.selectExpr(
        *files.columns, "coalesce(count, 0) AS comments"
    )


def build_file_catalog(
    files: DataFrame, comments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return all CSV files, ranked newest first, with a caption, a recency flag and a comment count."""
    ranked_files = add_row_numbers(files.filter(_IS_CSV), "modified_at DESC, file_path")
    return with_comment_counts(ranked_files, comments).selectExpr(
        "file_id",
        "place",
        "file_path",
        "substring_index(file_path, '/', -1) AS file_name",
        "modified_at",
        f"concat(file_path, ' (', left({format_utc_timestamp('modified_at')}, 16), ')') AS caption",
        f"{is_recent('modified_at', as_of)} AS is_recent",
        "comments",
    )


def summarize_files_by_date(files: DataFrame, as_of: datetime) -> DataFrame:
    """Return the CSV file count, recent file count and newest path per modification date, ranked newest first."""
    daily_stats = (
        files.filter(_IS_CSV)
        .groupBy(F.expr(f"{utc_date('modified_at')} AS modified_day"))
        .agg(
            F.expr("count(*) AS files"),
            F.expr(f"count_if({is_recent('modified_at', as_of)}) AS recent_files"),
            F.expr(
                "min_by(file_path, struct(-unix_micros(modified_at), file_path)) AS newest_path"
            ),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    rank_expr = "row_number() OVER (ORDER BY modified_day DESC) AS place"
    return daily_stats.selectExpr(
        "modified_day", rank_expr, "files", "recent_files", "newest_path"
    )


def compute_snapshot_totals(files_with_counts: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate the CSV files in the output of :func:`with_comment_counts` into a single row of totals."""
    return files_with_counts.filter(_IS_CSV).selectExpr(
        "count(*) AS total_files",
        "coalesce(sum(comments), 0) AS total_comments",
        f"count_if({is_recent('modified_at', as_of)}) AS recent_files",
        "max(modified_at) AS last_updated",
    )


def get_file_previews(
    files: DataFrame, comments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the first ``limit`` rows of each top-level CSV file, with its path and modification time."""
    file_metadata = files.filter(_IS_TOP_LEVEL_CSV).selectExpr(
        "file_id",
        "file_path",
        f"{format_utc_timestamp('modified_at')} AS modified_text",
    )
    first_rows = top_n_per_group(comments, ["file_id"], "row_id", limit)
    columns = [name for name in comments.columns if name != "file_id"]
    return first_rows.join(file_metadata, "file_id").select(
        "file_id", "place", "file_path", "modified_text", *columns
    )
