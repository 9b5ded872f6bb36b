"""Raw snapshots and their manifest. Each run or keyword has one folder under ``csv`` and one under ``json``."""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.functions.literals import quote, string_array
from commentlake.operators.joins import lookup_join
from commentlake.operators.ranking import first_per_group
from commentlake.session import run_concurrently, get_shuffle_partitions
from commentlake.sources import formats, task_files
from commentlake.sources.shipping import ship_package
from commentlake.sources.storage import (
    qualify_path,
    literal,
    make_folder,
    glob_exists,
    needs_ascii_names,
)
from commentlake.sources.tables import COMMENT_COLUMNS, COMMENT_SCHEMA, empty_table

log = logging.getLogger(__name__)

FORMATS = ("csv", "json")
MANIFEST_SCHEMA = "run_id bigint, file_format string, file_name string, folder string, path string, comments bigint"

_CSV_HEADER = ",".join(COMMENT_COLUMNS).encode() + b"\n"

# File names are limited to 255 bytes. Spark prepends "snapshot=" and escapes each of these characters to three bytes.
_MAX_NAME_BYTES = 255 - len("snapshot=")
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F"#%\x27*/:=?\\\x7F{\[\]^]"""
_ESCAPE_CHAR_LAMBDA = (
    f"""c -> if(c RLIKE r'{_ESCAPED_CHARS_PATTERN}', printf('%%%02X', ascii(c)), c)"""
)
_PARTITION_FOLDER_EXPR = f"concat('snapshot=', array_join(transform(split(snapshot, ''), {_ESCAPE_CHAR_LAMBDA}), ''))"
_BASE_NAME_EXPR = "if(startswith(snapshot, snapshot_name), snapshot_name, snapshot)"
_FILE_STEM_EXPR = (
    f"array_join(transform(split({_BASE_NAME_EXPR}, ''), {_ESCAPE_CHAR_LAMBDA}), '')"
)


def with_folder_names(
    runs: DataFrame, root: str, previous_runs: DataFrame | None = None
) -> DataFrame:
    """Add a ``snapshot`` column with the folder name for each run's ``snapshot_name``.

    The name is suffixed with the ``run_id`` if it collides with another in ``runs`` or ``previous_runs``. Names that
    are invalid on the file system of ``root`` are never truncated or sanitized; they fall back to ``run_<run_id>``.
    """
    candidates = runs.selectExpr("run_id", "snapshot_name", "1 AS turn")
    if previous_runs is not None:
        candidates = candidates.union(
            previous_runs.selectExpr("run_id", "snapshot", "0")
        )
    first_per_name = first_per_group(
        candidates.filter("snapshot_name IS NOT NULL"),
        ["snapshot_name"],
        "turn, run_id",
    )
    name_expr = "if(turn IS NULL, concat(snapshot_name, '_', run_id), snapshot_name)"
    is_too_long = f"octet_length({name_expr}) + 2 * regexp_count({name_expr}, r'{_ESCAPED_CHARS_PATTERN}') > {_MAX_NAME_BYTES}"
    invalid_chars = (
        r"[^\x01-\x7F]" if needs_ascii_names(runs.sparkSession, root) else r"\x00"
    )
    folder_expr = f"if({is_too_long} OR snapshot_name RLIKE r'{invalid_chars}', concat('run_', run_id), {name_expr}) AS snapshot"
    return runs.join(first_per_name, ["run_id", "snapshot_name"], "left").selectExpr(
        *runs.columns, folder_expr
    )


def write_snapshots(comments: DataFrame, runs: DataFrame, folder: str) -> None:
    """Write each stored run's ``comments`` to a ``snapshot=<name>`` partition under both ``csv`` and ``json``.

    Rows are range-partitioned once for both formats, so a large run is written by many tasks and its file names sort
    in ``row_no`` order. ``folder`` must stay hidden until the write completes. If tasks can access it, they write the
    files directly, because Spark's writers have much higher per-file overhead and the driver then has to move the
    files sequentially.
    """
    spark = comments.sparkSession
    snapshot_runs = runs.filter("snapshot IS NOT NULL")
    if renamed_count := snapshot_runs.filter("snapshot != snapshot_name").count():
        log.warning(
            "%d snapshots cannot have their own names; the column snapshot tells their folders",
            renamed_count,
        )
    root = qualify_path(spark, folder)
    (_write_in_tasks if task_files.can_reach(root) else _write_with_spark)(
        comments, snapshot_runs, root
    )


def write_snapshot_files(comments: DataFrame, runs: DataFrame, folder: str) -> None:
    """Like :func:`write_snapshots`, but write one file per folder, named after the snapshot, with JSON as an array.

    Records are serialized in parallel, but each file is written by a single task, which streams it regardless of size.
    """
    spark = comments.sparkSession
    root = qualify_path(comments.sparkSession, folder)
    if not task_files.can_reach(root):
        raise ValueError(
            f"Tasks cannot name their own files on the file system of {root}"
        )
    ship_package(spark)
    stems = runs.filter("snapshot IS NOT NULL").selectExpr(
        "run_id", f"concat({_PARTITION_FOLDER_EXPR}, '/', {_FILE_STEM_EXPR}) AS stem"
    )
    serialized = comments.select("run_id", "row_no", *_serialize_records(comments))
    with_stems = lookup_join(serialized, stems, ["run_id"], "inner", spread_by="row_no")
    ordered = with_stems.repartition(
        get_shuffle_partitions(spark), "run_id"
    ).sortWithinPartitions("run_id", "row_no")
    ordered.mapInArrow(partial(_write_runs, root), "run_id bigint").write.format(
        "noop"
    ).mode("append").save()


def build_manifest(runs: DataFrame, batch_name: str, single_files: bool) -> DataFrame:
    """Build a manifest with one row per snapshot and format, including its ``folder`` and ``path`` in the batch.

    ``path`` points to the file if ``single_files`` is set, and to the folder otherwise.
    """
    run_formats = runs.filter("snapshot IS NOT NULL").selectExpr(
        "*", f"explode({string_array(FORMATS)}) AS file_format"
    )
    return run_formats.selectExpr(
        "run_id",
        "file_format",
        "concat(snapshot_name, '.', file_format) AS file_name",
        f"concat_ws('/', {quote(batch_name)}, file_format, {_PARTITION_FOLDER_EXPR}) AS folder",
        (
            f"concat(folder, '/', {_FILE_STEM_EXPR}, '.', file_format) AS path"
            if single_files
            else "folder AS path"
        ),
        "comments",
    )


def read_snapshots(manifest: DataFrame, root: str, file_format: str) -> DataFrame:
    """Read the ``file_format`` snapshots in ``manifest``, adding each record's run ID, file name and ``file_path``.

    Files are matched to the manifest with a join to avoid collecting its paths to the driver.
    """
    spark = manifest.sparkSession
    pattern = f"{literal(root)}/batch=*/{file_format}"
    if not glob_exists(spark, pattern):
        records = empty_table(spark, f"file_path string, {COMMENT_SCHEMA}")
    elif file_format == "csv":
        csv_df = formats.read_csv(
            spark, pattern, COMMENT_SCHEMA, recursiveFileLookup=True
        )
        records = csv_df.select("_metadata.file_path", "*")
    else:
        # Each object is on its own line, even in JSON arrays, so files of any size are splittable.
        lines = spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True).filter(
            "startswith(value, '{')"
        )
        record = F.from_json(
            F.expr("trim(TRAILING ',' FROM value)"),
            COMMENT_SCHEMA,
            {"mode": "FAILFAST"},
        )
        records = lines.select("_metadata.file_path", record.alias("record")).select(
            "file_path", "record.*"
        )
    folder_expr = "url_decode(replace(array_join(slice(split(file_path, '/'), -4, 3), '/'), '+', '%2B')) AS folder"
    manifest_entries = manifest.filter(F.col("file_format") == file_format).select(
        "folder", "run_id", "file_format", "file_name"
    )
    matched = lookup_join(
        records.selectExpr("*", folder_expr),
        manifest_entries,
        ["folder"],
        "inner",
        spread_by="author, text",
    )
    return matched.select(
        "run_id", "file_format", "file_name", "file_path", *COMMENT_COLUMNS
    )


def _serialize_records(comments: DataFrame) -> list[Column]:
    records = {
        "csv": formats.to_csv_record(comments, COMMENT_COLUMNS),
        "json": formats.to_json_record(COMMENT_COLUMNS),
    }
    return [records[fmt].cast("binary").alias(fmt) for fmt in FORMATS]


def _repartition_by_range(comments: DataFrame, names: DataFrame) -> DataFrame:
    joined = lookup_join(comments, names, ["run_id"], "inner", spread_by="row_no")
    return joined.repartitionByRange(
        get_shuffle_partitions(comments.sparkSession), "run_id", "row_no"
    )


def _write_with_spark(comments: DataFrame, runs: DataFrame, root: str) -> None:
    partitioned = _repartition_by_range(
        comments, runs.select("run_id", "snapshot")
    ).persist()
    try:
        snapshots = partitioned.sortWithinPartitions("snapshot", "row_no").selectExpr(
            "snapshot", *COMMENT_COLUMNS
        )
        writers = {"csv": formats.write_csv, "json": formats.write_json_lines}
        run_concurrently(
            runs.sparkSession,
            lambda fmt: writers[fmt](snapshots, f"{root}/{fmt}", ["snapshot"]),
            writers,
        )
    finally:
        partitioned.unpersist()


def _write_in_tasks(comments: DataFrame, runs: DataFrame, root: str) -> None:
    ship_package(comments.sparkSession)
    for fmt in FORMATS:
        make_folder(comments.sparkSession, f"{root}/{fmt}")
    partitioned = _repartition_by_range(
        comments, runs.selectExpr("run_id", f"{_PARTITION_FOLDER_EXPR} AS folder")
    )
    page = F.expr(f"(row_no - 1) DIV {formats.ROWS_PER_CSV_FILE} AS page")
    serialized = partitioned.sortWithinPartitions("run_id", "row_no").select(
        "run_id", page, "folder", *_serialize_records(comments)
    )
    serialized.mapInArrow(partial(_write_parts, root), "run_id bigint").write.format(
        "noop"
    ).mode("append").save()


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``keys`` across batch boundaries, returning (key values, batch slices) pairs."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = sorted(
                {
                    end
                    for key in keys
                    for end in pc.run_end_encode(batch[key]).run_ends.to_pylist()
                }
            )
            yield from (
                batch[start:end] for start, end in zip([0, *end_offsets], end_offsets)
            )

    return groupby(
        split_batches(), lambda batch: tuple(batch[key][0].as_py() for key in keys)
    )


def _write_parts(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write part files named by partition ID and page, so that a retried task overwrites its own output."""
    for (run_id, page, folder), page_batches in _group_consecutive_rows(
        batches, "run_id", "page", "folder"
    ):
        stem = f"{folder}/part-{TaskContext.get().partitionId():07d}-{page:07d}"
        csv_file, json_file = (
            task_files.creating(f"{root}/{fmt}/{stem}.{fmt}") for fmt in FORMATS
        )
        with csv_file as csv_stream, json_file as json_stream:
            csv_stream.write(_CSV_HEADER)
            for batch in page_batches:
                csv_stream.write(b"\n".join(batch["csv"].to_pylist()) + b"\n")
                json_stream.write(b"\n".join(batch["json"].to_pylist()) + b"\n")
        yield pa.record_batch({"run_id": [run_id]})


def _write_runs(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (run_id, stem), run_batches in _group_consecutive_rows(
        batches, "run_id", "stem"
    ):
        csv_file, json_file = (
            task_files.creating(f"{root}/{fmt}/{stem}.{fmt}") for fmt in FORMATS
        )
        with csv_file as csv_stream, json_file as json_stream:
            csv_stream.write(_CSV_HEADER)
            for batch_index, batch in enumerate(run_batches):
                csv_stream.write(b"\n".join(batch["csv"].to_pylist()) + b"\n")
                json_stream.write(
                    (b",\n" if batch_index else b"[\n")
                    + b",\n".join(batch["json"].to_pylist())
                )
            json_stream.write(b"\n]\n")
        yield pa.record_batch({"run_id": [run_id]})
