"""Read snapshot directories into DataFrames shaped like the ``snapshot_files`` and ``inbox_files`` tables.

Executors list the tree breadth-first and read its files, so no per-file data passes through the driver, and empty and
hidden files are included. File systems accessible only through Hadoop fall back to Spark's ``binaryFile`` reader, which
skips empty and hidden files.
"""

import logging
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from commentlake.functions.literals import quote
from commentlake.session import get_shuffle_partitions
from commentlake.sources import storage, task_files
from commentlake.sources.shipping import ship_package

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "modified": pa.int64(),
    }
)
_FILE_TEXT_EXPR = r"regexp_replace(try_validate_utf8(string(content)), r'\A\x{FEFF}', '') AS file_text"
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20


def list_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative ``file_path``, ``size_bytes`` and ``modified_at`` of each entry under ``folder``.

    ``kind`` is ``file`` or ``folder``. A folder that cannot be listed gets an extra row of kind ``unreadable folder``.
    """
    if not storage.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    root = storage.qualify_path(spark, folder)
    if not task_files.can_reach(root):
        log.warning(
            "Only Hadoop can reach %s, so its empty and hidden files are not seen",
            folder,
        )
        return _read_binary_files(spark, root).selectExpr(
            "file_path", "'file' AS kind", "size_bytes", "modified_at"
        )

    ship_package(spark)
    level_dfs = []
    pending_df = spark.sql("SELECT '' AS file_path")
    pending_count = 1
    while pending_count:
        repartitioned_df = pending_df.repartition(
            min(pending_count, get_shuffle_partitions(spark)), "file_path"
        )
        level_dfs.append(
            storage.materialize(
                repartitioned_df.mapInArrow(
                    partial(_list_folders, root), from_arrow_schema(_ENTRY_SCHEMA)
                )
            )
        )
        pending_df = level_dfs[-1].where("kind = 'folder'").select("file_path")
        pending_count = pending_df.count()
    modified_at_expr = "timestamp_micros(modified) AS modified_at"
    return reduce(lambda acc, df: acc.union(df), level_dfs).selectExpr(
        "* EXCEPT (modified)", modified_at_expr
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the file entries from :func:`list_tree` without opening the files."""
    return list_tree(spark, folder).where("kind = 'file'").drop("kind")


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file under ``folder`` with its text, as read by :func:`with_file_text`."""
    files_df = with_file_text(list_files(spark, folder), folder)
    return files_df.selectExpr(
        "xxhash64(file_path) AS inbox_id",
        "file_path AS file_name",
        "modified_at",
        "file_text",
    )


def with_file_text(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's full content as ``file_text``, stripping any BOM; null if the file is unreadable or not UTF-8."""
    root = storage.qualify_path(files_df.sparkSession, folder)
    if task_files.can_reach(root):
        contents_df = _with_range_content(
            files_df.selectExpr("*", "0L AS start", "size_bytes AS end"), root
        )
    else:
        contents_df = (
            _read_binary_files(files_df.sparkSession, root)
            .select("file_path", "content")
            .join(files_df, "file_path")
        )
    return contents_df.selectExpr(*files_df.columns, _FILE_TEXT_EXPR)


def read_blocks(files_df: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """Read the listed files as line-aligned blocks, with the schema of :func:`commentlake.sources.blocks.read_blocks`.

    A block's ``text`` is null if it is unreadable or not valid UTF-8.
    """
    root = storage.qualify_path(files_df.sparkSession, folder)
    if task_files.can_reach(root):
        start_offsets = F.explode(
            F.sequence(
                F.lit(0),
                F.greatest(F.col("size_bytes") - 1, F.lit(0)),
                F.lit(block_bytes),
            )
        )
        ranges_df = files_df.select(
            "file_path", start_offsets.alias("start")
        ).withColumn("end", F.col("start") + block_bytes)
        blocks_df = _with_range_content(ranges_df, root).selectExpr(
            "*", "try_validate_utf8(string(content)) AS text"
        )
    else:
        blocks_df = with_file_text(files_df, folder).selectExpr(
            "file_path", "0L AS start", "file_text AS text"
        )
    return blocks_df.selectExpr("file_path AS file_name", "start", "0 AS step", "text")


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def list_entries(folder: str) -> Iterator[tuple]:
        try:
            for name, is_folder, *metadata in task_files.entries(f"{root}/{folder}"):
                yield f"{folder}/{name}".lstrip("/"), (
                    "folder" if is_folder else "file"
                ), *metadata
        except OSError:
            yield folder, "unreadable folder", None, None

    rows = (
        row
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        for row in list_entries(folder)
    )
    while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRY_SCHEMA)


def _with_range_content(ranges_df: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the lines that start in each byte range; null if they cannot be read."""
    ship_package(ranges_df.sparkSession)
    repartitioned_df = ranges_df.repartition(
        get_shuffle_partitions(ranges_df.sparkSession), "file_path", "start"
    )
    return repartitioned_df.mapInArrow(
        partial(_read_ranges, root), f"{ranges_df.schema.toDDL()}, content binary"
    )


def _read_ranges(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_range(file_path: str, start: int, end: int | None) -> bytes | None:
        try:
            return (
                None
                if end is None
                else task_files.read_lines(f"{root}/{file_path}", start, end)
            )
        except OSError:
            return None

    for batch in batches:
        contents, buffered_bytes = [], 0
        for rows_read, byte_range in enumerate(
            batch.select(["file_path", "start", "end"]).to_pylist(), start=1
        ):
            contents.append(read_range(**byte_range))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                yield batch[rows_read - len(contents) : rows_read].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _read_binary_files(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.load(
        storage.literal(root), format="binaryFile", recursiveFileLookup=True
    ).selectExpr(
        f"substring(path, length({quote(root)}) + 2) AS file_path",
        "length AS size_bytes",
        "modificationTime AS modified_at",
        "content",
    )
