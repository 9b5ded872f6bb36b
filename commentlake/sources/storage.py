"""Utilities for working with the cluster's file system.

These functions never overwrite data and only delete scratch folders created by this process. Output is written to a
hidden staging folder and committed with a rename, so readers never see partial results and an interrupted job is safe
to rerun.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from commentlake.session import run_concurrently

# Maps each table materialized in the innermost `temporary_tables` block to its folder.
_TEMP_TABLES: ContextVar[dict[DataFrame, str] | None] = ContextVar(
    "temporary_tables", default=None
)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether the glob ``pattern`` matches any file or folder."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def literal(location: str) -> str:
    """Escape glob characters in ``location`` so that Spark readers treat it as a literal path."""
    return re.sub(r"[*?\[\]{}]", r"\\\g<0>", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def write_json(spark: SparkSession, location: str, document: object) -> None:
    """Write a small document, such as a report or fitted parameters, to a new JSON file."""
    write_bytes(
        spark, location, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a new file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> dict:
    """Read a document written by :func:`write_json`."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table as Parquet to ``<folder>/<name>``."""
    run_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
    )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a hidden staging folder and, on success, rename it to ``folder``, which must not already exist."""
    file_system, target = _resolve_hadoop_path(spark, folder)
    if file_system.exists(target):
        raise FileExistsError(f"{folder} exists already")
    staging = f"{file_system.makeQualified(target).getParent().toString()}/_unfinished-{uuid.uuid4().hex}"
    yield staging
    rename(spark, staging, folder)


@contextmanager
def workspace(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a hidden folder under ``root`` for staging output before it is renamed into place. Delete it on exit."""
    file_system, path = _resolve_hadoop_path(
        spark, folder := f"{root}/_unfinished-{uuid.uuid4().hex}"
    )
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder, failing if the destination exists."""
    file_system, target = _resolve_hadoop_path(spark, new_location)
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, location)[1], target
    ):
        raise OSError(f"Could not rename {location} to {new_location}")


def write_table_atomically(table: DataFrame, location: str) -> DataFrame:
    """Atomically write ``table`` as Parquet to the new folder ``location`` and read it back."""
    with publishing(table.sparkSession, location) as staging:
        table.write.parquet(staging)
    return table.sparkSession.read.schema(table.schema).parquet(location)


def needs_ascii_names(spark: SparkSession, folder: str) -> bool:
    """Return whether file names in ``folder`` must be ASCII: true for ``file:`` paths under a non-UTF-8 JVM locale."""
    is_local_fs = _resolve_hadoop_path(spark, folder)[0].getUri().getScheme() == "file"
    return is_local_fs and spark._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"


def sanitize_filename(text: str, ascii_only: bool = True) -> str:
    """Replace every character in ``text`` other than letters, digits, dots and hyphens with an underscore."""
    return re.sub(r"[^\w.-]", "_", text, flags=re.ASCII if ascii_only else re.UNICODE)


def make_run_timestamp() -> str:
    """Return the current UTC time as a string that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"


def new_run_folder(root: str) -> str:
    """Return a path under ``root`` named after the current timestamp."""
    return f"{root}/{make_run_timestamp()}"


def list_completed_runs(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the completed runs under ``root``, oldest first."""
    return [
        name
        for name in list_folder(spark, root)
        if re.fullmatch(r"\d{8}_\d{6}(_\d{6})?", name)
    ]


def latest_run_folder(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest completed run under ``root``, or ``None`` if there is none."""
    runs = list_completed_runs(spark, root)
    return f"{root}/{runs[-1]}" if runs else None


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new location in the shared folder ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    is_local = re.fullmatch(r"local(\[.*\])?", context.master)
    if not is_local and not (root and is_shared(spark, root)):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not root:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="commentlake-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@lru_cache(maxsize=8)
def is_shared(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is shared storage, so that data the executors write there can be read back.

    A ``file:`` path may be a shared mount or a node-local disk, where tables would silently lose rows. To tell them
    apart, write one row per core and verify the row count. The result is cached per session.
    """
    if _resolve_hadoop_path(spark, root)[0].getUri().getScheme() != "file":
        return True
    cores = spark.sparkContext.defaultParallelism
    with workspace(spark, root) as probe_folder:
        spark.range(cores, numPartitions=cores).write.parquet(probe_folder)
        return spark.read.schema("id bigint").parquet(probe_folder).count() == cores


def materialize(table: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``table`` as Parquet to the shared scratch folder and read it back, so that it is computed only once.

    The result survives executor loss and, unlike a checkpoint, supports column pruning and has size statistics. It is
    deleted when the enclosing :func:`temporary_tables` block exits, or kept indefinitely if there is none. Use a small
    ``row_group_bytes`` for tables with very large values, since a task buffers a whole row group at a time.
    """
    spark = table.sparkSession
    folder = new_scratch_folder(spark, "table")
    table.write.options(
        **{"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    ).parquet(folder)
    materialized = spark.read.schema(table.schema).parquet(folder)
    if (temp_tables := _TEMP_TABLES.get()) is not None:
        temp_tables[materialized] = folder
    return materialized


@contextmanager
def temporary_tables() -> Iterator[set[DataFrame]]:
    """On exit, delete the tables materialized in the block, except those added to the yielded set."""
    temp_tables, retained = {}, set()
    token = _TEMP_TABLES.set(temp_tables)
    try:
        yield retained
    finally:
        release(*(temp_tables.keys() - retained))
        _TEMP_TABLES.reset(token)
        if (outer_tables := _TEMP_TABLES.get()) is not None:
            outer_tables.update(temp_tables)


def release(*tables: DataFrame) -> None:
    """Immediately delete any of ``tables`` that were materialized in the current :func:`temporary_tables` block."""
    temp_tables = _TEMP_TABLES.get() or {}
    for table in temp_tables.keys() & set(tables):
        file_system, path = _resolve_hadoop_path(
            table.sparkSession, temp_tables.pop(table)
        )
        file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
