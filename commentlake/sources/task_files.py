"""Executor-side file I/O for cases that Spark's readers and writers do not support.

Spark skips empty and hidden files and chooses its own output file names. Tasks work around this with pyarrow, which
supports mounted folders, HDFS, S3 and Google Cloud Storage. All locations must be absolute and include a scheme.
"""

import io
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their pyarrow equivalents.
_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


class FileEntry(NamedTuple):
    """File or folder metadata. Size and modification time (in microseconds) are ``None`` if they cannot be read."""

    name: str
    is_folder: bool
    size_bytes: int | None
    modified: int | None


def can_reach(location: str) -> bool:
    """Return whether pyarrow has a client for the file system of ``location``."""
    try:
        return location.partition(":")[0] in _SCHEMES and bool(_resolve_path(location))
    except (OSError, pa.ArrowException):
        return False


def entries(folder: str) -> Iterator[FileEntry]:
    """Yield the direct children of ``folder``, skipping symlinks to folders to avoid cycles."""
    file_system, path = _resolve_path(folder)
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(fs.FileSelector(path)):
            yield FileEntry(
                info.base_name,
                not info.is_file,
                info.size,
                info.mtime_ns and info.mtime_ns // 1000,
            )
        return
    with os.scandir(path.encode()) as dir_entries:
        for entry in dir_entries:
            name = entry.name.decode(errors="replace")
            try:
                status = entry.stat()
            except OSError:
                yield FileEntry(name, False, None, None)
            else:
                if entry.is_file() or entry.is_dir(follow_symlinks=False):
                    yield FileEntry(
                        name, entry.is_dir(), status.st_size, status.st_mtime_ns // 1000
                    )


def read_lines(location: str, start: int, end: int) -> bytes:
    """Read the complete lines that begin within the byte range ``[start, end)`` of a file."""
    file_system, path = _resolve_path(location)
    with io.BufferedReader(file_system.open_input_file(path)) as file:
        if start:
            file.seek(start - 1)
            file.readline(end - start + 1)
        content = file.read(end - file.tell())
        return (
            content + file.readline()
            if content and not content.endswith(b"\n")
            else content
        )


@contextmanager
def creating(location: str) -> Iterator[BinaryIO]:
    """Yield a hidden staging file and rename it to ``location`` on success, so that task retries are safe."""
    file_system, path = _resolve_path(location)
    folder = path.rpartition("/")[0]
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        staging_path := f"{folder}/_unfinished-{uuid.uuid4().hex}"
    ) as file:
        yield file
    file_system.move(staging_path, path)


def rename(location: str, new_location: str) -> None:
    """Rename a file, unless a previous task attempt has already renamed it."""
    (file_system, path), (_, new_path) = _resolve_path(location), _resolve_path(
        new_location
    )
    if (
        file_system.get_file_info(path).is_file
        or not file_system.get_file_info(new_path).is_file
    ):
        file_system.move(path, new_path)


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    file_system, root = _get_filesystem(f"{_SCHEMES[scheme]}://{authority}/")
    return file_system, root.rstrip("/") + path


@lru_cache(maxsize=8)
def _get_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address)
