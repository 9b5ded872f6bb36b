"""Make this package importable in Python workers, regardless of how the application was launched."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from commentlake.sources.storage import qualify_path, new_scratch_folder, write_bytes

_PACKAGE = Path(__file__).parents[1]


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors via the shared scratch folder, once per application."""
    _upload_package(spark.sparkContext)


@cache
def _upload_package(context: SparkContext) -> None:
    if (
        not _PACKAGE.is_dir()
    ):  # Imported from a --py-files archive, which the executors already have.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession(context)
    archive_path = qualify_path(spark, f"{new_scratch_folder(spark, 'code')}.zip")
    write_bytes(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
