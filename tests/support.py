"""Helpers for building small DataFrames and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from commentlake.sources import storage
from commentlake.sources.tables import SCHEMAS, table_path

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<int>": "INTEGER[]"}


def sample_tables_path(scale_factor: str) -> str:
    """Return the sample table directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a JVM-backed DataFrame via Arrow, which is much faster to query than one backed by Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Build a DataFrame with the declared schema of source table ``name``; missing keys become null."""
    return make_df(spark, rows, SCHEMAS[name])


def raw_comments(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a ``raw_comments`` DataFrame. By default, rows share one file and video, and row IDs start at 1."""
    defaults = {
        "file_id": 1,
        "video_id": "v",
        "published_at": "2026-03-01T10:00:00Z",
        "fetched_at": "2026-03-02T10:00:00",
    }
    return table(
        spark,
        "raw_comments",
        [{"row_id": n, **defaults, **row} for n, row in enumerate(rows, start=1)],
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given columns, as sorted tuples with timestamps as naive UTC datetimes."""
    selected_df = df.selectExpr(*columns) if columns else df
    return _sort_rows(
        tuple(map(_normalize_value, row)) for row in selected_df.collect()
    )


def evaluate_expression(
    spark: SparkSession, expression: str, texts: Iterable[str | None]
) -> list:
    """Evaluate a SQL expression over the ``text`` column for each of ``texts``."""
    df = make_df(spark, enumerate(texts), "n int, text string")
    return [value for _, value in values(df, "n", expression)]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def run_sql(data_dir: str, query: str):
    """Return a DuckDB relation for ``query`` over the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of the DuckDB ``query``."""
    expected = run_sql(data_dir, query)
    assert df.columns == list(expected.columns)
    assert [_DUCKDB_TYPES.get(dtype, dtype.upper()) for _, dtype in df.dtypes] == [
        str(t) for t in expected.types
    ]
    assert_same_rows(values(df), expected.fetchall())


@contextmanager
def stopped_before_publishing(after: int = 0) -> Iterator[None]:
    """Inject and expect a failure once the enclosed job has staged, but not published, output number ``after + 1``."""
    original_publishing = storage.publishing
    publish_counter = count()

    @contextmanager
    def fail_before_publish(spark: SparkSession, folder: str) -> Iterator[str]:
        with original_publishing(spark, folder) as staging_dir:
            yield staging_dir
            if next(publish_counter) == after:
                raise InterruptedError("stopped by the test")

    with patch.object(storage, "publishing", fail_before_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stopped_after_publishing() -> Iterator[None]:
    """Inject and expect a failure right after the enclosed job publishes its first output."""
    original_publishing = storage.publishing

    @contextmanager
    def fail_after_publish(spark: SparkSession, folder: str) -> Iterator[str]:
        with original_publishing(spark, folder) as staging_dir:
            yield staging_dir
        raise InterruptedError("stopped by the test")

    with patch.object(storage, "publishing", fail_after_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
