"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from commentlake.llm.arrays import value_lengths, iter_batch_slices
from commentlake.session import setting, get_shuffle_partitions
from commentlake.sources.shipping import ship_package
from commentlake.sources.storage import materialize, temporary_tables

# Identifies a document even if IDs are not unique. Rows with the same ID and text share a key and get the same result.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# A key is hot if a sample shows that it fills at least 10% of a shuffle partition.
SAMPLED_ROWS_PER_PARTITION = 200
HOT_KEY_MIN_SAMPLED_ROWS = 20
# Cap on the partition count used to size samples, which limits them to about 400,000 rows and 20,000 hot keys.
MAX_SAMPLED_PARTITIONS = 2_000

PassFilter = Callable[[str], Column]

_SMALL_GROUP_ROWS = 200
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(table: DataFrame) -> DataFrame:
    """Materialize ``table`` in the shared scratch directory and clean up its shuffle files immediately."""
    with setting(
        table.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(table)


def stores_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with temporary_tables() as retained_tables:
            result = store(build(*args, **kwargs))
            retained_tables.add(result)
        return result

    return wrapper


def materialize_in_passes(
    build: Callable[[PassFilter], DataFrame], num_passes: int
) -> list[DataFrame]:
    """Materialize a table in ``num_passes`` sequential passes, so only one pass's shuffle files are on disk at a time.

    ``build`` returns the DataFrame for one pass. It receives a function that maps a key column name to a predicate
    selecting the rows for that pass.
    """

    def run_pass(pass_index: int) -> DataFrame:
        return store(
            build(lambda key: F.pmod(F.xxhash64(key), F.lit(num_passes)) == pass_index)
        )

    return [run_pass(pass_index) for pass_index in range(num_passes)]


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union all ``parts`` by column name."""
    return reduce(DataFrame.unionByName, parts)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and set a small Arrow batch size, unless one is already configured.

    Each batch is copied several times off-heap, which adds up to hundreds of MB at Spark's default size.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def make_arrow_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on small slices. The first column must hold strings or arrays."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in iter_batch_slices(value_lengths(columns[0]))
        )
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    apply.__name__ = getattr(func, "func", func).__name__
    return F.arrow_udf(apply, spark_type)


def explode_texts(
    rows: DataFrame, func: Callable[[pa.Array], tuple], schema: str
) -> DataFrame:
    """Explode each row into zero or more rows, replacing ``text`` with the columns in ``schema``.

    ``func`` receives a small slice of the texts. It returns each output row's source index within that slice,
    followed by the new columns.
    """
    prepare_workers(rows.sparkSession)
    passthrough_df = rows.drop("text")
    spark_schema = DataType.fromDDL(f"{passthrough_df.schema.toDDL()}, {schema}")
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(value_lengths(batch["text"])):
                row_indices, *columns = func(batch["text"][chunk])
                repeated = (
                    batch[chunk]
                    .drop_columns("text")
                    .take(pa.array(row_indices, pa.int64()))
                )
                yield pa.record_batch(
                    [*repeated.columns, *columns], schema=arrow_schema
                )

    return rows.mapInArrow(apply, spark_schema)


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``rows`` as top-level columns."""
    return rows.withColumns(
        {
            name: struct_col[name]
            for name in rows.select(struct_col).schema[0].dataType.names
        }
    )


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, and nest the original row in a ``document`` struct."""
    key = F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias(
        "text_hash"
    )
    return documents.select(
        F.struct("*").alias("document"),
        *key,
        F.col("text").cast("string").alias("text"),
    )


def unwrap_documents(wrapped_df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Restore the original rows from the ``document`` struct, adding or replacing ``columns``."""
    document = F.col("document")
    for name, column in columns.items():
        document = document.withField(name, column)
    return wrapped_df.select(document.alias("document")).select("document.*")


def with_leader(rows: DataFrame, key: str, order: Column | str) -> DataFrame:
    """Add ``leader``, the minimum ``order`` for each non-null ``key``, and ``group_size``, that key's row count.

    Regular keys use a window function with a single shuffle. To handle skew, hot keys (10% of a partition or more, so
    at most ten per partition) are detected by sampling, aggregated map-side and broadcast, so their rows are never
    shuffled. The result does not depend on the sample. ``rows`` is scanned several times and should be materialized.
    """
    aggregates = {"leader": F.min(order), "group_size": F.count("*")}
    window_cols = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    is_hot = detect_hot_keys(rows, key)
    if is_hot is None:
        return rows.withColumns(window_cols)

    hot_df = rows.where(is_hot)
    hot_agg_df = hot_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return (
        rows.where(~is_hot)
        .withColumns(window_cols)
        .unionByName(hot_df.join(F.broadcast(hot_agg_df), key))
    )


def bounded_sample(rows: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return the ``limit`` rows with the smallest hash of ``key_cols``, regardless of partitioning.

    Rows are pre-filtered with a hash threshold so that only slightly more than ``limit`` rows are collected.
    """
    row_hash = F.xxhash64(*key_cols)
    fraction = (1.1 * limit + 100) / max(rows.count(), 1)
    return (
        rows.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )


def get_sample_partition_count(spark: SparkSession) -> int:
    """Return the partition count used to size the sample for hot key detection."""
    return min(get_shuffle_partitions(spark), MAX_SAMPLED_PARTITIONS)


def detect_hot_keys(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate for keys estimated to fill at least 10% of a shuffle partition, or ``None`` if none do."""
    row_count = rows.count()
    if row_count <= _SMALL_GROUP_ROWS:
        return None
    fraction = min(
        1.0,
        SAMPLED_ROWS_PER_PARTITION
        * get_sample_partition_count(rows.sparkSession)
        / row_count,
    )
    key_counts = (
        rows.select(key).sample(fraction, seed=0).groupBy(F.xxhash64(key)).count()
    )
    min_count = max(HOT_KEY_MIN_SAMPLED_ROWS, fraction * _SMALL_GROUP_ROWS)
    hot_hashes = [
        f"{key_hash}L"
        for key_hash, _ in key_counts.where(f"count >= {min_count}").collect()
    ]
    return (
        F.expr(f"xxhash64({key}) IN ({', '.join(hot_hashes)})") if hot_hashes else None
    )
