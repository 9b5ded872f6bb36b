"""Top-N selection and row numbering that avoid shuffling a large group to a single task.

An ``order`` is the text of a SQL ``ORDER BY`` clause. It must break all ties so that results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlake.session import get_shuffle_partitions
from commentlake.sources.storage import materialize

MAX_MERGED_ROWS = 1_000_000


def first_per_group(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, keys, order, 1, rank="_place").drop("_place")


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: str, limit: int, rank: str = "place"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column named by ``rank``.

    For limits up to 1,000 Spark applies the group limit map-side, so a hot group adds little to the shuffle.
    The leading hash lets the sorts compare integers instead of long strings.
    """
    keys_sql = ", ".join(keys)
    window_spec = f"PARTITION BY xxhash64({keys_sql}), {keys_sql} ORDER BY {order}"
    return rows.selectExpr("*", f"row_number() OVER ({window_spec}) AS {rank}").filter(
        f"{rank} <= {limit}"
    )


def top(rows: DataFrame, order: str, limit: int) -> DataFrame:
    """Return the first ``limit`` rows, numbered from 1 in ``place``. Only these rows enter the unpartitioned window."""
    top_rows = rows.orderBy(*_parse_sort_columns(order)).limit(limit)
    return top_rows.selectExpr("*", f"row_number() OVER (ORDER BY {order}) AS place")


def filter_top_n_candidates(rows: DataFrame, count: str, limit: int) -> DataFrame:
    """Return the ``rows`` that could rank in the top ``limit`` by ``count``.

    A top-N query merges ``limit`` rows from every partition in a single task. If that would exceed ``MAX_MERGED_ROWS``,
    rows below the Nth highest count are dropped first. That threshold is computed from a small histogram of the counts.
    """
    if limit * get_shuffle_partitions(rows.sparkSession) <= MAX_MERGED_ROWS:
        return rows
    materialized = materialize(rows)
    histogram = materialized.groupBy(count).agg(F.expr("count(*) AS _rows"))
    cumulative = histogram.selectExpr(
        count, f"sum(_rows) OVER (ORDER BY {count} DESC) - _rows AS _ahead"
    )
    (threshold,) = (
        cumulative.filter(f"_ahead < {limit}")
        .selectExpr(f"coalesce(min({count}), 0)")
        .first()
    )
    return materialized.filter(f"{count} >= {threshold}")


def add_row_numbers(rows: DataFrame, order: str, rank: str = "place") -> DataFrame:
    """Add a global 1-based row number as a bigint column named by ``rank``.

    Rows are range-partitioned, and a row's number is its position in its partition plus the sizes of the preceding
    partitions. The partitions are materialized first because Spark resamples the range bounds on each evaluation.
    """
    sort_columns = _parse_sort_columns(order)
    partitioned = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _id",
    )
    materialized = materialize(partitioned.selectExpr("*", *position_exprs))
    partition_sizes = materialized.groupBy("_range").agg(
        F.expr("count(*) AS size"), F.expr("min(_id) AS first_id")
    )
    offsets = partition_sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - size - first_id + 1 AS _offset"
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
    return materialized.join(F.broadcast(offsets), "_range").selectExpr(
        *rows.columns, f"_id + _offset AS {rank}"
    )


def _parse_sort_columns(order: str) -> list[Column]:
    """Parse e.g. ``"likes DESC, video_id"`` into sort columns; each item is a column name with an optional ``DESC``."""
    return [
        F.desc(item.removesuffix(" DESC")) if item.endswith(" DESC") else F.asc(item)
        for item in order.split(", ")
    ]
