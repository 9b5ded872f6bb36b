"""Test steps prone to key skew or global top-k bottlenecks, using synthetic edges and vectors."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from commentlake.llm import near_duplicates, reply_trees, vector_codes
from commentlake.llm.frames import store
from commentlake.session import setting
from tests.support import values

NUM_ROWS = 8000

# Make Spark plan small test tables as it would large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with ExitStack() as stack:
        for name, value in LARGE_TABLE_SETTINGS.items():
            stack.enter_context(setting(spark, name, value))
        yield


def assert_written_evenly(stored_df, num_rows):
    rows_per_file = [
        count for _, count in values(stored_df.groupBy(F.input_file_name()).count())
    ]
    assert sum(rows_per_file) == num_rows and max(rows_per_file) < 0.6 * num_rows


def test_candidate_verification_spreads_hot_hub_across_tasks(spark):
    ids_df = spark.range(NUM_ROWS, numPartitions=4)
    shingles_df = ids_df.selectExpr(
        "id AS doc_id",
        "array_append(sequence(-20L, -2L), id) AS shingles",
        "20 AS n_shingles",
    )
    candidates_df = ids_df.selectExpr("id AS doc_id", f"id DIV {NUM_ROWS} AS hub")
    assert_written_evenly(
        store(near_duplicates._verify_hub_candidates(candidates_df, shingles_df, 80)),
        NUM_ROWS,
    )


def test_jump_tables_spread_hot_parent_across_tasks(spark):
    edges_df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "struct(id AS message_id) AS node",
        "if(id = 0, NULL, struct(least(id - 1, 1) AS message_id)) AS parent",
        "1D AS score",
    )
    jump_tables = reply_trees._build_jump_tables(edges_df)
    assert values(jump_tables[-1].groupBy("length").count()) == [
        (1, 1),
        (2, 1),
        (3, NUM_ROWS - 2),
    ]
    for jump_df in jump_tables:
        assert_written_evenly(jump_df, NUM_ROWS)


def test_id_bound_limits_candidates_for_initial_entries(spark):
    vectors_df = spark.range(NUM_ROWS).selectExpr(
        "xxhash64(id) AS vec_id", "array(float(-id), 1F) AS embedding"
    )
    dimension, magnitude, id_bound = vector_codes._compute_embedding_bounds(
        vectors_df, 256
    )
    assert (dimension, magnitude) == (2, NUM_ROWS - 1) and 256 <= vectors_df.filter(
        F.col("vec_id") <= id_bound
    ).count() < 350
