"""Tests for the skew-handling operators that keep a hot key from overloading a single task."""

import pytest
from pyspark.sql import functions as F

from commentlake.operators import joins, ranking
from commentlake.operators.ranking import add_row_numbers, top, top_n_per_group
from tests.support import get_physical_plan, values

NUM_ROWS = 9000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which about two thirds of the rows have key 0."""
    return spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "id", "if(id % 3 > 0, 0, nullif(id % 50, 1)) AS key"
    )


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_spreads_hot_key_across_partitions(
    spark, facts, monkeypatch, unmerged_partitions, how
):
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS found")
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts, lookup_df, ["key"], how, spread_by="id")
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    joined_df = joins.lookup_join(facts, lookup_df, ["key"], how, spread_by="id")
    assert values(joined_df) == values(facts.join(lookup_df, "key", how))
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert (
        max(
            row_count
            for _, row_count in values(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < NUM_ROWS / 2
    )


def test_row_numbers_are_consecutive_across_range_partitions(
    facts, unmerged_partitions
):
    sorted_rows = sorted(values(facts.fillna(0)), key=lambda row: (-row[1], row[0]))
    numbered_df = add_row_numbers(facts.fillna(0), "key DESC, id")
    assert values(numbered_df, "place", "id", "key") == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]
    assert values(add_row_numbers(facts.filter("id < 0"), "id")) == []


def test_top_n_applies_limit_before_shuffle(facts):
    top_per_key_df = top_n_per_group(facts, ["key"], "id DESC", 2)
    assert values(top_per_key_df.filter("key = 0"), "place", "id") == [
        (1, NUM_ROWS - 1),
        (2, NUM_ROWS - 2),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_per_key_df)
    assert "TakeOrderedAndProject" in get_physical_plan(top(facts, "key DESC, id", 3))


def test_large_top_n_prefilters_candidates(facts, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 10)
    assert values(ranking.filter_top_n_candidates(facts, "key", 61)) == values(
        facts.filter("key >= 48")
    )


def test_lookup_exceeding_byte_limit_is_not_broadcast(spark, facts, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    for length, expected_join in ((10, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        lookup_df = spark.range(2).selectExpr(
            "id AS key", f"array(repeat('x', {length})) AS note"
        )
        assert expected_join in get_physical_plan(
            joins.lookup_join(facts, lookup_df, ["key"], "left", spread_by=None)
        )
