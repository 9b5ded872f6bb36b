"""Tests that bucketed table lookups skip irrelevant files without missing any matching rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from commentlake.operators import joins
from commentlake.session import setting
from commentlake.sources.batches import BatchStore
from commentlake.sources.keyed import KeyedTable
from tests.support import make_df, get_physical_plan, values

ROWS_PER_BATCH = 8000


def make_hashed_ids_df(spark, start, end, step=1):
    return spark.range(start, end, step).selectExpr("xxhash64('id', id) AS id")


def add(table, df):
    with table.store.new_batch() as batch:
        table.add(batch, df, df.count())


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    store = BatchStore(spark, str(tmp_path_factory.mktemp("ledger")))
    table = KeyedTable(store, "ids", "id bigint", ["id"], rows_per_file=500)
    for start in range(0, 3 * ROWS_PER_BATCH, ROWS_PER_BATCH):
        add(table, make_hashed_ids_df(spark, start, start + ROWS_PER_BATCH))
    return table


def test_small_lookup_reads_only_files_with_matching_keys(spark, ledger):
    new_keys_df = make_hashed_ids_df(spark, -500, 0)
    incoming_df = new_keys_df.union(
        make_hashed_ids_df(spark, 0, 3 * ROWS_PER_BATCH, ROWS_PER_BATCH)
    )
    matched_df = ledger.lookup(incoming_df)
    assert (
        matched_df.count(),
        len(matched_df.inputFiles()),
        len(ledger.read().inputFiles()),
    ) == (3, 3, 48)
    assert values(ledger.unseen(incoming_df)) == values(new_keys_df)


@pytest.mark.parametrize(
    ("step", "max_broadcast_rows"), [(31, 10_000), (31, 0), (1, 10_000)]
)
def test_lookup_finds_all_existing_keys(
    spark, ledger, monkeypatch, step, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    existing_keys_df = make_hashed_ids_df(spark, 0, 3 * ROWS_PER_BATCH, step)
    assert values(
        ledger.lookup(existing_keys_df.union(make_hashed_ids_df(spark, -500, 0)))
    ) == values(existing_keys_df)


def test_ledger_is_filtered_to_incoming_keys_before_shuffle(spark, ledger):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        semi_join_subplan = get_physical_plan(
            ledger.unseen(make_hashed_ids_df(spark, 0, 50_000, 1999))
        ).partition("LeftSemi")[2]
    assert (
        "FileScan parquet" in semi_join_subplan
        and "hashpartitioning" not in semi_join_subplan
    )


def test_lookup_skips_filters_of_unrelated_buckets(spark, folder):
    table = KeyedTable(
        BatchStore(spark, folder), "ids", "id bigint", ["id"], rows_per_file=30
    )
    add(table, make_hashed_ids_df(spark, 0, 100))
    key_df = spark.read.parquet(f"{folder}/*/table=ids/rows/bucket=2").limit(1)
    for file in Path(folder).glob("*/table=ids/*/bucket=[013]/*.parquet"):
        file.write_text("damaged on purpose")
    assert values(table.lookup(key_df)) == values(key_df)


def test_segment_compaction_preserves_table_contents(spark, folder):
    def sum_totals(df):
        return df.groupBy("key", "part").agg(F.sum("total").alias("total"))

    store = BatchStore(spark, folder)
    schema = "key string, part int, total bigint"
    totals = KeyedTable(
        store, "totals", schema, ["key", "part"], sum_totals, rows_per_file=2, fan_in=2
    )
    for rows in (
        [(None, 0, 1), ("a", 1, 1)],
        [],
        [(None, 0, 2)],
        [("a", 2, 1), ("a", 1, 4)],
        [(None, 0, 4)],
    ):
        add(totals, make_df(spark, rows, schema))
    assert values(totals.read()) == [(None, 0, 7), ("a", 1, 5), ("a", 2, 1)]
    assert values(totals.lookup(make_df(spark, [(None, 0, 0)], schema))) == [
        (None, 0, 3),
        (None, 0, 4),
    ]
    assert {Path(file).parts[-5] for file in totals.read().inputFiles()} == set(
        store.batches()[3:]
    )
    assert values(totals.as_of(3).read()) == [(None, 0, 3), ("a", 1, 1)]
    assert values(totals.as_of(3).added_after(2)) == [(None, 0, 2)]
    with pytest.raises(ValueError, match="takes no rows"):
        add(totals.as_of(3), make_df(spark, [], schema))


def test_lookup_handles_empty_buckets(spark, folder):
    table = KeyedTable(
        BatchStore(spark, folder), "ids", "id bigint", ["id"], rows_per_file=100
    )
    with table.store.new_batch() as batch:
        table.add(batch, make_hashed_ids_df(spark, 0, 1), size=800)
    assert values(table.lookup(make_hashed_ids_df(spark, 0, 100))) == values(
        make_hashed_ids_df(spark, 0, 1)
    )


def test_rejects_store_written_by_another_job(spark, folder):
    store = BatchStore(spark, folder)
    with store.new_batch() as batch:
        batch.write({"ids": spark.range(1)})
    with pytest.raises(FileNotFoundError, match="no segment"):
        KeyedTable(store, "ids", "id bigint", ["id"]).unseen(spark.range(1))
