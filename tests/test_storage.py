"""Tests for atomic writes, batch storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from commentlake import lexicon
from commentlake.session import observe_metrics
from commentlake.sources import storage
from commentlake.sources.batches import AppendedTable, BatchStore, MergedTable
from tests.support import make_df, sample_tables_path, values


def test_published_output_is_never_overwritten(spark, folder):
    storage.write_table_atomically(spark.range(2), folder)
    with pytest.raises(FileExistsError):
        storage.write_table_atomically(spark.range(3), folder)
    assert spark.read.parquet(folder).count() == 2


def test_json_round_trip(spark, folder):
    document = {"word": "café 😢", "weights": [0.1, 1e-300]}
    storage.write_json(spark, f"{folder}/a.json", document)
    assert storage.read_json(spark, f"{folder}/a.json") == document


def test_merged_table_compaction_preserves_contents(spark, folder):
    store = BatchStore(spark, folder)
    schema = "key int, total bigint"
    totals = MergedTable(
        store,
        schema,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        1,
    )
    for n in range(1, 5):
        with store.new_batch() as batch:
            totals.upsert(batch, make_df(spark, [(0, 1), (n, 1)], schema))
        assert values(totals.read()) == [(0, n), *((key, 1) for key in range(1, n + 1))]
    assert [path.name for path in sorted(Path(folder).glob("batch=*/table=*"))] == [
        "table=whole",
        "table=changes",
    ] * 2


def test_appended_table_compaction_preserves_contents(spark, folder):
    store = BatchStore(spark, folder)
    table = AppendedTable(store, "ids", "id bigint", fan_in=2)
    for n in range(5):
        with store.new_batch() as batch:
            batch.write({"ids": spark.range(n, n + 1, numPartitions=1)})
            table.compact(batch)
        assert values(table.read()) == [(i,) for i in range(n + 1)]
    assert {Path(file).parts[-3] for file in table.read().inputFiles()} == set(
        store.batches()[3:]
    )


def test_cleanup_deletes_only_temporary_tables_in_scope(spark, folder):
    source_df = storage.write_table_atomically(spark.range(1), folder)
    with storage.temporary_tables():
        with storage.temporary_tables() as retained_tables:
            tables = [
                source_df,
                storage.materialize(source_df),
                storage.materialize(source_df),
            ]
            files = [table.inputFiles()[0] for table in tables]
            storage.release(source_df)
            retained_tables.add(tables[2])
        assert [storage.exists(spark, file) for file in files] == [True, False, True]
    assert [storage.exists(spark, file) for file in files] == [True, False, False]


def test_batch_names_require_exact_match(spark, folder):
    store = BatchStore(spark, folder)
    with store.new_batch("day-12") as batch:
        batch.write({"rows": spark.range(1)})
    assert [store.holds(name) for name in ("day-12", "day-1", "12")] == [
        True,
        False,
        False,
    ]
    with pytest.raises(ValueError, match="batch name"):
        store.holds("../*")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert storage.new_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_shared_storage_check_leaves_folder_unchanged(spark, tmp_path):
    (tmp_path / "own.txt").touch()
    assert storage.is_shared(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["own.txt"]


def test_shared_storage_check_fails_when_task_output_is_missing(
    spark, folder, monkeypatch
):
    # Drop rows to simulate executors writing to their own local disks.
    original_range = spark.range
    monkeypatch.setattr(
        spark,
        "range",
        lambda *args, **kwargs: original_range(*args, **kwargs).filter("id = 0"),
    )
    assert not storage.is_shared(spark, folder)


def test_model_fit_and_transform_succeed_after_observed_write(spark, folder):
    observed_df, observation = observe_metrics(
        spark.range(4).selectExpr("id", "id % 2 AS label"), F.sum("id").alias("total")
    )
    observed_df.write.parquet(folder)
    training_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        spark.read.parquet(folder)
    )
    predictions = (
        LogisticRegression(maxIter=1).fit(training_df).transform(training_df).collect()
    )
    assert observation.get == {"total": 6} and len(predictions) == 4


def test_rejects_oversized_lexicon(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_ENTRIES", 10)
    with pytest.raises(ValueError, match="more than 10 entries"):
        lexicon.load_lexicon(spark, sample_tables_path("sf0.001"))
