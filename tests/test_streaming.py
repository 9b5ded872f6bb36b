"""Tests for streaming jobs across micro-batches, restarts and crashes. All comments and pages are synthetic."""

from datetime import date
from functools import partial

import pytest
from commentlake.operators import dedup
from commentlake.sources.batches import Batch
from commentlake.sources.tables import read_table_stream
from commentlake.streaming import jobs, sinks
from tests.support import (
    parse_utc,
    get_physical_plan,
    raw_comments,
    stopped_after_publishing,
    stopped_before_publishing,
    table,
    values,
)


@pytest.fixture
def raw(spark):
    return raw_comments(
        spark,
        {
            "file_id": 1,
            "text": "nice clip",
            "like_count": 5,
            "fetched_at": "2026-03-09T00:00:00",
        },
        {"file_id": 1, "text": "nice clip"},
        {"file_id": 1, "text": None},
        {"file_id": 2, "text": "nice clip", "like_count": 1},
        {"file_id": 2, "text": "nice clip", "author": ""},
        {"file_id": 2, "text": ""},
        {"file_id": 3, "text": "nice clip", "author": ""},
        {"file_id": 3, "text": "awful", "published_at": "2020-01-01T00:00:00Z"},
        {"file_id": 3, "text": "", "published_at": "unknown"},
    )


@pytest.fixture
def run_stream(spark, tmp_path):
    """Return a runner that feeds a stream one batch at a time, injecting failures into the second batch.

    The query crashes once before and once just after publishing that batch. A plain Parquet sink fails on its last row instead.
    """

    def run(table_name, batch_dfs, start_query, publishes_batches=True):
        landing_path = str(tmp_path / "landing")
        for batch_index, batch_df in enumerate(batch_dfs):
            batch_df.coalesce(1).write.mode("append").parquet(landing_path)
            if batch_index == 1 and publishes_batches:
                for inject_failure in (
                    stopped_before_publishing,
                    stopped_after_publishing,
                ):
                    with inject_failure():
                        start_query(
                            read_table_stream(spark, landing_path, table_name)
                        ).awaitTermination()
            elif batch_index == 1:
                key_column = batch_df.columns[0]
                last_key = values(batch_df)[-1][0]
                failing_predicate = f"assert_true({key_column} != {last_key}, 'stopped by the test') IS NULL"
                with pytest.raises(Exception, match="stopped by the test"):
                    start_query(
                        read_table_stream(spark, landing_path, table_name).filter(
                            failing_predicate
                        )
                    ).awaitTermination()
            start_query(
                read_table_stream(spark, landing_path, table_name)
            ).awaitTermination()

    return run


def split_into_snapshots(raw_df):
    return [raw_df.filter(f"file_id = {file_id}") for file_id in (1, 2, 3)]


def test_deduplicates_texts_across_batches(spark, raw, run_stream, folder):
    run_stream(
        "raw_comments",
        split_into_snapshots(raw),
        lambda stream_df: jobs.start_text_dedup(stream_df, folder),
    )
    assert values(jobs.read_deduplicated_texts(spark, folder), "text", "row_id") == [
        ("", 6),
        ("awful", 8),
        ("nice clip", 1),
    ]
    assert all(spark.conf.get(key, None) is None for key in sinks.STATE_STORE_SETTINGS)


def test_counts_each_comment_once_including_late_data(
    spark, raw, run_stream, folder, lexicon
):
    run_stream(
        "raw_comments",
        split_into_snapshots(raw),
        lambda stream_df: jobs.start_daily_sentiment(stream_df, folder, lexicon),
    )
    output_rows = values(jobs.read_daily_sentiment(spark, folder))
    assert output_rows == [(date(2020, 1, 1), "bad", 1), (date(2026, 3, 1), "good", 2)]


def test_late_older_version_does_not_overwrite_latest(spark, raw, run_stream, folder):
    run_stream(
        "raw_comments",
        split_into_snapshots(raw),
        lambda stream_df: jobs.start_latest_comments(stream_df, folder),
    )
    assert values(jobs.read_latest_comments(spark, folder)) == values(
        dedup.latest(dedup.to_versions(raw))
    )


def test_cleaning_preserves_duplicates(spark, raw, run_stream, folder, lexicon):
    start_query = partial(jobs.start_cleaning, output=folder, lexicon=lexicon)
    run_stream(
        "raw_comments", split_into_snapshots(raw), start_query, publishes_batches=False
    )
    output_rows = values(
        jobs.read_cleaned_comments(spark, folder), "row_id", "sentiment"
    )
    assert output_rows == [
        (1, "good"),
        (2, "good"),
        (4, "good"),
        (5, "good"),
        (7, "good"),
        (8, "bad"),
    ]


def test_daily_counts_are_aggregated_before_single_partition_shuffle(
    spark, raw, folder, lexicon, monkeypatch
):
    def capture_plan_and_write(batch, tables):
        plans.append(get_physical_plan(tables["counts"]))
        original_write(batch, tables)

    plans, original_write = [], Batch.write
    monkeypatch.setattr(Batch, "write", capture_plan_and_write)
    raw.write.parquet(landing_path := f"{folder}/landing")
    stream_df = read_table_stream(spark, landing_path, "raw_comments")
    jobs.start_daily_sentiment(stream_df, f"{folder}/daily", lexicon).awaitTermination()
    assert plans and all(
        "Exchange SinglePartition" in plan and "Coalesce" not in plan for plan in plans
    )
