"""Tests for incremental tables with late, duplicate and interrupted deliveries. All comments are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from commentlake.operators import dedup
from commentlake.plans.incremental import (
    CurrentComments,
    ProcessedComments,
    VideoEngagement,
)
from commentlake.sources.tables import read_table
from tests.support import (
    raw_comments,
    sample_tables_path,
    stopped_before_publishing,
    values,
)


@pytest.fixture
def raw(spark):
    return raw_comments(
        spark,
        {"text": "nice clip", "like_count": 5, "fetched_at": "2026-03-01T00:00:00"},
        {"text": "nice clip", "like_count": 2, "fetched_at": "2026-03-03T00:00:00"},
        {
            "text": "other clip",
            "like_count": None,
            "fetched_at": "unreadable",
            "video_id": "new",
        },
        {"text": "nice clip", "like_count": 9, "fetched_at": "2026-03-02T00:00:00"},
        {"text": None, "like_count": 4, "video_id": "quiet"},
    )


@pytest.mark.parametrize(
    "deliveries",
    [("row_id > 3", "row_id < 5", "true"), ("row_id < 3", "false", "row_id > 1")],
)
def test_merge_is_order_independent_and_idempotent(spark, raw, folder, deliveries):
    for predicate in deliveries:
        CurrentComments(spark, folder).merge(raw.filter(predicate))
    assert values(
        CurrentComments(spark, folder).read(),
        "row_id",
        "like_count",
        "first_fetched_at",
        "sightings",
    ) == [
        (2, 2, datetime(2026, 3, 1), 3),
        (3, None, None, 1),
        (5, 4, datetime(2026, 3, 2, 10), 1),
    ]


def test_interrupted_merge_preserves_previous_version(spark, raw, folder):
    comments = CurrentComments(spark, folder)
    assert values(comments.read()) == []
    comments.merge(raw.filter("row_id = 1"))
    with stopped_before_publishing():
        comments.merge(raw)
    assert values(comments.read(), "row_id", "sightings") == [(1, 1)]
    comments.merge(raw)
    assert values(comments.read(), "row_id", "sightings") == [(2, 3), (3, 1), (5, 1)]


def test_applying_change_feed_reproduces_later_version(spark, raw, folder):
    comments = CurrentComments(spark, folder)
    for predicate in ("row_id IN (1, 3)", "row_id IN (2, 5)", "true"):
        comments.merge(raw.filter(predicate))
    columns = "row_id", "change", "row_id_before", "likes_before", "like_count"
    assert values(comments.changes(1, 2), *columns) == [
        (2, "updated", 1, 5, 2),
        (5, "new", None, None, 4),
    ]
    assert values(comments.changes(2), *columns) == [(2, "seen again", 2, 2, 2)]
    assert values(comments.changes(comments.version())) == []

    base_df = comments.read(1)
    changes_df = comments.changes(1)
    unchanged_df = base_df.join(
        changes_df.selectExpr("row_id_before AS row_id"), "row_id", "left_anti"
    )
    assert values(unchanged_df.union(changes_df.select(base_df.columns))) == values(
        comments.read()
    )
    for start_version, end_version in ((-1, 1), (0, 4), (2, 1)):
        with pytest.raises(ValueError, match="version"):
            comments.changes(start_version, end_version)


def test_processed_comments_are_insert_only(spark, raw, folder, lexicon):
    processed = ProcessedComments(spark, folder, lexicon)
    processed.add(raw.filter("row_id > 3"), 1)
    with stopped_before_publishing():
        processed.add(raw, 2)
    for delivery_number in (2, 2, 3):
        processed.add(raw, delivery_number)
    assert values(processed.read(), "row_id", "cleaned_text", "delivery") == [
        (3, "other clip", 2),
        (4, "nice clip", 1),
    ]


def test_refetched_like_counts_replace_previous_values(spark, raw, folder):
    engagement = VideoEngagement(spark, folder)
    engagement.refresh(raw.filter("row_id > 3"), "first")
    with stopped_before_publishing():
        engagement.refresh(raw.filter("row_id <= 3"), "second")
    assert values(engagement.read()) == [
        ("quiet", 0, 4, 4.0, 4, 4),
        ("v", 1, 9, 9.0, 9, 9),
    ]
    for _ in range(2):
        engagement.refresh(raw.filter("row_id <= 3"), "second")
    assert values(engagement.read()) == [
        ("new", 1, 0, None, None, 0),
        ("quiet", 0, 4, 4.0, 4, 0),
        ("v", 1, 2, 2.0, 2, -7),
    ]


def test_refresh_writes_only_changed_videos(spark, raw, folder):
    engagement = VideoEngagement(spark, folder)
    engagement.refresh(raw.filter("row_id != 2"), "first")
    engagement.refresh(raw.filter("row_id IN (2, 5)"), "second")
    assert values(
        spark.read.parquet(f"{folder}/batch=*-second/table=figures_*"),
        "video_id",
        "max_likes",
    ) == [("v", 2)]


def test_preview_reports_changes_without_applying_them(spark, raw, folder):
    comments = CurrentComments(spark, folder)
    comments.merge(raw.filter("row_id > 3"))
    duplicate_df = raw.filter("row_id = 5").withColumn(
        "row_id", F.lit(6).cast("bigint")
    )
    assert values(comments.preview(raw.union(duplicate_df)).drop("video_id")) == [
        (2, "updated", 2, 9, 3),
        (3, "new", None, None, 1),
        (6, "unchanged", 4, 4, 2),
    ]
    assert values(comments.preview(raw.filter("row_id = 1")), "change") == [
        ("outdated",)
    ]
    assert values(comments.read(), "row_id") == [(4,), (5,)]


def test_small_delivery_with_hashed_ids_prunes_most_files(spark, folder):
    sample_df = read_table(
        spark, sample_tables_path("sf0.01"), "raw_comments"
    ).withColumn("row_id", F.xxhash64("row_id"))
    comments = CurrentComments(spark, folder, rows_per_file=200)
    in_last_delivery = F.expr("pmod(row_id, 1000) = 0")
    comments.merge(sample_df.filter(~in_last_delivery))
    changes_df = comments.preview(sample_df.filter(in_last_delivery))
    scanned_files = [file for file in changes_df.inputFiles() if folder in file]
    assert (
        0
        < len(scanned_files)
        <= changes_df.filter("change != 'new'").count()
        < len(comments.read().inputFiles()) / 4
    )
    comments.merge(sample_df.filter(in_last_delivery))
    assert values(comments.read()) == values(
        dedup.merge_histories(dedup.to_histories(sample_df))
    )
