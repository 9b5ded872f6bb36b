"""Tests for deduplication and the preprocessing jobs. All comments are synthetic."""

import json
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from commentlake.operators import dedup
from commentlake.operators.filters import CommentFilter
from commentlake.operators.preprocess import (
    count_dropped_rows,
    add_sentiment_labels,
    preprocess,
)
from commentlake.plans import reports
from commentlake.plans.run_catalog import write_run_catalog
from commentlake.session import setting
from commentlake.sources.storage import materialize
from commentlake.sources.tables import MissingColumnsError
from tests.support import (
    parse_utc,
    get_physical_plan,
    raw_comments,
    get_shuffled_columns,
    table,
    values,
)


@pytest.fixture
def raw(spark):
    rows = [
        (1, "nice"),
        (1, "Nice"),
        (1, "nice"),
        (1, None),
        (1, "😢"),
        (1, "😢"),
        (2, "nice"),
        (2, "null"),
        (2, ""),
    ]
    return raw_comments(
        spark, *({"file_id": file_id, "text": text} for file_id, text in rows)
    ).repartition(3)


def test_deduplication_keeps_first_row_per_text(raw, lexicon):
    processed_df = preprocess(raw, lexicon)
    assert values(processed_df, "row_id", "cleaned_text") == [
        (1, "nice"),
        (2, "nice"),
        (8, "null"),
    ]
    assert values(preprocess(processed_df, lexicon)) == values(processed_df)
    assert values(dedup.deduplicate_with_counts(raw), "row_id", "copies") == [
        (1, 3),
        (2, 1),
        (5, 2),
        (8, 1),
        (9, 1),
    ]


def test_dropped_and_kept_counts_cover_each_row_once(raw, lexicon):
    assert values(count_dropped_rows(raw, lexicon)) == [
        (1, 6, 1, 2, 1, 2),
        (2, 3, 0, 0, 1, 2),
    ]


def test_decodes_html_before_cleaning_when_enabled(spark, lexicon):
    raw_df = raw_comments(spark, {"text": "&quot;Clip&quot;<br>"})
    processed_df = preprocess(raw_df, lexicon, decode_html=True)
    assert values(processed_df, "text", "cleaned_text") == [
        ("&quot;Clip&quot;<br>", "clip")
    ]


def test_labelling_shuffles_once_and_cleans_once_in_the_jvm(raw, lexicon):
    plan = get_physical_plan(
        add_sentiment_labels(preprocess(materialize(raw), lexicon))
        .filter("sentiment = 'good'")
        .select("video_id")
    )
    assert (
        plan.count("Exchange") == 1
        and plan.count("regexp_extract_all") == 1
        and "Python" not in plan
    )
    assert (
        "row_number(), 1, Partial" in plan
        and "PushedFilters: [IsNotNull(text)]" in plan
    )
    assert "ReadSchema: struct<row_id:bigint,video_id:string,text:string>" in plan


def test_versions_are_ordered_by_parsed_timestamp(spark):
    raw_df = raw_comments(
        spark,
        {"fetched_at": "2026-03-02T10:00:00.5", "like_count": None},
        {"fetched_at": "2026-03-02T10:00:00Z", "like_count": 9, "file_id": 2},
        {"fetched_at": "unreadable", "like_count": 9, "file_id": 2},
        {"text": ""},
        {"text": ""},
    )
    latest_df = dedup.get_latest_with_snapshot_counts(raw_df)
    assert values(latest_df, "row_id", "like_count", "snapshots") == [
        (1, None, 2),
        (5, None, 1),
    ]
    assert values(dedup.latest(dedup.to_versions(raw_df)), "row_id") == [(1,), (5,)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            sum(
                "text" in columns
                for columns in get_shuffled_columns(
                    dedup.get_latest_with_snapshot_counts(raw_df)
                )
            )
            == 1
        )


def test_comments_without_valid_timestamp_sort_as_oldest(spark):
    timestamps = [
        "soon",
        "2026-03-01T00:00:00",
        "2026-03-02T00:00:00",
        None,
        "2026-03-02T00:00:00Z",
    ]
    newest_df = dedup.get_newest_per_video(
        raw_comments(spark, *({"published_at": ts} for ts in timestamps)), limit=4
    )
    assert values(newest_df, "place", "row_id") == [(1, 3), (2, 5), (3, 2), (4, 1)]
    assert values(newest_df.filter("place = 3"), "published_at") == [
        (datetime(2026, 3, 1),)
    ]


def test_writes_dashboard_for_selected_snapshot(raw, folder, lexicon):
    processed_df = preprocess(raw, lexicon, within=["file_id"])
    report = reports.write_snapshot_dashboards(
        processed_df, folder, file_id=2, choice=CommentFilter(["good"])
    )
    assert values(report["video_stats"], "file_id", "comments") == [(2, 1)]
    assert values(report["engagement_top10"], "file_id", "comment_count") == [(2, 2)]
    with pytest.raises(FileNotFoundError, match="file_id 7"):
        reports.write_snapshot_dashboards(processed_df, folder, file_id=7)
    with pytest.raises(MissingColumnsError, match="cleaned_text"):
        reports.write_snapshot_dashboards(raw, folder)
