"""Tests for the fresh comment feed across deliveries, restarts and crashes. All comments are synthetic."""

from datetime import timedelta

from commentlake.sources.tables import read_table_stream
from commentlake.streaming.fresh import FreshFeed, start_fresh_feed
from tests.support import (
    raw_comments,
    stopped_after_publishing,
    stopped_before_publishing,
    values,
)

PUBLISHED_AT_BY_TEXT = {
    "ancient": "1960-01-01T00:00:00Z",
    "at horizon": "2026-03-08T00:00:00.001Z",
    "just after": "2026-03-08T00:00:00.001001Z",
    "first": "2026-03-10T00:00:00.001900Z",
    "second": "2026-03-20T00:00:00Z",
    "third": "2026-03-19T00:00:00Z",
    "future": "2031-01-01T00:00:00Z",
    "undated": "soon",
}
DELIVERIES = [
    ["ancient", "first", "first", "future"],
    ["at horizon", "at horizon", "just after", "first", "second", "undated", "ancient"],
    ["first", "second", "third"],
]


def test_feed_emits_comments_once_retains_late_rows_and_evicts_state(
    spark, tmp_path, folder
):
    def run_stream():
        query = start_fresh_feed(
            read_table_stream(spark, landing_dir, "raw_comments"),
            folder,
            timedelta(days=2),
        )
        query.awaitTermination()
        return query.recentProgress[-1].stateOperators[0].numRowsTotal

    landing_dir = str(tmp_path / "landing")
    state_sizes = []
    rows = [
        {
            "file_id": file_id,
            "text": text,
            "published_at": PUBLISHED_AT_BY_TEXT[text],
            "fetched_at": "2026-04-01T00:00:00",
        }
        for file_id, texts in enumerate(DELIVERIES)
        for text in texts
    ]
    for file_id in range(len(DELIVERIES)):
        raw_comments(spark, *rows).filter(f"file_id = {file_id}").write.mode(
            "append"
        ).parquet(landing_dir)
        for simulate_crash in (
            (stopped_before_publishing, stopped_after_publishing)
            if file_id == 1
            else ()
        ):
            with simulate_crash():
                run_stream()
        state_sizes.append(run_stream())

    feed = FreshFeed(spark, folder)
    assert values(
        feed.outcomes(), "text", "first_delivery", "feed_rows", "late_rows"
    ) == [
        ("ancient", 1, 1, 1),
        ("at horizon", 2, 0, 2),
        ("first", 1, 1, 1),
        ("just after", 2, 1, 0),
        ("second", 2, 1, 0),
        ("third", 3, 1, 0),
    ]
    assert feed.report().columns == [
        "delivery",
        "discarded",
        "fed",
        "repeated",
        "late",
        "remembered",
        "forgotten",
    ]
    assert values(feed.report()) == [
        (1, 1, 2, 1, 0, 2, 0),
        (2, 1, 2, 1, 3, 3, 1),
        (3, 0, 1, 1, 1, 2, 2),
    ]
    assert state_sizes == [2, 3, 2]
