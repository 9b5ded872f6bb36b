"""Tests for dashboard filters, metrics, time series and reports. All comments are synthetic."""

from collections import Counter
from datetime import date

import pytest

from commentlake.operators import filters, insights, timeseries, words
from commentlake.operators.filters import CommentFilter, filter_dated
from commentlake.operators.preprocess import add_sentiment_labels
from commentlake.plans import reports
from commentlake.queries import cleaning_sql, dashboard
from commentlake.sources.tables import MissingColumnsError
from tests.support import parse_utc, make_df, run_sql, sample_tables_path, values

SCHEMA = "row_id bigint, video_id string, cleaned_text string, like_count bigint, published_at string"


@pytest.fixture
def processed(spark):
    rows = [
        (1, "a", "zoo good clip", 3, "2026-03-01T00:00:00Z"),
        (2, "a", "clip zoo", None, "2026-03-04T23:59:59.999999"),
        (3, "B", "nice", None, "2026-03-05T00:00:00Z"),
        (4, "c", "bad", 7, "garbage"),
    ]
    return make_df(spark, rows, SCHEMA).selectExpr("*", "cleaned_text AS text")


@pytest.fixture
def labelled(processed):
    return add_sentiment_labels(processed)


@pytest.mark.parametrize(
    ("choice", "expected"),
    [
        (CommentFilter(), [1, 2, 3, 4]),
        (CommentFilter(sentiments=[]), []),
        (CommentFilter(sentiments=["good", "bad"], videos=["a", "b", "c"]), [1, 4]),
        (CommentFilter(first_day=date(2026, 3, 1), last_day=date(2026, 3, 4)), [1, 2]),
        (CommentFilter(first_day=date(2026, 3, 5)), [1, 2, 3, 4]),
    ],
)
def test_comment_filter_selects_matching_rows(labelled, choice, expected):
    assert [
        row_id for (row_id,) in values(choice.apply(labelled), "row_id")
    ] == expected


def test_filter_recent_excludes_comment_exactly_one_day_old(labelled):
    assert values(
        filters.filter_recent(labelled, parse_utc("2026-03-02")), "row_id"
    ) == [(2,), (3,)]


def test_date_bounds_default_to_last_thirty_days(labelled):
    today = date(2026, 4, 29)
    assert values(filters.get_date_bounds(labelled, today)) == [
        (date(2026, 3, 1), date(2026, 3, 5), 1)
    ]
    assert values(filters.get_date_bounds(labelled.filter("row_id = 4"), today)) == [
        (date(2026, 3, 30), today, 1)
    ]


def test_metrics_handle_empty_input(labelled):
    empty_df = labelled.filter("row_id < 0")
    assert values(insights.compute_kpis(empty_df)) == [(0, 0, 0, None, None, None)]
    assert values(insights.sentiment_breakdown(empty_df)) == [
        ("bad", 0, 0.0),
        ("good", 0, 0.0),
        ("neutral", 0, 0.0),
    ]
    for operator in (
        insights.headline_by_filter,
        timeseries.daily_comments,
        words.top_words,
        words.estimated_top_words,
    ):
        assert values(operator(empty_df)) == []


def test_null_likes_are_not_treated_as_zero(labelled):
    assert values(insights.video_stats(filter_dated(labelled))) == [
        ("B", 1, 0, None, 1, 0, 0),
        ("a", 2, 3, 3.0, 1, 0, 1),
    ]


@pytest.mark.parametrize(
    ("likes", "comments", "mean"),
    [(1, 8, 0.12), (3, 8, 0.38), (201, 200, 1.0), (203, 200, 1.02)],
)
def test_avg_likes_rounds_half_to_even(spark, likes, comments, mean):
    df = spark.range(comments).selectExpr(
        "'v' AS video_id", "'t' AS text", f"if(id = 0, {likes}L, 0) AS like_count"
    )
    assert values(insights.get_top_videos_by_likes(df), "avg_likes") == [(mean,)]


def test_only_daily_counts_fill_missing_dates(labelled):
    daily_df = timeseries.daily_comments(filter_dated(labelled))
    trend_df = timeseries.sentiment_trend(filter_dated(labelled))
    assert values(daily_df, "day(published_day)", "comments") == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 1),
        (5, 1),
    ]
    assert values(trend_df, "sentiment", "day(published_day)", "comments") == [
        *(("good", 1, 1), ("good", 4, 0), ("good", 5, 1)),
        *(("neutral", 1, 0), ("neutral", 4, 1), ("neutral", 5, 0)),
    ]


def test_top_words_breaks_ties_by_first_occurrence(processed):
    large_ids_df = processed.selectExpr(
        f"row_id + {2**63 - 10} AS row_id", "cleaned_text"
    )
    assert values(words.top_words(large_ids_df, 3), "place", "word") == [
        (1, "zoo"),
        (2, "clip"),
        (3, "good"),
    ]


def test_insight_tables_have_consistent_totals(processed, folder):
    report = reports.write_insights(processed, folder)
    assert values(report["headline"]) == [
        (3, 2, 3, pytest.approx(250 / 3), date(2026, 3, 1), date(2026, 3, 5))
    ]
    for name in (
        "sentiment_breakdown",
        "daily_comments",
        "sentiment_trend",
        "video_stats",
    ):
        assert values(report[name], "sum(comments)") == [(3,)]


def test_insights_require_cleaned_text_but_not_dates(processed, folder):
    date_filter = CommentFilter(first_day=date(2020, 1, 1), last_day=date(2020, 1, 1))
    report = reports.write_insights(processed.drop("published_at"), folder, date_filter)
    assert set(report.schemas) == {"headline", "sentiment_breakdown", "video_stats"}
    assert values(report["headline"], "total_comments") == [(4,)]
    with pytest.raises(MissingColumnsError, match="cleaned_text"):
        reports.write_insights(processed.drop("cleaned_text"), folder)


def test_heatmap_uses_existing_sentiment_column(processed, folder):
    report = reports.write_advanced(
        processed.selectExpr("*", "'bad' AS sentiment"), folder
    )
    assert values(report["video_sentiment_heatmap"]) == [
        ("B", 1, 1, 0, 0),
        ("a", 2, 2, 0, 0),
        ("c", 3, 1, 0, 0),
    ]


def test_daily_estimates_are_within_five_percent(spark):
    tables_path = sample_tables_path("sf0.1")
    exact_sql = f"""
        SELECT published_day, count(*), count(DISTINCT video_id), count(DISTINCT text)
        FROM raw_comments JOIN ({cleaning_sql.PARSE_TIMESTAMPS}) USING (row_id)
        WHERE published_day IS NOT NULL GROUP BY 1 ORDER BY 1"""
    approx_rows = values(dashboard.approx_unique_videos(spark, tables_path))
    exact_rows = run_sql(tables_path, exact_sql).fetchall()
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2] and approx_row[2:] == pytest.approx(
            exact_row[2:], rel=0.05, abs=2
        )


def test_word_estimates_stay_within_error_bound_when_vocabulary_exceeds_sketch(spark):
    skewed_expr = "concat('w', int(pow(200000 / (id + 1), 0.7)), ' only', id)"
    text_expr = f"CASE WHEN id < 3 THEN 'few words' WHEN id % 2 = 0 THEN {skewed_expr} ELSE concat('only', id) END"
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "CASE WHEN id < 3 THEN 'bad' WHEN id % 2 = 0 THEN 'good' ELSE 'neutral' END AS sentiment",
        f"{text_expr} AS cleaned_text",
    )
    estimates = values(words.estimated_top_words(df))
    comments = values(df)
    for sentiment in ("bad", "good", "neutral"):
        exact_counts = Counter(
            word
            for label, text in comments
            if label == sentiment
            for word in text.split()
        )
        ranks, top_words, frequencies, totals = zip(
            *(row[1:] for row in estimates if row[0] == sentiment)
        )
        max_error = exact_counts.total() / 2000
        assert ranks == tuple(range(1, min(20, len(exact_counts)) + 1)) and set(
            totals
        ) == {exact_counts.total()}
        assert frequencies == pytest.approx(
            [exact_counts[word] for word in top_words], abs=max_error
        )
        min_top_count = min(exact_counts[word] for word in top_words)
        assert all(
            count <= min_top_count + 2 * max_error
            for word, count in exact_counts.items()
            if word not in top_words
        )
