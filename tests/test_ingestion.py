"""Tests for ingesting raw API responses. All responses, including the malformed ones, are synthetic."""

import csv
import json
import random

import pytest

from commentlake.operators import answers, ingest, joins, search
from commentlake.operators.paging import build_chains_from_parsed, build_page_chains
from commentlake.plans import end_to_end, snapshots
from commentlake.sources.tables import read_table, table_path
from tests.support import (
    parse_utc,
    make_df,
    get_physical_plan,
    raw_comments,
    sample_tables_path,
    stopped_before_publishing,
    table,
    values,
)

NOON = parse_utc("2026-03-05T12:00:00")
COMMENTS_DISABLED_RESPONSE = (
    '{"error": {"code": 403, "errors": [{"reason": "commentsDisabled"}]}}'
)


def make_response_body(texts, next_token=None):
    comments = [
        {"textDisplay": text, "likeCount": 1, "publishedAt": "2026-03-01T00:00:00Z"}
        for text in texts
    ]
    items = [
        {"snippet": {"topLevelComment": {"snippet": comment}}} for comment in comments
    ]
    return json.dumps({"nextPageToken": next_token, "items": items})


def make_thread_pages_df(spark, rows, run_id=1):
    return table(
        spark,
        "thread_pages",
        [
            (page_id, run_id, video_id, token, NOON, body)
            for page_id, video_id, token, body in rows
        ],
    )


def run(run_id, video_ids, max_comments=None, keyword="phone update"):
    return (
        run_id,
        keyword,
        NOON,
        max_comments,
        [{"id": {"video_id": video_id}} for video_id in video_ids],
    )


def counts(response_id, run_id, view_counts, received_at=NOON):
    return (
        response_id,
        run_id,
        received_at,
        [{"id": video_id, "stats": {"view_count": n}} for video_id, n in view_counts],
    )


def write_landing_run(spark, landing_path, run_id, keyword):
    pages = [
        (
            10 * run_id,
            "a",
            None,
            make_response_body(["great café", 'say "hi",\nbye'], "t"),
        ),
        (10 * run_id + 1, "a", "t", make_response_body(["awful clip", "over the cap"])),
        (10 * run_id + 2, "b", None, make_response_body(["great café"])),
    ]
    tables = {
        "search_runs": table(
            spark, "search_runs", [run(run_id, ["b", None, "a", "b"], 3, keyword)]
        ),
        "thread_pages": make_thread_pages_df(spark, pages + pages[:1], run_id),
        "statistics_pages": table(
            spark, "statistics_pages", [counts(run_id, run_id, [("a", "70")])]
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.mode("append").parquet(table_path(landing_path, name))


def test_search_hits_preserve_position(spark):
    runs = [
        (1, "k", NOON, None, [None, {"id": None}, {"id": {"video_id": "a"}}]),
        (2, "k", NOON, None, None),
    ]
    assert values(
        answers.explode_search_hits(table(spark, "search_runs", runs)),
        "hit_no",
        "video_id",
    ) == [(3, "a")]


def test_uses_latest_view_count_even_if_invalid(spark):
    later_page = counts(2, 1, [("a", "5"), ("b", "hidden"), ("a", "6"), (None, "1")])
    pages = [later_page, counts(1, 1, [("b", "9"), ("A", "1")])]
    statistics_df = table(
        spark,
        "statistics_pages",
        [*pages, pages[0], (3, 1, NOON, None), (4, 1, NOON, [None])],
    )
    assert values(
        answers.get_view_counts_per_run(statistics_df), "video_id", "view_count"
    ) == [("A", 1), ("a", 6), ("b", 0)]


def test_backfill_prefers_snapshot_then_latest_response(spark):
    pages = [
        counts(1, 1, [("v", "5")]),
        counts(2, 2, [("v", "6")]),
        counts(3, 3, [("v", "7")], parse_utc("2026-03-01")),
    ]
    raw_df = raw_comments(spark, {"view_count": 0}, {}, {"video_id": "w"})
    backfilled_df = answers.backfill_view_counts(
        raw_df, table(spark, "statistics_pages", pages)
    )
    assert values(backfilled_df, "origin", "view_count") == [
        ("default", 0),
        ("snapshot", 0),
        ("statistics", 6),
    ]
    assert values(backfilled_df, "row_id", "origin") == [
        (1, "snapshot"),
        (2, "statistics"),
        (3, "default"),
    ]


def reference_page_chain(pages):
    pages_by_token = {
        token: (page_id, body)
        for page_id, _, token, body in sorted(pages, key=lambda row: row[0])
    }
    token, comments_before, chain = None, 0, []
    while token in pages_by_token:
        page_id, body = pages_by_token.pop(token)
        response = json.loads(body or "{}")
        chain.append(
            (len(chain) + 1, page_id, len(response.get("items", [])), comments_before)
        )
        comments_before, token = (
            comments_before + chain[-1][2],
            response.get("nextPageToken") or None,
        )
    return chain


@pytest.mark.parametrize("max_pages_in_a_row", [1000, 4])
def test_page_chains_match_sequential_pagination(spark, max_pages_in_a_row):
    rng = random.Random(3)
    tokens = [None, "", *"abcde"]
    page_ids = iter(rng.sample(range(10_000), 2_000))

    def make_random_response(num_comments):
        return rng.choices(
            [make_response_body("x" * num_comments, rng.choice(tokens)), None], [9, 1]
        )[0]

    pages_by_video = {
        f"v{n}": [
            (next(page_ids), f"v{n}", rng.choice(tokens), make_random_response(k % 3))
            for k in range(rng.randrange(1, 14))
        ]
        for n in range(120)
    }
    pages_by_video["loop"] = [
        (
            next(page_ids),
            "loop",
            f"t{n}" if n else None,
            make_response_body("xy", f"t{n % 37 + 1}"),
        )
        for n in range(38)
    ]
    pages_df = make_thread_pages_df(
        spark, [page for pages in pages_by_video.values() for page in pages] * 2
    )
    chains_df = build_page_chains(pages_df, max_pages_in_a_row)
    expected = sorted(
        (video_id, *step)
        for video_id, pages in pages_by_video.items()
        for step in reference_page_chain(pages)
    )
    assert (
        values(
            chains_df, "video_id", "page_no", "page_id", "comments", "comments_before"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_comments", "expected"),
    [
        (
            None,
            [
                ("complete", 2),
                ("broken", 1),
                ("disabled", 0),
                ("failed", 1),
                ("missing", 0),
            ],
        ),
        (
            2,
            [
                ("capped", 2),
                ("broken", 1),
                ("disabled", 0),
                ("failed", 1),
                ("missing", 0),
            ],
        ),
        (-1, [("capped", 0)] * 5),
    ],
)
def test_classifies_fetch_outcomes(spark, max_comments, expected):
    pages = [
        (1, "a", None, make_response_body("xy")),
        (2, "b", None, make_response_body("x", "lost")),
        (3, "c", None, COMMENTS_DISABLED_RESPONSE),
    ]
    pages += [
        (4, "d", None, make_response_body("x", "t")),
        (5, "d", "t", None),
        (6, "e", "t", make_response_body("x")),
        (7, "z", None, make_response_body("x")),
    ]
    runs_df = table(spark, "search_runs", [run(1, "abcdea", max_comments)])
    outcomes_df = ingest.get_fetch_outcomes(
        ingest.get_hits_with_outcomes(
            runs_df, build_page_chains(make_thread_pages_df(spark, pages))
        )
    )
    assert [
        row[1:] for row in values(outcomes_df, "video_id", "outcome", "comments")
    ] == expected


@pytest.mark.parametrize("ascii_only", [False, True])
def test_invalid_or_duplicate_snapshot_names_fall_back_to_run_id(
    spark, folder, monkeypatch, ascii_only
):
    monkeypatch.setattr(snapshots, "needs_ascii_names", lambda *_: ascii_only)
    names = ["नया" * 27, "x" * 247, "?" * 83, "taken", "same", "same", None]
    runs_df = make_df(spark, enumerate(names), "run_id bigint, snapshot_name string")
    named_df = snapshots.with_folder_names(
        runs_df,
        folder,
        make_df(spark, [(9, "taken")], "run_id bigint, snapshot string"),
    )
    expected = [
        "run_0" if ascii_only else names[0],
        "run_1",
        "run_2",
        "taken_3",
        "same",
        "same_5",
        None,
    ]
    assert values(named_df, "run_id", "snapshot") == list(enumerate(expected))


def test_raw_response_body_is_not_shuffled_or_reparsed(spark):
    runs_df, pages_df, statistics_df = (
        read_table(spark, sample_tables_path("sf0.001"), name)
        for name in ("search_runs", "thread_pages", "statistics_pages")
    )
    parsed_df = ingest.materialize_parsed_pages(pages_df)
    chains_df = build_chains_from_parsed(parsed_df)
    plan = get_physical_plan(
        ingest.get_run_comments(
            ingest.get_hits_with_outcomes(runs_df, chains_df),
            chains_df,
            parsed_df,
            statistics_df,
        )
    )
    assert "body" not in plan and "from_json" not in plan


def test_failure_report_includes_reason_and_superseded_flag(spark):
    quota_response = '{"error": {"code": 403, "errors": [{"reason": "quotaExceeded"}]}}'
    rows = [
        (1, "a", None, quota_response),
        (2, "a", None, make_response_body("x")),
        (3, "a", None, None),
        (4, "a", "t", COMMENTS_DISABLED_RESPONSE),
    ]
    report_df = answers.build_failure_report(make_thread_pages_df(spark, rows * 2))
    assert values(
        report_df, "page_id", "problem", "code", "reason", "is_superseded"
    ) == [
        (1, "error", 403, "quotaExceeded", True),
        (3, "timeout", None, None, False),
        (4, "disabled", 403, "commentsDisabled", False),
    ]


def test_pipeline_resumes_from_first_incomplete_stage(spark, tmp_path, folder, lexicon):
    landing_path = str(tmp_path / "landing")
    write_landing_run(spark, landing_path, 1, "phone update")
    with stopped_before_publishing(after=1):
        end_to_end.run_video_stats_pipeline(spark, landing_path, folder, lexicon)
    stats_df = end_to_end.run_video_stats_pipeline(
        spark, str(tmp_path / "no longer needed"), folder, lexicon
    )
    assert values(stats_df) == [("a", 2, 2, 1.0, 0, 1, 1), ("b", 1, 1, 1.0, 1, 0, 0)]


@pytest.mark.parametrize(("max_broadcast_rows", "piece_length"), [(1000, 1000), (0, 1)])
def test_search_matches_brute_force(
    spark, monkeypatch, max_broadcast_rows, piece_length
):
    monkeypatch.setattr(search, "PIECE_LENGTH", piece_length)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(5)

    def make_random_text(length_limit):
        return "".join(rng.choices("aaAAbÉ😢 .\n", k=rng.randrange(length_limit)))

    videos = [
        (
            f"v{n}",
            "c",
            rng.choice([None, make_random_text(30)]),
            rng.choice([None, make_random_text(60)]),
            parse_utc(f"2026-03-0{n % 9 + 1}"),
        )
        for n in range(200)
    ]
    titles = [title for _, _, title, _, _ in videos if title]
    keywords = {
        "",
        *(make_random_text(6) for _ in range(30)),
        *(title[rng.randrange(3) :][:14].upper() for title in titles),
    }
    expected = []
    for keyword in keywords:
        matches = [
            video
            for video in videos
            if any(t is not None and keyword.lower() in t.lower() for t in video[2:4])
        ]
        recent_matches = [video for video in matches if video[4].day >= 3]
        top_matches = sorted(
            recent_matches, key=lambda video: (-video[4].day, video[0])
        )[:5]
        expected += [
            (keyword, rank, video[0]) for rank, video in enumerate(top_matches, start=1)
        ]

    keywords_df = make_df(
        spark, [(keyword,) for keyword in keywords] * 2, "keyword string"
    )
    catalog_df = table(
        spark, "video_catalog", [*videos, ("undated", "c", "a", "a", None)]
    )
    result_df = search.search_videos(
        keywords_df, catalog_df, parse_utc("2026-03-05"), days_back=2, limit=5
    )
    assert values(result_df, "keyword", "place", "video_id") == sorted(expected)
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)
    assert "LocalTableScan" not in get_physical_plan(
        result_df
    ), "the catalog is scanned only for the stored hits"
