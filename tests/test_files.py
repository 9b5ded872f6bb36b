"""Tests for reading, loading, exporting and cataloging files. All files, including malformed ones, are synthetic."""

import csv
import io
import json
import os
import random
import re
from collections import Counter
from datetime import date

import pytest

from commentlake.operators import catalog
from commentlake.plans import loading
from commentlake.queries import files
from commentlake.sources import folders, formats
from commentlake.sources.tables import (
    COMMENT_COLUMNS,
    COUNT_COLUMNS,
    SCHEMAS,
    read_table,
)
from tests.support import (
    assert_same_rows,
    parse_utc,
    get_physical_plan,
    raw_comments,
    sample_tables_path,
    stopped_before_publishing,
    table,
    values,
)

ARRIVAL_TIME = parse_utc("2026-03-05T01:00:00")
CSV_EDGE_CASE_FRAGMENTS = [
    *'ab ,,""\n\r\\\t#😢\0',
    "\r\n",
    "null",
    "NA",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\N{LINE SEPARATOR}",
]


def make_inbox_df(spark, contents):
    return table(
        spark,
        "inbox_files",
        [
            (n, name, ARRIVAL_TIME, text)
            for n, (name, text) in enumerate(contents.items())
        ],
    )


def generate_edge_case_texts(count):
    rng = random.Random(11)
    return [
        "".join(rng.choices(CSV_EDGE_CASE_FRAGMENTS, k=rng.randrange(7)))
        for _ in range(count)
    ]


def reference_parse_csv(text):
    """Yield the valid records in a CSV string, using the standard library parser in strict mode."""
    records = []
    try:
        records.extend(
            filter(None, csv.reader(io.StringIO(text or "", newline=""), strict=True))
        )
    except csv.Error:
        assert (
            text.count('"') % 2
        ), "only an unclosed quote at the end may stop the parser"
    for record_number, fields in enumerate(records[1:], start=1):
        if len(fields) == len(records[0]):
            row = {name: field for name, field in zip(records[0], fields) if field}
            raw_counts = {
                name: row.get(name, "").removesuffix(".0") for name in COUNT_COLUMNS
            }
            row |= {
                name: int(value) if value.isdecimal() else None
                for name, value in raw_counts.items()
            }
            yield record_number, *map(row.get, COMMENT_COLUMNS)


def test_each_snapshot_is_loaded_once(spark, folder):
    json_text = '[{"text": "json"}]'
    contents = {
        "a.csv": "text\ncsv",
        "a.json": json_text,
        "b.csv": "text\n",
        "b.json": json_text,
        "c.json": json_text,
    }
    contents |= {"d.json": "[", "e.log": "text\nlog"}
    with stopped_before_publishing():
        loading.load_inbox(make_inbox_df(spark, contents), folder)
    loading.load_inbox(make_inbox_df(spark, contents), folder)
    loaded_df = loading.load_inbox(
        make_inbox_df(
            spark, contents | {"c.csv": "text\nlate", "d.csv": "text\ncsv\n,"}
        ),
        folder,
    )
    assert values(loaded_df, "file_name") == [
        ("a.csv",),
        ("b.json",),
        ("c.json",),
        ("d.csv",),
    ]
    assert set(values(loaded_df, "snapshot_date")) == {(date(2026, 3, 5),)}
    assert values(
        loading.read_loaded_files(spark, folder).drop("inbox_id", "modified_at")
    ) == [
        ("a.csv", "loaded", 1, 0),
        ("a.json", "twin", 0, 0),
        ("b.csv", "empty", 0, 0),
        ("b.json", "loaded", 1, 0),
        ("c.csv", "twin", 0, 0),
        ("c.json", "loaded", 1, 0),
        ("d.csv", "loaded", 1, 1),
        ("d.json", "rejected", 0, 1),
        ("e.log", "ignored", 0, 0),
    ]


def test_resubmitted_file_is_loaded_only_if_it_previously_yielded_no_rows(
    spark, folder
):
    loading.load_inbox(
        make_inbox_df(spark, {"a.csv": "text\nfirst", "b.csv": None}), folder
    )
    resubmitted = [
        (n, name, parse_utc("2026-03-06"), "text\nsecond")
        for n, name in enumerate(["a.csv", "b.csv"])
    ]
    loaded_df = loading.load_inbox(table(spark, "inbox_files", resubmitted), folder)
    assert values(loaded_df, "file_name", "text") == [
        ("a.csv", "first"),
        ("b.csv", "second"),
    ]


def test_sample_inbox_loads_json_only_as_csv_fallback(spark):
    tables_path = sample_tables_path("sf0.01")
    csv_rows = values(files.read_csv_snapshots(spark, tables_path))
    json_rows = values(files.read_json_snapshots(spark, tables_path))
    duplicate_json_files = {row[2].removesuffix(".csv") + ".json" for row in csv_rows}
    expected = csv_rows + [
        row for row in json_rows if row[2] not in duplicate_json_files
    ]
    assert_same_rows(
        values(files.load_snapshot_inbox(spark, tables_path).drop("snapshot_date")),
        expected,
    )
    report_rows = values(
        files.inbox_load_report(spark, tables_path).filter("status = 'loaded'"),
        "file_name",
        "comments",
    )
    assert dict(report_rows) == Counter(row[2] for row in expected)


def test_exports_round_trip(spark, folder):
    texts = [None, "é" * 50_000, *generate_edge_case_texts(3000)]
    raw_df = raw_comments(
        spark, *({"text": text, "author": text, "view_count": 2**40} for text in texts)
    )
    json_df = formats.read_json_lines(
        spark, loading.export_json(raw_df, folder), SCHEMAS["raw_comments"]
    )
    assert values(json_df) == values(raw_df)
    csv_df = formats.read_csv(
        spark, loading.export_csv(raw_df, folder), SCHEMAS["raw_comments"]
    )
    assert values(csv_df) == values(raw_df.replace("", None))


def test_import_folder_creates_source_tables(spark, tmp_path, folder):
    contents = {
        "comments_a b_20260301_120000.csv": "\N{ZERO WIDTH NO-BREAK SPACE}video_id,text\nv,new\n,lost\n".encode(),
        "old/100%.csv": b'text,video_id,view_count\n"a\nb",w,5\nc,w,6\n',
        "old/binary.csv": b"\xff\xfe",
    }
    for age, (name, content) in enumerate(contents.items()):
        path = tmp_path / "raw files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, 1000 - age))
    loading.import_folder(spark, str(tmp_path / "raw files"), folder)
    files_df = read_table(spark, folder, "snapshot_files")
    assert [path for _, path in values(files_df, "file_id", "file_path")] == list(
        contents
    )[::-1]
    rows = values(
        read_table(spark, folder, "raw_comments"),
        "row_id",
        "file_id",
        "text",
        "view_count",
    )
    assert [row[1:] for row in rows] == [(2, "a\nb", 5), (2, "c", 6), (3, "new", None)]
    rejected_df = spark.read.parquet(f"{folder}/rejected_records.parquet")
    assert values(rejected_df, "problem") == [("no video",), ("unreadable file",)]
    with pytest.raises(FileNotFoundError):
        folders.list_files(spark, str(tmp_path / "absent"))


def test_empty_and_hidden_files_are_read(spark, tmp_path):
    contents = {"a.csv": "text\na", "empty.csv": "", "_b.csv": "text\nb"}
    for name, text in contents.items():
        (tmp_path / name).write_text(text)
    assert (
        dict(values(folders.read_files(spark, str(tmp_path)), "file_name", "file_text"))
        == contents
    )


def test_latest_files_pushes_down_file_id_filter(spark):
    plan = get_physical_plan(files.latest_files(spark, sample_tables_path("sf0.01")))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(file_id", plan)


def test_selects_latest_file_for_each_rule(spark):
    rows = [
        (1, "comments_z_20260301_000000.csv", parse_utc("2026-03-01")),
        (2, "comments_a b_20260302_000000.csv", parse_utc("2026-03-02")),
        (3, "comments_a_b_20260302_000000.csv", parse_utc("2026-03-01")),
        (4, "export.csv", parse_utc("2026-03-02")),
        (5, "old/comments_z_20270101_000000.csv", parse_utc("2027-01-01")),
        (6, "comments_zz_20270101_000000.CSV", parse_utc("2027-01-01")),
    ]
    latest_df = catalog.get_latest_files(table(spark, "snapshot_files", rows))
    assert values(latest_df, "chosen_by", "file_id") == [
        ("modified", 4),
        ("name", 1),
        ("stamp", 3),
    ]
    assert values(
        catalog.get_latest_files(table(spark, "snapshot_files", rows[3:])), "chosen_by"
    ) == [("modified",)]


def test_catalog_flags_recent_files_and_counts_rows(spark):
    as_of = parse_utc("2026-03-05T01:00")
    day_before = parse_utc("2026-03-04T01:00")
    rows = [
        (1, "b.csv", day_before),
        (2, "a/b.csv", day_before),
        (3, "c.csv", ARRIVAL_TIME),
    ]
    files_df = table(spark, "snapshot_files", rows)
    catalog_df = catalog.build_file_catalog(
        files_df, raw_comments(spark, {}, {}, {"file_id": 9}), as_of
    )
    assert values(catalog_df, "place", "caption", "is_recent", "comments") == [
        (1, "c.csv (2026-03-05 01:00)", True, 0),
        (2, "a/b.csv (2026-03-04 01:00)", False, 0),
        (3, "b.csv (2026-03-04 01:00)", False, 2),
    ]
    assert values(catalog.summarize_files_by_date(files_df, as_of))[0] == (
        date(2026, 3, 4),
        2,
        2,
        0,
        "a/b.csv",
    )
    assert values(catalog.compute_snapshot_totals(catalog_df.limit(0), as_of)) == [
        (0, 0, 0, None)
    ]
