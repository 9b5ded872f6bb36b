"""Test the output columns of the built-in queries against reference implementations. All rows are synthetic."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from commentlake.llm import queries
from commentlake.llm.mixing import account_for_mix
from commentlake.llm.near_duplicates import group_near_duplicates
from commentlake.llm.repetition import check_repetition
from commentlake.llm.tables import SCHEMAS
from commentlake.sources.tables import table_path
from tests.llm.support import (
    make_documents_df,
    replace_words,
    generate_text,
    shingles_of,
    split_words,
)
from tests.support import make_df, values

TEXTS = [
    generate_text(200, 0),
    None,
    "",
    generate_text(200, 0),
    replace_words(generate_text(200, 0), [90]),
    "a b c d e #\n" * 4,
    generate_text(30_000, 1),
]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    rows_by_table = {
        "documents": [
            (n, text, None, "ab"[n % 2], None) for n, text in enumerate(TEXTS)
        ],
        "pages": [
            (n, f"https://example.org/{n}", text) for n, text in enumerate(TEXTS)
        ],
    }
    for name in rows_by_table:
        make_df(spark, rows_by_table[name], SCHEMAS[name]).write.parquet(
            table_path(corpus_dir, name)
        )
    return corpus_dir


def test_warc_round_trip(spark, tables):
    payloads = [(text or "").encode() for text in TEXTS]
    record_fields = [
        ("revisit", 0) if n == 3 else ("response", None) for n in range(len(TEXTS))
    ]
    expected = [
        (n, len(payload), sha256(payload), *record_fields[n])
        for n, payload in enumerate(payloads)
    ]
    assert values(queries.warc_round_trip(spark, tables).drop("url")) == expected


def test_repetition_rules(spark, tables):
    columns = (
        "doc_id",
        "n_words",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    actual = values(queries.repetition_rules(spark, tables), *columns)
    assert actual[:2] == [(0, 200, 0, 0, 0, False, True), (1, 0, 0, 0, 0, True, False)]
    assert actual[5] == (5, 24, 4, 3, 24, True, False)


def test_source_mix(spark, tables):
    sizes = [len(split_words(text)) for text in TEXTS]
    totals = sum(sizes[::2]), sum(sizes[1::2])
    targets = sum(sizes) - 3 * totals[1], 3 * totals[1]
    actual = values(
        queries.source_mix(spark, tables),
        "doc_id",
        "size",
        "source_size",
        "round(target)",
        "taken",
    )
    assert [row[:4] for row in actual] == [
        (n, size, totals[n % 2], targets[n % 2]) for n, size in enumerate(sizes)
    ]
    assert [row[4] for row in actual[1::2]] == [
        3 * size for size in sizes[1::2]
    ] and actual[6][4] == sizes[6]


def test_near_dedup(spark, tables):
    expected = [
        (n, len(shingles_of(text)), 0 if n in (3, 4) else n, n not in (3, 4))
        for n, text in enumerate(TEXTS)
    ]
    assert values(queries.near_dedup(spark, tables)) == expected


def test_suffix_array_dedup(spark, tables):
    contents = [(text or "").encode() for text in TEXTS]
    expected = []
    counts = Counter(
        content[n : n + 200] for content in contents for n in range(len(content) - 199)
    )
    for doc_id, content in enumerate(contents):
        removed = {
            n + offset
            for n in range(len(content))
            if counts[content[n : n + 200]] > 1
            for offset in range(200)
        }
        kept_bytes = bytes(byte for n, byte in enumerate(content) if n not in removed)
        expected.append(
            (
                doc_id,
                len(content),
                len(removed),
                sum(n - 1 not in removed for n in removed),
                sha256(kept_bytes),
            )
        )
    assert values(queries.suffix_array_dedup(spark, tables)) == expected


def test_near_dedup_and_mix_handle_empty_input(spark):
    empty_df = make_documents_df(spark, [], SCHEMAS["documents"])
    assert (
        group_near_duplicates(empty_df).collect()
        == account_for_mix(empty_df, queries.STANDARD_MIX).collect()
        == []
    )


@pytest.mark.parametrize("operator", [check_repetition, group_near_duplicates])
def test_output_column_overwrites_existing_column(spark, operator):
    result_df = operator(
        make_documents_df(spark, [(1, TEXTS[0])]).withColumn("kept", F.lit("own"))
    )
    assert result_df.columns.count("kept") == 1 and values(result_df, "kept") == [
        (True,)
    ]
