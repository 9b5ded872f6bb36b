"""Test that WARC archives round-trip their pages and conform to the format specification."""

import hashlib
import struct
from pathlib import Path

import pytest
import zstandard

from commentlake.llm import warc, warc_records
from commentlake.llm.tables import read_corpus_table
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_same_rows, sample_tables_path, values

SCHEMA = "page_id bigint, url string, html string"
COPIED = f"<p>{generate_text(80, 'copied')}</p>"
SMALL = "é" * 49
# Synthetic pages, including one that attempts header injection through its URL and payload.
PAGES = [
    *(
        (n, f"http://example.org/{n}", f"<html>{generate_text(200, n)}</html>")
        for n in range(20)
    ),
    *((n, f"http://example.org/{n}", COPIED) for n in range(400, 99, -1)),
    *(
        (n, None, html)
        for n, html in enumerate(
            [None, "", SMALL, SMALL, SMALL + "é", SMALL + "é"], start=30
        )
    ),
    (40, "http://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n\0"),
    (41, "http://example.org/long", generate_text(150_000, "long")),
    (100, "http://example.org/100", COPIED),
    (101, "http://example.org/101", COPIED),
    (None, "http://example.org/no-id", COPIED),
]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("crawl") / "archives")
    warc.write_archives(
        make_documents_df(spark, PAGES, SCHEMA), archive_dir, archive_bytes=60_000
    )
    return archive_dir


def test_writes_one_record_per_page(spark, archives):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        refers_to = (
            canonical_id
            if len(payload) >= 100 and page_id not in (canonical_id, None)
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_same_rows(values(warc.read_archives(spark, archives), *columns), expected)


def test_all_pages_are_restored(spark, archives):
    expected = [
        (n, url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"), html or "")
        for n, url, html in PAGES
    ]
    assert_same_rows(
        values(warc.restore_pages(warc.read_archives(spark, archives))), expected
    )


def test_record_is_readable_by_offset_with_only_the_leading_dictionary(spark, archives):
    records = warc.read_archives(spark, archives).filter("page_id < 20").collect()
    assert len(list(Path(archives).glob("*.warc.zst"))) > 1
    for record in records:
        content = Path(record.archive.removeprefix("file:")).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[record.offset : record.offset + record.length]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frame).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressed = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            record.payload + b"\r\n\r\n"
        )
        assert len(frame) < len(zstandard.compress(decompressed))
        with pytest.raises(ValueError, match="ends inside"):
            list(
                warc_records.read_archive(content[: record.offset + record.length - 3])
            )


def test_dictionary_trained_on_a_tenth_of_pages_improves_overall_compression(
    spark, folder
):
    warc.write_archives(
        read_corpus_table(spark, sample_tables_path("sf0.1"), "pages"),
        folder,
        dictionary_records=250,
    )
    records = values(
        warc.read_archives(spark, folder), "length", "payload", "payload_digest"
    )
    capture = warc_records.Capture(1, "http://example.org/")
    uncompressed = [
        warc_records.build_response_record(capture, *record[1:], "2026-01-01T00:00:00Z")
        for record in records
    ]
    assert sum(length for length, *_ in records) < 0.9 * sum(
        len(zstandard.compress(record)) for record in uncompressed
    )


@pytest.mark.parametrize("pages", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_fields(spark, folder, pages):
    warc.write_archives(make_documents_df(spark, pages, SCHEMA), folder)
    assert warc.read_archives(spark, folder).count() == len(pages)
