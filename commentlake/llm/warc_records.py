"""Builds and parses WARC 1.1 records, and reads archives in the Zstandard format specified by the IIPC.

An archive starts with a skippable frame that holds its dictionary. Each record follows in its own frame, so it can be
read from its offset without decompressing the preceding records.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

import zstandard

DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14


class Capture(NamedTuple):
    """The ID and URL of the page captured in a record."""

    page_id: int | None
    url: str | None


def build_response_record(
    capture: Capture, payload: bytes, digest: str, date: str
) -> bytes:
    """Build a response record containing the page's payload."""
    return _build_page_record(
        "response",
        capture,
        digest,
        date,
        {},
        _build_http_header(len(payload)) + payload,
    )


def build_revisit_record(
    capture: Capture, original: Capture, payload_bytes: int, digest: str, date: str
) -> bytes:
    """Build a revisit record for a page whose payload is stored in the response record of ``original``."""
    reference_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(*original, digest, date),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_page_record(
        "revisit",
        capture,
        digest,
        date,
        reference_fields,
        _build_http_header(payload_bytes),
    )


def parse_record(record: bytes) -> dict:
    """Parse a page record into its fields, verifying a response's payload against its digest."""
    header, _, body = record.partition(_BLANK_LINE)
    fields = _fields(header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload": payload if is_response else None,
        "payload_bytes": int(_fields(http_header)["Content-Length"]),
        "payload_digest": digest,
    }


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a frame that Zstandard decoders skip."""
    return struct.pack("<II", magic, len(content)) + content


def read_archive(archive: bytes | memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield each record's frame offset, frame length and decompressed bytes. A corrupt archive raises an error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        if magic == DICTIONARY_FRAME_MAGIC:
            dictionary = zstandard.decompress(archive[offset + 8 : offset + 8 + size])
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        if magic in SKIPPABLE_FRAME_MAGIC_RANGE:
            offset += 8 + size
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        end = offset
        while not frame_decoder.eof:
            if end == len(archive):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            parts.append(
                frame_decoder.decompress(
                    chunk := archive[end : end + _READ_CHUNK_BYTES]
                )
            )
            end += len(chunk) - len(frame_decoder.unused_data)
        yield offset, end - offset, b"".join(parts)
        offset = end


def _build_page_record(
    record_type: str,
    capture: Capture,
    digest: str,
    date: str,
    extra_fields: Mapping,
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(*capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture.page_id,
        **extra_fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1", header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def _make_record_id(*key_parts) -> str:
    """Derive a deterministic ID from the content, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URL
    )


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
