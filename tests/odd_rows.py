"""Add synthetic edge cases to the sample tables: extreme IDs and counts, boundary timestamps and malformed text."""

import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from commentlake.sources.tables import SCHEMAS, table_path
from tests.support import parse_utc

_FRAGMENTS = [
    *(
        "http",
        "www",
        "The",
        "videos",
        "GONNA",
        "good",
        "whatever",
        "null",
        "NA",
        "<b>",
        "&amp;",
        "lt;",
        "${x}",
        "\r\n",
    ),
    *"   \n\r\",\\<>'\x1c\x85İ😄\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{KELVIN SIGN}\N{ZERO WIDTH NO-BREAK SPACE}",
]
# The last two sort differently by code point and by UTF-16 code unit.
_VIDEOS = [
    "",
    " ",
    "a",
    "A",
    "null",
    "\N{FULLWIDTH TILDE}",
    "\N{MATHEMATICAL SCRIPT CAPITAL X}",
]
_TIMESTAMPS = [
    *("", "x", "2026-02-29T00:00:00", "2025-12-31T00:00:00", "2026-03-08T02:30:00"),
    *(
        "2026-04-10T23:59:59.999999Z",
        "2026-04-28T12:00:00Z",
        "2026-04-28T12:00:00.000001",
    ),
]
_RESPONSE_BODIES = [
    "[]",
    "null",
    "",
    '{"items": null}',
    '{"items": [null]} ',
    '{"items": [{}]}x',
    '{"nextPageToken": ""}',
]


def write_with_edge_case_rows(sample_dir: str, output_dir: Path) -> str:
    """Copy the source tables from ``sample_dir`` to ``output_dir``, adding edge-case rows."""
    edge_case_rows = _generate_edge_case_rows()
    for name in SCHEMAS:
        sample_table = pq.read_table(table_path(sample_dir, name))
        edge_case_table = pa.Table.from_pylist(
            [
                dict(zip(sample_table.column_names, row))
                for row in edge_case_rows.get(name, [])
            ],
            sample_table.schema,
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, sample_table]),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def _generate_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    timestamp = parse_utc("2026-03-08T02:30:00")
    choice = rng.choice

    def random_text():
        return (
            choice([None, ""])
            if rng.random() < 0.1
            else "".join(rng.choices(_FRAGMENTS, k=rng.randrange(1, 10)))
        )

    def random_comment():
        return (
            choice(_VIDEOS),
            random_text(),
            random_text(),
            choice([None, 0, 2**40]),
            choice(_TIMESTAMPS),
            choice(_TIMESTAMPS),
            choice([None, 2**62]),
        )

    search_results = [{"id": {"video_id": video_id}} for video_id in _VIDEOS * 2] + [
        None,
        {"id": None},
    ]
    runs = [("E", None), ("a.b/c: *", 0), ("UPDATE", 1), (" ", 2**31 - 1)]
    pages = [
        (n, *fetch_key, None, timestamp, choice(_RESPONSE_BODIES))
        for n, fetch_key in enumerate(product(range(len(runs)), _VIDEOS))
    ]
    return {
        "raw_comments": [
            (choice([-1, 1]) * (2**62 + n), choice([-5, 1, 2]), *random_comment())
            for n in range(600)
        ],
        "snapshot_files": [
            (n, f"{video_id}.csv", timestamp) for n, video_id in enumerate(_VIDEOS)
        ],
        "search_runs": [
            (run_id, keyword, timestamp, limit, search_results)
            for run_id, (keyword, limit) in enumerate(runs)
        ],
        "thread_pages": pages * 3,
        "statistics_pages": [
            (
                1,
                0,
                timestamp,
                [None, {"id": "a"}, {"id": "", "stats": {"view_count": "007"}}],
            )
        ]
        * 2,
        "typed_texts": [(n, timestamp, random_text()) for n in range(100)],
    }
