"""Test substring deduplication against brute-force sliding-window counts."""

import random
import re
from collections import Counter

import pytest

from commentlake.llm.suffix_dedup import remove_repeated_strings
from tests.llm.support import collect_intact, make_documents_df, generate_text


def generate_rows_with_duplicates(width):
    """Generate rows with unaligned duplicates of about ``width`` bytes, periodic texts and a widely shared passage."""
    rng = random.Random(width)
    source_text = generate_text(3 * width, "stock")
    shared_passage = generate_text(width // 4, "common")

    def random_excerpt():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(width * 3 // 4, width * 3 // 2)]

    texts = [
        f"{random_excerpt()}{generate_text(rng.randint(0, 3), n)}{random_excerpt()}"
        for n in range(60)
    ]
    texts += [
        f"{generate_text(2, n)} {shared_passage} {generate_text(2, -n)}"
        for n in range(450)
    ]
    texts += [
        "".join(rng.choices("ab", k=1500)),
        "xy" * (width // 2) + "x",
        "z" * (width + 1),
        "w" * width,
        None,
        "",
    ]
    texts += [
        f"{random_excerpt()}{generate_text(n % 3 + 1, n % 7) * rng.randint(2, 120)}{random_excerpt()}"[
            n:
        ]
        for n in range(40)
    ]
    texts += [
        generate_text(200, "self") + "|" + generate_text(100, "self"),
        generate_text(50_000, "long") + shared_passage,
        *["v" * (width - 1)] * 2,
    ]
    return [
        *enumerate(texts),
        *[(900, generate_text(80, "twice"))] * 2,
        (900, generate_text(80, "once")),
        (None, generate_text(90, "twice")),
    ]


@pytest.mark.parametrize("width", [200, 17])
def test_removes_exactly_the_bytes_in_repeated_windows(spark, width):
    rows = generate_rows_with_duplicates(width)
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    result = collect_intact(
        remove_repeated_strings(make_documents_df(spark, rows), width)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        content = (row["text"] or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if counts[content[start : start + width]] > 1:
                removal_mask[start : start + width] = b"#" * width
        expected_spans = [match.span() for match in re.finditer(b"#+", removal_mask)]
        assert [tuple(span.values()) for span in row["removed_spans"]] == expected_spans
        assert row["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).collect() == []
