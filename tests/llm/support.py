"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Passthrough columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = {
    name: f"own {name}"
    for name in (
        "document",
        "text_hash",
        "spans",
        "chains",
        "leader",
        "unit",
        "id",
        "a.b",
    )
}

_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "tan", "vo", "wü", "zed", "bri", "no", "pa")


def generate_words(num_words: int, seed: object) -> list[str]:
    """Generate synthetic words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    """Generate a synthetic text of ``num_words`` words."""
    return " ".join(generate_words(num_words, seed))


def replace_words(text: str, positions: Iterable[int], mark: str = "x") -> str:
    """Replace the word at each of ``positions`` with ``mark`` followed by its position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    """Split ``text`` on ASCII whitespace into UTF-8 encoded words."""
    return (text or "").encode().split()


def shingles_of(text: str | None) -> set[tuple]:
    """Return the ASCII-lowercased five-word shingles of ``text``. A shorter, non-blank text is a single shingle."""
    words = [word.lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``."""
    return make_df(spark, rows, schema).withColumns(
        {name: F.lit(value) for name, value in CONFLICTING_COLUMNS.items()}
    )


def collect_intact(result: DataFrame) -> list[dict]:
    """Collect ``result`` as dicts, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = result.toArrow().to_pylist()
    assert all(
        row[name] == value
        for row in rows
        for name, value in CONFLICTING_COLUMNS.items()
    )
    return rows
