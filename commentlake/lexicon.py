"""Word lists and emoji ranges that configure text cleaning and feature extraction."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from commentlake.functions.nouns import lemmatize_noun
from commentlake.sources.storage import exists
from commentlake.sources.tables import table_path

# The lexicon is embedded in query plans. Its size depends on the language, not on the number of comments.
MAX_ENTRIES = 500_000

# All three tables are read in one scan with a combined schema; columns missing from a table are null.
_TABLES = ("stop_words", "noun_lemmas", "emoji_ranges")
_ENTRY_SCHEMA = (
    "word string, list_name string, lemma string, first_code bigint, last_code bigint"
)

# Common English function words of three or more letters. Cleaning drops shorter words anyway.
_ENGLISH_STOP_WORDS = """
    about above after again against ain all and any are aren because been before being below between both but can
    couldn did didn does doesn doing don down during each few for from further had hadn has hasn have haven having her
    here hers herself him himself his how into isn its itself just mightn more most mustn myself needn nor not now off
    once only other our ours ourselves out over own same shan she should shouldn some such than that the their theirs
    them themselves then there these they this those through too under until very was wasn were weren what when where
    which while who whom why will with won wouldn you your yours yourself yourselves"""

# Unicode blocks covering nearly all emoji, plus the zero-width joiner, variation selectors and tags used in sequences.
_EMOJI_BLOCKS = (
    (0x200D, 0x200D),
    (0x2600, 0x27BF),
    (0x2B00, 0x2BFF),
    (0xFE0E, 0xFE0F),
    (0x1F000, 0x1FAFF),
    (0xE0020, 0xE007F),
)


@dataclass(frozen=True)
class Lexicon:
    """Stop words for cleaning and feature extraction, noun lemmas, and inclusive emoji code point ranges.

    If ``derives_lemmas`` is set, nouns missing from ``lemmas`` fall back to rule-based English lemmatization.
    """

    cleaning_stop_words: frozenset[str] = frozenset()
    feature_stop_words: frozenset[str] = frozenset()
    lemmas: Mapping[str, str] = field(default_factory=dict)
    emoji_ranges: tuple[tuple[int, int], ...] = ()
    derives_lemmas: bool = False

    def cleaning_digest(self) -> str:
        """Return a SHA-256 digest of the entries that affect cleaning, for comparing lexicons."""
        entries = [
            sorted(self.cleaning_stop_words),
            sorted(self.lemmas.items()),
            sorted(self.emoji_ranges),
        ]
        entries += [lemmatize_noun("word")] * self.derives_lemmas
        return hashlib.sha256(json.dumps(entries).encode()).hexdigest()


# Default lexicon for use without lexicon tables.
BASIC_ENGLISH = Lexicon(
    frozenset(_ENGLISH_STOP_WORDS.split()),
    emoji_ranges=_EMOJI_BLOCKS,
    derives_lemmas=True,
)


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Load ``stop_words``, ``emoji_ranges`` and ``noun_lemmas``. Use rule-based lemmas if ``noun_lemmas`` is missing."""
    has_lemmas = exists(spark, table_path(folder, "noun_lemmas"))
    paths = [
        table_path(folder, name)
        for name in _TABLES
        if has_lemmas or name != "noun_lemmas"
    ]
    entries_df = spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
    entries = entries_df.coalesce(1).take(MAX_ENTRIES + 1)
    if len(entries) > MAX_ENTRIES:
        raise ValueError(
            f"The lexicon in {folder} has more than {MAX_ENTRIES:,} entries"
        )
    return Lexicon(
        cleaning_stop_words=frozenset(
            row.word for row in entries if row.list_name == "cleaning"
        ),
        feature_stop_words=frozenset(
            row.word for row in entries if row.list_name == "features"
        ),
        lemmas={row.word: row.lemma for row in entries if row.lemma is not None},
        emoji_ranges=tuple(
            sorted(
                (row.first_code, row.last_code)
                for row in entries
                if row.first_code is not None
            )
        ),
        derives_lemmas=not has_lemmas,
    )
