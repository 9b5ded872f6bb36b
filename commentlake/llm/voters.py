"""Lexicon- and regex-based labeling functions that vote on whether a text is toxic.

Lexicon entries are lowercase whole words, phrases or stems. A stem ends in ``*`` if more letters may follow it, and
in ``+`` if at least one must.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.llm import arrays
from commentlake.llm.frames import prepare_workers, store
from commentlake.llm.label_model import ABSTAIN, AGAINST, FOR

Lexicon = tuple[str, tuple[str, ...]]

# Common abusive terms, by category.
LEXICONS: tuple[Lexicon, ...] = (
    (
        "slights",
        (
            "cretin*",
            "dimwit*",
            "dumb",
            "dumbass*",
            "halfwit*",
            "idiot*",
            "imbecile*",
            "moron*",
            "stupid*",
        ),
    ),
    (
        "contempt",
        (
            "clown*",
            "coward*",
            "freak",
            "jerk",
            "loser",
            "losers",
            "pathetic",
            "useless",
            "worthless",
        ),
    ),
    (
        "disgust",
        (
            "disgusting",
            "filth*",
            "garbage",
            "repulsive",
            "scum*",
            "subhuman*",
            "trash",
            "vermin",
            "vile",
        ),
    ),
    (
        "profanity",
        (
            "asshole*",
            "bastard*",
            "bitch*",
            "bullshit*",
            "crap",
            "fuck*",
            "motherfuck*",
            "shit*",
            "wanker*",
        ),
    ),
    (
        "hostility",
        (
            "drop dead",
            "get lost",
            "go to hell",
            "hate you",
            "kill yourself",
            "screw you",
            "shut up",
        ),
    ),
    (
        "other languages",
        (
            "abruti*",
            "arschloch*",
            "connard*",
            "dummkopf*",
            "estúpid*",
            "gilipollas",
            "imbécil*",
        ),
    ),
)
# Regular expressions in RE2 syntax, matched against lowercased text.
PATTERNS = (
    (
        "name calling",
        r"\byou(?:'re| are) (?:such an? |nothing but |an? (?:total|complete|utter) )",
    ),
    (
        "threat",
        r"\bi(?:'ll| will|'m going to|'m gonna) (?:kill|hurt|beat|destroy|find) you\b",
    ),
    (
        "masked word",
        r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|id[1!]ot|m0r[0o]n|stup[1!]d)",
    ),
)

_STEM_LENGTHS = (5, 6, 7)
_MAX_MENTIONS_PER_TEXT = 3
_MIN_PRECISION = 0.8
_MIN_EVIDENCE = 0.55
_NUM_MINED_TIERS = 3
# Hits no denser than one per this many words are treated as incidental, unless their count is high.
_WORDS_PER_HIT = 200
_HIGH_HIT_COUNT = 5


@dataclass(frozen=True)
class LabelingFunctions:
    """A set of labeling functions defined by named lexicons and regex patterns."""

    lexicons: tuple[Lexicon, ...] = LEXICONS
    patterns: tuple[tuple[str, str], ...] = PATTERNS

    @property
    def names(self) -> list[str]:
        """The labeling function names, in vote order. The last two vote on the combined hits of all the others."""
        return [name for name, _ in (*self.lexicons, *self.patterns)] + [
            "number of hits",
            "density of hits",
        ]

    def count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's hit counts (one per lexicon and pattern, followed by the total) and its word count.

        The total counts each position once, however many lexicons match it, and the same word at most twice.
        """
        lowercase_texts = pc.utf8_lower(texts.fill_null(""))
        hits = np.zeros(
            (len(texts), len(self.lexicons) + len(self.patterns) + 1), np.int64
        )
        for row, text in enumerate(lowercase_texts.to_pylist()):
            matches = list(_find_lexicon_hits(self.lexicons, text))
            for _, lexicon_index in {
                (start, lexicon_index) for start, _, lexicon_index in matches
            }:
                hits[row, lexicon_index] += 1
            longest_matches = {start: text[start:end] for start, end, _ in matches}
            hits[row, -1] = sum(
                min(count, 2) for count in Counter(longest_matches.values()).values()
            )
        for column, (_, pattern) in enumerate(self.patterns, start=len(self.lexicons)):
            hits[:, column] = pc.count_substring_regex(
                lowercase_texts, pattern
            ).to_numpy()
            hits[:, -1] += hits[:, column]
        return hits, arrays.find_words(arrays.pack_texts(texts)).counts

    def vote(self, texts: pa.Array) -> list[np.ndarray]:
        """Return an array of votes for each text."""
        return list(votes_from_hits(*self.count_hits(texts)))


def votes_from_hits(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Convert :meth:`LabelingFunctions.count_hits` output to votes. Each lexicon and pattern uses only its own hits."""
    total_hits = hits[:, -1]
    count_votes = np.select([total_hits >= 2, total_hits == 0], [FOR, AGAINST], ABSTAIN)
    is_significant = (hits * _WORDS_PER_HIT > word_counts[:, None]) | (
        hits >= _HIGH_HIT_COUNT
    )
    votes = [
        np.where(is_significant[:, :-1], FOR, ABSTAIN),
        count_votes,
        np.where(is_significant[:, -1], FOR, AGAINST),
    ]
    return np.column_stack(votes).astype(np.int8)


def mine_lexicons(labeled_df: DataFrame) -> tuple[Lexicon, ...]:
    """Build lexicons of the words and stems that predict the ``toxic`` label, in any language.

    A term must occur in at least two toxic texts and rarely in clean ones, and its log-likelihood ratio must be large
    relative to the number of terms tested. Terms are grouped into tiers by that evidence, so that the label model can
    weight each tier separately. All qualifying terms are kept; their number is bounded by the input's vocabulary.
    """
    prepare_workers(labeled_df.sparkSession)
    schema = "term string, clean bigint, toxic bigint, texts bigint"
    partial_counts_df = labeled_df.select("text", "toxic").mapInArrow(
        _count_terms, schema
    )
    terms_df = store(
        partial_counts_df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in ("clean", "toxic", "texts"))
        )
    )
    num_terms, clean_total, toxic_total = terms_df.agg(
        F.count("*"), F.sum("clean"), F.sum("toxic")
    ).first()
    if not clean_total or not toxic_total:
        return ()

    base_rate = toxic_total / (clean_total + toxic_total)
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean_llr = F.coalesce(
        F.col("clean") * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    evidence = (F.col("toxic") * F.log(precision / base_rate) + clean_llr) / (
        _MIN_EVIDENCE * math.log(num_terms + 1)
    )
    selected_df = terms_df.filter(
        (F.col("texts") >= 2)
        & (precision >= max(_MIN_PRECISION, base_rate))
        & (evidence >= 1)
    )
    tier_col = F.least(F.floor(F.log(4.0, evidence)), F.lit(_NUM_MINED_TIERS - 1))
    lexicons = {}
    for term, tier in sorted(selected_df.select("term", tier_col).collect()):
        lexicons.setdefault(
            f"mined {'stems' if term.endswith('+') else 'words'} {tier + 1}", []
        ).append(term)
    return tuple((name, tuple(entries)) for name, entries in sorted(lexicons.items()))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word and stem's clean and toxic mentions (capped per text) and the toxic texts that contain it."""
    find_words = regex.compile(r"[\p{L}\p{M}]{2,}").findall
    for batch in batches:
        clean_counts = Counter()
        toxic_counts = Counter()
        toxic_doc_counts = Counter()
        for text, is_toxic in zip(
            pc.utf8_lower(batch["text"].fill_null("")).to_pylist(),
            batch["toxic"].to_pylist(),
        ):
            words = find_words(text)
            terms = Counter(
                words
                + [
                    word[:n] + "+"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) > n
                ]
            )
            mentions = toxic_counts if is_toxic else clean_counts
            for threshold in range(_MAX_MENTIONS_PER_TEXT):
                mentions.update(
                    [term for term, count in terms.items() if count > threshold]
                )
            if is_toxic:
                toxic_doc_counts.update(terms.keys())
        terms = list(clean_counts.keys() | toxic_counts.keys())
        counters = {
            "clean": clean_counts,
            "toxic": toxic_counts,
            "texts": toxic_doc_counts,
        }
        columns = {
            name: pa.array([counter.get(term, 0) for term in terms], pa.int64())
            for name, counter in counters.items()
        }
        yield pa.record_batch({"term": pa.array(terms, pa.string()), **columns})


def _find_lexicon_hits(
    lexicons: tuple[Lexicon, ...], text: str
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, lexicon_index)`` for matches that start a word and satisfy their wildcard, in end order."""
    automaton = _build_automaton(lexicons)
    for last_index, (length, entries) in automaton.iter(text) if len(automaton) else ():
        start = last_index + 1 - length
        if not text[start - 1 : start].isalpha():
            allowed_wildcards = "*", (
                "+" if text[last_index + 1 : last_index + 2].isalpha() else ""
            )
            yield from (
                (start, last_index + 1, lexicon_index)
                for lexicon_index, wildcard in entries
                if wildcard in allowed_wildcards
            )


@lru_cache(maxsize=2)
def _build_automaton(lexicons: tuple[Lexicon, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for lexicon_index, (_, entries) in enumerate(lexicons):
        for entry in entries:
            keyword = entry.rstrip("*+")
            _, existing_entries = automaton.get(keyword, (0, []))
            automaton.add_word(
                keyword,
                (
                    len(keyword),
                    [*existing_entries, (lexicon_index, entry[len(keyword) :])],
                ),
            )
    automaton.make_automaton()
    return automaton
