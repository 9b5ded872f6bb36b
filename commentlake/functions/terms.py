"""Unigram and bigram extraction from cleaned text."""

from collections.abc import Iterable

from commentlake.functions.literals import is_in

MIN_TERM_WORD_LENGTH = 2


def words(cleaned_text: str) -> str:
    """Split cleaned text on spaces, returning an empty array for null or empty input."""
    return f"array_remove(split(coalesce({cleaned_text}, ''), ' '), '')"


def terms(cleaned_text: str, stop_words: Iterable[str]) -> str:
    """Extract model terms: unigrams followed by bigrams, after removing short words and stop words."""
    predicate = (
        f"length(word) >= {MIN_TERM_WORD_LENGTH} AND NOT {is_in('word', stop_words)}"
    )
    unigrams = f"filter({words(cleaned_text)}, word -> {predicate})"
    bigrams = (
        "transform(slice(kept, 2, size(kept)), (word, i) -> concat(kept[i], ' ', word))"
    )
    # The single-element transform binds the unigrams to a variable so they are not recomputed for every bigram.
    return f"transform(array({unigrams}), kept -> concat(kept, {bigrams}))[0]"
