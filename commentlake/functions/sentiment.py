"""Rule-based sentiment classifier that labels text as good, bad or neutral by keyword matching."""

SENTIMENTS = ("bad", "good", "neutral")

# Keywords that increase and decrease the sentiment score.
POSITIVE_WORDS = ("good", "great", "love", "amazing", "nice", "best")
NEGATIVE_WORDS = ("bad", "hate", "terrible", "worst", "awful")


def score(text: str, whole_words: bool = False) -> str:
    """Count distinct positive minus distinct negative keywords in ``text``, ignoring case. Null scores 0.

    Keywords match as substrings, so both "loved" and "whatever" count. With ``whole_words``, only space-delimited
    words match.
    """
    delimiter, normalized_text = "", f"lower(coalesce({text}, ''))"
    if whole_words:
        delimiter, normalized_text = " ", f"concat(' ', {normalized_text}, ' ')"

    def count_matches(words: tuple[str, ...]) -> str:
        return " + ".join(
            f"int(contains({normalized_text}, '{delimiter}{word}{delimiter}'))"
            for word in words
        )

    return f"(({count_matches(POSITIVE_WORDS)}) - ({count_matches(NEGATIVE_WORDS)}))"


def score_to_label(score_expr: str) -> str:
    """Map a score to ``good`` if positive, ``bad`` if negative and ``neutral`` if zero."""
    return f"array('bad', 'neutral', 'good')[int(sign({score_expr})) + 1]"


def classify_sentiment(text: str, whole_words: bool = False) -> str:
    """Return the rule-based sentiment label for ``text``."""
    return score_to_label(score(text, whole_words))


def polarity(sentiment: str) -> str:
    """Map a sentiment label to 1 for good, 0 for neutral and -1 for bad."""
    return f"CASE {sentiment} WHEN 'good' THEN 1 WHEN 'neutral' THEN 0 WHEN 'bad' THEN -1 END"
