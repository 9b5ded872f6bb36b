"""Deduplicate, clean and label raw comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions import sentiment, text
from commentlake.functions.times import parse_time
from commentlake.lexicon import Lexicon
from commentlake.operators.dedup import deduplicate_by_text


def clean_comments(
    comments: DataFrame, lexicon: Lexicon, decode_html: bool = False
) -> DataFrame:
    """Add ``cleaned_text`` and drop the rows where it is empty.

    A single ``explode`` does both. A filter would be pushed down below the projection and clean every text twice.
    """
    with_plain_text = comments.selectExpr(
        "*", f"{text.decode_html('text') if decode_html else 'text'} AS _plain"
    )
    cleaned_expr = f"explode(array_remove(array({text.clean('_plain', lexicon)}), '')) AS cleaned_text"
    return with_plain_text.drop("cleaned_text").selectExpr(
        "* EXCEPT (_plain)", cleaned_expr
    )


def preprocess(
    raw: DataFrame,
    lexicon: Lexicon,
    within: Sequence[str] = (),
    order: str = "row_id",
    decode_html: bool = False,
) -> DataFrame:
    """Deduplicate by text, globally or ``within`` groups, then clean the text and drop rows where it is empty.

    Deduplication runs first to avoid cleaning the same text repeatedly.
    """
    return clean_comments(deduplicate_by_text(raw, within, order), lexicon, decode_html)


def add_sentiment_labels(processed: DataFrame) -> DataFrame:
    """Add the rule-based ``score`` and ``sentiment``, and parse ``published_at`` as a timestamp if it is a string."""
    columns = {"score": F.expr(sentiment.score("cleaned_text"))}
    if ("published_at", "string") in processed.dtypes:
        columns["published_at"] = F.expr(parse_time("published_at"))
    return processed.withColumns(columns).withColumn(
        "sentiment", F.expr(sentiment.score_to_label("score"))
    )


def count_dropped_rows(raw: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the rows that preprocessing loads, drops (by reason) and keeps for each snapshot."""
    text_counts = raw.groupBy("file_id", "text").agg(F.expr("count(*) AS copies"))
    flagged_texts = text_counts.selectExpr(
        "file_id",
        "copies",
        "text IS NULL AS is_null",
        f"{text.clean('text', lexicon)} != '' AS is_kept",
    )
    return flagged_texts.groupBy("file_id").agg(
        F.expr("sum(copies) AS loaded"),
        F.expr("sum(if(is_null, copies, 0)) AS null_text"),
        F.expr("sum(if(is_null, 0, copies - 1)) AS repeated_text"),
        F.expr("count_if(NOT is_null AND NOT is_kept) AS cleaned_empty"),
        F.expr("count_if(is_kept) AS kept"),
    )


def explain_tokens(comments: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per comment token with its position, its cleaning ``verdict``, and its lemma if it is kept."""
    return (
        comments.selectExpr(
            "row_id",
            f"posexplode({text.tokenize('text', lexicon)}) AS (position, token)",
        )
        .selectExpr(
            "row_id",
            "position + 1 AS token_no",
            "token",
            f"{text.classify_token('token', lexicon)} AS verdict",
        )
        .selectExpr(
            "*", f"if(verdict = 'kept', {text.lemma('token', lexicon)}, NULL) AS lemma"
        )
    )
