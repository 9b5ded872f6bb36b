"""Job that derives a table of noun lemmas from the comment vocabulary."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions import text
from commentlake.functions.literals import lookup
from commentlake.functions.nouns import lemmatize_noun
from commentlake.lexicon import Lexicon
from commentlake.plans.reports import Report, publish_report
from commentlake.sources import storage

log = logging.getLogger(__name__)


@storage.temporary_tables()
def derive_lemmas(comments: DataFrame, lexicon: Lexicon, root: str) -> Report:
    """Write the ``words`` retained by cleaning, with their ``occurrences`` and rule-based ``lemma``.

    Words that differ from their lemma also go to ``noun_lemmas.parquet``, for review and use in a lexicon folder. The
    lexicon's own lemmas appear as ``listed_lemma`` but never affect the result. ``errors`` reports, weighted by
    occurrences, the fraction of listed words that get a different lemma and the fraction of unlisted words that change.
    """
    tokens = comments.selectExpr(f"explode({text.tokenize('text', lexicon)}) AS word")
    valid_tokens = tokens.filter(f"{text.classify_token('word', lexicon)} = 'kept'")
    word_counts = valid_tokens.groupBy("word").agg(F.expr("count(*) AS occurrences"))
    lexicon_lemma = f"{lookup('word', lexicon.lemmas, 'string')} AS listed_lemma"
    words = storage.materialize(
        word_counts.selectExpr("*", f"{lemmatize_noun('word')} AS lemma", lexicon_lemma)
    )

    def error_rate_sql(error_condition: str, row_filter: str) -> str:
        return f"try_divide(sum(if({row_filter} AND {error_condition}, occurrences, 0)), sum(if({row_filter}, occurrences, 0)))"

    error_rates = words.selectExpr(
        f"{error_rate_sql('lemma != listed_lemma', 'listed_lemma IS NOT NULL')} AS listed_differing",
        f"{error_rate_sql('lemma != word', 'listed_lemma IS NULL')} AS unlisted_changed",
    )
    noun_lemmas = words.filter("lemma != word").select("word", "lemma")
    tables = {"words": words, "noun_lemmas.parquet": noun_lemmas, "errors": error_rates}
    report = publish_report(words.sparkSession, root, tables)
    log.info("Shares of occurrences: %s", report["errors"].first().asDict())
    return report
