"""Word frequencies of cleaned comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlake.functions.literals import is_in
from commentlake.functions.terms import words
from commentlake.operators.ranking import filter_top_n_candidates, top, top_n_per_group
from commentlake.sources.storage import materialize

# A frequent-items sketch of this size has a maximum error of 3.5 / 16,384 of the total word count.
TRACKED_WORDS = 10_000

_NUM_MERGE_GROUPS = 256
_ORDER_BY_FREQUENCY_THEN_FIRST_SEEN = "frequency DESC, first_seen"
_ORDER_BY_FREQUENCY_THEN_WORD = "frequency DESC, word"


def top_words(
    processed: DataFrame, limit: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent words, overall or per group, breaking ties by first occurrence."""
    # Pack row and position into one number, as min() over a struct would force a sort of all word occurrences.
    with_offsets = processed.selectExpr(
        *by, "cleaned_text", f"CAST(row_id AS decimal(19, 0)) * {2**31} AS row_start"
    )
    counts = (
        with_offsets.selectExpr(
            *by, "row_start", f"posexplode({words('cleaned_text')}) AS (position, word)"
        )
        .groupBy(*by, "word")
        .agg(
            F.expr("count(*) AS frequency"),
            F.expr("min(row_start + position) AS first_seen"),
        )
    )
    if by:
        ranked = top_n_per_group(counts, by, _ORDER_BY_FREQUENCY_THEN_FIRST_SEEN, limit)
    else:
        ranked = top(
            filter_top_n_candidates(counts, "frequency", limit),
            _ORDER_BY_FREQUENCY_THEN_FIRST_SEEN,
            limit,
        )
    return ranked.select(*by, "word", "place", "frequency")


def estimated_top_words(
    labelled: DataFrame, limit: int = 20, tracked: int = TRACKED_WORDS
) -> DataFrame:
    """Estimate the most frequent words per sentiment, using sketches whose size is independent of the vocabulary.

    A sketch only reports words above its error bound. Sentiments with too few such words fall back to exact counts.
    """
    occurrences = labelled.selectExpr(
        "sentiment", f"explode({words('cleaned_text')}) AS word"
    )
    # Each task builds one sketch per sentiment. Merge them in two stages so that no single task merges them all.
    partial_sketches = (
        occurrences.withColumn("group", F.spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("sentiment", "group")
        .agg(
            F.expr("count(*) AS words"),
            F.expr(f"approx_top_k_accumulate(word, {tracked}) AS sketch"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {limit}) AS leaders"
    )
    sketches = materialize(
        partial_sketches.groupBy("sentiment").agg(
            F.expr("sum(words) AS total_words"), top_k
        )
    )
    fallback_sentiments = [
        row.sentiment
        for row in sketches.filter(f"size(leaders) < {limit}")
        .select("sentiment")
        .collect()
    ]
    counts = sketches.filter(f"size(leaders) = {limit}").selectExpr(
        "sentiment", "total_words", "inline(leaders) AS (word, frequency)"
    )
    if fallback_sentiments:
        fallback_groups = occurrences.filter(
            is_in("sentiment", fallback_sentiments)
        ).groupBy("sentiment", "word")
        top_k = top_n_per_group(
            fallback_groups.agg(F.expr("count(*) AS frequency")),
            ["sentiment"],
            _ORDER_BY_FREQUENCY_THEN_WORD,
            limit,
        )
        counts = counts.unionByName(
            top_k.drop("place").join(sketches.drop("leaders"), "sentiment")
        )
    ranked = top_n_per_group(
        counts, ["sentiment"], _ORDER_BY_FREQUENCY_THEN_WORD, limit
    )
    return ranked.select("sentiment", "place", "word", "frequency", "total_words")
