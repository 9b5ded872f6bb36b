"""Groups spelling variants in a corpus under their most frequent forms.

Each split of a word is encoded as a pair of integers: its prefix's node in the trie of all words, and its suffix's node
in the trie of all reversed words. Two words are at edit distance 1 if and only if they share a pair when one or both
skip a letter at the split. Words that share a pair are all neighbours, and there are at most the alphabet size plus one
of them, so they are counted and ranked as a group without any pairwise comparison.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlake.llm.frames import store, stores_result
from commentlake.llm.trie_nodes import with_trie_path
from commentlake.operators.ranking import add_row_numbers

# Regex character class for the ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"


def extract_word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for each maximal run of ``letters`` in each full ``text``, lowercasing only A-Z.

    Runs shorter than ``min_length`` are dropped. Null and empty texts produce no rows, duplicate rows are not
    deduplicated, and other columns are ignored.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{letters}{{{min_length:d},}}+"), 0)
    lowercase_expr = f"""
        CASE WHEN octet_length(run) = length(run) THEN lower(run)
             WHEN run RLIKE '[A-Z]' THEN translate(run, '{ascii_uppercase}', '{ascii_lowercase}')
             ELSE run END"""
    return documents.select("doc_id", F.explode(runs).alias("run")).selectExpr(
        "doc_id", f"{lowercase_expr} AS word"
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Count each non-null ``word`` as ``n``, requiring ``min_length`` code points and ``min_count`` occurrences."""
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate prevents pushdown of the length filter below the aggregation, which would compute the word twice.
    return word_counts.filter(
        F.least(
            F.col("n") - min_count, F.coalesce(F.length("word") - min_length, F.lit(-1))
        )
        >= 0
    )


@stores_result
def group_spellings(words: DataFrame, min_ratio: float = 2) -> DataFrame:
    """Return each ``word`` with its count ``n``, preferred ``form``, form count ``form_n``, ``root`` and ``n_near``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is a word's
    neighbour count. Its form is its most frequent neighbour, with ties broken by code point order, provided that
    neighbour is at least ``min_ratio`` times as frequent as the word; otherwise it is null. The root is the last word
    in the chain of forms, or the word itself if it has no form.

    Rows with a null word or without a positive count are dropped, counts of duplicate words are summed, and other
    columns are ignored. Cost is linear in word length, with no length limit. Empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so min_ratio must be above 1"
        )
    valid_words = words.filter("word IS NOT NULL AND n > 0")
    word_counts = valid_words.groupBy(F.make_valid_utf8("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    ranked = add_row_numbers(store(word_counts), "n DESC, word", rank="rank")
    form_lookup = ranked.selectExpr("rank AS commonest", "word AS form", "n AS form_n")
    candidates = ranked.join(
        _aggregate_neighbours(ranked).join(form_lookup, "commonest"), "rank", "left"
    )
    is_variant = F.col("form_n") >= min_ratio * F.col("n")
    form_columns = (
        F.when(is_variant, F.col(name)).alias(name) for name in ("form", "form_n")
    )
    with_roots = _propagate_roots(
        store(
            candidates.select(
                "word",
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                *form_columns,
            )
        )
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _build_split_node_pairs(ranked: DataFrame) -> DataFrame:
    """Return the ``head`` and ``tail`` trie nodes of every word split, with and without a ``skipped`` letter between.

    A split is dropped if its prefix or its suffix is not shared with another word. Deleting any letter in a run of
    identical letters gives the same shorter word, so ``shortens`` is set only for the first letter of the run.
    """
    prefix_paths = store(
        with_trie_path(ranked.select("word", "rank"), F.col("word"), "heads")
    )
    paths = with_trie_path(prefix_paths, F.reverse("word"), "tails").selectExpr(
        "*",
        "split(word, '') AS letters",
        "length(word) AS size",
        "greatest(length(word) - size(tails), 0) AS first",
    )
    splits = paths.filter("first < size(heads)").selectExpr(
        "*", "explode(sequence(first, size(heads) - 1)) AS cut"
    )
    pairs = splits.selectExpr("*", "explode(array(0, 1)) AS skipped").selectExpr(
        "rank",
        "heads[cut] AS head",
        "get(tails, size - cut - skipped) AS tail",
        "skipped",
        "int(skipped = 1 AND (cut = 0 OR get(letters, cut) != get(letters, cut - 1))) AS shortens",
    )
    return pairs.filter("tail IS NOT NULL")


def _aggregate_neighbours(ranked: DataFrame) -> DataFrame:
    """Return the ``rank`` and neighbour count ``n_near`` of each word that has neighbours.

    ``commonest`` is the rank of the most frequent word among the word itself and its neighbours.
    """
    pair_window = Window.partitionBy("head", "tail")
    aggregates = {
        "members": F.count("*"),
        "longer": F.sum("skipped"),
        "shortened": F.sum("shortens"),
        "commonest": F.min("rank"),
    }
    pair_stats = _build_split_node_pairs(ranked).withColumns(
        {name: agg.over(pair_window) for name, agg in aggregates.items()}
    )
    neighbour_count = F.expr(
        "sum(if(skipped = 1, longer - 1 + shortens * (members - longer), shortened)) AS n_near"
    )
    return (
        pair_stats.filter("members > 1")
        .groupBy("rank")
        .agg(neighbour_count, F.min("commonest").alias("commonest"))
    )


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Propagate each ``root`` from forms to their variants, one level per iteration.

    A form's variants are limited to its neighbours, so there are no hot join keys even if most words share one root.
    Counts fall by a constant factor at each level, so the number of iterations is logarithmic in the maximum count.
    """
    unresolved = words.filter("form IS NOT NULL")
    levels = [words.filter("form IS NULL").withColumn("root", F.col("word"))]
    while not unresolved.isEmpty():
        joined = store(
            unresolved.join(
                levels[-1].selectExpr("word AS form", "root"), "form", "left"
            )
        )
        unresolved = joined.filter("root IS NULL").drop("root")
        levels.append(joined.filter("root IS NOT NULL"))
    return reduce(lambda acc, level: acc.unionByName(level), levels)
