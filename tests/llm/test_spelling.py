"""Test trie node IDs against their prefixes, and spelling groups against an all-pairs comparison of synthetic words."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from commentlake.llm.spelling import (
    count_words,
    group_spellings,
    extract_word_occurrences,
)
from commentlake.llm.trie_nodes import with_trie_path
from commentlake.session import setting
from tests.llm.support import make_documents_df
from tests.support import make_df, values

WORD_COUNT_SCHEMA = "word string, n bigint"


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter != longer
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_spelling_groups(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w in sorted(counts)
    ]


def generate_word_counts(num_samples):
    rng = random.Random(0)
    return {
        "".join(rng.choices("aabé😢", k=rng.randint(0, 8))): 2 ** rng.randint(0, 9)
        for _ in range(num_samples)
    }


def test_prefixes_map_one_to_one_to_nodes_across_tasks_and_batches(spark):
    words_df = make_df(spark, generate_word_counts(3000).items(), WORD_COUNT_SCHEMA)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        paths = dict(
            values(with_trie_path(words_df, F.col("word"), "path"), "word", "path")
        )
    prefix_nodes = {
        (word[:depth], node)
        for word, path in paths.items()
        for depth, node in enumerate(path)
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )
    for pair in zip(sorted(paths), sorted(paths)[1:]):
        assert min(len(paths[word]) for word in pair) > len(commonprefix(pair))


def test_groups_match_all_pairs_reference(spark):
    counts = generate_word_counts(1500) | {
        "x" * 20_000: 1,
        "x" * 20_001: 2,
        "x" * 9_000 + "y" + "x" * 11_000: 4,
    }
    assert values(
        group_spellings(make_df(spark, counts.items(), WORD_COUNT_SCHEMA))
    ) == reference_spelling_groups(counts)


def test_handles_ties_duplicates_nulls_and_extra_columns(spark):
    rows = [
        ("cart", 4),
        ("card", 3),
        ("card", 1),
        ("carp", 2),
        (None, 9),
        ("care", None),
        ("cars", 0),
    ]
    words_df = make_df(spark, rows, WORD_COUNT_SCHEMA).withColumns(
        {name: F.lit("own") for name in ("rank", "form", "root", "heads")}
    )
    assert values(group_spellings(words_df)) == [
        ("card", None, "card", 4, 2, None),
        ("carp", "card", "card", 2, 2, 4),
        ("cart", None, "cart", 4, 2, None),
    ]


def test_tokenizes_on_non_letters_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE, École3école naïve Āabcde abcd"),
        (2, None),
        (3, ""),
        *[(None, "Naïve " + "z" * 50_000)] * 2,
    ]
    counts_df = count_words(
        extract_word_occurrences(make_documents_df(spark, rows)),
        min_length=5,
        min_count=1,
    )
    assert dict(values(counts_df)) == {
        "École": 2,
        "école": 1,
        "naïve": 3,
        "abcde": 1,
        "z" * 50_000: 2,
    }
    assert values(
        count_words(
            extract_word_occurrences(make_documents_df(spark, rows), min_length=5)
        )
    ) == [("naïve", 3)]


def test_empty_input_returns_no_words(spark):
    assert (
        values(
            group_spellings(
                count_words(extract_word_occurrences(make_documents_df(spark, [])))
            )
        )
        == []
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(make_df(spark, [], WORD_COUNT_SCHEMA), min_ratio=1)
