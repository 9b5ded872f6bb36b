"""Tests for term counts, the vocabulary, TF-IDF weights and the train/test split on small synthetic datasets."""

import math

import pytest
from commentlake.ml.vocabulary import Vocabulary, count_terms, build_vocabulary
from commentlake.queries import features
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    sample_tables_path,
    values,
)


def make_texts_df(spark, *texts):
    rows = [(n, text, n, None) for n, text in enumerate(texts, start=1)]
    return make_df(
        spark,
        rows,
        "row_id bigint, cleaned_text string, like_count bigint, view_count bigint",
    )


def make_labeled_df(spark, num_good, num_bad, num_neutral):
    label_expr = f"CASE WHEN id < {num_good} THEN 'good' WHEN id < {num_good + num_bad} THEN 'bad' ELSE 'neutral' END"
    return spark.range(num_good + num_bad + num_neutral).selectExpr(
        "id AS row_id", f"{label_expr} AS sentiment"
    )


def test_counts_overlapping_bigrams_without_shuffle(spark):
    counts_df = count_terms(
        make_texts_df(spark, "fix fix very fix", "very", None), {"very"}
    )
    assert values(counts_df) == [(1, "fix", 1, 3), (1, "fix fix", 2, 2)]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_vocabulary_breaks_ties_by_term_and_counts_empty_documents_in_idf(spark):
    vocab_df = build_vocabulary(
        make_texts_df(spark, "zz zz", "bb", "aa", "very"), {"very"}, size=2
    )
    assert_same_rows(
        values(vocab_df),
        [("aa", 0, 1, 1, math.log(5 / 2) + 1), ("zz", 1, 2, 1, math.log(5 / 2) + 1)],
    )


def test_weights_are_l2_normalized_over_vocabulary_terms_only(spark):
    weights_df = Vocabulary(["aa", "aa bb"], [1.5, 4.0], []).weights(
        make_texts_df(spark, "aa aa bb", "cc"), "row_id"
    )
    assert_same_rows(values(weights_df), [(1, "aa", 0, 0.6), (1, "aa bb", 1, 0.8)])
    assert "Exchange" not in get_physical_plan(
        weights_df
    ) and "Python" not in get_physical_plan(weights_df)


def test_stratified_split_sizes_match_training_summary(spark):
    tables_path = sample_tables_path("sf0.01")
    summary = features.training_summary(spark, tables_path).first()
    sizes = values(
        features.stratified_split(spark, tables_path).groupBy("subset").count()
    )
    assert sizes == [("test", summary.test_size), ("train", summary.train_size)]
