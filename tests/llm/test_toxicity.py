"""Test the label model on simulated labeling functions, and the classifier's accuracy on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from commentlake.llm import queries
from commentlake.llm.label_model import UNLABELLED, fit_label_model
from commentlake.llm.tables import read_corpus_table
from commentlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from commentlake.llm.voters import LabelingFunctions
from tests.llm.support import collect_intact, make_documents_df, generate_text
from tests.support import make_df, sample_tables_path, values


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)
    accuracies = np.array([0.9, 0.85, 0.8, 0.8, 0.75, 0.6])
    shape = len(true_labels), len(accuracies)
    votes = (
        np.where(rng.random(shape) < accuracies, 1, -1)
        * true_labels[:, None]
        * (rng.random(shape) < 0.8)
    )
    correlated_votes = [
        np.where(rng.random(len(true_labels)) < 0.95, votes[:, 5], 0) for _ in range(2)
    ]
    votes = np.column_stack([votes, *correlated_votes])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.prior == pytest.approx(0.3, abs=0.02)
    assert model.accuracies == pytest.approx([*accuracies, 0.6, 0.6], abs=0.02)
    assert all(
        model.parents[lf_index] == 5 or model.parents[5] == lf_index
        for lf_index in (6, 7)
    )
    assert model.correlations[5, 6] > 100 * model.correlations[0, 1]
    error_rates = [
        np.mean(predictions != (true_labels > 0))
        for predictions in (model.posterior(votes) > 0.5, votes.sum(axis=1) > 0)
    ]
    assert error_rates[0] < error_rates[1] / 2


def test_lexicon_entries_match_whole_words_and_stems():
    labeling_functions = LabelingFunctions(
        (("words", ("ass", "shut up")), ("stems", ("idiot*", "ass*"))),
        (("bangs", "!{3,}"),),
    )
    hits, word_counts = labeling_functions.count_hits(
        pa.array(["Ass, class assets!!!", "IDIOTS shut up", None])
    )
    assert hits.tolist() == [
        [1, 2, 1, 3],
        [1, 1, 0, 2],
        [0, 0, 0, 0],
    ] and word_counts.tolist() == [3, 3, 0]


def test_classifies_held_out_documents_in_all_languages(spark):
    data_dir = sample_tables_path("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    outcomes = values(
        scored_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    # Nine samples labeled toxic are junk text with no abusive words, so no model can detect them.
    assert (
        false_negatives - 9 <= 0.05 * true_positives
        and false_positives <= 0.05 * true_positives
    )


def test_classifier_uses_word_and_labeling_function_features_and_gives_graded_scores(
    spark,
):
    corpus_df, labels_df = (
        read_corpus_table(spark, sample_tables_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_toxicity(corpus_df, labels_df.filter(~queries.is_held_out()))
    has_large_weight = np.abs(model.weights) > 0.05
    assert (
        has_large_weight[: 1 << 16].sum() > 20
        and has_large_weight[1 << 16 :].sum() > 10
    )
    # The threats are synthetic test data.
    threat_scores = model.score(
        pa.array(["kill yourself", "I will kill you", "you idiot"])
    )
    assert (
        threat_scores.min() > 0.7
        and model.score(pa.array(["have a nice day", ""])).max() < 0.05
    )

    texts, true_labels = (
        corpus_df.join(labels_df.filter(queries.is_held_out()), "doc_id")
        .select("text", "toxic")
        .toArrow()
    )
    scores, (hits, word_counts) = model.score(
        texts.combine_chunks()
    ), model.voters.count_hits(texts.combine_chunks())
    baseline_predictions = (hits[:, -1] >= 5) | (hits[:, -1] >= 2) & (
        200 * hits[:, -1] > word_counts
    )
    error_counts = [
        np.sum(predictions != true_labels.to_numpy())
        for predictions in (scores >= 0.7, baseline_predictions)
    ]
    assert len(set(scores.round(2))) > 20 and error_counts[0] <= error_counts[1]


def test_trains_without_labels_on_edge_case_rows(spark, folder):
    # The insults are synthetic test data.
    toxic_rows = [
        (n, f"{generate_text(30, n)} you idiot {generate_text(20, -n)} stupid loser")
        for n in range(30)
    ]
    toxic_rows.append((30, generate_text(50_000, "long") + " moron, scum, idiot" * 100))
    clean_rows = [(n, generate_text(60, n)) for n in range(100, 300)] + [
        (None, None),
        (301, ""),
        (302, "twice"),
        (302, "twice"),
    ]
    documents_df = make_documents_df(spark, toxic_rows + clean_rows)
    fit_toxicity(documents_df).save(spark, folder)
    model = ToxicityModel.load(spark, folder)

    scored_rows = collect_intact(score_toxicity(documents_df, model))
    assert [row["predicted"] for row in scored_rows] == [1] * len(toxic_rows) + [
        0
    ] * len(clean_rows)
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert [
        (row["doc_id"], row["text"])
        for row in collect_intact(drop_toxic(documents_df, model))
    ] == clean_rows


def test_model_fit_on_empty_corpus_with_invalid_labels_predicts_non_toxic(spark):
    labels_df = make_df(
        spark, [(1, None), (None, 1), (2, 0), (2, 1)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity(make_documents_df(spark, []), labels_df)
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
    assert model.score(pa.array(["anything"])) < 0.01
