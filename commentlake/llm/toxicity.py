"""Scores texts for toxicity with a linear classifier trained by weak supervision.

Labeling functions (lexicons and patterns) vote on every document, and a label model combines the votes into a soft
label. A logistic regression is then trained on the soft labels, using hit counts and bag-of-words features. Manual
labels are optional: they add corpus-specific lexicons and anchor the label model. A score depends only on the text.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commentlake.llm import arrays
from commentlake.llm.frames import (
    bounded_sample,
    store,
    make_arrow_udf,
    with_struct_fields,
)
from commentlake.llm.label_model import UNLABELLED, LabelModel, fit_label_model
from commentlake.llm.voters import LabelingFunctions, mine_lexicons, votes_from_hits
from commentlake.sources.storage import read_json, temporary_tables, write_json

THRESHOLD = 0.7

_NUM_WORD_FEATURES = 1 << 16
_ROWS_PER_TASK = 4_000
_MIN_Z_SCORE = 3
_MIN_WEIGHT = 0.05
_MAX_ITERATIONS = 2**31 - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier weights and the labeling functions whose hit counts are used as features."""

    voters: LabelingFunctions
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, indices, values = _extract_features(texts, *self.voters.count_hits(texts))
        margins = (
            np.bincount(rows, self.weights[indices] * values, len(texts))
            + self.intercept
        )
        return np.exp(-np.logaddexp(0, -margins))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the model as a new JSON file."""
        write_json(
            spark,
            location,
            vars(self.voters)
            | {"weights": self.weights.tolist(), "intercept": self.intercept},
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        """Read a saved model."""
        saved = read_json(spark, location)
        lexicons = tuple((name, tuple(entries)) for name, entries in saved["lexicons"])
        voters = LabelingFunctions(lexicons, tuple(map(tuple, saved["patterns"])))
        return cls(voters, np.array(saved["weights"]), saved["intercept"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: LabelingFunctions = LabelingFunctions(),
    max_labelled_rows: int = 20_000,
    max_training_rows: int = 40_000,
) -> ToxicityModel:
    """Train a model on ``documents`` and optional ``labels`` (``doc_id``, ``toxic`` as 0 or 1) for a subset of them.

    The label model is fitted to the votes on all documents. Lexicons are mined from at most ``max_labelled_rows``
    labels and the classifier is fitted to at most ``max_training_rows`` documents, both sampled by hash. Null labels
    are ignored, and a document or text with several labels is toxic if any of them is positive. If the input has no
    toxicity signal, as with an empty table, the model scores every text near 0.
    """
    texts = documents.select("doc_id", _sanitize_text("text").alias("text"))
    with temporary_tables():
        labelled = _sample_labelled_texts(texts, labels, max_labelled_rows)
        voters = replace(voters, lexicons=voters.lexicons + mine_lexicons(labelled))
        unlabelled = texts.select("text", F.lit(UNLABELLED).alias("toxic"))
        label_model = _fit_label_model_to_votes(
            unlabelled.unionByName(labelled), voters
        )
        return _fit_classifier(
            _build_training_examples(texts, max_training_rows, voters, label_model),
            voters,
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each ``text``, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows get the same score, existing columns
    with these names are overwritten, and empty input gives empty output.
    """
    scored = documents.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would predict to be toxic, leaving the rest unchanged."""
    return documents.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    return make_arrow_udf(model.score, "double")(_sanitize_text("text"))


def _sanitize_text(column_name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(column_name, F.lit("")))


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame | None, limit: int
) -> DataFrame:
    """Return the distinct texts of at most ``limit`` labelled documents. The limit keeps their ids broadcastable."""
    if labels is None:
        return texts.select("text", F.lit(0).alias("toxic")).limit(0)
    is_toxic = F.expr("max(int(boolean(toxic))) AS toxic")
    doc_labels = labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(is_toxic)
    labelled = texts.join(
        F.broadcast(bounded_sample(doc_labels, limit, "doc_id")), "doc_id"
    )
    labelled = store(
        labelled.selectExpr(
            "*", "xxhash64(text) AS digest", "monotonically_increasing_id() AS row"
        )
    )
    distinct = labelled.groupBy("digest").agg(
        F.min("row").alias("row"), F.max("toxic").alias("toxic")
    )
    return (
        labelled.select("row", "text")
        .join(F.broadcast(distinct), "row")
        .select("text", "toxic")
    )


def _build_training_examples(
    texts: DataFrame, limit: int, voters: LabelingFunctions, label_model: LabelModel
) -> DataFrame:
    """Compute features and posteriors for up to about ``limit`` distinct texts.

    Partitioning and row order depend only on the text digests, so they are deterministic.
    """
    row_count = texts.count()
    schema = "posterior double, indices array<int>, values array<float>"
    sampled = texts.filter(
        F.xxhash64("doc_id", "text") / 2.0**64 + 0.5 <= limit / max(row_count, 1)
    )
    encode_udf = make_arrow_udf(
        partial(_encode_examples, voters=voters, label_model=label_model), schema
    )
    examples = sampled.select(
        F.xxhash64("text").alias("digest"), encode_udf("text").alias("example")
    )
    partitioned = examples.repartition(
        min(row_count, limit) // _ROWS_PER_TASK + 1, "digest"
    )
    return store(
        partitioned.dropDuplicates(["digest"])
        .sortWithinPartitions("digest")
        .select("digest", "example.*")
    )


def _fit_label_model_to_votes(
    texts: DataFrame, voters: LabelingFunctions
) -> LabelModel:
    """Fit the label model to the counts of distinct vote patterns.

    Only these counts are collected to the driver, and their size is bounded by the number of labeling functions.
    """
    votes = make_arrow_udf(voters.vote, "array<tinyint>")("text").alias("votes")
    patterns = (
        texts.select(votes, "toxic")
        .groupBy("votes", "toxic")
        .count()
        .orderBy("votes", "toxic")
        .toArrow()
    )
    votes = pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, len(voters.names))
    return fit_label_model(
        votes, patterns["count"].to_numpy(), patterns["toxic"].to_numpy()
    )


def _fit_classifier(examples: DataFrame, voters: LabelingFunctions) -> ToxicityModel:
    """Minimise the expected log loss by including each text once per label, weighted by that label's posterior."""
    weights = np.zeros(_feature_count(voters))
    count, posterior_sum, stddev = examples.agg(
        F.count("*"), F.sum("posterior"), F.stddev_pop("posterior")
    ).first()
    columns = (
        _select_features(examples, count, posterior_sum / count, stddev)
        if count
        else []
    )
    if not len(columns) or not 0.5 < posterior_sum < count - 0.5:
        return ToxicityModel(
            voters, weights, 10.0 if count and posterior_sum > count / 2 else -10.0
        )

    project_udf = make_arrow_udf(
        partial(_project_sparse_rows, columns=columns),
        "indices array<int>, values array<float>",
    )
    examples = store(
        with_struct_fields(examples, project_udf("indices", "values")).coalesce(
            count // _ROWS_PER_TASK + 1
        )
    )
    # A JSON round trip is the only way to build a sparse vector inside the JVM.
    fields = F.struct(
        F.lit(0).alias("type"), F.lit(len(columns)).alias("size"), "indices", "values"
    ).alias("vector")
    vector = F.from_json(
        F.to_json(F.struct(fields)), StructType().add("vector", VectorUDT())
    )["vector"]
    stacked = examples.selectExpr(
        "*", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    # Downsample and upweight very unlikely labels, which preserves the expected loss and halves the row count.
    sampled = stacked.filter(
        f"weight > {_MIN_WEIGHT} * (xxhash64(digest) / pow(2, 64) + 0.5)"
    )
    weighted = sampled.select(
        vector.alias("features"),
        "label",
        F.expr(f"greatest(weight, {_MIN_WEIGHT}D) AS weight"),
    )
    # The L2 term spreads weight across correlated labeling functions and words; L1 alone would keep only the best.
    penalty = {"elasticNetParam": 0.5, "regParam": 0.2 / count**0.5}
    lr_model = LogisticRegression(
        weightCol="weight", maxIter=_MAX_ITERATIONS, tol=1e-3, **penalty
    ).fit(weighted)
    weights[columns] = lr_model.coefficients.toArray()
    return ToxicityModel(voters, weights, lr_model.intercept)


def _select_features(
    examples: DataFrame, count: int, mean: float, stddev: float
) -> np.ndarray:
    """Select the labeling function features and the word features significantly correlated with the posterior.

    Dropping the other words keeps both the examples cached on executors and the aggregates sent to the driver small.
    """
    entries = examples.selectExpr(
        "posterior", "inline(arrays_zip(indices, values)) AS (feature, x)"
    )
    centred_norm = F.sqrt(
        F.greatest(F.expr("sum(x * x)") - F.sum("x") ** 2 / count, F.lit(0))
    )
    is_significant = (
        F.abs(F.sum(F.col("x") * (F.col("posterior") - mean)))
        > _MIN_Z_SCORE * stddev * centred_norm
    )
    significance = entries.groupBy("feature").agg(is_significant.alias("is_telling"))
    return np.sort(
        [
            row.feature
            for row in significance.filter(
                f"is_telling OR feature >= {_NUM_WORD_FEATURES}"
            ).collect()
        ]
    )


def _project_sparse_rows(
    indices: pa.Array, values: pa.Array, columns: np.ndarray
) -> pa.Array:
    """Project sparse rows onto ``columns``, reindexing those columns from zero."""
    flat_indices = indices.flatten().to_numpy()
    selected = np.flatnonzero(np.isin(flat_indices, columns))
    offsets = np.searchsorted(
        selected, np.append(0, np.cumsum(arrays.value_lengths(indices)))
    ).astype(np.int32)
    fields = np.searchsorted(columns, flat_indices[selected]).astype(
        np.int32
    ), values.flatten().take(selected)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, field) for field in fields],
        ["indices", "values"],
    )


def _encode_examples(
    texts: pa.Array, voters: LabelingFunctions, label_model: LabelModel
) -> list[tuple]:
    hits, word_counts = voters.count_hits(texts)
    rows, indices, values = _extract_features(texts, hits, word_counts)
    splits = np.searchsorted(rows, np.arange(1, len(texts)))
    posteriors = label_model.posterior(votes_from_hits(hits, word_counts))
    return list(
        zip(
            posteriors,
            np.split(indices.astype(np.int32), splits),
            np.split(values.astype(np.float32), splits),
        )
    )


def _feature_count(voters: LabelingFunctions) -> int:
    return _NUM_WORD_FEATURES + 2 * (len(voters.lexicons) + len(voters.patterns) + 1)


def _extract_features(
    texts: pa.Array, hits: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a sparse feature matrix in sorted COO format: (rows, columns, values).

    Each row holds the text's L2-normalised hashed words, followed by its hit features. Each lexicon, each pattern and
    their total contribute two log-scaled features: the hit count and the hits per 100 words.
    """
    words, hashes = arrays.hash_words(pc.ascii_lower(texts))
    coords = np.sort(
        (np.repeat(np.arange(len(texts)), words.counts) << 32)
        + hashes.view(np.int64) % _NUM_WORD_FEATURES
    )
    coords = coords[arrays.is_run_start(coords)]
    values = np.bincount(coords >> 32)[coords >> 32] ** -0.5

    log_hits = np.log1p(
        np.hstack([hits, 100 * hits / np.maximum(word_counts, 1)[:, None]])
    )
    rows, columns = np.nonzero(log_hits)
    coords = np.append(coords, (rows << 32) + _NUM_WORD_FEATURES + columns)
    values = np.append(values, log_hits[rows, columns])
    order = np.argsort(coords, kind="stable")
    return coords[order] >> 32, coords[order] & 0xFFFFFFFF, values[order]
