"""TF-IDF over the most frequent unigrams and bigrams."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.functions.literals import evaluate_once, string_array
from commentlake.functions.terms import terms
from commentlake.operators.ranking import filter_top_n_candidates

VOCABULARY_SIZE = 5000


@dataclass(frozen=True)
class Vocabulary:
    """The terms in index order, their inverse document frequencies, and the stop words excluded during fitting."""

    terms: Sequence[str]
    idf: Sequence[float]
    stop_words: Sequence[str]

    @classmethod
    def fit(
        cls,
        processed_df: DataFrame,
        stop_words: Iterable[str],
        size: int = VOCABULARY_SIZE,
    ) -> "Vocabulary":
        """Fit a vocabulary on the ``cleaned_text`` column of ``processed_df``."""
        return cls.from_table(
            build_vocabulary(processed_df, stop_words, size), stop_words
        )

    @classmethod
    def from_table(
        cls, vocabulary_df: DataFrame, stop_words: Iterable[str]
    ) -> "Vocabulary":
        """Collect the output of :func:`build_vocabulary`, whose row count is bounded by the vocabulary size."""
        rows = sorted(vocabulary_df.selectExpr("term_index", "term", "idf").collect())
        return cls(
            [row.term for row in rows], [row.idf for row in rows], sorted(stop_words)
        )

    def vectorize(self, texts_df: DataFrame) -> DataFrame:
        """Add ``text_vector``, the L2-normalized TF-IDF vector of the in-vocabulary terms of ``cleaned_text``."""
        # MLlib does not support zero-length vectors, so an empty vocabulary gets a placeholder term that never occurs.
        vectorizer = (
            _build_count_vectorizer(texts_df.sparkSession, self.terms or [""])
            .setInputCol("_terms")
            .setOutputCol("_counts")
        )
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [1]),
            inputCol="_counts",
            outputCol="_raw",
        )
        normalizer = Normalizer(inputCol="_raw", outputCol="text_vector")
        terms_df = texts_df.selectExpr(
            "*", f"{terms('cleaned_text', self.stop_words)} AS _terms"
        )
        return normalizer.transform(
            idf_scaler.transform(vectorizer.transform(terms_df))
        ).drop("_terms", "_counts", "_raw")

    def weights(self, texts_df: DataFrame, key_col: str) -> DataFrame:
        """Explode the vectors of :meth:`vectorize` into rows of ``key_col``, ``term``, ``term_index``, ``weight``."""
        vectors_df = self.vectorize(texts_df).select(
            key_col, F.unwrap_udt("text_vector").alias("vector")
        )
        entries_df = vectors_df.selectExpr(
            key_col,
            "inline(arrays_zip(vector.indices, vector.values)) AS (term_index, weight)",
        )
        return entries_df.selectExpr(
            key_col,
            f"{string_array(self.terms)}[term_index] AS term",
            "term_index",
            "weight",
        )


def count_terms(processed_df: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Count each comment's terms by run-length encoding its sorted term array, which avoids a shuffle."""
    run_starts_sql = "array_compact(transform(terms, (term, i) -> if(term <=> get(terms, i - 1), NULL, i)))"
    term_counts_sql = "transform(starts, (start, n) -> struct(terms[start], coalesce(get(starts, n + 1), size(terms)) - start))"
    return (
        _with_sorted_terms(processed_df, stop_words)
        .selectExpr("row_id", "terms", f"{run_starts_sql} AS starts")
        .selectExpr("row_id", f"inline({term_counts_sql}) AS (term, term_count)")
        .selectExpr(
            "row_id",
            "term",
            "if(contains(term, ' '), 2, 1) AS words",
            "bigint(term_count) AS term_count",
        )
    )


def build_vocabulary(
    processed_df: DataFrame, stop_words: Iterable[str], size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms, indexed in code point order, with their counts and smoothed IDF.

    Each comment also contributes one null sentinel term, so terms and comments are counted in a single pass.
    """
    occurrences_df = _with_sorted_terms(processed_df, stop_words).selectExpr(
        "terms", "posexplode(array_prepend(terms, string(NULL))) AS (position, term)"
    )
    counts_df = occurrences_df.groupBy("term").agg(
        F.expr("count(*) AS total_count"),
        F.expr(
            "count_if(position < 2 OR term != get(terms, position - 2)) AS doc_count"
        ),
    )
    prioritized_df = counts_df.selectExpr(
        "*", f"if(term IS NULL, {2**63 - 1}, total_count) AS priority"
    )
    top_terms_df = (
        filter_top_n_candidates(prioritized_df, "priority", size + 1)
        .orderBy(F.desc("priority"), "term")
        .limit(size + 1)
    )
    return top_terms_df.selectExpr(
        "term",
        "row_number() OVER (ORDER BY term) - 2 AS term_index",
        "total_count",
        "doc_count",
        "ln((1 + first(doc_count) OVER (ORDER BY term)) / (1 + doc_count)) + 1 AS idf",
    ).filter("term IS NOT NULL")


def _with_sorted_terms(processed_df: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    sorted_terms_sql = f"sort_array({terms('cleaned_text', stop_words)})"
    return processed_df.selectExpr("*", f"{evaluate_once(sorted_terms_sql)} AS terms")


def _build_count_vectorizer(
    spark: SparkSession, vocabulary: Sequence[str]
) -> CountVectorizerModel:
    """Build a model like ``CountVectorizerModel.from_vocabulary``, which takes seconds as it calls the JVM per term."""
    # A double space is a safe delimiter because no term contains one.
    java_terms = spark._jvm.java.util.regex.Pattern.compile("  ").split(
        "  ".join(vocabulary)
    )
    return CountVectorizerModel(
        spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(java_terms)
    )
