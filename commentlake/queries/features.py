"""Feature engineering queries that prepare the processed comments for training."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from commentlake.lexicon import Lexicon, load_lexicon
from commentlake.ml import labels, split
from commentlake.ml.features import FeatureSpace, fit_scales
from commentlake.ml.sequences import WordNumbering
from commentlake.ml.vocabulary import Vocabulary, count_terms, build_vocabulary
from commentlake.operators.preprocess import clean_comments, add_sentiment_labels
from commentlake.queries.inputs import load_labelled_comments, processed
from commentlake.sources.storage import (
    materialize,
    write_table_atomically,
    new_scratch_folder,
    write_json,
)
from commentlake.sources.tables import COUNT_COLUMNS, read_table


def feature_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each processed comment."""
    lexicon = load_lexicon(spark, sf_dir)
    return count_terms(processed(spark, sf_dir, lexicon), lexicon.feature_stop_words)


def tfidf_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and return a table of the 5,000 most frequent terms and their inverse document frequencies."""
    return _fit_and_save_vocabulary(spark, sf_dir, load_lexicon(spark, sf_dir))


def tfidf_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for each processed comment."""
    lexicon = load_lexicon(spark, sf_dir)
    texts_df = materialize(
        processed(spark, sf_dir, lexicon).select("row_id", "cleaned_text")
    )
    return Vocabulary.fit(texts_df, lexicon.feature_stop_words).weights(
        texts_df, "row_id"
    )


def tfidf_new_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute TF-IDF weights for submitted texts using the saved vocabulary fitted on the comments."""
    lexicon = load_lexicon(spark, sf_dir)
    vocabulary = Vocabulary.from_table(
        _fit_and_save_vocabulary(spark, sf_dir, lexicon), lexicon.feature_stop_words
    )
    return vocabulary.weights(
        clean_comments(read_table(spark, sf_dir, "typed_texts"), lexicon), "text_id"
    )


def scale_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply standard and max-abs scaling to like and view counts, and save the fitted parameters."""
    counts_df = materialize(processed(spark, sf_dir).select("row_id", *COUNT_COLUMNS))
    like_scaler, view_scaler = fit_scales(counts_df)
    write_json(
        spark,
        f"{new_scratch_folder(spark, 'fitted')}/scales.json",
        [asdict(like_scaler), asdict(view_scaler)],
    )
    return counts_df.selectExpr(
        "row_id",
        f"{like_scaler.standard} AS like_standard",
        f"{view_scaler.standard} AS view_standard",
        f"{like_scaler.max_abs} AS like_maxabs",
        f"{view_scaler.max_abs} AS view_maxabs",
    )


def feature_vectors(
    spark: SparkSession, sf_dir: str, numeric_columns: tuple[str, ...] = COUNT_COLUMNS
) -> DataFrame:
    """Build the labelled feature matrix in long format: TF-IDF weights, then any standardised ``numeric_columns``."""
    lexicon = load_lexicon(spark, sf_dir)
    comments_df = add_sentiment_labels(processed(spark, sf_dir, lexicon))
    labelled_df = materialize(
        comments_df.select("row_id", "cleaned_text", "sentiment", *numeric_columns)
    )
    features_df = FeatureSpace.fit(
        labelled_df, lexicon.feature_stop_words, numeric_columns
    ).entries(labelled_df)
    return features_df.select("row_id", "feature_index", "feature_value", "sentiment")


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the labelled comments, stratified by sentiment."""
    labelled_df = materialize(
        load_labelled_comments(spark, sf_dir).select("row_id", "sentiment")
    )
    return split.Split.fit(labelled_df).assign(labelled_df)


def training_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts for the full dataset, the train and test splits, and each class."""
    return split.training_summary(load_labelled_comments(spark, sf_dir))


def token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each processed comment as 100 token IDs for the recurrent network, and save the word index."""
    texts_df = materialize(processed(spark, sf_dir).select("row_id", "cleaned_text"))
    word_index = WordNumbering.fit(texts_df)
    write_json(
        spark,
        f"{new_scratch_folder(spark, 'fitted')}/word_numbering.json",
        asdict(word_index),
    )
    return word_index.encode(texts_df).drop("cleaned_text")


def encode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each comment's sentiment as a label index and a one-hot vector, and save the class list."""
    labelled_df = materialize(
        load_labelled_comments(spark, sf_dir).select("row_id", "sentiment")
    )
    classes = labels.fit_classes(labelled_df)
    write_json(spark, f"{new_scratch_folder(spark, 'fitted')}/classes.json", classes)
    return labels.encode_labels(labelled_df, classes)


def _fit_and_save_vocabulary(
    spark: SparkSession, sf_dir: str, lexicon: Lexicon
) -> DataFrame:
    vocabulary_df = build_vocabulary(
        processed(spark, sf_dir, lexicon), lexicon.feature_stop_words
    )
    return write_table_atomically(
        vocabulary_df, f"{new_scratch_folder(spark, 'fitted')}/vocabulary"
    )
