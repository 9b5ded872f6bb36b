"""Predefined corpus queries. Each takes a session and the corpus table directory ``sf_dir`` and returns a DataFrame.

Each query applies one operator to a whole table and reports per-row results, replacing large outputs with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlake.llm import bpe
from commentlake.llm.frames import store
from commentlake.llm.mixing import MixConfig, account_for_mix
from commentlake.llm.near_duplicates import group_near_duplicates
from commentlake.llm.packing import (
    PackingConfig,
    pack_documents,
    explode_sequence_pieces,
)
from commentlake.llm.passages import remove_repeated_passages
from commentlake.llm.repetition import BASE_METRICS, check_repetition
from commentlake.llm.suffix_dedup import remove_repeated_strings
from commentlake.llm.tables import read_corpus_table
from commentlake.llm.tokenizer_files import load_tokenizer_file
from commentlake.llm.toxicity import fit_toxicity, score_toxicity
from commentlake.llm.vector_codes import compress_vectors, train_codebooks
from commentlake.llm.warc import read_archives, write_archives
from commentlake.operators.joins import lookup_join
from commentlake.sources.storage import new_scratch_folder

# Source weights cycle through 5, 2 and 1. The mix matches the corpus size and is capped at three epochs.
STANDARD_MIX = MixConfig(weights=(5, 2, 1), total_share=1.0, max_epochs=3)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return bpe.encode_and_decode(documents, bpe.Vocabulary.load(), packed=True).select(
        "doc_id",
        F.expr("length(token_ids) DIV 4 AS n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    archive_dir = new_scratch_folder(spark, "archives")
    write_archives(read_corpus_table(spark, sf_dir, "pages"), archive_dir)
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )
    return read_archives(spark, archive_dir).select(*columns)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        documents, read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that occur in an earlier document, and report their source documents."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        (F.col("removed_words") > 0).alias("has_repeat"),
        F.size("passages").cast("bigint").alias("n_passages"),
        "removed_words",
        F.array_sort(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    checked = check_repetition(read_corpus_table(spark, sf_dir, "documents"))
    flag_columns = "base_failed", "kept"
    return checked.select(
        "doc_id",
        *BASE_METRICS,
        *flag_columns,
        "n_repeats",
        "covered_chars",
        "longest_repeat"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document and the shards they are assigned to."""
    return account_for_mix(read_corpus_table(spark, sf_dir, "documents"), STANDARD_MIX)


def near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% similarity and whether the document is retained."""
    clustered = group_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), min_percent=85
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and summarize the result for each document."""
    deduplicated = remove_repeated_strings(
        read_corpus_table(spark, sf_dir, "documents"), min_bytes=200
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each valid embedding's four-byte code, its quantization error, and the total error for its label."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    codebooks = train_codebooks(embeddings)
    # Wrap the label in a struct to make the join null-safe.
    columns = "vec_id", "lower(hex(code)) AS code", "error", "struct(label) AS label"
    codes = store(compress_vectors(embeddings, codebooks).selectExpr(*columns))
    label_errors = store(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = F.lit(codebooks.digest()).alias("codebooks_sha256")
    joined = lookup_join(codes, label_errors, ["label"], "inner", spread_by="vec_id")
    return joined.select("vec_id", "code", "error", "label_error", digest)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents, each followed by end token id 1, into 2,048-token sequences and return each piece's position."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    pieces = explode_sequence_pieces(
        pack_documents(documents, load_tokenizer_file(), PackingConfig(end_id=1))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
