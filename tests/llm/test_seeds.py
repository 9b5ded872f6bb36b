"""Test shared seeds against an in-memory index, and the handling of hot seeds. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from commentlake.llm import arrays, frames, seeds
from commentlake.session import setting
from tests.llm.support import generate_text

SEED_WORDS = 4
BOILERPLATE_NOTICE = "all rights are kept by the made-up owner"


def make_word_hash_table(texts):
    word_hashes = seeds.word_hashes(pa.array(texts, pa.string()))
    return pa.table(
        {"number": pa.array(range(len(texts)), pa.int64()), "words": word_hashes}
    )


def reference_shared_seeds(texts):
    """Map each ``(doc_id, start)`` occurrence of a shared seed to the seed's first document ID and document count."""
    postings_by_seed = {}
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        for start in range(len(words) - SEED_WORDS + 1):
            postings_by_seed.setdefault(
                tuple(words[start : start + SEED_WORDS]), []
            ).append((doc_id, start))
    postings_with_counts = (
        (postings, len({doc_id for doc_id, _ in postings}))
        for postings in postings_by_seed.values()
    )
    return {
        posting: (postings[0][0], doc_count)
        for postings, doc_count in postings_with_counts
        if doc_count > 1
        for posting in postings
    }


@pytest.mark.parametrize("notice", [BOILERPLATE_NOTICE, ""])
def test_shared_runs_match_reference_regardless_of_seed_frequency(spark, notice):
    texts = [
        f"{generate_text(n % 7, n % 90)} {notice if n % 3 else ''} <{n}>"
        for n in range(240)
    ] + ["ha " * 300, "", None]
    hashes_df = spark.createDataFrame(make_word_hash_table(texts)).repartition(3)
    rows = sorted(
        seeds.find_shared_runs(hashes_df, SEED_WORDS, least_frequent=1).collect()
    )
    actual = {
        (row.number, start): (run["source"], run["holders"])
        for row in rows
        for run in np.frombuffer(row.runs, seeds.RUN_DTYPE)
        for start in range(run["start"], run["end"] - SEED_WORDS + 1)
    }
    assert actual == reference_shared_seeds(texts)
    assert rows == sorted(
        seeds.find_shared_runs(hashes_df, SEED_WORDS, least_frequent=1000).collect()
    )


def test_hot_seeds_are_excluded_from_buckets(spark):
    table = make_word_hash_table([f"<{n}> {BOILERPLATE_NOTICE}" for n in range(400)])
    hot_seeds = seeds._find_hot_seeds(
        spark.createDataFrame(table), SEED_WORDS, size=400 * 9, least=1
    )
    assert sorted(hot_seeds) == sorted(
        seeds.extract_seeds(
            seeds.word_hashes(pa.array([BOILERPLATE_NOTICE])), SEED_WORDS
        )[2]
    )
    layout = seeds._SeedLayout(SEED_WORDS, position_bits=8, buckets=8)
    batches_by_pass = (
        seeds._partition_seeds(layout, n, hot_seeds, iter(table.to_batches()))
        for n in range(seeds._NUM_PASSES)
    )
    bucketed_seeds = np.concatenate(
        [
            seeds.unpack_binary(batch["records"], seeds._SEED_DTYPE)
            for batches in batches_by_pass
            for batch in batches
        ]
    )
    assert len(bucketed_seeds) == len(set(bucketed_seeds["seed"])) == 400


def test_more_shuffle_partitions_do_not_increase_packed_match_rows(spark, monkeypatch):
    hashes_df = spark.createDataFrame(
        make_word_hash_table([generate_text(n % 7, 80) for n in range(200)])
    ).coalesce(2)
    packed_row_counts = []
    monkeypatch.setattr(
        seeds,
        "release",
        lambda *dfs: packed_row_counts.append(frames.union_all(dfs).count()),
    )
    baseline_rows = sorted(seeds.find_shared_runs(hashes_df, SEED_WORDS).collect())
    with setting(spark, "spark.sql.shuffle.partitions", "16"):
        assert (
            sorted(seeds.find_shared_runs(hashes_df, SEED_WORDS).collect())
            == baseline_rows
        )
    assert packed_row_counts[1] == packed_row_counts[0]


def test_sharded_corpus_uses_more_shuffle_passes_and_returns_same_runs(
    spark, monkeypatch
):
    hashes_df = spark.createDataFrame(
        make_word_hash_table([generate_text(n % 7, n % 90) for n in range(200)])
    ).coalesce(2)
    pass_counts = []
    monkeypatch.setattr(seeds, "release", lambda *dfs: pass_counts.append(len(dfs)))
    unsharded_df, sharded_df = (
        frames.union_all(
            seeds.materialize_shared_runs(hashes_df, SEED_WORDS, num_shards)
        )
        for num_shards in (1, 3)
    )
    assert sorted(sharded_df.collect()) == sorted(unsharded_df.collect())
    assert pass_counts == [4, 6]


def test_rejects_positions_that_would_overflow(spark):
    hashes_df = spark.createDataFrame(
        make_word_hash_table([BOILERPLATE_NOTICE])
    ).selectExpr("shiftleft(1L, 60) AS number", "words")
    with pytest.raises(ValueError, match="63 bits"):
        seeds.find_shared_runs(hashes_df, SEED_WORDS)


def test_argsort_orders_hashes_differing_only_in_low_bits():
    rng = np.random.default_rng(0)
    for count in (0, 1, 2, 1000):
        hashes = rng.choice(arrays.random_bits(20, seed=0), count) ^ rng.integers(
            4, size=count, dtype=np.uint64
        )
        assert (
            arrays.argsort_hashes(hashes).tolist()
            == np.argsort(hashes, kind="stable").tolist()
        )


def test_hot_key_sample_size_is_capped(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "100000"):
        assert (
            frames.SAMPLED_ROWS_PER_PARTITION * frames.get_sample_partition_count(spark)
            == 400_000
        )


def test_task_count_is_capped_when_there_are_few_buckets(spark, monkeypatch):
    hashes_df = spark.createDataFrame(
        make_word_hash_table([generate_text(n % 7, 80) for n in range(200)])
    ).coalesce(2)
    partition_counts, original_store = [], seeds.store
    monkeypatch.setattr(
        seeds,
        "store",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_store(df),
    )
    with setting(spark, "spark.sql.shuffle.partitions", "64"):
        seeds.find_shared_runs(hashes_df, SEED_WORDS)
    assert max(partition_counts) == spark.sparkContext.defaultParallelism
