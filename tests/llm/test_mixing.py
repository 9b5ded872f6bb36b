"""Test mix targets against iterative redistribution, and the splitting tree against the hypergeometric distribution."""

import math
from collections import Counter

import pytest

from commentlake.llm.mixing import MixConfig, account_for_mix, mix_sources
from commentlake.llm.splitting_tree import (
    assign_blocks_to_shards,
    sample_hypergeometric,
)
from tests.llm.support import (
    collect_intact,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import make_df, get_physical_plan, values

SCHEMA = "doc_id bigint, text string, source string"
DOC_COUNTS_BY_SOURCE = {"B": 4, "a": 300, "b": 150, "é": 40, None: 60}
ROWS = [
    (n, generate_text(5 + n % 30, (n, source)), source)
    for source, count in DOC_COUNTS_BY_SOURCE.items()
    for n in range(count)
]
ROWS += [
    (None, "no id", "a"),
    (900, None, "a"),
    (901, " ", "z"),
    (902, "ha " * 300, "b"),
]
ROWS += [(903, "two times", "B")] * 2


def reference_targets(sizes, weights, total, max_epochs):
    capped = {}
    while True:
        remaining, total_weight = total - sum(capped.values()), sum(
            weights[name] for name in sizes if name not in capped
        )
        shares = {
            name: remaining * weights[name] / (total_weight or 1)
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name, share in shares.items()
            if share > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def count_words_by_source(rows):
    return {
        name: sum(len(split_words(text)) for _, text, source in rows if source == name)
        for name in [*DOC_COUNTS_BY_SOURCE, "z"]
    }


def test_samples_follow_hypergeometric_distribution(spark):
    samples_df = spark.range(20_000).selectExpr(
        sample_hypergeometric("30L", "12L", "22L", "id")
    )
    outcome_counts = Counter(row[0] for row in samples_df.collect())
    for outcome in range(13):
        probability = (
            math.comb(12, outcome) * math.comb(18, 22 - outcome) / math.comb(30, 22)
        )
        assert outcome_counts[outcome] / 20_000 == pytest.approx(
            probability, abs=4 * math.sqrt(probability / 20_000)
        )


def test_assigns_each_block_once_to_balanced_well_mixed_shards(spark):
    quotas = {0: 5000, 1: 1, 2: 0, 3: 2002}
    assignments = values(
        assign_blocks_to_shards(
            make_df(spark, quotas.items(), "source_number int, quota bigint"),
            shards=7,
            seed=1,
        )
    )
    assert [row[:2] for row in assignments] == [
        (source, draw) for source, quota in quotas.items() for draw in range(quota)
    ]
    assert (
        sorted(Counter(shard for *_, shard in assignments).values())
        == [1000] * 4 + [1001] * 3
    )
    first_source_counts = Counter(
        shard for source, _, shard in assignments if source == 0
    )
    assert (
        all(abs(first_source_counts[shard] - 714) < 60 for shard in range(7))
        and len(set(first_source_counts.values())) > 3
    )


def test_sampled_word_counts_approximate_capped_targets(spark):
    sizes = count_words_by_source(ROWS)
    targets = reference_targets(
        sizes, {"B": 5, "a": 2, "b": 1, "z": 5, "é": 2, None: 1}, sum(sizes.values()), 3
    )
    rows = account_for_mix(
        make_documents_df(spark, ROWS, SCHEMA), MixConfig((5, 2, 1), block_words=64)
    ).collect()
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (n, len(split_words(text))) for n, text, _ in ROWS
    )
    assert targets["B"] == 3 * sizes["B"]
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.taken / row.size - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_mix_avoids_python_udfs_and_is_independent_of_partitioning(spark):
    config = MixConfig(
        {"a": 1, None: 1, "absent": 9},
        total_share=0.5,
        max_epochs=2,
        shards=3,
        block_words=64,
    )
    mixed_dfs = [
        mix_sources(make_documents_df(spark, rows, SCHEMA), config)
        for rows in (ROWS, ROWS[::-1])
    ]
    assert "Python" not in get_physical_plan(mixed_dfs[0])
    first, second = map(collect_intact, mixed_dfs)
    assert first == second and {row["shard"] for row in first} == {0, 1, 2}
    sizes = count_words_by_source(ROWS)
    sampled_sizes = count_words_by_source(
        [(0, row["text"], row["source"]) for row in first]
    )
    assert sampled_sizes[None] == 2 * sizes[None] and sampled_sizes["b"] == 0
    assert sampled_sizes["a"] == pytest.approx(
        sum(sizes.values()) / 2 - sampled_sizes[None], abs=17
    )
    assert (
        sum(left["source"] != right["source"] for left, right in zip(first, first[1:]))
        > len(first) / 4
    )


def test_mixes_high_cardinality_sources_into_balanced_shards(spark):
    df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'two words' AS text", "concat('host', id) AS source"
    )
    mixed_df = mix_sources(df, MixConfig((1,), total_share=2.0, shards=3))
    assert values(mixed_df.groupBy("shard").count()) == [
        (shard, 40_000) for shard in range(3)
    ]
    assert values(
        mixed_df.groupBy("source").count(), "count(*)", "min(count)", "max(count)"
    ) == [(60_000, 2, 2)]
