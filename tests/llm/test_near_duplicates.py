"""Test near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from commentlake.llm import arrays, near_duplicates
from commentlake.llm.components import connected_components
from commentlake.llm.frames import with_leader
from commentlake.llm.near_duplicates import CirculantMinHash, group_near_duplicates
from tests.llm.support import (
    collect_intact,
    make_documents_df,
    replace_words,
    generate_text,
    shingles_of,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, values


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    shingles = arrays.random_bits(100 * 400, seed=7).reshape(100, 400)
    agreement = [
        np.mean(minhash.signature(hashes[:300]) == minhash.signature(hashes[100:]))
        for hashes in shingles
    ]
    assert (
        np.mean(agreement) == pytest.approx(0.5, abs=0.015)
        and np.std(agreement) < 0.045
    )


def test_with_leader_uses_broadcast_join_for_hot_keys(spark):
    rows = [(0 if n % 3 == 0 else n // 6, n + 5) for n in range(900)]
    result_df = with_leader(make_df(spark, rows, "key bigint, n bigint"), "key", "n")
    groups = {key: [n for row_key, n in rows if row_key == key] for key, _ in rows}
    assert values(result_df) == sorted(
        (key, n, min(groups[key]), len(groups[key])) for key, n in rows
    )
    assert "BroadcastHashJoin" in get_physical_plan(result_df)


def test_finds_components_spanning_multiple_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(200, n) for n in range(201, 260)]
        + [(-7, 2**62), (300, 300)]
    )
    result_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=60
    )
    assert dict(values(result_df)) == reference_connected_components(
        itertools.chain(*edges), edges
    )


def test_groups_match_brute_force_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 30_000)
    rng = random.Random(0)
    base_text = generate_text(140, "base")
    long_text = generate_text(60_000, "long")
    texts = [
        replace_words(
            base_text, rng.sample(range(140), rng.randint(1, 4)), mark=f"v{n}-"
        )
        for n in range(150)
    ]
    texts += [
        replace_words(generate_text(200, "drift"), range(0, 12 * n, 12))
        for n in range(15)
    ]
    texts += [
        generate_text(24, "tie"),
        generate_text(21, "tie"),
        generate_text(24, "short"),
        generate_text(20, "short"),
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "One two",
        "one\nTWO",
        "É",
        "é",
        long_text,
        replace_words(long_text, [5]),
        *[generate_text(30, "hot")] * 250,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
        (901, "other"),
        (None, base_text),
    ]

    shingle_sets = [(n, shingles_of(text)) for n, text in rows[:-1]]
    pairs = itertools.combinations(shingle_sets, 2)
    edges = [
        (m, n)
        for (m, a), (n, b) in pairs
        if a & b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    component_ids = reference_connected_components(dict(shingle_sets), edges)
    expected = [
        (n, len(shingles), component_ids[n], component_ids[n] == n)
        for n, shingles in shingle_sets
    ] + [(None, 136, None, True)]
    result = collect_intact(
        group_near_duplicates(make_documents_df(spark, rows), min_percent=85)
    )
    assert_same_rows(
        [
            (row["doc_id"], row["n_shingles"], row["component_id"], row["kept"])
            for row in result
        ],
        expected,
    )
