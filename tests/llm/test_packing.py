"""Test cut selection against quadratic dynamic programming, and packed token IDs against the tokenizers library."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commentlake.llm import queries
from commentlake.llm.packing import PackingConfig, pack_documents
from commentlake.llm.tables import read_corpus_table
from commentlake.llm.tokenizer_files import load_tokenizer_file
from commentlake.llm.window_cuts import (
    CutCosts,
    SentenceBoundaryDetector,
    find_optimal_cuts,
    find_candidate_cuts,
)
from commentlake.session import setting
from tests.llm.support import make_documents_df, generate_text
from tests.support import sample_tables_path, values


@pytest.fixture(scope="module")
def vocabulary():
    return load_tokenizer_file()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def min_packing_cost(positions, penalties, window):
    costs = [0]
    for position, penalty in zip(positions[1:], penalties[1:]):
        reachable = [
            cost + prev_position
            for cost, prev_position in zip(costs, positions)
            if position - prev_position <= window
        ]
        costs.append(min(reachable) + window - position + penalty)
    return costs[-1]


def packing_cost(cuts, positions, penalties, window):
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and 0 < min(np.diff(cuts)) <= max(
        np.diff(cuts)
    ) <= window
    return sum(window - np.diff(cuts)) + sum(
        map(dict(zip(positions, penalties)).__getitem__, cuts[1:])
    )


def test_optimal_cuts_minimize_cost():
    rng = random.Random(0)
    for _ in range(300):
        window, count = rng.randint(1, 40), rng.randint(1, 60)
        positions = np.cumsum(
            [
                0,
                *(
                    rng.randint(1, max(window // rng.randint(1, 6), 1))
                    for _ in range(count)
                ),
            ]
        )
        cut_args = positions, np.array(rng.choices([0, 3, 11], k=count + 1)), window
        assert packing_cost(
            find_optimal_cuts(*cut_args), *cut_args
        ) == min_packing_cost(*cut_args)


def test_finds_candidate_cuts_at_boundaries_and_within_long_sentences(
    vocabulary, ids_of
):
    ids = np.array(ids_of('Pi is 3.14. "Really?" Yes\nok'))
    assert SentenceBoundaryDetector(vocabulary.ranks()).find(ids).tolist() == [6, 9, 11]
    positions, penalties = find_candidate_cuts(
        np.array([5, 30]), np.array([3, 5, 9]), CutCosts(16, 2, 7, stride=8)
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        3: 2,
        5: 0,
        9: 2,
        17: 7,
        25: 7,
        30: 0,
    }


def test_packing_minimizes_cost_within_shard(spark, vocabulary, ids_of):
    texts = [
        ". ".join(generate_text(3 + (n * k) % 9, (n, k)) for k in range(n % 7))
        for n in range(60)
    ]
    config = PackingConfig(end_id=1, costs=CutCosts(100, 5, 20, stride=10))
    sizes = values(
        pack_documents(make_documents_df(spark, enumerate(texts)), vocabulary, config),
        "sequence_id",
        "n_tokens",
    )
    encoded = [ids_of(text) for text in texts]
    sentence_ends = SentenceBoundaryDetector(vocabulary.ranks()).find(
        np.concatenate(encoded)
    )
    cut_args = (
        *find_candidate_cuts(
            np.cumsum([len(ids) for ids in encoded]), sentence_ends, config.costs
        ),
        100,
    )
    assert packing_cost(
        np.cumsum([0, *(size for _, size in sizes)]), *cut_args
    ) == min_packing_cost(*cut_args)


def test_preserves_order_of_edge_case_rows_across_shards_and_chunks(
    spark, vocabulary, ids_of
):
    texts = [
        None,
        "",
        "a<|endoftext|>b 😢 \x1c it's",
        generate_text(30_000, "long"),
        "x" * 9_000,
        ". " * 500,
    ]
    rows = [
        *enumerate(texts),
        *[(9, "twice")] * 2,
        *((n, generate_text(40, n)) for n in range(10, 400)),
        (None, "no id"),
    ]
    df = make_documents_df(spark, rows[::-1]).withColumns(
        {"shard": F.lit("own"), "pieces": F.lit("own")}
    )
    config = PackingConfig(
        end_id=1,
        costs=CutCosts(256, stride=16),
        shard_bytes=100_000,
        tokens_at_once=3_000,
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        sequences = (
            pack_documents(df, vocabulary, config).orderBy("sequence_id").collect()
        )
    assert len({row.sequence_id >> 32 for row in sequences}) > 2

    restored = []
    for row in sequences:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.n_tokens <= 256 and row.padding == (256 - len(ids)) * (
            len(ids).bit_count() > 1
        )
        assert [piece.offset for piece in row.pieces] + [len(ids)] == [
            0,
            *np.cumsum([p.length for p in row.pieces]),
        ]
        for piece in row.pieces:
            restored += [(piece.doc_id, piece.doc_tokens, [])] * (piece.start == 0)
            assert (piece.doc_id, piece.start) == (
                restored[-1][0],
                len(restored[-1][2]),
            )
            restored[-1][2].extend(ids[piece.offset : piece.offset + piece.length])
    assert restored == [
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows
    ]
    assert (
        pack_documents(df.repartition(3), vocabulary, config)
        .orderBy("sequence_id")
        .collect()
        == sequences
    )


def test_spreads_rows_with_same_id_across_shards(spark, vocabulary):
    df = make_documents_df(spark, [(None, generate_text(20, n)) for n in range(300)])
    sequences_df = pack_documents(
        df, vocabulary, PackingConfig(end_id=1, shard_bytes=10_000)
    )
    assert values(
        sequences_df,
        "count(DISTINCT sequence_id >> 32) > 2",
        "sum(size(pieces)) >= 300",
    ) == [(True, True)]


def test_query_packs_each_sample_token_once_with_little_padding(spark, ids_of):
    tables_dir = sample_tables_path("sf0.01")
    texts = values(read_corpus_table(spark, tables_dir, "documents"), "doc_id", "text")
    pieces = values(queries.packed_pieces(spark, tables_dir))
    for (doc_id, text), (actual_id, doc_pieces) in zip(
        texts, groupby(pieces, lambda piece: piece[0]), strict=True
    ):
        ids, offset = np.array(ids_of(text), "<u4"), 0
        for _, start, length, checksum, doc_tokens, _, _ in doc_pieces:
            assert (start, checksum, doc_tokens) == (
                offset,
                zlib.crc32(ids[start : start + length]),
                len(ids),
            )
            offset += length
        assert (actual_id, offset) == (doc_id, len(ids))
    assert max(piece[6] + piece[2] for piece in pieces) <= 2048
    assert sum(piece[2] for piece in pieces) > 0.98 * 2048 * len(
        {piece[5] for piece in pieces}
    )


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert (
        pack_documents(
            make_documents_df(spark, []), vocabulary, PackingConfig(end_id=1)
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
