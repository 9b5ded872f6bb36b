"""Test BPE encoding against tiktoken, and decoding against Python's built-in UTF-8 codec."""

import base64
import hashlib
import itertools
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from commentlake.llm import bpe, queries, transducer
from commentlake.llm.tables import read_corpus_table
from tests.llm.support import collect_intact, make_documents_df, generate_text
from tests.support import make_df, get_physical_plan, sample_tables_path, values

# Synthetic edge cases for the split pattern and the transducer.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's I'LL we've ''s 's x'll'd",
    "a  b \n\n c\t\td  ",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS.append(
    "\0\x1c\x85\xa0\N{LINE SEPARATOR}½٣ 中文👩\N{ZERO WIDTH JOINER}👧"
)
LONG_TEXTS = [
    "a" * 5001,
    "=" * 3000 + "-" * 999,
    generate_text(30_000, "long"),
    generate_text(900, "glued").replace(" ", ""),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


def make_reference_encoder(vocabulary):
    ranks = vocabulary.ranks()
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_encodes_and_decodes_dataframe(spark, vocabulary, expected_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS + LONG_TEXTS), (None, "twice"), (None, "twice")]
    df = make_documents_df(spark, rows)
    result = collect_intact(bpe.decode(bpe.encode(df, vocabulary), vocabulary))
    assert [row["token_ids"] for row in result] == [
        expected_ids(text) for _, text in rows
    ]
    assert [row["decoded"] for row in result] == [text or "" for _, text in rows]
    assert bpe.decode(bpe.encode(df.limit(0), vocabulary), vocabulary).collect() == []


def test_sample_documents_round_trip_in_one_pass(spark, expected_ids):
    tables_dir = sample_tables_path("sf0.001")
    expected = []
    for doc_id, text in values(
        read_corpus_table(spark, tables_dir, "documents"), "doc_id", "text"
    ):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    result_df = queries.bpe_round_trip(spark, tables_dir)
    assert (
        values(result_df) == expected
        and get_physical_plan(result_df).count("round_trip(") == 1
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("'stremvld  \n\t\xa0\0.,!é中🙂12A", max_size=30),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_texts(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_encoding_handles_arbitrary_rank_order_and_transducer_resets(monkeypatch, seed):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 60)
    monkeypatch.setattr(transducer, "_SYMBOLS_AT_ONCE", 700)
    rng = random.Random(seed)
    multibyte_tokens = [
        "".join(letters).encode()
        for length in (2, 3, 4)
        for letters in itertools.product("abc", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 60)
    synthetic_vocab = bpe.Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = [
        "".join(rng.choices("aabbc", k=length))
        for length in [*range(1, 9), 2, 3, 4] * 30 + [3000]
    ]
    assert synthetic_vocab.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(synthetic_vocab), texts)
    )


def test_unknown_ids_and_truncated_utf8_decode_to_replacement_character(
    spark, vocabulary, expected_ids
):
    hello_ids = expected_ids("hello")
    id_lists = [None, [], [*hello_ids, None, -5, 10**9], expected_ids("🙂")[:-1]]
    decoded_df = bpe.decode(
        make_df(spark, enumerate(id_lists), "n int, token_ids array<int>"), vocabulary
    )
    assert values(decoded_df, "n", "decoded") == [
        (0, ""),
        (1, ""),
        (2, "hello" + "�" * 3),
        (3, "�"),
    ]


def test_utf8_stream_decoding_is_independent_of_chunk_boundaries():
    rng = random.Random(0)
    parts = [text.encode() for text in "aé中🙂"]
    parts += [bytes([byte]) for byte in b"\x80\x9f\xa0\xc0\xc2\xe0\xed\xf0\xf4\xff"]
    for _ in range(2000):
        content, decoder = (
            b"".join(rng.choices(parts, k=8)),
            transducer.Utf8StreamDecoder(),
        )
        boundaries = sorted(rng.choices(range(len(content) + 1), k=6))
        decoded = [
            decoder.feed(content[start:end])
            for start, end in zip([0, *boundaries], [*boundaries, None])
        ]
        assert "".join(decoded) + decoder.finish() == content.decode(errors="replace")
