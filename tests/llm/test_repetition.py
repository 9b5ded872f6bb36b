"""Test repetition metrics against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np

from commentlake.llm.repetition import (
    RepetitionLimits,
    check_repetition,
    lcp_array,
    suffix_array,
)
from tests.llm.support import (
    collect_intact,
    make_documents_df,
    generate_text,
    split_words,
)


def repeated_ngram_positions(words, ngram_size):
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        i + j
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for j in range(ngram_size)
    }


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_ngram_positions(words, 5)),
        "covered_chars": sum(
            len(words[i].decode()) for i in repeated_ngram_positions(words, 10)
        ),
        "longest_repeat": next(
            length
            for length in range(len(words) + 1)
            if not repeated_ngram_positions(words, length + 1)
        ),
    }


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = random.Random(0)
    for _ in range(200):
        symbols = rng.choices(
            range(1, rng.randint(2, 4)), k=rng.randint(0, 15)
        ) * rng.randint(1, 4) + [0]
        order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        lcp_lengths = [
            next(n for n in range(99) if symbols[a + n] != symbols[b + n])
            for a, b in zip(order, order[1:])
        ]
        assert suffix_array(np.array(symbols)).tolist() == order
        assert lcp_array(np.array(symbols), np.array(order)).tolist() == [
            0,
            *lcp_lengths,
        ]


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é\n",
        "a\n",
        "<#> ",
        "\n",
        " \t",
        "a\xa0",
        "\x0b",
        "\r\n",
        "a b a b a b ",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "one",
        "x y z " * 9,
        "x y z " * 9,
        generate_text(100_000, "long"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)]
    documents_df = make_documents_df(spark, [(None, text) for text in texts])
    result = collect_intact(check_repetition(documents_df))
    for row, text in zip(result, texts, strict=True):
        expected = reference_metrics(text)
        assert {name: row[name] for name in expected} == expected
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
    assert check_repetition(documents_df.limit(0)).collect() == []


def test_each_limit_rejects_independently(spark):
    def make_text_with_repeat(repeat_words, filler_words):
        return f"{generate_text(repeat_words, 'repeat')} <a> {generate_text(filler_words, 'others')} <b> {generate_text(repeat_words, 'repeat')}"

    texts = [
        make_text_with_repeat(20, 400),
        make_text_with_repeat(20, 180),
        make_text_with_repeat(41, 2000),
        "ha " * 200_000,
    ]
    result_df = check_repetition(
        make_documents_df(spark, enumerate(texts)),
        RepetitionLimits(max_repeat_words=40),
    )
    assert [
        tuple(row)
        for row in result_df.select(
            "base_failed", "kept", "n_repeats", "longest_repeat"
        ).collect()
    ] == [
        (False, True, 2, 20),
        (False, False, 2, 20),
        (False, False, 2, 41),
        (True, False, 2, 199_999),
    ]
