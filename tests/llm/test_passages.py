"""Test chaining, alignment and passage removal against quadratic reference implementations and injected duplicates."""

import random
import time
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from commentlake.llm import chaining, frames, passage_search, passages, queries
from commentlake.llm.edit_distances import (
    REPORT_INTERVAL,
    find_matching_windows,
    edit_distance,
)
from commentlake.llm.passage_alignment import align_ranges
from commentlake.llm.passage_search import PassageSearchConfig
from commentlake.llm.passages import remove_repeated_passages
from commentlake.llm.seeds import RUN_DTYPE, word_hashes
from commentlake.sources.tables import table_path
from tests.llm.support import (
    collect_intact,
    make_documents_df,
    replace_words,
    generate_words,
    generate_text,
)
from tests.support import make_df


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        first, second = (rng.choices("abc", k=rng.randint(0, 40)) for _ in range(2))
        assert edit_distance(first, second) == reference_edit_distance(first, second)


def reference_substring_distances(windows, source):
    """Return each window's minimum edit distance to a substring of ``source``, for every end position."""
    positions = np.arange(len(source) + 1, dtype=np.int16)
    row = np.zeros((len(windows), len(positions)), np.int16)
    for words in windows.T:
        prev_row, row = row, row + 1
        row[:, 1:] = np.minimum(
            row[:, 1:], prev_row[:, :-1] + (words[:, None] != source)
        )
        row = np.minimum.accumulate(row - positions, axis=1) + positions
    return row


def apply_random_edits(words, num_edits, rng):
    """Randomly substitute, insert or delete ``num_edits`` interior words. Deletions never outnumber insertions."""
    edited = [[word] for word in words]
    edits = [["other"], ["other"], None, []] * num_edits
    for pos, edit in zip(rng.sample(range(1, len(words) - 1), num_edits), edits):
        edited[pos] = ["more", words[pos]] if edit is None else edit
    return [word for group in edited for word in group]


def align_pairs(pairs):
    texts, sources = (
        word_hashes(pa.array([" ".join(words) for words in side]))
        for side in zip(*pairs)
    )
    shifts = pa.array([0] * len(pairs))
    removed = pa.nulls(len(pairs), pa.binary())
    return list(
        zip(*align_ranges(texts, sources, shifts, removed, PassageSearchConfig()))
    )


def test_matching_windows_agree_with_reference():
    rng = np.random.default_rng(0)
    for width, max_edits in ((1, 0), (2, 1), (7, 1), (16, 4), (70, 28)):
        windows, source = rng.integers(3, size=(30, width)), rng.integers(3, size=205)
        rows, ends = np.nonzero(
            reference_substring_distances(windows, source) <= max_edits
        )
        expected = set(
            zip(
                np.minimum(-(-ends // REPORT_INTERVAL) * REPORT_INTERVAL, len(source)),
                rows,
            )
        )
        actual = {
            (end, row)
            for end, matches in find_matching_windows(
                windows, source.tolist(), max_edits
            )
            for row in matches
        }
        assert actual == expected != set()


@pytest.mark.parametrize("percent", [5, 10, 20])
@pytest.mark.parametrize("lengths", [range(50, 61), range(61, 151)])
def test_aligns_passages_with_random_edits(lengths, percent):
    rng, pairs = random.Random(0), []
    for n in range(300):
        passage = generate_words(rng.choice(lengths), n)
        edited = apply_random_edits(passage, len(passage) * percent // 100, rng)
        context = [generate_words(30, (n, side)) for side in range(4)]
        pairs.append(
            (context[0] + edited + context[1], context[2] + passage + context[3])
        )
    assert len({row for row, *_ in align_pairs(pairs)}) >= 0.9 * len(pairs)


@pytest.mark.parametrize("vocabulary", ["a", "ab", "abcd"])
def test_aligns_long_repetitive_texts_within_time_limit(vocabulary):
    rng = random.Random(0)
    text, source = (rng.choices(vocabulary, k=20_000) for _ in range(2))
    text[700:800] = apply_random_edits(source[15_000:15_100], 8, rng)
    start_time = time.process_time()
    aligned_positions = {
        pos
        for _, start, end, *_ in align_pairs([(text, source)])
        for pos in range(start, end)
    }
    assert (
        aligned_positions >= set(range(705, 795))
        and time.process_time() - start_time < 30
    )


def test_query_removes_passages_found_by_brute_force(spark, folder):
    # Build synthetic texts from a few shared sentences and randomly edited passages.
    rng = random.Random(1)
    sentences = [generate_words(14, f"sentence {n}") for n in range(4)]
    shared_passages = [
        generate_words(rng.randint(55, 90), f"passage {n}") for n in range(4)
    ]
    texts = []
    for n in range(36):
        excerpt = rng.choice(shared_passages)[rng.choice([0, 0, 20]) :][
            : rng.choice([40, 99, 99])
        ]
        parts = [
            apply_random_edits(excerpt, rng.randint(0, 7), rng),
            *rng.choices(sentences, k=5),
        ]
        parts.insert(1, generate_words(25, n))
        texts.append([word for part in parts for word in part])
    df = make_df(
        spark,
        [(n, " ".join(text)) for n, text in enumerate(texts)],
        "doc_id bigint, text string",
    )
    df.write.parquet(table_path(folder, "documents"))

    word_ids = {
        word: n for n, word in enumerate({word for text in texts for word in text})
    }
    expected = set()
    removed = set()
    for row in queries.passage_dedup(spark, folder).collect():
        text, removed_positions = texts[row.doc_id], {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert row.text.split() == [
            word for pos, word in enumerate(text) if pos not in removed_positions
        ]
        assert (row.removed_words, row.has_repeat, row.n_passages) == (
            len(removed_positions),
            bool(removed_positions),
            len(row.passages),
        )
        for start, end, source_start, source_end, edits, source_id in row.passages:
            assert (
                source_id < row.doc_id
                and source_id in row.source_doc_ids
                and end - start >= max(50, 5 * edits)
            )
            assert (
                reference_edit_distance(
                    text[start:end], texts[source_id][source_start:source_end]
                )
                <= edits
            )
        removed |= {(row.doc_id, pos) for pos in removed_positions}
        # A matching 60-word window contains a passage even if all its edits are at the ends, where they are trimmed.
        windows = sliding_window_view([word_ids[word] for word in text], 60)
        for source in texts[: row.doc_id]:
            distances = reference_substring_distances(
                windows, np.array([word_ids[word] for word in source])
            ).min(axis=1)
            expected |= {
                (row.doc_id, start + n)
                for start in np.flatnonzero(distances <= 5)
                for n in range(10, 50)
            }
    assert len(expected) > 500 and expected <= removed


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_fenwick_tree_finds_best_predecessors():
    rng = random.Random(0)
    for _ in range(50):
        fragments = sorted(
            chaining.Fragment(*rng.choices(range(300), k=2), rng.randint(5, 25))
            for _ in range(40)
        )
        expected = []
        for fragment in fragments:
            gains = [
                score
                - chaining.GAP_COST
                * (fragment.start - prev.end + fragment.source_start - prev.source_end)
                for prev, score in zip(fragments, expected)
                if prev.end <= fragment.start
                and prev.source_end <= fragment.source_start
            ]
            expected.append(fragment.length + max([0, *gains]))
        assert chaining.compute_chain_scores(fragments)[0] == pytest.approx(expected)
        assert sorted(sum(chaining.chain_fragments(fragments), [])) == fragments


def test_removes_later_duplicates_and_preserves_other_text(spark):
    exact = generate_text(50, "exact")
    fuzzy = generate_text(150, "fuzzy")
    short = generate_text(49, "short")
    long = generate_text(40_000, "long")
    first = f"{generate_text(300, 0)} {exact} <a> {fuzzy} <b> {short} <c>"
    edited = (
        replace_words(fuzzy, [20, 50, 80, 110, 130])
        .replace("x50 ", "")
        .replace("x80", "x80 and more")
    )
    prefix = " ".join(generate_text(55, "late").split()[:45])
    late = generate_text(55, "late")
    middle = generate_text(60, "middle")
    excerpts = " ".join(long.split()[:500]), " ".join(long.split()[560:1000])
    cases = [
        (1, first, first),
        (2, f"é\t<d> {edited}\n<e>", "é\t<d> <e>"),
        (3, f"<f> {short} <g>", f"<f> {short} <g>"),
        (4, long, long),
        (5, long, ""),
        (6, f"{excerpts[0]} <h> {middle} <i> {excerpts[1]}", f"<h> {middle} <i> "),
        (7, f"{prefix} <j>", f"{prefix} <j>"),
        (8, late, late),
        (9, f"<k> {late} <l>", "<k> <l>"),
        *(
            (n, text, text)
            for n, text in [(10, None), (11, ""), (12, "ha " * 500), (None, first)]
        ),
        *[(13, generate_text(70, "twice"), generate_text(70, "twice"))] * 2,
        *[(14, f"{generate_text(70, 'twice')} <m>", "<m>")] * 2,
        (15, "ha " * 500, ""),
        *((n, f"<{n}> {exact} </{n}>", f"<{n}> </{n}>") for n in range(100, 400)),
    ]
    result = collect_intact(
        remove_repeated_passages(make_documents_df(spark, [case[:2] for case in cases]))
    )
    assert sorted(((row["doc_id"], row["text"]) for row in result), key=str) == sorted(
        (c[::2] for c in cases), key=str
    )
    (passage,) = next(row["passages"] for row in result if row["doc_id"] == 2)
    assert passage == {
        "start": 2,
        "end": 153,
        "source_id": 1,
        "source_start": 351,
        "source_end": 501,
        "edits": 7,
    }


def test_finds_first_occurrence_with_negative_extreme_and_tied_ids(spark):
    shared = generate_text(60, "shared")
    tied = generate_text(60, "tied")
    min_id = -(2**63)
    rows = [(doc_id, f"<{doc_id}> {shared}") for doc_id in (2**63 - 1, 0, -5, min_id)]
    rows += [(7, f"<a> {tied}"), (7, f"<b> {tied}")]
    result = collect_intact(remove_repeated_passages(make_documents_df(spark, rows)))
    sources = sorted(
        (row["doc_id"], [passage["source_id"] for passage in row["passages"]])
        for row in result
    )
    assert sources == [
        (min_id, []),
        (-5, [min_id]),
        (0, [min_id]),
        (7, []),
        (7, [7]),
        (2**63 - 1, [min_id]),
    ]


def test_earlier_excerpts_do_not_mask_duplicate_passage(spark):
    rng, cases = random.Random(0), []
    for n in range(150):
        words = [f"{word}{n}" for word in generate_text(rng.randint(50, 56), n).split()]
        excerpt = " ".join(words[rng.randint(2, 6) :][: rng.randint(38, 45)])
        passage = " ".join(words)
        first, second = (
            (excerpt, passage) if n % 2 else ("", f"{excerpt} <a{n}> {passage}")
        )
        cases += [(3 * n, first, first), (3 * n + 1, second, second)]
        cases.append((3 * n + 2, f"<b{n}> {passage} <c{n}>", f"<b{n}> <c{n}>"))
    result = collect_intact(
        remove_repeated_passages(make_documents_df(spark, [case[:2] for case in cases]))
    )
    assert sorted((row["doc_id"], row["text"]) for row in result) == [
        case[::2] for case in cases
    ]


def run_passage_removal(spark, texts):
    result = collect_intact(
        remove_repeated_passages(make_documents_df(spark, list(enumerate(texts))))
    )
    return [row["text"] for row in sorted(result, key=lambda row: row["doc_id"])]


def test_removes_edited_passage_with_one_long_exact_match(spark):
    # The passages and edits are synthetic.
    sources = [generate_text(60, f"sparse {n}") for n in range(20)]
    duplicates = [
        f"<a{n}> {replace_words(text, range(19, 60, 9))} <b{n}>"
        for n, text in enumerate(sources)
    ]
    assert run_passage_removal(spark, sources + duplicates) == sources + [
        f"<a{n}> <b{n}>" for n in range(20)
    ]


def test_removes_long_edited_passage_in_full(spark):
    # The passages and edits are synthetic.
    sources, duplicates = [], []
    for n, positions in enumerate([range(40, 595, 9), range(8, 560, 9)] * 3):
        passage = generate_text(600, f"far {n}")
        sources.append(f"{generate_text(1 + 50 * n, n)} {passage} <end>")
        duplicates.append(f"<a{n}> {replace_words(passage, positions)} <b{n}>")
    assert run_passage_removal(spark, sources + duplicates) == sources + [
        f"<a{n}> <b{n}>" for n in range(6)
    ]


def test_finds_passages_up_to_max_edit_distance(spark):
    # The passages and edits are synthetic.
    rng = random.Random(0)
    sources = []
    duplicates = []
    for n, (length, percent, edit_mode) in enumerate(
        product(range(50, 151, 10), (5, 10, 20), range(4))
    ):
        words, num_edits = [
            f"w{n}.{pos}" for pos in range(length)
        ], length * percent // 100
        sources.append(" ".join(words))
        spaced_positions = [
            4 + (length - 9) * i // (num_edits - 1) for i in range(num_edits)
        ]
        for i, pos in enumerate(
            spaced_positions
            if edit_mode < 2
            else rng.sample(range(4, length - 4), num_edits)
        ):
            words[pos] = "other" if edit_mode % 2 else [f"more {words[pos]}", ""][i % 2]
        duplicates.append(f"<a{n}> {' '.join(words)} <b{n}>")
    assert run_passage_removal(spark, sources + duplicates) == sources + [
        f"<a{n}> <b{n}>" for n in range(len(duplicates))
    ]


def test_preserves_heavily_edited_copies_and_common_phrases(spark):
    # The texts and edits are synthetic.
    source = generate_text(200, "loose")
    words = generate_text(80, "phrases").split()
    phrases = [" ".join(words[start : start + 6]) for start in range(0, 75, 2)]
    texts = [
        source,
        replace_words(source, [pos for pos in range(200) if pos % 7 > 4]),
        *phrases,
        " ".join(words),
    ]
    assert run_passage_removal(spark, texts) == texts


def test_finds_edited_passage_after_any_number_of_excerpts(spark):
    # The passages, excerpts and edits are synthetic. Every matching run in the duplicate first occurs in an excerpt.
    texts, expected_by_id = [], {}
    for n, num_decoys in enumerate([0, 1, 5, 40]):
        passage = generate_text(52, f"hidden {n}")
        words = passage.split()
        texts += [" ".join(words[:26]), " ".join(words[27:])]
        texts += [
            " ".join([*words[:26], generate_text(30, (n, decoy)), *words[27:]])
            for decoy in range(num_decoys)
        ]
        texts += [passage, f"<a{n}> {replace_words(passage, [26])} <b{n}>"]
        expected_by_id[len(texts) - 1] = f"<a{n}> <b{n}>"
    assert run_passage_removal(spark, texts) == [
        expected_by_id.get(doc_id, text) for doc_id, text in enumerate(texts)
    ]


def test_batched_processing_finds_same_passages_without_full_corpus_shuffle(
    spark, monkeypatch
):
    def spy_join(ranges_df, words_df, *args, **kwargs):
        if "words" in words_df.columns and "number" in words_df.columns:
            shuffled_counts.append(words_df.count())
        return original_join(ranges_df, words_df, *args, **kwargs)

    shared = generate_text(80, "shared")
    excerpts = [" ".join(shared.split()[start : start + 30]) for start in (0, 25, 50)]
    texts = excerpts + [
        f"{generate_text(20, n)} {replace_words(shared, [10 + n])} {generate_text(20, -n - 1)}"
        for n in range(30)
    ]
    df = make_documents_df(spark, enumerate(texts))
    shuffled_counts = []
    original_join = passages.sharded_join
    expected = sorted(remove_repeated_passages(df).collect())
    monkeypatch.setattr(passages, "sharded_join", spy_join)
    monkeypatch.setattr(passages, "_LEAST_WORDS_PER_SHARE", 2000)
    assert sorted(remove_repeated_passages(df).collect()) == expected
    assert sum(row.removed_words >= 80 for row in expected) == 29 and 0 < max(
        shuffled_counts
    ) < len(texts)


def test_deduplicates_ranges_within_task_keeping_earliest_document():
    config = PassageSearchConfig()
    runs = pa.array([np.array([(0, 60, 1, 3, 0, False)], RUN_DTYPE).tobytes()] * 3)
    _, pairs, *_, anchor_ids = passage_search.wanted_pairs(
        runs, pa.array([[{"start": 0, "end": 1}]] * 3), config
    )
    anchors = pa.array([anchor_ids[:1].tolist()] * 3)
    keys = pa.array([pairs[:1].astype(">i8").tobytes()] * 3)
    words = word_hashes(
        pa.array([generate_text(60, 0), generate_text(60, 0), generate_text(60, 1)])
    )
    rows, *_ = passage_search.held_pairs(
        runs, anchors, keys, words, pa.array([9, 4, 7]), config
    )
    assert sorted(rows) == [1, 2]


def test_temporary_tables_use_zstd_and_session_config_is_restored(spark, monkeypatch):
    def spy_materialize(df):
        stored_df = original_materialize(df)
        codecs.update(path.split(".")[-2] for path in stored_df.inputFiles())
        return stored_df

    codecs = set()
    original_materialize = frames.materialize
    monkeypatch.setattr(frames, "materialize", spy_materialize)
    remove_repeated_passages(
        make_documents_df(spark, enumerate([generate_text(60, 0)] * 2))
    )
    assert (
        codecs == {"zstd"}
        and spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"
    )


def test_ranks_sources_and_prunes_unmatched_ones_before_joining_words(
    spark, monkeypatch
):
    copied = generate_words(80, "copied")
    quoted = generate_words(80, "quoted")
    texts = [
        " ".join(part)
        for part in (
            copied[:30],
            copied[50:],
            copied,
            copied,
            quoted[:38],
            quoted[42:],
            quoted,
        )
    ]
    ranked_dtypes = []
    candidate_ids = []
    original_with_leader = passages.with_leader
    original_trials = passages._trials

    def spy_with_leader(df, *args):
        ranked_dtypes.extend(dtype for _, dtype in df.dtypes)
        return original_with_leader(df, *args)

    def spy_trials(queries_df, sources_df, config):
        candidate_ids.extend(row.doc_id for row in sources_df.collect())
        return original_trials(queries_df, sources_df, config)

    monkeypatch.setattr(passages, "with_leader", spy_with_leader)
    monkeypatch.setattr(passages, "_trials", spy_trials)
    rows = (
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed_words for row in rows] == [0, 0, 0, 80, 0, 0, 0]
    assert ranked_dtypes and "binary" not in ranked_dtypes
    assert 6 not in candidate_ids
