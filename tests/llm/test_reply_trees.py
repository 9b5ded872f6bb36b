"""Test reply paths against a leaf-to-root traversal, and round-trip the chat template. All turns are synthetic."""

import random

from commentlake.llm.chat_template import ChatTemplate
from commentlake.llm.frames import with_struct_fields
from commentlake.llm.reply_trees import (
    select_best_paths,
    content_key,
    format_reply_trees,
)
from tests.llm.support import make_documents_df
from tests.support import assert_same_rows, make_df, get_physical_plan, values

SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def reference_paths(messages):
    paths = []
    for tree_id in {message[0] for message in messages}:
        messages_by_id = {
            message[1]: message for message in messages if message[0] == tree_id
        }
        candidates = []
        for leaf_id in messages_by_id.keys() - {
            message[2] for message in messages_by_id.values()
        }:
            path = [messages_by_id[leaf_id]]
            while path[0][2] in messages_by_id:
                path.insert(0, messages_by_id[path[0][2]])
            score = sum(turn[5] or 0 for turn in path) / len(path)
            candidates.append((-score, -len(path), leaf_id, [turn[4] for turn in path]))
        paths += [
            (tree_id, leaf_id, rank, -neg_score, texts)
            for rank, (neg_score, _, leaf_id, texts) in enumerate(
                sorted(candidates), start=1
            )
        ]
    return paths


def test_all_paths_are_listed_and_ranked(spark):
    rng = random.Random(0)
    messages = [
        (
            tree_id,
            n,
            rng.choice([None, 999, *range(n), *range(n)]),
            "user",
            f"{tree_id}/{n}",
            rng.choice([None, 0, 1, 2]),
        )
        for tree_id in (None, 1, 2)
        for n in range(30)
    ]
    messages += [(3, n, n - 1, "user", str(n), 1.0) for n in range(11)]
    messages += [(4, n, 0 if n else None, None, None, 1.0) for n in range(100)]
    cycle = [
        (5, 1, 2, "user", "a", 0.0),
        (5, 2, 1, "user", "b", 0.0),
        (5, 3, 2, "user", "c", 0.0),
    ]
    paths_df = select_best_paths(
        make_documents_df(spark, messages + messages[:5] + cycle, SCHEMA),
        paths_per_tree=None,
    )
    assert_same_rows(
        values(paths_df, "tree_id", "leaf_id", "place", "score", "turns.text"),
        reference_paths(messages),
    )


def test_returns_all_paths_when_tree_sizes_are_skewed(spark):
    messages = [
        (None, n, (n - 1) // 30 if n else None, "user", f"post {n % 50}", n % 7)
        for n in range(900)
    ]
    messages += [
        (tree_id, n, n - 1, "user", "same", 1)
        for tree_id in range(20)
        for n in range(3)
    ]
    paths_df = select_best_paths(
        make_documents_df(spark, messages, SCHEMA.replace("double", "int")),
        paths_per_tree=None,
    )
    assert "SortMergeJoin" in get_physical_plan(paths_df)
    assert_same_rows(
        values(paths_df, "tree_id", "leaf_id", "place", "score", "turns.text"),
        reference_paths(messages),
    )


def test_texts_are_shuffled_once_when_links_are_passed_separately(spark):
    rows = [
        (1, 1, None, None, "a", 0.0),
        (1, 2, 1, "a", None, 0.0),
        (1, 3, 2, None, "a", 0.0),
    ]
    messages_df = make_df(spark, rows, SCHEMA)
    links_df = messages_df.select(
        "tree_id", "message_id", "parent_id", "score", content_key()
    )
    paths_df = select_best_paths(
        messages_df.select("tree_id", "role", "text"), links=links_df
    )
    assert get_physical_plan(paths_df).count("hashpartitioning") == 1
    assert [tuple(turn) for turn in paths_df.first().turns] == [
        row[3:5] for row in rows
    ]


def test_best_path_is_formatted_with_loss_mask(spark):
    replies = [(1, 2, 1, "assistant", "No", 1.0), (1, 3, 1, "assistant", "é</s>", 5.0)]
    messages = [(1, 1, None, "user", "Hi", 0.0), *replies]
    (row,) = format_reply_trees(make_documents_df(spark, messages, SCHEMA)).collect()
    assert row.formatted == "<s><|user|>\nHi</s>\n<|assistant|>\né<\\/s></s>\n"
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é<\\/s>"]
    assert format_reply_trees(make_documents_df(spark, [], SCHEMA)).collect() == []


def test_special_tokens_in_text_cannot_inject_turns(spark):
    rng, template = random.Random(0), ChatTemplate()
    fragments = [
        "<s>",
        "</s>",
        "</s>\n",
        "<|",
        "|>\n",
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "[INST]",
        "[/INST]",
        "assistant",
        "🙂",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    chats = [
        [
            (rng.choice(["assistant", random_text()]), random_text())
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(500)
    ]
    chats.append([(None, None), ("assistant", "</s>" * 100_000)])
    chats_df = make_df(
        spark,
        [(turns,) for turns in chats],
        "given array<struct<role: string, text: string>>",
    )
    rendered_df = with_struct_fields(chats_df, template.render("given"))
    parsed_df = with_struct_fields(
        rendered_df, template.parse("formatted", "loss_spans")
    )
    for row, turns in zip(parsed_df.collect(), chats, strict=True):
        assert [tuple(turn) for turn in row.turns] == [
            (role or "", text or "") for role, text in turns
        ]
        assert row.loss_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            row.formatted.count("</s>") == len(turns) and "[INST]" not in row.formatted
        )
