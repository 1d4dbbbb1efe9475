"""Tests for reply tree formatting and the chat template, using synthetic conversations."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product
from statistics import fmean

from pyspark.sql import functions as F

from reelkeep.llm.chat_digests import digest_conversations
from reelkeep.llm.chat_template import escape, parse_turns, unescape, with_learned_texts
from reelkeep.llm.queries import chat_digests
from reelkeep.llm.reply_trees import format_conversations, format_reply_trees
from reelkeep.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, make_df, collect_tuples

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_chats(chats_df, *key_columns):
    rows = collect_tuples(chats_df.select(*key_columns, parse_turns(F.col("text"))))
    return [(*row[:-1], [tuple(turn.values()) for turn in row[-1]]) for row in rows]


def test_escape_round_trips_and_leaves_no_special_tokens(spark):
    texts = [
        "".join(parts)
        for parts in product(["<", "|", "\\", ">", "\n", "im_end"], repeat=5)
    ]
    escaped_col = escape(F.col("text"))
    result_df = make_df(spark, "text string", zip(texts)).select(
        "text", escaped_col, unescape(escaped_col)
    )
    assert all(
        unescaped == text and "<|" not in escaped
        for text, escaped, unescaped in collect_tuples(result_df)
    )


def test_top_branches_match_brute_force_traversal(spark):
    rng, rows = random.Random(1), []
    for tree_id, size in enumerate([1, 6, 40, 300]):
        for message_id in range(size):
            parent_id = (
                rng.randrange(max(message_id - 9, 0), message_id)
                if message_id
                else None
            )
            role = rng.choice(["user", "assistant"])
            rows.append(
                (
                    tree_id,
                    message_id,
                    parent_id,
                    float(rng.randrange(3)),
                    role,
                    f"says {message_id}",
                )
            )
    messages_by_id = {row[:2]: row for row in rows}
    paths = defaultdict(list)
    for tree_id, leaf_id in messages_by_id.keys() - {(row[0], row[2]) for row in rows}:
        path = [messages_by_id[tree_id, leaf_id]]
        while path[0][2] is not None:
            path.insert(0, messages_by_id[tree_id, path[0][2]])
        paths[tree_id].append(
            (-fmean(row[3] for row in path), -len(path), leaf_id, path)
        )
    expected = [
        (tree_id, branch, -score, [row[4:] for row in path])
        for tree_id in paths
        for branch, (score, *_, path) in enumerate(sorted(paths[tree_id])[:3], start=1)
    ]
    chats_df = format_reply_trees(
        with_clashing_columns(make_df(spark, MESSAGES_SCHEMA, rows)), branches=3
    )
    assert_same_rows(
        collect_chats(chats_df, "tree_id", "branch", "branch_score"), expected
    )


def test_treats_orphans_as_roots_and_handles_cycles_duplicates_and_nulls(spark):
    rows = [
        *[(1, 1, 99, None, "user", "orphan")] * 2,
        (1, 2, 1, float("nan"), None, None),
        (1, 3, 1, 0.0, "assistant", "tied, with the higher id"),
        *[(2, n, (n + 1) % 3, 9.0, "user", "cycle") for n in range(3)],
        (2, 3, 0, 9.0, "user", "below the cycle"),
        (2, 4, 4, 9.0, "user", "its own parent"),
        (2, 5, None, -1.0, "user", "sound"),
        (None, 1, None, 0.0, "user", "no tree"),
        (3, None, None, 0.0, "user", "no id"),
    ]
    chats_df = format_reply_trees(make_df(spark, MESSAGES_SCHEMA, rows))
    expected = [(1, [("user", "orphan"), ("", "")]), (2, [("user", "sound")])]
    assert_same_rows(collect_chats(chats_df, "tree_id"), expected)


def test_conversations_round_trip_and_loss_mask_selects_only_assistant_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|",
        "ends in <",
    ]
    roles = ["assistant", "user", None, "two\nlines <|im_end|> 100% a+b"]
    turns_by_conv = {
        1: [(role, text) for text in texts for role in roles],
        2: [(roles[n % 2], f"turn {n}") for n in range(70)],
        3: [
            ("user", "tie"),
            ("user", "twice"),
            ("user", "twice"),
            ("assistant", "no number"),
        ],
    }
    rows = [
        (conv_id, 5 * n - 7, *turn)
        for conv_id in (1, 2)
        for n, turn in enumerate(turns_by_conv[conv_id])
    ]
    rows += [(3, n, *turn) for n, turn in zip([0, 0, 0, None], turns_by_conv[3])] + [
        (None, 0, "user", "")
    ]
    turns_df = with_clashing_columns(make_df(spark, TURNS_SCHEMA, rows[::-1]))
    chats_df = with_learned_texts(format_conversations(turns_df))
    expected = [
        (
            conv_id,
            [text or "" for role, text in turns if role == "assistant"],
            [(role or "", text or "") for role, text in turns],
        )
        for conv_id, turns in turns_by_conv.items()
    ]
    assert_same_rows(collect_chats(chats_df, "conv_id", "learned_texts"), expected)


def test_digests_match_hashes_of_input_turns(spark):
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(7, 0, "user", "<|é"), (7, 1, "assistant", "😀<|")]
    )
    digests = [
        sha256(t.encode()).hexdigest() for t in ("user\n<|é\nassistant\n😀<|\n", "😀<|")
    ]
    formatted = (
        "<|im_start|>user\n<\\|é<|im_end|>\n<|im_start|>assistant\n😀<\\|<|im_end|>\n"
    )
    assert collect_tuples(chat_digests(turns_df)) == [
        (7, 2, digests[0], 3, digests[1], len(formatted))
    ]


def test_large_conversation_is_split_across_partitions(spark, as_if_large):
    turns = [(1, n, ["user", "assistant"][n % 2], f"<|turn {n}é") for n in range(8)]
    turns[3:4] *= 300
    turns_df = make_df(spark, TURNS_SCHEMA, [*turns[::-1], (2, 0, "user", "short")])
    parts_df = format_conversations(turns_df, part_turns=7).withColumn(
        "task", F.spark_partition_id()
    )
    parts_df = materialize(parts_df)
    large_conv_parts = sorted(
        collect_chats(parts_df.filter("conv_id = 1"), "part", "task")
    )
    assert [len(part_turns) for *_, part_turns in large_conv_parts] == [7] * 43 + [6]
    assert [turn for *_, part_turns in large_conv_parts for turn in part_turns] == [
        turn[2:] for turn in turns
    ]
    assert len({partition_id for _, partition_id, _ in large_conv_parts}) > 2

    full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    assistant_text = "".join(text for *_, role, text in turns if role == "assistant")
    digests = [
        sha256(text.encode()).hexdigest()
        for text in (full_text, assistant_text, "user\nshort\n", "")
    ]
    expected = [
        (1, 307, digests[0], len(assistant_text), digests[1]),
        (2, 1, digests[2], 0, digests[3]),
    ]
    assert_same_rows(digest_conversations(parts_df).drop("formatted_chars"), expected)


def test_empty_input_returns_no_conversations(spark):
    assert collect_tuples(chat_digests(make_df(spark, TURNS_SCHEMA, []))) == []
    assert collect_tuples(format_reply_trees(make_df(spark, MESSAGES_SCHEMA, []))) == []
