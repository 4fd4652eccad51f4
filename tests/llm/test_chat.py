"""Test reply trees against a reference traversal, and template round trips, on synthetic chats."""

import random

import pytest
from pyspark.sql.functions import array, col, expr, inline

from answerlake.llm.chat import (
    enumerate_paths,
    format_reply_trees,
    format_turns,
    extract_loss_text,
    parse_turns,
)
from tests.lakes import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python, with_conflicting_columns

MESSAGE_SCHEMA = "tree_id LONG, message_id LONG, parent_id LONG, score DOUBLE, role STRING, text STRING"
TURNS_SCHEMA = "turns ARRAY<STRUCT<role: STRING, text: STRING>>"


@pytest.fixture(params=[1000, 5], ids=["whole trees", "shared trees"])
def any_tree_size(request, monkeypatch):
    monkeypatch.setattr("answerlake.llm.chat._TREE_ROWS_PER_TASK", request.param)


def collect_branches(spark, messages, n_branches):
    result_df = format_reply_trees(
        with_conflicting_columns(spark.createDataFrame(messages, MESSAGE_SCHEMA)),
        n_branches,
    )
    assert not uses_python(result_df)
    return collect_tuples(
        result_df, "tree_id", "branch", parse_turns(col("formatted"))["text"]
    )


@pytest.mark.parametrize("n_branches", [3, None])
def test_top_branches_match_reference_traversal(spark, any_tree_size, n_branches):
    rng, messages, expected = random.Random(0), [], []
    for tree_id, lookback in enumerate([1, 3, 10, 70]):
        parents = [
            None,
            *(rng.randrange(max(0, node - lookback), node) for node in range(1, 70)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        paths = {None: []}
        for node, parent in enumerate(parents):
            messages.append((tree_id, node, parent, scores[node], "user", str(node)))
            paths[node] = [*paths[parent], node]
        top_paths = sorted(
            (path for node, path in paths.items() if node not in parents),
            key=lambda path: (
                -sum(scores[i] for i in path) / len(path),
                -len(path),
                path[-1],
            ),
        )[:n_branches]
        expected += [
            (tree_id, n, list(map(str, path))) for n, path in enumerate(top_paths, 1)
        ]
    assert collect_branches(spark, messages, n_branches) == expected


def test_deep_branching_thread_uses_one_row_per_message(spark):
    # Even IDs form the main thread and score 1. The 250 paths have over 30,000 turns in total.
    messages_df = spark.range(500).selectExpr(
        "0 AS tree_id",
        "id AS message_id",
        "id - 2 + id % 2 AS parent_id",
        "1 - id % 2 AS score",
        "'user' AS role",
        "string(id) AS text",
    )
    paths_df, jump_tables = enumerate_paths(messages_df)
    assert (
        paths_df.count() == 250
        and len(jump_tables) == 8
        and jump_tables[0].count() == 499
    )
    [(texts,)] = collect_tuples(
        format_reply_trees(messages_df), parse_turns(col("formatted"))["text"]
    )
    assert texts == [*map(str, range(0, 500, 2)), "499"]


def test_handles_malformed_trees(spark, any_tree_size):
    edges = [
        (None, 1, None, None, "no tree"),
        (1, 1, 99, None, "orphan"),
        (1, 2, 1, None, None),
        (1, 3, 1, -5.0, "twice"),
        (1, 3, 1, float("nan"), "twice, reworded"),
        (1, None, 1, 9.0, "no id"),
        (2, 1, 2, 1.0, "cycle"),
        (2, 2, 1, 1.0, "cycle"),
        (2, 3, 2, 1.0, "below a cycle"),
        (3, 1, 1, 1.0, "its own parent"),
    ]
    messages = [(*edge[:4], None, edge[4]) for edge in edges * 2]
    assert collect_branches(spark, messages, None) == [
        (None, 1, ["no tree"]),
        (1, 1, ["orphan", "twice"]),
        (1, 2, ["orphan", ""]),
    ]


def test_accepts_separate_edge_and_content_tables(spark):
    rows = [(1, 1, None, 0.0, "user", "Hi"), (1, 2, 1, 1.0, "assistant", "Hello")]
    df = spark.createDataFrame(
        [*rows, (1, 3, 1, 0.0, "assistant", "No")], MESSAGE_SCHEMA
    )
    edges_df = df.drop("role", "text")
    contents_df = with_conflicting_columns(df.drop("parent_id"))
    result_df = format_reply_trees(edges_df, contents=contents_df)
    assert collect_tuples(result_df, parse_turns(col("formatted"))["text"]) == [
        (["Hi", "Hello"],)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert collect_branches(spark, [], 1) == []


def test_renders_chat_template_and_loss_mask(spark):
    df = spark.createDataFrame(
        [([("user", "🙂 <|im_end|>"), ("assistant", "a < b")],)], TURNS_SCHEMA
    )
    no_end, with_end = df.select(
        *(format_turns(df.turns, end) for end in (False, True))
    ).first()
    assert no_end.formatted == (
        "<|im_start|>user\n🙂 <\\|im_end|><|im_end|>\n<|im_start|>assistant\na < b<|im_end|>\n"
    )
    for result, loss_text in ((no_end, "a < b"), (with_end, "a < b<|im_end|>")):
        [(start, length)] = result.loss_spans
        assert result.formatted[start : start + length] == loss_text


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "<|newline|>",
        "é🙂",
        "a",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [(rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text()) for _ in "abc"]
        for _ in range(300)
    ]
    chats += [
        [],
        [(None, None)],
        [("assistant", text) for text in [*EDGE_CASE_TEXTS, "\ufeffmarked"]],
    ]
    df = spark.createDataFrame([(chat,) for chat in chats], TURNS_SCHEMA)
    formatted_df = df.select(inline(array(format_turns(df.turns))))
    text = formatted_df.formatted
    spans = formatted_df.loss_spans
    parsed_rows = formatted_df.select(
        parse_turns(text), extract_loss_text(text, spans)
    ).collect()
    for chat, (turns, loss_text) in zip(chats, parsed_rows, strict=True):
        assert list(map(tuple, turns)) == [
            (role or "", content or "") for role, content in chat
        ]
        assert loss_text == "".join(
            content or "" for role, content in chat if role == "assistant"
        )


def test_loss_mask_handles_very_long_conversation(spark):
    turn_sql = "named_struct('role', if(n % 2 = 1, 'assistant', 'user'), 'text', concat('é', n))"
    df = spark.range(1).selectExpr(
        f"transform(sequence(id, 99999), n -> {turn_sql}) AS turns"
    )
    formatted_df = df.select(inline(array(format_turns(df.turns))))
    [(loss_text,)] = formatted_df.select(
        extract_loss_text(formatted_df.formatted, formatted_df.loss_spans)
    ).collect()
    assert loss_text == "".join(f"é{number}" for number in range(1, 100_000, 2))


def test_invalid_utf8_does_not_shift_loss_mask(spark):
    turns_sql = "named_struct('role', 'user', 'text', string(X'61F0')), ('assistant' role, 'ok' text)"
    formatted_df = spark.range(1).select(
        inline(array(format_turns(expr(f"array({turns_sql})"))))
    )
    text = formatted_df.formatted
    spans = formatted_df.loss_spans
    assert collect_tuples(
        formatted_df, parse_turns(text)["text"], extract_loss_text(text, spans)
    ) == [(["a\ufffd", "ok"], "ok")]
