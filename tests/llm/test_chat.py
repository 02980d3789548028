"""All conversations in this module are synthetic test data."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from crewledger.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from crewledger.llm.chat_windows import TokenBudget, chat_windows, target_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_records,
    with_conflicting_columns,
)
from tests.support import get_query_plan, rows_of


def make_conversations_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def parse_windows(windows_df) -> dict[int | None, list[dict]]:
    """Return each conversation's windows in order, with ``context`` and ``new`` turns as (role, text) pairs."""
    text = col("text")
    windows_by_conv = defaultdict(list)
    parsed_df = windows_df.withColumns(
        {"turns": parse_turns(text), "targets": target_texts(text, col("loss_spans"))}
    )
    for row in sorted(collect_records(parsed_df), key=lambda row: row["first_turn"]):
        turns = [(turn["role"], turn["text"]) for turn in row["turns"]]
        windows_by_conv[row["conv_id"]].append(
            row
            | {
                "context": turns[: row["context_turns"]],
                "new": turns[row["context_turns"] :],
            }
        )
    return windows_by_conv


def test_escape_leaves_no_control_strings_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<[\\/\n$", "s>", "INST]", "\\\\", "🙂"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)]
    df = make_df(spark, zip(texts), text=pa.string()).withColumn(
        "escaped", escape(col("text"))
    )
    for text, escaped, restored in rows_of(
        df.withColumn("restored", unescape(col("escaped")))
    ):
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )
    assert (
        spark.range(1).select(escape(lit("a[0] < b \\ [INST]"))).first()[0]
        == "a[0] < b \\ [\\INST]"
    )


def test_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    turns = [
        ("system", "be"),
        ("user", "one"),
        ("assistant", "1🙂"),
        ("user", "two"),
        ("assistant", "</s>"),
    ]
    turns_df = make_conversations_df(
        spark, [(7, i, *turn) for i, turn in enumerate(turns)]
    )
    windows = parse_windows(
        chat_windows(turns_df, TokenBudget(tokens=20, history=9), length)
    )[7]
    assert [
        (w["first_turn"], w["text"], w["n_tokens"], w["context_turns"], w["targets"])
        for w in windows
    ] == [
        (
            1,
            "<s>[SYS]be[/SYS][INST]one[/INST][ANSWER]1🙂</s>[INST]two[/INST]",
            19,
            0,
            ["1🙂"],
        ),
        (
            5,
            "<s>[SYS]be[/SYS][ANSWER]1🙂</s>[INST]two[/INST][ANSWER]<\\/s></s>",
            20,
            3,
            ["</s>"],
        ),
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_long_conversations_respect_token_budget_and_round_trip(request, session):
    rng = random.Random(1)
    budget = TokenBudget(tokens=60, history=20, windows_per_chapter=3)
    conversations = {}
    for conv_id, n_turns in enumerate([1500, 1, 2, *[30] * 20]):
        roles = rng.choices(
            ["user", "assistant", "tool", "system"], [10, 10, 1, 0.5], k=n_turns
        )
        conversations[conv_id] = [
            (role, f"{n}:".ljust(rng.choice([1, 5, 9, 20, 70]), "x"))
            for n, role in enumerate(roles)
        ]
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows_df = chat_windows(
        make_conversations_df(
            request.getfixturevalue(session), rng.sample(rows, len(rows))
        ),
        budget,
        length,
    )
    windows_by_conv = parse_windows(windows_df)
    assert windows_by_conv.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        assert [
            turn for window in windows_by_conv[conv_id] for turn in window["new"]
        ] == turns
        for window in windows_by_conv[conv_id]:
            prior_turns = turns[: window["first_turn"] - 1]
            latest_system = [turn for turn in prior_turns if turn[0] == "system"][-1:]
            prefix = [
                turn
                for turn in latest_system
                if len(turn[1]) + 2 <= 30 and window["new"][0][0] != "system"
            ]
            history = window["context"][len(prefix) :]
            assert (
                window["context"][: len(prefix)] == prefix
                and history == prior_turns[len(prior_turns) - len(history) :]
            )
            assert sum(len(text) + 2 for _, text in history) <= budget.history
            assert window["targets"] == [
                text for role, text in window["new"] if role == "assistant"
            ]
            assert window["n_tokens"] == 1 + sum(
                len(text) + 2 for _, text in window["context"] + window["new"]
            )
            assert window["over_budget"] == (window["n_tokens"] > 60)
            assert not window["over_budget"] or (len(window["new"]), history) == (1, [])


def test_edge_case_rows_round_trip(spark):
    rows = [
        *[(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
        *[
            (2, None, "user", "last"),
            (2, 1, "user", "b"),
            (2, 1, "user", "a"),
            (2, 1, "user", "a"),
        ],
        *[(None, 0, None, None), (None, 1, "[/ROLE]</s>", "[/TURN]")],
    ]
    actual = parse_windows(
        chat_windows(
            with_conflicting_columns(
                make_conversations_df(spark, rows),
                "tokens",
                "before",
                "system",
                "chapter",
            )
        )
    )
    assert {
        conv_id: [turn for window in windows for turn in window["new"]]
        for conv_id, windows in actual.items()
    } == {
        1: [("assistant", text or "") for text in EDGE_CASE_TEXTS],
        2: [("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("", ""), ("[/ROLE]</s>", "[/TURN]")],
    }
    assert [text for window in actual[1] for text in window["targets"]] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert chat_windows(make_conversations_df(spark, [])).collect() == []


def test_query_plan_has_one_shuffle_and_no_python_udfs(spark, output):
    make_conversations_df(spark, [(1, 0, "user", "hello")]).write.parquet(
        f"{output}/turns"
    )
    plan = get_query_plan(chat_windows(spark.read.parquet(f"{output}/turns"))).split(
        "\n\n"
    )[0]
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )
