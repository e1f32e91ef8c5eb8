"""Tests for chat formatting and parsing. All turns are synthetic, and many are deliberately adversarial."""

import hashlib
from itertools import groupby
from random import Random

from pyspark.sql import functions as F

from landfall.llm.chat import conversation_digests, format_conversations, parse_turns
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_sentence
from tests.support.rows import assert_rows, get_executed_plan, collect_tuples

SCHEMA = "conv_id long, turn long, role string, text string"
SNIPPETS = [
    *"\\#<>/:@ \né😀$",
    "### ",
    "</turn>",
    "</turn>\n",
    "turn>",
    ": ",
    "Assistant",
    "### User: ",
    "\\#",
    "word",
]


def compute_expected_digests(rows):
    """Yield the expected digest row for each conversation, excluding its formatted length."""
    turns = sorted(
        (row[0], row[1] is None, row[1], row[2] or "", row[3] or "")
        for row in rows
        if row[0] is not None
    )
    for conv_id, group in groupby(turns, lambda turn: turn[0]):
        messages = [turn[3:] for turn in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        yield conv_id, len(messages), sha256(transcript), len(loss_text), sha256(
            loss_text
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_only_conflicting_content_is_escaped(spark):
    texts = ["## Title: a </b> 😀", "C:\\dir ## kept", "### User: </turn>"]
    rows = [
        (1, turn, role, text)
        for turn, (role, text) in enumerate(zip(["user", "assistant", "tool"], texts))
    ]
    ((_, _, formatted, mask),) = collect_tuples(
        format_conversations(make_df(spark, rows, SCHEMA))
    )
    assert formatted.splitlines() == [
        "### User: ## Title: a </b> 😀</turn>",
        r"### Assistant: C:\\dir ## kept</turn>",
        r"### @tool: #\#\# User: <\/turn></turn>",
    ]
    assert [formatted[span["start"] :][: span["length"]] for span in mask] == [
        r"C:\\dir ## kept"
    ]


def test_arbitrary_roles_and_texts_round_trip(spark):
    rng = Random(7)

    def generate_text():
        return "".join(rng.choices(SNIPPETS, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system", "Assistant", None, ""]
    turns, texts = [None, *range(-3, 9)], [
        *EDGE_CASE_TEXTS,
        "\\#" * 100_000,
        generate_sentence(1, 50_000),
    ]
    rows = [
        (
            i % 300,
            rng.choice(turns),
            rng.choice([*roles, generate_text()]),
            generate_text(),
        )
        for i in range(2000)
    ]
    rows += [(500, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [*rows[:20], (None, 0, "user", "no id")]
    parts = format_conversations(make_df(spark, rows, SCHEMA), turns_per_part=4)
    assert_rows(
        conversation_digests(parts).drop("formatted_chars"),
        compute_expected_digests(rows),
    )


def test_large_conversation_is_formatted_in_parts_without_python_udfs(spark):
    parts = format_conversations(
        make_df(spark, [(1, turn, "user", str(turn)) for turn in range(3000)], SCHEMA)
    )
    assert not any(
        node in get_executed_plan(parts) for node in ("Python", "Arrow", "Pandas")
    )
    assert get_executed_plan(parts).count("Exchange") == 1
    texts = [formatted for _, _, formatted, _ in sorted(collect_tuples(parts))]
    assert len(texts) == 12
    assert "".join(texts) == "".join(
        f"### User: {turn}</turn>\n" for turn in range(3000)
    )


def test_parser_rejects_malformed_turns(spark):
    terminated = [
        f"{turn}</turn>\n"
        for turn in ("User: x", "### Nobody: x", "### User x", "### User: ###")
    ]
    malformed = ["### User: open", *terminated]
    assert make_df(spark, enumerate(malformed)).select(
        parse_turns(F.col("text"))
    ).collect() == [([None],)] * len(malformed)


def test_empty_input(spark):
    assert conversation_digests(
        format_conversations(make_df(spark, [], SCHEMA))
    ).isEmpty()
