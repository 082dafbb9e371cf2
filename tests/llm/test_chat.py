"""Round-trip tests for chat formatting. All conversation turns in this file are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from renewcast.llm import chat
from renewcast.llm.chat import INSTRUCT_TEMPLATE, ChatTemplate, Role
from renewcast.llm.corpus import SCHEMAS
from renewcast.sources.storage import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

TAGGED_TEMPLATE = ChatTemplate(
    roles={
        "user": Role(
            "<|start|>user\n", "<|end|>\n", followed_by=["assistant"], may_start=True
        ),
        "assistant": Role("<|start|>assistant\n", "<|end|>\n", loss=True, may_end=True),
    },
    other=Role("<|start|>other {role}<|says|>", "<|end|>\n"),
    controls=("<|start|>", "<|says|>", "<|end|>"),
)


def create_turns_df(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["conversations"])


@pytest.mark.parametrize("template", [INSTRUCT_TEMPLATE, TAGGED_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.controls,
        *"<[]/>&\n\\$1é",
        "&#60;",
        "&#38;",
        "{role}",
        "s>",
        "INST]",
    ]
    adversarial = ["".join(rng.choices(fragments, k=i % 7)) for i in range(600)]
    roles = ["user", "assistant", "system", None, *adversarial[1:5]]
    rows = [
        (i // 4, i, rng.choice(roles), text)
        for i, text in enumerate([*adversarial, *EDGE_CASE_TEXTS])
    ]
    joined_df = chat.join_turns(
        chat.format_turns(create_turns_df(spark, rows), template)
    )
    parsed_cols = chat.parse_turns(F.col("text"), template), chat.extract_loss_text(
        "segments", template
    )
    actual = joined_df.select("conv_id", *parsed_cols).collect()
    assert len(actual) == rows[-1][0] + 1
    for conv_id, turns, loss_text in actual:
        expected = [
            (role or "", text or "")
            for turn_conv_id, _, role, text in rows
            if turn_conv_id == conv_id
        ]
        assert [tuple(turn) for turn in turns] == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_segment_loss_flags(spark):
    rows = [(1, 5, "assistant", "a</s>"), (1, 2, "user", "q")]
    template = replace(INSTRUCT_TEMPLATE, loss_on_closing=True)
    conversation = chat.join_turns(
        chat.format_turns(create_turns_df(spark, rows), template)
    ).first()
    assert conversation.text == "<s>[INST]q[/INST][ANSWER]a&#60;/s></s>"
    assert [segment.loss for segment in conversation.segments] == [False] * 4 + [
        True
    ] * 2


def test_reports_first_role_order_violation(spark):
    expected = {
        "system user assistant user assistant": None,
        "assistant user": "starts with assistant",
        "user user assistant": "user is followed by user",
        "user assistant system": "assistant is followed by system",
        "user tool assistant": "user is followed by tool",
        "system user": "ends with user",
    }
    role_orders = list(expected)
    rows = [
        (i, j, role, "")
        for i, roles in enumerate(role_orders)
        for j, role in enumerate(roles.split())
    ]
    conversations = chat.join_turns(
        chat.format_turns(create_turns_df(spark, rows))
    ).collect()
    assert {
        role_orders[row.conv_id]: row.violation for row in conversations
    } == expected


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [
        (None, None, "user", "z"),
        (None, 1, "user", "b"),
        *[(None, 1, "user", None)] * 2,
    ]
    turns_df = create_turns_df(spark, rows).withColumns(
        dict.fromkeys(["position", "segments"], F.lit("x"))
    )
    (conversation,) = chat.join_turns(chat.format_turns(turns_df)).collect()
    assert (
        conversation.text == "<s>[INST][/INST][INST][/INST][INST]b[/INST][INST]z[/INST]"
    )
    assert chat.audit_formatted(
        chat.join_turns(chat.format_turns(turns_df.limit(0)))
    ).isEmpty()


def test_splitting_large_conversation_preserves_audit_result(spark, configure):
    rows = [
        (i // 900, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(1000)
    ]
    expected = chat.audit_formatted(
        chat.join_turns(chat.format_turns(create_turns_df(spark, rows)))
    ).toArrow()
    configure({"spark.renewcast.hotKeyRows": "20"})
    parts_df = chat.join_turns(
        chat.format_turns(create_turns_df(spark, rows)), turns_per_row=64
    )
    assert parts_df.count() == 17 and all(expected["valid_order"].to_pylist())
    assert_same_rows(chat.audit_formatted(parts_df), expected)
