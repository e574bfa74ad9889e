"""Tests for chat formatting. All turns, including those that imitate control tokens, are synthetic."""

import hashlib
import random

import pytest

from tallyloom.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_turns,
    filter_valid_conversations,
)
from tallyloom.llm.jobs import SCHEMAS
from tallyloom.session import setting
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

BRACKET_TEMPLATE = ChatTemplate(
    "[[", ":", "/]", "", reserved=("$$",), escape="^", loss_on_end=True
)


def make_conversations_df(spark, rows):
    return documents(spark, rows, SCHEMAS["conversations"])


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_segments_with_loss_flags(spark):
    (row,) = format_turns(
        make_conversations_df(spark, [(1, 0, "assistant", "a\\<|im_end|>")])
    ).collect()
    assert list(map(tuple, row.segments)) == [
        ("<|im_start|>assistant\n", False),
        ("a\\\\<\\|im_end|>", True),
        ("<|im_end|>", False),
        ("\n", False),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_arbitrary_roles_and_text_round_trip_across_blocks(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *template.turn_end,
        template.escape,
        template.role_end,
        "😀",
        "[",
    ]
    turns = [
        tuple("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(2))
        for _ in range(900)
    ]
    rows = format_turns(
        make_conversations_df(
            spark, [(1, 3 * i - 99, *turn) for i, turn in enumerate(turns)]
        ),
        template,
    ).collect()
    rows.sort(key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(900))
    assert (
        template.read_turns(
            "".join(segment.text for row in rows for segment in row.segments)
        )
        == turns
    )
    assert not any(
        marker in row.segments[1].text for row in rows for marker in template.markers
    )


def test_state_machine_detects_each_violation(spark):
    expected = [
        (1, 0, "system", None),
        (1, 255, "user", None),
        (1, 256, "assistant", None),
        (1, 9000, "tool", None),
        (1, None, "assistant", None),
        (2, 0, "assistant", "out_of_order"),
        (3, 0, "user", None),
        (3, 700, "user", "out_of_order"),
        (3, 701, "assistant", None),
        (4, 0, None, "unknown_role"),
        (None, 0, "user", "unfinished"),
    ]
    formatted_df = format_turns(
        add_conflicting_columns(
            make_conversations_df(spark, [(*row[:3], "hi") for row in expected]),
            "state",
            "position",
        )
    )
    assert_rows_equal(
        formatted_df.select("conv_id", "turn", "role", "violation"), expected
    )
    valid_df = filter_valid_conversations(formatted_df)
    assert [row.conv_id for row in valid_df.collect()] == [1] * 5
    assert_conflicting_columns_preserved(valid_df, valid_df.collect())


def test_audit_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é<|im_start|>" * 20_000
    rows = [
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        *[(1, 0, "user", None)] * 2,
    ]
    rows.append((None, 0, "assistant", long_text))
    expected = [
        (
            1,
            4,
            sha256("user\n\nuser\n\nassistant\na\nassistant\nb\n"),
            2,
            sha256("ab"),
            124,
            2,
        ),
        (
            None,
            1,
            sha256(f"assistant\n{long_text}\n"),
            len(long_text),
            sha256(long_text),
            len(long_text) + 20_033,
            1,
        ),
    ]
    assert_rows_equal(
        audit_conversations(format_turns(make_conversations_df(spark, rows))), expected
    )


@pytest.mark.parametrize("scattered", [False, True])
def test_audit_is_independent_of_batch_and_partition_boundaries(spark, scattered):
    turn_counts = {
        None: 3,
        -1: 700,
        **{conv_id: conv_id % 6 + 1 for conv_id in range(60)},
    }
    conversations = {
        key: [(("user", "assistant")[i % 2], f"{key}/{i}") for i in range(n)]
        for key, n in turn_counts.items()
    }
    formatted_df = format_turns(
        make_conversations_df(
            spark,
            [
                (key, i, *turn)
                for key in conversations
                for i, turn in enumerate(conversations[key])
            ],
        )
    )
    expected = [
        (key, len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)))
        for key, turns in conversations.items()
    ]
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "2k"):
        audit_df = audit_conversations(
            formatted_df.repartition(3) if scattered else formatted_df
        )
        assert_rows_equal(
            audit_df.select("conv_id", "n_turns", "turns_sha256"), expected
        )


@pytest.mark.parametrize(
    "fault",
    [
        {"escape": "|"},
        {"turn_end": "#"},
        {"turn_end": "]]"},
        {"transitions": {"a": {"x": "b"}, "b": {"x": "a"}}},
    ],
)
def test_rejects_invalid_template(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
