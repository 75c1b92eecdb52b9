"""Round-trip tests for conversation formatting. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pricewright.llm.chat import audit_conversations, format_conversations, parse_turns
from pricewright.sources.tables import create_small_dataframe
from tests.llm.support import to_sorted_tuples, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "[INST]",
    "[/INST]",
    "</s>",
    "<s>",
    "[MORE]",
    "[TEXT]",
    "[",
    "<",
    "\\",
    "INST]",
    "🙂\n",
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_turns_and_limits_loss_spans_to_replies(spark):
    turns = [
        (1, 3, "assistant", "é</s>"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", "hi"),
        (1, 2, "user", None),
        (1, 4, "assistant", "ok"),
        (1, None, "tool", "42"),
    ]
    (result,) = format_conversations(
        create_small_dataframe(spark, turns, TURNS_SCHEMA)
    ).collect()
    assert result.formatted == (
        r"<s>[SYS]be brief[/SYS][INST]hi[MORE][/INST][REPLY]é<\/s>[MORE]ok</s>"
        "[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        r"é<\/s>",
        "ok",
    ]


@pytest.mark.parametrize("segment_turns", [7, 1024])
def test_adversarial_and_edge_case_turns_round_trip(
    spark, as_on_a_cluster, segment_turns
):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", None, "", "[TEXT]odd"]
    turns = [
        (
            rng.choice([None, 1, 1, 1, rng.randrange(40)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))]),
        )
        for _ in range(300)
    ]
    turns += [
        *turns[:20],
        (50, 0, "assistant", generate_text(0, 70_000) + "[" + "\\" * 9_000 + "MORE]"),
    ]
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [turn[1:] for turn in turns if turn[0] == conv_id]
        sorted_turns = sorted(
            (n is None, n or 0, role or "", text or "") for n, role, text in conv_turns
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        loss_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )

    turns_df = with_conflicting_columns(
        create_small_dataframe(spark, turns, TURNS_SCHEMA)
    )
    segments_df = format_conversations(turns_df, segment_turns)
    audit_df = audit_conversations(segments_df).drop("formatted_chars")
    assert to_sorted_tuples(audit_df) == to_sorted_tuples(expected)
    assert (
        segments_df.agg(F.max(F.size(parse_turns(segments_df.formatted)))).first()[0]
        <= segment_turns
    )
    assert "Python" not in audit_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("segment_turns", [1, 6])
def test_concatenated_segments_match_unsplit_text(
    spark, as_on_a_cluster, segment_turns
):
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "assistant", None]
    turn_counts = {None: 25, 1: 60}
    turns = [
        (conv_id, n, rng.choice(roles), str(n))
        for conv_id in turn_counts
        for n in range(turn_counts[conv_id])
    ]
    turns_df = create_small_dataframe(spark, turns, TURNS_SCHEMA)
    unsplit_df = format_conversations(turns_df)
    segments_df = format_conversations(turns_df, segment_turns)
    segments = sorted(segments_df.collect(), key=lambda row: row.segment)
    for conversation in unsplit_df.collect():
        conv_segments = [row for row in segments if row.conv_id == conversation.conv_id]
        assert "".join(row.formatted for row in conv_segments) == conversation.formatted
        assert (
            len(conv_segments)
            == conv_segments[-1].segment
            == -(-turn_counts[conversation.conv_id] // segment_turns)
        )
    assert to_sorted_tuples(audit_conversations(segments_df)) == to_sorted_tuples(
        audit_conversations(unsplit_df)
    )


def test_empty_input_returns_no_conversations(spark):
    assert audit_conversations(
        format_conversations(create_small_dataframe(spark, [], TURNS_SCHEMA))
    ).isEmpty()
