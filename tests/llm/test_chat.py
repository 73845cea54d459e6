"""Tests for chat formatting. All conversations are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql.functions import size

from molspark.llm import chat, plans
from tests.llm.corpus import assert_no_python_udfs, documents
from tests.support import assert_same_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def test_segments_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "a\\b </s>"), (1, 0, "user", "hi")]
    formatted_df = chat.format_conversations(documents(spark, rows, TURN_SCHEMA))
    (row,) = formatted_df.collect()
    assert row.formatted == r"<s>[INST]hi[/INST][REPLY]a\\b <\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"a\\b <\/s>"]
    assert_no_python_udfs(formatted_df)


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_state_machine_accepts_only_valid_role_sequences(
    spark, monkeypatch, turns_per_part
):
    monkeypatch.setattr(chat, "FAN_IN", 2)
    sequences = [
        "ua",
        "sua",
        "uau",
        "s",
        "a",
        "uu",
        "uas",
        "ssua",
        "uta",
        "suauaua",
        "uauaaua",
    ]
    rows = [
        (n, 3 * t - 1, ROLES[r], "x")
        for n, roles in enumerate(sequences)
        for t, r in enumerate(roles)
    ]
    formatted_df = chat.format_conversations(
        documents(spark, rows, TURN_SCHEMA), chat.INSTRUCT, turns_per_part
    )
    expected = [
        (
            n,
            bool(re.fullmatch("s?(ua)*u?", roles)),
            bool(re.fullmatch("s?(ua)+", roles)),
        )
        for n, roles in enumerate(sequences)
    ]
    assert_same_rows(
        formatted_df.select("conv_id", "in_order", "complete").distinct(), expected
    )


def test_splits_parts_by_turn_count_not_turn_number(spark, limits):
    rows = [(None, 7, "user", "again")] * 250 + [
        (2, 0, "user", "a"),
        (2, 10**15, "assistant", "b"),
    ]
    parts_df = chat.format_conversations(
        documents(spark, rows, TURN_SCHEMA), turns_per_part=100
    )
    sizes_df = parts_df.select(
        "conv_id", "part", "n_parts", size(chat.parse_turns(parts_df.formatted))
    )
    assert_same_rows(
        sizes_df, [(None, 1, 3, 100), (None, 2, 3, 100), (None, 3, 3, 50), (2, 1, 1, 2)]
    )


def test_adversarial_and_edge_case_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [*chat.INSTRUCT.markers, *"\\\\<[/s>]\n$😀\x00", "INST]", "\r\n"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    def random_role():
        return rng.choice([*ROLES.values(), make_adversarial_text()])

    rows = [
        *((n // 5, n % 5, random_role(), make_adversarial_text()) for n in range(500)),
        *(
            (200, turn, ROLES["ua"[turn % 2]], make_adversarial_text())
            for turn in range(2500)
        ),
        (201, 0, "assistant", "[INST]\\" * 200_000),
        (None, 0, None, None),
        (None, None, "assistant", "last"),
        *[(202, 0, "assistant", "twice")] * 2,
        (202, 0, "assistant", "a tie"),
    ]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = plans.chat_digests(documents(spark, rows, TURN_SCHEMA))
    assert_same_rows(digests_df.select(digests_df.columns[:5]), expected)
    assert_no_python_udfs(digests_df)


@pytest.mark.parametrize("beginning", ["<", "<s\\>", "[INST]x", "<[>", "[INST]"])
def test_rejects_ambiguous_templates(beginning):
    with pytest.raises(ValueError):
        replace(chat.INSTRUCT, beginning=beginning)


def test_empty_table(spark):
    assert plans.chat_digests(documents(spark, [], TURN_SCHEMA)).count() == 0
