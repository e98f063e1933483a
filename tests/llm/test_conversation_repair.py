"""Test conversation repair against a reference search. All turns are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from platewise.llm import conversation_repair, viterbi
from platewise.llm.conversation_repair import audit_conversations, repair_conversations
from tests.llm.corpus import CLASHING_COLUMNS, table
from tests.llm.plain_readings import (
    audit_conversation,
    find_min_cost_repair,
    group_by_conversation,
)

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
EXTRA_COLUMNS = (
    *CLASHING_COLUMNS,
    "conversation",
    "chunk",
    "codes",
    "turns",
    "cost",
    "_slice",
)
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]


def make_turns_df(spark, turns):
    return table(
        spark,
        COLUMNS | dict.fromkeys(EXTRA_COLUMNS, pa.string()),
        [(*turn, *EXTRA_COLUMNS) for turn in turns],
    )


def generate_messy_turns(conv_id: int | None, length: int) -> list[tuple]:
    rng = random.Random(conv_id or 0)

    def generate_text() -> str | None:
        suffix = rng.choice([".", "!", "? \n", ".", "", "é", ". "])
        return rng.choice(
            [None, "", " \t\v", "Again.", *[f"Line {rng.random()}{suffix}"] * 12]
        )

    turn_numbers = [None, *range(-2, 2 * length)]
    turns = [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), generate_text())
        for _ in range(length)
    ]
    return turns + turns[: length // 8]


def assert_audits_match_reference(spark, turns, chunk_turns):
    actual = audit_conversations(make_turns_df(spark, turns), chunk_turns).collect()
    expected = {
        conv_id: audit_conversation(rows)
        for conv_id, rows in group_by_conversation(turns).items()
    }
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )


def test_all_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    for codes in map(
        "".join,
        (codes for length in range(5) for codes in product("suaoSUAOb", repeat=length)),
    ):
        rows = [
            (0, code.lower(), "" if code == "b" else f"{n}{'.' * code.islower()}")
            for n, code in enumerate(codes)
        ]
        edits = viterbi.trace(codes, viterbi.AT_END, viterbi.START, is_last=True)
        assert (
            sum(edit[3] for edit in edits),
            "".join(edit[0] for edit in edits),
        ) == find_min_cost_repair(rows)[:2]


def test_fix_up_stops_early_and_matches_full_backward_pass():
    assert (
        viterbi.fix_up("never read" + "uaua", viterbi.AT_END, viterbi.GUESS, outcome=-1)
        == -1
    )
    for codes, vector in product(["uuuu", "db", "sUaouA"], range(len(viterbi.VECTORS))):
        speculative, expected = (
            viterbi.run_backward(codes, start) for start in (viterbi.GUESS, vector)
        )
        assert (
            viterbi.fix_up(codes, vector, viterbi.GUESS, speculative)
            == viterbi.outcomes(codes)[vector]
            == expected
        )


@pytest.mark.parametrize("chunk_turns", [3, 256])
def test_audits_match_reference_regardless_of_chunk_size(
    spark, tiny_batches, chunk_turns
):
    turns = [
        turn
        for conv_id in [None, *range(1, 60)]
        for turn in generate_messy_turns(conv_id, (conv_id or 5) % 12 + 1)
    ]
    long_text_turns = [
        (98, 0, "user", "word " * 400_000),
        (98, 1, "assistant", "Fine."),
    ]
    assert_audits_match_reference(
        spark, turns + generate_messy_turns(99, 600) + long_text_turns, chunk_turns
    )


def test_non_converging_chunks_are_merged_in_bounded_passes(spark, monkeypatch):
    calls = []
    original_beside = conversation_repair._beside
    monkeypatch.setattr(
        conversation_repair,
        "_beside",
        lambda *args: calls.append(1) or original_beside(*args),
    )
    user_only = [(1, turn, "user", f"Line {turn}.") for turn in range(301)]
    duplicates = [
        (2, 0, "system", "Rules."),
        *[(2, n, "tool", "Same") for n in range(1, 200)],
        (2, 300, "user", "Hi."),
    ]
    assert_audits_match_reference(spark, user_only + duplicates, chunk_turns=2)
    assert len(calls) < 30


def test_repaired_turns_include_edits_and_faults(spark):
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", " "),
        (1, 5, "tool", "And so"),
    ]
    repaired = repair_conversations(make_turns_df(spark, turns), chunk_turns=2).orderBy(
        "chunk", "step"
    )
    assert [
        tuple(row) for row in repaired.drop("conv_id", "chunk", "step").collect()
    ] == [
        ("K", 0, None, 0, "system", "Be brief."),
        ("I", 2, None, None, "user", ""),
        ("K", 0, None, 1, "assistant", "Hello."),
        ("D", 3, "duplicate", 1, "assistant", "Hello."),
        ("D", 3, "blank", 2, "user", " "),
        ("D", 3, "truncated", 5, "tool", "And so"),
    ]


def test_empty_input_returns_empty_results(spark):
    assert repair_conversations(make_turns_df(spark, [])).collect() == []
    assert audit_conversations(make_turns_df(spark, [])).collect() == []
