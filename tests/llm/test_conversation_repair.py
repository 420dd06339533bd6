"""Test conversation repair against a brute-force reference. All chat turns are synthetic."""

import itertools
import random

import pytest

from arborline.llm import audit_trails
from arborline.llm.audit_trails import SearchPath, best_passages
from arborline.llm.conversation_repair import (
    SEGMENT_BYTES,
    TURN_OVERHEAD_BYTES,
    ConversationRepair,
)
from tests.builders import rows_frame
from tests.comparing import assert_same_rows, without
from tests.llm.conversations import find_min_cost_repair, build_repair_reports
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "agent",
    "tool",
    "User",
    "",
    None,
]
TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\xa0",
    "Yes.",
    "Yes. \n",
    "Why?",
    "and then",
    "Fin。",
]


def make_random_turns(rng, conv_id, n_turns):
    return [
        {
            "conv_id": conv_id,
            "turn": rng.choice([None, *range(-1, n_turns + 3)]),
            "role": rng.choice(ROLES),
            "text": rng.choice([*TEXTS, *[f"Line {rng.randrange(2 * n_turns)}!"] * 12]),
        }
        for _ in range(n_turns)
    ]


@pytest.mark.parametrize("modulus", [audit_trails.HASH_MODULUS, 3, 1])
def test_search_paths_sort_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audit_trails, "HASH_MODULUS", modulus)
    rng = random.Random(1)
    paths = [(SearchPath(), [])]
    for _ in range(150):
        (parent, symbols), symbol = rng.choice(paths[-5:]), rng.randrange(3)
        paths.append((SearchPath(parent, symbol), [*symbols, symbol]))

    for (a, a_symbols), (b, b_symbols) in itertools.product(paths, repeat=2):
        assert (a < b) == (a_symbols < b_symbols)


def test_long_search_breaks_ties_without_materializing_paths(monkeypatch):
    materialized_paths = []
    original_symbols = SearchPath.symbols
    monkeypatch.setattr(
        SearchPath,
        "symbols",
        lambda path: materialized_paths.append(path) or original_symbols(path),
    )

    (result,) = best_passages([("u", None)] * 5001)

    assert (result.cost, result.audit) == (5002, "KI" + "KR" * 2500)
    assert len(materialized_paths) == 1


@pytest.mark.parametrize("modulus", [audit_trails.HASH_MODULUS, 2])
def test_search_matches_brute_force_for_all_short_conversations(monkeypatch, modulus):
    monkeypatch.setattr(audit_trails, "HASH_MODULUS", modulus)
    turn_types = [*itertools.product("suax", [None, "truncated"]), ("u", "blank")]

    for sequence in (
        sequence
        for length in range(5)
        for sequence in itertools.product(turn_types, repeat=length)
    ):
        turns = [{"role": role, "text": ""} for role, _ in sequence]
        errors = [error for _, error in sequence]
        (result,) = best_passages(sequence)
        assert (result.cost, result.audit) == find_min_cost_repair(turns, errors)[:2]


@pytest.mark.parametrize("piece_bytes", [SEGMENT_BYTES, 3 * TURN_OVERHEAD_BYTES])
def test_repair_matches_brute_force_with_and_without_segmentation(
    spark, many_tasks, piece_bytes
):
    rng = random.Random(2)
    rows = [
        turn
        for conv_id in range(150)
        for turn in make_random_turns(rng, conv_id, rng.randint(1, 9))
    ]
    rows += make_random_turns(rng, None, 6) + make_random_turns(rng, -1, 250)
    rows += [{"conv_id": -2, "turn": 1, "role": "user", "text": "Again."}] * 40
    rows += [
        {
            "conv_id": -3,
            "turn": None,
            "role": "user",
            "text": "long " * 200_000 + "end.",
        }
    ]
    expected = build_repair_reports(rows)

    turns_df = with_conflicting_columns(
        rows_frame(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 AS piece", "2 AS weight")
    repair = ConversationRepair.of(turns_df, piece_bytes)

    assert (repair.cut is None) == (piece_bytes == SEGMENT_BYTES)
    assert_same_rows(repair.report(), without(expected, "lines"))
    assert_same_rows(
        repair.repaired(),
        [
            {"conv_id": report["conv_id"], "turn": turn, "role": role, "text": text}
            for report in expected
            for turn, (role, text) in enumerate(report["lines"])
        ],
    )
    assert repair.cut is None or repair.cut.where("size(turns) > 3").isEmpty()


def test_edits_record_operation_for_each_turn(spark):
    rows = [
        (7, 0, "assistant", "Hello"),
        (7, 1, "assistant", "Hi."),
        (7, 2, "assistant", "Hi."),
        (7, 5, "user", "No."),
    ]

    edits_df = ConversationRepair.of(rows_frame(spark, rows, TURNS_SCHEMA)).edits()

    assert [row[3:] for row in sorted(edits_df.collect())] == [
        ("R", 0, "assistant", "user", "Hello", "truncated"),
        ("K", 1, "assistant", "assistant", "Hi.", None),
        ("D", 2, "assistant", None, "Hi.", "duplicate"),
        ("K", 5, "user", "user", "No.", None),
        ("I", None, None, "assistant", "", None),
    ]


def test_empty_input_returns_no_conversations(spark):
    repair = ConversationRepair.of(rows_frame(spark, [], TURNS_SCHEMA))
    assert repair.report().isEmpty() and repair.repaired().isEmpty()
