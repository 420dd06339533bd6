"""Brute-force reference implementation of conversation repair."""

import hashlib
import heapq
import itertools
import re

from tests.comparing import Rows, group_rows_by


def _detect_turn_error(turn: dict, previous_turns: Rows) -> str | None:
    non_whitespace = re.findall(r"[^\x20\x09-\x0D]", turn["text"])
    if not non_whitespace:
        return "blank"
    if any(
        (other["role"], other["text"]) == (turn["role"], turn["text"])
        for other in previous_turns
    ):
        return "duplicate"
    return None if non_whitespace[-1] in ".!?" else "truncated"


def find_min_cost_repair(
    turns: Rows, errors: list[str | None]
) -> tuple[int, str, tuple[tuple[str, str], ...]]:
    """Search edit scripts by cost, then by operation codes, and return the first that gives a valid role sequence."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_consumed, lines = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in lines)
        if n_consumed == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, lines
        if (n_consumed, role_codes) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((n_consumed, role_codes))
        edits = [(2, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if n_consumed < len(turns):
            turn, penalty = turns[n_consumed], errors[n_consumed] == "truncated"
            edits.append((3, "D", 1, ()))
            if errors[n_consumed] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, ((turn["role"], turn["text"]),)))
                edits += [
                    (2 + penalty, "R", 1, ((role, turn["text"]),))
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, advance, new_lines in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + op_code,
                    n_consumed + advance,
                    lines + new_lines,
                ),
            )


def build_repair_reports(rows: Rows) -> Rows:
    """Build one report per conversation, including the repaired ``lines`` as (role, text) pairs."""
    reports = []
    for conv_id, conv_rows in group_rows_by(rows, "conv_id").items():
        turns = [
            {**row, "role": row["role"] or "", "text": row["text"] or ""}
            for row in conv_rows
        ]
        turns.sort(
            key=lambda turn: (
                turn["turn"] is not None,
                turn["turn"] or 0,
                turn["role"],
                turn["text"],
            )
        )
        errors = [_detect_turn_error(turn, turns[:i]) for i, turn in enumerate(turns)]
        turn_numbers = {turn["turn"] for turn in turns} - {None}
        role_transitions = [
            a["role"][:1] + b["role"][:1] for a, b in itertools.pairwise(turns)
        ]
        cost, audit, lines = find_min_cost_repair(turns, errors)
        reports.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{
                    error: errors.count(error)
                    for error in ("blank", "duplicate", "truncated")
                },
                "illegal": sum(
                    transition not in ("su", "ua", "au")
                    for transition in role_transitions
                ),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": hashlib.sha256(
                    "\n".join(map(":".join, lines)).encode()
                ).hexdigest(),
                "lines": lines,
            }
        )
    return reports
