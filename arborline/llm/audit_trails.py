"""Dynamic programming search for the minimum-cost edits that give a conversation a valid role sequence.

Valid role initials match ``(s?(ua)+)?``, which a four-state automaton recognises. For each turn count and state, the
search keeps the minimum-cost path and breaks ties by the lexicographic order of its audit string (the edits' initials).
Paths are persistent linked lists that share prefixes, so an edit appends one node instead of copying a string, and a
tie is broken in logarithmic time.

Two tied paths have consumed the same turns at the same cost, so neither is a prefix of the other. Later edits cannot
change their order, so the lexicographically larger one can be pruned immediately.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
TRUNCATION_COST = 1

# In order: before any turn, after a system turn, after an assistant turn, after a user turn, after a valid last turn.
START, PROMPTED, ANSWERED, ASKED, ENDED = STATES = range(5)
TRANSITIONS = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ANSWERED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
}

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class SearchPath:
    """An immutable integer sequence: ``symbol`` appended to ``parent``, or the empty path if there is no parent."""

    __slots__ = ("ancestors", "digest", "length", "symbol")

    def __init__(self, parent: SearchPath | None = None, symbol: int = 0) -> None:
        self.symbol = symbol
        self.length = parent.length + 1 if parent else 0
        self.digest = (
            (parent.digest * HASH_BASE + symbol + 1) % HASH_MODULUS if parent else 0
        )
        # Binary lifting table: the prefixes that are 1, 2, 4, ... symbols shorter.
        self.ancestors = ancestors = [parent] if parent else []
        while ancestors and len(ancestors[-1].ancestors) >= len(ancestors):
            ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])

    def prefix(self, length: int) -> SearchPath:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def symbols(self) -> list[int]:
        node, reversed_symbols = self, []
        while node.length:
            reversed_symbols.append(node.symbol)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def __lt__(self, other: SearchPath) -> bool:
        """Compare lexicographically, using binary lifting to find the end of the longest common prefix."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].digest != right.ancestors[level].digest
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Hashes can collide, so only a shared parent node proves a common prefix. Otherwise compare all symbols.
        if left.symbol != right.symbol and left.ancestors[0] is right.ancestors[0]:
            return left.symbol < right.symbol
        return self.symbols() < other.symbols()


# Maps each state to the minimum cost of reaching it and the lexicographically smallest path with that cost.
Frontier = dict[int, tuple[int, SearchPath]]
# The search's input for one turn: its role initial and its fault, if any.
TurnSignature = tuple[str, str | None]


class SegmentPath(NamedTuple):
    """The optimal path through a segment of turns from one state to another."""

    start: int
    end: int
    cost: int
    # Lexicographic rank of the audit string among the segment's paths with the same start state.
    rank: int
    audit: str = ""


def expected_role(state: int) -> str:
    """Return the role that an inserted or relabelled turn must have in ``state``."""
    return "assistant" if state == ASKED else "user"


def edit_cost(edit: str, fault: str | None) -> int:
    return EDIT_COSTS[edit] + TRUNCATION_COST * (fault == TRUNCATED and edit != DELETE)


def _relax_state(
    frontier: Frontier, state: int, cost: int, path: SearchPath, symbol: int
) -> None:
    best = frontier.get(state)
    if best is None or cost <= best[0]:
        candidate = SearchPath(path, symbol)
        if best is None or cost < best[0] or candidate < best[1]:
            frontier[state] = cost, candidate


def _relax_insertions(frontier: Frontier) -> None:
    # A third consecutive insertion would only revisit an earlier state, so one pass in this order is enough.
    for state in (START, PROMPTED, ANSWERED, ASKED):
        if state in frontier:
            cost, path = frontier[state]
            _relax_state(
                frontier,
                TRANSITIONS[state, expected_role(state)[0]],
                cost + EDIT_COSTS[INSERT],
                path,
                ord(INSERT),
            )


def best_passages(
    shapes: Sequence[TurnSignature], start: int = START, is_last: bool = True
) -> list[SegmentPath]:
    """Return the optimal path through the turns from ``start`` to each state, or only to ``ENDED`` if ``is_last``.

    An insertion is attributed to the following turn, so the audit strings of consecutive segments can be concatenated.
    """
    frontier: Frontier = {start: (0, SearchPath())}
    for initial, fault in shapes:
        _relax_insertions(frontier)
        next_frontier: Frontier = {}
        for state, (cost, path) in frontier.items():
            if fault not in (BLANK, DUPLICATE):
                for edit, new_initial in (
                    (KEEP, initial),
                    (REROLE, expected_role(state)[0]),
                ):
                    if (state, new_initial) in TRANSITIONS:
                        _relax_state(
                            next_frontier,
                            TRANSITIONS[state, new_initial],
                            cost + edit_cost(edit, fault),
                            path,
                            ord(edit),
                        )
            _relax_state(
                next_frontier, state, cost + EDIT_COSTS[DELETE], path, ord(DELETE)
            )
        frontier = next_frontier
    if is_last:
        _relax_insertions(frontier)
        frontier = {
            ENDED: min(
                frontier[state] for state in (START, ANSWERED) if state in frontier
            )
        }
    ranked = sorted(frontier.items(), key=lambda item: item[1][1])
    return [
        SegmentPath(start, end, cost, rank, bytes(path.symbols()).decode())
        for rank, (end, (cost, path)) in enumerate(ranked)
    ]


def find_best_state_sequence(
    paths_by_segment: Iterable[Iterable[SegmentPath]],
) -> list[int]:
    """Return the end state of each segment on a conversation's optimal path, given each segment's candidate paths.

    This is the same search at segment level: each symbol encodes a whole segment path, ordered by its audit string.
    """
    frontier: Frontier = {START: (0, SearchPath())}
    for candidates in paths_by_segment:
        next_frontier: Frontier = {}
        for candidate in candidates:
            if candidate.start in frontier:
                cost, path = frontier[candidate.start]
                _relax_state(
                    next_frontier,
                    candidate.end,
                    cost + candidate.cost,
                    path,
                    candidate.rank * len(STATES) + candidate.end,
                )
        frontier = next_frontier
    return [symbol % len(STATES) for symbol in frontier[ENDED][1].symbols()]
