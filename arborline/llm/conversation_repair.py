"""Repair conversation structure with minimum-cost edits and record an audit of the changes.

Turns are ordered by ``turn``, nulls first, then by role and text. Each turn is assigned the first fault that applies:
*blank* (only ASCII whitespace), *duplicate* (same role and text as an earlier turn) or *truncated* (not ending in '.',
'!' or '?'). A repaired conversation is either empty or an optional system turn followed by user/assistant pairs. The
repair may keep a turn (cost 0), relabel it as user or assistant (2), delete it (3) or insert an empty turn (2). Blank
and duplicate turns must be deleted, and retaining a truncated turn adds 1. See :mod:`arborline.llm.audit_trails` for
the search algorithm.

Turns are shuffled once, into *segments* of bounded size (the ``piece`` column). Most conversations fit in one segment.
Longer ones are split, and each segment is searched independently from every start state; a small summary per segment
then determines the overall path. The result does not depend on the segment boundaries.

A null role or text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Rows with a null ``conv_id`` form
one conversation. Texts are never shortened, repeated rows count as duplicates, and ties between equal-cost repairs are
broken lexicographically by the edits' initials. An empty table yields no conversations, and extra columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arborline.llm import audit_trails as trails
from arborline.llm.audit_trails import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    TRUNCATED,
    SegmentPath,
    TurnSignature,
)
from arborline.llm.joins import broadcast_if_small
from arborline.operators.keyed import aggregate, join_dimension, union_all
from arborline.operators.ordered import OrderedSequences
from arborline.scratch import materialize_as_parquet

SEGMENT_BYTES = 4 << 20
# Per-turn memory for search nodes, on top of the text. It limits a segment to a few thousand turns.
TURN_OVERHEAD_BYTES = 1024
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_PAIRS = ("su", "ua", "au")
# Short conversations have few distinct signature sequences, so each task keeps an LRU cache of their search results.
REMEMBERED_SHAPES, SHORT_TURNS = 4096, 32

_TURN_SIZE_EXPR = f"({TURN_OVERHEAD_BYTES}L + octet_length(text))"
_EDITS_SCHEMA = "piece bigint, step int, edit string, turn bigint, old_role string, role string, text string, fault string"
_REPORT_SCHEMA = f"""gaps bigint, {", ".join(f"{fault} bigint" for fault in FAULTS)}, illegal bigint, cost bigint,
    audit string, repaired_sha256 string"""
_SEGMENT_PATHS_SCHEMA = (
    "piece bigint, start int, end int, cost bigint, rank int, audit string"
)


class Edit(NamedTuple):
    """One step of a repair. ``old_role`` is None for an inserted turn, and ``role`` is None for a deleted one."""

    edit: str
    turn: int | None
    old_role: str | None
    role: str | None
    text: str
    fault: str | None


@dataclass(frozen=True)
class ConversationRepair:
    """Repairs the conversations in a table with ``conv_id``, ``turn``, ``role`` and ``text`` columns."""

    # One row per single-segment conversation, with its sorted turns.
    whole: DataFrame
    # One row per segment of the split conversations, with its start state and audit string. None if none were split.
    cut: DataFrame | None

    @classmethod
    def of(
        cls, conversations: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> ConversationRepair:
        sanitised_exprs = (
            f"make_valid_utf8(coalesce({name}, '')) AS {name}"
            for name in ("role", "text")
        )
        turns = conversations.selectExpr(
            "conv_id", "CAST(turn AS bigint)", *sanitised_exprs
        )
        sizes = aggregate(turns, ["conv_id"], f"sum({_TURN_SIZE_EXPR}) AS weight")
        oversized = materialize_as_parquet(sizes.where(f"weight > {segment_bytes}"))
        if not (n_oversized := oversized.count()):
            return cls(_to_single_segments(turns), None)
        oversized = broadcast_if_small(oversized, n_oversized)
        segments = materialize_as_parquet(
            _split_into_segments(
                join_dimension(turns, oversized, ["conv_id"], "inner"), segment_bytes
            )
        )
        return cls(
            _to_single_segments(
                join_dimension(turns, oversized, ["conv_id"], "left_anti")
            ),
            _add_segment_audits(segments),
        )

    def edits(self) -> DataFrame:
        """Return one row per :class:`Edit`. ``piece`` and ``step`` give its order within its ``conv_id``."""

        def flatten_edits(segments: Iterator[dict]) -> Iterator[tuple]:
            for segment, edits in _iter_segment_edits(segments):
                yield from (
                    (segment["conv_id"], segment["piece"], step, *edit)
                    for step, edit in enumerate(edits)
                )

        segments = self.whole if self.cut is None else self.whole.unionByName(self.cut)
        return _map_conversations(segments, flatten_edits, _EDITS_SCHEMA)

    def repaired(self) -> DataFrame:
        """Return the repaired conversations with the input columns, renumbering each one's turns from 0."""
        retained = materialize_as_parquet(
            self.edits()
            .where(f"edit <> '{DELETE}'")
            .select("conv_id", "piece", "step", "role", "text")
        )
        numbered = (
            OrderedSequences.of(retained, ["conv_id"], ["piece", "step"])
            .scan(totals={"place": "1"})
            .rows
        )
        return numbered.selectExpr("conv_id", "place - 1 AS turn", "role", "text")

    def report(self) -> DataFrame:
        """Return one summary row per conversation.

        It counts the missing turn numbers between the minimum and maximum (``gaps``, capped at 2**63 - 1), the turns
        with each fault, and the adjacent turns with an invalid role transition (``illegal``). ``cost`` and ``audit``
        (the edits' initials) describe the repair. ``repaired_sha256`` hashes the repaired 'role:text' lines. SHA-256
        cannot be merged from partial results, so one task streams all of a conversation's segments through it.
        """

        def summarise_conversations(segments: Iterator[dict]) -> Iterator[tuple]:
            for conv_id, group in itertools.groupby(
                _iter_segment_edits(segments), key=lambda pair: pair[0]["conv_id"]
            ):
                yield conv_id, *_summarise_edits(
                    edit for _, edits in group for edit in edits
                )

        segment_dfs = (
            [self.whole]
            if self.cut is None
            else [self.whole, _partition_by_conversation(self.cut)]
        )
        return union_all(
            [
                _map_conversations(segments, summarise_conversations, _REPORT_SCHEMA)
                for segments in segment_dfs
            ]
        )


def _to_single_segments(turns: DataFrame) -> DataFrame:
    sorted_turns_expr = "sort_array(collect_list(struct(turn, role, text, false AS in_earlier_piece))) AS turns"
    # Repartition first to avoid map-side aggregation, since partial lists would not reduce the shuffle size.
    grouped = aggregate(turns.repartition("conv_id"), ["conv_id"], sorted_turns_expr)
    return grouped.selectExpr(
        "conv_id",
        "0L AS piece",
        "turns",
        f"{trails.START} AS start",
        "string(NULL) AS audit",
    )


def _split_into_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Split conversations into numbered segments and flag each conversation's final segment with ``is_last``.

    Each turn must carry its conversation's total size in ``weight``.
    """
    with_tiebreaker = materialize_as_parquet(
        turns.selectExpr("*", "monotonically_increasing_id() AS copy_no")
    )
    ordered = OrderedSequences.of(
        with_tiebreaker, ["conv_id"], ["turn", "role", "text", "copy_no"]
    )
    segmented = materialize_as_parquet(
        ordered.scan(totals={"so_far": _TURN_SIZE_EXPR}).rows.selectExpr(
            "*",
            f"(so_far - 1) DIV {segment_bytes} AS piece",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    cross_segment_duplicates = aggregate(
        segmented, dedup_keys, "min(piece) AS debut", "max(piece) AS latest"
    ).where("debut < latest")
    return aggregate(
        join_dimension(segmented, cross_segment_duplicates, dedup_keys),
        ["conv_id", "piece"],
        "sort_array(collect_list(struct(turn, role, text, (debut < piece) IS TRUE AS in_earlier_piece))) AS turns",
        "bool_or(so_far = weight) AS is_last",
    )


def _add_segment_audits(segments: DataFrame) -> DataFrame:
    """Add the optimal start state and audit string to each materialized segment from :func:`_split_into_segments`."""

    def search_segments(rows: Iterator[dict]) -> Iterator[tuple]:
        for segment in rows:
            signatures = _turn_signatures(segment["turns"])
            for start in trails.STATES[: trails.ENDED]:
                for path in trails.best_passages(signatures, start, segment["is_last"]):
                    yield segment["conv_id"], segment["piece"], *path

    def resolve_boundary_states(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, group in itertools.groupby(rows, key=itemgetter("conv_id")):
            segment_ids, paths = zip(
                *(
                    (row["piece"], [SegmentPath(**fields) for fields in row["ways"]])
                    for row in group
                ),
                strict=True,
            )
            state_pairs = itertools.pairwise(
                [trails.START, *trails.find_best_state_sequence(paths)]
            )
            yield from (
                (conv_id, segment_id, *states)
                for segment_id, states in zip(segment_ids, state_pairs, strict=True)
            )

    candidate_paths = materialize_as_parquet(
        _map_conversations(segments, search_segments, _SEGMENT_PATHS_SCHEMA)
    )
    paths_by_segment = aggregate(
        candidate_paths,
        ["conv_id", "piece"],
        "collect_list(struct(start, end, cost, rank)) AS ways",
    )
    boundary_states = _map_conversations(
        _partition_by_conversation(paths_by_segment),
        resolve_boundary_states,
        "piece bigint, start int, end int",
    )
    best_paths = join_dimension(
        candidate_paths, boundary_states, boundary_states.columns, "left_semi"
    ).select("conv_id", "piece", "start", "audit")
    return join_dimension(
        segments.drop("is_last"), best_paths, ["conv_id", "piece"], "inner"
    )


def _partition_by_conversation(segments: DataFrame) -> DataFrame:
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "piece")


def _map_conversations(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields a ``conv_id`` followed by the ``output_ddl`` fields."""
    schema = StructType().add("conv_id", df.schema["conv_id"].dataType)
    schema = StructType([*schema, *StructType.fromDDL(output_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows_per_slice = max(
                1, len(batch) * SEGMENT_BYTES // max(batch.nbytes, SEGMENT_BYTES)
            )
            for start in range(0, len(batch), rows_per_slice):
                yield from batch.slice(start, rows_per_slice).to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_bytes = [], 0
        for result in func(iter_rows(batches)):
            results.append(result)
            n_bytes += TURN_OVERHEAD_BYTES + sum(
                len(value) for value in result if isinstance(value, str)
            )
            if n_bytes >= SEGMENT_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                results, n_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_partition, schema)


def _turn_signatures(turns: list[dict]) -> tuple[TurnSignature, ...]:
    signatures, seen = [], set()
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        trimmed = turn["text"].rstrip(WHITESPACE)
        if not trimmed:
            fault = BLANK
        elif turn["in_earlier_piece"] or dedup_key in seen:
            fault = DUPLICATE
        else:
            fault = None if trimmed.endswith(SENTENCE_TERMINATORS) else TRUNCATED
        seen.add(dedup_key)
        signatures.append((turn["role"][:1], fault))
    return tuple(signatures)


def _iter_segment_edits(segments: Iterable[dict]) -> Iterator[tuple[dict, list[Edit]]]:
    """Yield each segment with its edits. A segment without an audit is a whole conversation and is searched here."""
    cached_search = functools.lru_cache(REMEMBERED_SHAPES)(trails.best_passages)
    for segment in segments:
        signatures = _turn_signatures(segment["turns"])
        edits = []
        remaining = zip(segment["turns"], signatures, strict=True)
        state = segment["start"]
        search = (
            cached_search if len(signatures) <= SHORT_TURNS else trails.best_passages
        )
        for edit in segment["audit"] or search(signatures)[0].audit:
            turn, (_, fault) = (
                ({"text": ""}, ("", None)) if edit == INSERT else next(remaining)
            )
            role = (
                None
                if edit == DELETE
                else turn["role"] if edit == KEEP else trails.expected_role(state)
            )
            state = trails.TRANSITIONS[state, role[0]] if role else state
            edits.append(
                Edit(
                    edit, turn.get("turn"), turn.get("role"), role, turn["text"], fault
                )
            )
        yield segment, edits


def _summarise_edits(edits: Iterable[Edit]) -> tuple:
    faults = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    gaps = illegal = cost = 0
    previous, separator = None, ""
    for step in edits:
        audit += step.edit.encode()
        cost += trails.edit_cost(step.edit, step.fault)
        faults[step.fault] += 1
        if step.edit != DELETE:
            digest.update(f"{separator}{step.role}:{step.text}".encode())
            separator = "\n"
        if step.edit != INSERT:
            if previous:
                illegal += (
                    previous.old_role[:1] + step.old_role[:1] not in VALID_ROLE_PAIRS
                )
                gaps += (
                    0
                    if previous.turn is None
                    else max(0, step.turn - previous.turn - 1)
                )
            previous = step
    counts = (faults[fault] for fault in FAULTS)
    return (
        min(gaps, 2**63 - 1),
        *counts,
        illegal,
        cost,
        audit.decode(),
        digest.hexdigest(),
    )
