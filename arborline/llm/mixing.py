"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are randomly ordered, concatenated and split into fixed-length blocks, so weights apply to text
volume regardless of document length. The mixed stream holds one block per *slot*. For a source with share w, block k
(zero-based) is released at slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the
released block with the earliest deadline. This meets all deadlines, so after any t slots each source has contributed
more than w * t - 1 and fewer than w * t + 1 blocks (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).

With integer weights, the schedule repeats with a period equal to their sum. Weights are never rounded:
:mod:`arborline.llm.pfair` computes one period in parallel, or only as much of it as the documents need, and each
document's slot is derived from the cumulative length of the preceding documents in its source. Only ids are sorted.

Deadline ties are broken by source order, nulls first. A null or empty text counts as one character, and a long text
spans multiple blocks. An empty table produces an empty stream, and extra columns are ignored or passed through.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import quoted
from arborline.llm.joins import broadcast_if_small
from arborline.llm.pfair import ceil_div, build_slot_table, scheduling_window
from arborline.llm.tables import load, deduplicate_by_id
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.scratch import materialize_as_parquet

BLOCK_CHARS = 8192
MAX_SOURCES = 100_000
TEMPERATURE = 2.0

Source = str | None


@dataclass(frozen=True)
class SourceStats:
    """The materialized ``doc_id``, ``source`` and ``length`` of every document, and the total length per source."""

    documents: DataFrame
    lengths: dict[Source, int]
    block_length: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        block_length: int = BLOCK_CHARS,
        length_expr: str = "length(text)",
    ) -> SourceStats:
        """Compute source statistics using ``length_expr``, e.g. a token count column, or '1' to count documents.

        Null is treated as a regular source, and more than ``MAX_SOURCES`` sources raises an error. Input is
        deduplicated with :func:`deduplicate_by_id`.
        """
        doc_lengths = materialize_as_parquet(
            docs.selectExpr(
                "doc_id",
                f"struct(source, greatest(bigint({length_expr}), 1) AS length) AS own",
            )
        )
        documents = deduplicate_by_id(doc_lengths, content="own").select(
            "doc_id", "own.*"
        )
        source_lengths = dict(
            documents.groupBy("source").sum("length").take(MAX_SOURCES + 1)
        )
        if len(source_lengths) > MAX_SOURCES:
            raise ValueError(
                f"there are more than {MAX_SOURCES} sources; group them before mixing"
            )
        return cls(documents, source_lengths, block_length)

    @property
    def blocks(self) -> dict[Source, int]:
        """The number of blocks per source, including any partial final block."""
        return {
            source: ceil_div(length, self.block_length)
            for source, length in self.lengths.items()
        }


def compute_temperature_quotas(
    block_counts: Mapping[Source, int], temperature: float = TEMPERATURE
) -> dict[Source, int]:
    """Compute per-source block quotas that downsample large sources without upsampling small ones.

    Each quota is a share of the corpus proportional to ``count ** (1 / temperature)``, capped at the source's own
    block count.
    """
    weights = {
        source: count ** (1 / temperature) for source, count in block_counts.items()
    }
    blocks_per_weight = sum(block_counts.values()) / (math.fsum(weights.values()) or 1)
    return {
        source: min(count, max(1, round(weights[source] * blocks_per_weight)))
        for source, count in block_counts.items()
    }


def slots_per_period(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Scale the positive ``weights`` to the smallest integers with exactly the same ratios, sorted by source."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    sources = sorted(
        (source for source in weights if weights[source]),
        key=lambda source: (source is not None, source),
    )
    exact_weights = [Fraction(str(weights[source])) for source in sources]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = math.lcm(*(share.denominator for share in shares))
    return {
        source: int(share * period)
        for source, share in zip(sources, shares, strict=True)
    }


def schedule(
    stats: SourceStats,
    weights: Mapping[Source, float],
    n_slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a stream of ``n_slots`` blocks that mixes sources according to ``weights``.

    Returns ``doc_id``, ``source``, ``length``, ``target_share`` and ``epoch``, plus the ``block``, ``release``,
    ``deadline`` and ``slot`` of the document's first block. ``position`` is its start offset in the stream. A source
    with too few blocks is repeated, and its documents get one row per ``epoch``. Excess documents get slots past the
    end of the stream and have ``in_mix`` set to false. By default the stream ends just before any source would repeat.

    Documents from a source with no weight get no slot, and weights for sources with no documents are ignored. The cost
    scales with the period of the weights or the last slot of any document, whichever is smaller.
    """
    spark = stats.documents.sparkSession
    block_counts = stats.blocks
    block_length = stats.block_length
    slot_counts = slots_per_period(
        {source: weights.get(source, 0) for source in block_counts}
    )
    period = sum(slot_counts.values())
    counts_and_weights = [
        (block_counts[source], weight) for source, weight in slot_counts.items()
    ]
    last_deadline = max(
        (
            scheduling_window(count - 1, weight, period)[1]
            for count, weight in counts_and_weights
        ),
        default=0,
    )
    first_repeat_deadline = min(
        (
            scheduling_window(count, weight, period)[1]
            for count, weight in counts_and_weights
        ),
        default=0,
    )
    # If the span is shorter than the period, it covers every required slot, so only full periods are ever repeated.
    span = min(
        period,
        max(last_deadline, first_repeat_deadline if n_slots is None else n_slots),
    )
    slot_table = broadcast_if_small(
        materialize_as_parquet(
            build_slot_table(spark, list(slot_counts.values()), span)
        ),
        span,
    )

    def to_int64_array(values: Iterable[int]) -> pa.Array:
        return pa.array(values, pa.int64())

    def build_source_table(**extra_columns: pa.Array) -> DataFrame:
        columns = {
            "source": pa.array(list(slot_counts), pa.string()),
            "source_no": to_int64_array(range(len(slot_counts))),
            "share": pa.array(
                [weight / period for weight in slot_counts.values()], pa.float64()
            ),
            "n_turns": to_int64_array(
                ceil_div(span * weight, period) for weight in slot_counts.values()
            ),
            "n_blocks": to_int64_array(count for count, _ in counts_and_weights),
        }
        return spark.createDataFrame(pa.table(columns | extra_columns))

    def assign_slots(blocks: DataFrame) -> DataFrame:
        joined = join_dimension(
            blocks.selectExpr("*", "block % n_turns AS turn"),
            slot_table,
            ["source_no", "turn"],
        )
        shifted_columns = {
            name: F.expr(f"block DIV n_turns * {span} + {name}")
            for name in ("release", "deadline", "slot")
        }
        return joined.withColumns(shifted_columns)

    if n_slots is None:
        n_slots = (
            assign_slots(build_source_table().selectExpr("*", "n_blocks AS block"))
            .selectExpr("min(slot)")
            .first()[0]
            or 0
        )
    last_epoch = to_int64_array(
        max(ceil_div(n_slots * weight, period) - 1, 0) // count
        for count, weight in counts_and_weights
    )
    shuffled_docs = OrderedSequences.of(
        stats.documents, ["source"], [f"xxhash64(doc_id, {seed})", "doc_id"]
    )
    doc_offsets = shuffled_docs.scan(totals={"so_far": "length"}).rows.selectExpr(
        "*", "so_far - length AS start"
    )
    blocks = (
        join_dimension(
            doc_offsets,
            F.broadcast(build_source_table(last_epoch=last_epoch)),
            ["source"],
        )
        .selectExpr("*", "explode(sequence(0L, coalesce(last_epoch, 0))) AS epoch")
        .selectExpr("*", f"epoch * n_blocks + start DIV {block_length} AS block")
    )
    return (
        assign_slots(blocks)
        .where(f"epoch = 0 OR slot < {n_slots}")
        .selectExpr(
            "doc_id",
            "source",
            "length",
            "coalesce(share, 0D) AS target_share",
            "epoch",
            "block",
            "release",
            "deadline",
            "slot",
            f"slot * {block_length} + start % {block_length} AS position",
            f"coalesce(slot < {n_slots}, false) AS in_mix",
        )
    )


def plan_mix(
    stats: SourceStats,
    weights: Mapping[Source, float] | None = None,
    budget: int | None = None,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Build the :func:`schedule` for a stream of length ``budget``.

    ``weights`` defaults to :func:`compute_temperature_quotas`. Without a budget, no document is repeated, and a
    ``temperature`` of 1 keeps every document.
    """
    quotas = compute_temperature_quotas(stats.blocks, temperature)
    default_n_slots = None if weights else sum(quotas.values())
    return schedule(
        stats,
        weights or quotas,
        default_n_slots if budget is None else ceil_div(budget, stats.block_length),
    )


def source_shares(schedule_df: DataFrame) -> DataFrame:
    """Summarize a materialized :func:`schedule` by source: ``target_share``, ``achieved_share`` and excluded totals.

    Documents are counted in full, so a share can be off by one block plus the remainder of the source's last document.
    """
    source_totals = aggregate(
        schedule_df,
        ["source", "target_share"],
        "count_if(in_mix) AS n_mixed",
        "sum(IF(in_mix, length, 0)) AS mixed_length",
        "count_if(NOT in_mix) AS n_left_out",
        "sum(IF(in_mix, 0, length)) AS left_out_length",
    )
    total_length = schedule_df.where("in_mix").selectExpr("sum(length)").first()[0]
    return source_totals.selectExpr(
        "*", f"mixed_length / {total_length or 1} AS achieved_share"
    )


def sort_by_schedule(docs: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Return the documents that ``schedule_df`` includes in the mix, in stream order, with ``slot`` and ``position``."""
    positions = materialize_as_parquet(
        schedule_df.where("in_mix").select("doc_id", "slot", "position")
    )
    unique_docs = deduplicate_by_id(docs, content="source").drop("slot", "position")
    scheduled_docs = unique_docs.join(
        broadcast_if_small(positions, positions.count()), "doc_id"
    )
    return scheduled_docs.select(
        *map(quoted, unique_docs.columns), "slot", "position"
    ).orderBy("position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a temperature-balanced stream, along with its source's share."""
    schedule_df = materialize_as_parquet(
        plan_mix(SourceStats.of(load(spark, data_dir, "documents")))
    )
    # Safe to broadcast: at most MAX_SOURCES rows.
    return join_dimension(
        schedule_df,
        F.broadcast(source_shares(schedule_df).select("source", "achieved_share")),
        ["source"],
    )
