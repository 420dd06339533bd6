"""Earliest-deadline-first (EDF) Pfair scheduling, computed in parallel over ranges of slots.

A range can be scheduled once the number of blocks served per source before it is known. The only uncertainty comes from
blocks released before a range boundary and due after it, at most one per source and boundary. There are three steps:

1. For each range, find the *idle* slots left by its *contained* blocks, those both released and due within it.
2. In one sequential pass, assign idle slots to boundary-crossing blocks, giving the served counts at every boundary.
3. Schedule each range from its served counts.

Blocks due within a range take priority over all blocks due later, and together occupy the same slots regardless of
their order. The result is therefore identical to scheduling all slots sequentially. Python's arbitrary-precision
integers keep it exact for weights of any size.
"""

import heapq
import itertools
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLOTS_PER_RANGE = 100_000
# A range has at most two idle slots per source, so ranges grow with the source count to keep the sequential pass small.
SLOTS_PER_SOURCE = 100
ROWS_PER_BATCH = 10_000
_TURN_COLUMNS = ["slot", "source_no", "turn", "release", "deadline"]


def ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def scheduling_window(block: int, weight: int, period: int) -> tuple[int, int]:
    """Return the release slot and exclusive deadline of a source's ``block``."""
    return block * period // weight, ceil_div((block + 1) * period, weight)


def _schedule_blocks(
    weights: Sequence[int], slots: Iterable[int], blocks: Iterable[Iterable[int]]
) -> Iterator[tuple[int, int] | None]:
    """For each slot, yield ``(source, block)`` for the released block with the earliest deadline, or None if idle."""
    period = sum(weights)
    queues = list(map(iter, blocks))
    pending = []
    released = []

    def enqueue_next_block(source: int) -> None:
        if (block := next(queues[source], None)) is not None:
            heapq.heappush(
                pending,
                (*scheduling_window(block, weights[source], period), source, block),
            )

    for source in range(len(weights)):
        enqueue_next_block(source)
    for slot in slots:
        while pending and pending[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(pending)[1:])
        if released:
            _, source, block = heapq.heappop(released)
            enqueue_next_block(source)
            yield source, block
        else:
            yield None


def earliest_deadline_first(
    weights: Sequence[int],
    slots: range | None = None,
    served_counts: Sequence[int] | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield the source index and block index scheduled in each of ``slots``, which defaults to one period.

    ``served_counts`` is the number of blocks served per source before the first slot.
    """
    slots = range(sum(weights)) if slots is None else slots
    return _schedule_blocks(
        weights, slots, map(itertools.count, served_counts or [0] * len(weights))
    )


def _contained_blocks(weights: Sequence[int], slots: range) -> list[range]:
    period = sum(weights)
    return [
        range(ceil_div(slots.start * weight, period), slots.stop * weight // period)
        for weight in weights
    ]


def find_idle_slots(weights: Sequence[int], slots: range) -> list[int]:
    """Return the slots left idle when only blocks both released and due within ``slots`` are scheduled."""
    schedule = _schedule_blocks(weights, slots, _contained_blocks(weights, slots))
    return [
        slot
        for slot, assignment in zip(slots, schedule, strict=True)
        if assignment is None
    ]


def advance_served_counts(
    weights: Sequence[int],
    slots: range,
    served_counts: Sequence[int],
    idle_slots: Iterable[int],
) -> list[int]:
    """Return each source's served count after ``slots``, given the prior counts and the :func:`find_idle_slots` result."""
    contained_blocks = _contained_blocks(weights, slots)
    crossing_blocks = [
        itertools.chain(
            range(count, contained.start),
            itertools.count(contained.start + len(contained)),
        )
        for count, contained in zip(served_counts, contained_blocks, strict=True)
    ]
    updated_counts = [
        count + len(contained)
        for count, contained in zip(served_counts, contained_blocks, strict=True)
    ]
    for source, _ in _schedule_blocks(weights, idle_slots, crossing_blocks):
        updated_counts[source] += 1
    return updated_counts


def build_slot_table(
    spark: SparkSession, weights: Sequence[int], n_slots: int
) -> DataFrame:
    """Return each ``slot`` below ``n_slots`` with its ``source_no``, zero-based ``turn``, ``release`` and ``deadline``."""
    period = sum(weights)
    range_size = max(SLOTS_PER_RANGE, SLOTS_PER_SOURCE * len(weights))
    n_ranges = max(1, ceil_div(n_slots, range_size))

    def iter_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*batch.columns):
                start, *rest = (value.as_py() for value in row)
                yield range(start, min(start + range_size, n_slots)), *rest

    def build_range_batch(slots: range, name: str, values: list[int]) -> pa.RecordBatch:
        return pa.record_batch(
            {"start": [slots.start], name: pa.array([values], pa.list_(pa.int64()))}
        )

    def compute_idle_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (slots,) in iter_ranges(batches):
            yield build_range_batch(slots, "spare", find_idle_slots(weights, slots))

    def propagate_served_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        served_counts = [0] * len(weights)
        for slots, idle_slots in iter_ranges(batches):
            yield build_range_batch(slots, "served", served_counts)
            served_counts = advance_served_counts(
                weights, slots, served_counts, idle_slots
            )

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots, served_counts in iter_ranges(batches):
            schedule = zip(
                slots,
                earliest_deadline_first(weights, slots, served_counts),
                strict=True,
            )
            rows = (
                (
                    slot,
                    source,
                    block,
                    *scheduling_window(block, weights[source], period),
                )
                for slot, (source, block) in schedule
            )
            for chunk in itertools.batched(rows, ROWS_PER_BATCH):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*chunk)],
                    _TURN_COLUMNS,
                )

    idle_by_range = spark.range(0, n_slots, range_size, n_ranges).mapInArrow(
        compute_idle_slots, "start bigint, spare array<bigint>"
    )
    sorted_ranges = idle_by_range.repartition(1).sortWithinPartitions("start")
    boundary_counts = sorted_ranges.mapInArrow(
        propagate_served_counts, "start bigint, served array<bigint>"
    )
    return boundary_counts.repartition(n_ranges).mapInArrow(
        schedule_ranges, ", ".join(f"{name} bigint" for name in _TURN_COLUMNS)
    )
