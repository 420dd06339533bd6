import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from arborline.llm.mixing import (
    SourceStats,
    plan_mix,
    schedule,
    slots_per_period,
    source_mix,
    source_shares,
    compute_temperature_quotas,
)
from arborline.llm.pfair import (
    earliest_deadline_first,
    advance_served_counts,
    find_idle_slots,
)
from arborline.llm.tables import load
from arborline.scratch import materialize_as_parquet
from tests.builders import rows_frame
from tests.comparing import assert_same_rows, group_rows_by, rows_of, read_table_rows
from tests.llm.corpus import with_conflicting_columns


@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_source_lag_stays_below_one_block(weights):
    served, period = [0] * len(weights), sum(weights)
    for elapsed, (source, block) in enumerate(earliest_deadline_first(weights), 1):
        assert block == served[source]
        served[source] += 1
        assert all(
            abs(count * period - weight * elapsed) < period
            for count, weight in zip(served, weights, strict=True)
        )


@given(
    st.lists(st.integers(1, 5) | st.integers(1, 90), min_size=1, max_size=12),
    st.integers(1, 70),
)
def test_chunked_schedule_matches_single_pass(weights, chunk_size):
    served = [0] * len(weights)
    order = []
    period = sum(weights)
    for start in range(0, period, chunk_size):
        slots = range(start, min(start + chunk_size, period))
        order.extend(earliest_deadline_first(weights, slots, served))
        served = advance_served_counts(
            weights, slots, served, find_idle_slots(weights, slots)
        )
    assert order == list(earliest_deadline_first(weights))


def test_slots_per_period_reduces_weights_to_smallest_integers():
    assert slots_per_period({"b": 0.3, None: 0.1, "a": 0.2, "unused": 0}) == {
        None: 1,
        "a": 2,
        "b": 3,
    }
    assert slots_per_period({"a": 1, "b": 1e-9}) == {"a": 10**9, "b": 1}
    with pytest.raises(ValueError):
        slots_per_period({"a": -1})


def assert_fair_interleaving(rows):
    rows_by_slot = group_rows_by((row for row in rows if row["in_mix"]), "slot")
    shares = {row["source"]: row["target_share"] for row in rows}
    served = Counter()
    assert sorted(rows_by_slot) == list(range(len(rows_by_slot)))
    for slot, slot_rows in sorted(rows_by_slot.items()):
        ((source, release, deadline),) = group_rows_by(
            slot_rows, "source", "release", "deadline"
        )
        served[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(served[name] - share * (slot + 1)) < 1 for name, share in shares.items()
        )
    positions = [row["position"] for row in rows if row["slot"] is not None]
    assert len(set(positions)) == len(positions)


def test_temperature_weights_downsample_only_large_sources(spark, corpus_dir):
    rows = rows_of(
        plan_mix(SourceStats.of(load(spark, corpus_dir, "documents"), 4, "1"))
    )

    assert_fair_interleaving(rows)
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in read_table_rows(corpus_dir, "documents")
    )
    assert {row["source"] for row in rows if not row["in_mix"]} == {None, "odd"}


def brute_force_slot_schedule(shares, n_slots):
    """Map each (source, block) to its slot by scanning all sources per slot. Ties go to the first source."""
    served = dict.fromkeys(
        sorted(shares, key=lambda source: (source is not None, source)), 0
    )
    slots = {}
    for slot in range(n_slots):
        released = [
            source
            for source, block in served.items()
            if math.floor(block / shares[source]) <= slot
        ]
        chosen = min(
            released,
            key=lambda source: math.ceil((served[source] + 1) / shares[source]),
        )
        slots[chosen, served[chosen]] = slot
        served[chosen] += 1
    return slots


def assert_contiguous_layout(rows, weights, block_length):
    slots = brute_force_slot_schedule(
        {
            source: Fraction(weight, sum(weights.values()))
            for source, weight in weights.items()
        },
        5000,
    )
    for source, source_rows in group_rows_by(
        sorted(rows, key=lambda row: row["position"]), "source"
    ).items():
        start = 0
        for row in source_rows:
            block, offset = divmod(start, block_length)
            assert (
                row["slot"] == slots[source, block]
                and row["position"] == row["slot"] * block_length + offset
            )
            start += row["length"]


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_weights_apply_to_text_length_and_order_matches_brute_force(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("arborline.llm.joins.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    max_lengths = {"books": 900, None: 200, "posts": 30}
    weights = {"books": 1, None: 1, "posts": 2}
    texts = [
        (source, "é" * rng.randrange(limit))
        for source, limit in max_lengths.items()
        for _ in range(90_000 // limit)
    ]
    docs = rows_frame(
        spark,
        [(n, *row) for n, row in enumerate(texts)],
        "doc_id bigint, source string, text string",
    )

    plan_df = materialize_as_parquet(
        plan_mix(SourceStats.of(docs, 100), weights, budget=60_000)
    )

    assert_contiguous_layout(rows_of(plan_df), weights, 100)
    for share in source_shares(plan_df).collect():
        assert (
            0
            <= share.mixed_length - share.target_share * 60_000
            < max_lengths[share.source]
        )
        assert share.achieved_share == pytest.approx(
            weights[share.source] / 4, abs=0.015
        )
        assert share.n_mixed + share.n_left_out == 90_000 // max_lengths[share.source]


def test_source_mix_positions_null_and_long_texts_by_length(
    spark, corpus_dir, empty_dir
):
    docs = read_table_rows(corpus_dir, "documents")
    rows = rows_of(source_mix(spark, corpus_dir))

    lengths = {doc["doc_id"]: len(doc["text"] or " ") for doc in docs}
    by_source = group_rows_by(rows, "source")
    block_counts = {
        source: math.ceil(sum(row["length"] for row in group) / 8192)
        for source, group in by_source.items()
    }
    assert sorted((row["doc_id"], row["length"]) for row in rows) == sorted(
        lengths.items()
    )
    assert_contiguous_layout(rows, compute_temperature_quotas(block_counts), 8192)
    assert source_mix(spark, empty_dir).isEmpty()


def test_small_source_repeats_only_when_more_slots_are_requested(spark, many_tasks):
    sources = ["web"] * 300 + ["books"] * 11 + [None] * 60 + ["unwanted"]
    rows = [*enumerate(sources), (0, "web"), (None, "web")]
    docs = with_conflicting_columns(
        rows_frame(spark, rows, "doc_id bigint, source string")
    )
    weights = {"web": 0.5, "books": 0.3, None: 0.2, "absent": 9}

    default_rows, extended_rows = (
        rows_of(schedule(SourceStats.of(docs, 2, "1"), weights, n_slots))
        for n_slots in (None, 100)
    )

    assert_fair_interleaving(default_rows)
    assert_fair_interleaving(extended_rows)
    assert sorted(row["doc_id"] for row in default_rows) == list(range(len(sources)))
    assert all(row["in_mix"] for row in default_rows if row["source"] == "books")
    assert Counter(row["source"] for row in extended_rows if row["in_mix"]) == {
        "web": 100,
        "books": 5 * 11,
        None: 40,
    }
    assert [
        (row["slot"], row["in_mix"])
        for row in extended_rows
        if row["source"] == "unwanted"
    ] == [(None, False)]
    assert_same_rows(
        schedule(SourceStats.of(docs.repartition(5), 2, "1"), weights, 100),
        extended_rows,
    )


def test_each_source_gets_exact_quota_over_long_period(spark):
    sizes = {"a": 300_007, "b": 290_011, "c": 60_013, "d": 7, "e": 4, "f": 2, "g": 1}
    when_clauses = " ".join(
        f"WHEN id < {end} THEN '{name}'"
        for name, end in zip(sizes, np.cumsum([*sizes.values()]))
    )
    docs = spark.range(sum(sizes.values())).selectExpr(
        "id AS doc_id", f"CASE {when_clauses} END AS source"
    )
    quotas = compute_temperature_quotas(sizes)
    period = sum(quotas.values())

    mix = (
        plan_mix(SourceStats.of(docs, 1, "1")).where("in_mix").toArrow().sort_by("slot")
    )

    sources = mix["source"].to_numpy()
    slots = mix["slot"].to_numpy()
    assert Counter(sources) == quotas
    assert np.array_equal(slots, np.arange(period))
    assert (
        len(mix["doc_id"].unique())
        == sum(slots_per_period(quotas).values())
        == period
        > 500_000
    )
    assert np.all(
        (mix["release"].to_numpy() <= slots) & (slots < mix["deadline"].to_numpy())
    )
    for name, quota in quotas.items():
        assert (
            np.abs(np.cumsum(sources == name) * period - quota * (slots + 1)).max()
            < period
        )


def test_high_precision_weights_schedule_only_a_prefix_of_the_period(spark):
    weights = {"a": 1000 / 3, "b": 2000 / 7, "c": 0.1 + 0.2, "d": 400}
    docs = rows_frame(
        spark,
        list(enumerate("a" * 90 + "b" * 50 + "c" + "d" * 70)),
        "doc_id bigint, source string",
    )

    rows = rows_of(schedule(SourceStats.of(docs, 1, "1"), weights))

    assert sum(slots_per_period(weights).values()) > 2**63
    assert_fair_interleaving(rows)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    assert sorted(row["doc_id"] for row in rows) == list(range(211))
    assert all(row["in_mix"] for row in rows if row["source"] == "b")
