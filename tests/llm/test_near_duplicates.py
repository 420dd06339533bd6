"""Tests for min-max hashing and near-duplicate grouping, checked against a brute-force all-pairs comparison."""

import itertools
import math
import random
import re

import numpy as np
import pytest

from arborline.llm import joins, near_duplicates
from arborline.llm.min_max_hash import (
    compute_band_keys,
    choose_band_params,
    compute_signatures,
)
from arborline.llm.near_duplicates import (
    NEAR_DUPLICATE_GROUPS_SQL,
    find_near_duplicates,
    deduplicate_documents,
    near_duplicate_groups,
)
from tests.brute_force import find_connected_components
from tests.builders import rows_frame
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_duckdb_query,
    documents,
    make_random_text,
    with_conflicting_columns,
)


def brute_force_duplicate_groups(texts, shingle_size=5):
    def extract_shingles(text):
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_ids = {}
    sets = [
        {
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in extract_shingles(text)
        }
        for text in texts
    ]
    pairs = itertools.combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    components = find_connected_components(range(len(sets)), edges)
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingles),
            "component_id": min(components[n]),
            "kept": n == min(components[n]),
        }
        for n, shingles in enumerate(sets)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def make_similar_sets(n_pairs, n_shared, n_unique):
    hashes = np.random.default_rng(4).integers(
        -(2**63), 2**63 - 1, (n_pairs, n_shared + 2 * n_unique)
    )
    return list(hashes[:, :-n_unique]), list(hashes[:, n_unique:])


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    left, right = make_similar_sets(20_000, 2, 1)

    estimates = (compute_signatures(left, 32) == compute_signatures(right, 32)).mean(
        axis=0
    )

    assert estimates.mean() == pytest.approx(0.5, abs=0.002)
    assert estimates.var() < 0.75 * (0.5 * 0.5 / 64)


def test_band_collision_rate_at_threshold_matches_theory():
    band_size, n_bands = choose_band_params(0.8, 1e-7)
    left, right = make_similar_sets(20_000, 40, 5)

    n_shared = (
        compute_band_keys(left, band_size, n_bands)
        == compute_band_keys(right, band_size, n_bands)
    ).sum(axis=1)

    assert (band_size, n_bands) == (4, 32) and (1 - 0.8**band_size) ** n_bands <= 1e-7
    assert n_shared.min() > 0 and n_shared.mean() == pytest.approx(
        n_bands * 0.8**band_size, rel=0.01
    )
    assert n_shared.var() < 1.03 * n_bands * 0.8**band_size * (1 - 0.8**band_size)


def test_query_matches_reference_sql_on_edge_cases(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_dir),
        run_duckdb_query(NEAR_DUPLICATE_GROUPS_SQL, corpus_dir),
    )


def test_finds_edges_missed_by_pivots_with_broadcast_disabled(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    rng = random.Random(5)
    texts = [
        apply_random_edits(rng, make_random_text(1, 120), rng.randint(1, 4))
        for _ in range(150)
    ]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)))
    words = make_random_text(2, 500).split()
    # Each sliding window has 45 shingles and shares 40 with the next, so their similarity is exactly the threshold.
    texts += [" ".join(words[start : start + 49]) for start in range(0, 400, 5)]
    expected = brute_force_duplicate_groups(texts)

    assert_same_rows(
        find_near_duplicates(documents(spark, texts), block_rows=16), expected
    )
    assert (
        20 < sum(row["kept"] for row in expected) < 250
        and expected[-1]["component_id"] == 300
    )


def test_close_duplicates_and_shared_passages_skip_block_products(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_block_links")
    rng = random.Random(6)
    duplicates = [
        apply_random_edits(rng, make_random_text(1, 200), 1) for _ in range(1500)
    ]
    shared_passage_texts = [
        f"{make_random_text(2, 70)} {make_random_text(10 + n, 30)}" for n in range(1500)
    ]

    groups = find_near_duplicates(documents(spark, duplicates + shared_passage_texts))

    assert sorted(row.doc_id for row in groups.where("kept").collect()) == [
        0,
        *range(1500, 3000),
    ]


@pytest.fixture
def n_products(monkeypatch):
    """Record the number of block products computed in each pass."""
    counts = []
    original_block_links = near_duplicates._block_links

    def spy_block_links(candidates, blocks, tiles, threshold):
        counts.append(tiles.count())
        return original_block_links(candidates, blocks, tiles, threshold)

    monkeypatch.setattr(near_duplicates, "_block_links", spy_block_links)
    return counts


def test_multiple_passes_prune_most_block_products_for_sparse_group(spark, n_products):
    rng = random.Random(7)
    # Two of these texts are near-duplicates only if their edits happen to be close together.
    texts = [apply_random_edits(rng, make_random_text(1, 200), 3) for _ in range(1500)]

    assert_same_rows(
        find_near_duplicates(documents(spark, texts), block_rows=20),
        brute_force_duplicate_groups(texts),
    )
    assert len(n_products) > 1 and sum(n_products) < math.comb(len(texts) // 20, 2) / 2


def test_variants_below_threshold_need_fewer_products_than_blocks(spark, n_products):
    rng = random.Random(8)
    texts = [
        *(
            apply_random_edits(rng, make_random_text(1, 200), rng.randint(1, 8))
            for _ in range(600)
        ),
        make_random_text(1, 200),
    ]
    expected = brute_force_duplicate_groups(texts)

    assert_same_rows(
        find_near_duplicates(documents(spark, texts), block_rows=12), expected
    )
    assert (
        sum(row["kept"] for row in expected) > 150
        and sum(n_products) < len(texts) // 12
    )


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper() + " more"),
        (None, text),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(rows_frame(spark, rows, DOCUMENTS_SCHEMA))

    deduplicated_df = deduplicate_documents(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5]


def test_empty_table_returns_no_groups(spark, empty_dir):
    assert near_duplicate_groups(spark, empty_dir).isEmpty()
