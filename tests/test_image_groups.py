"""Test Hamming-distance clustering of synthetic image hashes against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from arborline.operators import hamming
from arborline.operators.hamming import cluster_by_hamming_distance, build_key_masks
from arborline.schemas import MEDIA_IMAGES
from tests.brute_force import find_connected_components
from tests.builders import rows_frame
from tests.comparing import group_rows_by, rows_of


@pytest.mark.parametrize("n_codes", [1, 10**7, 10**10, 10**13])
def test_codes_within_max_distance_share_at_least_one_bucket_key(n_codes):
    masks = build_key_masks(120, 10, n_codes)
    rng = random.Random(1)

    differences = [
        sum(1 << bit for bit in rng.sample(range(120), 10)) for _ in range(2000)
    ]

    assert len(masks) == {1: 11, 10**7: 66, 10**10: 286, 10**13: 1001}[n_codes]
    assert all(
        any(mask & difference == 0 for mask in masks)
        for difference in [*differences, 2**10 - 1]
    )


@pytest.mark.parametrize(
    ("n_bits", "max_distance", "comparisons_per_row"),
    [(120, 10, 100), (70, 3, 0), (9, 0, 100)],
)
def test_clusters_match_brute_force_with_skewed_buckets(
    spark, many_tasks, monkeypatch, n_bits, max_distance, comparisons_per_row
):
    monkeypatch.setattr(hamming, "COMPARISONS_PER_ROW", comparisons_per_row)
    monkeypatch.setattr(hamming, "ROWS_AT_ONCE", 500)
    rng = random.Random(n_bits)
    codes = [0, 2**n_bits - 1, *(rng.getrandbits(n_bits) for _ in range(5))]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(n_bits), max_distance + rng.choice([0, 0, 1, 2])
        )
        codes.append(
            rng.choice([0, *codes[-7:]]) ^ sum(1 << bit for bit in flipped_bits)
        )
    codes_df = rows_frame(
        spark, [(f"{code:0{n_bits}b}",) for code in codes], "code string"
    )

    rows_by_component = group_rows_by(
        rows_of(
            cluster_by_hamming_distance(codes_df, n_bits, max_distance, block_rows=8)
        ),
        "component",
    )

    edges = [
        (a, b)
        for a, b in itertools.combinations(codes, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    expected = set(map(frozenset, find_connected_components(codes, edges).values()))
    actual = [
        sorted(int(row["code"], 2) for row in rows)
        for rows in rows_by_component.values()
    ]
    assert sorted(actual) == sorted(map(sorted, expected)) and len(expected) > 50


def test_large_cluster_of_near_duplicates_takes_linear_work(spark, monkeypatch):
    def spy_forests(bucketed_df, *args, original=hamming._forests):
        row_counts.append(bucketed_df.count())
        return original(bucketed_df, *args)

    monkeypatch.setattr(hamming, "_forests", spy_forests)
    rng, row_counts = random.Random(1), []
    near_duplicates = {
        sum(1 << bit for bit in rng.sample(range(120), 4)) for _ in range(5000)
    }
    # The outlier has bits set only in the first two chunks, so it shares seven of the cluster's nine buckets.
    outlier = sum(3 << bit for bit in range(0, 118, 9))
    codes_df = rows_frame(
        spark,
        [(f"{code:0120b}",) for code in [*near_duplicates, outlier]],
        "code string",
    )

    cluster_sizes_df = (
        cluster_by_hamming_distance(codes_df, 120, 8, block_rows=32)
        .groupBy("component")
        .count()
    )

    assert sorted(row["count"] for row in cluster_sizes_df.collect()) == [
        1,
        len(near_duplicates),
    ]
    assert 0 < row_counts[1] < row_counts[0] == 9 * (len(near_duplicates) + 1)
