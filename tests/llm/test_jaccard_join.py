import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from arborline.llm import block_product, jaccard_join, joins
from arborline.llm.jaccard_join import SHINGLE_GROUPS_SQL, JaccardJoin, shingle_groups
from tests.brute_force import find_connected_components
from tests.comparing import assert_same_rows
from tests.llm.corpus import run_duckdb_query, documents, make_random_text


def test_shingle_groups_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        shingle_groups(spark, corpus_dir),
        run_duckdb_query(SHINGLE_GROUPS_SQL, corpus_dir),
    )


@pytest.mark.parametrize("scatter_cost", [0, 20, 10**9])
def test_overlap_counts_match_set_intersections_for_any_dense_sparse_split(
    monkeypatch, scatter_cost
):
    monkeypatch.setattr(block_product, "SCATTER_COST", scatter_cost)
    monkeypatch.setattr(block_product, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(block_product, "DENSE_COLUMNS_AT_ONCE", 7)
    rng = random.Random(0)
    left, right = (
        [
            {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(30))}
            for _ in range(n)
        ]
        for n in (40, 25)
    )

    overlaps = block_product.overlap_counts(
        *(pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right))
    )

    assert np.array_equal(overlaps, [[len(a & b) for b in right] for a in left])


def _make_near_threshold_texts():
    """Generate edit chains and clusters near the threshold, texts with a shared prefix, and pairs exactly at it."""
    rng, texts = random.Random(1), []
    for seed in range(25):
        words = original = make_random_text(seed, rng.choice([4, 30, 120])).split()
        for _ in range(60 if seed < 2 else 6):
            words = list(original if seed % 2 else words)
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = make_random_text(
                rng.randrange(5), rng.randrange(3)
            ).split()
            texts.append(" ".join(words))
    texts += [
        f"{make_random_text(99, 60)} {make_random_text(200 + n, n)}" for n in range(40)
    ]
    return [
        *texts,
        *(make_random_text(77, n) for n in (44, 36, 35, 24, 14)),
        None,
        "",
        " ",
    ]


def _brute_force_jaccard_join(texts, shingle_size, threshold_pct):
    """Return each text's shingle set, all edges between similar texts, and the expected rows of ``groups``."""
    words = [(text or "").split() for text in texts]
    sets = [
        frozenset(
            tuple(w[i : i + shingle_size])
            for i in range(max(bool(w), len(w) - shingle_size + 1))
        )
        for w in words
    ]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    components = find_connected_components(range(len(sets)), edges)
    degrees = Counter(itertools.chain(*edges))
    return (
        sets,
        edges,
        [(n, len(sets[n]), min(components[n]), degrees[n]) for n in range(len(sets))],
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 50)])
def test_finds_all_edges_across_small_blocks(spark, width, percent):
    texts = _make_near_threshold_texts()
    sets, edges, expected_groups = _brute_force_jaccard_join(texts, width, percent)

    join = JaccardJoin.of(documents(spark, texts), width, percent / 100, block_rows=7)

    assert sorted(join.groups().collect()) == expected_groups
    assert sorted(join.components().collect()) == [
        group[:3] for group in expected_groups
    ]
    representative_pairs = {
        (a, b, len(sets[a] & sets[b]))
        for a, b in edges
        if (sets.index(sets[a]), sets.index(sets[b])) == (a, b)
    }
    assert sorted(row[:3] for row in join.pairs().collect()) == sorted(
        representative_pairs
    )
    representative_by_doc = dict(join.members().collect())
    assert all(
        representative_by_doc[n] == sets.index(sets[n]) for edge in edges for n in edge
    )


def _make_near_duplicates(prefix, n_copies, n_edits):
    """Generate copies of a text of 90 distinct words, replacing ``n_edits`` words in each copy with new ones."""
    rng, texts = random.Random(n_edits), []
    for copy_id in range(n_copies):
        edit_positions = rng.sample(range(90), n_edits)
        texts.append(
            " ".join(
                (
                    f"{prefix}{n}-{n_edits}-{copy_id}"
                    if n in edit_positions
                    else f"{prefix}{n}"
                )
                for n in range(90)
            )
        )
    return texts


def test_large_near_duplicate_clique_generates_no_tiles(spark):
    join = JaccardJoin.of(
        documents(spark, _make_near_duplicates("a", 2000, 1)), words=3, threshold=0.8
    )

    assert join.tiles().count() == 0
    assert join.groups().groupBy("component_id", "n_links").count().collect() == [
        (0, 1999, 2000)
    ]


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_edges_inside_and_outside_cliques_are_counted_once(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # Two copies with five edits each are at worst exactly at the threshold; with six they may fall below it.
    clique_texts = [
        text
        for prefix in "ab"
        for n_edits in (0, 1, 5)
        for text in _make_near_duplicates(prefix, 60, n_edits)
    ]
    texts = [
        *clique_texts,
        *clique_texts[::9],
        *_make_near_duplicates("a", 40, 6),
        *_make_near_duplicates("b", 10, 11),
    ]

    join = JaccardJoin.of(
        documents(spark, texts), words=1, threshold=0.8, block_rows=16
    )

    assert join.rows.where("clique IS NOT NULL").count() == len(set(clique_texts))
    assert sorted(join.groups().collect()) == _brute_force_jaccard_join(texts, 1, 80)[2]


def test_finds_edges_between_two_cliques(spark):
    clusters = [_make_near_duplicates(prefix, 30, 1) for prefix in "ab"]
    texts = [*clusters[0], *clusters[1], f"{clusters[0][0]} {clusters[1][0]}"]

    join = JaccardJoin.of(
        documents(spark, texts), words=1, threshold=0.25, block_rows=8
    )

    assert sorted(
        row["count"] for row in join.rows.groupBy("clique").count().collect()
    ) == [30, 31]
    assert sorted(join.groups().collect()) == _brute_force_jaccard_join(texts, 1, 25)[2]


def test_components_avoids_all_pairs_comparison_in_connected_cluster(
    spark, monkeypatch
):
    texts = _make_near_duplicates("a", 1000, 6)
    join = JaccardJoin.of(
        documents(spark, texts), words=1, threshold=0.8, block_rows=25
    )
    assert join.tiles().count() > 20 * len(texts)
    original_tiles = jaccard_join._tiles
    second_pass_tiles = []

    def spy_tiles(rows, threshold):
        second_pass_tiles.append(original_tiles(rows, threshold))
        return second_pass_tiles[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)

    assert sorted(join.components().collect()) == [
        group[:3] for group in _brute_force_jaccard_join(texts, 1, 80)[2]
    ]
    assert second_pass_tiles[0].count() < 4 * len(texts)


def test_finds_single_bridge_edge_to_large_component(spark):
    clusters = [_make_near_duplicates(prefix, 80, 6) for prefix in "ab"]
    # Each step swaps in the next ten target words, so consecutive texts are exactly at the threshold.
    source = clusters[0][17].split()
    target = clusters[1][43].split()
    bridge = [" ".join(target[:n] + source[n:]) for n in range(10, 90, 10)]
    texts = [
        *clusters[0],
        *clusters[1],
        *bridge,
        *_make_near_duplicates("a", 5, 9),
        None,
        "",
    ]

    join = JaccardJoin.of(
        documents(spark, texts), words=1, threshold=0.8, block_rows=16
    )

    expected = [group[:3] for group in _brute_force_jaccard_join(texts, 1, 80)[2]]
    assert expected[159][2] == 0
    assert sorted(join.components().collect()) == expected


def test_empty_input_returns_no_groups(spark, empty_dir):
    assert shingle_groups(spark, empty_dir).isEmpty()
