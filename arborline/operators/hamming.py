"""Single-linkage clustering of bit strings by Hamming distance, using multi-index hashing.

The bits are split into d + k *chunks*. Two strings that differ in at most d bits match exactly in at least k chunks,
so with one key per combination of k chunks they share a key and no match is missed (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). A larger k gives more keys but smaller buckets, so k grows with
the number of strings. Identical strings are deduplicated first.

Each task compares strings within *tiles* of bounded size and emits a spanning forest instead of all matching pairs.
Most buckets fit in one tile. An oversized bucket is first hashed into several, which connects a large group of
near-duplicates in linear time. Only strings still outside its largest component are then compared with all its blocks.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arborline.operators.components import connected_components, find_component_roots
from arborline.operators.keyed import aggregate, join_dimension, mode_expr
from arborline.scratch import materialize_as_parquet

BITS_PER_WORD = 60
BLOCK_ROWS = 1024
ROWS_AT_ONCE = 1 << 16
# Shuffling a row costs about as much as this many comparisons within a task.
COMPARISONS_PER_ROW = 100
MAX_MATCHING_CHUNKS = 4


def build_key_masks(n_bits: int, max_distance: int, n_codes: int) -> list[int]:
    """Return one bitmask per bucket key, choosing the number of matching chunks that minimizes the estimated cost."""

    def estimate_cost(n_matching: int) -> float:
        n_chunks = max_distance + n_matching
        bucket_size = n_codes * 2.0 ** -(n_bits * n_matching / n_chunks)
        return math.comb(n_chunks, n_matching) * (COMPARISONS_PER_ROW + bucket_size)

    n_matching = min(range(1, MAX_MATCHING_CHUNKS + 1), key=estimate_cost)
    n_chunks = max_distance + n_matching
    # Adjacent bits tend to be correlated, so assign bits to chunks round-robin.
    chunks = [
        sum(1 << bit for bit in range(offset, n_bits, n_chunks))
        for offset in range(n_chunks)
    ]
    return sorted(set(map(sum, itertools.combinations(chunks, n_matching))))


def _popcount(words: np.ndarray) -> np.ndarray:
    pairs = words - (words >> 1 & 0x5555555555555555)
    nibbles = (pairs & 0x3333333333333333) + (pairs >> 2 & 0x3333333333333333)
    return (nibbles + (nibbles >> 4) & 0x0F0F0F0F0F0F0F0F) * 0x0101010101010101 >> 56


def _build_spanning_forest(tiles: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Build each tile's spanning forest by comparing rows at increasing offsets, stopping early once it is connected."""
    nodes, *words = (column.to_numpy() for column in tiles.flatten().flatten())
    sizes = tiles.value_lengths().to_numpy()
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    rows = np.arange(len(nodes))
    roots = np.arange(len(nodes))
    for offset in range(1, sizes.max(initial=0)):
        if offset.bit_count() == 1:
            is_disconnected = np.bincount(tile_end, roots != roots[tile_end - 1]) > 0
            rows = rows[is_disconnected[tile_end[rows]]]
        rows = rows[rows + offset < tile_end[rows]]
        unmerged = rows[roots[rows] != roots[rows + offset]]
        matches = unmerged[
            sum(_popcount(word[unmerged] ^ word[unmerged + offset]) for word in words)
            <= max_distance
        ]
        if len(matches):
            roots = find_component_roots(
                roots[matches], roots[matches + offset], len(nodes)
            )[roots]
    return pa.record_batch({"src": nodes, "dst": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _forests(seats: DataFrame, words: list[str], max_distance: int) -> DataFrame:
    """Return the materialized spanning forest edges for each ``bucket`` and ``tile`` in the assignments ``seats``."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            slice_starts = np.flatnonzero(
                np.diff(members.offsets.to_numpy()[:-1] // ROWS_AT_ONCE, prepend=-1)
            )
            for start, end in itertools.pairwise([*slice_starts, len(members)]):
                yield _build_spanning_forest(members[start:end], max_distance)

    tiles = aggregate(
        seats,
        ["bucket", "tile"],
        f"collect_list(struct(node, {', '.join(words)})) AS members",
    )
    edges = (
        tiles.where("size(members) > 1")
        .select("members")
        .mapInArrow(build_forests, "src bigint, dst bigint")
    )
    return materialize_as_parquet(edges.distinct()).selectExpr("*", "dst AS place")


def _explode_block_pairs(entries: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row for every ``tile`` (a pair of blocks) that it must be compared in.

    Pairs of blocks that both belong to the bucket's largest component are skipped.
    """
    component_sizes = aggregate(entries, ["bucket", "component"], "count(*) AS n")
    buckets = aggregate(
        component_sizes,
        ["bucket"],
        f"{mode_expr('component', 'n')} AS main",
        f"ceil((sum(n) - max(n)) / {block_rows}) AS n_outer",
        f"ceil(max(n) / {block_rows}) AS n_inner",
    )
    block_pairs = join_dimension(
        entries,
        materialize_as_parquet(buckets.where("n_outer > 0")),
        ["bucket"],
        "inner",
    ).selectExpr(
        "*",
        "IF(component = main, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS block",
        "explode(sequence(0L, n_outer + IF(component = main, 0, n_inner) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "*", "array(least(block, other), greatest(block, other)) AS tile"
    )


def cluster_by_hamming_distance(
    codes: DataFrame, n_bits: int, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each distinct ``code``, a string of ``n_bits`` binary digits, with its numeric cluster id ``component``.

    Codes that differ in at most ``max_distance`` bits are linked. ``block_rows`` only affects performance.
    """
    if max_distance < 0:
        raise ValueError("a distance cannot be negative")
    offsets = range(0, n_bits, BITS_PER_WORD)
    words = [f"word_{offset}" for offset in offsets]
    word_exprs = (
        f"bigint(conv(reverse(substr(code, {offset + 1}, {BITS_PER_WORD})), 2, 10)) AS word_{offset}"
        for offset in offsets
    )
    nodes = materialize_as_parquet(
        codes.select("code")
        .distinct()
        .selectExpr("code", "monotonically_increasing_id() AS node", *word_exprs)
    )

    def bucket_key_expr(index: int, mask: int) -> str:
        return f"xxhash64({index}, {', '.join(f'word_{offset} & {(mask >> offset) % 2**BITS_PER_WORD}L' for offset in offsets)})"

    bucket_keys = itertools.starmap(
        bucket_key_expr,
        enumerate(build_key_masks(n_bits, min(max_distance, n_bits), nodes.count())),
    )
    entries = nodes.selectExpr(
        "node", *words, f"explode(array({', '.join(bucket_keys)})) AS bucket"
    )
    bucket_sizes = aggregate(
        entries, ["bucket"], f"ceil(count(*) / {block_rows}) AS n_blocks"
    )
    hot_buckets = materialize_as_parquet(bucket_sizes.where("n_blocks > 1"))
    tile_expr = "pmod(xxhash64(node, bucket), coalesce(n_blocks, 1)) AS tile"
    edges = _forests(
        join_dimension(entries, hot_buckets, ["bucket"]).selectExpr("*", tile_expr),
        words,
        max_distance,
    )
    components = connected_components(edges)
    if not hot_buckets.isEmpty():
        hot_entries = join_dimension(
            entries.join(materialize_as_parquet(components), "node", "left"),
            hot_buckets,
            ["bucket"],
            "left_semi",
        )
        hot_entries = materialize_as_parquet(
            hot_entries.selectExpr(
                "bucket", "node", *words, "coalesce(component, node) AS component"
            )
        )
        remaining_edges = _forests(
            _explode_block_pairs(hot_entries, block_rows), words, max_distance
        )
        components = connected_components(edges.union(remaining_edges))
    return nodes.join(components, "node", "left").selectExpr(
        "code", "coalesce(component, node) AS component"
    )
