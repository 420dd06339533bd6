"""Multi-source shortest path distances in an undirected, weighted graph.

Relaxing one edge per Spark iteration would take as many iterations as the longest path has edges. Instead, the
graph is partitioned into *tiles* of bounded size. Each iteration runs Dijkstra's algorithm within the tiles that
received a candidate distance, and propagates improvements at boundary nodes to the neighbouring tiles. The number of
iterations is the number of tile boundaries on the longest shortest path, and converged tiles are skipped.
"""

import heapq
import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from arborline.operators.keyed import aggregate, join_dimension, union_all
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet

EDGES_PER_TILE = 100_000
MIN_TILES = 4
# Maximum number of per-iteration results to read separately before compacting them into one table.
MAX_UNCOMPACTED_PASSES = 6


def _relax_tile(edges: pa.Table, distances: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one tile from the candidate distances; return the nodes whose distance improved."""
    adjacency = defaultdict(list)
    for src, dst, length in zip(
        *edges.select(["src", "dst", "length"]).to_pydict().values()
    ):
        adjacency[src].append((dst, length))
        adjacency[dst].append((src, length))

    best_distances, frontier, improved = {}, [], {}
    for node, distance, is_candidate in zip(
        *distances.select(["node", "distance", "offered"]).to_pydict().values()
    ):
        if is_candidate:
            heapq.heappush(frontier, (distance, node))
        else:
            best_distances[node] = min(distance, best_distances.get(node, math.inf))
    while frontier:
        distance, node = heapq.heappop(frontier)
        if distance < best_distances.get(node, math.inf):
            best_distances[node] = improved[node] = distance
            for neighbour, length in adjacency[node]:
                if distance + length < best_distances.get(neighbour, math.inf):
                    heapq.heappush(frontier, (distance + length, neighbour))

    tile_ids = [distances["tile"][0].as_py()] * len(improved)
    schema = distances.select(["tile", "node", "distance"]).schema
    return pa.table([tile_ids, list(improved), list(improved.values())], schema=schema)


def compute_shortest_distances(
    edges: DataFrame, sources: DataFrame, edges_per_tile: int = EDGES_PER_TILE
) -> DataFrame:
    """Return the ``distance`` from each reachable ``node`` to its nearest source.

    ``edges`` has ``src`` and ``dst`` of the same atomic type, a non-negative ``length``, and ``place``, a sort key that
    co-locates nearby edges. ``sources`` has ``node``. ``edges`` is read several times, so it should be materialized.
    """
    num_tiles = max(MIN_TILES, math.ceil(edges.count() / edges_per_tile))
    deduplicated_edges = aggregate(
        edges, ["src", "dst"], "min(length) AS length", "min(place) AS place"
    )
    tiled_edges = checkpoint_eagerly(
        deduplicated_edges.repartitionByRange(
            num_tiles, "place", "src", "dst"
        ).selectExpr("spark_partition_id() AS tile", "src", "dst", "length")
    )
    endpoints = tiled_edges.selectExpr("tile", "explode(array(src, dst)) AS node")
    node_tiles = checkpoint_eagerly(
        aggregate(endpoints, ["node"], "collect_set(tile) AS tiles")
    )
    boundary_nodes = node_tiles.where("size(tiles) > 1")
    schema = (
        f"tile int, node {edges.schema['src'].dataType.simpleString()}, distance double"
    )

    candidates = join_dimension(node_tiles, sources.distinct(), ["node"], "left_semi")
    candidates = candidates.selectExpr(
        "explode(tiles) AS tile", "node", "0D AS distance"
    )
    results: list[DataFrame] = []
    while True:
        active_tiles = candidates.select("tile").distinct()
        known_distances = [
            df.join(active_tiles, "tile", "left_semi").selectExpr(
                "*", "false AS offered"
            )
            for df in results
        ]
        distances = union_all(
            [candidates.selectExpr("*", "true AS offered"), *known_distances]
        )
        active_edges = tiled_edges.join(
            active_tiles, "tile", "left_semi"
        ).withColumnRenamed("tile", "edge_tile")
        by_tile = active_edges.groupBy("edge_tile").cogroup(distances.groupBy("tile"))
        improved = checkpoint_eagerly(by_tile.applyInArrow(_relax_tile, schema))
        results.append(improved)
        if improved.isEmpty():
            return aggregate(union_all(results), ["node"], "min(distance) AS distance")
        if len(results) > MAX_UNCOMPACTED_PASSES:
            improved = materialize_as_parquet(improved)
            results = [
                materialize_as_parquet(
                    aggregate(
                        union_all(results),
                        ["tile", "node"],
                        "min(distance) AS distance",
                    )
                )
            ]
        candidates = improved.join(boundary_nodes, "node").selectExpr(
            "array_remove(tiles, tile) AS others", "node", "distance"
        )
        candidates = candidates.selectExpr(
            "explode(others) AS tile", "node", "distance"
        )
