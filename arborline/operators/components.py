"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges by locality, and each task merges the nodes connected within its
partition. Only the links between partitions remain for the next iteration. For spatial data these lie along
partition boundaries, so two or three iterations suffice at any scale. Merged nodes are labelled by the member with
the lowest hash, using a new salt each time, which shrinks even a graph with no locality by a constant factor
per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arborline.operators.keyed import aggregate, join_dimension
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, for nodes numbered from 0 to ``size - 1``."""
    parent = np.arange(size)
    while (unmerged := parent[sources] != parent[targets]).any():
        sources = parent[sources[unmerged]]
        targets = parent[targets[unmerged]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to its ``root``, the lowest-ranked node connected to it within that partition."""
    partition = list(batches)
    if not partition:
        return

    def concat_endpoints(suffix: str) -> pa.Array:
        return pa.concat_arrays(
            [
                batch[endpoint + suffix]
                for endpoint in ("src", "dst")
                for batch in partition
            ]
        )

    endpoints = concat_endpoints("").dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = concat_endpoints("_rank")
    rank_order = np.argsort(ranks)
    roots = find_component_roots(
        *np.argsort(rank_order)[endpoints.indices].reshape(2, -1), len(ranks)
    )
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return one row per ``node`` with its ``component``, identified by an arbitrary member node.

    ``edges`` must have non-null ``src`` and ``dst`` of the same atomic type, and ``place``, a sort key that co-locates
    nearby edges. ``place`` only affects performance. ``edges`` is read several times, so it should be materialized.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(edges.count() / edges_per_task))
    mappings = []
    for salt in itertools.count():
        partitioned = (
            edges.repartitionByRange(n_partitions, "place", "src", "dst")
            if n_partitions > 1
            else edges.coalesce(1)
        )
        ranked = partitioned.selectExpr(
            "src",
            "dst",
            *(f"xxhash64({salt}, {col}) AS {col}_rank" for col in ("src", "dst")),
        )
        roots = ranked.mapInArrow(
            _find_partition_roots, f"node {node_type}, root {node_type}"
        )
        if n_partitions == 1:
            mappings.append(
                checkpoint_eagerly(roots.withColumnRenamed("root", "component"))
            )
            break
        # A node has one root per partition it appears in; assign it to the lowest-ranked one.
        merged = checkpoint_eagerly(
            aggregate(
                roots.selectExpr("*", "spark_partition_id() AS task"),
                ["node"],
                f"min_by(root, xxhash64({salt}, root)) AS component",
                "collect_set(root) AS roots",
                "min(task) AS place",
            )
        )
        mappings.append(merged.select("node", "component"))
        root_links = merged.selectExpr(
            "component AS src", "place", "explode(roots) AS node"
        ).distinct()
        cross_edges = join_dimension(root_links, mappings[-1], ["node"], "inner").where(
            "src <> component"
        )
        endpoints = ["least(src, component) AS src", "greatest(src, component) AS dst"]
        edges = materialize_as_parquet(
            aggregate(cross_edges, endpoints, "min(place) AS place")
        )
        n_partitions = math.ceil(edges.count() / edges_per_task)
        if n_partitions == 0:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        relabelled = join_dimension(
            mapping, components.toDF("component", "merged_into"), ["component"]
        )
        components = relabelled.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components
