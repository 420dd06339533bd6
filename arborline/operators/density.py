"""Exact density clustering (DBSCAN) of geographic points, avoiding pairwise comparisons in dense regions.

Points at the same position are collapsed into one weighted *site*. Space is divided into cubes small enough that all
sites in a cube are neighbours. A *dense* cube therefore needs no distance checks: its sites are core and share a
cluster. Only sites in sparse cubes search for neighbours, and since their local density is bounded, the
number of pairs is linear. The approach follows Gan and Tao, "DBSCAN revisited" (2015).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from arborline.functions.geohash import geohash_code
from arborline.functions.sphere import cartesian_columns, haversine_distance_m
from arborline.functions.sql import literal
from arborline.operators.components import connected_components
from arborline.operators.cubes import (
    BOUNDS_AGGREGATES,
    POSITION_COLUMNS,
    TOLERANCE_M,
    MIN_CUBE_WIDTH_M,
    join_within_radius,
)
from arborline.operators.keyed import aggregate, join_dimension, union_all
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet

DENSE_CUBE_SITES = 12


def _box(width: float) -> str:
    return f"array({', '.join(f'floor({axis} / {literal(width)})' for axis in 'xyz')})"


def _cube_width(radius: float) -> float:
    """Return the width at which a cube's diagonal is just under ``radius``."""
    return radius / math.sqrt(3) * 0.999


def _link_dense_cubes(
    sites: DataFrame, radius: float, keys: Sequence[str]
) -> DataFrame:
    """Return edges (``src``, ``dst`` and a position) between dense cubes that have a pair of sites within ``radius``.

    Comparing one sample per box resolves most cube pairs, and the bounding-box distance prunes most others. The rest
    are subdivided into smaller boxes, keeping only the box pairs that could still contain an edge.
    """

    def aggregate_boxes(width: float) -> DataFrame:
        return aggregate(
            sites,
            [*keys, "crowd", f"{_box(4 * width)} AS parent", f"{_box(width)} AS box"],
            f"struct({BOUNDS_AGGREGATES}, count(*) AS n, min(struct(latitude, longitude)) AS sample) AS extent",
        )

    def get_child_boxes(width: float, id_column: str, side: str) -> DataFrame:
        columns = [
            f"crowd AS {id_column}",
            f"parent AS {side}_parent",
            f"box AS {side}_box",
            f"extent AS {side}",
        ]
        return aggregate_boxes(width).selectExpr(*columns)

    squared_gap = " + ".join(
        f"pow(greatest(a.min_{x} - b.max_{x}, b.min_{x} - a.max_{x}, 0), 2)"
        for x in "xyz"
    )
    sample_distance = haversine_distance_m(
        *(
            f"{side}.sample.{coordinate}"
            for side in "ab"
            for coordinate in POSITION_COLUMNS
        )
    )

    width = _cube_width(radius)
    cubes = (
        aggregate_boxes(width)
        .selectExpr("*", "extent.sample.*")
        .selectExpr("*", *cartesian_columns())
    )
    pairs = (
        join_within_radius(cubes, cubes, 3 * radius, keys)
        .where("crowd < other.crowd")
        .selectExpr(
            "crowd AS src",
            "box AS a_box",
            "extent AS a",
            "other.crowd AS dst",
            "other.box AS b_box",
            "other.extent AS b",
        )
    )
    links = []
    while True:
        candidates = pairs.where(
            f"sqrt({squared_gap}) <= {literal(radius + TOLERANCE_M)}"
        )
        candidates = materialize_as_parquet(
            candidates.selectExpr(
                "*", f"{sample_distance} <= {literal(radius)} AS linked"
            )
        )
        links.append(candidates.where("linked").selectExpr("src", "dst", "a.sample.*"))
        unresolved = candidates.where("a.n + b.n > 2").join(
            links[-1], ["src", "dst"], "left_anti"
        )
        if width < MIN_CUBE_WIDTH_M or unresolved.isEmpty():
            return union_all(links)
        width /= 4
        pairs = (
            unresolved.selectExpr(
                "src", "dst", "a_box AS a_parent", "b_box AS b_parent"
            )
            .join(get_child_boxes(width, "src", "a"), ["src", "a_parent"])
            .join(get_child_boxes(width, "dst", "b"), ["dst", "b_parent"])
        )


def _aggregate_sites(
    points: DataFrame, radius: float, min_points: int, keys: Sequence[str]
) -> DataFrame:
    """Aggregate points into one row per distinct ``keys`` and position.

    ``site`` is the lowest point id and ``weight`` is the point count. ``crowd`` is the lowest site in the same cube
    if that cube is dense, and null otherwise.
    """
    sites = aggregate(
        points, [*keys, *POSITION_COLUMNS], "min(id) AS site", "count(*) AS weight"
    )
    with_cube = sites.selectExpr("*", *cartesian_columns()).selectExpr(
        "*", f"{_box(_cube_width(radius))} AS cube"
    )
    cube_counts = aggregate(
        with_cube, [*keys, "cube"], "min(site) AS crowd", "count(*) AS n"
    )
    dense_cubes = cube_counts.where(f"n >= {max(DENSE_CUBE_SITES, min_points)}")
    return checkpoint_eagerly(
        join_dimension(with_cube, dense_cubes, [*keys, "cube"]).drop("cube", "n")
    )


def _find_neighbouring_sites(
    sites: DataFrame, radius: float, keys: Sequence[str]
) -> DataFrame:
    """Pair each ``site`` in a sparse cube with every neighbour (``near``) and that neighbour's weight (``gain``)."""
    neighbours = join_within_radius(
        sites.where("crowd IS NULL"), sites, radius, keys
    ).where("site <> other.site")
    # A pair of sites in sparse cubes appears in both directions; only one is needed as an edge.
    is_link = "site < other.site OR other.crowd IS NOT NULL AS is_link"
    return checkpoint_eagerly(
        neighbours.selectExpr(
            "site",
            "weight",
            *POSITION_COLUMNS,
            "other.site AS near",
            "other.weight AS gain",
            is_link,
        )
    )


def _cluster_core_sites(
    core_sites: DataFrame,
    pairs: DataFrame,
    dense_sites: DataFrame,
    radius: float,
    keys: Sequence[str],
) -> DataFrame:
    """Assign each core ``site`` a ``cluster``: its connected component over core pairs and dense cubes."""
    links = [
        pairs.where("is_link").selectExpr(
            "site AS src", "near AS dst", *POSITION_COLUMNS
        )
    ]
    if not dense_sites.isEmpty():
        links += [
            dense_sites.selectExpr("site AS src", "crowd AS dst", *POSITION_COLUMNS),
            _link_dense_cubes(dense_sites, radius, keys),
        ]
    edges = checkpoint_eagerly(
        union_all(links).selectExpr("src", "dst", f"{geohash_code()} AS place")
    )
    components = connected_components(edges).withColumnRenamed("node", "site")
    members = checkpoint_eagerly(
        core_sites.join(components, "site", "left").selectExpr(
            "site", "coalesce(component, site) AS component"
        )
    )
    cluster_ids = aggregate(members, ["component"], "min(site) AS cluster")
    return join_dimension(members, cluster_ids, ["component"]).selectExpr(
        "site", "cluster", "true AS is_core"
    )


def _label_sites(
    sites: DataFrame, radius: float, min_points: int, keys: Sequence[str]
) -> DataFrame:
    """Return ``cluster`` and ``is_core`` for clustered sites, excluding sites with no neighbours."""
    dense_sites = sites.where("crowd IS NOT NULL")
    pairs = _find_neighbouring_sites(sites, radius, keys)
    neighbourhood_sizes = aggregate(pairs, ["site"], "first(weight) + sum(gain) AS n")
    core_sites = (
        neighbourhood_sizes.where(f"n >= {min_points}")
        .select("site")
        .unionByName(dense_sites.select("site"))
    )
    if min_points <= 2:
        # Every site with a neighbour is core, so there are no border sites.
        return _cluster_core_sites(core_sites, pairs, dense_sites, radius, keys)

    core_sites = checkpoint_eagerly(core_sites)
    core_pairs = pairs.join(core_sites, "site", "left_semi").join(
        core_sites.toDF("near"), "near", "left_semi"
    )
    labels = _cluster_core_sites(core_sites, core_pairs, dense_sites, radius, keys)
    border_pairs = pairs.join(core_sites, "site", "left_anti").join(
        labels.selectExpr("site AS near", "cluster"), "near"
    )
    return labels.unionByName(
        aggregate(border_pairs, ["site"], "min(cluster) AS cluster", "false AS is_core")
    )


def cluster_by_density(
    points: DataFrame, radius: float, min_points: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_core`` and ``cluster`` to points with a unique ``id``, a position and non-null ``keys``.

    Points with equal keys at most ``radius`` metres apart are neighbours. A point is core if its neighbourhood,
    including itself, has at least ``min_points`` points. Connected core points form a cluster, identified by its
    lowest core id. A non-core point gets the lowest cluster among its core neighbours, or null if it has none. With
    ``min_points`` set to 1 this is single-linkage clustering. Reads ``points`` twice.
    """
    sites = _aggregate_sites(points, radius, min_points, keys)
    is_core_by_weight = f"weight >= {min_points}"
    labelled = sites.join(
        _label_sites(sites, radius, min_points, keys), "site", "left"
    ).selectExpr(
        *keys,
        *POSITION_COLUMNS,
        f"coalesce(is_core, {is_core_by_weight}) AS is_core",
        f"coalesce(cluster, IF({is_core_by_weight}, site, NULL)) AS cluster",
    )
    return join_dimension(points, labelled, [*keys, *POSITION_COLUMNS])
