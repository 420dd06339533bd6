"""Street network analysis. Streets are connected only if they share an exact endpoint; crossings are ignored."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions import geometry
from arborline.operators.components import connected_components
from arborline.operators.keyed import aggregate, semi_join, join_dimension
from arborline.operators.shortest_paths import compute_shortest_distances
from arborline.plans.inventory.trees import standing_trees
from arborline.plans.spatial.schedules import (
    FISCAL_YEARS,
    FiscalYears,
    get_pruning_listings,
)
from arborline.plans.spatial.segments import (
    match_segments,
    build_segment_index,
    get_street_features,
)
from arborline.schemas import HERITAGE, INVENTORY, PLANTING, PRUNING
from arborline.scratch import checkpoint_eagerly
from arborline.session import run_concurrently
from arborline.sources.tables import load


def _junction_id_expr(vertex: str) -> str:
    """Return SQL for a junction ID that uniquely identifies a vertex's coordinates. Adding 0 normalises -0.0 to 0.0."""
    return f"concat({vertex}.x + 0, ' ', {vertex}.y + 0)"


def build_street_edges(planting: DataFrame) -> DataFrame:
    """Return one edge per street feature, between junctions ``src`` and ``dst``, with its ``length`` in feet."""
    with_endpoints = get_street_features(planting).selectExpr(
        "*",
        f"{geometry.first_vertex('geom_lines')} AS first",
        f"{geometry.last_vertex('geom_lines')} AS last",
    )
    edges = with_endpoints.selectExpr(
        "feature_no",
        "segment",
        f"{_junction_id_expr('first')} AS src",
        f"{_junction_id_expr('last')} AS dst",
        f"{geometry.length('geom_lines')} AS length",
        f"{geometry.z_order('first.x', 'first.y')} AS place",
    )
    return checkpoint_eagerly(edges)


def _count_trees_per_street(trees: DataFrame, planting: DataFrame) -> DataFrame:
    """Count the ``trees`` matched to each street ``segment`` as ``n_trees``."""
    matched = match_segments(
        trees, build_segment_index(planting.where("layer = 'street'"))
    )
    return checkpoint_eagerly(aggregate(matched, ["segment"], "count(*) AS n_trees"))


def find_street_networks(planting: DataFrame) -> DataFrame:
    """Label each street feature with its connected component's ID (minimum ``feature_no``), size and total length."""
    edges = build_street_edges(planting)
    members = join_dimension(
        edges, connected_components(edges).withColumnRenamed("node", "src"), ["src"]
    )
    members = checkpoint_eagerly(
        members.select("feature_no", "segment", "length", "component")
    )
    totals = aggregate(
        members,
        ["component"],
        "min(feature_no) AS network_id",
        "count(*) AS n_features",
        "sum(length) AS length_ft",
    )
    return join_dimension(members, totals, ["component"]).drop("length", "component")


def build_work_blocks(
    inventory: DataFrame,
    planting: DataFrame,
    pruning: DataFrame,
    fiscal_years: FiscalYears = FISCAL_YEARS,
) -> DataFrame:
    """Assign each street segment due for pruning to a block of connected segments due in the same fiscal year."""

    def find_segment_components() -> DataFrame:
        due_segments = (
            get_pruning_listings(pruning, fiscal_years)
            .select("segment", "fiscal_year")
            .distinct()
        )
        # Build a separate graph per fiscal year, linking each segment to the junctions at its features' endpoints.
        edges = join_dimension(
            build_street_edges(planting), due_segments, ["segment"], "inner"
        ).selectExpr(
            "fiscal_year",
            "segment",
            "concat(fiscal_year, ' segment ', segment) AS src",
            "explode(array(concat(fiscal_year, ' at ', src), concat(fiscal_year, ' at ', dst))) AS dst",
            "place",
        )
        edges = checkpoint_eagerly(edges)
        components = connected_components(edges).withColumnRenamed("node", "src")
        return join_dimension(
            edges.select("fiscal_year", "segment", "src").distinct(),
            components,
            ["src"],
        )

    members, tree_counts = run_concurrently(
        inventory.sparkSession,
        find_segment_components,
        lambda: _count_trees_per_street(standing_trees(inventory), planting),
    )
    members = checkpoint_eagerly(join_dimension(members, tree_counts, ["segment"]))
    blocks = aggregate(
        members,
        ["component"],
        "min(segment) AS block_id",
        "count(*) AS n_segments",
        "coalesce(sum(n_trees), 0) AS n_trees",
    )
    return join_dimension(
        members.select("fiscal_year", "segment", "component"), blocks, ["component"]
    ).drop("component")


def compute_distance_to_heritage(
    inventory: DataFrame, heritage: DataFrame, planting: DataFrame
) -> DataFrame:
    """Return each street feature's shortest-path distance, in feet, to a street with a standing heritage tree."""
    heritage_trees = standing_trees(semi_join(inventory, heritage, ["tree_id"]))
    edges, heritage_segments = run_concurrently(
        inventory.sparkSession,
        lambda: build_street_edges(planting),
        lambda: _count_trees_per_street(heritage_trees, planting),
    )
    targets = join_dimension(
        edges, heritage_segments, ["segment"], "left_semi"
    ).selectExpr("explode(array(src, dst)) AS node")
    endpoints = edges.selectExpr(
        "feature_no", "segment", "explode(array(src, dst)) AS node"
    )
    endpoint_distances = join_dimension(
        endpoints, compute_shortest_distances(edges, targets), ["node"]
    )
    return aggregate(
        endpoint_distances, ["feature_no", "segment"], "min(distance) AS distance_ft"
    )


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street layer's connected components. Small ones indicate isolated streets or digitising gaps."""
    return find_street_networks(load(spark, data_dir, PLANTING))


def pruning_work_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the street segments due each year into contiguous blocks that one crew can prune in a single visit."""
    return build_work_blocks(
        *(load(spark, data_dir, table) for table in (INVENTORY, PLANTING, PRUNING))
    )


def heritage_walking_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the walking distance along the network from each street to the nearest street with a heritage tree."""
    return compute_distance_to_heritage(
        *(load(spark, data_dir, table) for table in (INVENTORY, HERITAGE, PLANTING))
    )
