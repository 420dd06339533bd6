"""Street measurements: planting gaps and street length per maintenance zone."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions import geometry
from arborline.functions.sql import literal
from arborline.operators.clipping import compute_clipped_lengths
from arborline.operators.grid import ENDPOINT_COLUMNS, explode_edges
from arborline.operators.keyed import aggregate, keep_first, join_dimension
from arborline.plans.inventory.trees import standing_trees
from arborline.plans.spatial.schedules import Layers, get_pruning_listings, load_layers
from arborline.plans.spatial.segments import (
    TREE_LAYER_EXPR,
    line_features,
    get_street_features,
)
from arborline.plans.spatial.snapping import (
    MAX_SNAP_DISTANCE_FT,
    TIE_TOLERANCE_FT,
    build_line_index,
    snap_to_nearest_line,
)
from arborline.plans.spatial.zones import sound_zones
from arborline.schemas import INVENTORY, PLANTING
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sources.tables import load

STREET_TREE_RADIUS_FT = 50.0
MAX_TREE_SPACING_FT = 80.0
# Sized so that a typical zone spans a few grid cells. Affects performance only.
CELL_SIZE_FT = 512.0


def _locate_trees_along_streets(
    inventory: DataFrame, streets: DataFrame, radius_ft: float
) -> DataFrame:
    """Snap standing trees to the nearest street in range; return its ``feature_no`` and their ``position`` along it."""
    trees = standing_trees(inventory).selectExpr(
        "tree_id", "latitude", "longitude", TREE_LAYER_EXPR
    )
    index = build_line_index(
        streets, max(radius_ft + TIE_TOLERANCE_FT, MAX_SNAP_DISTANCE_FT)
    )
    snapped = snap_to_nearest_line(trees.where("layer = 'street'"), index).where(
        f"distance <= {literal(radius_ft)}"
    )

    edges = (
        streets.selectExpr(
            "feature_no", f"posexplode({geometry.edges('geom_lines')}) AS (edge_no, e)"
        )
        .selectExpr(
            "feature_no", "edge_no", "e.*", "hypot(e.x2 - e.x1, e.y2 - e.y1) AS length"
        )
        .selectExpr(
            "*",
            "sum(length) OVER (PARTITION BY feature_no ORDER BY edge_no) - length AS start",
        )
    )
    # Round so that floating-point error does not break ties between equidistant edges of a self-overlapping line.
    distance_expr = f"rint({geometry.distance_to_edge('x', 'y')} * 1e9)"
    position_expr = (
        f"start + {geometry.edge_projection_fraction('x', 'y')} * length AS position"
    )
    candidates = join_dimension(
        snapped.select("tree_id", "line.feature_no", "x", "y"),
        edges,
        ["feature_no"],
        "inner",
    )
    nearest_position_expr = (
        f"min(struct({distance_expr}, {position_expr})).position AS position"
    )
    return aggregate(candidates, ["feature_no", "tree_id"], nearest_position_expr)


def find_planting_gaps(
    inventory: DataFrame,
    planting: DataFrame,
    radius_ft: float = STREET_TREE_RADIUS_FT,
    max_spacing_ft: float = MAX_TREE_SPACING_FT,
) -> DataFrame:
    """Find street sections longer than ``max_spacing_ft`` with no standing tree within ``radius_ft``.

    Each tree is assigned only to its nearest street. Features are deduplicated by geometry, keeping the first.
    """
    streets = checkpoint_eagerly(
        keep_first(get_street_features(planting), ["geom_lines"], ["feature_no"])
    )
    endpoints = streets.selectExpr(
        "feature_no", f"explode(array(0D, {geometry.length('geom_lines')})) AS position"
    )
    positions = (
        _locate_trees_along_streets(inventory, streets, float(radius_ft))
        .drop("tree_id")
        .unionByName(endpoints)
    )
    # A gap cannot fit inside a bucket of width max_spacing_ft, so only each bucket's min and max need to be sorted.
    bucket_expr = (
        f"rint(position / {literal(float(max_spacing_ft))})"
        if max_spacing_ft > 0
        else "position"
    )
    bucket_bounds = aggregate(
        positions,
        ["feature_no", bucket_expr],
        "min(position) AS to_ft",
        "max(position) AS last_ft",
    )
    window_spec = "PARTITION BY feature_no ORDER BY to_ft"
    gaps = (
        bucket_bounds.selectExpr(
            "feature_no", f"lag(last_ft) OVER ({window_spec}) AS from_ft", "to_ft"
        )
        .where(f"to_ft - from_ft > {literal(float(max_spacing_ft))}")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS gap_no")
    )
    return gaps.join(streets, "feature_no").selectExpr(
        "feature_no",
        "gap_no",
        "segment",
        "from_ft",
        "to_ft",
        "to_ft - from_ft AS gap_ft",
    )


def compute_lengths_by_zone(layers: Layers) -> DataFrame:
    """Compute the street, median and unscheduled length, in feet, inside each valid zone.

    Unscheduled length covers streets and medians that are not listed in any fiscal year.
    Duplicate features count once, and zones with identical geometry are clipped only once.
    """
    features = (
        line_features(layers.planting)
        .select("layer", "segment", "geom_lines")
        .distinct()
    )
    scheduled = (
        get_pruning_listings(layers.pruning, layers.fiscal_years)
        .selectExpr("segment", "true AS is_listed")
        .distinct()
    )
    categories = {
        "street": "layer = 'street'",
        "median": "layer = 'median'",
        "unscheduled": "is_listed IS NULL",
    }
    count_exprs = [
        f"count_if({condition}) AS n_{category}"
        for category, condition in categories.items()
    ]
    zones = sound_zones(layers.zones).selectExpr(
        "feature_no", "zone_id", "geom_rings AS rings"
    )
    edges, polygons = run_concurrently(
        zones.sparkSession,
        lambda: materialize_as_parquet(
            aggregate(
                explode_edges(
                    join_dimension(features, scheduled, ["segment"]), "geom_lines"
                ),
                ENDPOINT_COLUMNS,
                *count_exprs,
            )
        ),
        lambda: checkpoint_eagerly(
            aggregate(zones, ["rings"], "min(feature_no) AS polygon")
        ),
    )
    sum_exprs = [
        f"sum(length * n_{category}) AS {category}_ft" for category in categories
    ]
    lengths = polygons.join(
        aggregate(
            compute_clipped_lengths(edges, polygons, CELL_SIZE_FT),
            ["polygon"],
            *sum_exprs,
        ),
        "polygon",
    )
    return join_dimension(zones, lengths, ["rings"]).selectExpr(
        "feature_no",
        "zone_id",
        *(f"coalesce({category}_ft, 0) AS {category}_ft" for category in categories),
    )


def street_planting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find treeless street sections longer than 80 feet as candidates for new planting sites."""
    return find_planting_gaps(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, PLANTING)
    )


def zone_street_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the street and median length per maintenance zone, and how much is never scheduled for pruning."""
    return compute_lengths_by_zone(load_layers(spark, data_dir))
