"""Snap trees to the nearest street or median line, and measure the accuracy of the release's geohash match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.projection import STATE_PLANE
from arborline.functions.sphere import is_valid_position
from arborline.functions.sql import literals
from arborline.operators.balance import repartition_scan
from arborline.operators.keyed import aggregate
from arborline.operators.nearest_line import LineIndex
from arborline.plans.spatial.segments import (
    TREE_LAYER_EXPR,
    line_features,
    match_segments,
    build_segment_index,
)
from arborline.schemas import INVENTORY, PLANTING
from arborline.scratch import checkpoint_eagerly
from arborline.session import run_concurrently
from arborline.sources.tables import load

MAX_SNAP_DISTANCE_FT = 300.0
# Lines that meet at a corner are equidistant, up to floating-point error.
TIE_TOLERANCE_FT = 1e-6
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_line_index(
    planting: DataFrame, max_distance_ft: float = MAX_SNAP_DISTANCE_FT
) -> LineIndex:
    lines = line_features(planting).selectExpr(
        "layer", "struct(feature_no, segment) AS line", "geom_lines AS parts"
    )
    return LineIndex.build(lines, ["layer"], max_distance_ft)


def snap_to_nearest_line(trees: DataFrame, index: LineIndex) -> DataFrame:
    """Add the nearest ``line`` (feature and segment) and its ``distance``. Rows must be distinct and have a ``layer``."""
    x, y = (
        f"IF({is_valid_position()}, {coordinate}, NULL)"
        for coordinate in (STATE_PLANE.easting(), STATE_PLANE.northing())
    )
    projected_df = trees.selectExpr("*", f"{x} AS x", f"{y} AS y").drop(
        "latitude", "longitude"
    )
    return index.nearest(projected_df, "x", "y", TIE_TOLERANCE_FT)


def _select_tree_positions(inventory: DataFrame) -> DataFrame:
    return repartition_scan(
        inventory.select(
            "row_no", "tree_id", "latitude", "longitude", "location_description"
        )
    )


def find_nearest_lines(inventory: DataFrame, planting: DataFrame) -> DataFrame:
    """Return each record with the nearest line feature in its layer, if there is one within 300 feet."""
    trees = _select_tree_positions(inventory).selectExpr(
        "row_no", "tree_id", "latitude", "longitude", TREE_LAYER_EXPR
    )
    snapped_df = snap_to_nearest_line(trees, build_line_index(planting))
    return snapped_df.selectExpr(
        "row_no", "tree_id", "layer", "line.*", "distance AS distance_ft"
    )


def compute_match_agreement(inventory: DataFrame, planting: DataFrame) -> DataFrame:
    """Compute how often the geohash match selects the nearest segment, per layer and matched prefix length."""

    def match_by_prefix() -> DataFrame:
        matched_df = match_segments(
            _select_tree_positions(inventory), build_segment_index(planting)
        )
        return checkpoint_eagerly(matched_df.drop("tree_id", "location_description"))

    matched_df, line_index = run_concurrently(
        inventory.sparkSession, match_by_prefix, lambda: build_line_index(planting)
    )
    counts = aggregate(
        snap_to_nearest_line(matched_df, line_index),
        ["layer", "coalesce(match_precision, 0) AS match_precision"],
        "count(*) AS n_rows",
        "count(line) AS n_near",
        "count_if(segment = line.segment) AS n_agree",
    )
    return counts.selectExpr("*", "try_divide(n_agree, n_near) AS agree_share")


def estimate_distance_percentiles(
    snapped_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ``distance_ft`` per layer from a single mergeable sketch of bounded size."""
    fractions = f"array({literals(percentile / 100 for percentile in percentiles)})"
    summary = aggregate(
        snapped_df.where("distance_ft IS NOT NULL"),
        ["layer"],
        "count(*) AS n_rows",
        f"percentile_approx(distance_ft, {fractions}, {QUANTILE_ACCURACY}) AS distances",
    )
    return summary.selectExpr(
        "*", "posexplode(distances) AS (position, distance_ft)"
    ).selectExpr(
        "layer",
        f"array({literals(percentiles)})[position] AS percentile",
        "n_rows",
        "distance_ft",
    )


def nearest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each inventory record to the nearest street or median line and report the distance."""
    return find_nearest_lines(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, PLANTING)
    )


def segment_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of the release's geohash match, by layer and prefix length."""
    return compute_match_agreement(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, PLANTING)
    )


def approx_segment_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance to the nearest line, to help choose a threshold for unreliable matches."""
    return estimate_distance_percentiles(nearest_segment(spark, data_dir))
