"""Detect coordinate outliers within each district and propose corrections for common data entry errors."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sphere import (
    is_valid_position,
    is_known_position,
    haversine_distance_m,
)
from arborline.functions.sql import literal
from arborline.operators.keyed import aggregate, keep_first, join_dimension
from arborline.operators.medians import compute_exact_medians
from arborline.plans.inventory.trees import get_current_trees
from arborline.schemas import INVENTORY
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

MISPLACED_THRESHOLD_M = 2000.0
# About 100 m: fine enough to leave few values to sort, coarse enough to keep each district's histogram small.
MEDIAN_BIN_DEGREES = 2.0**-10

# Maps each data entry error to the latitude and longitude expressions that correct it.
COORDINATE_CORRECTIONS = {
    "swapped": ("longitude", "latitude"),
    "longitude sign": ("latitude", "-longitude"),
    "latitude sign": ("-latitude", "longitude"),
    "swapped, longitude sign": ("longitude", "-latitude"),
}


def _distance_from_centre_expr(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    return haversine_distance_m(
        latitude, longitude, "centre_latitude", "centre_longitude"
    )


def with_district_centres(inventory: DataFrame) -> DataFrame:
    """Join current trees to their district's centre: the median of its known positions, which is robust to outliers."""
    district_trees = get_current_trees(inventory).where("district IS NOT NULL")
    trees = checkpoint_eagerly(
        district_trees.select("tree_id", "district", "latitude", "longitude")
    )
    located_trees = trees.where(is_known_position())
    coordinates = located_trees.selectExpr(
        "district", "posexplode(array(latitude, longitude)) AS (axis, value)"
    )
    centres = aggregate(
        compute_exact_medians(coordinates, ["district", "axis"], MEDIAN_BIN_DEGREES),
        ["district"],
        "max(median) FILTER (WHERE axis = 0) AS centre_latitude",
        "max(median) FILTER (WHERE axis = 1) AS centre_longitude",
    )
    return join_dimension(trees, centres, ["district"], "inner")


def find_position_outliers(
    inventory: DataFrame, threshold_m: float = MISPLACED_THRESHOLD_M
) -> DataFrame:
    """Return current trees with a known position more than ``threshold_m`` from their district's centre."""
    return (
        with_district_centres(inventory)
        .where(is_known_position())
        .selectExpr(
            "tree_id",
            "district",
            "centre_latitude",
            "centre_longitude",
            f"{_distance_from_centre_expr()} AS distance_m",
        )
        .where(f"distance_m > {literal(threshold_m)}")
    )


def propose_repairs(
    inventory: DataFrame, threshold_m: float = MISPLACED_THRESHOLD_M
) -> DataFrame:
    """Propose the best correction that moves an outlying or invalid position within ``threshold_m`` of its district centre.

    The ``slip`` column names the data entry error being corrected.
    """
    correction_structs = ", ".join(
        f"named_struct('slip', {literal(error_type)}, 'new_latitude', {latitude}, 'new_longitude', {longitude})"
        for error_type, (latitude, longitude) in COORDINATE_CORRECTIONS.items()
    )
    corrected_columns = ["new_latitude", "new_longitude"]
    output_columns = [
        "tree_id",
        "district",
        "latitude",
        "longitude",
        "slip",
        *corrected_columns,
    ]
    candidates = (
        with_district_centres(inventory)
        .where(
            f"NOT {is_valid_position()} OR {_distance_from_centre_expr()} > {literal(threshold_m)}"
        )
        .selectExpr("*", f"inline(array({correction_structs}))")
        .where(is_valid_position(*corrected_columns))
        .selectExpr(
            *output_columns,
            f"{_distance_from_centre_expr(*corrected_columns)} AS distance_m",
        )
        .where(f"distance_m <= {literal(threshold_m)}")
    )
    return keep_first(candidates, ["tree_id"], ["distance_m", "slip"])


def misplaced_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trees over 2 km from their district's centre, which segment matching would still assign to a street."""
    return find_position_outliers(load(spark, data_dir, INVENTORY))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrected coordinates for trees entered with swapped axes or a missing sign, for the city to confirm."""
    return propose_repairs(load(spark, data_dir, INVENTORY))
