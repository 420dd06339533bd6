"""Nearest-neighbour search over trees, and density-based clustering of trees into groves."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sphere import is_known_position
from arborline.operators.cubes import POSITION_COLUMNS
from arborline.operators.density import cluster_by_density
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.neighbours import find_nearest_neighbours
from arborline.plans.inventory.trees import standing_trees
from arborline.schemas import INVENTORY
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

NEIGHBOUR_COUNT = 5
NEIGHBOUR_RADIUS_M = 50.0
GROVE_SPACING_M = 10.0
GROVE_MIN_NEIGHBOURS = 4


def _select_tree_points(inventory: DataFrame) -> DataFrame:
    return (
        standing_trees(inventory)
        .where(is_known_position())
        .selectExpr("tree_id AS id", *POSITION_COLUMNS)
    )


def find_nearest_trees(
    inventory: DataFrame, k: int = NEIGHBOUR_COUNT, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Return the ``k`` nearest standing trees within ``radius_m`` of each standing tree."""
    neighbours = find_nearest_neighbours(_select_tree_points(inventory), k, radius_m)
    return neighbours.selectExpr(
        "id AS tree_id", "rank_no", "neighbour_id", "distance_m"
    )


def cluster_groves(
    inventory: DataFrame,
    spacing_m: float = GROVE_SPACING_M,
    min_neighbours: int = GROVE_MIN_NEIGHBOURS,
) -> DataFrame:
    """Assign each standing tree to its grove, if any. Core trees have at least ``min_neighbours`` within ``spacing_m``."""
    clustered_df = cluster_by_density(
        checkpoint_eagerly(_select_tree_points(inventory)),
        spacing_m,
        min_neighbours + 1,
    )
    assignments = checkpoint_eagerly(
        clustered_df.selectExpr("id AS tree_id", "is_core", "cluster AS grove_id")
    )
    grove_sizes = aggregate(
        assignments.where("grove_id IS NOT NULL"),
        ["grove_id"],
        "count(*) AS grove_size",
    )
    return join_dimension(assignments, grove_sizes, ["grove_id"])


def nearby_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tree's five nearest neighbours within 50 metres, for its detail view and for spacing checks."""
    return find_nearest_trees(load(spark, data_dir, INVENTORY))


def tree_groves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trees by density into groves of arbitrary shape."""
    return cluster_groves(load(spark, data_dir, INVENTORY))
