"""Tree aggregates per web-map tile, and a geohash index that can be queried by cell."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.geohash import PRECISION, geohash_to_string, geohash_code
from arborline.functions.sphere import (
    is_known_position,
    mercator_tile_x,
    mercator_tile_y,
)
from arborline.functions.sql import literal
from arborline.operators.keyed import aggregate
from arborline.plans.inventory.trees import get_current_trees, with_heritage_flag
from arborline.schemas import HERITAGE, INVENTORY
from arborline.scratch import new_scratch_folder
from arborline.sinks.tables import read_output, write_table
from arborline.sources.tables import load
from arborline.storage import PathLike

MIN_ZOOM, MAX_ZOOM = 6, 17
# Web Mercator ends just beyond this latitude.
MAX_LATITUDE = 85
CELL_LENGTH = 5


def summarise_tiles(
    inventory: DataFrame,
    heritage: DataFrame,
    min_zoom: int = MIN_ZOOM,
    max_zoom: int = MAX_ZOOM,
) -> DataFrame:
    """Count current trees, heritage trees and distinct names per zoom level and tile, and compute their centroid.

    Trees are pre-aggregated by tile and name at ``max_zoom``, so only the aggregates are exploded across zoom levels.
    """
    trees = get_current_trees(inventory).where(
        f"{is_known_position()} AND abs(latitude) < {MAX_LATITUDE}"
    )
    max_zoom_totals = aggregate(
        with_heritage_flag(trees, heritage),
        [
            f"{mercator_tile_x('longitude', max_zoom)} AS x",
            f"{mercator_tile_y('latitude', max_zoom)} AS y",
            "IF(name_botanical = '', NULL, name_botanical) AS name",
        ],
        "count(*) AS n_trees",
        "count_if(heritage) AS n_heritage",
        "sum(latitude) AS latitudes",
        "sum(longitude) AS longitudes",
    )
    totals_by_name = aggregate(
        max_zoom_totals.selectExpr(
            "*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom"
        ),
        [
            "zoom",
            *(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}" for axis in "xy"),
            "name",
        ],
        *(
            f"sum({column}) AS {column}"
            for column in ("n_trees", "n_heritage", "latitudes", "longitudes")
        ),
    )
    return aggregate(
        totals_by_name,
        ["zoom", "tile_x", "tile_y"],
        "sum(n_trees) AS n_trees",
        "sum(n_heritage) AS n_heritage",
        "count(name) AS n_names",
        "sum(latitudes) / sum(n_trees) AS latitude",
        "sum(longitudes) / sum(n_trees) AS longitude",
    )


def write_geohash_index(
    inventory: DataFrame, output: PathLike, precision: int = PRECISION
) -> DataFrame:
    """Write each record's coordinates with its ``geohash`` and five-character ``cell``, and return the table.

    Rows are range-partitioned evenly and sorted by geohash, so :func:`read_cell` can skip files using Parquet
    statistics. Partitioning by cell would create a small file per outlier and send each dense cell to a single task.
    """
    geohash_expr = geohash_to_string(geohash_code(precision=precision))
    indexed = inventory.selectExpr(
        "row_no", "tree_id", "latitude", "longitude", f"{geohash_expr} AS geohash"
    )
    range_partitioned = indexed.repartitionByRange(
        "geohash", "row_no"
    ).sortWithinPartitions("geohash")
    return write_table(
        range_partitioned.selectExpr("*", f"left(geohash, {CELL_LENGTH}) AS cell"),
        output,
    )


def read_cell(spark: SparkSession, index_path: PathLike, prefix: str) -> DataFrame:
    """Read the records in one cell of a saved geohash index. The cell's ``prefix`` can be of any length."""
    return read_output(spark, index_path).where(
        f"startswith(geohash, {literal(prefix)})"
    )


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tile summaries for zooms 6 to 17, partitioned by zoom, so that a map can draw clusters instead of trees."""
    tiles = summarise_tiles(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, HERITAGE)
    )
    return write_table(tiles, new_scratch_folder(spark, "tiles"), partition_by=["zoom"])


def tree_geohash_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every inventory record by geohash so that a map area can be read without a full scan."""
    return write_geohash_index(
        load(spark, data_dir, INVENTORY), new_scratch_folder(spark, "geohash-index")
    )
