"""Cluster trees into compact crew areas and plan driving routes through the segments due for pruning."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions import geometry
from arborline.functions.projection import STATE_PLANE
from arborline.operators.keyed import aggregate, anti_join, join_dimension
from arborline.operators.kmeans import k_means
from arborline.operators.tours import plan_routes
from arborline.plans.inventory.trees import standing_trees
from arborline.plans.spatial.schedules import Layers, get_pruning_listings, load_layers
from arborline.plans.spatial.segments import line_features, get_street_features
from arborline.plans.spatial.zones import (
    lowest_zone_index,
    with_lowest_zone,
    join_containing_zones,
)
from arborline.schemas import INVENTORY, ZONES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.tables import write_tables
from arborline.sources.tables import load
from arborline.storage import PathLike

CREW_AREAS = 20
# A zone with more street segments than this is split into several routes per year.
SEGMENTS_PER_TERRITORY = 150


def assign_crew_areas(
    inventory: DataFrame, zones: DataFrame, num_areas: int = CREW_AREAS
) -> DataFrame:
    """Assign each standing tree inside a zone to the nearest of ``num_areas`` k-means centres. Positions are in feet."""
    zoned_trees = join_containing_zones(
        standing_trees(inventory), lowest_zone_index(zones), "left_semi"
    )
    points = checkpoint_eagerly(
        zoned_trees.selectExpr(
            "tree_id", f"{STATE_PLANE.easting()} AS x", f"{STATE_PLANE.northing()} AS y"
        )
    )
    return k_means(points, num_areas).toDF(
        "tree_id", "x_ft", "y_ft", "area_no", "centre_x_ft", "centre_y_ft"
    )


def get_zoned_streets(layers: Layers) -> DataFrame:
    """Return each street segment's distinct features with their endpoints, length and the zone at their midpoint."""
    features = aggregate(
        get_street_features(layers.planting),
        ["segment", "geom_lines AS lines"],
        "min(feature_no) AS id",
    )
    midpoint_exprs = [
        f"(line[(size(line) - 1) DIV 2].{axis} + line[size(line) DIV 2].{axis}) / 2 AS {axis}"
        for axis in "xy"
    ]
    streets = features.selectExpr("*", "lines[0] AS line").selectExpr(
        "id",
        "segment",
        *(f"{geometry.first_vertex('lines')}.{axis} AS {axis}1" for axis in "xy"),
        *(f"{geometry.last_vertex('lines')}.{axis} AS {axis}2" for axis in "xy"),
        # Include the gaps between a feature's lines, since crews have to drive those too.
        f"{geometry.length('array(flatten(lines))')} AS length",
        *midpoint_exprs,
    )
    located_streets = streets.selectExpr("*", *STATE_PLANE.degree_columns("x", "y"))
    return with_lowest_zone(
        located_streets, lowest_zone_index(layers.zones), ["id"]
    ).drop("x", "y", "longitude", "latitude")


def plan_crew_routes(
    layers: Layers, segments_per_territory: int = SEGMENTS_PER_TERRITORY
) -> DataFrame:
    """Return one route stop per distinct street feature and fiscal year in which its segment is scheduled.

    A crew drives ``drive_ft`` from the previous stop to the given position, then ``segment_ft`` along the feature;
    ``route_ft`` is the running total of both. Routes are partitioned by zone, with features outside all zones
    grouped under the null zone, but the path between two stops may cross other zones.
    """
    listings = get_pruning_listings(layers.pruning, layers.fiscal_years)
    years_by_segment = aggregate(
        listings, ["segment"], "collect_set(fiscal_year) AS years"
    )
    streets = join_dimension(
        get_zoned_streets(layers), years_by_segment, ["segment"]
    ).selectExpr("*", "coalesce(years, array()) AS periods")
    stops = plan_routes(streets.drop("years"), ["pruning_zone"], segments_per_territory)
    return stops.selectExpr(
        "period AS fiscal_year",
        "pruning_zone",
        "route_no",
        "stop_no",
        "segment",
        "id AS feature_no",
        *STATE_PLANE.degree_columns("IF(forwards, x1, x2)", "IF(forwards, y1, y2)"),
        "leg AS drive_ft",
        "along_streets",
        "length AS segment_ft",
        "sum(leg + length) OVER (PARTITION BY pruning_zone, route_no, period ORDER BY stop_no) AS route_ft",
    )


def find_unrouted_segments(layers: Layers) -> DataFrame:
    """Return each year's scheduled but unrouted segments with a ``reason``: street medians, or no usable line geometry."""
    scheduled = (
        get_pruning_listings(layers.pruning, layers.fiscal_years)
        .select("fiscal_year", "segment")
        .distinct()
    )
    lines = line_features(layers.planting)
    medians = join_dimension(
        scheduled,
        lines.where("layer = 'median'").select("segment").distinct(),
        ["segment"],
        "left_semi",
    )
    missing_geometry = anti_join(scheduled, lines, ["segment"]).selectExpr(
        "*", "'no usable line' AS reason"
    )
    return missing_geometry.union(
        medians.selectExpr("*", "'medians are not part of the street network'")
    )


def write_crew_routes(
    layers: Layers,
    output: PathLike,
    segments_per_territory: int = SEGMENTS_PER_TERRITORY,
) -> DataFrame:
    """Write the ``routes`` and ``unrouted`` tables, and return ``routes``."""
    tables = {
        "routes": plan_crew_routes(layers, segments_per_territory),
        "unrouted": find_unrouted_segments(layers),
    }
    return write_tables(output, tables)["routes"]


def crew_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all standing trees inside zones into twenty compact crew areas."""
    return assign_crew_areas(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, ZONES)
    )


def pruning_crew_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short routes that cover all street segments due in each zone and fiscal year."""
    return write_crew_routes(
        load_layers(spark, data_dir), new_scratch_folder(spark, "routes")
    )
