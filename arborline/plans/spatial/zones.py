"""Maintenance zone polygons, and the point-in-polygon joins that assign trees to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arborline.functions import geometry
from arborline.functions.projection import STATE_PLANE
from arborline.functions.sphere import is_valid_position
from arborline.functions.sql import literal
from arborline.operators.containment import PolygonIndex
from arborline.operators.keyed import aggregate, keep_first, join_dimension
from arborline.operators.overlap import compute_overlap_ratios
from arborline.operators.quadtree import build_quadtree_cover
from arborline.schemas import FEATURE_LINEAGE_COLUMNS, INVENTORY, ZONES
from arborline.scratch import new_scratch_folder
from arborline.sinks.tables import write_tables
from arborline.sources.tables import load
from arborline.storage import PathLike

# About 100 m, so a typical zone spans a few cells. Affects performance only.
CELL_SIZE_DEGREES = 2.0**-10
TYPICAL_ZONE_SIZE_FT = 2000.0
# Overlaps below this ratio are slivers caused by digitising a shared boundary twice.
MIN_OVERLAP_SHARE = 0.02

_RINGS_IN_DEGREES_EXPR = f"{STATE_PLANE.to_degrees('geom_rings')} AS rings"


def sound_zones(zones: DataFrame) -> DataFrame:
    """Return the valid zones: those whose rings are all closed and have finite coordinates."""
    return zones.where(geometry.is_valid_polygon("geom_rings"))


def find_invalid_zones(zones: DataFrame) -> DataFrame:
    """Return the lineage columns and ``reason`` for each zone that :func:`sound_zones` filters out."""
    invalid_df = zones.where(f"NOT {geometry.is_valid_polygon('geom_rings')}")
    lineage_columns = [
        column for column in FEATURE_LINEAGE_COLUMNS if column in zones.columns
    ]
    return invalid_df.selectExpr(
        *lineage_columns,
        "IF(size(geom_rings) > 0, 'open or broken ring', 'no shape') AS reason",
    )


def convert_zones_to_degrees(zones: DataFrame) -> DataFrame:
    """Return the valid zones with rings and bounding box in degrees, and area and perimeter recomputed in feet."""
    return (
        sound_zones(zones)
        .selectExpr("*", _RINGS_IN_DEGREES_EXPR)
        .selectExpr(
            "feature_no",
            "zone_id",
            "rings",
            f"{geometry.min_coordinate('rings', 'x')} AS min_longitude",
            f"{geometry.min_coordinate('rings', 'y')} AS min_latitude",
            f"{geometry.max_coordinate('rings', 'x')} AS max_longitude",
            f"{geometry.max_coordinate('rings', 'y')} AS max_latitude",
            f"{geometry.area('geom_rings')} AS area_sq_ft",
            f"{geometry.length('geom_rings')} AS perimeter_ft",
        )
    )


def reproject_zones(zones: DataFrame, output_path: PathLike) -> DataFrame:
    """Write the reprojected ``zones`` table and the ``set_aside`` quarantine table, and return the former."""
    return write_tables(
        output_path,
        {
            "zones": convert_zones_to_degrees(zones),
            "set_aside": find_invalid_zones(zones),
        },
    )["zones"]


def build_polygon_index(polygons: DataFrame) -> PolygonIndex:
    """Index valid ``geom_rings`` given in feet. Joins use longitude and latitude and add the other ``polygons`` columns."""
    return PolygonIndex.build(
        polygons.selectExpr("*", _RINGS_IN_DEGREES_EXPR).drop("geom_rings"),
        CELL_SIZE_DEGREES,
    )


def zone_index(zones: DataFrame) -> PolygonIndex:
    """Index every valid zone feature. Joins use longitude and latitude and add ``zone_feature_no`` and ``pruning_zone``."""
    aliased_columns = ["feature_no AS zone_feature_no", "zone_id AS pruning_zone"]
    return build_polygon_index(
        sound_zones(zones).selectExpr(*aliased_columns, "geom_rings")
    )


def compute_zone_cells(zones: DataFrame) -> DataFrame:
    """Cover each valid zone with quadtree cells, given by their south-west corner and marked 'inside' or 'boundary'.

    A cell at ``level`` n is ``2**n`` base cells wide. ``n_edges`` is the number of zone edges that touch the cell.
    """
    leaves = build_quadtree_cover(
        sound_zones(zones).selectExpr("feature_no", "zone_id", _RINGS_IN_DEGREES_EXPR),
        CELL_SIZE_DEGREES,
    )
    cell_size_expr = f"{literal(CELL_SIZE_DEGREES)} * pow(2, shift)"
    return leaves.selectExpr(
        "feature_no",
        "zone_id",
        "shift AS level",
        f"cell_x * {cell_size_expr} AS west",
        f"cell_y * {cell_size_expr} AS south",
        f"{cell_size_expr} AS side_degrees",
        "IF(size(_edges) > 0, 'boundary', 'inside') AS state",
        "size(_edges) AS n_edges",
    )


def build_zone_id_index(zones: DataFrame) -> PolygonIndex:
    """Build an index of the zone ids containing a point, dropping null ids and deduplicating on id and geometry."""
    zones_with_id = zones.where("zone_id IS NOT NULL")
    return zone_index(
        aggregate(
            zones_with_id, ["zone_id", "geom_rings"], "min(feature_no) AS feature_no"
        )
    )


def _deduplicate_by_geometry(zones: DataFrame, zone_id_expr: str) -> DataFrame:
    zones_with_id = zones.where("zone_id IS NOT NULL")
    return aggregate(
        zones_with_id,
        ["geom_rings"],
        "min(feature_no) AS feature_no",
        f"{zone_id_expr} AS zone_id",
    )


def lowest_zone_index(zones: DataFrame) -> PolygonIndex:
    """Build an index for finding the lowest zone id at a point, keeping only the lowest id per distinct geometry."""
    return zone_index(_deduplicate_by_geometry(zones, "min(zone_id)"))


def highest_zone_index(zones: DataFrame) -> PolygonIndex:
    return zone_index(_deduplicate_by_geometry(zones, "max(zone_id)"))


def join_containing_zones(
    trees: DataFrame, index: PolygonIndex, how: str = "left"
) -> DataFrame:
    """Join each row to every zone that strictly contains it. A left join keeps unmatched rows, with null zone columns."""
    return index.join(
        trees, f"IF({is_valid_position()}, longitude, NULL)", "latitude", how
    )


def with_lowest_zone(
    trees: DataFrame, index: PolygonIndex, key: Sequence[str]
) -> DataFrame:
    """Add the lowest containing ``pruning_zone``. ``trees`` must be unique on ``key``."""
    return keep_first(
        join_containing_zones(trees, index), key, ["pruning_zone NULLS LAST"]
    ).drop("zone_feature_no")


def find_overlapping_zones(
    zones: DataFrame, min_share: float = MIN_OVERLAP_SHARE
) -> DataFrame:
    """Return pairs of overlapping zone features, with their intersection as a fraction of the smaller one's area."""
    polygons = sound_zones(zones).selectExpr("feature_no AS id", "geom_rings AS rings")
    pairs = compute_overlap_ratios(polygons, TYPICAL_ZONE_SIZE_FT, min_share)
    for side in "ab":
        pairs = join_dimension(
            pairs,
            zones.selectExpr(f"feature_no AS id_{side}", f"zone_id AS zone_{side}"),
            [f"id_{side}"],
        )
    return pairs.selectExpr(
        "id_a AS feature_a",
        "id_b AS feature_b",
        "zone_a",
        "zone_b",
        "share AS overlap_share",
    )


def zone_reprojection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the zones from state-plane feet to degrees for the web map."""
    return reproject_zones(
        load(spark, data_dir, ZONES), new_scratch_folder(spark, "zones")
    )


def tree_zone_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inventory record to every zone that contains it. Points in holes or on boundaries count as outside."""
    trees_with_zone = join_containing_zones(
        load(spark, data_dir, INVENTORY), zone_index(load(spark, data_dir, ZONES))
    )
    return trees_with_zone.select(
        "row_no", "tree_id", "zone_feature_no", "pruning_zone"
    )


def zone_cell_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones as quadtree cells, so a map or field device can look up a zone without the full polygon."""
    return compute_zone_cells(load(spark, data_dir, ZONES))


def approx_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping zones and estimate the overlap. The release duplicates every tree located in an overlap."""
    return find_overlapping_zones(load(spark, data_dir, ZONES))
