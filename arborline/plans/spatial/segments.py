"""Street and median layers, and the geohash prefix match that the release uses to assign trees to segments."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions import geometry
from arborline.functions.geohash import geohash_to_string, geohash_code
from arborline.functions.projection import STATE_PLANE
from arborline.operators.balance import repartition_scan
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.prefix_join import PrefixIndex, explode_prefixes
from arborline.schemas import FEATURE_LINEAGE_COLUMNS, INVENTORY, PLANTING
from arborline.scratch import new_scratch_folder
from arborline.sinks.tables import write_table
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.strict import raise_if_not_empty

NOT_A_LINE_REASON = "geometry is no line"
_IS_LINE = f"geom_type IN ('LineString', 'MultiLineString') AND {geometry.is_valid_polyline('geom_lines')}"
_IN_KNOWN_LAYER = "layer IN ('street', 'median')"

# The layer to match a tree against. Only exactly 'median' (in any case) counts: 'Median strip' maps to streets.
TREE_LAYER_EXPR = (
    "IF(lower(location_description) = 'median', 'median', 'street') AS layer"
)


def line_features(planting: DataFrame) -> DataFrame:
    """Return the street and median features that have a valid line geometry and a segment id."""
    return planting.where(f"{_IN_KNOWN_LAYER} AND segment IS NOT NULL AND {_IS_LINE}")


def get_street_features(planting: DataFrame) -> DataFrame:
    return line_features(planting).where("layer = 'street'")


def find_invalid_features(planting: DataFrame) -> DataFrame:
    """Return the lineage columns and ``reason`` for each feature that :func:`line_features` filters out."""
    reason_expr = f"""CASE
        WHEN ({_IS_LINE}) IS NOT TRUE THEN '{NOT_A_LINE_REASON}'
        WHEN segment IS NULL THEN 'no segment id'
        WHEN ({_IN_KNOWN_LAYER}) IS NOT TRUE THEN 'unknown layer' END"""
    lineage_columns = [
        column for column in FEATURE_LINEAGE_COLUMNS if column in planting.columns
    ]
    return planting.selectExpr(*lineage_columns, f"{reason_expr} AS reason").where(
        "reason IS NOT NULL"
    )


def explode_vertices(features: DataFrame) -> DataFrame:
    """Return one row per vertex, with a 1-based ``vertex_no``, ``longitude``, ``latitude`` and geohash ``code``."""
    columns = [column for column in features.columns if column != "geom_lines"]
    return (
        features.selectExpr(
            *columns, "posexplode(flatten(geom_lines)) AS (position, vertex)"
        )
        .selectExpr(
            *columns,
            "position + 1 AS vertex_no",
            *STATE_PLANE.degree_columns("vertex.x", "vertex.y"),
        )
        .selectExpr("*", f"{geohash_code()} AS code")
    )


def build_vertex_table(
    planting: DataFrame, quarantine_path: PathLike, strict: bool = False
) -> DataFrame:
    """Return the vertices of valid features and quarantine the rest. If ``strict``, raise on an invalid geometry."""
    invalid_df = write_table(find_invalid_features(planting), quarantine_path)
    if strict:
        raise_if_not_empty(
            invalid_df.where(f"reason = '{NOT_A_LINE_REASON}'").select("feature_no"),
            NOT_A_LINE_REASON,
        )
    return explode_vertices(line_features(planting)).selectExpr(
        "feature_no",
        "vertex_no",
        "layer",
        "segment",
        "longitude",
        "latitude",
        f"{geohash_to_string('code')} AS geohash",
    )


def get_latest_segment_per_prefix(planting: DataFrame) -> DataFrame:
    """Return, per layer and vertex geohash prefix, the segment with the highest first ``feature_no`` as ``value``.

    Reducing to one segment per prefix before joining the trees keeps the join many-to-one, even for coarse
    cells that cover a whole city.
    """
    features = repartition_scan(
        line_features(planting).select("feature_no", "layer", "segment", "geom_lines")
    )
    first_occurrences = aggregate(
        line_features(planting), ["layer", "segment"], "min(feature_no) AS debut"
    )
    prefixes = explode_prefixes(
        explode_vertices(
            join_dimension(features, first_occurrences, ["layer", "segment"])
        )
    )
    # A numeric max uses hash aggregation; including the segment would force a sort of every vertex.
    latest_per_prefix = aggregate(
        prefixes, ["layer", "length", "prefix"], "max(debut) AS debut"
    )
    return join_dimension(
        latest_per_prefix,
        first_occurrences.selectExpr("debut", "segment AS value"),
        ["debut"],
    ).drop("debut")


def build_segment_index(planting: DataFrame) -> PrefixIndex:
    return PrefixIndex.build(get_latest_segment_per_prefix(planting), ["layer"])


def match_segments(
    trees: DataFrame, index: PrefixIndex, source_df: DataFrame | None = None
) -> DataFrame:
    """Add ``layer``, the ``segment`` with the longest common geohash prefix, and its length as ``match_precision``.

    Distance is not considered: a closer vertex across a cell boundary is missed, and a one-character prefix matches.
    ``source_df`` is the optional source table of ``trees``; see :meth:`PrefixIndex.longest`.
    """
    key_exprs = [TREE_LAYER_EXPR, f"{geohash_code()} AS code"]
    matched_df = index.longest(
        trees.selectExpr("*", *key_exprs),
        None if source_df is None else source_df.selectExpr(*key_exprs),
    )
    return matched_df.selectExpr(
        *trees.columns,
        "layer",
        "found.value AS segment",
        "found.length AS match_precision",
    )


def segment_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vertex of the street and median layers, with its coordinates in degrees and its geohash."""
    return build_vertex_table(
        load(spark, data_dir, PLANTING), new_scratch_folder(spark, "set-aside")
    )


def tree_segment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inventory record to a street or median segment by geohash prefix, as the release does."""
    matched_df = match_segments(
        load(spark, data_dir, INVENTORY),
        build_segment_index(load(spark, data_dir, PLANTING)),
    )
    return matched_df.select("row_no", "tree_id", "layer", "segment", "match_precision")
