"""Discover each city's GeoJSON file, parse its features, and validate them against the city's layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import literals
from arborline.functions.text import is_number, strip_whitespace
from arborline.operators.balance import repartition_scan
from arborline.operators.keyed import aggregate, mode_expr
from arborline.plans.cities.layouts import CITY_LAYOUTS, Layouts, city_layout_expr
from arborline.schemas import CITY_FEATURES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.tables import write_table
from arborline.sources.geojson import (
    parse_features,
    property_list_expr,
    property_text_expr,
)
from arborline.sources.tables import load
from arborline.storage import PathLike
from arborline.strict import raise_if_not_empty


def discover_sources(
    features: DataFrame, layouts: Layouts = CITY_LAYOUTS, strict: bool = False
) -> DataFrame:
    """Count each folder's files and select the one to load: the only '.geojson' directly in a registered city's folder.

    A city with several is skipped because the current file is ambiguous; with ``strict``, this raises an error.
    """
    files = aggregate(
        features.where("contains(file_path, '/')"), ["file_path"], "count(*) AS n"
    )
    is_candidate = r"file_path RLIKE r'^[^/]*/[^/]*\.geojson\z'"
    folders = aggregate(
        files,
        ["substring_index(file_path, '/', 1) AS folder"],
        "count(*) AS n_files",
        f"count_if({is_candidate}) AS n_geojson",
        f"max(struct(file_path, n)) FILTER (WHERE {is_candidate}) AS candidate",
    ).selectExpr("*", f"folder IN ({literals(layouts)}) AS registered")
    if strict:
        raise_if_not_empty(
            folders.where("registered AND n_geojson > 1").select("folder"),
            "more than one GeoJSON file",
        )
    return folders.selectExpr(
        "folder",
        "registered",
        "n_files",
        "n_geojson",
        "IF(registered AND n_geojson = 1, candidate.file_path, NULL) AS selected_path",
        "IF(registered AND n_geojson = 1, candidate.n, 0) AS n_features",
    )


def parse_city_features(
    features: DataFrame, layouts: Layouts = CITY_LAYOUTS
) -> DataFrame:
    """Parse all features of the selected files, including unreadable ones, and tag each with its ``city``."""
    sources = discover_sources(features, layouts).where("selected_path IS NOT NULL")
    # Safe to broadcast: at most one row per registered city.
    selected_files = F.broadcast(
        sources.selectExpr("selected_path AS file_path", "folder AS city")
    )
    latitude_first_expr = f"{city_layout_expr(layouts)}.latitude_first"
    return parse_features(
        repartition_scan(features).join(selected_files, "file_path"),
        latitude_first_expr,
    )


def get_readable_features(
    features: DataFrame, layouts: Layouts = CITY_LAYOUTS
) -> DataFrame:
    return parse_city_features(features, layouts).where("readable")


def scan_features(
    features: DataFrame, quarantine_path: PathLike, layouts: Layouts = CITY_LAYOUTS
) -> DataFrame:
    """Like :func:`get_readable_features`, but also write unreadable features and their raw text to a quarantine table."""
    parsed = parse_city_features(features, layouts)
    parsed = checkpoint_eagerly(
        parsed.withColumn("feature_json", F.expr("IF(readable, NULL, feature_json)"))
    )
    unreadable_features = parsed.where("NOT readable").select(
        "feature_no", "city", "file_path", "feature_json"
    )
    write_table(
        unreadable_features.selectExpr("*", "'not a JSON object' AS reason"),
        quarantine_path,
    )
    return parsed.where("readable")


def check_size_labels(
    readable_features: DataFrame, layouts: Layouts = CITY_LAYOUTS, strict: bool = False
) -> DataFrame:
    """Check that each city's size properties use no more labels than declared, and list any undeclared labels.

    Extra labels mean that the city has changed its size classes and that sizes are silently mapped to unknown.
    With ``strict``, this raises an error. Dash-only labels are placeholders for "none" and are not counted.
    """
    size_labels = (
        readable_features.selectExpr("*", f"{city_layout_expr(layouts)} AS layout")
        .selectExpr(
            "city", "properties", "inline(array(layout.diameter, layout.height))"
        )
        .where("property IS NOT NULL")
        .selectExpr(
            "city",
            "property",
            "map_keys(declared) AS declared",
            f"{property_text_expr('property')} AS label",
        )
    )
    label_counts = aggregate(size_labels, size_labels.columns, "count(*) AS n")
    has_label = rf"{strip_whitespace('label')} NOT RLIKE r'^-+\z'"
    is_undeclared = (
        f"{has_label} AND NOT array_contains(declared, {strip_whitespace('label')})"
    )
    checks = aggregate(
        label_counts,
        ["city", "property"],
        f"count_if({has_label}) AS n_found",
        "bigint(max(size(declared))) AS n_declared",
        f"count_if({has_label}) <= max(size(declared)) AS passed",
        f"sort_array(collect_list(label) FILTER (WHERE {is_undeclared})) AS undeclared",
        f"sum(IF({is_undeclared}, n, 0)) AS n_undeclared_rows",
    )
    if strict:
        failed_checks = checks.where("NOT passed").select(
            "city", "property", "undeclared"
        )
        raise_if_not_empty(failed_checks, "more size labels than declared")
    return checks


def profile_properties(features: DataFrame) -> DataFrame:
    """Profile each file's properties in all folders: present, non-empty, distinct and numeric counts, and the mode."""
    values = (
        parse_features(repartition_scan(features))
        .where("readable")
        .selectExpr("file_path", f"inline({property_list_expr()})")
    )
    value_counts = aggregate(
        values,
        ["file_path", "name AS property", "nullif(value, '') AS filled"],
        "count(*) AS n",
    )
    return aggregate(
        value_counts,
        ["file_path", "property"],
        "sum(n) AS n_present",
        "sum(IF(filled IS NULL, 0, n)) AS n_filled",
        "count(filled) AS n_distinct",
        f"sum(IF({is_number('filled')}, n, 0)) AS n_numeric",
        f"{mode_expr('filled', 'n')} AS top_value",
    )


def city_source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which city folders have exactly one usable GeoJSON file and which are skipped."""
    return discover_sources(load(spark, data_dir, CITY_FEATURES))


def geojson_feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered cities' features with their coordinates and all properties as strings."""
    readable_features = scan_features(
        load(spark, data_dir, CITY_FEATURES), new_scratch_folder(spark, "quarantine")
    )
    properties_expr = (
        f"sort_array(coalesce({property_list_expr()}, array())) AS properties"
    )
    return readable_features.selectExpr(
        "feature_no", "city", "geom_type", "latitude", "longitude", properties_expr
    )


def size_label_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each city's height and diameter properties use more labels than declared."""
    return check_size_labels(
        get_readable_features(load(spark, data_dir, CITY_FEATURES))
    )


def city_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every municipal file, to help write a new city's layout or detect schema drift in an existing one."""
    return profile_properties(load(spark, data_dir, CITY_FEATURES))
