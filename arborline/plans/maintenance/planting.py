"""Replanting reports: replacement species demand, segment priorities and vacant site counts."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.projection import STATE_PLANE
from arborline.functions.text import default_if_empty
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.plans.ingest.shapefiles import layer_features
from arborline.plans.inventory.trees import get_current_trees, is_empty_site_expr
from arborline.plans.spatial.schedules import get_planting_plans
from arborline.plans.spatial.segments import (
    line_features,
    match_segments,
    build_segment_index,
)
from arborline.plans.spatial.zones import lowest_zone_index, with_lowest_zone
from arborline.plans.species.sheet import (
    UNKNOWN_LABEL,
    deduplicate_species_by_name,
    join_species_attributes,
)
from arborline.schemas import INVENTORY, LAYER_FILES, PLANTING, SPECIES, ZONES
from arborline.sources.shapefile import parse_layers
from arborline.sources.tables import load

STREET_SITES_LAYER = "vacant_sites_streets"
MEDIAN_SITES_LAYER = "vacant_sites_medians"


def compute_replacement_demand(
    inventory: DataFrame, planting: DataFrame, species: DataFrame
) -> DataFrame:
    """Count the planned sites per planting year and replacement species.

    Sites are counted separately as empty, already planted with that species, or planted with another.
    """
    group_keys = ["planting_year", "replacement_species"]
    plans = get_planting_plans(planting).where(
        "planting_year IS NOT NULL AND replacement_species <> ''"
    )
    sites = match_segments(get_current_trees(inventory), build_segment_index(planting))
    counts = aggregate(
        join_dimension(
            sites,
            plans.withColumnRenamed("plan_layer", "layer"),
            ["layer", "segment"],
            "inner",
        ),
        group_keys,
        f"count_if({is_empty_site_expr()}) AS n_empty_sites",
        f"count_if(NOT {is_empty_site_expr()} AND name_botanical <=> replacement_species) AS n_conforming",
        f"count_if(NOT {is_empty_site_expr()} AND NOT name_botanical <=> replacement_species) AS n_other",
    )
    nativity = deduplicate_species_by_name(species).select("botanical_name", "nativity")
    return join_species_attributes(counts, nativity, "replacement_species").selectExpr(
        *counts.columns,
        # Each window partition has only one row per year.
        "sum(n_empty_sites) OVER (PARTITION BY replacement_species ORDER BY planting_year) AS cumulative_empty_sites",
        f"{default_if_empty('nativity', UNKNOWN_LABEL)} AS nativity",
    )


def rank_segments_by_vacancy(inventory: DataFrame, planting: DataFrame) -> DataFrame:
    """Rank all segments by descending vacancy ratio and add a running total of empty sites."""
    segment_keys = ["layer", "segment"]
    sites = match_segments(get_current_trees(inventory), build_segment_index(planting))
    vacancy_flags = sites.where("segment IS NOT NULL").selectExpr(
        *segment_keys, f"{is_empty_site_expr()} AS is_empty"
    )
    counts = aggregate(
        vacancy_flags.unionByName(
            line_features(planting).select(*segment_keys), allowMissingColumns=True
        ),
        segment_keys,
        "count(is_empty) AS n_sites",
        "count_if(is_empty) AS n_empty",
    ).selectExpr("*", "try_divide(n_empty, n_sites) AS vacancy_ratio")
    ranked = OrderedSequences.of(
        counts, [], ["coalesce(0 - vacancy_ratio, 1)", "-n_empty", *segment_keys]
    )
    return ranked.scan(totals={"priority": "1", "cumulative_empty": "n_empty"}).rows


def count_vacant_sites(layer_files: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the points in the vacant-site layers per zone.

    A point in several zones is assigned to the lowest-numbered one. Other layers are filtered out before parsing.
    """
    files = layer_files.where(
        rf"file_path RLIKE r'/({STREET_SITES_LAYER}|{MEDIAN_SITES_LAYER})\.\w+\z'"
    )
    points = layer_features(parse_layers(files)).where("shape_type = 'Point'")
    projected_points = points.selectExpr(
        "layer_path", "record_no", "segment", "inline(flatten(geometry))"
    )
    sites = projected_points.selectExpr("*", *STATE_PLANE.degree_columns("x", "y"))
    return aggregate(
        with_lowest_zone(sites, lowest_zone_index(zones), ["layer_path", "record_no"]),
        ["pruning_zone"],
        f"count_if(endswith(layer_path, '{STREET_SITES_LAYER}')) AS n_street_sites",
        f"count_if(endswith(layer_path, '{MEDIAN_SITES_LAYER}')) AS n_median_sites",
        "count(DISTINCT segment) AS n_segments",
    )


def replacement_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trees of each replacement species that the planting plan requires per year."""
    return compute_replacement_demand(
        *(load(spark, data_dir, table) for table in (INVENTORY, PLANTING, SPECIES))
    )


def segment_stocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every street and median segment for replanting, highest vacancy ratio first."""
    return rank_segments_by_vacancy(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, PLANTING)
    )


def vacant_sites_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mapped vacant planting sites per maintenance zone, reading directly from the shapefiles."""
    return count_vacant_sites(
        load(spark, data_dir, LAYER_FILES), load(spark, data_dir, ZONES)
    )
