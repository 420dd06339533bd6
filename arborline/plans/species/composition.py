"""Forest composition metrics by family, maintenance zone and geohash cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.geohash import (
    BITS_PER_CHARACTER,
    geohash_to_string,
    geohash_code,
)
from arborline.functions.sphere import is_valid_position
from arborline.functions.text import default_if_empty
from arborline.operators.keyed import aggregate, mode_expr
from arborline.plans.inventory.trees import is_empty_site_expr, standing_trees
from arborline.plans.spatial.zones import build_zone_id_index, join_containing_zones
from arborline.plans.species.sheet import (
    UNKNOWN_LABEL,
    deduplicate_species_by_name,
    join_species_attributes,
)
from arborline.schemas import INVENTORY, SPECIES, ZONES
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

COARSEST_CELL, FINEST_CELL = 3, 6
# 2**14 HLL registers give a standard error of 0.8%. Low-cardinality sketches are stored as compact, near-exact lists.
SKETCH_PRECISION_BITS = 14


def compute_composition_rollup(inventory: DataFrame, species: DataFrame) -> DataFrame:
    """Roll up standing tree counts by species, genus, family and overall, with native counts and share of the total."""
    name_counts = checkpoint_eagerly(
        aggregate(standing_trees(inventory), ["name_botanical"], "count(*) AS n")
    )
    attributes = deduplicate_species_by_name(species).select(
        "botanical_name", "family_botanical_name", "nativity"
    )
    genus_expr = "substring_index(name_botanical, ' ', 1)"
    taxon_counts = join_species_attributes(name_counts, attributes).selectExpr(
        f"{default_if_empty('family_botanical_name', UNKNOWN_LABEL)} AS family",
        f"{default_if_empty(genus_expr, UNKNOWN_LABEL)} AS genus",
        f"{default_if_empty('name_botanical', UNKNOWN_LABEL)} AS species",
        "n",
        "IF(lower(nativity) = 'native', n, 0) AS n_native",
    )
    level_expr = "CASE grouping_id() WHEN 0 THEN 'species' WHEN 1 THEN 'genus' WHEN 3 THEN 'family' ELSE 'total' END"
    return (
        taxon_counts.rollup("family", "genus", "species")
        .agg(
            F.expr(f"{level_expr} AS level"),
            F.expr("sum(n) AS n_trees"),
            F.expr("sum(n_native) AS n_native"),
        )
        .select("level", "family", "genus", "species", "n_trees", "n_native")
        .withColumn("share", F.col("n_trees") / name_counts.select(F.sum("n")).scalar())
    )


def compute_diversity_by_zone(inventory: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's Shannon index and most frequent species, over standing trees with a botanical name."""
    trees = standing_trees(inventory).where("name_botanical <> ''")
    trees_with_zone = join_containing_zones(trees, build_zone_id_index(zones), "inner")
    species_counts = aggregate(
        trees_with_zone,
        ["pruning_zone", "name_botanical"],
        "count(DISTINCT tree_id) AS n",
    )
    return aggregate(
        species_counts,
        ["pruning_zone"],
        "sum(n) AS n_trees",
        "count(*) AS n_species",
        "IF(count(*) = 1, 0D, ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS shannon",
        f"{mode_expr('name_botanical', 'n')} AS top_species",
        "max(n) / sum(n) AS top_share",
    )


def estimate_richness_by_cell(inventory: DataFrame) -> DataFrame:
    """Estimate distinct species and streets per geohash cell. Coarser cells merge the finest cells' HLL sketches."""
    sketches = aggregate(
        inventory.where(is_valid_position()),
        [f"{geohash_code(precision=FINEST_CELL)} AS code"],
        "count(*) AS n",
        f"hll_sketch_agg(IF(name_botanical = '' OR {is_empty_site_expr()}, NULL, name_botanical), {SKETCH_PRECISION_BITS}) AS species",
        f"hll_sketch_agg(IF(street = '', NULL, street), {SKETCH_PRECISION_BITS}) AS streets",
    )
    cell_expr = geohash_to_string(
        f"shiftright(code, {BITS_PER_CHARACTER} * ({FINEST_CELL} - cell_length))"
    )
    return aggregate(
        sketches.selectExpr(
            "*", f"explode(sequence({COARSEST_CELL}, {FINEST_CELL})) AS cell_length"
        ),
        [f"{cell_expr} AS cell", "cell_length"],
        "sum(n) AS n_rows",
        "hll_sketch_estimate(hll_union_agg(species)) AS approx_species",
        "hll_sketch_estimate(hll_union_agg(streets)) AS approx_streets",
    )


def forest_composition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count standing trees by family, genus and species, with subtotals, shares and native counts."""
    return compute_composition_rollup(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, SPECIES)
    )


def zone_species_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each maintenance zone's species diversity and its top species' share, an indicator of pest risk."""
    return compute_diversity_by_zone(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, ZONES)
    )


def approx_species_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct species and street counts per geohash cell, at four resolutions in a single pass."""
    return estimate_richness_by_cell(load(spark, data_dir, INVENTORY))
