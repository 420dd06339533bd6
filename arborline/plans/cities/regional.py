"""Regional map index and entity resolution across the inventory and the neighbouring cities."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.json_text import to_json_object
from arborline.functions.sphere import is_known_position
from arborline.functions.sql import literal
from arborline.functions.text import fold_case, default_if_empty
from arborline.operators.cubes import POSITION_COLUMNS
from arborline.operators.density import cluster_by_density
from arborline.operators.keyed import aggregate, keep_last, join_dimension
from arborline.operators.nearest_point import find_nearest_target
from arborline.plans.cities.harmonise import load_harmonised
from arborline.plans.inventory.trees import get_current_trees
from arborline.plans.species.sheet import UNKNOWN_LABEL
from arborline.schemas import INVENTORY, SPECIES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.session import run_concurrently
from arborline.sinks.json_arrays import write_json_arrays
from arborline.sinks.versions import STAGING_DIR, new_version
from arborline.sources.tables import load
from arborline.storage import Location, PathLike

INVENTORY_SOURCE = "inventory"
MATCH_RADIUS_M = 3.0
DUPLICATE_RADIUS_M = 2.0
_SPECIES_FIELDS = {
    "family_name_botanical": "family_botanical_name",
    "family_name_common": "family_common_name",
    "nativity": "nativity",
    "iucn_status": "iucn_status",
}


def build_regional_records(inventory: DataFrame, harmonised: DataFrame) -> DataFrame:
    """Union the current trees and city features that have a known position, keyed by ``source`` and ``source_no``."""
    shared_columns = ["name_botanical", "name_common", *POSITION_COLUMNS]
    inventory_records = get_current_trees(inventory).selectExpr(
        f"{literal(INVENTORY_SOURCE)} AS source", "row_no AS source_no", *shared_columns
    )
    city_records = harmonised.selectExpr(
        "city AS source", "feature_no AS source_no", *shared_columns
    )
    return inventory_records.unionByName(city_records).where(is_known_position())


def join_species_case_insensitive(records: DataFrame, species: DataFrame) -> DataFrame:
    """Add the map's species fields. The join ignores case and outer spaces because harmonising title-cases names."""
    keyed_species = species.selectExpr(
        "*", f"{fold_case('botanical_name')} AS name"
    ).where("name IS NOT NULL")
    species_lookup = keep_last(keyed_species, ["name"], ["row_no"]).select(
        "name", *_SPECIES_FIELDS.values()
    )
    field_exprs = [
        f"{default_if_empty(column, UNKNOWN_LABEL)} AS {field}"
        for field, column in _SPECIES_FIELDS.items()
    ]
    joined = join_dimension(
        records.selectExpr("*", f"{fold_case('name_botanical')} AS name"),
        species_lookup,
        ["name"],
    )
    return joined.selectExpr(
        "source",
        "source_no",
        "name_botanical",
        "name_common",
        *field_exprs,
        *POSITION_COLUMNS,
    )


def write_regional_index(
    records: DataFrame, species: DataFrame, output: PathLike
) -> DataFrame:
    """Write the index as JSON arrays, in one folder per source, and return its rows."""
    index = checkpoint_eagerly(join_species_case_insensitive(records, species))
    with new_version(output) as version:
        entries = index.selectExpr(
            "source AS path", f"{to_json_object(index.schema)} AS entry"
        )
        write_json_arrays(entries, version, Location.of(output) / STAGING_DIR)
    return index


def match_sources(
    harmonised: DataFrame, inventory: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Match city features to the nearest current tree within ``radius_m`` and flag whether their common names agree.

    Unmatched features are dropped.
    """
    normalised_name = fold_case("name_common")
    features, trees = run_concurrently(
        inventory.sparkSession,
        lambda: checkpoint_eagerly(
            harmonised.selectExpr(
                "feature_no", "city", *POSITION_COLUMNS, f"{normalised_name} AS name"
            )
        ),
        lambda: checkpoint_eagerly(
            get_current_trees(inventory).selectExpr(
                "tree_id AS id", *POSITION_COLUMNS, f"{normalised_name} AS tree_name"
            )
        ),
    )
    matches = find_nearest_target(
        features.where(is_known_position()), trees.where(is_known_position()), radius_m
    )
    return join_dimension(
        matches,
        trees.selectExpr("id AS target_id", "tree_name"),
        ["target_id"],
        "inner",
    ).selectExpr(
        "feature_no",
        "city",
        "target_id AS tree_id",
        "distance_m",
        "coalesce(name = tree_name, false) AS same_name",
    )


def resolve_entities(
    records: DataFrame, radius_m: float = DUPLICATE_RADIUS_M
) -> DataFrame:
    """Transitively cluster nearby records with the same common name, and key each cluster by its canonical record."""
    # A single sort key for choosing the canonical record: inventory records first, then by ``source_no``.
    precedence = f"CAST(source_no + IF(source = {literal(INVENTORY_SOURCE)}, 0, {10**20}BD) AS decimal(21))"
    points = checkpoint_eagerly(
        records.selectExpr(
            "source",
            "source_no",
            *POSITION_COLUMNS,
            f"{fold_case('name_common')} AS name",
            f"{precedence} AS id",
        )
    )
    members = checkpoint_eagerly(
        cluster_by_density(
            points.where("name IS NOT NULL"), radius_m, min_points=1, keys=["name"]
        )
    )
    entities = aggregate(
        members,
        ["cluster"],
        "max(IF(id = cluster, source, NULL)) AS entity_source",
        "max(IF(id = cluster, source_no, NULL)) AS entity_no",
        "count(*) AS n_records",
        # The collected set is bounded by the number of registered sources.
        "bigint(size(collect_set(source))) AS n_sources",
    )
    columns = ["source", "source_no", *entities.columns[1:]]
    unnamed_singletons = points.where("name IS NULL").selectExpr(
        "source", "source_no", "source", "source_no", "1L", "1L"
    )
    return (
        join_dimension(members, entities, ["cluster"])
        .select(*columns)
        .union(unnamed_singletons)
    )


def regional_map_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map index for the whole region, with species attributes for every source."""
    records = build_regional_records(
        load(spark, data_dir, INVENTORY), load_harmonised(spark, data_dir)
    )
    return write_regional_index(
        records,
        load(spark, data_dir, SPECIES),
        new_scratch_folder(spark, "regional-index"),
    )


def cross_source_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city features within three metres of an existing inventory tree."""
    return match_sources(
        load_harmonised(spark, data_dir), load(spark, data_dir, INVENTORY)
    )


def regional_tree_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one entity id to all records, across sources, that describe the same physical tree."""
    return resolve_entities(
        build_regional_records(
            load(spark, data_dir, INVENTORY), load_harmonised(spark, data_dir)
        )
    )
