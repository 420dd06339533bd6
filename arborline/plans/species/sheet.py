"""The release's name lookup against the manually maintained species sheet, and data quality checks for it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.sql import matching_labels
from arborline.functions.text import normalise_name, collapse_whitespace
from arborline.operators.fuzzy import fuzzy_match_names
from arborline.operators.keyed import aggregate, keep_last, join_dimension
from arborline.schemas import INVENTORY, SPECIES
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

UNKNOWN_LABEL = "Unknown"
MAX_EDIT_DISTANCE = 2


def _fill_null_names(species: DataFrame) -> DataFrame:
    return species.withColumn("botanical_name", F.expr("coalesce(botanical_name, '')"))


def deduplicate_species_by_name(species: DataFrame) -> DataFrame:
    """Keep the last row per exact name, treating null as ''. Blank values are not filled from earlier rows."""
    return keep_last(_fill_null_names(species), ["botanical_name"], ["row_no"])


def join_species_attributes(
    df: DataFrame, attributes: DataFrame, name_column: str = "name_botanical"
) -> DataFrame:
    """Left join ``attributes``, a projection of :func:`deduplicate_species_by_name`. Unmatched names get nulls."""
    keyed_df = df.selectExpr("*", f"coalesce({name_column}, '') AS botanical_name")
    return join_dimension(keyed_df, attributes, ["botanical_name"]).drop(
        "botanical_name"
    )


def find_overridden_entries(species: DataFrame) -> DataFrame:
    """Return each name's last row, listing the fields that conflict across its rows and those it overwrites with blanks."""
    non_blank_exprs = {
        column: (
            f"IF({column} <> '', {column}, NULL)" if sql_type == "string" else column
        )
        for column, sql_type in SPECIES.types.items()
        if column not in ("row_no", "botanical_name")
    }
    conflicting_fields = matching_labels(
        {
            column: f"min({expr}) <> max({expr})"
            for column, expr in non_blank_exprs.items()
        }
    )
    last_non_blank_rows = {
        column: f"max(IF({expr} IS NULL, NULL, row_no))"
        for column, expr in non_blank_exprs.items()
    }
    lost_fields = matching_labels(
        {
            column: f"{row_no} < max(row_no)"
            for column, row_no in last_non_blank_rows.items()
        }
    )
    return aggregate(
        _fill_null_names(species),
        ["botanical_name"],
        "max(row_no) AS row_no",
        "max_by(species_id, row_no) AS species_id",
        "max_by(eol_id, row_no) AS eol_id",
        "count(*) AS n_rows",
        f"{conflicting_fields} AS conflicting_fields",
        f"{lost_fields} AS lost_fields",
    )


def find_key_conflicts(inventory: DataFrame, species: DataFrame) -> DataFrame:
    """Return the inventory's (species id, name) pairs for which the lookups by id and by name fail or disagree."""
    id_name_pairs = aggregate(
        inventory,
        ["species_id", "coalesce(name_botanical, '') AS name_botanical"],
        "count(*) AS n_rows",
    )
    known_ids = species.selectExpr("species_id", "true AS id_known").distinct()
    known_names = deduplicate_species_by_name(species).selectExpr(
        "botanical_name", "species_id AS lookup_species_id", "true AS name_known"
    )
    problem_expr = """CASE
        WHEN id_known IS NULL THEN IF(name_known, 'id_unknown', 'both_unknown')
        WHEN name_known IS NULL THEN 'name_unknown'
        WHEN lookup_species_id IS DISTINCT FROM species_id THEN 'id_differs' END"""
    return (
        join_species_attributes(
            join_dimension(id_name_pairs, known_ids, ["species_id"]), known_names
        )
        .selectExpr(
            "species_id",
            "name_botanical",
            "lookup_species_id",
            f"{problem_expr} AS problem",
            "n_rows",
        )
        .where("problem IS NOT NULL")
    )


def suggest_names(
    inventory: DataFrame, species: DataFrame, max_edit_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy match each botanical name missing from the sheet to the closest one in it, ignoring case and whitespace."""
    name_counts = aggregate(
        inventory.where("name_botanical <> ''"),
        ["name_botanical"],
        "count(*) AS n_rows",
    )
    unmatched_df = name_counts.join(
        species, F.expr("name_botanical = botanical_name"), "left_anti"
    )
    unmatched_df = checkpoint_eagerly(
        unmatched_df.selectExpr(
            "*", f"lower({collapse_whitespace('name_botanical')}) AS name"
        )
    )
    known_names = aggregate(
        species,
        [f"{normalise_name('botanical_name')} AS known_name"],
        "min(botanical_name) AS suggestion",
    )
    candidates = fuzzy_match_names(unmatched_df, known_names, max_edit_distance).join(
        known_names, "known_name"
    )
    best_matches = aggregate(
        candidates, ["name"], "min(struct(distance, suggestion)) AS best"
    )
    return join_dimension(unmatched_df, best_matches, ["name"]).selectExpr(
        "name_botanical", "n_rows", "best.suggestion", "best.distance"
    )


def species_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that the release uses for each name, with the fields that conflict or are lost in deduplication."""
    return find_overridden_entries(load(spark, data_dir, SPECIES))


def species_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species for which the audit (joined on id) and the release (joined on name) disagree."""
    return find_key_conflicts(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, SPECIES)
    )


def species_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely species for each name that fails the exact lookup because of case, whitespace or typos."""
    return suggest_names(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, SPECIES)
    )
