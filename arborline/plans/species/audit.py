"""Referential integrity audit: trees whose species id is missing from the species sheet."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.text import parse_export_date
from arborline.operators.keyed import aggregate, anti_join, join_dimension, mode_expr
from arborline.operators.ordered import OrderedSequences
from arborline.schemas import INVENTORY, SPECIES
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.tables import write_csv
from arborline.sources.tables import load, require_columns
from arborline.storage import PathLike


def find_missing_species(trees: DataFrame, species: DataFrame) -> DataFrame:
    """Return the full rows, including duplicates, whose ``species_id`` is not in ``species``. The join is null-safe."""
    require_columns(species, ["species_id"], "the species table")
    require_columns(trees, ["species_id"], "the inventory")
    return anti_join(trees, species, ["species_id"])


def flag_missing_species(trees: DataFrame, species: DataFrame) -> DataFrame:
    """Add a ``species_missing`` flag, true for the rows that :func:`find_missing_species` returns."""
    known_ids = species.selectExpr("species_id", "true AS is_known").distinct()
    return join_dimension(trees, known_ids, ["species_id"]).selectExpr(
        *trees.columns, "is_known IS NULL AS species_missing"
    )


def audit_species(
    inventory: DataFrame, species: DataFrame, output_path: PathLike
) -> DataFrame:
    """Write the records with a missing species to CSV, using the inventory export's headers, and return them."""
    findings = checkpoint_eagerly(find_missing_species(inventory, species))
    write_csv(findings, output_path, INVENTORY.headers)
    return findings


def build_species_worklist(findings: DataFrame) -> DataFrame:
    """Aggregate the audit findings by species id, with its most frequent name and a ``priority`` rank by tree count."""
    findings = checkpoint_eagerly(
        findings.selectExpr(
            "species_id",
            "tree_id",
            "nullif(name_botanical, '') AS name",
            f"{parse_export_date('date_modified')} AS modified",
        )
    )
    name_counts = aggregate(findings, ["species_id", "name"], "count(*) AS n")
    most_frequent_names = aggregate(
        name_counts, ["species_id"], f"{mode_expr('name', 'n')} AS name_botanical"
    )
    totals = aggregate(
        findings,
        ["species_id"],
        "count(*) AS n_rows",
        "count(DISTINCT tree_id) AS n_trees",
        "max(modified) AS last_modified",
    )
    priority_order = ["-n_trees", "species_id IS NULL", "species_id"]
    ordered_species = OrderedSequences.of(
        join_dimension(totals, most_frequent_names, ["species_id"]), [], priority_order
    )
    return ordered_species.scan(totals={"priority": "1"}).rows.selectExpr(
        "species_id",
        "n_rows",
        "n_trees",
        "name_botanical",
        "last_modified",
        "int(priority) AS priority",
    )


def missing_species_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory records whose species id is not in the sheet, and write them as a CSV report."""
    output_path = new_scratch_folder(spark, "audit")
    return audit_species(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, SPECIES), output_path
    )


def missing_species_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species ids that the sheet's maintainers should add, ranked by descending tree count."""
    return build_species_worklist(
        find_missing_species(
            load(spark, data_dir, INVENTORY), load(spark, data_dir, SPECIES)
        )
    )
