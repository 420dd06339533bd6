"""Field-level diff of a new release, used as a final check before publishing.

A field that suddenly changes for most trees indicates a broken source rather than real maintenance work.
"""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import matching_labels, literal
from arborline.operators.keyed import aggregate, semi_join
from arborline.plans.inventory.trees import get_current_trees
from arborline.plans.release.merge import updated_trees
from arborline.plans.release.records import SOURCE_COLUMNS, load_catalogue
from arborline.schemas import INVENTORY, UPDATES
from arborline.scratch import checkpoint_eagerly
from arborline.sources.tables import load

ADDED, REMOVED = "(tree added)", "(tree removed)"


def count_field_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two tables keyed by ``tree_id``, returning the number of changed trees and an example per ``field``."""
    fields = [column for column in before.columns if column != "tree_id"]
    old, new = (
        records.selectExpr("tree_id", f"struct({', '.join(fields)}) AS {name}")
        for name, records in (("old", before), ("new", after))
    )
    changed_fields_expr = matching_labels(
        {field: f"old.{field} IS DISTINCT FROM new.{field}" for field in fields}
    )
    changes_expr = f"""CASE WHEN old IS NULL THEN array({literal(ADDED)}) WHEN new IS NULL THEN array({literal(REMOVED)})
        ELSE {changed_fields_expr} END"""
    tree_changes = old.join(new, "tree_id", "full").selectExpr(
        "tree_id", f"explode({changes_expr}) AS field"
    )
    return aggregate(
        tree_changes,
        ["field"],
        "count(*) AS n_trees",
        "min(tree_id) AS example_tree_id",
    )


def release_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published records that the updates add, remove, or change in each field."""
    updates = load(spark, data_dir, UPDATES)
    catalogue = load_catalogue(spark, data_dir)
    # Only trees with updates can change, so skip the rest.
    affected_rows = semi_join(load(spark, data_dir, INVENTORY), updates, ["tree_id"])
    before = checkpoint_eagerly(
        get_current_trees(affected_rows).select("row_no", *SOURCE_COLUMNS)
    )
    return count_field_changes(
        catalogue.records(before, keep=()),
        catalogue.records(updated_trees(before, updates), keep=()),
    )
