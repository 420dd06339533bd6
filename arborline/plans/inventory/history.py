"""Version history (SCD Type 2) for each tree, built from the baseline export and subsequent updates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from arborline.operators.keyed import semi_join, keep_last, anti_join
from arborline.operators.ordered import OrderedSequences
from arborline.plans.inventory.trees import get_current_trees
from arborline.schemas import INVENTORY, UPDATES
from arborline.scratch import new_scratch_folder
from arborline.sinks.tables import write_table
from arborline.sources.tables import load

TRACKED_COLUMNS = ("name_botanical", "height_min", "dbh_min")


def _get_baseline_states(inventory: DataFrame, columns: Sequence[str]) -> DataFrame:
    return get_current_trees(inventory).selectExpr(
        "tree_id",
        "timestamp(NULL) AS modified_at",
        "bigint(NULL) AS update_id",
        "false AS is_deleted",
        *columns,
    )


def build_edited_tree_states(
    inventory: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> OrderedSequences:
    """Return the ordered states of each tree with a dated update: the undated baseline, then one per ``modified_at``."""
    dated_updates = updates.where("modified_at IS NOT NULL")
    edits = keep_last(
        dated_updates, ["tree_id", "modified_at"], ["update_id"]
    ).selectExpr(
        "tree_id",
        "modified_at",
        "update_id",
        "is_deleted",
        *(f"IF(is_deleted, NULL, {c}) AS {c}" for c in columns),
    )
    baseline = _get_baseline_states(
        semi_join(inventory, dated_updates, ["tree_id"]), columns
    )
    return OrderedSequences.of(
        baseline.unionByName(edits), ["tree_id"], ["modified_at"]
    )


def build_tree_versions(
    inventory: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return one row per validity interval in which a tree's ``tracked_columns`` were unchanged.

    ``valid_from`` is null for the baseline version and ``valid_to`` is null for the current version.
    """
    state_expr = f"struct(is_deleted, {', '.join(tracked_columns)})"
    states = build_edited_tree_states(inventory, updates, tracked_columns).scan(
        previous={"before": state_expr}
    )
    versions = states.where(f"NOT (before <=> {state_expr})")
    edited = versions.scan(
        totals={"version_no": "1"}, following={"valid_to": "modified_at"}
    ).rows
    # Most trees have no edits, and their single version needs no sorting.
    unedited = anti_join(
        _get_baseline_states(inventory, tracked_columns), versions.rows, ["tree_id"]
    )
    return edited.unionByName(
        unedited.selectExpr("*", "1L AS version_no"), allowMissingColumns=True
    ).selectExpr(
        "tree_id",
        "int(version_no) AS version_no",
        "modified_at AS valid_from",
        "valid_to",
        "is_deleted",
        *tracked_columns,
    )


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each tree's species and size to a table for point-in-time queries."""
    versions = build_tree_versions(
        load(spark, data_dir, INVENTORY), load(spark, data_dir, UPDATES)
    )
    return write_table(versions, new_scratch_folder(spark, "history"))
