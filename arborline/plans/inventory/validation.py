"""Pre-release data quality checks for invalid inventory records and orphaned heritage entries."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sphere import is_valid_position
from arborline.functions.sql import matching_labels, quoted
from arborline.functions.text import parse_export_date
from arborline.operators.keyed import aggregate, semi_join, join_dimension
from arborline.plans.inventory.trees import get_current_trees, is_empty_site_expr
from arborline.schemas import HERITAGE, INVENTORY
from arborline.scratch import checkpoint_eagerly, new_scratch_folder
from arborline.sinks.tables import write_tables
from arborline.sources.tables import load
from arborline.storage import PathLike


def with_validation_errors(inventory: DataFrame) -> DataFrame:
    """Add a ``faults`` column with the sorted names of the checks each record fails, empty for valid records."""
    content_expr = f"struct({', '.join(quoted(column) for column in inventory.columns if column != 'row_no')})"
    # Only the few duplicated ids need their latest record, so find it without shuffling full rows.
    duplicate_ids = aggregate(
        inventory, ["tree_id"], "max(row_no) AS row_no", "count(*) AS n"
    ).where("n > 1")
    latest_records = inventory.join(
        duplicate_ids.select("row_no"), "row_no", "left_semi"
    ).selectExpr("tree_id", "row_no AS last_row_no", f"{content_expr} AS last_content")
    is_position_missing = """(latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)
        OR (latitude = 0 AND longitude = 0))"""
    errors_expr = matching_labels(
        {
            "superseded": "row_no < last_row_no",
            "conflicting": f"row_no < last_row_no AND NOT ({content_expr} <=> last_content)",
            "no_name": "coalesce(name_botanical, '') = ''",
            "no_position": is_position_missing,
            "out_of_range": f"NOT {is_position_missing} AND NOT {is_valid_position()}",
            "height_bounds": "height_min > height_max",
            "dbh_bounds": "dbh_min > dbh_max",
            "bad_date": f"{parse_export_date('date_modified')} IS NULL",
        }
    )
    joined = join_dimension(inventory, latest_records, ["tree_id"])
    return joined.selectExpr(
        *map(quoted, inventory.columns), f"{errors_expr} AS faults"
    )


def validate_inventory(inventory: DataFrame, output: PathLike) -> DataFrame:
    """Write the ``clean``, ``quarantine`` and ``fault_counts`` tables, and return the quarantined records."""
    validated = checkpoint_eagerly(with_validation_errors(inventory))
    tables = {
        "clean": validated.where("size(faults) = 0").drop("faults"),
        "quarantine": validated.where("size(faults) > 0"),
        "fault_counts": aggregate(
            validated.selectExpr("explode(faults) AS fault"),
            ["fault"],
            "count(*) AS n_rows",
        ),
    }
    return write_tables(output, tables)["quarantine"]


def check_register(heritage: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join each register entry to its current tree and add a ``status`` showing whether the release can use it."""
    latest_entries = aggregate(
        heritage.where("tree_id IS NOT NULL"), ["tree_id"], "max(row_no) AS last_row_no"
    )
    trees = get_current_trees(semi_join(inventory, heritage, ["tree_id"]))
    trees = trees.selectExpr("tree_id", "row_no AS inventory_row_no", "name_botanical")
    status = f"""CASE
        WHEN tree_id IS NULL THEN 'no_id'
        WHEN row_no < last_row_no THEN 'superseded'
        WHEN inventory_row_no IS NULL THEN 'not_in_inventory'
        WHEN {is_empty_site_expr()} THEN 'tree_gone'
        ELSE 'ok' END"""
    return join_dimension(
        heritage, join_dimension(latest_entries, trees, ["tree_id"]), ["tree_id"]
    ).selectExpr(
        "row_no",
        "tree_id",
        "heritage_number",
        "inventory_row_no",
        "name_botanical",
        f"{status} AS status",
    )


def inventory_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory records that fail pre-release validation, with their errors."""
    quarantine = validate_inventory(
        load(spark, data_dir, INVENTORY), new_scratch_folder(spark, "validation")
    )
    return quarantine.select("row_no", "tree_id", "faults")


def heritage_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all heritage entries, flagging those that are superseded, match no tree or reference a removed tree."""
    return check_register(
        load(spark, data_dir, HERITAGE), load(spark, data_dir, INVENTORY)
    )
