"""Deduplicate and filter the inventory export, which contains repeated records and sites without a tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborline.functions.sql import literals
from arborline.operators.keyed import keep_last, join_dimension

# The botanical names under which the inventory lists sites without a tree.
EMPTY_SITE_NAMES = ("Vacant site", "Stump")


def is_empty_site_expr(name_column: str = "name_botanical") -> str:
    """Build a SQL predicate for empty sites. It is never null: a null name counts as a standing tree."""
    return f"coalesce({name_column} IN ({literals(EMPTY_SITE_NAMES)}), false)"


def get_current_trees(inventory: DataFrame) -> DataFrame:
    """Return the latest record for each ``tree_id``, including empty sites."""
    return keep_last(inventory, ["tree_id"], ["row_no"])


def standing_trees(inventory: DataFrame) -> DataFrame:
    return get_current_trees(inventory).where(f"NOT {is_empty_site_expr()}")


def with_heritage_flag(trees: DataFrame, heritage: DataFrame) -> DataFrame:
    """Add a ``heritage`` flag for trees listed in the register at least once. ``trees`` must be unique by ``tree_id``."""
    heritage_ids = heritage.selectExpr("tree_id", "true AS is_listed").distinct()
    # A plain equi-join avoids reshuffling the trees but cannot match null keys, so handle null ids separately.
    has_null_id = heritage.where("tree_id IS NULL").exists()
    is_listed = F.when(F.isnull("tree_id"), has_null_id).otherwise(
        F.isnotnull("is_listed")
    )
    return join_dimension(trees, heritage_ids, ["tree_id"], null_safe=False).select(
        *trees.columns, is_listed.alias("heritage")
    )
