"""Compensation for felled trees, using the trunk formula: cross-sectional area * unit price * species rating."""

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literal, literals
from arborline.operators.keyed import keep_last, join_dimension
from arborline.plans.inventory.history import build_edited_tree_states
from arborline.plans.inventory.trees import is_empty_site_expr
from arborline.schemas import INVENTORY, RATINGS, UPDATES
from arborline.sources.tables import load

# The percentage of full value for species rating groups 1 to 5, as set by the city's mitigation rules.
PERCENT_BY_GROUP = (90, 70, 50, 30, 10)
# In dollars; pass the current rate when pricing real claims.
PRICE_PER_SQUARE_INCH = 100.0

# Use the midpoint of the diameter class, or its only bound if it has just one (e.g. the open-ended top class).
_LOW = "IF(dbh_min >= 0, dbh_min, NULL)"
_HIGH = "IF(dbh_max >= 0, dbh_max, NULL)"
TRUNK_INCHES_EXPR = (
    f"(double(coalesce({_LOW}, {_HIGH})) + coalesce({_HIGH}, {_LOW})) / 2"
)


def appraisal_expr(
    diameter_in: str,
    rating_pct: str,
    price_per_square_inch: float = PRICE_PER_SQUARE_INCH,
) -> str:
    """Build a SQL expression for a tree's appraised value from expressions for trunk diameter and species rating."""
    return f"{literal(float(price_per_square_inch))} * pi() * pow(({diameter_in}) / 2, 2) * {rating_pct} / 100"


def get_species_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``rating_pct`` from the latest entry for each exact ``name_botanical``, or null if its group is invalid."""
    rating_expr = f"IF(rating_group > 0, get(array({literals(PERCENT_BY_GROUP)}), rating_group - 1), NULL) AS rating_pct"
    latest_ratings = keep_last(
        ratings.where("botanical_name <> ''"), ["botanical_name"], ["row_no"]
    )
    return latest_ratings.selectExpr("botanical_name AS name_botanical", rating_expr)


def find_fellings(inventory: DataFrame, updates: DataFrame) -> DataFrame:
    """Find updates that change a standing tree to a stump or vacant site, with the tree's previous name and diameter.

    A delete only removes a record, so neither it nor the next update counts as a felling. A replanted site can be
    felled again.
    """
    columns = ["name_botanical", "dbh_min", "dbh_max"]
    states = build_edited_tree_states(inventory, updates, columns)
    was_standing = (
        f"NOT before.is_deleted AND NOT {is_empty_site_expr('before.name_botanical')}"
    )
    return (
        states.scan(previous={"before": f"struct(is_deleted, {', '.join(columns)})"})
        .rows.where(f"{is_empty_site_expr()} AND {was_standing}")
        .selectExpr(
            "tree_id",
            "update_id",
            "modified_at AS felled_at",
            *(f"before.{name}" for name in columns),
        )
    )


def price_fellings(
    inventory: DataFrame,
    updates: DataFrame,
    ratings: DataFrame,
    price_per_square_inch: float = PRICE_PER_SQUARE_INCH,
) -> DataFrame:
    """Return one row per felling with its ``compensation``, which is null if the diameter or rating is missing."""
    rated_fellings = join_dimension(
        find_fellings(inventory, updates),
        get_species_ratings(ratings),
        ["name_botanical"],
    ).selectExpr(
        "tree_id",
        "update_id",
        "felled_at",
        "name_botanical",
        f"{TRUNK_INCHES_EXPR} AS diameter_in",
        "rating_pct",
    )
    return rated_fellings.selectExpr(
        "*",
        f"{appraisal_expr('diameter_in', 'rating_pct', price_per_square_inch)} AS compensation",
    )


def mitigation_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compensation for each tree reported as felled, from its trunk diameter and species rating."""
    return price_fellings(
        *(load(spark, data_dir, table) for table in (INVENTORY, UPDATES, RATINGS))
    )
