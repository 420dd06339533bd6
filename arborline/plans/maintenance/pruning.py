"""Pruning reports: layer reconciliation, annual workload and cycle forecasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literal, literals
from arborline.functions.text import strip_whitespace
from arborline.operators.keyed import aggregate, keep_last, join_dimension
from arborline.plans.inventory.trees import standing_trees, with_heritage_flag
from arborline.plans.spatial.schedules import (
    FISCAL_YEARS,
    FiscalYears,
    Layers,
    TreeSchedules,
    load_layers,
    get_pruning_years,
)
from arborline.plans.spatial.segments import (
    line_features,
    match_segments,
    build_segment_index,
)
from arborline.schemas import HERITAGE, INVENTORY, PLANTING, PRUNING
from arborline.sources.tables import load

# The city's pruning calendar: maps each fiscal year to the phases of the 1-, 2-, 3- and 5-year cycles that are due.
CYCLE_CALENDAR: Mapping[str, Sequence[str]] = {
    "2019-2020": ("1", "2a", "3a", "5b"),
    "2020-2021": ("1", "2b", "3b", "5c"),
    "2021-2022": ("1", "2a", "3c", "5d"),
    "2022-2023": ("1", "2b", "3a", "5e"),
    "2023-2024": ("1", "2a", "3b", "5a"),
    "2024-2025": ("1", "2b", "3c", "5b"),
}


def reconcile_layers(
    planting: DataFrame, pruning: DataFrame, fiscal_years: FiscalYears = FISCAL_YEARS
) -> DataFrame:
    """Return the feature counts, listing counts and status for each segment ID in either layer.

    ``row_factor`` is the join fan-out: the number of rows the release contains for each tree on the segment.
    """
    feature_counts = aggregate(
        line_features(planting),
        ["segment"],
        "count_if(layer = 'street') AS n_street",
        "count_if(layer = 'median') AS n_median",
    )
    # One count column per fiscal year, e.g. '2017-2018' becomes n_1718.
    year_columns = [f"n_{year[2:4]}{year[-2:]}" for year in fiscal_years]
    count_exprs = {
        name: f"coalesce(n_listings[{index}], 0)"
        for index, name in enumerate(year_columns)
    }
    status_expr = "IF(n_street IS NULL, 'no_geometry', IF(n_listings IS NULL, 'unscheduled', 'scheduled'))"
    n_layers_expr = "coalesce(bigint(n_street > 0) + bigint(n_median > 0), 0)"
    fanout_factors = [
        n_layers_expr,
        *(f"greatest({count_expr}, 1)" for count_expr in count_exprs.values()),
    ]
    return feature_counts.join(
        get_pruning_years(pruning, fiscal_years), "segment", "full"
    ).selectExpr(
        "segment",
        "coalesce(n_street, 0) AS n_street",
        "coalesce(n_median, 0) AS n_median",
        *(f"{count_expr} AS {name}" for name, count_expr in count_exprs.items()),
        f"{status_expr} AS status",
        f"{' * '.join(fanout_factors)} AS row_factor",
    )


def compute_workload(
    inventory: DataFrame, heritage: DataFrame, layers: Layers
) -> DataFrame:
    """Aggregate standing trees, segments, heritage trees and trunk inches by pruning year and zone.

    Null years and null zones form their own groups.
    """
    trees = with_heritage_flag(standing_trees(inventory), heritage)
    return aggregate(
        TreeSchedules(layers).attach(trees, drawn_from=inventory),
        ["pruning_year", "pruning_zone"],
        "count(*) AS n_trees",
        "count(DISTINCT segment) AS n_segments",
        "count_if(heritage) AS n_heritage",
        "coalesce(sum(dbh_min), 0) AS trunk_inches",
        "count_if(dbh_min IS NULL) AS n_unmeasured",
    )


def forecast_pruning_cycles(
    inventory: DataFrame,
    planting: DataFrame,
    pruning: DataFrame,
    calendar: Mapping[str, Sequence[str]] = CYCLE_CALENDAR,
) -> DataFrame:
    """Count segments and standing trees per calendar entry, using the last valid cycle listed for each segment."""
    known_cycles = literals(
        sorted({cycle for cycles in calendar.values() for cycle in cycles})
    )
    listings = pruning.selectExpr(
        "segment",
        "source_layer",
        "feature_no",
        f"lower({strip_whitespace('cycle_no')}) AS cycle_no",
    )
    valid_listings = listings.where(
        f"segment IS NOT NULL AND cycle_no IN ({known_cycles})"
    )
    tree_counts = aggregate(
        match_segments(standing_trees(inventory), build_segment_index(planting)),
        ["segment"],
        "count(*) AS n",
    )
    segments = join_dimension(
        keep_last(valid_listings, ["segment"], ["source_layer", "feature_no"]),
        tree_counts,
        ["segment"],
    )
    cycle_totals = aggregate(
        segments, ["cycle_no"], "count(*) AS n_segments", "sum(n) AS n_trees"
    )
    values_sql = ", ".join(
        f"({literal(year)}, {literal(cycle)})"
        for year, cycles in calendar.items()
        for cycle in cycles
    )
    due_cycles = inventory.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS due(fiscal_year, cycle_no)"
    )
    return join_dimension(due_cycles, cycle_totals, ["cycle_no"]).fillna(0)


def pruning_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unscheduled segments, listings with no matching segment, and IDs that duplicate rows in the release."""
    return reconcile_layers(
        load(spark, data_dir, PLANTING), load(spark, data_dir, PRUNING)
    )


def pruning_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pruning workload per fiscal year and zone, counting each tree once."""
    return compute_workload(
        load(spark, data_dir, INVENTORY),
        load(spark, data_dir, HERITAGE),
        load_layers(spark, data_dir),
    )


def pruning_cycle_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of segments and trees due for pruning in each of six fiscal years."""
    return forecast_pruning_cycles(
        *(load(spark, data_dir, table) for table in (INVENTORY, PLANTING, PRUNING))
    )
