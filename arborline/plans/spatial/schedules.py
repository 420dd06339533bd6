"""Spatial enrichment: assign each tree a segment, planting plan, pruning year and zone.

Segment ids are not unique in the source layers, and zones overlap. The release keeps every combination, so a
tree may have multiple rows (:class:`ReleaseSchedules`). Planning needs one row per tree (:class:`TreeSchedules`).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from arborline.functions.sql import literal, literals
from arborline.operators.containment import PolygonIndex
from arborline.operators.keyed import aggregate, keep_first, join_dimension
from arborline.plans.inventory.trees import get_current_trees
from arborline.plans.spatial.segments import (
    line_features,
    match_segments,
    build_segment_index,
    find_invalid_features,
)
from arborline.plans.spatial.zones import (
    highest_zone_index,
    lowest_zone_index,
    find_invalid_zones,
    with_lowest_zone,
    join_containing_zones,
    zone_index,
)
from arborline.schemas import INVENTORY, PLANTING, PRUNING, ZONES
from arborline.scratch import new_scratch_folder, materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sinks.tables import write_table
from arborline.sources.tables import load, require_columns

FiscalYears = Mapping[str, Sequence[str]]

# Maps each fiscal year to the pruning layers that list its segments. Must be in chronological order.
FISCAL_YEARS: FiscalYears = {
    "2017-2018": ("pruning1718_streets", "pruning1718_medians"),
    "2018-2019": ("pruning1819_streets", "pruning1819_medians"),
    "2019-2020": ("pruning1920_streets", "pruning1920_medians"),
}
SCHEDULE_FIELDS = (
    "segment",
    "planting_year",
    "replacement_species",
    "pruning_year",
    "pruning_zone",
)


@dataclass(frozen=True)
class Layers:
    """The three input map layers of the spatial stage."""

    planting: DataFrame
    pruning: DataFrame
    zones: DataFrame
    fiscal_years: FiscalYears = field(default_factory=lambda: FISCAL_YEARS)

    def __post_init__(self) -> None:
        plan_columns = [
            "feature_no",
            "layer",
            "segment",
            "plant_year",
            "replace_species",
            "geom_type",
            "geom_lines",
        ]
        require_columns(self.planting, plan_columns, "the planting layer")
        require_columns(self.pruning, ["source_layer", "segment"], "the pruning layer")
        require_columns(self.zones, ZONES.columns, "the zone layer")

    def set_aside(self) -> DataFrame:
        """Return the invalid planting and zone features to quarantine, with their ``source`` and ``reason``."""
        invalid_planting = find_invalid_features(self.planting).selectExpr(
            "'planting' AS source", "*"
        )
        return invalid_planting.unionByName(
            find_invalid_zones(self.zones).selectExpr("'zones' AS source", "*")
        )


def load_layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(
        *(load(spark, data_dir, table) for table in (PLANTING, PRUNING, ZONES))
    )


def get_planting_plans(planting: DataFrame) -> DataFrame:
    """Return one plan per ``plan_layer`` and ``segment``, taken from its first feature even if values are missing."""
    return keep_first(
        line_features(planting), ["layer", "segment"], ["feature_no"]
    ).selectExpr(
        "segment",
        "layer AS plan_layer",
        "try_cast(plant_year AS int) AS planting_year",
        "replace_species AS replacement_species",
    )


def get_pruning_listings(
    pruning: DataFrame, fiscal_years: FiscalYears = FISCAL_YEARS
) -> DataFrame:
    """Return the pruning rows that have a segment id and belong to a configured layer, with their ``fiscal_year``."""
    year_exprs = ", ".join(
        f"IF(source_layer IN ({literals(layers)}), {literal(year)}, NULL)"
        for year, layers in fiscal_years.items()
    )
    all_layers = literals(layer for layers in fiscal_years.values() for layer in layers)
    listings = pruning.where(f"segment IS NOT NULL AND source_layer IN ({all_layers})")
    return listings.selectExpr(
        "*", f"explode(array({year_exprs})) AS fiscal_year"
    ).where("fiscal_year IS NOT NULL")


def get_pruning_years(
    pruning: DataFrame, fiscal_years: FiscalYears = FISCAL_YEARS
) -> DataFrame:
    """Return each listed ``segment`` with its earliest ``pruning_year`` and ``n_listings``, an array of counts per year."""
    count_exprs = {
        year: f"count_if(fiscal_year = {literal(year)})" for year in fiscal_years
    }
    when_clauses = " ".join(
        f"WHEN {count_expr} > 0 THEN {literal(year)}"
        for year, count_expr in count_exprs.items()
    )
    return aggregate(
        get_pruning_listings(pruning, fiscal_years),
        ["segment"],
        f"CASE {when_clauses} END AS pruning_year",
        f"array({', '.join(count_exprs.values())}) AS n_listings",
    )


def explode_by_listing_counts(
    df: DataFrame, fiscal_years: FiscalYears = FISCAL_YEARS
) -> DataFrame:
    """Reproduce the fan-out of left joining each year's raw listings, but after the shuffle, using ``n_listings``."""
    for year_index in range(len(fiscal_years)):
        df = df.selectExpr(
            "*", f"explode(sequence(1, greatest(n_listings[{year_index}], 1))) AS copy"
        ).drop("copy")
    return df.drop("n_listings")


class _IndexedLayers:
    """Base class that builds and materializes the indexes of the three layers once, concurrently."""

    def __init__(
        self, layers: Layers, build_zone_index: Callable[[DataFrame], PolygonIndex]
    ) -> None:
        pruning_years = get_pruning_years(layers.pruning, layers.fiscal_years)
        self._fiscal_years = layers.fiscal_years
        self._segments, self._schedules, self._zones = run_concurrently(
            layers.planting.sparkSession,
            lambda: build_segment_index(layers.planting),
            lambda: materialize_as_parquet(
                join_dimension(
                    get_planting_plans(layers.planting), pruning_years, ["segment"]
                )
            ),
            lambda: build_zone_index(layers.zones),
        )

    def _every_plan_and_zone(self, trees: DataFrame, key: Sequence[str]) -> DataFrame:
        """Join all matching plans and zones using only the key and location columns, then join back to the full rows."""
        positions = trees.select(*key, "latitude", "longitude", "location_description")
        matches = join_containing_zones(
            join_dimension(
                match_segments(positions, self._segments), self._schedules, ["segment"]
            ),
            self._zones,
        )
        return join_dimension(
            trees,
            matches.select(*key, *SCHEDULE_FIELDS, "plan_layer", "n_listings"),
            key,
            "inner",
        )


class ReleaseSchedules(_IndexedLayers):
    """Expands each record to one row per combination of plan, pruning listings and containing zone."""

    def __init__(self, layers: Layers) -> None:
        super().__init__(layers, zone_index)

    def attach(self, trees: DataFrame, key: Sequence[str] = ("row_no",)) -> DataFrame:
        """Add the schedule fields, plus ``plan_layer`` to distinguish duplicates. ``trees`` must be unique on ``key``."""
        exploded_df = explode_by_listing_counts(
            self._every_plan_and_zone(trees, key), self._fiscal_years
        )
        return exploded_df.selectExpr(*trees.columns, *SCHEDULE_FIELDS, "plan_layer")


class DocumentSchedules(_IndexedLayers):
    """Like :class:`ReleaseSchedules`, but skips duplicate rows that could never be selected as a tree's document."""

    def __init__(self, layers: Layers) -> None:
        super().__init__(layers, highest_zone_index)

    def attach(self, trees: DataFrame, key: Sequence[str] = ("row_no",)) -> DataFrame:
        return self._every_plan_and_zone(trees, key).selectExpr(
            *trees.columns, *SCHEDULE_FIELDS, "plan_layer"
        )


class TreeSchedules(_IndexedLayers):
    """Produces one row per tree, with the plan from its own layer, its earliest pruning year and its lowest zone id."""

    def __init__(self, layers: Layers) -> None:
        super().__init__(layers, lowest_zone_index)

    def attach(
        self,
        trees: DataFrame,
        key: str = "tree_id",
        drawn_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``layer`` and the schedule fields. ``trees`` must be unique on ``key``.

        Pass the source table of ``trees`` as ``drawn_from`` to avoid computing ``trees`` twice.
        """
        plans = self._schedules.withColumnRenamed("plan_layer", "layer")
        trees_with_zone = with_lowest_zone(
            match_segments(trees, self._segments, drawn_from), self._zones, [key]
        )
        # Join the plans last, so that the shuffle needs no coordinates and co-locates each segment's trees.
        return join_dimension(trees_with_zone, plans, ["layer", "segment"]).selectExpr(
            *trees.columns, "layer", *SCHEDULE_FIELDS
        )


def tree_planting_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inventory record to its segment's planting plan, giving two rows if both layers use the segment id."""
    planting = load(spark, data_dir, PLANTING)
    matched_df = match_segments(
        load(spark, data_dir, INVENTORY), build_segment_index(planting)
    )
    return join_dimension(
        matched_df.select("row_no", "tree_id", "segment"),
        get_planting_plans(planting),
        ["segment"],
    )


def tree_pruning_year(
    spark: SparkSession, data_dir: str, fiscal_years: FiscalYears = FISCAL_YEARS
) -> DataFrame:
    """Join each inventory record to its segment's earliest pruning year, with the same duplicates as the release."""
    matched_df = match_segments(
        load(spark, data_dir, INVENTORY),
        build_segment_index(load(spark, data_dir, PLANTING)),
    )
    pruning_years = get_pruning_years(load(spark, data_dir, PRUNING), fiscal_years)
    return explode_by_listing_counts(
        join_dimension(
            matched_df.select("row_no", "tree_id", "segment"),
            pruning_years,
            ["segment"],
        ),
        fiscal_years,
    )


def tree_schedule_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with exactly one maintenance record per tree."""
    schedules = TreeSchedules(load_layers(spark, data_dir)).attach(
        get_current_trees(load(spark, data_dir, INVENTORY))
    )
    return write_table(
        schedules.select("tree_id", "layer", *SCHEDULE_FIELDS),
        new_scratch_folder(spark, "schedule"),
    )
