"""Stored snapshots of the map layers, and change detection for the trees affected between two snapshots.

A tree's schedule depends on the layers only through three derived tables: the segment selected for each geohash cell,
each segment's plans and pruning year, and the distinct zone shapes. Snapshots are compared on those tables, so
renumbered features, edits superseded by another feature, and vertices that move within their cell affect no trees.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborline.functions.geohash import (
    BITS_PER_CHARACTER,
    PRECISION,
    geohash_prefix,
    geohash_code,
)
from arborline.operators.containment import PolygonIndex
from arborline.operators.keyed import aggregate, join_dimension, union_all
from arborline.operators.prefix_join import PrefixIndex
from arborline.plans.spatial.schedules import (
    SCHEDULE_FIELDS,
    Layers,
    get_pruning_listings,
    get_planting_plans,
    get_pruning_years,
)
from arborline.plans.spatial.segments import (
    line_features,
    get_latest_segment_per_prefix,
)
from arborline.plans.spatial.zones import (
    build_polygon_index,
    sound_zones,
    join_containing_zones,
)
from arborline.scratch import materialize_as_parquet
from arborline.session import run_concurrently
from arborline.sinks.tables import read_output, write_tables
from arborline.storage import Location

# Columns of an inventory row that are known before the spatial join. `layer` is the layer it is matched against.
SITE_COLUMNS = ("row_no", "tree_id", "layer", "latitude", "longitude")
# Columns of one spatial join result for that row. A release has n_rows identical records per result.
ASSIGNMENT_COLUMNS = (*SCHEDULE_FIELDS, "plan_layer", "match_precision")


@dataclass(frozen=True)
class LayerSnapshot:
    """A snapshot of the layer-derived tables used by the spatial stage."""

    # Every usable feature, with its layer, its segment or zone_id, and a hash of its relevant columns.
    features: DataFrame
    # The selected segment (value) per layer and geohash prefix.
    winners: DataFrame
    # Per segment and plan_layer: the plan, the pruning year, and the fan-out from pruning listings (n_listed).
    schedules: DataFrame
    # The feature count (n_drawn) per pruning_zone and shape.
    zones: DataFrame

    @classmethod
    def write(cls, layers: Layers, folder: Location) -> LayerSnapshot:
        """Write a snapshot of ``layers`` to ``folder``, quarantining unusable features in the ``set_aside`` table."""

        def select_with_digest(
            df: DataFrame, layer_expr: str, id_column: str, *content_columns: str
        ) -> DataFrame:
            digest_expr = f"sha2(to_json(struct({', '.join([id_column, *content_columns])})), 256) AS digest"
            return df.selectExpr(
                f"{layer_expr} AS layer", id_column, *content_columns, digest_expr
            )

        plan_columns = ["plant_year", "replace_species", "geom_lines AS geometry"]
        zones = sound_zones(layers.zones)
        features = [
            select_with_digest(
                line_features(layers.planting), "layer", "segment", *plan_columns
            ),
            select_with_digest(
                get_pruning_listings(layers.pruning, layers.fiscal_years),
                "source_layer",
                "segment",
                "fiscal_year",
            ),
            select_with_digest(zones, "'zones'", "zone_id", "geom_rings AS geometry"),
        ]
        pruning_years = get_pruning_years(layers.pruning, layers.fiscal_years)
        n_listed_expr = "coalesce(aggregate(n_listings, 1L, (product, n) -> product * greatest(n, 1)), 1) AS n_listed"
        schedules = join_dimension(
            get_planting_plans(layers.planting), pruning_years, ["segment"]
        ).selectExpr("*", n_listed_expr)
        tables = {
            "features": union_all(features),
            "winners": get_latest_segment_per_prefix(layers.planting),
            "schedules": schedules.drop("n_listings"),
            "zones": aggregate(
                zones, ["zone_id AS pruning_zone", "geom_rings"], "count(*) AS n_drawn"
            ),
            "set_aside": layers.set_aside(),
        }
        write_tables(folder, tables)
        return cls.read(layers.planting.sparkSession, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: Location) -> LayerSnapshot:
        return cls(*(read_output(spark, folder / table.name) for table in fields(cls)))

    def assign(self, sites: DataFrame, diff: SnapshotDiff | None = None) -> DataFrame:
        """Join ``sites`` to this snapshot, returning ``n_rows`` per distinct ``SITE_COLUMNS`` and ``ASSIGNMENT_COLUMNS``.

        If the ``diff`` from the previous snapshot is given, the zones it has already indexed are not indexed again.
        """
        segment_index, zone_index = run_concurrently(
            sites.sparkSession,
            lambda: PrefixIndex.build(self.winners, ["layer"]),
            lambda: diff.new_zones() if diff else build_polygon_index(self.zones),
        )
        prefix_matches = segment_index.longest(
            sites.selectExpr(*SITE_COLUMNS, f"{geohash_code()} AS code")
        )
        matched = prefix_matches.selectExpr(
            *SITE_COLUMNS, "found.value AS segment", "found.length AS match_precision"
        )
        assigned = join_containing_zones(
            join_dimension(matched, self.schedules, ["segment"]), zone_index
        )
        return aggregate(
            assigned,
            [*SITE_COLUMNS, *ASSIGNMENT_COLUMNS],
            "sum(coalesce(n_listed, 1) * coalesce(n_drawn, 1)) AS n_rows",
        )


def _aggregate_counts(
    before: DataFrame, after: DataFrame, keys: list[str], count_expr: str
) -> DataFrame:
    combined = before.selectExpr(
        *keys, f"{count_expr} AS n_before", "0L AS n_after"
    ).union(after.selectExpr(*keys, "0L", count_expr))
    return aggregate(
        combined, keys, "sum(n_before) AS n_before", "sum(n_after) AS n_after"
    )


def compare_counts(
    before: DataFrame, after: DataFrame, keys: list[str], count_expr: str = "1L"
) -> DataFrame:
    """Return the ``keys`` whose summed ``count_expr`` differs between two tables, with ``n_before`` and ``n_after``."""
    return _aggregate_counts(before, after, keys, count_expr).where(
        "n_before <> n_after"
    )


def feature_changes(old: LayerSnapshot, new: LayerSnapshot) -> DataFrame:
    """Return the added and removed features per layer. An edit counts as one removal and one addition."""
    feature_keys = ["layer", "segment", "zone_id", "digest"]
    return compare_counts(old.features, new.features, feature_keys).selectExpr(
        *feature_keys,
        "greatest(n_after - n_before, 0) AS n_added",
        "greatest(n_before - n_after, 0) AS n_removed",
    )


@dataclass(frozen=True)
class SnapshotDiff:
    """The geohash cells, segments and zone shapes that differ between two snapshots."""

    cells: DataFrame
    segments: DataFrame
    # Changed shapes, each with its pruning_zone and the new snapshot's n_drawn (0 for a deleted shape).
    zones: PolygonIndex
    # The rows of LayerSnapshot.zones that are the same in both snapshots.
    kept_zones: DataFrame

    @classmethod
    def between(cls, old: LayerSnapshot, new: LayerSnapshot) -> SnapshotDiff:
        def get_changed_keys(table: str, *columns: str) -> DataFrame:
            before = getattr(old, table)
            after = getattr(new, table)
            return (
                compare_counts(before, after, after.columns).select(*columns).distinct()
            )

        # Materialise these so that Spark has size statistics and can broadcast them when they are small enough.
        cells, segments, shape_counts = run_concurrently(
            new.winners.sparkSession,
            lambda: materialize_as_parquet(
                get_changed_keys("winners", "layer", "prefix")
            ),
            lambda: materialize_as_parquet(get_changed_keys("schedules", "segment")),
            lambda: materialize_as_parquet(
                _aggregate_counts(
                    old.zones, new.zones, ["pruning_zone", "geom_rings"], "n_drawn"
                )
            ),
        )
        zone_columns = ["pruning_zone", "geom_rings", "n_after AS n_drawn"]
        changed_zones = build_polygon_index(
            shape_counts.where("n_before <> n_after").selectExpr(*zone_columns)
        )
        return cls(
            cells,
            segments,
            changed_zones,
            shape_counts.where("n_before = n_after").selectExpr(*zone_columns),
        )

    def new_zones(self) -> PolygonIndex:
        """Return the polygon index of all zones in the new snapshot."""
        return build_polygon_index(self.kept_zones).union(
            self.zones.where("n_drawn > 0")
        )

    def affected(self, assignments: DataFrame) -> DataFrame:
        """Return the rows of the old snapshot's :meth:`LayerSnapshot.assign` output that may be stale in the new one.

        A prefix match of length n stays valid unless the segment of the tree's length-n cell was removed or replaced,
        or its length n + 1 cell gained a segment (which any longer match implies). Changes to coarser cells are ignored.

        Each check sees only the rows that earlier checks did not match, so no row is returned twice. A check's semi
        join and anti join reuse one shuffle, as long as both require the same columns and filters.
        """
        affected_by_segment = join_dimension(
            assignments, self.segments, ["segment"], "left_semi"
        )
        remaining = join_dimension(assignments, self.segments, ["segment"], "left_anti")

        # Key each changed cell by both its own prefix and its parent's, so that one join checks both lengths.
        join_key_expr = f"explode(array(prefix, shiftright(prefix, {BITS_PER_CHARACTER}))) AS listed_under"
        cells = self.cells.selectExpr("layer AS cell_layer", "prefix", join_key_expr)
        length_expr = "coalesce(match_precision, 0)"
        matched_prefix = geohash_prefix("code", length_expr)
        child_prefix = geohash_prefix("code", f"least({length_expr} + 1, {PRECISION})")
        join_condition = F.expr(
            f"{matched_prefix} <=> listed_under AND layer <=> cell_layer AND prefix IN ({matched_prefix}, {child_prefix})"
        )
        geohashed = remaining.selectExpr("*", f"{geohash_code()} AS code")
        affected_by_cell = geohashed.join(cells, join_condition, "left_semi").drop(
            "code"
        )
        remaining = geohashed.join(cells, join_condition, "left_anti").drop("code")

        # Block pushdown of the zone join's filter into the joins above, which would prevent reuse of their shuffles.
        other_columns = remaining.drop("latitude", "longitude").columns
        remaining = remaining.selectExpr(
            *other_columns, "inline(array(struct(latitude, longitude)))"
        )
        return union_all(
            [
                affected_by_segment,
                affected_by_cell,
                join_containing_zones(remaining, self.zones, "left_semi"),
            ]
        )
