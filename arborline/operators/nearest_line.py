"""Spatial join of each point to the nearest line within a radius, measured to the closest point on the line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborline.functions import geometry
from arborline.functions.sql import literal
from arborline.operators.grid import (
    ENDPOINT_COLUMNS,
    CELL_JOIN_CONDITION,
    GridIndex,
    explode_edges,
)
from arborline.operators.keyed import aggregate, keep_first


@dataclass(frozen=True)
class LineIndex:
    """Spatial index that assigns each line edge to the grid cells within ``radius`` of it."""

    grid: GridIndex
    keys: Sequence[str]
    radius: float

    @classmethod
    def build(cls, lines: DataFrame, keys: Sequence[str], radius: float) -> LineIndex:
        """Index ``lines``, which has the join ``keys``, the geometry ``parts`` and an orderable ``line``."""
        # Deduplicate edges so that duplicates add no join cost. Only the lowest line can win the tie-break.
        edges = keep_first(
            explode_edges(lines.select(*keys, "line", "parts"), "parts"),
            [*keys, *ENDPOINT_COLUMNS],
            ["line"],
        )
        aliased_edges = edges.selectExpr(
            *(f"{key} AS _line_{key}" for key in keys), "line", *ENDPOINT_COLUMNS
        )
        return cls(
            GridIndex.of_edges(aliased_edges, 2.0 * radius, radius), keys, radius
        )

    def nearest(self, points: DataFrame, x: str, y: str, tolerance: float) -> DataFrame:
        """Add the nearest ``line`` and its ``distance`` to distinct rows, or nulls if no line is within the radius.

        Lines within ``tolerance`` of the minimum distance are tied, and the lowest ``line`` is chosen. Finding the
        minimum first and breaking ties second computes distances twice, but shuffles one row per point instead of
        one per candidate.
        """
        located = self.grid.locate(points, x, y)
        entries = self.grid.fine_entries(located)
        distance = geometry.distance_to_edge("_x", "_y")

        def join_nearby_edges(probes: DataFrame, max_distance: str) -> DataFrame:
            key_conditions = [f"{key} = _line_{key}" for key in self.keys]
            bbox_conditions = [
                f"greatest(least({a}1, {a}2) - _{a}, _{a} - greatest({a}1, {a}2)) <= {max_distance}"
                for a in "xy"
            ]
            condition = " AND ".join(
                [
                    CELL_JOIN_CONDITION,
                    *key_conditions,
                    *bbox_conditions,
                    f"{distance} <= {max_distance}",
                ]
            )
            return probes.join(entries, F.expr(condition), "left")

        radius = literal(self.radius)
        tie_threshold_expr = (
            f"least(min({distance}) + {literal(tolerance)}, {radius}) AS _reach"
        )
        # Also grouping by cell would save a shuffle, but would prevent Spark from splitting a skewed cell.
        with_threshold = aggregate(
            join_nearby_edges(located, radius), points.columns, tie_threshold_expr
        )
        tied_candidates = join_nearby_edges(
            self.grid.locate(with_threshold, x, y), "_reach"
        )
        best_match_expr = f"min(struct(line, {distance} AS distance)) AS _best"
        return aggregate(tied_candidates, points.columns, best_match_expr).selectExpr(
            *points.columns, "_best.*"
        )
