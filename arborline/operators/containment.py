"""Point-in-polygon join using the even-odd rule, treating boundaries as outside.

Polygons are decomposed into :mod:`quadtree covers <arborline.operators.quadtree>`, and points are joined on their cell.
A point is tested against only a few edges regardless of polygon complexity, and against none in interior cells.

The cover of a very large polygon, such as one with an outlier vertex, stops at coarse cells. A join refines it only
into cells that contain points, so its cost scales with the occupied cells that its boundary crosses or encloses.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborline.operators.grid import CELL_JOIN_CONDITION, GridIndex
from arborline.operators.quadtree import (
    CELL_COLUMNS,
    build_quadtree_cover,
    narrowed,
    strictly_contains_expr,
)


@dataclass(frozen=True)
class PolygonIndex:
    """A grid-based spatial index of polygons, reusable across point-in-polygon joins."""

    grid: GridIndex
    attributes: Sequence[str]

    @classmethod
    def build(cls, polygons: DataFrame, cell_size: float) -> PolygonIndex:
        """Index ``polygons`` by their closed ``rings``. All other columns become attributes that a join adds."""
        attributes = polygons.drop("rings").columns
        # Index normal-sized polygons entirely in fine cells, so that a join does not need to scan the points first.
        leaves = build_quadtree_cover(polygons, cell_size).selectExpr(
            "*", "IF(_finest = 0, shift, 0) AS _levels"
        )
        for axis in "xy":
            first_cell = f"shiftleft(cell_{axis}, _levels)"
            child_cells = F.expr(
                f"sequence({first_cell}, {first_cell} + (shiftleft(1, _levels) - 1))"
            )
            leaves = leaves.withColumn(f"cell_{axis}", F.explode(child_cells))
        entries = leaves.selectExpr(
            *attributes, "shift - _levels AS shift", *CELL_COLUMNS[1:]
        )
        return cls(
            GridIndex.store(entries, cell_size, partial(narrowed, size=cell_size)),
            attributes,
        )

    def where(self, condition: str) -> PolygonIndex:
        """Return an index of the polygons whose attributes satisfy ``condition``."""
        entries = self.grid.entries.where(condition)
        shifts = [
            shift
            for shift in self.grid.coarse_shifts
            if not entries.where(f"shift = {shift}").isEmpty()
        ]
        return replace(
            self, grid=replace(self.grid, entries=entries, coarse_shifts=shifts)
        )

    def union(self, other: PolygonIndex) -> PolygonIndex:
        """Return the union of two indexes, which must have the same cell size and attributes."""
        entries = self.grid.entries.unionByName(other.grid.entries)
        shifts = sorted({*self.grid.coarse_shifts, *other.grid.coarse_shifts})
        return replace(
            self, grid=replace(self.grid, entries=entries, coarse_shifts=shifts)
        )

    def join(self, points: DataFrame, x: str, y: str, how: str = "left") -> DataFrame:
        """Join each point to every polygon that strictly contains it. ``how`` is 'left', 'inner' or 'left_semi'."""
        located = self.grid.locate(points, x, y)
        is_inside = F.expr(
            f"{CELL_JOIN_CONDITION} AND {strictly_contains_expr('_x', '_y')}"
        )
        joined = located.join(self.grid.fine_entries(located), is_inside, how)
        return joined.selectExpr(
            *points.columns, *(() if how == "left_semi" else self.attributes)
        )
