"""A square grid index that turns a spatial proximity join into an equi-join on the point's cell.

A geometry is indexed in every cell it may affect. One that would span too many cells is indexed on a coarser grid
instead, whose cells are ``2 ** shift`` times as wide, and is later refined only into the fine cells that contain
a point. Refinement proceeds one level at a time and prunes the cells that the geometry no longer affects, so the
cost of an edge with an outlier vertex scales with the occupied cells along it, not all those in its bounding box.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from arborline.functions import geometry
from arborline.functions.sql import literal, literals
from arborline.operators.keyed import join_dimension, union_all
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet

SHIFT_STEP = 3
MAX_SHIFT = 63
MAX_CELLS_PER_EDGE = 16
# The levels through which coarse entries are refined. Few cells at the first level contain any points.
REFINEMENT_SHIFTS = (9, 6, 3, 0)
ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]


def cell(coordinate: str, size: float, shift: str = "0") -> str:
    """Return SQL for the index of the cell containing ``coordinate`` along one axis."""
    return f"shiftright(floor(({coordinate}) / {literal(size)}), {shift})"


def grid_shift_expr(extent: str, size: float, max_cells: int) -> str:
    """Return SQL for the shift of the finest grid on which ``extent`` is at most ``max_cells`` cells long."""
    steps = f"ceil(log2(greatest(({extent}) / {literal(size * max_cells)}, 1)) / {SHIFT_STEP})"
    return f"CAST(least({steps}, {MAX_SHIFT // SHIFT_STEP}) * {SHIFT_STEP} AS int)"


def explode_covered_cells(boxes: DataFrame, size: float) -> DataFrame:
    """Explode each bounding box into one row per cell (``cell_x``, ``cell_y``) it intersects at its ``shift``."""
    for axis in "xy":
        first = cell(f"min_{axis}", size, "shift")
        last = cell(f"max_{axis}", size, "shift")
        boxes = boxes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    return boxes


def explode_edges(lines: DataFrame, parts_column: str) -> DataFrame:
    """Explode each geometry into one row per edge, replacing ``parts_column`` with the ``ENDPOINT_COLUMNS``."""
    # Start at the endpoint nearer the origin: measuring from a distant outlier would lose all precision.
    oriented_edge = "IF(abs(e.x1) + abs(e.y1) <= abs(e.x2) + abs(e.y2), e, reversed)"
    other_columns = lines.drop(parts_column).columns
    return (
        lines.selectExpr(
            *other_columns, f"explode({geometry.edges(parts_column)}) AS e"
        )
        .selectExpr(
            "*", "struct(e.x2 AS x1, e.y2 AS y1, e.x1 AS x2, e.y1 AS y2) AS reversed"
        )
        .selectExpr(*other_columns, f"inline(array({oriented_edge}))")
    )


@dataclass(frozen=True)
class GridIndex:
    """A spatial index of materialized entries keyed by ``shift``, ``cell_x`` and ``cell_y``.

    ``coarse_shifts`` lists the coarser grid levels that the entries use.
    """

    entries: DataFrame
    size: float
    coarse_shifts: list[int]
    # Takes entries just refined into a smaller cell and prunes them to what is relevant to that cell.
    narrow: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_edges(cls, edges: DataFrame, size: float, buffer: float = 0.0) -> GridIndex:
        """Index each edge, given by its ``ENDPOINT_COLUMNS``, in the cells within distance ``buffer`` of it."""
        boxes = edges.selectExpr(
            "*",
            *(
                f"least({axis}1, {axis}2) - {literal(buffer)} AS min_{axis}"
                for axis in "xy"
            ),
            *(
                f"greatest({axis}1, {axis}2) + {literal(buffer)} AS max_{axis}"
                for axis in "xy"
            ),
        )
        shift = grid_shift_expr(
            "greatest(max_x - min_x, max_y - min_y)", size, MAX_CELLS_PER_EDGE
        )
        covered_cells = explode_covered_cells(
            boxes.selectExpr("*", f"{shift} AS shift"), size
        )
        width = f"{literal(size)} * pow(2, shift)"
        centre_distance = geometry.distance_to_edge(
            *(f"((cell_{axis} + 0.5D) * {width})" for axis in "xy")
        )
        is_near = f"{centre_distance} <= {literal(buffer)} + 0.75D * {width}"
        entries = covered_cells.select(*edges.columns, "shift", "cell_x", "cell_y")
        return cls.store(entries, size, lambda df: df.where(is_near))

    @classmethod
    def store(
        cls, entries: DataFrame, size: float, narrow: Callable[[DataFrame], DataFrame]
    ) -> GridIndex:
        table = materialize_as_parquet(entries, "shift")
        # Safe to collect: at most MAX_SHIFT rows, and usually none.
        shifts = table.where("shift > 0").select("shift").distinct().collect()
        return cls(table, size, [row.shift for row in shifts], narrow)

    def locate(self, points: DataFrame, x: str, y: str) -> DataFrame:
        """Add each point's coordinates as ``_x`` and ``_y`` and its cell as ``_cell_x`` and ``_cell_y``."""
        with_coords = points.selectExpr("*", f"{x} AS _x", f"{y} AS _y")
        return with_coords.selectExpr(
            "*",
            f"{cell('_x', self.size)} AS _cell_x",
            f"{cell('_y', self.size)} AS _cell_y",
        )

    def fine_entries(self, located: DataFrame) -> DataFrame:
        """Return the entries at the finest level, refining coarse ones only into cells where ``located`` has points."""
        if not self.coarse_shifts:
            return self.entries.drop("shift")
        occupied_cells = checkpoint_eagerly(
            located.select("_cell_x", "_cell_y").distinct()
        )
        coarsest, refined = max(self.coarse_shifts), []
        for parent_level, level in itertools.pairwise(
            [coarsest, *(level for level in REFINEMENT_SHIFTS if level < coarsest)]
        ):
            shifts = sorted(
                {
                    parent_level,
                    *(
                        shift
                        for shift in self.coarse_shifts
                        if level < shift < parent_level
                    ),
                }
            )
            entries = union_all(
                [self.entries.where(f"shift IN ({literals(shifts)})"), *refined]
            )
            cells = occupied_cells.selectExpr(
                *(f"shiftright(_cell_{axis}, {level}) AS _cell_{axis}" for axis in "xy")
            )
            parents = (
                cells.distinct()
                .selectExpr("*", f"explode(array({literals(shifts)})) AS shift")
                .selectExpr(
                    "*",
                    *(
                        f"shiftright(_cell_{axis}, shift - {level}) AS cell_{axis}"
                        for axis in "xy"
                    ),
                )
            )
            child_entries = (
                join_dimension(parents, entries, ["shift", "cell_x", "cell_y"], "inner")
                .drop("shift", "cell_x", "cell_y")
                .withColumnsRenamed({"_cell_x": "cell_x", "_cell_y": "cell_y"})
            )
            refined = [self.narrow(child_entries.selectExpr("*", f"{level} AS shift"))]
        return union_all([self.entries.where("shift = 0"), *refined]).drop("shift")


CELL_JOIN_CONDITION = "_cell_x = cell_x AND _cell_y = cell_y"
