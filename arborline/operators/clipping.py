"""Compute the exact length of line edges inside polygons, treating boundaries as outside.

Each edge is split wherever it intersects a polygon boundary. Each resulting segment is entirely inside or outside any
given polygon, so testing its midpoint is sufficient. Edges are only compared with boundaries in the same grid cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborline.functions.geometry import squared_length
from arborline.operators.containment import PolygonIndex
from arborline.operators.grid import (
    ENDPOINT_COLUMNS,
    CELL_JOIN_CONDITION,
    SHIFT_STEP,
    GridIndex,
)
from arborline.operators.keyed import aggregate, union_all
from arborline.scratch import checkpoint_eagerly


def _orientation_expr(line: str, point: str, endpoint: int) -> str:
    """Return SQL for twice the signed area of the triangle formed by one edge and an endpoint of another.

    ``line`` and ``point`` are the column prefixes of the two edges.
    """
    x = f"{point}x{endpoint} - {line}x1"
    y = f"{point}y{endpoint} - {line}y1"
    return f"(({line}x2 - {line}x1) * ({y}) - ({line}y2 - {line}y1) * ({x}))"


def _edge_fraction_expr(endpoint: int) -> str:
    """Return SQL that projects an endpoint of boundary edge ``e`` onto the edge, where 0 is its start and 1 its end."""
    dot_product = f"(e.x{endpoint} - x1) * (x2 - x1) + (e.y{endpoint} - y1) * (y2 - y1)"
    return f"try_divide({dot_product}, {squared_length('x2 - x1', 'y2 - y1')})"


def _join_nearby_boundaries(edges: DataFrame, polygon_grid: GridIndex) -> DataFrame:
    """Join each edge to the boundary ``_edges`` of every ``polygon`` in the cells it passes through."""

    def join_on_cell(entries: DataFrame, grid: GridIndex) -> DataFrame:
        located = entries.withColumnsRenamed({"cell_x": "_cell_x", "cell_y": "_cell_y"})
        return located.join(
            grid.fine_entries(located), F.expr(CELL_JOIN_CONDITION)
        ).select(*ENDPOINT_COLUMNS, "polygon", "_edges")

    edge_grid = GridIndex.of_edges(edges.select(*ENDPOINT_COLUMNS), polygon_grid.size)
    pairs = [join_on_cell(edge_grid.entries.where("shift = 0"), polygon_grid)]
    if edge_grid.coarse_shifts:
        # A very long edge has no fine cells to refine a polygon into, so refine it into the polygon's cells instead.
        long_edges = (
            edge_grid.entries.where("shift > 0").select(*ENDPOINT_COLUMNS).distinct()
        )
        for shift in (
            shift
            for shift in (0, *polygon_grid.coarse_shifts)
            if shift % SHIFT_STEP == 0
        ):
            boundary_cells = polygon_grid.entries.where(
                f"shift = {shift} AND size(_edges) > 0"
            )
            pairs.append(
                join_on_cell(
                    boundary_cells,
                    GridIndex.of_edges(long_edges, polygon_grid.size * 2**shift),
                )
            )
    return union_all(pairs)


def _find_boundary_intersections(edges: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return the intervals where each edge intersects a ``polygon`` boundary.

    ``low`` and ``high`` are fractions of the edge's length. They are equal when the edge crosses at a single point.
    """
    pairs = _join_nearby_boundaries(edges, index.grid).selectExpr(
        *ENDPOINT_COLUMNS, "polygon", "explode(_edges) AS e"
    )
    crossing = f"try_divide({_orientation_expr('e.', '', 1)}, {_orientation_expr('e.', '', 1)} - {_orientation_expr('e.', '', 2)})"
    is_collinear = (
        f"{_orientation_expr('', 'e.', 1)} = 0 AND {_orientation_expr('', 'e.', 2)} = 0"
    )
    fractions = f"IF({is_collinear}, array({_edge_fraction_expr(1)}, {_edge_fraction_expr(2)}), array({crossing})) AS shares"
    return (
        pairs.where(
            f"sign({_orientation_expr('', 'e.', 1)}) * sign({_orientation_expr('', 'e.', 2)}) <= 0"
        )
        .selectExpr("*", fractions)
        .selectExpr(
            *ENDPOINT_COLUMNS,
            "polygon",
            "array_min(shares) AS low",
            "array_max(shares) AS high",
        )
        .where("low < 1 AND high > 0")
    )


def compute_clipped_lengths(
    edges: DataFrame, polygons: DataFrame, cell_size: float
) -> DataFrame:
    """Return one row per edge segment and ``polygon`` that strictly contains it, with the segment's ``length``.

    ``edges`` must be unique on ``x1``, ``y1``, ``x2`` and ``y2``, and should be materialized. ``polygons`` must have a
    unique ``polygon`` column and closed ``rings``, whose interior is defined by the even-odd rule.
    """
    index = PolygonIndex.build(polygons.select("polygon", "rings"), cell_size)
    # The number of split points per edge is bounded by its boundary intersections.
    split_points = aggregate(
        _find_boundary_intersections(edges, index),
        ENDPOINT_COLUMNS,
        "array_union(collect_set(greatest(low, 0)), collect_set(least(high, 1))) AS _cuts",
        "collect_set(struct(polygon, low, high)) FILTER (WHERE low < high) AS _along",
    )
    segments = (
        edges.join(split_points, ENDPOINT_COLUMNS, "left")
        .selectExpr(
            "*",
            "array_sort(array_union(coalesce(_cuts, array()), array(0D, 1D))) AS _shares",
        )
        .selectExpr(
            "*",
            "inline(arrays_zip(_shares, slice(_shares, 2, size(_shares)))) AS (_from, _to)",
        )
        .where("_to > _from")
        .selectExpr(
            *edges.columns,
            "(_from + _to) / 2 AS _middle",
            "(_to - _from) * hypot(x2 - x1, y2 - y1) AS length",
            "filter(_along, stretch -> stretch.low <= _from AND _to <= stretch.high).polygon AS _bordered",
        )
    )
    contained = index.join(
        checkpoint_eagerly(segments),
        "x1 + _middle * (x2 - x1)",
        "y1 + _middle * (y2 - y1)",
        "inner",
    )
    # Exclude boundary segments explicitly: rounding can move a midpoint to either side of a slanted boundary.
    return contained.where("array_contains(_bordered, polygon) IS NOT TRUE").drop(
        "_middle", "_bordered"
    )
