"""Quadtree covers of polygons: square cells classified as interior, exterior or boundary.

Only boundary cells are split and exterior cells are dropped, so a cover scales with the polygon's perimeter rather than
its bounding box. A cell is ``2 ** shift`` units wide. It stores the ``_edges`` that intersect it and the parity bit
``_odd``, which summarises all other edges. A cell without edges is interior.

One bit suffices because of the even-odd rule: a point is inside if any path from it to infinity crosses the rings an odd
number of times. Take the path that runs east to the cell's border ``_east`` and then north along that line. The paths of
a cell's points differ only within the cell, so an edge that does not intersect the cell is crossed by all of them or by
none. The same holds for any descendant cell, which can therefore be derived from its ancestor alone, without a shuffle.
"""

from pyspark.sql import DataFrame

from arborline.functions import geometry
from arborline.functions.sql import literal
from arborline.operators.balance import repartition_scan
from arborline.operators.grid import MAX_SHIFT, SHIFT_STEP, explode_covered_cells

# Maximum number of subdivisions, which makes a polygon up to 128 cells across.
MAX_DEPTH = 7
CELL_COLUMNS = ["shift", "cell_x", "cell_y", "_edges", "_odd", "_east"]
# Well above the relative floating-point error, so an edge is dropped only if it definitely does not intersect a cell.
_EPSILON = literal(1e-14)


def _orientation_expr(x: str, y: str) -> str:
    """Build an orientation test that is positive if a point is left of edge ``e`` and 0 if it is collinear."""
    return f"((e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1))"


def _crosses_edge_expr(x: str, y: str, east: str) -> str:
    """Build a predicate for whether the east-then-north path from a point crosses edge ``e`` exactly once.

    This is an eastward ray-casting test, corrected for endpoints north-east of the turn at ``east``.
    """
    ray_crosses = f"(e.y1 > {y}) <> (e.y2 > {y}) AND ({_orientation_expr(x, y)} > 0) = (e.y2 > e.y1)"
    return f"(({ray_crosses}) <> ((e.x1 >= {east} AND e.y1 > {y}) <> (e.x2 >= {east} AND e.y2 > {y})))"


def _may_intersect_expr(x: str, y: str, half_width: str) -> str:
    """Build a separating-axis test for whether edge ``e`` may intersect the square centred on a point."""
    bbox_conditions = (
        f"least(e.{axis}1, e.{axis}2) <= {centre} + {half_width} AND greatest(e.{axis}1, e.{axis}2) >= {centre} - {half_width}"
        for axis, centre in (("x", x), ("y", y))
    )
    projection_terms = (
        f"abs(e.{axis}2 - e.{axis}1) * ({half_width} + {_EPSILON} * abs({offset}))"
        for axis, offset in (("x", f"{y} - e.y1"), ("y", f"{x} - e.x1"))
    )
    return f"{' AND '.join(bbox_conditions)} AND nanvl(abs({_orientation_expr(x, y)}), 0D) <= {' + '.join(projection_terms)}"


def strictly_contains_expr(x: str, y: str) -> str:
    """Build a point-in-polygon test for a point within a cover cell. Evaluates to null if the point is on an edge."""
    on_edge = f"""{y} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
        AND {x} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) AND {_orientation_expr(x, y)} = 0"""
    return f"aggregate(_edges, _odd, (odd, e) -> IF({on_edge}, NULL, odd <> {_crosses_edge_expr(x, y, '_east')}))"


def _child_cells_expr(cells: str, parent: str, size: float) -> str:
    """Build an expression that derives ``CELL_COLUMNS`` for an array of ``cells`` in ``parent``, dropping exterior cells."""
    with_size = f"transform({cells}, c -> struct(c AS cell, {literal(size / 2)} * pow(2, c.shift) AS half))"
    x, y = (f"(2D * c.cell.cell_{axis} + 1D) * c.half" for axis in "xy")
    with_centre = f"""transform({with_size}, c -> struct(c.cell AS cell, {x} AS x, {y} AS y, {x} + c.half AS east,
        c.half + {_EPSILON} * (abs({x}) + abs({y})) AS reach))"""
    child_edges = (
        f"filter({parent}._edges, e -> {_may_intersect_expr('c.x', 'c.y', 'c.reach')})"
    )
    with_edges = f"transform({with_centre}, c -> struct(c.cell AS cell, c.x AS x, c.y AS y, c.east AS east, {child_edges} AS edges))"
    # Parent and child must agree on whether the child's centre is inside, which determines the child's parity bit.
    parity = f"{parent}._odd"
    for edges, east in ((f"{parent}._edges", f"{parent}._east"), ("c.edges", "c.east")):
        parity = f"aggregate({edges}, {parity}, (odd, e) -> odd <> {_crosses_edge_expr('c.x', 'c.y', east)})"
    values = [
        "c.cell.shift",
        "c.cell.cell_x",
        "c.cell.cell_y",
        "c.edges",
        parity,
        "c.east",
    ]
    fields = ", ".join(
        f"{value} AS {name}" for value, name in zip(values, CELL_COLUMNS, strict=True)
    )
    return f"filter(transform({with_edges}, c -> struct({fields})), c -> c._odd OR size(c._edges) > 0)"


def narrowed(cells: DataFrame, size: float) -> DataFrame:
    """Recompute the edges and parity each row inherited from an ancestor for its own cell, dropping exterior cells."""
    cell_expr = _child_cells_expr(
        "array(struct(shift, cell_x, cell_y))", "struct(_edges, _odd, _east)", size
    )
    return cells.selectExpr(
        *(name for name in cells.columns if name not in CELL_COLUMNS),
        f"inline({cell_expr})",
    )


def build_quadtree_cover(polygons: DataFrame, size: float) -> DataFrame:
    """Replace each polygon's closed ``rings`` with one row per interior or boundary leaf of its quadtree.

    Boundary leaves have the shift ``_finest``. This is 0, for a width of ``size``, unless the polygon is too large to
    reach that level in ``MAX_DEPTH`` splits. Interior leaves are as large as possible.
    """
    attributes = [name for name in polygons.columns if name != "rings"]
    extent = f"greatest(max_x - min_x, max_y - min_y) / {literal(size)}"
    boxes = repartition_scan(polygons).selectExpr(
        "*", *geometry.bounds_columns("rings")
    )
    boxes = boxes.selectExpr(
        "*", f"int(least(ceil(log2(greatest({extent}, 1))), {MAX_SHIFT})) AS shift"
    )
    # With all edges of closed rings included, the parity bit is 0 regardless of where the path turns.
    plane = f"struct({geometry.edges('rings')} AS _edges, false AS _odd, 0D AS _east) AS _plane"
    finest_shift = f"int(ceil(greatest(shift - {MAX_DEPTH}, 0) / {SHIFT_STEP}) * {SHIFT_STEP}) AS _finest"
    roots = explode_covered_cells(boxes.selectExpr("*", plane, finest_shift), size)

    quadrants = """transform(array(0, 1, 2, 3), q ->
        struct(p.shift - 1 AS shift, 2 * p.cell_x + q % 2 AS cell_x, 2 * p.cell_y + q DIV 2 AS cell_y))"""
    refined = f"flatten(transform(cells, p -> IF(size(p._edges) > 0, {_child_cells_expr(quadrants, 'p', size)}, array(p))))"
    root = _child_cells_expr("array(struct(shift, cell_x, cell_y))", "_plane", size)
    leaves = f"aggregate(array_repeat(0, shift - _finest), {root}, (cells, level) -> {refined})"
    return roots.selectExpr(*attributes, "_finest", f"inline({leaves})")
