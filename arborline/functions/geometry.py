"""Planar measurements on geometry columns: arrays of parts (lines or rings), each an array of ``(x, y)`` vertices."""

from arborline.functions.geohash import interleave_bits

_IS_FINITE = "forall(part, v -> abs(v.x) < double('inf') AND abs(v.y) < double('inf'))"


def is_finite(geometry: str) -> str:
    return f"forall({geometry}, part -> {_IS_FINITE})"


def _all_parts_valid(geometry: str, min_vertices: int, condition: str = "true") -> str:
    is_valid_part = f"size(part) >= {min_vertices} AND {_IS_FINITE} AND {condition}"
    return f"coalesce(size({geometry}) > 0 AND forall({geometry}, part -> {is_valid_part}), false)"


def is_valid_polyline(geometry: str) -> str:
    """Check that there is at least one part and each has two or more vertices, all finite. Never null."""
    return _all_parts_valid(geometry, 2)


def is_valid_polygon(geometry: str) -> str:
    """Check that there is at least one part and each is closed with four or more vertices, all finite. Never null."""
    return _all_parts_valid(
        geometry, 4, "try_element_at(part, 1) = try_element_at(part, -1)"
    )


def _map_edges(part: str, edge_expr: str) -> str:
    """Evaluate ``edge_expr`` for each edge of a part, returning an array. An edge runs from ``{part}[i]`` to ``v``."""
    return f"transform(slice({part}, 2, size({part})), (v, i) -> {edge_expr})"


def _sum_over_edges(geometry: str, edge_expr: str) -> str:
    terms = f"flatten(transform({geometry}, part -> {_map_edges('part', edge_expr)}))"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def edges(geometry: str) -> str:
    """Return all edges as an array of ``(x1, y1, x2, y2)``. Gaps between parts do not count as edges."""
    edge = "named_struct('x1', part[i].x, 'y1', part[i].y, 'x2', v.x, 'y2', v.y)"
    return f"flatten(transform({geometry}, part -> {_map_edges('part', edge)}))"


def length(geometry: str) -> str:
    return _sum_over_edges(geometry, "hypot(v.x - part[i].x, v.y - part[i].y)")


def area(rings: str) -> str:
    """Compute a polygon's area with the shoelace formula. Holes must wind opposite to their exterior ring.

    Coordinates are taken relative to each ring's first vertex to preserve precision.
    """
    cross_product = "(part[i].x - part[0].x) * (v.y - part[0].y) - (v.x - part[0].x) * (part[i].y - part[0].y)"
    return f"(abs({_sum_over_edges(rings, cross_product)}) / 2)"


def min_coordinate(geometry: str, axis: str) -> str:
    return f"array_min(flatten({geometry}).{axis})"


def max_coordinate(geometry: str, axis: str) -> str:
    return f"array_max(flatten({geometry}).{axis})"


def bounds_columns(geometry: str) -> list[str]:
    """Return the bounding box columns ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return [f"{min_coordinate(geometry, axis)} AS min_{axis}" for axis in "xy"] + [
        f"{max_coordinate(geometry, axis)} AS max_{axis}" for axis in "xy"
    ]


def first_vertex(geometry: str) -> str:
    return f"try_element_at(try_element_at({geometry}, 1), 1)"


def last_vertex(geometry: str) -> str:
    return f"try_element_at(try_element_at({geometry}, -1), -1)"


def squared_length(*offsets: str) -> str:
    """Return the sum of the squared offsets. Uses multiplication, which is many times faster than ``pow``."""
    return "(" + " + ".join(f"({offset}) * ({offset})" for offset in offsets) + ")"


def edge_projection_fraction(x: str, y: str) -> str:
    """Project a point onto the edge in columns ``x1``, ``y1``, ``x2`` and ``y2``, as a fraction clamped to [0, 1]."""
    dot_product = f"({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1)"
    return f"least(greatest(try_divide({dot_product}, {squared_length('x2 - x1', 'y2 - y1')}), 0), 1)"


def distance_to_edge(x: str, y: str) -> str:
    """Return the shortest distance from a point to the edge in columns ``x1``, ``y1``, ``x2`` and ``y2``."""
    fraction = edge_projection_fraction(x, y)
    return "sqrt" + squared_length(
        f"{x} - x1 - {fraction} * (x2 - x1)", f"{y} - y1 - {fraction} * (y2 - y1)"
    )


def z_order(x: str, y: str) -> str:
    """Return a Z-order sort key that tends to cluster nearby points, at a resolution of one unit."""
    return interleave_bits(f"pmod(floor({x}), {2**31})", f"pmod(floor({y}), {2**31})")
