"""A 3D grid of cubes that turns a distance join on the globe into an equi-join.

Positions use Earth-centred ``x``, ``y`` and ``z``, which avoids special cases at the poles and the antimeridian.
A *query* point probes every cube within its ``reach``; a *target* point is indexed in its own cube. Cubes are
``width`` metres wide at ``level`` 0, and each level subdivides a cube into four along every axis.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from arborline.functions.geometry import squared_length
from arborline.functions.sphere import haversine_distance_m
from arborline.functions.sql import literal

POSITION_COLUMNS = ["latitude", "longitude"]
CUBE_COLUMNS = ["cube_x", "cube_y", "cube_z"]
# Allows for floating-point error in Earth-centred coordinates.
TOLERANCE_M = 1e-7
# Below this width, differences between positions are too small for double precision.
MIN_CUBE_WIDTH_M = 1e-10
# Aggregate expressions for the bounding box of a group of points.
BOUNDS_AGGREGATES = ", ".join(
    f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in "xyz"
)


def _cube_index_expr(coordinate: str, width: float) -> str:
    return f"floor(({coordinate}) / {literal(width)} * shiftleft(1L, 2 * level))"


def cube_key_exprs(width: float) -> list[str]:
    """Return SQL expressions for the ``CUBE_COLUMNS`` of the cube containing a row at its ``level``."""
    return [f"{_cube_index_expr(axis, width)} AS cube_{axis}" for axis in "xyz"]


def explode_probe_cubes(queries: DataFrame, width: float) -> DataFrame:
    """Explode each query point into one row per cube within its ``reach``, at its ``level``."""
    for axis in "xyz":
        first = _cube_index_expr(f"{axis} - reach", width)
        last = _cube_index_expr(f"{axis} + reach", width)
        queries = queries.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    return queries


def join_probes_to_targets(
    probes: DataFrame,
    targets: DataFrame,
    width: float,
    radius: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join probes to targets within ``reach`` and ``radius``, adding the target struct ``other`` and ``distance_m``."""

    def cube_key_expr(indices: Iterable[str]) -> str:
        # One hash sorts several times faster than four columns. Collisions only add pairs that the distance filter drops.
        return f"xxhash64({', '.join(['level', *indices, *keys])}) AS cube_key"

    payload_columns = [
        column
        for column in targets.columns
        if column not in (*keys, *CUBE_COLUMNS, "level")
    ]
    indexed_targets = targets.selectExpr(
        *keys,
        cube_key_expr(_cube_index_expr(axis, width) for axis in "xyz"),
        f"struct({', '.join(payload_columns)}) AS other",
    )
    squared_chord = squared_length(*(f"{axis} - other.{axis}" for axis in "xyz"))
    return (
        probes.selectExpr("*", cube_key_expr(CUBE_COLUMNS))
        .join(indexed_targets, ["cube_key", *keys])
        .where(f"{squared_chord} <= reach * reach")
        .drop("cube_key", *CUBE_COLUMNS, "level", "reach")
        .selectExpr(
            "*",
            f"{haversine_distance_m(*POSITION_COLUMNS, 'other.latitude', 'other.longitude')} AS distance_m",
        )
        .where(f"distance_m <= {literal(radius)}")
    )


def join_within_radius(
    queries: DataFrame, targets: DataFrame, radius: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each query point to every target (``other``) with the same ``keys`` at most ``radius`` metres away.

    The output size is linear in the number of targets only if the caller ensures that query points are locally sparse.
    """
    width = 5.0 * radius
    with_reach = queries.selectExpr(
        "*", "0 AS level", f"{literal(radius + TOLERANCE_M)} AS reach"
    )
    return join_probes_to_targets(
        explode_probe_cubes(with_reach, width),
        targets.selectExpr("*", "0 AS level"),
        width,
        radius,
        keys,
    )
