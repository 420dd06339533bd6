"""Test quadtree covers against a reference that uses exact integer arithmetic."""

import itertools
import random

from arborline.operators.containment import PolygonIndex
from arborline.operators.quadtree import build_quadtree_cover
from arborline.schemas import GEOMETRY_TYPE
from tests.builders import geometry, rows_frame, make_square_ring


def make_polygons_df(spark, *polygons):
    return rows_frame(
        spark,
        [(n, geometry(*rings)) for n, rings in enumerate(polygons)],
        f"n int, rings {GEOMETRY_TYPE}",
    )


def is_point_in_polygon(x, y, rings):
    """Test containment by ray casting north, a direction the library does not use. Boundary points are outside."""
    is_inside = False
    for (x1, y1), (x2, y2) in (
        sorted(edge) for ring in rings for edge in itertools.pairwise(ring)
    ):
        cross_product = (y1 - y) * (x2 - x1) + (x - x1) * (y2 - y1)
        if cross_product == 0 and (x1, y1) <= (x, y) <= (x2, y2):
            return False
        is_inside ^= x1 <= x < x2 and cross_product > 0
    return is_inside


def test_only_boundary_cells_are_subdivided(spark):
    leaves_df = build_quadtree_cover(
        make_polygons_df(spark, [make_square_ring(0.5, 0.5, 127)]), 1.0
    )

    cells = leaves_df.selectExpr("shift", "size(_edges) AS n_edges").collect()
    interior_sizes = [2**cell.shift for cell in cells if not cell.n_edges]
    assert [cell.shift for cell in cells if cell.n_edges] == [0] * (128**2 - 126**2)
    assert (
        sum(side**2 for side in interior_sizes) == 126**2
        and max(interior_sizes) == 32
        and len(interior_sizes) < 8 * 128
    )


def test_containment_for_large_polygons_and_outlier_vertices(spark):
    rng = random.Random(1)
    polygons = []
    for extent in (30, 300, 5000, 10**5, 10**7):
        for _ in range(4):
            ring = [
                (rng.randint(-25, 25), rng.randint(-25, 25))
                for _ in range(rng.randint(2, 12))
            ]
            ring += [
                (rng.randint(-extent, extent), rng.randint(-extent, extent))
                for _ in range(rng.randint(1, 2))
            ]
            polygons.append(
                [
                    ring + ring[:1],
                    make_square_ring(rng.randint(-20, 10), rng.randint(-20, 10), 8),
                ]
            )
    points = list(itertools.product(range(-20, 21), repeat=2))
    points += {
        (rng.randint(-extent, extent), rng.randint(50, extent))
        for extent in [4000, 10**6] * 200
    }

    index = PolygonIndex.build(make_polygons_df(spark, *polygons), 1.0)
    joined_df = index.join(
        rows_frame(spark, points, "x int, y int"), "double(x)", "double(y)", "inner"
    )

    assert {3, 6, 12} <= set(index.grid.coarse_shifts)
    assert sorted(joined_df.collect()) == sorted(
        (*point, n)
        for point in points
        for n, rings in enumerate(polygons)
        if is_point_in_polygon(*point, rings)
    )


def test_polygon_with_outlier_vertex_adds_fine_cells_only_along_its_boundary(spark):
    ring = make_square_ring(996.5, 996.5, 3)
    grid = PolygonIndex.build(
        make_polygons_df(spark, [[ring[0], (-7e6, -6e6), *ring[1:]]]), 1.0
    ).grid

    for side in (30, 300):
        points_df = grid.locate(
            spark.range(side * side), f"1000D - id % {side}", f"1000D - id DIV {side}"
        )
        assert side <= grid.fine_entries(points_df).count() <= 6 * side
