"""Test the generic operators against brute force, using small task sizes so the work spans many partitions."""

import functools
import itertools
import math
import random
import statistics
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps

from arborline.operators.clipping import compute_clipped_lengths
from arborline.operators.components import connected_components
from arborline.operators.containment import PolygonIndex
from arborline.operators.density import cluster_by_density
from arborline.operators.effects import fit_effects, fold_expr, with_score
from arborline.operators.fuzzy import fuzzy_match_names
from arborline.operators.kmeans import k_means
from arborline.operators.medians import compute_exact_medians
from arborline.operators.nearest_point import find_nearest_target
from arborline.operators.neighbours import find_nearest_neighbours
from arborline.operators.ordered import OrderedSequences
from arborline.operators.shortest_paths import compute_shortest_distances
from arborline.operators.tours import plan_routes, optimise_route
from arborline.operators.trips import compute_trip_lengths
from arborline.schemas import GEOMETRY_TYPE
from tests import brute_force
from tests.builders import geometry, rows_frame, make_square_ring
from tests.comparing import group_rows_by, rows_of

POINTS_SCHEMA = "id bigint, latitude double, longitude double"
DEGREES_PER_METRE = 1 / 111_195


@pytest.fixture
def table(spark):
    return functools.partial(rows_frame, spark)


def test_scan_computes_running_total_lag_and_lead_across_slices(table, many_tasks):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + ["cold", None]), step, rng.choice([None, 1, 5]))
        for step in range(400)
    ]

    ordered = OrderedSequences.of(
        table(rows, "key string, step int, value int"), ["key"], ["step"]
    )
    scanned_df = ordered.scan(
        {"total": "coalesce(value, 0)"}, {"before": "value"}, {"after": "value"}
    ).rows

    assert ordered.sliced.where("key = 'hot'").select("_slice").distinct().count() > 3
    for sequence in group_rows_by(
        sorted(rows_of(scanned_df), key=lambda row: row["step"]), "key"
    ).values():
        values = [row["value"] for row in sequence]
        assert [row["total"] for row in sequence] == list(
            itertools.accumulate(value or 0 for value in values)
        )
        assert [row["before"] for row in sequence] == [None, *values[:-1]]
        assert [row["after"] for row in sequence] == [*values[1:], None]


def test_medians_are_exact_with_middle_values_in_same_or_different_bins(
    table, many_tasks
):
    rng = random.Random(1)
    groups = [
        [rng.choice([-3.0, 0.25, rng.gauss(0, 5)]) for _ in range(size)]
        for size in [*range(1, 30), 1000]
    ]
    groups += [[-100.0, 100.0], [rng.random() for _ in range(500)]]
    df = table(
        [(key, value) for key, group in enumerate(groups) for value in group],
        "key int, value double",
    )

    assert dict(compute_exact_medians(df, ["key"], 1.0).collect()) == dict(
        enumerate(map(statistics.median, groups))
    )


def _is_strictly_inside(x, y, rings):
    """Return whether the point is strictly inside the polygon, using exact integer arithmetic."""
    crossings = 0
    for (x1, y1), (x2, y2) in (
        edge for ring in rings for edge in itertools.pairwise(ring)
    ):
        if (x1 - x) * (y2 - y) == (x2 - x) * (y1 - y) and (x1 - x) * (x2 - x) + (
            y1 - y
        ) * (y2 - y) <= 0:
            return False
        crossings += (x1 > x) != (x2 > x) and (
            (y1 - y) * (x2 - x1) + (x - x1) * (y2 - y1)
        ) * (x2 - x1) > 0
    return crossings % 2 == 1


def test_containment_with_points_on_vertices_edges_and_cell_borders(table):
    rng = random.Random(2)
    random_rings = [
        [
            (rng.randint(-12, 12), rng.randint(-12, 12))
            for _ in range(rng.randint(3, 15))
        ]
        for _ in range(25)
    ]
    polygons = [[ring + ring[:1]] for ring in random_rings]
    polygons += [
        [
            make_square_ring(-8, -8, 16),
            make_square_ring(-4, -4, 8),
            make_square_ring(-2, -2, 4),
        ],
        [make_square_ring(-(10**9), 3, 2 * 10**9)],
    ]
    points = list(itertools.product(range(-13, 14), repeat=2))

    polygons_df = table(
        [(n, geometry(*rings)) for n, rings in enumerate(polygons)],
        f"n int, rings {GEOMETRY_TYPE}",
    )
    joined_df = PolygonIndex.build(polygons_df, 4.0).join(
        table([*points, (None, 0)], "x int, y int"), "double(x)", "double(y)"
    )

    matches = {
        point: [
            n for n, rings in enumerate(polygons) if _is_strictly_inside(*point, rings)
        ]
        for point in points
    }
    expected = [
        (*point, n)
        for point, polygon_ids in matches.items()
        for n in polygon_ids or [None]
    ] + [(None, 0, None)]
    assert sorted(map(tuple, joined_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def _make_point_records(positions, first_id=0):
    indexed_positions = enumerate(positions, first_id)
    return [
        {"id": n, "latitude": lat, "longitude": (lon + 180) % 360 - 180}
        for n, (lat, lon) in indexed_positions
    ]


def _generate_clustered_points(seed):
    """Generate coincident points, clusters 1 micrometre to 60 m wide, and points near a pole and the antimeridian."""
    rng = random.Random(seed)
    positions = [(34.0, -118.0)] * 30
    for lat, lon in [
        (34.0, -118.0),
        (34.0 + 11 * DEGREES_PER_METRE, -118.0),
        (-20.0, 180.0),
    ]:
        for width in (
            1e-6 * DEGREES_PER_METRE,
            1e-2 * DEGREES_PER_METRE,
            DEGREES_PER_METRE,
            60 * DEGREES_PER_METRE,
        ):
            positions += [
                (lat + rng.random() * width, lon + rng.gauss(0, width))
                for _ in range(25)
            ]
    positions += [
        (90 - rng.uniform(1, 30) * DEGREES_PER_METRE, rng.uniform(-180, 180))
        for _ in range(40)
    ]
    rng.shuffle(positions)
    return _make_point_records(positions)


def _neighbor_ids_within_radius(point, candidates, radius):
    distances = brute_force.compute_distances_m(
        point,
        np.array(
            [
                [candidate["latitude"], candidate["longitude"]]
                for candidate in candidates
            ]
        ),
    )
    return [
        candidate_id
        for distance, candidate_id in sorted(
            zip(distances, (candidate["id"] for candidate in candidates))
        )
        if distance <= radius
    ]


def test_nearest_neighbours_at_any_density(table, many_tasks):
    points = _generate_clustered_points(3)

    actual = (
        find_nearest_neighbours(table(points, POINTS_SCHEMA), 3, 20.0)
        .select("id", "rank_no", "neighbour_id")
        .collect()
    )

    neighbours = {
        point["id"]: [
            other_id
            for other_id in _neighbor_ids_within_radius(point, points, 20)
            if other_id != point["id"]
        ]
        for point in points
    }
    assert sorted(actual) == [
        (point_id, *entry)
        for point_id, ids in neighbours.items()
        for entry in enumerate(ids[:3], 1)
    ]


def test_nearest_target_at_any_density(table, many_tasks):
    query_points = _generate_clustered_points(4)
    targets = _generate_clustered_points(5)

    result_df = find_nearest_target(
        table(query_points, POINTS_SCHEMA), table(targets, POINTS_SCHEMA), 5.0, crowd=30
    )

    expected = [
        (point["id"], target_id)
        for point in query_points
        for target_id in _neighbor_ids_within_radius(point, targets, 5)[:1]
    ]
    assert sorted(result_df.select("id", "target_id").collect()) == expected


def test_density_clusters_merge_only_when_a_point_pair_is_within_radius(table):
    # Diagonal lines of points whose bounding boxes are close, while the lines themselves are 9.99 and 10.01 m apart.
    offsets = [gap / math.sqrt(2) for gap in (0, 9.99, 20)]
    line_points = [
        (step / 20 + offset, step / 20 - offset)
        for offset in offsets
        for step in range(100)
    ]
    points = _generate_clustered_points(6) + _make_point_records(
        [
            (north * DEGREES_PER_METRE, 9 + east * DEGREES_PER_METRE)
            for north, east in line_points
        ],
        first_id=1000,
    )

    actual = (
        cluster_by_density(table(points, POINTS_SCHEMA), 10.0, 5)
        .select("id", "is_core", "cluster")
        .collect()
    )

    expected_labels = brute_force.dbscan(points, "id", 10, 5)
    assert sorted(actual) == sorted(
        (point["id"], *label) for point, label in zip(points, expected_labels)
    )
    assert {row.cluster for row in actual if row.id >= 1000} == {1000, 1200}


def test_connected_components_of_long_chain_and_hub_without_locality(table):
    rng = random.Random(7)
    edges = [
        *itertools.pairwise(rng.sample(range(400), 400)),
        *((500, n) for n in range(500, 700)),
    ]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    edges_df = table(
        [(*edge, rng.random()) for edge in edges], "src int, dst int, place double"
    )

    actual = group_rows_by(
        rows_of(connected_components(edges_df, edges_per_task=120)), "component"
    )

    expected = set(
        map(
            frozenset,
            brute_force.find_connected_components(
                {node for edge in edges for node in edge}, edges
            ).values(),
        )
    )
    assert sorted(
        sorted(row["node"] for row in rows) for rows in actual.values()
    ) == sorted(map(sorted, expected))


def test_shortest_paths_across_many_tiles(table):
    rng = random.Random(8)
    grid = [
        (n, n + step, rng.choice([0.0, 1.0, 7.5]), n)
        for n in range(200)
        for step in (1, 10)
    ]
    edges = [*grid, (3, 3, 1.0, 0), (0, 1, 0.25, 0), (900, 901, 1.0, 5)]
    sources_df = table([(0,), (0,)], "node int")

    result_df = compute_shortest_distances(
        table(edges, "src int, dst int, length double, place int"),
        sources_df,
        edges_per_tile=60,
    )

    assert dict(result_df.collect()) == brute_force.relax(
        [edge[:3] for edge in edges], [0]
    )


def test_fuzzy_match_finds_all_pairs_within_edit_distance_two(table):
    rng = random.Random(9)
    names, known_names = (
        {"".join(rng.choices("abé🌳", k=rng.randint(0, 8))) for _ in range(200)}
        for _ in range(2)
    )

    actual = fuzzy_match_names(
        table(zip(names), "name string"),
        table(zip(known_names), "known_name string"),
        2,
    ).collect()

    distances = [
        (a, b, brute_force.edit_distance(a, b)) for a in names for b in known_names
    ]
    assert sorted(actual) == sorted(pair for pair in distances if pair[2] <= 2)


def test_label_does_not_leak_into_its_own_prediction(table):
    df = table(
        [(n, "same", 1000.0 if n == 0 else 1.0) for n in range(60)],
        "n int, kind string, label double",
    )
    df = df.selectExpr("*", fold_expr("n", "true"))

    scored_df = with_score(df, fit_effects(df, "label", ["kind"], 1.0), ["kind"])

    scores = dict(scored_df.select("n", "score").collect())
    assert scores[0] == 1 and max(scores.values()) > 10


def test_k_means_assigns_one_cluster_per_distinct_position_when_k_is_large(table):
    positions = [(0.1, 0.2)] * 5 + [(0.1, 0.3), (0.2, 0.3), (9e6, 1.0)]

    rows = k_means(table(positions, "x double, y double"), 20).collect()

    assert {row.cluster for row in rows} == {1, 2, 3, 4}
    assert all((row.x, row.y) == (row.centre_x, row.centre_y) for row in rows)


def test_optimised_route_is_near_optimal():
    points = np.random.default_rng(10).random((20, 7, 2)) @ [1, 1j]
    permutations = np.array(list(itertools.permutations(range(7))))
    endpoints = np.arange(7).repeat(2).reshape(7, 2)

    total_length = sum(
        abs(
            np.diff(stops[optimise_route(endpoints, abs(stops[:, None] - stops))[0]])
        ).sum()
        for stops in points
    )

    assert total_length <= 1.03 * sum(
        abs(np.diff(stops[permutations])).sum(axis=1).min() for stops in points
    )


STREETS_SCHEMA = "zone int, id string, x1 double, y1 double, x2 double, y2 double, length double, periods array<string>"


def test_long_street_is_split_into_balanced_contiguous_routes(table, many_tasks):
    # Every other block has its endpoints reversed.
    blocks = [
        (None, str(n), n + n % 2, 0, n + 1 - n % 2, 0, 1, ["spring"])
        for n in range(101)
    ]

    routes = group_rows_by(
        rows_of(plan_routes(table(blocks, STREETS_SCHEMA), ["zone"], max_streets=25)),
        "route_no",
    )

    assert sorted(map(len, routes.values())) == [20, 20, 20, 20, 21]
    assert all(stop["leg"] == 0 for route in routes.values() for stop in route)


def test_route_legs_follow_street_network_when_connected(table):
    streets = [
        (1, "a", 0, 0, 9, 0, 9, ["spring", "autumn"]),
        (1, "winding link", 9, 0, 9, 1, 25, []),
        (1, "b", 0, 1, 9, 1, 9, ["spring"]),
        (1, "island", -10, 0, -15, 0, 5, ["autumn"]),
        (2, "never due", 0, 0, 1, 1, 2, []),
    ]

    stops_df = plan_routes(
        table(streets, STREETS_SCHEMA), ["zone"], max_streets=25
    ).where("stop_no = 2")

    assert sorted(stops_df.select("period", "leg", "along_streets").collect()) == [
        ("autumn", 14, False),
        ("spring", 25, True),
    ]


def test_route_leg_can_take_long_detour_through_another_zone(table):
    streets = [
        (1, "a", 0, 0, 9, 0, 9, ["spring"]),
        (1, "b", 0, 1, 9, 1, 9, ["spring"]),
        (2, "out", 9, 0, 50_000, 0, 60_000, []),
        (2, "back", 50_000, 0, 9, 1, 70_000, []),
        (3, "round the other way", 0, 0, 0, 1, 130_000, []),
    ]

    stops_df = plan_routes(
        table(streets, STREETS_SCHEMA), ["zone"], max_streets=25
    ).where("stop_no = 2")

    assert stops_df.select("leg", "along_streets").collect() == [(130_000, True)]


def test_trip_lengths_match_global_shortest_paths_with_narrow_initial_search(table):
    rng = random.Random(11)
    blocks = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(-6, 6)
        for y in range(-6, 6)
        for dx in (0, 1)
    ]
    streets = [(a, b, 1 + rng.random()) for a, b in blocks if rng.random() < 0.55]
    trips = [(rng.choice(streets)[0], rng.choice(streets)[1]) for _ in range(40)]
    endpoints_schema = "x1 double, y1 double, x2 double, y2 double"
    network_df = table(
        [(*a, *b, length) for a, b, length in streets],
        f"{endpoints_schema}, length double",
    )

    result_df = compute_trip_lengths(
        table([(*a, *b) for a, b in trips], endpoints_schema), network_df, 2.0
    )

    expected = {
        (*a, *b): length
        for a, b in trips
        if (length := brute_force.relax(streets, [a]).get(b, math.inf)) < math.inf
    }
    assert {row[:4]: row.length for row in result_df.collect()} == pytest.approx(
        expected
    )
    assert 10 < len(expected) < len(trips)


def test_long_trips_and_detours_are_exact_when_network_exceeds_task_limit(
    table, monkeypatch
):
    def apply_with_size_check(cogrouped, func, schema):
        def checked_func(trips_table, streets_table):
            assert streets_table.num_rows <= 60
            return func(trips_table, streets_table)

        return original_apply(cogrouped, checked_func, schema)

    original_apply = PandasCogroupedOps.applyInArrow
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", apply_with_size_check)
    rng = random.Random(13)
    blocks = [
        ((x, y), (x + dx, y + 1 - dx))
        for x in range(9)
        for y in range(9)
        for dx in (0, 1)
    ]
    # Force a detour: the only edge between x = 3 and x = 4 is at y = 8.
    streets = [
        (a, b, 1 + rng.random())
        for a, b in blocks
        if (a[0], b[0]) != (3, 4) or a[1] == 8
    ]
    trips = [
        ((0, 0), (0, 1)),
        ((0, 0), (8, 8)),
        ((8, 0), (0, 8)),
        ((3, 3), (4, 3)),
        ((4, 4), (4, 4)),
    ]
    endpoints_schema = "x1 double, y1 double, x2 double, y2 double"
    network_df = table(
        [(*a, *b, length) for a, b, length in streets],
        f"{endpoints_schema}, length double",
    )

    actual = compute_trip_lengths(
        table([(*a, *b) for a, b in trips], endpoints_schema),
        network_df,
        3.0,
        streets_per_task=60,
    ).collect()

    expected = {(*a, *b): brute_force.relax(streets, [a])[b] for a, b in trips}
    assert {row[:4]: row.length for row in actual} == pytest.approx(expected)
    assert len(actual) == len(trips)


def test_clipped_lengths_with_edges_through_vertices_and_along_diagonal_boundaries(
    table,
):
    rng = random.Random(12)
    polygons = [
        [
            make_square_ring(0, 0, 12),
            make_square_ring(3, 3, 6),
            make_square_ring(4, 4, 1),
        ],
        [[(0, 0), (9, 3), (3, 12), (0, 0)]],
        [make_square_ring(-900, 6, 2000)],
    ]
    edges = {
        (3, 1, 30, 10),
        (-(10**9), 5, 7, 7),
        *(tuple(rng.randrange(-1, 14) for _ in range(4)) for _ in range(400)),
    }
    polygons_df = table(
        [(n, geometry(*rings)) for n, rings in enumerate(polygons)],
        f"polygon int, rings {GEOMETRY_TYPE}",
    )

    clipped_df = compute_clipped_lengths(
        table(edges, "x1 double, y1 double, x2 double, y2 double"), polygons_df, 2.0
    )

    actual = group_rows_by(rows_of(clipped_df), "x1", "y1", "x2", "y2", "polygon")
    for edge, (polygon_id, rings) in itertools.product(edges, enumerate(polygons)):
        boundary = [(*a, *b) for ring in rings for a, b in itertools.pairwise(ring)]
        expected = brute_force.compute_length_inside(
            tuple(map(Fraction, edge)), boundary
        )
        assert sum(
            row["length"] for row in actual[(*edge, polygon_id)]
        ) == pytest.approx(expected, abs=1e-6)


def test_trip_lengths_are_empty_for_empty_inputs(table):
    endpoints_schema = "x1 double, y1 double, x2 double, y2 double"
    assert compute_trip_lengths(
        table([], endpoints_schema),
        table([], f"{endpoints_schema}, length double"),
        1.0,
    ).isEmpty()
