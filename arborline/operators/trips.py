"""Point-to-point shortest path lengths for many trips between the junctions of a street network.

No street is shorter than the Euclidean distance between its endpoints, so a path of length r stays within the square of
radius r around its start. Trips are partitioned by a grid with that cell size, and each cell's task searches the streets
in its 3x3 neighbourhood. Trips that need a longer path are retried on a coarser grid.

If a neighbourhood exceeds the per-task street limit, its trips are searched over *tiles* of bounded size instead. Each
iteration searches within tiles and propagates every trip's improvements at boundary junctions to the neighbouring
tiles. Both searches are exact, and the number of streets per task is bounded regardless of map size or trip length.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arborline.functions.geometry import z_order
from arborline.functions.sql import literal
from arborline.operators.components import connected_components
from arborline.operators.grid import ENDPOINT_COLUMNS
from arborline.operators.keyed import (
    aggregate,
    semi_join,
    anti_join,
    join_dimension,
    union_all,
)
from arborline.operators.ordered import OrderedSequences
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet
from arborline.session import run_concurrently

RADIUS_GROWTH_FACTOR = 4
STREETS_PER_TASK = 100_000
FRONTIER_ROWS_PER_TASK = 1_000
_CELL_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*ENDPOINT_COLUMNS, "length"], pa.float64()),
        "is_settled": pa.bool_(),
    }
)
_TILE_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*ENDPOINT_COLUMNS, "x", "y", "driven"], pa.float64()),
        "tile": pa.int64(),
    }
)
_AT_GOAL_CONDITION = "x = x2 AND y = y2"
_PASSABLE_CONDITION = "length < 1e300"
_NODE_ID_EXPRS = [
    f"concat(x{endpoint} + 0, ' ', y{endpoint} + 0) AS {name}"
    for endpoint, name in ((1, "src"), (2, "dst"))
]

Junction = tuple[float, float]
AdjacencyList = dict[Junction, list[tuple[Junction, float]]]


def _network(streets: pa.Table) -> AdjacencyList:
    adjacency = defaultdict(list)
    for x1, y1, x2, y2, length in zip(
        *streets.select([*ENDPOINT_COLUMNS, "length"]).to_pydict().values()
    ):
        adjacency[x1, y1].append(((x2, y2), length))
        adjacency[x2, y2].append(((x1, y1), length))
    return adjacency


def _a_star_search(
    adjacency: AdjacencyList,
    starts: Iterable[tuple[Junction, float]],
    goal: Junction,
    radius: float,
) -> Iterator[tuple[float, float, Junction]]:
    """Run A* search, yielding (lower bound on trip length, distance so far, junction) for each visited junction.

    Stops after yielding the goal or the first junction whose lower bound exceeds ``radius``.
    """
    frontier = sorted(
        (distance + math.dist(start, goal), distance, start)
        for start, distance in starts
    )
    visited = set()
    lower_bound = 0.0
    while frontier and goal not in visited and lower_bound <= radius:
        lower_bound, distance, junction = heapq.heappop(frontier)
        if junction not in visited:
            visited.add(junction)
            yield lower_bound, distance, junction
            for neighbour, length in adjacency[junction]:
                if neighbour not in visited:
                    heapq.heappush(
                        frontier,
                        (
                            distance + length + math.dist(neighbour, goal),
                            distance + length,
                            neighbour,
                        ),
                    )


def _search_cell(trips: pa.Table, streets: pa.Table, radius: float) -> pa.Table:
    """Return each trip's length if it is within ``radius``, otherwise the estimate at which its search stopped."""
    adjacency, results = _network(streets), []
    for trip in trips.select(ENDPOINT_COLUMNS).to_pylist():
        start = (trip["x1"], trip["y1"])
        goal = (trip["x2"], trip["y2"])
        *_, (lower_bound, _, last_junction) = _a_star_search(
            adjacency, [(start, 0.0)], goal, radius
        )
        results.append(
            {
                **trip,
                "length": lower_bound,
                "is_settled": last_junction == goal and lower_bound <= radius,
            }
        )
    return pa.Table.from_pylist(results, _CELL_RESULT_SCHEMA)


def _search_tile(offers: pa.Table, streets: pa.Table) -> pa.Table:
    """Extend each trip from its frontier (``offers``) to the tile's boundary junctions and its goal, within its radius."""
    adjacency = _network(streets)
    boundary_junctions = set()
    starts_by_trip = defaultdict(list)
    for endpoint in "12":
        boundary_coords = streets.filter(streets[f"is_shared{endpoint}"]).select(
            [f"x{endpoint}", f"y{endpoint}"]
        )
        boundary_junctions.update(zip(*boundary_coords.to_pydict().values()))
    for *trip, x, y, distance in zip(
        *offers.select([*ENDPOINT_COLUMNS, "reach", "tile", "x", "y", "driven"])
        .to_pydict()
        .values()
    ):
        starts_by_trip[tuple(trip)].append(((x, y), distance))

    batches = []
    for (x1, y1, x2, y2, radius, tile), starts in starts_by_trip.items():
        rows = [
            dict(
                zip(
                    _TILE_RESULT_SCHEMA.names,
                    (x1, y1, x2, y2, *junction, distance, tile),
                    strict=True,
                )
            )
            for lower_bound, distance, junction in _a_star_search(
                adjacency, starts, (x2, y2), radius
            )
            if lower_bound <= radius
            and (junction in boundary_junctions or junction == (x2, y2))
        ]
        batches.append(pa.RecordBatch.from_pylist(rows, _TILE_RESULT_SCHEMA))
    return pa.Table.from_batches(batches, _TILE_RESULT_SCHEMA)


def _search_by_cell(
    trips: DataFrame, streets: DataFrame, radius: float, streets_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Search trips per grid cell; return the results and the trips deferred because their neighbourhood is too large."""
    trip_cell_keys = ["cell_x", "cell_y"]
    street_cell_keys = ["home_x", "home_y"]
    cell_exprs = {axis: f"rint({axis}1 / {literal(radius)}) + 0" for axis in "xy"}
    gridded_trips = trips.selectExpr(
        *ENDPOINT_COLUMNS,
        *(f"{expr} AS cell_{axis}" for axis, expr in cell_exprs.items()),
    )
    gridded_streets = streets.selectExpr(
        "*", *(f"{expr} AS home_{axis}" for axis, expr in cell_exprs.items())
    )
    # Count streets in their own cell, and replicate them only to the neighbouring cells in which a trip starts.
    neighbourhoods = gridded_trips.select(*trip_cell_keys).distinct()
    for axis in "xy":
        neighbours_expr = (
            f"array_distinct(transform(array(-1, 0, 1), step -> cell_{axis} + step))"
        )
        neighbourhoods = neighbourhoods.selectExpr(
            "*", f"explode({neighbours_expr}) AS home_{axis}"
        )
    street_counts = join_dimension(
        neighbourhoods,
        aggregate(gridded_streets, street_cell_keys, "count(*) AS n"),
        street_cell_keys,
        "inner",
    )
    neighbourhood_sizes = materialize_as_parquet(
        street_counts.selectExpr(
            *trip_cell_keys,
            *street_cell_keys,
            "sum(n) OVER (PARTITION BY cell_x, cell_y) AS n_streets",
        )
    )
    small_cells, oversized_cells = (
        neighbourhood_sizes.where(f"n_streets {op} {streets_per_task}")
        for op in ("<=", ">")
    )
    small_cell_trips = anti_join(gridded_trips, oversized_cells, trip_cell_keys)
    by_cell = small_cell_trips.groupBy(*trip_cell_keys).cogroup(
        join_dimension(gridded_streets, small_cells, street_cell_keys, "inner").groupBy(
            *trip_cell_keys
        )
    )
    schema = (
        "x1 double, y1 double, x2 double, y2 double, length double, is_settled boolean"
    )
    results = checkpoint_eagerly(
        by_cell.applyInArrow(
            lambda cell_trips, cell_streets: _search_cell(
                cell_trips, cell_streets, radius
            ),
            schema,
        )
    )
    return results, semi_join(
        gridded_trips, oversized_cells, trip_cell_keys
    ).selectExpr(*ENDPOINT_COLUMNS, f"{literal(radius)} AS reach")


def _tiles(streets: DataFrame, streets_per_task: int) -> tuple[DataFrame, DataFrame]:
    """Return the streets with their ``tile`` and a boundary flag per endpoint, and the ``tiles`` of each junction."""
    z_ordered = OrderedSequences.of(
        streets.selectExpr("*", f"{z_order('x1', 'y1')} AS place"),
        [],
        ["place", *ENDPOINT_COLUMNS],
    )
    numbered = z_ordered.scan(totals={"position": "1"}).rows
    tiled_streets = checkpoint_eagerly(
        numbered.selectExpr(
            *ENDPOINT_COLUMNS,
            "length",
            f"(position - 1) DIV {streets_per_task} AS tile",
        )
    )
    endpoints = tiled_streets.selectExpr("tile", "stack(2, x1, y1, x2, y2) AS (x, y)")
    junction_tiles = checkpoint_eagerly(
        aggregate(endpoints, ["x", "y"], "collect_set(tile) AS tiles")
    )
    for endpoint in "12":
        boundary_flags = junction_tiles.selectExpr(
            f"x AS x{endpoint}",
            f"y AS y{endpoint}",
            f"size(tiles) > 1 AS is_shared{endpoint}",
        )
        tiled_streets = join_dimension(
            tiled_streets, boundary_flags, [f"x{endpoint}", f"y{endpoint}"]
        )
    return checkpoint_eagerly(tiled_streets), junction_tiles


def _expand_frontier(offers: DataFrame, tiled_streets: DataFrame) -> DataFrame:
    """Expand the frontier (``offers``) within each tile, salting skewed tiles to spread their trips across tasks."""
    salt_counts = aggregate(
        offers, ["tile"], f"count(*) DIV {FRONTIER_ROWS_PER_TASK} + 1 AS n_parts"
    )
    salted_frontier = join_dimension(offers, salt_counts, ["tile"]).selectExpr(
        "*", f"pmod(xxhash64({', '.join(ENDPOINT_COLUMNS)}), n_parts) AS part"
    )
    replicated_streets = join_dimension(
        tiled_streets, salt_counts, ["tile"], "inner"
    ).selectExpr("*", "explode(sequence(0L, n_parts - 1)) AS copy")
    replicated_streets = replicated_streets.withColumnRenamed(
        "tile", "street_tile"
    ).drop("n_parts")
    by_tile = salted_frontier.groupBy("tile", "part").cogroup(
        replicated_streets.groupBy("street_tile", "copy")
    )
    return by_tile.applyInArrow(_search_tile, from_arrow_schema(_TILE_RESULT_SCHEMA))


def _search_within_radius(
    trips: DataFrame, tiled_streets: DataFrame, junction_tiles: DataFrame
) -> DataFrame:
    """Search over tiles and return the ``length`` of the ``trips`` that fit within their search radius (``reach``)."""
    initial_state_exprs = [
        "x1 AS x",
        "y1 AS y",
        "0D AS driven",
        "true AS is_new",
        "-1L AS tile",
    ]
    best_distances = trips.selectExpr(*ENDPOINT_COLUMNS, *initial_state_exprs)
    while True:
        trip_lengths = best_distances.where(_AT_GOAL_CONDITION).selectExpr(
            *ENDPOINT_COLUMNS, "driven AS length"
        )
        improved = join_dimension(
            join_dimension(
                join_dimension(best_distances.where("is_new"), trips, ENDPOINT_COLUMNS),
                trip_lengths,
                ENDPOINT_COLUMNS,
            ),
            junction_tiles,
            ["x", "y"],
        )
        propagation_exprs = [
            "least(reach, length) AS reach",
            "explode(array_remove(tiles, tile)) AS tile",
        ]
        frontier = materialize_as_parquet(
            improved.selectExpr(
                *ENDPOINT_COLUMNS, "x", "y", "driven", *propagation_exprs
            )
        )
        if frontier.isEmpty():
            return trip_lengths
        new_distances = _expand_frontier(frontier, tiled_streets).withColumn(
            "is_new", F.lit(True)
        )
        all_distances = union_all(
            [best_distances.withColumn("is_new", F.lit(False)), new_distances]
        )
        # Break ties in favour of the existing row, so only strictly shorter paths are propagated.
        shortest = aggregate(
            all_distances,
            [*ENDPOINT_COLUMNS, "x", "y"],
            "min(struct(driven, is_new, tile)) AS way",
        )
        best_distances = materialize_as_parquet(
            shortest.select(*ENDPOINT_COLUMNS, "x", "y", "way.*")
        )


def _search_with_expanding_radius(
    trips: DataFrame, streets: DataFrame, streets_per_task: int
) -> Iterator[DataFrame]:
    """Yield trip lengths in batches, growing each trip's ``reach`` until a path is found. Every trip must have a path."""
    pending = materialize_as_parquet(
        trips.selectExpr(
            *ENDPOINT_COLUMNS, "greatest(reach, 2 * hypot(x2 - x1, y2 - y1)) AS reach"
        )
    )
    if pending.isEmpty():
        return
    tiled_streets, junction_tiles = _tiles(streets, streets_per_task)
    while not pending.isEmpty():
        trip_lengths = _search_within_radius(pending, tiled_streets, junction_tiles)
        yield trip_lengths
        pending = materialize_as_parquet(
            anti_join(pending, trip_lengths, ENDPOINT_COLUMNS).selectExpr(
                *ENDPOINT_COLUMNS, f"{RADIUS_GROWTH_FACTOR} * reach AS reach"
            )
        )


def find_junction_components(streets: DataFrame) -> DataFrame:
    """Return each junction (``node``) with the ID of its connected ``component``."""
    edges = streets.where(_PASSABLE_CONDITION).selectExpr(
        *_NODE_ID_EXPRS, f"{z_order('x1', 'y1')} AS place"
    )
    return checkpoint_eagerly(connected_components(edges))


def compute_trip_lengths(
    trips: DataFrame,
    streets: DataFrame,
    initial_radius: float,
    streets_per_task: int = STREETS_PER_TASK,
    networks: DataFrame | None = None,
) -> DataFrame:
    """Return the shortest path ``length`` of each distinct trip whose endpoints are connected.

    ``trips`` and the two-way ``streets`` run from ``x1``, ``y1`` to ``x2``, ``y2``, and streets have a ``length``. Both
    are read several times. ``initial_radius`` should cover most trip lengths and only affects performance. No search
    holds more than ``streets_per_task`` streets at a time. Pass ``networks`` to reuse a precomputed result of
    :func:`find_junction_components`.
    """
    networks = find_junction_components(streets) if networks is None else networks
    distinct_trips = (
        trips.select(*ENDPOINT_COLUMNS).distinct().selectExpr("*", *_NODE_ID_EXPRS)
    )
    for endpoint in ("src", "dst"):
        distinct_trips = join_dimension(
            distinct_trips,
            networks.toDF(endpoint, f"{endpoint}_network"),
            [endpoint],
            "inner",
        )
    passable_streets, pending = run_concurrently(
        trips.sparkSession,
        lambda: checkpoint_eagerly(
            aggregate(
                streets.where(_PASSABLE_CONDITION),
                ENDPOINT_COLUMNS,
                "min(length) AS length",
            )
        ),
        lambda: checkpoint_eagerly(
            distinct_trips.where("src_network = dst_network").select(*ENDPOINT_COLUMNS)
        ),
    )
    radius = initial_radius
    resolved = []
    deferred = []
    while True:
        results, oversized_cell_trips = _search_by_cell(
            pending, passable_streets, radius, streets_per_task
        )
        deferred.append(oversized_cell_trips)
        resolved.append(results.where("is_settled").drop("is_settled"))
        pending = results.where("NOT is_settled")
        min_pending_length = pending.selectExpr("min(length)").first()[0]
        if min_pending_length is None:
            return union_all(
                [
                    *resolved,
                    *_search_with_expanding_radius(
                        union_all(deferred), passable_streets, streets_per_task
                    ),
                ]
            )
        radius = RADIUS_GROWTH_FACTOR * max(radius, min_pending_length / 2)
