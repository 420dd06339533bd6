"""Heuristic arc routing: plan short routes that traverse given streets, for street groups of any size.

Each group's streets are partitioned along a space-filling curve into *territories* of bounded size. One task plans each
territory: for every period, it chooses the order and direction of the streets that are due, using distances within the
territory only. The legs between stops are then measured on the full network, across territories and groups.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from arborline.functions.geometry import z_order
from arborline.operators.grid import ENDPOINT_COLUMNS
from arborline.operators.keyed import aggregate, join_dimension
from arborline.operators.ordered import OrderedSequences
from arborline.operators.trips import (
    STREETS_PER_TASK,
    find_junction_components,
    compute_trip_lengths,
)
from arborline.scratch import checkpoint_eagerly
from arborline.session import run_concurrently

# Multiplier on the Euclidean distance, used to estimate the driving distance between disconnected points.
DETOUR_FACTOR = 1.4
TYPICAL_LEG_LENGTH = 8000.0

_STOP_TYPE = pa.struct(
    {
        "period": pa.string(),
        "stop_no": pa.int32(),
        "forwards": pa.bool_(),
        "trip": pa.struct(dict.fromkeys(ENDPOINT_COLUMNS, pa.float64())),
    }
)


def _compute_distance_matrix(
    endpoints: np.ndarray, lengths: np.ndarray, num_junctions: int
) -> np.ndarray:
    """Compute a territory's all-pairs junction distances with Floyd-Warshall; unreachable pairs are infinite."""
    distances = np.full((num_junctions, num_junctions), np.inf)
    np.minimum.at(distances, (endpoints, endpoints[:, ::-1]), lengths[:, None])
    np.fill_diagonal(distances, 0)
    for via in range(num_junctions):
        np.minimum(distances, distances[:, via, None] + distances[via], out=distances)
    return distances


def optimise_route(
    endpoints: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise a route with 2-opt; return the street order and each street's endpoints in driving direction."""
    # Start and end at a dummy depot with zero distance to every junction, so the route can start and end anywhere.
    depot = np.full((1, 2), len(distances))
    distances = np.pad(distances, (0, 1))
    order = np.arange(-1, len(endpoints) + 1)
    route = np.concatenate([depot, endpoints, depot])
    while True:
        exits, entries = route[:-1, 1], route[1:, 0]
        legs = distances[exits, entries]
        gains = np.triu(
            legs[:, None]
            + legs
            - distances[np.ix_(exits, exits)]
            - distances[np.ix_(entries, entries)],
            1,
        )
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        if not gains[i, j] > 1e-9 * legs.sum():
            return order[1:-1], route[1:-1]
        order[i + 1 : j + 1] = order[j:i:-1]
        route[i + 1 : j + 1] = route[j:i:-1, ::-1]


def _plan_territory_routes(streets: pa.Table) -> pa.Table:
    streets = streets.sort_by("position")
    x1, y1, x2, y2, lengths = (
        streets[name].to_numpy() for name in ("x1", "y1", "x2", "y2", "length")
    )
    junctions, endpoints = np.unique(
        np.concatenate([x1 + 1j * y1, x2 + 1j * y2]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1).T
    network_distances = _compute_distance_matrix(endpoints, lengths, len(junctions))
    distances = np.where(
        np.isfinite(network_distances),
        network_distances,
        DETOUR_FACTOR * np.abs(junctions[:, None] - junctions),
    )

    street_periods = streets["periods"].to_pylist()
    street_indices = []
    stops = []
    for period in set().union(*street_periods):
        due_indices = np.flatnonzero([period in periods for periods in street_periods])
        order, route = optimise_route(endpoints[due_indices], distances)
        legs = zip(
            junctions[np.append(route[0, 0], route[:-1, 1])], junctions[route[:, 0]]
        )
        details = zip(
            route[:, 0] == endpoints[due_indices[order], 0],
            ((a.real, a.imag, b.real, b.imag) for a, b in legs),
        )
        street_indices.extend(due_indices[order])
        stops.extend(
            (period, stop_no, *detail) for stop_no, detail in enumerate(details, 1)
        )
    return streets.take(pa.array(street_indices, pa.int64())).append_column(
        "stop", pa.array(stops, _STOP_TYPE)
    )


def plan_routes(streets: DataFrame, keys: Sequence[str], max_streets: int) -> DataFrame:
    """Plan routes per key, returning one stop for each street and period in which it is due.

    Each street has a unique ``id``, endpoints ``x1``, ``y1``, ``x2`` and ``y2``, a ``length``, and a possibly empty
    array of ``periods``. Adds ``period``; the 1-based ``route_no`` and ``stop_no``; whether the street is driven
    ``forwards``; and ``leg``, the distance from the previous stop. ``leg`` is the shortest path length when
    ``along_streets`` is true, and an estimate when no path exists.
    """
    z_order_expr = z_order("(x1 + x2) / 2", "(y1 + y2) / 2")
    z_ordered = OrderedSequences.of(
        streets.selectExpr("*", f"{z_order_expr} AS place"), keys, ["place", "id"]
    )
    group_sizes = aggregate(z_ordered.rows, keys, "count(*) AS n")
    route_no_expr = f"CAST(position - 1 AS decimal(19)) * ((n + {max_streets - 1}) DIV {max_streets}) DIV n + 1 AS route_no"
    numbered = join_dimension(
        z_ordered.scan(totals={"position": "1"}).rows, group_sizes, keys
    )
    territories = numbered.selectExpr(*streets.columns, "position", route_no_expr)
    schema = StructType(
        [*territories.schema, StructField("stop", from_arrow_type(_STOP_TYPE))]
    )
    # Repartition explicitly: territories are small but CPU-heavy, so size-based partitioning would use very few cores.
    spark = streets.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        z_ordered.rows.count() // STREETS_PER_TASK,
    )
    by_territory = territories.repartition(num_partitions, *keys, "route_no").groupBy(
        *keys, "route_no"
    )
    planned_routes, components = run_concurrently(
        spark,
        lambda: checkpoint_eagerly(
            by_territory.applyInArrow(_plan_territory_routes, schema)
        ),
        lambda: find_junction_components(z_ordered.rows),
    )
    stops = planned_routes.selectExpr(
        *streets.drop("periods").columns, "route_no", "stop.*"
    )
    trip_lengths = compute_trip_lengths(
        stops.select("trip.*"), z_ordered.rows, TYPICAL_LEG_LENGTH, networks=components
    )
    stops_with_lengths = join_dimension(
        stops,
        trip_lengths.selectExpr(
            f"struct({', '.join(ENDPOINT_COLUMNS)}) AS trip", "length AS way"
        ),
        ["trip"],
    )
    leg_expr = f"coalesce(way, {DETOUR_FACTOR}D * hypot(trip.x2 - trip.x1, trip.y2 - trip.y1)) AS leg"
    return stops_with_lengths.selectExpr(
        "*", leg_expr, "way IS NOT NULL AS along_streets"
    ).drop("trip", "way")
