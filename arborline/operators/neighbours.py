"""Exact k-nearest-neighbour self-join, at any point density.

A fixed search radius would degenerate into a cross join in dense areas. Instead, each point gets its own search
radius (``reach``), an upper bound on the distance to its k-th neighbour derived from adjacent points on a
space-filling curve. The search is then limited to that radius, using cubes of matching size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from arborline.functions.geohash import interleave_bits
from arborline.functions.sphere import cartesian_columns
from arborline.functions.sql import literal
from arborline.operators.cubes import (
    CUBE_COLUMNS,
    POSITION_COLUMNS,
    TOLERANCE_M,
    join_probes_to_targets,
    cube_key_exprs,
    explode_probe_cubes,
)
from arborline.operators.keyed import aggregate, top_n_per_key, join_dimension
from arborline.scratch import checkpoint_eagerly


def _sort_by_z_order(points: DataFrame) -> DataFrame:
    """Sort points by a two-part Z-order key: centimetre resolution, then the remaining precision of a double."""
    scaled = [f"({coordinate} + 180) * {2**22}" for coordinate in POSITION_COLUMNS]
    coarse = interleave_bits(*(f"floor({value})" for value in scaled))
    fine = interleave_bits(*(f"floor({value} % 1 * {2**30})" for value in scaled))
    return (
        points.selectExpr("*", f"{coarse} AS coarse", f"{fine} AS fine")
        .repartitionByRange("coarse", "fine", "id")
        .sortWithinPartitions("coarse", "fine")
    )


def _with_search_radius(points: DataFrame, k: int, radius: float) -> DataFrame:
    """Add the search radius ``reach`` and the matching cube ``level``.

    ``reach`` covers ``k`` other points whenever ``radius`` does. Any ``k`` points give a valid upper bound, so each
    batch is processed independently of other batches and tasks.
    """
    half_window = 2 * k + 2

    def append_search_radius(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squared_distances = 0.0
            for axis in "xyz":
                coordinates = batch[axis].to_numpy()
                padded = np.pad(coordinates, half_window, constant_values=np.inf)
                windows = np.lib.stride_tricks.sliding_window_view(
                    padded, 2 * half_window + 1
                )
                squared_distances += (windows - coordinates[:, None]) ** 2
            kth_distance = np.sqrt(np.partition(squared_distances, k, axis=1)[:, k])
            yield batch.append_column(
                "reach", pa.array(np.minimum(kth_distance, radius) + TOLERANCE_M)
            )

    sorted_points = _sort_by_z_order(points).selectExpr(
        "id", *POSITION_COLUMNS, *cartesian_columns()
    )
    with_radius = sorted_points.mapInArrow(
        append_search_radius,
        StructType([*sorted_points.schema, StructField("reach", DoubleType())]),
    )
    return with_radius.selectExpr(
        "*",
        f"CAST(greatest(floor(log(4, {literal(radius)} / reach)), 0) AS int) AS level",
    )


def find_nearest_neighbours(points: DataFrame, k: int, radius: float) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``radius`` metres, breaking ties by lowest id.

    ``points`` needs a unique ``id`` and the position columns. Returns ``id``, ``neighbour_id``, ``distance_m`` and
    ``rank_no``.
    """
    cube_width = 2.0 * radius
    with_radius = checkpoint_eagerly(_with_search_radius(points, k, radius))
    probes = explode_probe_cubes(with_radius, cube_width)

    # Among co-located points only the lowest ids can be neighbours. Keep k + 1, as one may be the query point itself.
    point_columns = ["id", *POSITION_COLUMNS, "x", "y", "z"]
    eligible = top_n_per_key(with_radius, POSITION_COLUMNS, ["id"], k + 1).selectExpr(
        *point_columns, "0 AS level"
    )
    # Replicate a target to a finer level only where a query point probes that level.
    root_cube_keys = [
        f"shiftright({column}, 2 * level) AS {column}" for column in CUBE_COLUMNS
    ]
    finer_levels = aggregate(
        probes.where("level > 0"), root_cube_keys, "collect_set(level) AS levels"
    )
    targets = join_dimension(
        eligible.selectExpr("*", *cube_key_exprs(cube_width)),
        finer_levels,
        CUBE_COLUMNS,
    ).selectExpr(
        *point_columns, "explode(array_append(coalesce(levels, array()), 0)) AS level"
    )

    pairs = join_probes_to_targets(probes, targets, cube_width, radius).selectExpr(
        "id", "other.id AS neighbour_id", "distance_m"
    )
    return top_n_per_key(
        pairs.where("id <> neighbour_id"), ["id"], ["distance_m", "neighbour_id"], k
    )
