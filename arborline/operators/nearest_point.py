"""Exact nearest-neighbour join between two point tables, at any point density.

A query point is compared with all targets in a cube only if the cube is sparse. Dense cubes are subdivided level by
level. At each level, one sample target per dense cube tightens the query's search radius, and only cubes still within
that radius are searched. This avoids a cross join when many query points lie close to many targets.
"""

import itertools

from pyspark.sql import DataFrame

from arborline.functions.geometry import squared_length
from arborline.functions.sphere import cartesian_columns
from arborline.functions.sql import literal
from arborline.operators.cubes import (
    BOUNDS_AGGREGATES,
    CUBE_COLUMNS,
    POSITION_COLUMNS,
    TOLERANCE_M,
    MIN_CUBE_WIDTH_M,
    join_probes_to_targets,
    cube_key_exprs,
    explode_probe_cubes,
)
from arborline.operators.keyed import aggregate, keep_first, join_dimension, union_all
from arborline.scratch import checkpoint_eagerly, materialize_as_parquet

DENSE_CUBE_TARGETS = 64

_QUERY_COLUMNS = [*POSITION_COLUMNS, "x", "y", "z"]
_BOX_IN_RANGE_CONDITION = (
    squared_length(
        *(f"greatest(box.min_{a} - {a}, {a} - box.max_{a}, 0)" for a in "xyz")
    )
    + " <= reach * reach"
)


def _refine_probes(
    probes: DataFrame, samples: DataFrame, finer_targets: DataFrame
) -> DataFrame:
    """Replace probes of dense cubes with probes of the child cubes that could contain the nearest target."""
    sample_distance = "sqrt" + squared_length(
        *(f"{axis} - sample.{axis}" for axis in "xyz")
    )
    # Window partitions stay small because each query point has few cubes in range.
    tightened_radius = f"least(reach, min({sample_distance}) OVER (PARTITION BY {', '.join(POSITION_COLUMNS)}) + {literal(TOLERANCE_M)})"
    dense_probes = join_dimension(probes, samples, CUBE_COLUMNS, "inner").selectExpr(
        *_QUERY_COLUMNS, *CUBE_COLUMNS, f"{tightened_radius} AS reach"
    )
    parent_keys = [f"shiftright({column}, 2) AS {column}" for column in CUBE_COLUMNS]
    boxes = aggregate(
        finer_targets, ["level", *CUBE_COLUMNS], f"struct({BOUNDS_AGGREGATES}) AS box"
    )
    child_cubes = boxes.selectExpr(
        *parent_keys, "box", f"struct(level, {', '.join(CUBE_COLUMNS)}) AS part"
    )
    return materialize_as_parquet(
        join_dimension(dense_probes, child_cubes, CUBE_COLUMNS, "inner")
        .where(_BOX_IN_RANGE_CONDITION)
        .selectExpr(*_QUERY_COLUMNS, "reach", "part.*")
    )


def find_nearest_target(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    crowd: int = DENSE_CUBE_TARGETS,
) -> DataFrame:
    """Add the nearest target's ``target_id`` and ``distance_m``, dropping queries with none within ``radius`` metres.

    Both inputs need the position columns, and ``targets`` needs a unique ``id``. Ties go to the lowest id. Cubes with
    more than ``crowd`` target positions are subdivided. Each distinct position is processed once. Scans ``queries``
    twice.
    """
    cube_width = 5.0 * radius

    def assign_cubes(df: DataFrame, level: int) -> DataFrame:
        return checkpoint_eagerly(
            df.selectExpr("id", *_QUERY_COLUMNS, f"{level} AS level").selectExpr(
                "*", *cube_key_exprs(cube_width)
            )
        )

    target_points = assign_cubes(
        aggregate(targets, POSITION_COLUMNS, "min(id) AS id").selectExpr(
            "*", *cartesian_columns()
        ),
        0,
    )
    query_points = (
        queries.select(*POSITION_COLUMNS)
        .distinct()
        .selectExpr("*", *cartesian_columns())
    )
    probes = explode_probe_cubes(
        query_points.selectExpr(
            "*", "0 AS level", f"{literal(radius + TOLERANCE_M)} AS reach"
        ),
        cube_width,
    )
    pairs = []
    for level in itertools.count(1):
        dense_cubes = checkpoint_eagerly(
            aggregate(
                target_points, CUBE_COLUMNS, "count(*) AS n", "min(id) AS id"
            ).where(f"n > {crowd}")
        )
        if cube_width / 4**level < MIN_CUBE_WIDTH_M or dense_cubes.isEmpty():
            pairs.append(
                join_probes_to_targets(probes, target_points, cube_width, radius)
            )
            break
        pairs.append(
            join_probes_to_targets(
                probes,
                join_dimension(target_points, dense_cubes, CUBE_COLUMNS, "left_anti"),
                cube_width,
                radius,
            )
        )
        samples = target_points.join(dense_cubes, "id", "left_semi").selectExpr(
            *CUBE_COLUMNS, "struct(x, y, z) AS sample"
        )
        target_points = assign_cubes(
            join_dimension(target_points, dense_cubes, CUBE_COLUMNS, "left_semi"), level
        )
        probes = _refine_probes(probes, samples, target_points)

    candidates = union_all(pairs).selectExpr(
        *POSITION_COLUMNS, "other.id AS target_id", "distance_m"
    )
    return join_dimension(
        queries,
        keep_first(candidates, POSITION_COLUMNS, ["distance_m", "target_id"]),
        POSITION_COLUMNS,
        "inner",
    )
