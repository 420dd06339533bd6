"""Pairwise polygon overlap ratios under the even-odd rule."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arborline.functions import geometry
from arborline.functions.sql import literal, literals
from arborline.operators.grid import cell, grid_shift_expr, explode_covered_cells
from arborline.operators.keyed import aggregate, join_dimension
from arborline.scratch import checkpoint_eagerly

MAX_CELLS_PER_SIDE = 4
# Strips per pair, in addition to the splits at vertices. A strip's area is approximate only if two edges cross in it.
NUM_UNIFORM_STRIPS = 512
MAX_CROSSINGS_PER_BATCH = 4_000_000


def _integrate_strips(shapes: list[np.ndarray], boundaries: np.ndarray) -> float:
    """Integrate the intersection of ``shapes`` (rows of x1, y1, x2, y2) over horizontal strips by the midpoint rule."""
    midpoints = (boundaries[:-1] + boundaries[1:]) / 2
    x1, y1, x2, y2 = np.concatenate(shapes).T
    first_strip = np.searchsorted(midpoints, np.minimum(y1, y2))
    crossing_counts = np.searchsorted(midpoints, np.maximum(y1, y2)) - first_strip
    if crossing_counts.sum() > MAX_CROSSINGS_PER_BATCH and len(midpoints) > 1:
        mid = len(boundaries) // 2
        return _integrate_strips(shapes, boundaries[: mid + 1]) + _integrate_strips(
            shapes, boundaries[mid:]
        )

    edge_idx = np.repeat(np.arange(len(x1)), crossing_counts)
    strip_idx = (
        np.arange(len(edge_idx))
        - (np.cumsum(crossing_counts) - crossing_counts - first_strip)[edge_idx]
    )
    x = (
        x1[edge_idx]
        + (midpoints[strip_idx] - y1[edge_idx])
        / (y2 - y1)[edge_idx]
        * (x2 - x1)[edge_idx]
    )
    sort_order = np.lexsort((x, strip_idx))
    shape_bit = np.repeat(1 << np.arange(len(shapes)), [len(shape) for shape in shapes])
    inside_all = (
        np.bitwise_xor.accumulate(shape_bit[edge_idx][sort_order])[:-1]
        == 2 ** len(shapes) - 1
    )
    return float(
        (np.diff(x[sort_order]) * np.diff(boundaries)[strip_idx[sort_order][:-1]])[
            inside_all
        ].sum()
    )


def _compute_intersection_area(shapes: list[np.ndarray]) -> float:
    vertex_ys = [shape[:, 1] for shape in shapes]
    bottom = max(y.min() for y in vertex_ys)
    top = min(y.max() for y in vertex_ys)
    boundaries = np.unique(
        np.concatenate(
            [*vertex_ys, np.linspace(bottom, top, NUM_UNIFORM_STRIPS + 1)]
        ).clip(bottom, top)
    )
    return _integrate_strips(shapes, boundaries)


def _compute_pair_areas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_edge_arrays(column: pa.ListArray) -> list[np.ndarray]:
        endpoints = np.column_stack(
            [field.to_numpy() for field in column.flatten().flatten()]
        )
        return np.split(endpoints, np.cumsum(column.value_lengths())[:-1])

    for batch in batches:
        areas = [
            _compute_intersection_area(list(pair))
            for pair in zip(
                to_edge_arrays(batch["edges_a"]), to_edge_arrays(batch["edges_b"])
            )
        ]
        yield batch.select(["shape_a", "shape_b"]).append_column(
            "area", pa.array(areas, pa.float64())
        )


def _join_overlapping_boxes(shapes: DataFrame, cell_size: float) -> DataFrame:
    """Return each pair of shapes with overlapping bounding boxes exactly once, including self-pairs.

    Pairs are joined on the larger shape's grid. To avoid duplicates, a pair is kept only in the cell containing the
    minimum corner of the boxes' intersection.
    """
    # Safe to collect: there is one row per grid level, and there are few levels.
    shifts = [row.own_shift for row in shapes.select("own_shift").distinct().collect()]
    boxes = shapes.drop("edges")
    boxes_per_grid = boxes.selectExpr(
        "*", f"explode(array({literals(shifts or [0])})) AS shift"
    )
    smaller_side = boxes_per_grid.where("shift >= own_shift")
    larger_side = boxes.selectExpr("*", "own_shift AS shift")
    join_keys = ["shift", "cell_x", "cell_y"]
    a, b = (
        explode_covered_cells(side, cell_size).selectExpr(
            *join_keys, f"struct({', '.join(boxes.columns)}) AS {name}"
        )
        for name, side in (("a", smaller_side), ("b", larger_side))
    )
    pairs = a.join(b, join_keys).where(
        "(a.own_shift, a.shape) <= (b.own_shift, b.shape)"
    )
    for axis in "xy":
        corner = f"greatest(a.min_{axis}, b.min_{axis})"
        pairs = pairs.where(f"{corner} < least(a.max_{axis}, b.max_{axis})")
        pairs = pairs.where(f"cell_{axis} = {cell(corner, cell_size, 'shift')}")
    return pairs.selectExpr("a.shape AS shape_a", "b.shape AS shape_b")


def compute_overlap_ratios(
    polygons: DataFrame, cell_size: float, min_ratio: float
) -> DataFrame:
    """Return pairs ``id_a`` < ``id_b`` whose overlap ratio, ``share``, is at least ``min_ratio``.

    The ratio is the intersection area divided by the smaller polygon's area. ``polygons`` needs a unique ``id`` and
    closed ``rings``. Identical shapes are deduplicated before areas are computed.
    ``cell_size`` should be close to the width of a typical polygon.
    """
    hashed = polygons.selectExpr(
        "id", "rings", "unhex(sha2(to_json(rings), 256)) AS shape"
    )
    shift = grid_shift_expr(
        "greatest(max_x - min_x, max_y - min_y)", cell_size, MAX_CELLS_PER_SIDE
    )
    shapes = checkpoint_eagerly(
        aggregate(hashed, ["shape"], "first(rings) AS rings")
        .selectExpr(
            "shape",
            f"{geometry.edges('rings')} AS edges",
            *geometry.bounds_columns("rings"),
        )
        .selectExpr("*", f"{shift} AS own_shift")
    )
    pairs = _join_overlapping_boxes(shapes, cell_size).repartition(
        polygons.sparkSession.sparkContext.defaultParallelism
    )
    for side in "ab":
        pairs = join_dimension(
            pairs,
            shapes.selectExpr(f"shape AS shape_{side}", f"edges AS edges_{side}"),
            [f"shape_{side}"],
        )
    intersections = checkpoint_eagerly(
        pairs.mapInArrow(
            _compute_pair_areas, "shape_a binary, shape_b binary, area double"
        )
    )

    # Drop degenerate shapes: the area of a ring that retraces itself is only floating-point error.
    shape_areas = (
        intersections.where("shape_a = shape_b")
        .selectExpr("shape_a AS shape", "area")
        .join(shapes, "shape")
        .where("area > 1e-14 * greatest(abs(min_x), abs(max_x)) * (max_y - min_y)")
        .select("shape", "area")
    )
    for side in "ab":
        intersections = join_dimension(
            intersections,
            shape_areas.toDF(f"shape_{side}", f"area_{side}"),
            [f"shape_{side}"],
            "inner",
        )
    ratios = intersections.selectExpr(
        "shape_a", "shape_b", "least(area / least(area_a, area_b), 1) AS share"
    )
    ratios = ratios.where(f"share >= {literal(min_ratio)}")
    for side in "ab":
        polygon_ids = hashed.selectExpr(f"shape AS shape_{side}", f"id AS copy_{side}")
        ratios = join_dimension(polygon_ids, ratios, [f"shape_{side}"], "inner")
    return ratios.where("shape_a <> shape_b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS id_a", "greatest(copy_a, copy_b) AS id_b", "share"
    )
