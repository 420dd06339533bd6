"""Deterministic k-means clustering of 2D points.

Each iteration of Lloyd's algorithm is one aggregation over all points. Centres are initialised from a coarse
histogram, so only one or two iterations are needed. Unlike with MLlib's sampling-based initialisation, the result
does not depend on partitioning or row order, and no cluster is left empty.
"""

import numpy as np
from pyspark.sql import DataFrame

from arborline.functions.geometry import squared_length
from arborline.functions.sql import literal, literals
from arborline.operators.keyed import aggregate

HISTOGRAM_BINS = 48
HISTOGRAM_RESTARTS = 3
HISTOGRAM_ITERATIONS = 40

Centre = tuple[float, float]


def _fit_histogram(
    bins: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[Centre]]:
    """Run weighted k-means++ on bins encoded as complex numbers and return the cost and centres."""
    rng = np.random.default_rng(seed)
    centres, sampling_weights = np.empty(0, complex), weights
    while len(centres) < k and sampling_weights.any():
        centres = np.append(
            centres, rng.choice(bins, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * np.abs(bins[:, None] - centres).min(axis=1) ** 2
    for _ in range(HISTOGRAM_ITERATIONS):
        labels = np.unique(
            np.abs(bins[:, None] - centres).argmin(axis=1), return_inverse=True
        )[1]
        weighted_sums = np.bincount(labels, weights * bins.real) + 1j * np.bincount(
            labels, weights * bins.imag
        )
        centres = weighted_sums / np.bincount(labels, weights)
    return float(weights @ np.abs(bins - centres[labels]) ** 2), [
        (centre.real, centre.imag) for centre in centres
    ]


def _initialise_centres(points: DataFrame, k: int) -> list[Centre]:
    """Fit initial centres to a histogram of at most (HISTOGRAM_BINS + 1) ** 2 rows. Empty input yields no centres."""
    min_x, min_y, extent = points.selectExpr(
        "min(x)", "min(y)", "greatest(max(x) - min(x), max(y) - min(y))"
    ).first()
    if not extent:
        return [] if extent is None else [(min_x, min_y)]
    bin_width = extent / HISTOGRAM_BINS
    bin_exprs = [
        f"floor(({axis} - {literal(origin)}) / {literal(bin_width)})"
        for axis, origin in (("x", min_x), ("y", min_y))
    ]
    bin_x, bin_y, weights = np.array(
        sorted(aggregate(points, bin_exprs, "count(*)").collect()), float
    ).T
    bins = min_x + (bin_x + 0.5) * bin_width + 1j * (min_y + (bin_y + 0.5) * bin_width)
    return min(
        _fit_histogram(bins, weights, k, seed) for seed in range(HISTOGRAM_RESTARTS)
    )[1]


def _assign_clusters(points: DataFrame, centres: list[Centre]) -> DataFrame:
    squared_distances = ", ".join(
        squared_length(f"x - {literal(x)}", f"y - {literal(y)}") for x, y in centres
    )
    xs, ys = (f"array({literals(values)})" for values in zip(*centres))
    return (
        points.selectExpr("*", f"array({squared_distances}) AS _costs")
        .selectExpr(
            *points.columns,
            "CAST(array_position(_costs, array_min(_costs)) AS int) AS cluster",
        )
        .selectExpr(
            "*",
            f"element_at({xs}, cluster) AS centre_x",
            f"element_at({ys}, cluster) AS centre_y",
        )
    )


def k_means(points: DataFrame, k: int, tolerance: float = 0.002) -> DataFrame:
    """Add ``cluster`` (1-based), ``centre_x`` and ``centre_y`` to points with finite ``x`` and ``y``.

    Produces ``k`` clusters, or one per distinct position if there are fewer. Each point is assigned to its nearest
    centre. At convergence, moving the centres to their means would lower the cost by at most the fraction
    ``tolerance``. ``points`` is scanned once per iteration, so it should be materialized.
    """
    centres = _initialise_centres(points, k) or [(0.0, 0.0)]
    while True:
        assigned = _assign_clusters(points, sorted(centres))
        clusters = aggregate(
            assigned,
            ["centre_x", "centre_y"],
            "count(*) AS n",
            f"sum({squared_length('x - centre_x', 'y - centre_y')}) AS cost",
            # Decimal sums are exact, so the result does not depend on row order.
            *(
                f"CAST(avg(CAST({axis} AS decimal(24, 9))) AS double) AS mean_{axis}"
                for axis in "xy"
            ),
            *(
                f"{agg_func}({axis}) AS {agg_func}_{axis}"
                for agg_func in ("min", "max")
                for axis in "xy"
            ),
        ).collect()

        centres = []
        cost_reduction = 0.0
        num_missing = k - len(clusters)
        for cluster in sorted(
            clusters, key=lambda row: (-row.n, row.centre_x, row.centre_y)
        ):
            x = cluster.mean_x if cluster.min_x < cluster.max_x else cluster.min_x
            y = cluster.mean_y if cluster.min_y < cluster.max_y else cluster.min_y
            cost_reduction += cluster.n * (
                (x - cluster.centre_x) ** 2 + (y - cluster.centre_y) ** 2
            )
            if cluster.max_x - cluster.min_x >= cluster.max_y - cluster.min_y:
                split_centres = {(cluster.min_x, y), (cluster.max_x, y)}
            else:
                split_centres = {(x, cluster.min_y), (x, cluster.max_y)}
            new_centres = split_centres if num_missing else {(x, y)}
            num_missing -= len(new_centres) - 1
            centres.extend(new_centres)
        if len(centres) == len(clusters) and cost_reduction <= tolerance * sum(
            cluster.cost for cluster in clusters
        ):
            return assigned
