"""A perceptual image hash that is invariant to scale, brightness and contrast.

The image is divided into 4 x 4 equal cells, numbered in row-major order. For each pair of cells i < j, ordered by i and
then j, the fingerprint has '1' if cell i is strictly brighter and '0' otherwise.
"""

import numpy as np

CELLS_PER_SIDE = 4
FINGERPRINT_BITS = CELLS_PER_SIDE**2 * (CELLS_PER_SIDE**2 - 1) // 2


def _compute_pixel_weights(n_pixels: int) -> np.ndarray:
    """Return the overlap of each cell with each pixel along one axis, scaled so that all weights are integers."""
    cell_bounds = np.arange(CELLS_PER_SIDE + 1) * n_pixels
    pixel_bounds = np.arange(n_pixels + 1) * CELLS_PER_SIDE
    return np.diff(np.diff(np.minimum.outer(cell_bounds, pixel_bounds), axis=0), axis=1)


def fingerprint(pixels: np.ndarray) -> str:
    """Compute the perceptual hash of an image with shape (height, width, channels).

    A pixel's brightness is the sum of its channels. All sums use exact integer arithmetic.
    """
    height, width, _ = pixels.shape
    cells = (
        _compute_pixel_weights(height)
        @ pixels.sum(axis=2, dtype=np.int64)
        @ _compute_pixel_weights(width).T
    ).ravel()
    i, j = np.triu_indices(len(cells), 1)
    return "".join(np.where(cells[i] > cells[j], "1", "0"))
