"""Multiply two row blocks of a sparse binary matrix to count the columns shared by each pair of rows."""

import numpy as np
import pyarrow as pa

from arborline.llm.arrays import lengths_to_offsets, concat_ranges, chunk_by_size

# Approximate cost of one scatter-add, measured in multiply-adds of a dense matrix product.
SCATTER_COST = 500
PAIRS_AT_ONCE = 1 << 20
DENSE_COLUMNS_AT_ONCE = 2048


class _CscBlock:
    """A row block in compressed sparse column (CSC) format."""

    def __init__(
        self, rows: pa.ListArray, column_indices: np.ndarray, n_columns: int
    ) -> None:
        self.n_rows = len(rows)
        self.counts = np.bincount(column_indices, minlength=n_columns)
        self._starts = lengths_to_offsets(self.counts)
        self._rows = rows.value_parent_indices().to_numpy()[np.argsort(column_indices)]

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_rows, len(columns)), np.float32)
        matrix[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return matrix


def overlap_counts(left_rows: pa.ListArray, right_rows: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T``, where each row is given as a list of its distinct nonzero columns.

    The product is the sum of one outer product per column. Sparse columns scatter-add their few row pairs, while
    dense columns are batched into dense matrix multiplications.
    """
    left_entries = left_rows.flatten().to_numpy()
    right_entries = right_rows.flatten().to_numpy()
    columns, column_indices = np.unique(
        np.concatenate([left_entries, right_entries]), return_inverse=True
    )
    left = _CscBlock(left_rows, column_indices[: len(left_entries)], len(columns))
    right = _CscBlock(right_rows, column_indices[len(left_entries) :], len(columns))
    overlaps = np.zeros((left.n_rows, right.n_rows), np.int64)
    n_pairs = left.counts * right.counts
    is_dense = n_pairs * SCATTER_COST > overlaps.size

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), DENSE_COLUMNS_AT_ONCE):
        column_batch = dense_columns[start : start + DENSE_COLUMNS_AT_ONCE]
        overlaps += (left.dense(column_batch) @ right.dense(column_batch).T).astype(
            np.int64
        )

    sparse_columns = np.flatnonzero(~is_dense & (n_pairs > 0))
    for chunk in chunk_by_size(n_pairs[sparse_columns], PAIRS_AT_ONCE):
        entry_columns = np.repeat(
            sparse_columns[chunk], left.counts[sparse_columns[chunk]]
        )
        left_indices = np.repeat(
            left.rows_of(sparse_columns[chunk]), right.counts[entry_columns]
        )
        flat_indices = left_indices * right.n_rows + right.rows_of(entry_columns)
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps
