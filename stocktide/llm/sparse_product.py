"""Compute one block of the product of a document-by-n-gram incidence matrix and its transpose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stocktide.llm.batches import (
    iter_bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
)
from stocktide.llm.count_tables import argsort_hashes

# Accumulating one pair by index costs about as much as this many cells of a dense product.
_DENSE_CELLS_PER_PAIR = 256
_MAX_CELLS_PER_BATCH = 1 << 21


def overlap_counts(
    rows: pa.ListArray, left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of a left row and a right row.

    ``rows`` lists each row's distinct 64-bit column keys, and the masks select the rows on each side. Sparse
    columns are accumulated pair by pair; the rest use dense matrix multiplication.
    """
    keys = rows.flatten().to_numpy().view(np.uint64)
    order = argsort_hashes(keys)
    row_indices = rows.value_parent_indices().to_numpy()[order]
    columns = np.cumsum(run_start_mask(keys[order])) - 1
    left = _CscMatrix(row_indices, columns, left_mask)
    right = _CscMatrix(row_indices, columns, right_mask)

    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    pair_counts = left.heights * right.heights
    is_dense = pair_counts * _DENSE_CELLS_PER_PAIR > counts.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for batch in iter_bounded_slices(
        np.full(len(dense_columns), left.n_rows + right.n_rows), _MAX_CELLS_PER_BATCH
    ):
        counts += (
            left.dense(dense_columns[batch]) @ right.dense(dense_columns[batch]).T
        ).astype(np.int64)
    for batch in iter_bounded_slices(pair_counts[sparse_columns], _MAX_CELLS_PER_BATCH):
        column_indices, left_rows = left.entries(sparse_columns[batch])
        entry_indices, right_rows = right.entries(sparse_columns[batch][column_indices])
        flat_indices = left_rows[entry_indices] * right.n_rows + right_rows
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node id in its component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


class _CscMatrix:
    """A subset of the incidence matrix's rows in compressed sparse column (CSC) format."""

    def __init__(
        self, row_indices: np.ndarray, columns: np.ndarray, row_mask: np.ndarray
    ):
        entry_mask = row_mask[row_indices]
        self.n_rows = int(row_mask.sum())
        self.heights = np.bincount(columns[entry_mask], minlength=columns[-1] + 1)
        self._rows, self._starts = (np.cumsum(row_mask) - 1)[
            row_indices[entry_mask]
        ], lengths_to_offsets(self.heights)

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``columns`` and the row index of each non-zero entry in those columns."""
        column_indices, positions = expand_ranges(
            self._starts[columns], self.heights[columns]
        )
        return column_indices, self._rows[positions]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        column_indices, row_indices = self.entries(columns)
        matrix = np.zeros((self.n_rows, len(columns)), np.float32)
        matrix[row_indices, column_indices] = 1
        return matrix
