"""Batch conversions between Arrow arrays and NumPy matrices on executors."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)


def columns_to_matrix(columns: Iterable[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow double columns into an ``(n_rows, n_cols)`` matrix; nulls become NaN."""
    return np.array([column.to_numpy(zero_copy_only=False) for column in columns]).T


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert a matrix to an Arrow binary array holding the raw bytes of each row."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (n_cols * matrix.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(), n_rows, buffers)
