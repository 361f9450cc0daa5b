"""Executor-side helpers for Arrow batches of text and packed numeric arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 1 << 19


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, e.g. [0, 1, 0, 1, 2] for sizes [2, 3]."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about 512 KiB to bound memory. Nulls become empty strings."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        filled = chunk.fill_null("")
        starts = sizes_to_offsets(pc.binary_length(filled).to_numpy())[:-1]
        for start, end in pairwise(find_run_offsets(starts // SLICE_BYTES)):
            yield filled[start:end]


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat ``dtype`` array and its row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` into a binary column with one segment per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
