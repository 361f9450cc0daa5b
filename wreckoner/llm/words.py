"""Vectorized 64-bit hashing of words and word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wreckoner.llm.batches import sizes_to_offsets, positions_in_segments, unpack_binary
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_PREFIX_BYTE_MASKS = np.uint64([(1 << 8 * n) - 1 for n in range(9)])


class RaggedArray(NamedTuple):
    """Flattened per-text values, where text ``i`` maps to ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """Number of values per text."""
        return np.diff(self.bounds)


def hash_words(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes of each text's ASCII-lowercased words and the word lengths in bytes."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, token_offsets = unpack_binary(tokens.flatten(), np.uint8)
    is_nonempty = token_offsets[1:] > token_offsets[:-1]
    starts = token_offsets[:-1][is_nonempty]
    lengths = np.diff(token_offsets)[is_nonempty]
    bounds = sizes_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]

    # Hash each word in 8-byte chunks, mixing in each chunk's position, and sum the chunk hashes.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    n_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * positions_in_segments(n_chunks)
    chunks = uint64_windows[np.repeat(starts, n_chunks) + chunk_offsets]
    remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
    chunks &= _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunks = _mix_hash_bits(chunks + remaining_bytes.astype(np.uint64) * _GOLDEN)
    return (
        RaggedArray(
            _mix_hash_bits(np.add.reduceat(chunks, sizes_to_offsets(n_chunks)[:-1])),
            bounds,
        ),
        lengths,
    )


def build_shingle_sets(word_hashes: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    n_words = word_hashes.sizes
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    padded_sizes = np.maximum(n_words, shingle_size)
    offsets = sizes_to_offsets(padded_sizes)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[np.repeat(offsets[:-1], n_words) + positions_in_segments(n_words)] = (
        word_hashes.values
    )

    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= _GOLDEN
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    shingles = _mix_hash_bits(
        rolling_hashes[
            np.repeat(offsets[:-1], n_shingles) + positions_in_segments(n_shingles)
        ]
    )

    bounds = sizes_to_offsets(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = shingles != np.roll(shingles, 1)
    is_distinct[bounds[:-1][n_shingles > 0]] = True
    return RaggedArray(shingles[is_distinct], sizes_to_offsets(is_distinct)[bounds])


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_A
    values = (values ^ (values >> 27)) * _MIX_B
    return values ^ (values >> 31)
