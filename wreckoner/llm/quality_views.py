"""Content and metadata feature views for document quality classification.

The content view holds language-independent character, word and repetition statistics. The metadata
view ignores the words, and uses only the page's provenance and layout.
"""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    floor,
    lit,
    log2,
    octet_length,
    replace,
)

from wreckoner.arrays import matrix_to_list_array, list_array_to_matrix
from wreckoner.llm.batches import segment_sums, iter_text_slices, unpack_binary
from wreckoner.llm.columns import assign_group, named
from wreckoner.llm.words import hash_words, build_shingle_sets
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

VIEWS = ("content", "metadata")
METADATA_SLOTS = 128

# Byte classes whose frequencies are features. The last two are UTF-8 lead and continuation bytes.
_BYTE_SETS = (
    *(char.encode() for char in string.punctuation),
    string.punctuation.encode(),
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode(),
    string.digits.encode(),
    b" ",
    bytes([*range(9), *range(14, 32), 127]),
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
)
_BYTE_SET_MEMBERSHIP = np.array(
    [[byte in members for members in _BYTE_SETS] for byte in range(256)]
)
_WORD_SIZE_LIMITS = (1, 2, 3, 5, 8, 12, 20)


def content_view(text: str | Column) -> Column:
    """Return the content features of the full text as an array of floats."""

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield matrix_to_list_array(extract_content_features(texts))

    return extract_features(text)


def metadata_view(text: str, columns: Sequence[str]) -> Column:
    """Return hashed feature indices for ``columns`` and for the page's size and line layout."""
    size = octet_length(text)
    n_lines = size - octet_length(replace(text, lit("\n"))) + 1
    layout = [floor(log2(value + 1)) for value in (size, n_lines, size / n_lines)]
    features = [*map(named, columns), *layout]
    return array(
        *(
            assign_group(METADATA_SLOTS, lit(i), feature)
            for i, feature in enumerate(features)
        )
    )


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return a row of byte and word frequencies per text. Square roots amplify small values."""
    data, offsets = unpack_binary(texts, np.uint8)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(256 * np.arange(len(texts)), sizes) + data
    histograms = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    byte_freqs = (
        histograms.astype(float) @ _BYTE_SET_MEMBERSHIP / np.maximum(sizes, 1)[:, None]
    )

    words, lengths = hash_words(texts)
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.bounds[:-1][words.sizes > 0]] = False
    counts = [
        segment_sums(lengths <= limit, words.bounds) for limit in _WORD_SIZE_LIMITS
    ]
    counts.append(segment_sums(repeats_previous, words.bounds))
    for width in (1, 2, 5):
        n_repeated = words.sizes - width + 1 - build_shingle_sets(words, width).sizes
        counts.append(np.maximum(n_repeated, 0))
    word_freqs = (
        np.column_stack([*counts, np.ones(len(texts))]) / (words.sizes + 1)[:, None]
    )
    return np.hstack(
        [np.sqrt(byte_freqs), np.sqrt(word_freqs), word_freqs], dtype=np.float32
    )


def encode_metadata_features(feature_indices: pa.Array) -> np.ndarray:
    """Multi-hot encode each document's hashed feature indices."""
    features = np.zeros((len(feature_indices), METADATA_SLOTS), np.float32)
    np.put_along_axis(features, list_array_to_matrix(feature_indices), 1, axis=1)
    return features


def decode_view_features(view: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a ``content_view`` or ``metadata_view`` column to a feature matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return (
        list_array_to_matrix(column)
        if view == "content"
        else encode_metadata_features(column)
    )
