"""Shingle set comparison within a tile: size filter, bitmap filter, then exact verification.

Each set is hashed into a bitmap. Every bit that differs between two bitmaps implies at least one
shingle found in only one of the sets, so the Hamming distance yields an upper bound on the overlap.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

BITS_PER_SHINGLE = 6
_EDGE_COLUMNS = ("node", "other", "n_common", "n_either")


class TileMember(NamedTuple):
    """A document in a tile. Members with the same ``label`` are already known to be connected.

    In a similar pair, the smaller set is ``leading``; see ``shingle_census.profile_shingle_sets``.
    """

    tile: int
    label: int
    n_shingles: int
    leading: bool
    shared: bytes


def find_tile_edges(
    members: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Return edges (node, other, n_common, n_either) between the labels of similar tile members.

    With ``spanning``, return only edges that merge two components within their tile.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(tile)
            for _, tile in groupby(_iter_members(batches), key=lambda row: row.tile)
        )
        edges = (
            edge for tile in tiles for edge in _iter_edges(tile, threshold, spanning)
        )
        for edge_batch in batched(edges, 10_000):
            yield pa.record_batch(list(np.array(edge_batch).T), names=_EDGE_COLUMNS)

    tiles = members.select(*TileMember._fields).repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", "n_shingles", "label")
    return sorted_tiles.mapInArrow(
        compare_tiles, ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
    )


def _iter_edges(
    members: Sequence[TileMember], threshold: Fraction, spanning: bool
) -> Iterator[tuple]:
    """Yield the edges between similar ``members``, which must be sorted by ascending set size."""
    sets = [np.frombuffer(member.shared, np.uint64) for member in members]
    sizes = np.array([member.n_shingles for member in members])
    labels = np.array([member.label for member in members])
    n_shared = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)
    numerator, denominator = threshold.as_integer_ratio()
    candidate_ends = sizes.searchsorted(sizes * denominator // numerator, side="right")

    for i, member in enumerate(members[:-1]):
        if not member.leading:
            continue
        candidates = (
            i + 1 + np.flatnonzero(labels[i + 1 : candidate_ends[i]] != labels[i])
        )
        if not len(candidates):
            continue
        min_overlaps = -(
            -(sizes[i] + sizes[candidates]) * numerator // (numerator + denominator)
        )
        distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=int
        )
        passes_filter = (
            n_shared[i] + n_shared[candidates] - distances >= 2 * min_overlaps
        )
        for j, min_overlap in zip(
            candidates[passes_filter], min_overlaps[passes_filter]
        ):
            n_common = (
                _intersection_size(sets[i], sets[j]) if labels[j] != labels[i] else 0
            )
            if n_common >= min_overlap:
                yield labels[j], labels[i], n_common, sizes[i] + sizes[j] - n_common
                if spanning:
                    labels[labels == labels[j]] = labels[i]


def build_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting one bit per hash."""
    n_bits = 64 * (max(map(len, sets)) * BITS_PER_SHINGLE // 64 + 1)
    bits = np.zeros((len(sets), n_bits), bool)
    for row, shingles in zip(bits, sets):
        row[shingles % n_bits] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted arrays."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[TileMember]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from map(TileMember, *batch.slice(start, 256).to_pydict().values())
