"""Document fingerprinting with closed syncmers.

A window of ``k`` code points is an anchor if its smallest s-mer (substring of length ``s``) is at
its start or end. Selection depends only on the window, so a passage has the same anchors wherever
it is copied. Anchors are at most ``k - s`` apart, so texts that share ``2k - s - 1`` consecutive
code points always share one. Matching anchors with the same relative offset merge into passages.

A text shorter than twice that length also gets anchors of half the width, recursively. Two texts
are compared at their finest common width, so a passage that covers half of each text and has at
least two code points is always found.

Null is treated as an empty string. Texts are never truncated, rows are processed independently,
and no shuffle is required.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wreckoner.llm.batches import iter_text_slices
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_COMPARISON_TYPE = pa.struct(
    {"fingerprints": pa.list_(pa.string()), "likeness": pa.list_(pa.float64())}
)
_PASSAGES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "other_start", "length"), pa.int64()))
)


class Fingerprint(NamedTuple):
    """The anchors of a text in position order: their common width, hashes and start offsets.

    For a short text, ``finer`` holds the anchors of the next smaller width.
    """

    width: int
    hashes: np.ndarray
    starts: np.ndarray
    finer: "Fingerprint | None" = None

    def encoded(self) -> str:
        """Serialize to Base64: the width, four bytes per hash, and one per delta-encoded offset.

        Finer anchors are appended after a dot.
        """
        deltas = self.starts.astype(np.uint8)
        deltas[1:] -= deltas[:-1].copy()
        data = (
            bytes([self.width]) + self.hashes.astype("<u4").tobytes() + deltas.tobytes()
        )
        current_level = base64.b64encode(data).decode()
        return (
            f"{current_level}.{self.finer.encoded()}" if self.finer else current_level
        )

    @classmethod
    def decoded(cls, encoded: str) -> "Fingerprint":
        """Deserialize a string produced by ``encoded``."""
        current_level, _, finer_levels = encoded.partition(".")
        data = base64.b64decode(current_level)
        n_anchors = len(data) // 5
        deltas = np.frombuffer(data[1 + 4 * n_anchors :], np.uint8)
        hashes = np.frombuffer(data[1 : 1 + 4 * n_anchors], "<u4")
        return cls(
            data[0],
            hashes,
            deltas.cumsum(dtype=int),
            cls.decoded(finer_levels) if finer_levels else None,
        )


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection parameters. About two in every ``k - s + 1`` windows are anchors."""

    k: int = 40
    s: int = 5

    def __post_init__(self):
        if not 0 < self.s < self.k < 256:
            raise ValueError("closed syncmers need 0 < s < k < 256")

    def of(self, text: str) -> Fingerprint:
        """Fingerprint ``text``, adding finer anchors while half of the text might contain none."""
        anchors = self._anchors(text)
        half_width = (self.k + 1) // 2
        if half_width < 2 or len(text) >= 2 * (2 * self.k - self.s - 1):
            return anchors
        return anchors._replace(
            finer=SyncmerConfig(half_width, min(self.s, half_width - 1)).of(text)
        )

    def _anchors(self, text: str) -> Fingerprint:
        """Return the anchors of width ``k``, or the whole text as one anchor if it has none."""
        if len(text) >= self.k:
            smer_hashes = self.inner_hashes(text)
            last_offset = self.k - self.s
            window_min = _sliding_minimum(smer_hashes, last_offset + 1)
            starts = np.flatnonzero(
                (smer_hashes[:-last_offset] == window_min)
                | (smer_hashes[last_offset:] == window_min)
            )
            if len(starts):
                tile_hashes = smer_hashes[
                    starts[:, None] + [*range(0, last_offset, self.s), last_offset]
                ]
                weights = np.full(tile_hashes.shape[1], _HASH_MULTIPLIER).cumprod(
                    dtype=np.uint32
                )
                return Fingerprint(self.k, tile_hashes @ weights, starts)
        text_hash = np.uint32([xxhash.xxh32_intdigest(text.encode())])
        return Fingerprint(min(len(text), self.k), text_hash, np.zeros(1, np.int64))

    def inner_hashes(self, text: str) -> np.ndarray:
        """Hash every substring of length ``s``. These hashes define the s-mer ordering."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) - self.s + 1, np.uint32)
        for offset in range(self.s):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return (hashes ^ (hashes >> 15)) * _HASH_MULTIPLIER


def fingerprint(
    text: str | Column, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return a text's fingerprint as a string for storage. Equal texts have equal fingerprints."""
    return compare_texts(text, syncmers=syncmers)["fingerprints"][0]


def compare_texts(
    text: str | Column, *others: str | Column, syncmers: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return a struct of all ``fingerprints`` and the first text's similarity to each other text.

    The similarity, ``likeness``, is the fraction of both texts' anchored code points that fall in
    shared passages: 1 for equal texts, and 0 for texts with no common anchor.
    """

    def compare_row(texts: list[str | None]) -> tuple[list[str], list[float]]:
        fingerprints = [syncmers.of(value or "") for value in texts]
        return [fp.encoded() for fp in fingerprints], [
            _compute_similarity(fingerprints[0], fp) for fp in fingerprints[1:]
        ]

    @arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare_all(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for text_batch, others_batch in batches:
            others_iter = iter(others_batch)
            for texts in iter_text_slices(text_batch):
                rows = [
                    compare_row([first_text, *next(others_iter).as_py()])
                    for first_text in texts.to_pylist()
                ]
                yield pa.array(rows, _COMPARISON_TYPE)

    return compare_all(text, array(*others).cast("array<string>"))


def shared_passages(left: str | Column, right: str | Column) -> Column:
    """Return the passages (start, other_start, length) shared by two serialized fingerprints.

    Offsets and lengths are in code points. The result is null if either fingerprint is null.
    """

    def match_pair(
        pair: tuple[str | None, str | None],
    ) -> list[tuple[int, int, int]] | None:
        return (
            None
            if None in pair
            else list(zip(*_match_passages(*map(Fingerprint.decoded, pair))))
        )

    @arrow_udf(from_arrow_type(_PASSAGES_TYPE))
    def match_all(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match_pair, zip(left_batch.to_pylist(), right_batch.to_pylist()))),
            _PASSAGES_TYPE,
        )

    return match_all(left, right)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _select_finest_common_width(
    left: Fingerprint, right: Fingerprint
) -> tuple[Fingerprint, Fingerprint]:
    """Return both fingerprints at the smallest anchor width they have in common."""
    while left.finer and right.finer:
        left, right = left.finer, right.finer
    return left, right


def _match_passages(
    left: Fingerprint, right: Fingerprint
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match the n-th occurrences of equal anchors and merge contiguous matches with equal shift."""
    left, right = _select_finest_common_width(left, right)
    _, left_indices, right_indices = np.intersect1d(
        _salt_by_occurrence(left.hashes),
        _salt_by_occurrence(right.hashes),
        assume_unique=True,
        return_indices=True,
    )
    if not len(left_indices):
        return left_indices, left_indices, left_indices
    order = left_indices.argsort()
    starts = left.starts[left_indices[order]]
    shifts = right.starts[right_indices[order]] - starts
    is_boundary = (shifts[1:] != shifts[:-1]) | (starts[1:] - starts[:-1] > left.width)
    is_first = np.concatenate([[True], is_boundary])
    is_last = np.concatenate([is_boundary, [True]])
    return (
        starts[is_first],
        (starts + shifts)[is_first],
        starts[is_last] + left.width - starts[is_first],
    )


def _salt_by_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes unique by salting each with its occurrence index."""
    order = hashes.argsort(kind="stable")
    sorted_hashes = hashes[order]
    salted_hashes = hashes.astype(np.int64)
    salted_hashes[order] += (
        np.arange(len(hashes)) - sorted_hashes.searchsorted(sorted_hashes)
    ) << 32
    return salted_hashes


def _compute_similarity(left: Fingerprint, right: Fingerprint) -> float:
    left, right = _select_finest_common_width(left, right)
    left_starts, right_starts, lengths = _match_passages(left, right)
    if not len(lengths):
        return 0.0
    anchored_length = sum(
        int(fp.starts[-1] - fp.starts[0]) + fp.width for fp in (left, right)
    )
    shared_length = _covered_length(left_starts, lengths) + _covered_length(
        right_starts, lengths
    )
    return shared_length / anchored_length if anchored_length else 1.0


def _covered_length(starts: np.ndarray, lengths: np.ndarray) -> int:
    """Count the code points covered by at least one passage."""
    total = max_end = 0
    for start, end in sorted(zip(starts.tolist(), (starts + lengths).tolist())):
        total += max(end - max(start, max_end), 0)
        max_end = max(max_end, end)
    return total
