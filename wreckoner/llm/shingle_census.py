"""Compute shingle document frequencies to find each document's shared and rarest shingles.

Documents are partitioned into chunks of a few megabytes, and shingles are hashed into buckets. Each
chunk sends one packed row of counts to each bucket, which returns the totals greater than 1. A
shingle therefore costs about four bytes in the shuffle and is sent only once per chunk, even if it
occurs in every document. Collisions between truncated hashes can only overestimate a total, so no
similar pair is missed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.llm.batches import (
    sizes_to_offsets,
    pack_binary,
    find_run_offsets,
    iter_text_slices,
    unpack_binary,
)
from wreckoner.llm.columns import assign_group, repartition_by_group
from wreckoner.llm.words import RaggedArray, hash_words, build_shingle_sets
from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

BYTES_PER_CHUNK = 8_000_000
CHUNKS_PER_TASK = 4
_BYTES_PER_ROW = 64

_COUNTS = "chunk int, bucket int, keys binary, counts binary"
_SETS = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "shared": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "n_leading": pa.int64(),
    }
)


def profile_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per document with its ``doc_id`` and shingle set size ``n_shingles``.

    The remaining columns apply only to documents that share enough shingles with the corpus to
    reach ``threshold``:

    - ``digest``: a hash of the whole set.
    - ``shared``: the sorted 64-bit hashes of the shingles that also occur in other documents.
    - ``rarest``: the shared shingles for prefix filtering, rarest first. The prefix is long enough
      that any two similar sets have a prefix shingle in common.
    - ``n_leading``: the length of the shorter prefix that contains that common shingle when this
      set is the smaller of the two.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    n_chunks = ceil((texts_df.agg(F.sum(row_bytes)).first()[0] or 1) / BYTES_PER_CHUNK)

    def count_shingles(chunk: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        keys = (
            _bucket_keys(shingle_sets.values, n_chunks)
            for shingle_sets in _iter_shingle_sets(rows["text"], width)
        )
        return _count_keys(chunk[0], np.concatenate(list(keys)))

    def profile_chunk(rows: pa.Table, totals: pa.Table) -> pa.Table:
        lookup_frequencies = _build_frequency_lookup(totals)
        doc_ids = rows["doc_id"]
        profiles = []
        for shingle_sets in _iter_shingle_sets(rows["text"], width):
            frequencies = lookup_frequencies(
                _bucket_keys(shingle_sets.values, n_chunks)
            )
            profiles.append(
                _build_set_profiles(
                    doc_ids[: len(shingle_sets.sizes)],
                    shingle_sets,
                    frequencies,
                    threshold,
                )
            )
            doc_ids = doc_ids[len(shingle_sets.sizes) :]
        return pa.concat_tables(profiles)

    def repartition_and_group(df: DataFrame, group_col: str) -> GroupedData:
        return repartition_by_group(df, group_col, n_chunks, CHUNKS_PER_TASK).groupBy(
            group_col
        )

    # Both passes reuse the same shuffle of the texts.
    chunk = assign_group(n_chunks, "doc_id", "text").cast("int")
    chunks = repartition_and_group(texts_df.withColumn("chunk", chunk), "chunk")
    totals_df = repartition_and_group(
        chunks.applyInArrow(count_shingles, _COUNTS), "bucket"
    ).applyInArrow(_aggregate_counts, _COUNTS)
    return chunks.cogroup(repartition_and_group(totals_df, "chunk")).applyInArrow(
        profile_chunk, from_arrow_schema(_SETS)
    )


def _iter_shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[RaggedArray]:
    return (
        build_shingle_sets(hash_words(text_slice)[0], width)
        for text_slice in iter_text_slices(texts)
    )


def _bucket_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each hash with its bucket ID."""
    return (shingles >> 32) * n_buckets >> 32 << 32 | shingles.astype(np.uint32)


def _count_keys(chunk: pa.Scalar, keys: np.ndarray) -> pa.Table:
    keys.sort()
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    bucket_offsets = find_run_offsets(distinct_keys >> 32)
    return pa.table(
        {
            "chunk": pa.repeat(chunk, len(bucket_offsets) - 1),
            "bucket": (distinct_keys[bucket_offsets[:-1]] >> 32).astype(np.int32),
            "keys": pack_binary(distinct_keys.astype(np.uint32), bucket_offsets),
            "counts": pack_binary(
                np.diff(run_offsets).astype(np.uint32), bucket_offsets
            ),
        }
    )


def _aggregate_counts(blocks: pa.Table) -> pa.Table:
    """Replace one bucket's per-chunk counts with global totals, dropping keys that occur once."""
    keys, offsets = unpack_binary(blocks["keys"], np.uint32)
    counts, _ = unpack_binary(blocks["counts"], np.uint32)
    order = keys.argsort().astype(np.uint32)
    run_offsets = find_run_offsets(keys[order])
    sums = np.add.reduceat(counts[order], run_offsets[:-1], dtype=np.int64)
    sums = sums.clip(max=np.iinfo(np.uint32).max, out=sums).astype(np.uint32)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(sums, np.diff(run_offsets))
    shared_indices = np.flatnonzero(totals > 1)
    offsets = shared_indices.searchsorted(offsets)
    columns = [
        pack_binary(keys[shared_indices], offsets),
        pack_binary(totals[shared_indices], offsets),
    ]
    aggregated = pa.table(
        [blocks["chunk"], blocks["bucket"], *columns], names=blocks.column_names
    )
    return aggregated.filter(np.diff(offsets) > 0)


def _build_frequency_lookup(totals: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping keys to frequencies, defaulting to 1 for keys not in ``totals``."""
    if not totals.num_rows:
        return np.ones_like
    totals = totals.sort_by("bucket")
    low_bits, offsets = unpack_binary(totals["keys"], np.uint32)
    counts, _ = unpack_binary(totals["counts"], np.uint32)
    sorted_keys = (
        np.repeat(totals["bucket"].to_numpy().astype(np.uint64) << 32, np.diff(offsets))
        | low_bits
    )

    def lookup_frequencies(keys: np.ndarray) -> np.ndarray:
        indices = np.minimum(sorted_keys.searchsorted(keys), len(sorted_keys) - 1)
        return np.where(sorted_keys[indices] == keys, counts[indices], 1)

    return lookup_frequencies


def _build_set_profiles(
    doc_ids: pa.ChunkedArray,
    shingle_sets: RaggedArray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    def compute_min_overlap(fraction: Fraction) -> np.ndarray:
        return -(-shingle_sets.sizes * fraction.numerator // fraction.denominator)

    n_shared = np.diff(sizes_to_offsets(frequencies > 1)[shingle_sets.bounds])
    n_rarest = n_shared - compute_min_overlap(threshold) + 1
    n_leading = n_shared - compute_min_overlap(2 * threshold / (1 + threshold)) + 1
    digests, shared, rarest = ([None] * len(doc_ids) for _ in range(3))
    for row in np.flatnonzero(
        (n_rarest > 0) & (n_shared > 0) & doc_ids.is_valid().to_numpy()
    ):
        doc_slice = slice(*shingle_sets.bounds[row : row + 2])
        shingles = shingle_sets.values[doc_slice]
        counts = frequencies[doc_slice]
        frequency_order = counts.argsort(kind="stable")[-n_shared[row] :]
        digests[row] = xxhash.xxh3_128_digest(shingles)
        shared[row] = shingles[counts > 1].tobytes()
        rarest[row] = shingles[frequency_order[: n_rarest[row]]].view(np.int64)
    return pa.table(
        [doc_ids, shingle_sets.sizes, digests, shared, rarest, n_leading], schema=_SETS
    )
