"""A blocked Bloom filter, built with an aggregation and probed on the executors.

An entry sets one bit in each of the eight 32-bit words of a single block, so a probe touches one
cache line (Putze et al., 2007). At 16 bits per entry, the false positive rate is about 1 in 750.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, shiftrightunsigned, xxhash64

from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

# Cap the broadcast at 32 MiB. Larger inputs only increase the false positive rate.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
_BIT_INDEX_WIDTH = 5
_BLOCK_SHIFT = _WORDS_PER_BLOCK * _BIT_INDEX_WIDTH


def build_bloom_filter(
    df: DataFrame, *columns: str, bits_per_entry: float = 16
) -> Callable[..., Column]:
    """Return a membership test for ``columns`` of ``df``. Its only errors are false positives."""
    n_blocks = min(
        ceil(df.count() * bits_per_entry / (32 * _WORDS_PER_BLOCK)) or 1, MAX_BLOCKS
    )
    hashes = df.select(xxhash64(*columns).alias("hash"))
    word_aggs = [
        expr(
            f"bit_or(shiftleft(1, int(shiftright(hash, {word * _BIT_INDEX_WIDTH}) & 31)))"
        )
        for word in range(_WORDS_PER_BLOCK)
    ]
    block_id = shiftrightunsigned("hash", _BLOCK_SHIFT) % n_blocks
    block_ids, *word_columns = (
        hashes.groupBy(block_id).agg(*word_aggs).toArrow().columns
    )
    blocks = np.zeros((n_blocks, _WORDS_PER_BLOCK), np.int32)
    blocks[block_ids.to_numpy()] = np.column_stack(word_columns)
    blocks_bc = df.sparkSession.sparkContext.broadcast(blocks.view(np.uint32))

    @arrow_udf("boolean")
    def probe(values: pa.Array) -> pa.Array:
        unsigned = values.to_numpy().view(np.uint64)
        bit_indices = (
            unsigned[:, None]
            >> np.arange(_WORDS_PER_BLOCK, dtype=np.uint64) * _BIT_INDEX_WIDTH
            & 31
        )
        return pa.array(
            (
                blocks_bc.value[(unsigned >> _BLOCK_SHIFT) % n_blocks] >> bit_indices
                & 1
            ).all(1)
        )

    return lambda *values: probe(xxhash64(*values))
