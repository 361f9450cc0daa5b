"""Reproduce the seeded bootstrap and feature sampling of MLlib's random forests.

A grid search must use identical samples for its forests to match those that MLlib fits with the
same hyperparameters. NumPy provides none of the required random number generators.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from wreckoner.runtime import register_module_by_value

register_module_by_value(__name__)

_SUBSET_BATCH_SIZE = 1024

# The lower 33 bits of a monotonically increasing id hold the row offset within its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


def draw_bootstrap_samples(df: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Return a ``slot`` each time a tree samples a row, preserving partitioning and row order.

    A slot is ``row_offset * n_trees + tree_index``, starting from 0 in each partition.
    """
    spark = df.sparkSession
    java = spark._jvm.org.apache.spark.api.java
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    exploded_df = df.select(explode(array_repeat(lit(0), n_trees)))
    slots_df = exploded_df.withColumn("slot", monotonically_increasing_id())
    pair_rdd = getattr(slots_df._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.LONG())
    ).javaRDD()
    # Of Spark's samplers, only the JVM stratified sampler matches MLlib's Poisson sampling.
    sampled_rdd = (
        java.JavaPairRDD.fromJavaRDD(pair_rdd)
        .sampleByKey(True, {0: 1.0}, seed + 1)
        .values()
    )
    sampled_jdf = spark._jsparkSession.createDataset(
        sampled_rdd.rdd(), encoders.LONG()
    ).toDF()
    slot = col("value").bitwiseAND(_PARTITION_OFFSET_MASK)
    return DataFrame(sampled_jdf, spark).select(slot.alias("slot"))


def sample_feature_subsets(seed: int, n_features: int) -> Iterator[tuple[int, ...]]:
    """Yield each node's candidate features by reservoir sampling. Earlier features win ties."""
    subset_size = math.ceil(math.sqrt(n_features))
    rng = _lcg_random_ints(seed)
    while True:
        high, low = (
            np.fromiter(rng, np.uint32, 2 * _SUBSET_BATCH_SIZE)
            .view("i4")
            .reshape(-1, 2)
            .T
        )
        uniforms = _xorshift_uniforms((high.astype(np.int64) << 32) + low)
        reservoirs = np.tile(np.arange(subset_size), (_SUBSET_BATCH_SIZE, 1))
        for feature in range(subset_size, n_features):
            indices = (next(uniforms) * (feature + 1)).astype(np.intp)
            reservoirs[indices < subset_size, indices[indices < subset_size]] = feature
        yield from map(tuple, reservoirs.tolist())


def tree_order(spark: SparkSession, trees: Iterable[int]) -> list[int]:
    """Return tree ids in Scala Map order, in which MLlib queues children for feature sampling."""
    keys = spark._jvm.PythonUtils.toScalaMap(
        dict.fromkeys(sorted(trees), 0)
    ).keysIterator()
    return list(map(int, keys.mkString(" ").split()))


def _lcg_random_ints(seed: int) -> Iterator[int]:
    state = seed ^ 0x5DEECE66D
    while True:
        state = (state * 0x5DEECE66D + 11) % 2**48
        yield state >> 16


def _xorshift_uniforms(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield arrays of uniform random numbers, using one XORShift generator per seed."""
    seed_words = seeds.astype(">i8").view("<u4").reshape(-1, 2).T
    low_bits = _murmur_hash(seed_words, np.uint32(0x3C074A61))
    state = _murmur_hash(seed_words, low_bits).astype(np.uint64) << 32 | low_bits
    while True:
        mantissa = 0
        for n_bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            mantissa = mantissa << n_bits | state & (1 << n_bits) - 1
        yield mantissa * 2.0**-53


def _murmur_hash(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        hashes = hashes ^ (word << 15 | word >> 17) * 0x1B873593
        hashes = (hashes << 13 | hashes >> 19) * 5 + 0xE6546B64
    hashes ^= 4 * len(words)
    hashes = (hashes ^ hashes >> 16) * 0x85EBCA6B
    hashes = (hashes ^ hashes >> 13) * 0xC2B2AE35
    return hashes ^ hashes >> 16
