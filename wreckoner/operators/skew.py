"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from wreckoner.sources.tables import create_small_dataframe

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 8_000_000

HOT_KEYS = 2_000
SAMPLED_SHARE = 0.01
MAX_SALTS = 4_096

_KEY_HASH = "_spread_key_hash"
_SALTS = "_spread_salts"
_SALT = "_spread_salt"


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup_df`` that has few rows per key. Null keys match.

    The lookup table is broadcast if its measured size is small enough. Otherwise the hot keys of
    ``rows`` are salted using ``salt_by``, which should vary within a key, and the matching lookup
    rows are replicated once per salt. The result is the same either way. Both inputs may be read
    twice, so persist any that are expensive to compute. ``strategy`` is the shuffle join hint.
    """
    if is_broadcastable(lookup_df):
        return _null_safe_join(rows, lookup_df, keys, how, "broadcast")
    hot_keys_df = broadcast(_find_hot_keys(rows, keys))
    n_salts = coalesce(_SALTS, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn(_KEY_HASH, xxhash64(*keys)).join(
            hot_keys_df, _KEY_HASH, "left"
        )
        return joined_df.withColumn(_SALT, salt).drop(_KEY_HASH, _SALTS)

    rows = add_salt(
        rows, when(n_salts > 1, pmod(xxhash64(salt_by), n_salts)).otherwise(0)
    )
    lookup_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return _null_safe_join(rows, lookup_df, [*keys, _SALT], how, strategy).drop(_SALT)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within both the row and byte limits for a broadcast."""
    sizes = df.select(octet_length(to_json(struct("*")))).take(BROADCAST_ROWS + 1)
    return (
        len(sizes) <= BROADCAST_ROWS
        and sum(size for (size,) in sizes) <= BROADCAST_BYTES
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return hot key hashes and salt counts: one salt per sampled row, up to ``MAX_SALTS``."""
    counts_df = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .groupBy(xxhash64(*keys).alias(_KEY_HASH))
        .count()
    )
    hot_keys = counts_df.filter("count > 1").orderBy(desc("count")).take(HOT_KEYS)
    salt_counts = [(key_hash, min(count, MAX_SALTS)) for key_hash, count in hot_keys]
    return create_small_dataframe(
        rows.sparkSession, salt_counts, f"{_KEY_HASH} long, {_SALTS} long"
    )


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, hint: str
) -> DataFrame:
    key_aliases = {key: f"_spread_table_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases).hint(hint), conditions, how
    )
    return joined_df.drop(*key_aliases.values())
