"""Deterministic, hash-based splitting of rows into training and held-out sets."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

SEED = 42
TRAIN_TEST = {"train": 0.75, "test": 0.25}
TRAIN_VALIDATION_TEST = {"train": 0.60, "validation": 0.15, "test": 0.25}

_HASH_BUCKETS = 1 << 32


def assign_split(
    key: Column, fractions: Mapping[str, float] = TRAIN_TEST, seed: int = SEED
) -> Column:
    """Return each row's split name, assigned with the probabilities given in ``fractions``.

    Assignment uses a hash of the row's key. Unlike ``randomSplit``, it needs no sort and is
    independent of partitioning, task retries, the feature set and the other rows.
    """
    normalized_hash = pmod(xxhash64(lit(seed), key), lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    *names, last_split = fractions
    upper_bounds = accumulate(fractions.values())
    cases = [
        when(normalized_hash < bound, name) for name, bound in zip(names, upper_bounds)
    ]
    return coalesce(*cases, lit(last_split))
