"""Mix sources to target weights by upsampling and downsampling their documents.

Only partial sums per source and task are shuffled. Targets come from running sums over the table
of sources, so this scales to one source per web site.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wreckoner.llm.columns import row_struct
from wreckoner.llm.words import WORD_PATTERN
from wreckoner.operators.running import SEGMENT, segment_by_range, with_preceding
from wreckoner.operators.skew import skew_aware_join
from wreckoner.sources.storage import checkpointed

Weights = Mapping[str, float] | Sequence[float]

N_CANDIDATE_SEEDS = 32

_PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A budget of ``share`` times the corpus size is split by source weight; see ``source_targets``.
    A source's sampling rate is its target divided by its size. Each document gets floor(rate)
    copies, plus one with probability equal to the fractional part, using a seeded hash of its id.
    Sampling variance could leave a small source far from its target, so each source tries several
    seeds derived from ``seed`` and uses the one with the lowest error. Results are deterministic.

    A null text has size 0, and a null source is a separate source. Sources without words get no
    copies. Duplicate rows all count and get the same number of copies; rows without an id are
    hashed by their text.
    """
    rows = _build_mix_plan(
        docs, row_struct(docs, without=_PLAN_COLUMNS), weights, share, max_repeats, seed
    )
    return rows.select("row.*", *_PLAN_COLUMNS)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Resample ``docs``, emitting the number of copies that ``plan_mix`` assigns to each row."""
    rows = _build_mix_plan(docs, row_struct(docs), weights, share, max_repeats, seed)
    return rows.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")


def source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Add the ``target`` word count to rows of ``source`` and ``source_size``.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. A target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed by weight.
    """
    weight = col("weight")
    cap = col("source_size") * max_repeats
    weighted = checkpointed(_with_source_weights(sizes, weights))
    budget = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources saturate in order of cap / weight. Each gives a candidate level (words
    # per unit weight) assuming exactly the preceding ones are capped; the true level is the maximum.
    order = [cap / weight, col("source")]
    running_sums = with_preceding(
        segment_by_range(weighted.filter(weight > 0), *order),
        keys=[],
        order=order,
        sums={"full_size": cap, "full_weight": weight},
        totals={"all_weight": weight},
    )
    uncapped_weight = greatest(col("all_weight") - col("full_weight"), weight)
    level = (
        running_sums.agg(F.max((budget - col("full_size")) / uncapped_weight)).first()[
            0
        ]
        or 0.0
    )
    return weighted.select(
        "source", "source_size", least(weight * level, cap).alias("target")
    )


def word_count(text: str | Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def _build_mix_plan(
    docs: DataFrame,
    row: Column,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    fallback_key = when(col("doc_id").isNull(), col("text"))
    sample_hash = xxhash64(lit(seed), "doc_id", fallback_key).alias("lot")
    rows = docs.select(row, "source", word_count("text").alias("size"), sample_hash)
    doc_sizes = checkpointed(rows.drop("row"))
    source_sizes = checkpointed(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rates = source_targets(source_sizes, weights, share, max_repeats).withColumn(
        "rate", rate
    )

    sampled_sizes = [
        F.sum(col("size") * _copies(lit(candidate)))
        for candidate in range(N_CANDIDATE_SEEDS)
    ]
    abs_errors = transform("taken", lambda n_words: F.abs(n_words - col("target")))
    best_seed = (array_position(abs_errors, array_min(abs_errors)) - 1).cast("int")
    by_source = skew_aware_join(doc_sizes, rates, ["source"], "lot").groupBy(
        rates.columns
    )
    source_plans = (
        by_source.agg(array(*sampled_sizes).alias("taken"))
        .withColumn("seed", best_seed)
        .drop("taken")
    )
    planned = skew_aware_join(rows, checkpointed(source_plans), ["source"], "lot")
    return planned.withColumn("copies", _copies(col("seed")))


def _copies(seed: Column) -> Column:
    """Stochastically round ``rate`` to a number of copies, using a seeded hash."""
    uniform = shiftrightunsigned(xxhash64("lot", seed), 11) / 2**53
    return floor("rate").cast("int") + (uniform < col("rate") % 1).cast("int")


def _with_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative ones")
    if isinstance(weights, Mapping):
        weight_map = create_map(*map(lit, chain(*zip(weights, map(float, values)))))
        return sizes.withColumn("weight", coalesce(weight_map[col("source")], lit(0.0)))
    order = [asc_nulls_last("source")]
    ranked = with_preceding(
        segment_by_range(sizes, *order), [], order, sums={"rank": lit(1)}
    )
    round_robin_weight = get(
        lit(list(map(float, values))), (col("rank") % len(values)).cast("int")
    )
    return ranked.withColumn("weight", round_robin_weight).drop(SEGMENT, "rank")
