"""Distributed training of many four-class gradient-boosted tree models at once.

MLlib's boosted classifier is binary only, and scans the data once per level of every tree: about
29,000 scans for a grid of 36 hyperparameter combinations. This module fits the grid in 89:

* All models share each pass. Tasks build gradient histograms over their shard of rows, a tree
  aggregation merges these per model, and only the chosen splits and leaf sums reach the driver.
* Models that differ only in their number of rounds are trained once and truncated for prediction.
* Rounds are pipelined. Each pass starts a tree, adds a level to every growing one and fits the
  leaves of the oldest. Splits use the gradients after all earlier trees, with unfinished trees at
  their current depth. Final leaf values are Newton steps on the exact gradients.
* Rows with the same label and bins always have the same gradients, so they are deduplicated per
  feature set and weighted by count. With few features, pass cost stops growing with table size.

The deduplicated rows are stored and cached once for all models of a feature set. Only the margins
are stored per model, and they are checkpointed every few passes. Both tables are in shared storage,
so losing an executor costs only its running tasks.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, replace
from itertools import accumulate, batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    isnan,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wreckoner.arrays import (
    matrix_to_binary_array,
    matrix_to_list_array,
    columns_to_matrix,
)
from wreckoner.functions.features import as_doubles
from wreckoner.operators.learning.boosted_model import (
    Bins,
    BoostedModel,
    Tree,
    add_tree_margins,
    find_best_splits,
    margins_to_probabilities,
    compute_partial_sums,
)
from wreckoner.operators.learning.boosted_rows import ROWS_AT_ONCE, BinnedRows
from wreckoner.operators.learning.examples import Examples
from wreckoner.operators.sketches import approx_bin_edges
from wreckoner.plans.feature_sets import Features, FeatureSets
from wreckoner.plans.grids import Hyperparameters
from wreckoner.runtime import (
    PickledBroadcast,
    cached,
    run_in_parallel,
    register_module_by_value,
)
from wreckoner.schema import N_LABELS, ROAD_FLAGS
from wreckoner.sources.storage import scratch_folder, write_table
from wreckoner.sources.tables import create_small_dataframe

register_module_by_value(__name__)

MOST_ROWS_PER_SHARD = 250_000
FEWEST_ROWS_PER_SHARD = 10_000
PARTIALS_PER_SUM = 32
PASSES_PER_REWRITE = 8

# A task holds 16 bytes per (row, model) pair. Above this many pairs, models train in batches.
MOST_MARGINS_PER_TASK = 3_000_000

# Two model batches run concurrently only if each still has about this many models per task.
FEWEST_MODELS_PER_TASK = 4

# A tree is stored with all 2^depth leaves, so this limits the broadcast size.
MAX_DEPTH = 12

# A shard is a single row of several megabytes, so Parquet must check the page size after each row.
_LARGE_ROWS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHARD = "shard bigint, set_no bigint, binned binary, labels binary, copies binary"
_MARGINS = "task int, model bigint, margins binary"
_PARTIAL = """
    task int, model bigint, cells binary, histograms binary,
    long_places binary, long_sums binary, leaf_sums binary
"""

# A (feature set index, model) pair.
_TrainingModel = tuple[int, BoostedModel]


@dataclass(frozen=True)
class FittedBoosters:
    """A grid's fitted models for one feature set. They can score any rows with these features."""

    features: Features
    shapes: Sequence[tuple[int, float]]
    models: PickledBroadcast[list[BoostedModel]]

    def predictions(self, param_grid: Sequence[Hyperparameters]) -> Column:
        """Return an array column with the predicted label for each entry in ``param_grid``."""
        return self._read(
            param_grid, "int", lambda margins: margins.argmax(axis=0).astype(np.int32)
        )

    def probability(self, params: Hyperparameters) -> Column:
        """Return an array column of the four class probabilities from the model for ``params``."""
        return self._read(
            [params], "double", lambda margins: margins_to_probabilities(margins).T
        )

    def model(self, params: Hyperparameters) -> BoostedModel:
        """Return the model for ``params``, truncated to the requested number of boosting rounds."""
        full_model = self.models.value[
            self.shapes.index(_get_depth_and_learning_rate(params))
        ]
        return replace(
            full_model, finished=full_model.finished[: params["boosting_rounds"]]
        )

    def _read(
        self, param_grid: Sequence[Hyperparameters], kind: str, transform: Callable
    ) -> Column:
        broadcast_models = self.models
        output_keys = [
            (self.shapes.index(_get_depth_and_learning_rate(p)), p["boosting_rounds"])
            for p in param_grid
        ]

        @arrow_udf(f"array<{kind}>")
        def score_batch(*columns: pa.Array) -> pa.Array:
            bins = broadcast_models.value[0].bins
            rows = BinnedRows(bins, bins.of(columns_to_matrix(columns)))
            outputs = {}
            for model_idx, model in enumerate(broadcast_models.value):
                margins = np.zeros((N_LABELS, rows.n_rows), dtype=np.float32)
                n_applied = 0
                for rounds in sorted(
                    rounds for idx, rounds in output_keys if idx == model_idx
                ):
                    margins = add_tree_margins(
                        margins, model.finished[n_applied:rounds], rows
                    )
                    n_applied = rounds
                    outputs[model_idx, rounds] = transform(margins)
            return matrix_to_list_array(
                np.column_stack([outputs[key] for key in output_keys])
            )

        return score_batch(*as_doubles(self.features))


def fit_boosted(
    examples: Examples, feature_sets: FeatureSets, param_grid: Sequence[Hyperparameters]
) -> dict[str, FittedBoosters]:
    """Fit every hyperparameter combination on the training rows of every feature set."""
    configs = sorted({_get_depth_and_learning_rate(params) for params in param_grid})
    if any(depth > MAX_DEPTH for depth, _ in configs):
        raise ValueError(f"boosted trees may be at most {MAX_DEPTH} deep")
    spark = examples.spark
    rounds = max(params["boosting_rounds"] for params in param_grid)
    columns = list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )
    train_df = examples.usable(()).filter(col("split") == "train")
    train_df = train_df.select("label", *as_doubles(columns))
    bins = _choose_bins(examples, train_df, columns)
    bins_by_set = [
        bins.only(list(map(columns.index, features)))
        for features in feature_sets.values()
    ]
    models = [
        [BoostedModel(set_bins, *config) for config in configs]
        for set_bins in bins_by_set
    ]

    with scratch_folder(spark, "boosting") as folder:
        patterns_df = write_table(
            _count_patterns(train_df, bins, bins_by_set), f"{folder}/patterns"
        )
        row_counts = dict(patterns_df.groupBy("set_no").count().collect())
        training_models = [
            (set_idx, model)
            for set_idx in sorted(row_counts)
            for model in models[set_idx]
        ]
        n_rows = max(row_counts.values(), default=1)
        n_cores = spark.sparkContext.defaultParallelism
        n_shards, n_teams = _divide(n_rows, len(training_models), n_cores)
        packed_df = _build_shards(patterns_df, bins_by_set, n_shards)
        shards_df = write_table(packed_df, f"{folder}/rows", **_LARGE_ROWS)

        def train_batch(turn: Sequence[_TrainingModel]) -> None:
            _train(turn, shards_df, n_shards, min(n_teams, len(turn)), rounds)

        # With one wave of tasks per pass, cores sit idle between passes. A second concurrent batch
        # keeps them busy.
        has_enough_models = len(training_models) >= 2 * n_teams * FEWEST_MODELS_PER_TASK
        concurrency = 2 if has_enough_models and n_shards <= n_cores else 1
        run_in_parallel(
            spark,
            train_batch,
            _schedule_model_batches(
                training_models, row_counts, n_shards, n_teams, concurrency
            ),
            concurrency,
        )
    return {
        name: FittedBoosters(features, configs, PickledBroadcast(spark, set_models))
        for (name, features), set_models in zip(feature_sets.items(), models)
    }


def predict(
    examples: Examples, features: Features, params: Hyperparameters
) -> DataFrame:
    """Fit one boosted model on the training rows and return a ``prediction`` per usable row."""
    fitted = fit_boosted(examples, {"only": features}, [params])["only"]
    prediction = fitted.predictions([params])[0].alias("prediction")
    return examples.usable(features).select("id", "split", "label", prediction)


def _get_depth_and_learning_rate(params: Hyperparameters) -> tuple[int, float]:
    return params["max_depth"], params["learning_rate"]


def _choose_bins(examples: Examples, train_df: DataFrame, columns: Features) -> Bins:
    """Bin continuous features by quantile, and boolean and categorical features by value."""
    levels = {
        name: 2 if name in ROAD_FLAGS else examples.levels(name) for name in columns
    }
    quantile_exprs = [
        approx_bin_edges(when(~isnan(name), col(name))).alias(name)
        for name in levels
        if not levels[name]
    ]
    quantiles = train_df.agg(*quantile_exprs).first() if quantile_exprs else {}
    cuts = [
        np.arange(n_levels - 1) if n_levels else np.unique(quantiles[name] or [])
        for name, n_levels in levels.items()
    ]
    categorical_indices = [
        index for index, name in enumerate(columns) if (levels[name] or 0) > 2
    ]
    return Bins(cuts, categorical_indices)


def _count_patterns(
    train_df: DataFrame, bins: Bins, bins_by_set: Sequence[Bins]
) -> DataFrame:
    """Count rows per ``set_no`` and ``pattern`` (bins and label), skipping incomplete rows."""

    def encode_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = columns_to_matrix(batch.drop_columns("label").columns)
            labelled = np.vstack(
                [bins.of(values), batch["label"].to_numpy().astype(bins.dtype)]
            )
            for set_idx, set_bins in enumerate(bins_by_set):
                is_complete = ~np.isnan(values[:, set_bins.columns]).any(axis=1)
                rows = labelled[[*set_bins.columns, -1]].T[is_complete]
                yield pa.record_batch(
                    {
                        "set_no": np.full(len(rows), set_idx),
                        "pattern": matrix_to_binary_array(rows),
                    }
                )

    patterns_df = train_df.mapInArrow(encode_patterns, "set_no bigint, pattern binary")
    return patterns_df.groupBy("set_no", "pattern").count()


def _divide(n_rows: int, n_models: int, n_cores: int) -> tuple[int, int]:
    """Return the number of row shards and the number of model groups per shard.

    Every shard shuffles full histograms, so splitting by model is preferred to splitting by row.
    Picks the fewest shards that maximize core utilization, including in the last wave of tasks.
    """
    min_shards = max(2, math.ceil(n_rows / MOST_ROWS_PER_SHARD))
    if min_shards >= n_cores:
        return math.ceil(min_shards / n_cores) * n_cores, 1
    max_shards = max(min_shards, min(n_cores, n_rows // FEWEST_ROWS_PER_SHARD))
    candidates = [
        (n, max(1, min(n_models // 2, n_cores // n)))
        for n in range(min_shards, max_shards + 1)
    ]
    return max(candidates, key=math.prod)


def _schedule_model_batches(
    training_models: list[_TrainingModel],
    row_counts: Mapping[int, int],
    n_shards: int,
    n_teams: int,
    at_once: int,
) -> list[list[_TrainingModel]]:
    """Split the models into a multiple of ``at_once`` batches with similar numbers of margins.

    A pass takes as long as the slowest of its ``n_teams`` model groups, so models are assigned to
    groups in snake order to balance deep and shallow ones.
    """
    sorted_models = sorted(
        training_models,
        key=lambda entry: (-row_counts[entry[0]], entry[0], -entry[1].max_depth),
    )
    chunks = list(batched(sorted_models, n_teams))
    *row_offsets, n_rows = accumulate(
        (row_counts[chunk[0][0]] for chunk in chunks), initial=0
    )
    n_batches = at_once * math.ceil(
        n_rows / (n_shards * MOST_MARGINS_PER_TASK * at_once)
    )
    batches = {}
    for i, (chunk, offset) in enumerate(zip(chunks, row_offsets)):
        batches.setdefault(offset * n_batches // n_rows, []).extend(
            chunk[::-1] if i % 2 else chunk
        )
    return list(batches.values())


def _build_shards(
    patterns_df: DataFrame, bins_by_set: Sequence[Bins], n_shards: int
) -> DataFrame:
    """Pack the patterns' bins, labels and counts into one row per shard and feature set.

    Patterns are sorted so that each chunk has few distinct categories, and often only counts of 1.
    """

    def pack_shard(rows: pa.Table) -> pa.Table:
        bins = bins_by_set[rows["set_no"][0].as_py()]
        flat_patterns = np.frombuffer(b"".join(rows["pattern"].to_numpy()), bins.dtype)
        labelled = flat_patterns.reshape(rows.num_rows, -1).T
        counts = rows["count"].to_numpy()
        categories = labelled[sorted(bins.unordered, key=bins.widths.__getitem__)]
        order = np.lexsort([*categories, counts > 1])
        labelled = labelled[:, order]
        counts = counts[order]
        packed = {
            "binned": [labelled[:-1].tobytes()],
            "labels": [labelled[-1].astype(np.uint8).tobytes()],
            "copies": [counts.astype(np.min_scalar_type(counts.max())).tobytes()],
        }
        return pa.table(
            {"shard": rows["shard"][:1], "set_no": rows["set_no"][:1], **packed}
        )

    sharded_df = patterns_df.withColumn(
        "shard", pmod(xxhash64("pattern"), lit(n_shards))
    )
    return sharded_df.groupBy("shard", "set_no").applyInArrow(pack_shard, _SHARD)


def _train(
    turn: Sequence[_TrainingModel],
    shards: DataFrame,
    n_shards: int,
    n_teams: int,
    rounds: int,
) -> None:
    """Train the batch of models in ``turn`` in place until each has ``rounds`` finished trees.

    Each task processes one shard for one of the ``n_teams`` model groups.
    """
    spark, (set_indices, models) = shards.sparkSession, zip(*turn)
    bins = [model.bins for model in models]
    checkpointed_rounds = [0] * len(models)

    def cache_by_task(df: DataFrame):
        """Partition by task and cache, so passes cogroup rows and margins without a shuffle."""
        return cached(df.repartitionById(n_shards * n_teams, "task"))

    def broadcast_trees_since_checkpoint() -> closing:
        trimmed_models = [
            replace(m, finished=m.finished[n:])
            for m, n in zip(models, checkpointed_rounds)
        ]
        return closing(PickledBroadcast(spark, list(zip(set_indices, trimmed_models))))

    first_task = col("shard").cast("int") * n_teams
    batch_shards_df = shards.filter(col("set_no").isin(*set(set_indices)))
    tasks_df = batch_shards_df.withColumn(
        "task", explode(sequence(first_task, first_task + n_teams - 1))
    )
    with cache_by_task(tasks_df) as rows_df, ExitStack() as stack:

        def checkpoint_margins(df: DataFrame) -> DataFrame:
            """Write margins to a new scratch folder before releasing the previous checkpoint."""
            with stack.pop_all():
                path = (
                    f"{stack.enter_context(scratch_folder(spark, 'boosting'))}/margins"
                )
                return stack.enter_context(
                    cache_by_task(write_table(df, path, **_LARGE_ROWS))
                )

        margins_df = stack.enter_context(
            cache_by_task(create_small_dataframe(spark, [], _MARGINS))
        )
        for pass_idx in range(rounds + max(model.max_depth for model in models)):
            if (
                max(len(m.finished) - n for m, n in zip(models, checkpointed_rounds))
                == PASSES_PER_REWRITE
            ):
                with broadcast_trees_since_checkpoint() as broadcast_models:
                    margins_df = checkpoint_margins(
                        _map_models(
                            rows_df,
                            margins_df,
                            n_teams,
                            broadcast_models,
                            _compute_margin_state,
                            _MARGINS,
                        )
                    )
                checkpointed_rounds = [len(model.finished) for model in models]
            if pass_idx < rounds:
                for model in models:
                    model.growing.append(Tree(model.max_depth, model.bins))
            with broadcast_trees_since_checkpoint() as broadcast_models:
                partials_df = _map_models(
                    rows_df,
                    margins_df,
                    n_teams,
                    broadcast_models,
                    _compute_sparse_partials,
                    _PARTIAL,
                )
                partials_df = partials_df.withColumn(
                    "task", expr(f"int(task div {n_teams})")
                )
                for model_idx, update in _choose_splits(
                    partials_df, n_shards, bins
                ).collect():
                    models[model_idx].advance(*pickle.loads(update))


def _map_models(
    rows: DataFrame,
    margins: DataFrame,
    n_teams: int,
    shared: PickledBroadcast[list[_TrainingModel]],
    func: Callable[..., dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each model and shard, passing the shard's rows and current margins."""

    def run_task(shard: pa.Table, checkpoint: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return pa.table({})
        task, results = shard["task"][0].as_py(), []
        row_by_set = {
            set_idx: i for i, set_idx in enumerate(shard["set_no"].to_pylist())
        }
        margins_by_model = dict(
            zip(checkpoint["model"].to_pylist(), checkpoint["margins"])
        )
        model_group = range(task % n_teams, len(shared.value), n_teams)
        for set_idx, model_indices in groupby(
            model_group, key=lambda model_idx: shared.value[model_idx][0]
        ):
            if set_idx not in row_by_set:
                continue
            models = {
                model_idx: shared.value[model_idx][1] for model_idx in model_indices
            }
            bins = next(iter(models.values())).bins
            binned, labels, counts = _unpack_shard(
                shard.slice(row_by_set[set_idx]), bins
            )
            for model_idx, model in models.items():
                base_margins = np.zeros((N_LABELS, len(labels)), np.float32)
                if model_idx in margins_by_model:
                    base_margins = _unpack_array(
                        margins_by_model[model_idx], np.float32
                    ).reshape(base_margins.shape)
                current_margins = add_tree_margins(base_margins, model.finished, binned)
                arrays = func(model, binned, labels, current_margins, counts)
                packed = {name: [array.tobytes()] for name, array in arrays.items()}
                results.append(
                    pa.table(
                        {"task": shard["task"][:1], "model": [model_idx], **packed}
                    )
                )
        return pa.concat_tables(results) if results else pa.table({})

    return (
        rows.groupBy("task")
        .cogroup(margins.groupBy("task"))
        .applyInArrow(run_task, schema)
    )


def _unpack_shard(
    shard: pa.Table, bins: Bins
) -> tuple[BinnedRows, np.ndarray, np.ndarray]:
    """Deserialize the binned rows, labels and counts from the first row of ``shard``."""
    labels = _unpack_array(shard["labels"][0], np.uint8)
    counts = _unpack_array(shard["copies"][0], np.uint8)
    binned = _unpack_array(shard["binned"][0], bins.dtype).reshape(-1, len(labels))
    counts = counts.view(f"u{len(counts) // len(labels)}")
    return BinnedRows(bins, binned, ROWS_AT_ONCE), labels, counts


def _compute_margin_state(
    model: BoostedModel, *shard: BinnedRows | np.ndarray
) -> dict[str, np.ndarray]:
    _, _, margins, _ = shard
    return {"margins": margins}


def _compute_sparse_partials(
    model: BoostedModel, *shard: BinnedRows | np.ndarray
) -> dict[str, np.ndarray]:
    return _encode_sparse_sums(*compute_partial_sums(model, *shard))


def _encode_sparse_sums(
    histograms: np.ndarray, leaf_sums: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode only the nonzero histogram cells, since most cells of deep nodes are empty.

    Nearly all sums are exactly representable in float32. The rest are also sent as float64.
    """
    nonzero_mask = histograms.any(axis=0)
    sums = histograms.compress(nonzero_mask, 1)
    sums_f32 = sums.astype(np.float32)
    inexact_indices = np.flatnonzero(sums_f32 != sums)
    corrections = {
        "long_places": inexact_indices,
        "long_sums": sums.take(inexact_indices),
    }
    return {
        "cells": nonzero_mask,
        "histograms": sums_f32,
        **corrections,
        "leaf_sums": leaf_sums,
    }


def _merge_partial_sums(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    histograms = np.zeros((N_LABELS, len(_unpack_array(partials["cells"][0], bool))))
    encoded = partials.select(["cells", "histograms", "long_places", "long_sums"])
    for nonzero_mask, sums_f32, inexact_indices, sums_f64 in zip(*encoded.columns):
        nonzero_cells = np.flatnonzero(_unpack_array(nonzero_mask, bool))
        values = _unpack_array(sums_f32, np.float32).astype(np.float64)
        values[_unpack_array(inexact_indices, np.intp)] = _unpack_array(sums_f64)
        for channel, sums in zip(histograms, values.reshape(N_LABELS, -1)):
            np.add.at(channel, nonzero_cells, sums)
    return histograms, sum(map(_unpack_array, partials["leaf_sums"]))


def _choose_splits(
    partials_df: DataFrame, n_shards: int, bins: Sequence[Bins]
) -> DataFrame:
    """Tree-aggregate each model's partial sums with bounded fan-in, then find its best splits."""

    def merge_partials(rows: pa.Table) -> pa.Table:
        sums = {
            name: [array.tobytes()]
            for name, array in _encode_sparse_sums(*_merge_partial_sums(rows)).items()
        }
        return pa.table({"task": rows["task"][:1], "model": rows["model"][:1], **sums})

    def compute_model_update(rows: pa.Table) -> pa.Table:
        model_idx, (histograms, leaf_sums) = rows["model"][
            0
        ].as_py(), _merge_partial_sums(rows)
        update = find_best_splits(bins[model_idx], histograms), leaf_sums
        return pa.table({"model": [model_idx], "outcome": [pickle.dumps(update)]})

    while n_shards > PARTIALS_PER_SUM:
        grouped_df = partials_df.withColumn(
            "task", expr(f"int(task div {PARTIALS_PER_SUM})")
        )
        partials_df = grouped_df.groupBy("model", "task").applyInArrow(
            merge_partials, _PARTIAL
        )
        n_shards = math.ceil(n_shards / PARTIALS_PER_SUM)
    return partials_df.groupBy("model").applyInArrow(
        compute_model_update, "model bigint, outcome binary"
    )


def _unpack_array(packed: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype)
