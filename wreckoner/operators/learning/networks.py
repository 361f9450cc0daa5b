"""Train multiple MLlib perceptrons in shared passes over one packed copy of the training data.

MLlib caches and scans the data separately for each network. Here each task sums the losses and
gradients of all networks over its rows, and only those sums are collected. The initial weights,
loss and optimizer match MLlib's, so results differ only by floating-point rounding, which grows
over many iterations. Partial sums are added in a fixed order to keep training reproducible.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from wreckoner.arrays import columns_to_matrix
from wreckoner.operators.learning.descent import minimize_lbfgs
from wreckoner.runtime import cached, run_in_parallel, register_module_by_value
from wreckoner.schema import N_LABELS

register_module_by_value(__name__)

# MLlib averages the loss within each block of this many rows, then averages across blocks.
ROWS_PER_BLOCK = 128
ROWS_PER_PACK = 16 * ROWS_PER_BLOCK

# A network's layer sizes and flattened weights.
_Network = tuple[Sequence[int], np.ndarray]


def fit_networks(
    training_df: DataFrame, learners: Sequence[MultilayerPerceptronClassifier]
) -> list[Model]:
    """Fit all ``learners`` on a DataFrame of ``label`` followed by one double column per input."""
    spark = training_df.sparkSession
    layers = [learner.getLayers() for learner in learners]
    optimizers = [
        minimize_lbfgs(model.weights.toArray(), learner.getMaxIter())
        for learner, model in zip(learners, _init_mllib_models(spark, learners))
    ]
    pending_weights = dict(enumerate(map(next, optimizers)))
    trained = [learner.copy() for learner in learners]
    packed_df = training_df.mapInArrow(_pack_batches, "pack binary").withColumn(
        "part", spark_partition_id()
    )
    with cached(packed_df) as packs:
        while pending_weights:
            networks = {
                index: (layers[index], weights)
                for index, weights in pending_weights.items()
            }
            for index, loss_and_gradient in _measure(packs, networks).items():
                try:
                    pending_weights[index] = optimizers[index].send(loss_and_gradient)
                except StopIteration as stop:
                    trained[index].setInitialWeights(stop.value)
                    del pending_weights[index]
    return _init_mllib_models(spark, trained)


def _init_mllib_models(
    spark: SparkSession, learners: Sequence[MultilayerPerceptronClassifier]
) -> list[Model]:
    """Create MLlib models with the learners' initial weights by fitting for zero iterations."""

    def init_model(learner: MultilayerPerceptronClassifier) -> Model:
        zeros = array_to_vector(lit([0.0] * learner.getLayers()[0])).alias("features")
        dummy_df = spark.range(1, numPartitions=1).select(lit(0).alias("label"), zeros)
        return learner.fit(dummy_df, {learner.maxIter: 0})

    return run_in_parallel(spark, init_model, learners)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's rows in order, storing labels, flags and small codes as uint8."""

    def pack(values: np.ndarray) -> pa.RecordBatch:
        if not np.isfinite(values).all():
            raise ValueError("a perceptron cannot learn from infinite values")
        uint8_values = values.clip(0, 255).astype(np.uint8)
        fits_uint8 = (uint8_values == values).all(axis=1)
        packed = pickle.dumps(
            (fits_uint8, uint8_values[fits_uint8], values[~fits_uint8])
        )
        return pa.record_batch({"pack": [packed]})

    remainder = []
    for batch in batches:
        values = np.hstack([*remainder, columns_to_matrix(batch.columns).T])
        chunks = np.hsplit(values, range(ROWS_PER_PACK, values.shape[1], ROWS_PER_PACK))
        yield from map(pack, chunks[:-1])
        remainder = chunks[-1:]
    yield from map(pack, remainder)


def _measure(
    packs: DataFrame, networks: Mapping[int, _Network]
) -> dict[int, tuple[float, np.ndarray]]:
    """Compute each network's loss and gradient in a single pass, using one task per core.

    Sums are accumulated per input partition so that rounding does not depend on the core count.
    """
    offsets = np.cumsum([1, *(1 + len(weights) for _, weights in networks.values())])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(offsets[-1]))
        buffers = _ScratchBuffers()
        network_matrices = [
            _unflatten_weights(*network) for network in networks.values()
        ]
        for batch in batches:
            for partition_id, pack in zip(batch["part"].to_pylist(), batch["pack"]):
                inputs, shares, targets = _unpack_batch(pack.as_buffer())
                sums[partition_id][0] += math.ceil(len(shares) / ROWS_PER_BLOCK)
                for matrices, (start, end) in zip(network_matrices, pairwise(offsets)):
                    sums[partition_id][start:end] += _loss_and_gradient(
                        matrices, inputs, shares, targets, buffers
                    )
        for partition_id, partition_sums in sums.items():
            yield pa.record_batch(
                {"part": [partition_id], "sums": [partition_sums.tobytes()]}
            )

    coalesced_df = packs.coalesce(packs.sparkSession.sparkContext.defaultParallelism)
    partials = coalesced_df.mapInArrow(
        compute_partial_sums, "part bigint, sums binary"
    ).collect()
    if not partials:
        raise ValueError("there are no training rows")
    sums = sum(np.frombuffer(row.sums) for row in sorted(partials))
    means = np.split(sums / sums[0], offsets[:-1])[1:]
    return {index: (mean[0], mean[1:]) for index, mean in zip(networks, means)}


def _unpack_batch(packed: pa.Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a batch into inputs, sample weights and weighted one-hot targets.

    The inputs have one column per sample and a final bias row of ones. Each sample's weight is
    the reciprocal of its block's size.
    """
    fits_uint8, uint8_values, float_values = pickle.loads(packed)
    n_rows = uint8_values.shape[1]
    values = np.empty((len(fits_uint8) + 1, n_rows))
    values[:-1][fits_uint8], values[:-1][~fits_uint8], values[-1] = (
        uint8_values,
        float_values,
        1,
    )
    block_ids = np.arange(n_rows) // ROWS_PER_BLOCK
    shares = (1 / np.bincount(block_ids)).take(block_ids)
    return values[1:], shares, (np.arange(N_LABELS)[:, None] == values[0]) * shares


def _unflatten_weights(layers: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Reshape weights into one (inputs + 1, units) matrix per layer, with biases in the last row."""
    ends = np.cumsum(
        [(n_inputs + 1) * n_units for n_inputs, n_units in pairwise(layers)]
    )
    return [
        chunk.reshape(-1, n)
        for chunk, n in zip(np.split(weights, ends[:-1]), layers[1:])
    ]


class _ScratchBuffers:
    """Buffers reused across a task's batches and networks for CPU cache locality."""

    def __init__(self):
        self._slots = defaultdict(lambda: np.empty(0))

    def matrix(self, slot: int, n_units: int, n_rows: int) -> np.ndarray:
        """Return an uninitialized matrix, valid until the same ``slot`` is requested again."""
        if len(self._slots[slot]) < n_units * n_rows:
            self._slots[slot] = np.empty(n_units * n_rows)
        return self._slots[slot][: n_units * n_rows].reshape(n_units, n_rows)


def _loss_and_gradient(
    matrices: Sequence[np.ndarray],
    inputs: np.ndarray,
    shares: np.ndarray,
    targets: np.ndarray,
    buffers: _ScratchBuffers,
) -> np.ndarray:
    """Return a batch's cross-entropy loss followed by its gradient, as one flat array."""
    activations = [inputs]
    for matrix in matrices[:-1]:
        activation = buffers.matrix(len(activations), matrix.shape[1] + 1, len(shares))
        units = np.matmul(-matrix.T, activations[-1], out=activation[:-1])
        with np.errstate(over="ignore"):
            np.exp(units, out=units)
        units += 1
        np.reciprocal(units, out=units)
        activation[-1] = 1
        activations.append(activation)

    logits = matrices[-1].T @ activations[-1]
    logits -= logits.max(axis=0)
    deltas = np.exp(logits)
    exp_sums = deltas.sum(axis=0)
    loss = np.log(exp_sums) @ shares - np.vdot(logits, targets)
    deltas *= shares / exp_sums
    deltas -= targets

    gradients = [activations[-1] @ deltas.T]
    for matrix in matrices[:0:-1]:
        # Store this layer's deltas in the next layer's activation buffer, which is no longer needed.
        delta_buffer = buffers.matrix(len(activations), len(matrix) - 1, len(shares))
        units = activations.pop()[:-1]
        deltas = np.matmul(matrix[:-1], deltas, out=delta_buffer)
        deltas *= units
        deltas *= np.subtract(1, units, out=units)
        gradients.append(activations[-1] @ deltas.T)
    return np.concatenate([[loss], *reversed(gradients)], axis=None)
