"""Approximate nearest neighbour search by inner product, using one small-world graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters and duplicate vectors
cannot cause skew. The index is a table with a row per shard, which can be saved as Parquet. Queries
run against every shard in blocks, and each task keeps only the top k per query before the merge.

Inputs have ``vec_id`` and ``embedding``. Rows without an id are dropped, as are vectors that are
null, empty or zero or contain a null or non-finite component. Rows are deduplicated by id, keeping
the lexicographically smallest vector. Only vectors of the same dimensionality are compared.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wreckoner.arrays import list_array_to_matrix
from wreckoner.llm.batches import sizes_to_offsets, positions_in_segments
from wreckoner.llm.columns import assign_group, repartition_by_group
from wreckoner.llm.small_world import build_layers, search_layers
from wreckoner.runtime import register_module_by_value
from wreckoner.sources.storage import checkpointed

register_module_by_value(__name__)

QUERIES_PER_BLOCK = 8_192
MAX_TASKS = 100_000

_INDEX = pa.schema(
    {
        "dimensions": pa.int32(),
        "shard": pa.int32(),
        "vectors": pa.list_(pa.float64()),
        "layers": pa.list_(pa.list_(pa.int32())),
        "layer_sizes": pa.list_(pa.int32()),
        "ids": pa.list_(pa.int64()),
        "id_bounds": pa.list_(pa.int64()),
    }
)
_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})

SearchFn = Callable[[np.ndarray, list[np.ndarray], np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame, shard_size: int = 16_384, degree: int = 16, width: int = 100
) -> DataFrame:
    """Index every valid vector, linking it to ``degree`` of its top ``width`` candidates.

    Duplicate vectors in a shard share one node; ``id_bounds`` holds each node's offsets in ``ids``.
    """
    if not 2 <= degree <= width:
        raise ValueError("the degree must lie between 2 and the width")

    def index_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        unique_vectors, node_ids = np.unique(
            _embedding_matrix(rows), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        unique_vectors = unique_vectors[permutation.argsort()]
        node_ids = permutation[node_ids]
        layers = build_layers(unique_vectors, degree, width)
        values = (
            *(part.as_py() for part in key),
            unique_vectors.ravel(),
            [links.ravel() for links in layers],
            [len(links) for links in layers],
            rows["vec_id"].to_numpy()[node_ids.argsort(kind="stable")],
            sizes_to_offsets(np.bincount(node_ids)),
        )
        return pa.table([[value] for value in values], schema=_INDEX)

    valid_vectors = _clean_vectors(vectors)
    n_shards = ceil(valid_vectors.count() / shard_size) or 1
    sharded = valid_vectors.withColumn(
        "shard", assign_group(n_shards, "vec_id").cast("int")
    )
    by_shard = repartition_by_group(sharded, "shard", n_shards).groupBy(
        "dimensions", "shard"
    )
    return checkpointed(by_shard.applyInArrow(index_shard, from_arrow_schema(_INDEX)))


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int, width: int = 256
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as query_id, rank, vec_id and score.

    Each shard is searched for ``width`` candidates. A query's own id is excluded. Scores are exact,
    in double precision; ties go to smaller ids.
    """
    width = max(width, k + 1)
    return _search_and_merge_shards(
        index, queries, k, lambda *shard: search_layers(*shard, width)
    )


def exact_neighbours(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute the ground truth for ``nearest_neighbours`` by a brute-force scan of every shard."""

    def scan(vectors: np.ndarray, _: list[np.ndarray], block: np.ndarray) -> np.ndarray:
        n_candidates = min(2 * k + 2, len(vectors))
        candidates = np.empty((len(block), n_candidates), np.int64)
        for start in range(0, len(block), 256):
            scores = block[start : start + 256] @ vectors.T
            candidates[start : start + 256] = np.argpartition(
                -scores, n_candidates - 1
            )[:, :n_candidates]
        return candidates

    return _search_and_merge_shards(index, queries, k, scan)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    flagged = retrieved.select("query_id", "vec_id", lit(True).alias("found"))
    joined = exact.select("query_id", "vec_id").join(
        flagged, ["query_id", "vec_id"], "left"
    )
    n_found, n_exact = joined.agg(F.count("found"), F.count("*")).first()
    return n_found / n_exact if n_exact else 1.0


def _search_and_merge_shards(
    index: DataFrame, queries: DataFrame, k: int, search_fn: SearchFn
) -> DataFrame:
    queries = _clean_vectors(queries)
    n_blocks = ceil(queries.count() / QUERIES_PER_BLOCK) or 1
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, k, search_fn)
            if len(shard) and len(block)
            else _HITS.empty_table()
        )

    blocks = queries.withColumn("block", assign_group(n_blocks, "vec_id").cast("int"))
    sides = (
        index.withColumn("block", explode_range(n_blocks)),
        blocks.withColumn("shard", explode_range(n_shards)),
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small but CPU-heavy.
    tile_keys = ("dimensions", "shard", "block")
    n_tasks = min(2 * n_shards * n_blocks, MAX_TASKS)
    index_groups, query_groups = (
        side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys) for side in sides
    )
    hits = index_groups.cogroup(query_groups).applyInArrow(
        search_tile, from_arrow_schema(_HITS)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search_fn: SearchFn
) -> pa.Table:
    """Return each query's top ``k`` ids among the nodes ``search_fn`` finds in one index row."""
    layer_sizes, vectors, ids, id_bounds = (
        shard[name][0].values.to_numpy()
        for name in ("layer_sizes", "vectors", "ids", "id_bounds")
    )
    layers = [
        flat.values.to_numpy().reshape(n, -1)
        for flat, n in zip(shard["layers"][0], layer_sizes)
    ]
    vectors = vectors.reshape(layer_sizes[0], -1)
    queries = _embedding_matrix(block)
    hits = []
    candidate_nodes = search_fn(vectors, layers, queries)
    for query_id, query, nodes in zip(
        block["vec_id"].to_numpy(), queries, candidate_nodes
    ):
        nodes = nodes[nodes >= 0]
        n_ids = np.minimum(id_bounds[nodes + 1] - id_bounds[nodes], k + 1)
        candidate_ids = ids[
            np.repeat(id_bounds[nodes], n_ids) + positions_in_segments(n_ids)
        ]
        # Summing from left to right gives equal vectors the same score in every shard.
        scores = np.repeat((vectors[nodes] * query).cumsum(axis=1)[:, -1], n_ids)
        ranking = np.lexsort((candidate_ids, -scores))
        top_k = ranking[candidate_ids[ranking] != query_id][:k]
        hits.append(
            (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
        )
    return pa.table([np.concatenate(column) for column in zip(*hits)], schema=_HITS)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    return (
        vectors.where(is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(embedding).alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return list_array_to_matrix(rows["embedding"].combine_chunks())
