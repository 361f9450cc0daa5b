import numpy as np
import pytest

from wreckoner.llm import neighbours
from wreckoner.llm.neighbours import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from wreckoner.llm.small_world import build_layers, search_layers
from wreckoner.sources.tables import create_small_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors(kind, count):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, 48))
    if kind == "clusters":
        vectors = vectors[rng.integers(30, size=count)] + 0.1 * rng.normal(
            size=vectors.shape
        )
    if kind == "one clump":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven lengths":
        vectors *= rng.lognormal(size=(count, 1))
    return vectors.astype(np.float32).astype(float)


@pytest.mark.parametrize("kind", ["uniform", "clusters", "one clump", "uneven lengths"])
def test_graph_search_meets_recall_threshold(kind):
    vectors = make_vectors(kind, 3000)
    layers = build_layers(vectors, degree=16, width=100)
    assert [adjacency.shape for adjacency in layers] == [
        (3000, 32),
        (188, 16),
        (12, 16),
    ]
    queries = vectors[::20]
    approx_ids = search_layers(vectors, layers, queries, width=256)
    exact_ids = np.argsort(-queries @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(exact_ids, approx_ids)
            ]
        )
        >= 0.95
    )


def test_sharded_search_meets_recall_threshold(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 50)
    vectors = make_vectors("uniform", 2400)
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    build_index(vectors_df, shard_size=900).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    queries = vectors_df.filter("vec_id % 20 = 0")
    assert sorted(n for (ids,) in index.select("ids").collect() for n in ids) == list(
        range(2400)
    )

    expected = []
    for query_id in range(0, 2400, 20):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [n for n in np.argsort(-scores, kind="stable")[:21] if n != query_id][
            :20
        ]
        expected += [(query_id, rank + 1, n, scores[n]) for rank, n in enumerate(top_k)]
    exact_df = exact_neighbours(index, queries, 20)
    assert sorted(exact_df.collect()) == expected
    assert recall(nearest_neighbours(index, queries, 20, width=64), exact_df) >= 0.95


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 0]),
        (1, [2, 0]),
        (2, [2, 5]),
        (3, [-1, 0]),
        (4, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9, 9])]
    vectors_df = create_small_dataframe(
        spark, [(*row, "x") for row in rows], f"{VECTOR_SCHEMA}, shard string"
    )
    result = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 20
    )
    assert sorted(result.collect()) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_small_dataframe(spark, [], VECTOR_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df, 20).collect() == []
