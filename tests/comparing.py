"""Comparing results with DuckDB and with plain Python."""

import importlib
import importlib.util
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wreckoner.jobs import all_jobs
from wreckoner.jobs.shared_sql import (
    IS_CLEANED,
    HAS_VALID_SEVERITY,
    complete,
    feature_ctes,
)


def get_reference_sql(job: Callable) -> str | None:
    """The statement that stands beside a job, if its result is exact."""
    module = f"{job.__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


EXACT_JOBS = {name: job for name, job in all_jobs().items() if get_reference_sql(job)}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def load_usable_rows(data_dir, features) -> pd.DataFrame:
    """The reports that are usable for some features, by id."""
    condition = f"{HAS_VALID_SEVERITY} AND {IS_CLEANED} AND {complete(features)}"
    with connect_duckdb(data_dir) as connection:
        statement = (
            f"WITH {feature_ctes('accidents')} SELECT * FROM featured WHERE {condition}"
        )
        return connection.sql(statement).df().set_index("id").sort_index()


def assert_matches_sql(result: DataFrame, job: Callable, data_dir) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(job))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(found, expected) -> None:
    assert len(found) == len(expected)
    for one, other in zip(
        sorted(found, key=_exact_part), sorted(expected, key=_exact_part)
    ):
        assert _close(one, other), f"{tuple(one)} != {tuple(other)}"


def compute_weighted_f1(matrix) -> float:
    counts = np.reshape(matrix, (4, 4))
    actual = counts.sum(axis=1)
    predicted = counts.sum(axis=0)
    return np.average(
        2 * counts.diagonal() / np.maximum(actual + predicted, 1), weights=actual
    )


def compute_accuracy(matrix) -> float:
    return np.reshape(matrix, (4, 4)).trace() / np.sum(matrix)


def compute_baseline_f1(matrix) -> float:
    share = np.reshape(matrix, (4, 4)).sum(axis=1).max() / np.sum(matrix)
    return 2 * share * share / (1 + share)


def build_confusion_matrix(labels, predictions) -> list[int]:
    cells = 4 * np.asarray(labels, dtype=int) + np.asarray(predictions, dtype=int)
    return np.bincount(cells, minlength=16).tolist()


def _exact_part(value) -> str:
    if isinstance(value, tuple | list):
        return repr([_exact_part(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _close(one, other) -> bool:
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return type(one) is type(other) and one == other
