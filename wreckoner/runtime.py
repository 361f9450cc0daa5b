"""Cluster runtime helpers for caching, running concurrent jobs and broadcasting models."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

PARALLEL_FITS_CONF_KEY = "spark.wreckoner.parallelFits"
DEFAULT_PARALLEL_FITS = 8

T = TypeVar("T")
R = TypeVar("R")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``frame`` and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    at_most: int | None = None,
) -> list[R]:
    """Run independent Spark jobs concurrently and return their results in the order of ``items``.

    A single model fit runs a sequence of short jobs and leaves executors idle between them. On
    failure, calls that have not started are cancelled.
    """
    max_threads = int(
        spark.conf.get(PARALLEL_FITS_CONF_KEY, str(DEFAULT_PARALLEL_FITS))
    )
    pool = ThreadPoolExecutor(min(max_threads, at_most or max_threads))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PickledBroadcast(Generic[T]):
    """A broadcast variable that supports instances of classes from modules pickled by value."""

    def __init__(self, spark: SparkSession, value: T):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        """The broadcast value, deserialized once per task."""
        return pickle.loads(self._broadcast.value)

    def __getstate__(self) -> dict:
        """Serialize only the broadcast handle, excluding any locally cached value."""
        return {"_broadcast": self._broadcast}

    def close(self) -> None:
        """Destroy the broadcast variable. Tasks must not read it afterwards."""
        self._broadcast.destroy()


register_module_by_value(__name__)
