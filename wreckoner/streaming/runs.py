"""Shared streaming infrastructure: checkpointed jobs and tables with idempotent batch writes.

These streams have no watermark because late rows must never be dropped. State therefore grows with
the number of keys, and is kept on disk in RocksDB unless the session sets another state store.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wreckoner.sources.storage import list_committed_tables, ensure_dir, write_table
from wreckoner.sources.tables import create_small_dataframe

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchTable:
    """A Parquet table with one partition per micro-batch.

    On restart, Spark replays the unfinished batch with the same batch number. Its partition is
    overwritten, so no rows are lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ensure_dir(spark, path)

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write one batch to its partition and read the result back."""
        output_df = df.select(self.schema.names)
        return write_table(output_df, self._partition(batch_no), self.partition_by)

    def batch(self, batch_no: int) -> DataFrame:
        """Read the rows of one batch."""
        return self.spark.read.schema(self.schema).parquet(self._partition(batch_no))

    def last_batch_no(self) -> int:
        """Return the number of the last fully written batch, or -1 if there is none."""
        partition_names = list_committed_tables(self.spark, self._partition("*"))
        return max(
            (int(name.partition("=")[2]) for name in partition_names), default=-1
        )

    def rows(self) -> DataFrame:
        """Read the rows of all batches."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def _partition(self, batch_no: int | str) -> str:
        return f"{self.path}/batch_no={batch_no}"


@dataclass(frozen=True)
class CompactedTable:
    """A batch table compacted with ``merge``, for example to keep the latest row per key.

    Every second batch is merged with the previous one, every fourth with the previous three, etc.
    After n batches, each row has been rewritten at most log n times, and log n partitions are read.
    Superseded partitions stay on disk, which also makes it safe to replay a batch.
    """

    batches: BatchTable
    merge: Callable[[DataFrame], DataFrame]

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write one batch, merged with any earlier batches in its compaction span."""
        df = df.select(self.batches.schema.names)
        if _compaction_span(batch_no) > 1:
            previous_df = self._between(
                batch_no - _compaction_span(batch_no), batch_no - 1
            )
            df = self.merge(df.unionByName(previous_df))
        self.batches.write(df, batch_no)

    def up_to(self, batch_no: int) -> DataFrame:
        """Read the partitions covering all batches through ``batch_no``, without a final merge."""
        return self._between(-1, batch_no)

    def current(self) -> DataFrame:
        """Return the merged result of all fully written batches."""
        return self.merge(self.up_to(self.batches.last_batch_no()))

    def _between(self, start_exclusive: int, end_inclusive: int) -> DataFrame:
        dfs = [
            create_small_dataframe(self.batches.spark, [], self.batches.schema.toDDL())
        ]
        while end_inclusive > start_exclusive:
            dfs.append(self.batches.batch(end_inclusive))
            end_inclusive -= _compaction_span(end_inclusive)
        return reduce(DataFrame.unionByName, dfs)


def _compaction_span(batch_no: int) -> int:
    """Count the batches a partition covers: the largest power of 2 dividing ``batch_no + 1``."""
    return (batch_no + 1) & -(batch_no + 1)


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame with its output directory, batch writer and result reader."""

    changes: DataFrame
    folder: str
    store: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or stop once caught up if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes.writeStream.outputMode("update").trigger(**trigger)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with _use_rocksdb_state_store(self.changes.sparkSession):
            return writer.foreachBatch(self.store).start()

    def catch_up(self) -> DataFrame:
        """Process all available input and return the current result."""
        self.start().awaitTermination()
        return self.result()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults only temporarily, as a query copies the session config at startup."""
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
