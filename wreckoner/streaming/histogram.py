"""Severity counts per state, updated incrementally from new reports and corrections.

A correction must retract a report from its previous count, which a streaming aggregation cannot do.
Current versions are therefore stored in narrow tables, hash-partitioned into buckets by id. Each
micro-batch reads only the buckets containing its ids and applies its deltas to the previous counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wreckoner.operators.feed import latest_versions
from wreckoner.runtime import cached
from wreckoner.sources.storage import write_table_if_absent
from wreckoner.streaming.runs import BatchTable, CompactedTable, StreamingJob

REPORTS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 16

_HISTOGRAM_KEYS = ["state", "severity"]
_VERSION_COLUMNS = ["id", "sent_at", "message_id", *_HISTOGRAM_KEYS, "bucket"]
_COUNTS_SCHEMA = "state string, severity int, n_reports bigint, n_from_feed bigint"


def stream_severity_counts(
    feed: DataFrame, reports: DataFrame, output_dir: str
) -> StreamingJob:
    """Maintain the ``counts`` table, seeded from a snapshot of ``reports`` on the first run."""
    spark = feed.sparkSession
    n_buckets = greatest(ceil(count("*") / REPORTS_PER_BUCKET), lit(MIN_BUCKETS))
    layout = write_table_if_absent(
        reports.agg(n_buckets.alias("n_buckets")), f"{output_dir}/layout"
    )
    bucket = pmod(xxhash64("id"), lit(layout.first().n_buckets))
    messages = feed.withColumn("bucket", bucket).select(_VERSION_COLUMNS)
    null_message_columns = {
        name: lit(None).cast(messages.schema[name].dataType)
        for name in ("sent_at", "message_id")
    }
    snapshot = reports.withColumns({**null_message_columns, "bucket": bucket}).select(
        _VERSION_COLUMNS
    )
    initial_versions = write_table_if_absent(
        snapshot, f"{output_dir}/initial_versions", partition_by="bucket"
    )
    initial_counts = write_table_if_absent(
        _sum_counts(_compute_count_deltas(initial_versions, 1)),
        f"{output_dir}/initial_counts",
    )
    version_batches = BatchTable(
        spark, f"{output_dir}/versions", messages.schema, partition_by="bucket"
    )
    versions = CompactedTable(version_batches, latest_versions)
    counts = BatchTable(spark, f"{output_dir}/counts", _COUNTS_SCHEMA)

    def read_counts_as_of(batch_no: int) -> DataFrame:
        return counts.batch(batch_no) if batch_no >= 0 else initial_counts

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        buckets = [row.bucket for row in batch_df.select("bucket").distinct().collect()]
        existing_versions = initial_versions.unionByName(versions.up_to(batch_no - 1))
        with cached(
            _get_version_changes(
                batch_df, existing_versions.filter(col("bucket").isin(buckets))
            )
        ) as changes:
            versions.write(changes, batch_no)
            deltas = _compute_count_deltas(changes, 1).unionByName(
                _compute_count_deltas(changes.select("replaced.*"), -1)
            )
            counts.write(
                _sum_counts(read_counts_as_of(batch_no - 1).unionByName(deltas)),
                batch_no,
            )

    return StreamingJob(
        messages,
        output_dir,
        process_batch,
        lambda: read_counts_as_of(counts.last_batch_no()),
    )


def _get_version_changes(
    messages: DataFrame, existing_versions: DataFrame
) -> DataFrame:
    """Return the messages to upsert, each with the version it supersedes in ``replaced``."""
    current_versions = latest_versions(
        existing_versions.join(messages.select("id").distinct(), "id", "left_semi")
    )
    replaced = current_versions.select("id", struct(_VERSION_COLUMNS).alias("replaced"))
    is_newer = expr("(sent_at, message_id) > (replaced.sent_at, replaced.message_id)")
    joined_df = latest_versions(messages).join(replaced, "id", "left")
    return joined_df.filter(col("replaced.message_id").isNull() | is_newer)


def _compute_count_deltas(versions: DataFrame, sign: int) -> DataFrame:
    feed_delta = when(col("message_id").isNull(), 0).otherwise(sign)
    return versions.dropna(subset=_HISTOGRAM_KEYS).select(
        *_HISTOGRAM_KEYS, lit(sign).alias("n_reports"), feed_delta.alias("n_from_feed")
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_reports", "n_from_feed")]
    return counts.groupBy(_HISTOGRAM_KEYS).agg(*sums).filter(col("n_reports") > 0)
