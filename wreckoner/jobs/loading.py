"""Jobs that ingest accident reports from CSV exports and the feed.

The CSV jobs read the ``accident_csv`` table by default. If ``csv_files`` is given, they read the
files in ``data_dir`` that match that glob instead.
"""

from pyspark.sql import DataFrame, SparkSession

from wreckoner.operators import csv_lines, feed
from wreckoner.operators.codes import (
    build_category_encoder,
    count_categories,
    find_unencoded_values,
)
from wreckoner.sources.csv_files import csv_input, load_lines
from wreckoner.sources.storage import resolve_output_dir, write_table
from wreckoner.sources.tables import read_table


def ingest_accident_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Parse exported CSV lines into a typed table and quarantine invalid lines.

    Writes ``accepted`` and ``quarantine``, and returns the accepted rows.
    """
    output_path = resolve_output_dir(spark, "ingest", output_dir)
    return load_lines(csv_input(spark, data_dir, csv_files), output_path)


def quarantine_csv_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """List invalid CSV lines with their rejection reasons so the export can be repaired.

    The reason is the first of ``quoting``, ``field_count``, ``missing_id`` and ``bad_value`` that
    applies. Writes ``quarantine``.
    """
    validated_df = csv_lines.judge_lines(csv_input(spark, data_dir, csv_files))
    output_path = resolve_output_dir(spark, "quarantine", output_dir)
    return write_table(csv_lines.rejected(validated_df), f"{output_path}/quarantine")


def infer_csv_schema(
    spark: SparkSession, data_dir: str, csv_files: str | None = None
) -> DataFrame:
    """Infer CSV column types from all values, with counts per type to expose mismatches."""
    return csv_lines.infer_types(csv_input(spark, data_dir, csv_files))


def merge_accident_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently upsert new and corrected reports from the feed into the report table.

    Writes the result to ``merged`` and messages without a report ID to ``quarantine``. The input
    tables are not modified.
    """
    messages_df = read_table(spark, data_dir, "accident_feed")
    output_path = resolve_output_dir(spark, "merge", output_dir)
    write_table(
        feed.get_messages_without_report_id(messages_df), f"{output_path}/quarantine"
    )
    merged_df = feed.merge(read_table(spark, data_dir, "accidents"), messages_df)
    return write_table(merged_df, f"{output_path}/merged")


def unknown_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages with a missing or unseen daylight, source or state value before scoring."""
    encoder = build_category_encoder(
        count_categories(read_table(spark, data_dir, "accidents"))
    )
    return find_unencoded_values(read_table(spark, data_dir, "accident_feed"), encoder)
