"""Streaming ingestion of lines from CSV exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckoner.operators.csv_lines import accepted, judge_lines, rejected, tally_files
from wreckoner.runtime import cached
from wreckoner.streaming.runs import BatchTable, StreamingJob


def load_lines(lines: DataFrame, output_dir: str) -> StreamingJob:
    """Append to ``accepted``, ``quarantine`` and ``tallies``. The job result is per-file totals."""
    validated_df = judge_lines(lines)
    transforms = {"accepted": accepted, "quarantine": rejected, "tallies": tally_files}
    tables = {
        name: BatchTable(
            lines.sparkSession, f"{output_dir}/{name}", transform(validated_df).schema
        )
        for name, transform in transforms.items()
    }

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            for name, transform in transforms.items():
                tables[name].write(transform(batch_df), batch_no)

    def compute_file_totals() -> DataFrame:
        count_columns = ("n_lines", "n_skipped", "n_accepted", "n_rejected")
        sums = [F.sum(name).alias(name) for name in count_columns]
        grouped_by_file = tables["tallies"].rows().groupBy("file_name")
        return grouped_by_file.agg(*sums, F.max("latest_start").alias("latest_start"))

    return StreamingJob(validated_df, output_dir, process_batch, compute_file_totals)
