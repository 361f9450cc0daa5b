"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. The
first four stages return documents; the last returns the token IDs of each document piece and its
position in the packed sequences. See the operator docstrings for how null, empty and duplicate
rows are handled. Every stage supports empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wreckoner.llm.columns import row_struct
from wreckoner.llm.jaccard import drop_near_duplicates
from wreckoner.llm.jobs import SEQUENCE_LENGTH, SOURCE_WEIGHTS
from wreckoner.llm.line_chunks import remove_repeated_chunks
from wreckoner.llm.mixing import mix_sources
from wreckoner.llm.packing import pack_documents
from wreckoner.llm.quality import co_train
from wreckoner.sources.storage import resolve_output_dir, write_table
from wreckoner.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Co-train a quality classifier on ``labels`` and drop rejected, null or blank documents."""
    return co_train(docs, read_table(spark, sf_dir, "labels")).keep_accepted(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, update ``n_chars`` and drop documents that lose every line.

    For runs of more than 50 words, including single lines, only the first occurrence is kept.
    """
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", row_struct(docs, ["text"]))
    )
    filtered_df = deduped_df.filter("n_removed_lines = 0 OR n_removed_lines < n_lines")
    return (
        filtered_df.select("row.*", "text")
        .withColumn("n_chars", length("text"))
        .to(docs.schema)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their ID."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack its pieces of token IDs into sequences."""
    return pack_documents(docs, SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output table to a new shared directory."""
    output_dir = resolve_output_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
