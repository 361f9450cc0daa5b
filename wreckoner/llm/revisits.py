"""Deduplicate web payloads: duplicates become WARC revisit records that refer to the original.

Originals are chosen from headers only, grouped by payload digest and aggregated before the shuffle.
Payloads are not shuffled as long as the table of duplicate digests is small enough to broadcast;
otherwise they are shuffled once, with the most frequent digests salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    when,
)

from wreckoner.operators.skew import skew_aware_join
from wreckoner.sources.storage import checkpointed


def mark_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Mark duplicates as revisits among rows of page_id, url and a binary ``payload``.

    Among equal payloads of ``min_bytes`` or more, the smallest page_id is the original. All others
    get its page_id and url as ``original``, and a null payload. ``payload_bytes`` and the
    SHA-256 ``payload_digest`` are added, and other columns are dropped.

    A null input payload is treated as empty. Every row produces a record: duplicates of the original
    row remain responses, and a row without an id can be a revisit but never an original.
    """
    payload = coalesce("payload", lit(b""))
    records = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
    )
    may_be_original = col("page_id").isNotNull() & (col("payload_bytes") >= min_bytes)
    first_page = F.min(when(may_be_original, struct("page_id", "url")))
    digests = records.groupBy("payload_digest").agg(
        first_page.alias("first"), count("*").alias("n")
    )
    duplicate_digests = checkpointed(
        digests.filter("n > 1 AND first IS NOT NULL").drop("n")
    )

    joined = skew_aware_join(
        records, duplicate_digests, ["payload_digest"], "page_id", "left"
    )
    original = when(~col("page_id").eqNullSafe(col("first.page_id")), col("first"))
    stored_payload = when(original.isNull(), col("payload"))
    return joined.withColumns({"original": original, "payload": stored_payload}).drop(
        "first"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join the revisit records from ``warc_files.read_archives`` to their original responses.

    A revisit takes ``payload_bytes``, and ``payload`` if that was read, from the response with its
    digest and the smallest page_id, which becomes ``refers_to``. All three stay null if the
    archives hold no such response. Responses are unchanged and have a null ``refers_to``.
    """
    records = checkpointed(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type") == "revisit"
    response = struct(col("page_id").isNull(), "page_id", *payload_columns)
    digests = records.groupBy("payload_digest").agg(
        F.min(when(~is_revisit, response)).alias("first"),
        bool_or(is_revisit).alias("needed"),
    )
    originals = checkpointed(digests.filter("needed").drop("needed"))
    revisits = records.filter(is_revisit)
    responses = records.filter(~is_revisit)
    resolved = skew_aware_join(
        revisits, originals, ["payload_digest"], "page_id", "left"
    ).withColumns(
        {"refers_to": col("first.page_id")}
        | {name: col("first")[name] for name in payload_columns}
    )
    return resolved.drop("first").unionByName(responses, allowMissingColumns=True)
