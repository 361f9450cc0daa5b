"""Upsert new and corrected reports from the feed into the report table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from wreckoner.operators.keyed import first_per_key
from wreckoner.schema import REPORT_COLUMNS


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per report ID, ordered by ``sent_at`` and then ``message_id``."""
    messages_with_id = messages.filter(col("id").isNotNull())
    return first_per_key(messages_with_id, ["id"], desc("sent_at"), desc("message_id"))


def get_messages_without_report_id(feed: DataFrame) -> DataFrame:
    """Return messages with a null report ID, deduplicated by ``message_id``."""
    return first_per_key(feed.filter(col("id").isNull()), ["message_id"], "received_at")


def merge(reports: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert ``feed`` into ``reports``, tagging each row with its ``action`` and ``message_id``.

    Each side is joined only to the other's IDs. A full outer join would always shuffle the wide
    report table; this avoids that shuffle whenever the feed is small enough to broadcast.
    """
    unchanged = reports.join(feed.select("id").distinct(), "id", "left_anti").select(
        *REPORT_COLUMNS,
        lit("kept").alias("action"),
        lit(None).cast("bigint").alias("message_id"),
    )
    existing_ids = reports.select("id", lit("updated").alias("action"))
    upserts = (
        latest_versions(feed)
        .join(existing_ids, "id", "left")
        .fillna("inserted", "action")
    )
    return unchanged.unionByName(upserts.select(*unchanged.columns))
