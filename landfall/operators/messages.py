"""Serialize rows as topic messages and deduplicate messages by partition and offset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.json import compact_json
from landfall.functions.names import column, columns
from landfall.operators.dedupe import drop_duplicates

KEY = "msg_key"
VALUE = "msg_value"
PARTITION = "partition_id"
OFFSET = "msg_offset"
SENT_AT = "sent_at"
RECEIVED_AT = "received_at"

# Partition and offset uniquely identify a message. Rows that share both are duplicate reads.
POSITION = (PARTITION, OFFSET)


def to_messages(df: DataFrame, key: str) -> DataFrame:
    """Convert each row to a message, with ``key`` as its string key and the whole row as a compact JSON value."""
    value = compact_json(F.struct(*columns(df.columns)))
    return df.select(column(key).cast("string").alias(KEY), value.alias(VALUE))


def deduplicate_by_offset(
    messages: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the partition, offset and ``extra_columns`` of each message, dropping duplicate reads.

    Only the selected columns are shuffled. Streaming state holds only the partition and offset.
    """
    projected = messages.select(*POSITION, *extra_columns)
    return (
        drop_duplicates(projected, POSITION)
        if messages.isStreaming
        else projected.distinct()
    )
