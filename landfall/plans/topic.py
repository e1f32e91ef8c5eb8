"""Batch queries that read from or publish to a topic."""

from pyspark.sql import DataFrame, SparkSession

from landfall.jobs import republish
from landfall.jobs.topic_to_raw import dead_letters
from landfall.operators.dedupe import drop_duplicates
from landfall.operators.messages import KEY, POSITION, VALUE, to_messages
from landfall.plans.inputs import CONTACTS, MESSAGES, read_processed_customers
from landfall.reports import topic
from landfall.session import repartition_small_scan
from landfall.sources.datasets import read_table
from landfall.sources.storage import new_work_folder, write_and_reread
from landfall.sources.topics import DEFAULT_TOPIC, FolderTopic, to_kafka_records


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by partition and offset."""
    return drop_duplicates(read_table(spark, data_dir, MESSAGES), POSITION)


DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM topic_messages"


def contact_kafka_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each contact revision to a Kafka record: contact ID as ``key``, nested row as JSON ``value``."""
    return to_kafka_records(
        to_messages(read_table(spark, data_dir, CONTACTS), "contact_id")
    )


def processed_to_topic(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Republish the processed table using the raw table's nested schema and return the published messages."""
    target = FolderTopic(spark, folder or new_work_folder(spark, "topics"), topic_name)
    republish.run(
        read_processed_customers(spark, data_dir), target, label="all-customers"
    )
    return target.read().select(KEY, VALUE)


PROCESSED_TO_TOPIC_SQL = """
SELECT _CustomerID AS msg_key, '{' || concat_ws(',',
    '"CompanyName":' || to_json(CompanyName),
    '"ContactName":' || to_json(ContactName),
    '"ContactTitle":' || to_json(ContactTitle),
    '"FullAddress":{' || nullif(concat_ws(',',
        '"Address":' || to_json(FullAddress_Address),
        '"City":' || to_json(FullAddress_City),
        '"Country":' || to_json(FullAddress_Country),
        '"PostalCode":' || FullAddress_PostalCode,
        '"Region":' || to_json(FullAddress_Region)), '') || '}',
    '"Phone":' || to_json(Phone),
    '"_CustomerID":' || to_json(_CustomerID)) || '}' AS msg_value
FROM processed_customer_table
"""


def topic_dead_letters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return dead-letter messages with their partition, offset and rejection reason."""
    rejected = dead_letters(
        repartition_small_scan(read_table(spark, data_dir, MESSAGES))
    )
    return write_and_reread(rejected, folder or new_work_folder(spark, "dead-letters"))


def topic_json_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON payloads into one row per path and value, without requiring a schema."""
    return topic.payload_leaves(read_table(spark, data_dir, MESSAGES))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields that are not in the schema, and when each was first seen."""
    return topic.payload_drift(read_table(spark, data_dir, MESSAGES))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate reads, offset gaps and out-of-order messages in each topic partition."""
    return topic.offset_audit(read_table(spark, data_dir, MESSAGES))


TOPIC_OFFSET_AUDIT_SQL = """
WITH messages AS (
    SELECT partition_id, msg_offset, sent_at, count(*) AS copies FROM topic_messages GROUP BY ALL
), compared AS (
    SELECT *, coalesce(msg_offset - max(msg_offset) OVER earlier - 1, 0) AS gap,
           sent_at < max(sent_at) OVER earlier AS is_out_of_order
    FROM messages
    WINDOW earlier AS (
        PARTITION BY partition_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT partition_id, count(*) AS messages, sum(copies - 1)::BIGINT AS reread_rows,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing_offsets, max(gap) AS largest_gap,
       count(*) FILTER (is_out_of_order) AS out_of_order
FROM compared
GROUP BY partition_id
"""


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail message lag, to help choose a watermark delay for late data."""
    return topic.delivery_lag(read_table(spark, data_dir, MESSAGES))
