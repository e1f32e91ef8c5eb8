"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import (
    CUSTOMER_ID,
    DATA_FIELDS,
    PARTITION_DATE,
    with_export_names,
)
from landfall.functions.names import columns
from landfall.operators.flatten import flatten_all_structs
from landfall.operators.lineage import SOURCE_FILE
from landfall.operators.messages import KEY, SENT_AT, VALUE
from landfall.plans.inputs import (
    FEED,
    FILES,
    FIRST_LOAD,
    MESSAGES,
    RUN_TIME,
    build_catch_up_run,
    load_customer_xsd,
    read_rate_limited_stream,
    read_processed_customers,
)
from landfall.sources.storage import new_work_folder
from landfall.sources.tables import ParquetTable
from landfall.sources.topics import DEFAULT_TOPIC, FolderTopic
from landfall.streaming.bursts import UpdateBursts
from landfall.streaming.compaction import CompactedTopic
from landfall.streaming.end_to_end import ARRIVALS_SCHEMA, merge_deliveries
from landfall.streaming.ingest import ingest_topic, store_deduplicated_messages
from landfall.streaming.latency import CommitLatency
from landfall.streaming.publish import publish_rows
from landfall.streaming.quality import QUALITY_SCHEMA, monitor_quality
from landfall.streaming.routing import TAGGED_SCHEMA, tag_known_customers
from landfall.warehouse import Warehouse


def stream_feed_to_topic(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    topic_name: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish each row of the raw table's change feed as a keyed JSON message."""
    folder = folder or new_work_folder(spark, "feed-to-topic")
    topic = FolderTopic(spark, f"{folder}/topics", topic_name)
    run = build_catch_up_run(spark, folder, data_dir, FEED)
    publish_rows(
        read_rate_limited_stream(spark, data_dir, FEED), CUSTOMER_ID, topic, run
    ).awaitTermination()
    return topic.read().select(KEY, VALUE)


FEED_MESSAGES_SQL = """
SELECT _CustomerID AS msg_key, '{' || concat_ws(',',
    '"_CustomerID":' || to_json(_CustomerID),
    '"CompanyName":' || to_json(CompanyName),
    '"ContactName":' || to_json(ContactName),
    '"ContactTitle":' || to_json(ContactTitle),
    if(FullAddress IS NULL, NULL, '"FullAddress":{') || concat_ws(',',
        '"Address":' || to_json(FullAddress.Address),
        '"City":' || to_json(FullAddress.City),
        '"Country":' || to_json(FullAddress.Country),
        '"PostalCode":' || FullAddress.PostalCode,
        '"Region":' || to_json(FullAddress.Region)) || '}',
    '"Phone":' || to_json(Phone),
    '"_change_type":' || to_json(_change_type),
    '"_commit_version":' || _commit_version,
    '"_commit_timestamp":' || strftime(make_timestamp(epoch_us(_commit_timestamp)), '"%Y-%m-%dT%H:%M:%S.%gZ"')
) || '}' AS msg_value
FROM raw_customer_feed
"""


def stream_files_to_processed(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Ingest delivered files, merge each micro-batch into a copy of the processed table, and return the copy."""
    folder = folder or new_work_folder(spark, "files-to-processed")
    warehouse = Warehouse.in_folder(spark, f"{folder}/warehouse")
    warehouse.processed.append(read_processed_customers(spark, data_dir), FIRST_LOAD)
    arrivals = ParquetTable(spark, f"{folder}/arrivals", ARRIVALS_SCHEMA)
    files = read_rate_limited_stream(spark, data_dir, FILES, batch_bytes)
    run = build_catch_up_run(spark, folder, data_dir, FILES)
    merge_deliveries(
        files, load_customer_xsd(spark, data_dir), warehouse, arrivals, run, RUN_TIME
    ).awaitTermination()
    return with_export_names(
        warehouse.processed.read().select(
            columns([CUSTOMER_ID, *DATA_FIELDS, PARTITION_DATE])
        )
    )


def stream_topic_to_raw(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the topic into a new warehouse and return its flattened raw table, excluding retries and dead letters."""
    folder = folder or new_work_folder(spark, "topic-to-raw")
    warehouse = Warehouse.in_folder(spark, f"{folder}/warehouse")
    run = build_catch_up_run(spark, folder, data_dir, MESSAGES)
    ingest_topic(
        read_rate_limited_stream(spark, data_dir, MESSAGES), warehouse, run
    ).awaitTermination()
    return flatten_all_structs(warehouse.raw.read().drop(SOURCE_FILE))


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate topic messages, removing producer retries and consumer rereads."""
    folder = folder or new_work_folder(spark, "first-copies")
    messages = read_rate_limited_stream(spark, data_dir, MESSAGES)
    output = ParquetTable(
        spark, f"{folder}/messages", messages.select(KEY, VALUE, SENT_AT).schema
    )
    store_deduplicated_messages(
        messages, output, build_catch_up_run(spark, folder, data_dir, MESSAGES)
    ).awaitTermination()
    return output.read()


DEDUPLICATED_MESSAGES_SQL = (
    "SELECT DISTINCT msg_key, msg_value, sent_at FROM topic_messages"
)


def stream_latest_per_key(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the latest payload for each key, excluding keys whose latest message is a tombstone."""
    folder = folder or new_work_folder(spark, "compacted-topic")
    view = CompactedTopic(spark, f"{folder}/view")
    run = build_catch_up_run(spark, folder, data_dir, MESSAGES)
    view.follow(
        read_rate_limited_stream(spark, data_dir, MESSAGES), run
    ).awaitTermination()
    return view.read()


LATEST_PER_KEY_SQL = """
SELECT msg_key, msg_value, sent_at, partition_id, msg_offset
FROM topic_messages WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
    AND msg_value IS NOT NULL
"""


def stream_quality_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute hourly metrics for volume, tombstones, malformed payloads, missing keys and late arrivals."""
    folder = folder or new_work_folder(spark, "topic-quality")
    metrics = ParquetTable(spark, f"{folder}/figures", QUALITY_SCHEMA)
    run = build_catch_up_run(spark, folder, data_dir, MESSAGES)
    monitor_quality(
        read_rate_limited_stream(spark, data_dir, MESSAGES), metrics, run
    ).awaitTermination()
    return metrics.read()


def stream_update_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each key's messages into bursts with at most 30 minutes between consecutive messages."""
    folder = folder or new_work_folder(spark, "bursts")
    bursts = UpdateBursts(spark, f"{folder}/view")
    run = build_catch_up_run(spark, folder, data_dir, MESSAGES)
    bursts.follow(
        read_rate_limited_stream(spark, data_dir, MESSAGES), run
    ).awaitTermination()
    return bursts.read()


UPDATE_BURSTS_SQL = """
WITH marked AS (
    SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY msg_key ORDER BY sent_at) > INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM topic_messages WHERE msg_key IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY sent_at) AS burst FROM marked
)
SELECT msg_key, min(sent_at) AS burst_start, max(sent_at) AS burst_end, count(*) AS messages,
       count(*) - count(msg_value) AS tombstones
FROM numbered
GROUP BY msg_key, burst
"""


def stream_known_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tag each message with whether its customer exists in the processed table and is flagged as PII."""
    folder = folder or new_work_folder(spark, "tagged-messages")
    output = ParquetTable(spark, f"{folder}/messages", TAGGED_SCHEMA)
    messages = read_rate_limited_stream(spark, data_dir, MESSAGES)
    run = build_catch_up_run(spark, folder, data_dir, MESSAGES)
    tag_known_customers(
        messages, read_processed_customers(spark, data_dir), output, run
    ).awaitTermination()
    return output.read()


TAGGED_MESSAGES_SQL = """
SELECT partition_id, msg_offset, msg_key, count("Date") > 0 AS known, min("Date") AS first_date,
       bool_or(coalesce(meta_pii_flag, true)) FILTER ("Date" IS NOT NULL) AS pii
FROM topic_messages LEFT JOIN processed_customer_table ON msg_key = _CustomerID
GROUP BY partition_id, msg_offset, msg_key
"""


def stream_commit_latency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Left join each message to its customer's first commit within two hours after it was sent."""
    folder = folder or new_work_folder(spark, "commit-latency")
    latency = CommitLatency(spark, folder)
    run = build_catch_up_run(spark, folder, data_dir, MESSAGES, FEED)
    messages = read_rate_limited_stream(spark, data_dir, MESSAGES)
    feed = read_rate_limited_stream(spark, data_dir, FEED)
    latency.follow(messages, feed, run).awaitTermination()
    return latency.read()


COMMIT_LATENCY_SQL = """
SELECT partition_id, msg_offset, msg_key, sent_at, min(_commit_timestamp) AS committed_at,
       epoch_us(min(_commit_timestamp)) - epoch_us(sent_at) AS latency_micros
FROM topic_messages
LEFT JOIN (FROM raw_customer_feed WHERE _change_type IN ('insert', 'update_postimage'))
    ON msg_key = _CustomerID AND _commit_timestamp BETWEEN sent_at AND sent_at + INTERVAL 2 HOUR
WHERE msg_key IS NOT NULL AND msg_value IS NOT NULL
GROUP BY partition_id, msg_offset, msg_key, sent_at
"""
