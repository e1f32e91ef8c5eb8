"""Streaming ingestion of XML files and topic messages into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.customers import ROW_TAG
from landfall.jobs import topic_to_raw, xml_to_raw
from landfall.operators.dedupe import drop_duplicates
from landfall.operators.messages import KEY, SENT_AT, VALUE
from landfall.sources.tables import Table
from landfall.sources.xml import extract_records
from landfall.sources.xsd import Xsd
from landfall.streaming.runner import StreamRun
from landfall.warehouse import Warehouse


def ingest_xml(
    documents: DataFrame, xsd: Xsd, warehouse: Warehouse, config: StreamRun
) -> StreamingQuery:
    """Validate streamed XML records against ``xsd``; append valid ones to the raw table and quarantine the rest."""

    def process_batch(batch: DataFrame, label: str) -> None:
        xml_to_raw.load_records(extract_records(batch, ROW_TAG), xsd, warehouse, label)

    return config.start(documents, process_batch)


def ingest_topic(
    messages: DataFrame, warehouse: Warehouse, config: StreamRun
) -> StreamingQuery:
    """Deduplicate messages, then append valid ones to the raw table and invalid ones to the dead-letter table."""
    return config.start(
        deduplicate_messages(messages),
        lambda batch, label: topic_to_raw.load_messages(batch, warehouse, label),
    )


def store_deduplicated_messages(
    messages: DataFrame, output: Table, config: StreamRun
) -> StreamingQuery:
    """Deduplicate messages and append their key, payload and send time to ``output``."""
    return config.start(
        deduplicate_messages(messages.select(KEY, VALUE, SENT_AT)), output.append
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate on key, payload and send time to drop producer retries and redeliveries.

    There is no watermark, so duplicates are detected no matter how late they arrive. To keep the state small,
    it stores a SHA-256 digest instead of the payload.
    """
    hashed = messages.withColumn("__digest", F.unhex(F.sha2(VALUE, 256)))
    return drop_duplicates(hashed, [SENT_AT, KEY, "__digest"]).drop("__digest")
