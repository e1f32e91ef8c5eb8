"""Publish streams to a topic as keyed JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from landfall.customers import CUSTOMER_ID, MESSAGE_SCHEMA, ROW_TAG
from landfall.jobs.xml_to_raw import split_for_quarantine
from landfall.operators.messages import to_messages
from landfall.operators.xml_records import (
    to_string_schema,
    parse_records,
    cast_to_schema,
)
from landfall.operators.xml_schema import CASE_SENSITIVE_SETTINGS
from landfall.session import persisted, scoped_settings
from landfall.sources.tables import Table
from landfall.sources.topics import Topic
from landfall.sources.xml import extract_records
from landfall.streaming.runner import StreamRun


def publish_rows(
    df: DataFrame, key_column: str, topic: Topic, config: StreamRun
) -> StreamingQuery:
    """Publish each row of a stream as a JSON message containing all columns, keyed by ``key_column``."""
    return config.start(to_messages(df, key_column), topic.publish)


def publish_xml(
    documents: DataFrame, topic: Topic, quarantine: Table, config: StreamRun
) -> StreamingQuery:
    """Publish incoming well-formed customer records to ``topic`` and quarantine malformed ones.

    The streamed XML ``documents`` are split by row tag and parsed with the declared message schema, without XSD
    validation. Fields outside the schema and non-integer postal codes are dropped.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        with persisted(
            parse_records(
                extract_records(batch, ROW_TAG), to_string_schema(MESSAGE_SCHEMA)
            )
        ) as parsed:
            well_formed, malformed = split_for_quarantine(parsed)
            quarantine.append(malformed, label)
            customers = cast_to_schema(
                well_formed.select(MESSAGE_SCHEMA.names), MESSAGE_SCHEMA
            )
            topic.publish(to_messages(customers, CUSTOMER_ID), label)

    with scoped_settings(documents.sparkSession, CASE_SENSITIVE_SETTINGS):
        return config.start(documents, process_batch)
