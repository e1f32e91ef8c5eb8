"""Backfill a new consumer by publishing the entire processed table."""

from pyspark.sql import DataFrame

from landfall.customers import CUSTOMER_ID, DATA_FIELDS
from landfall.functions.names import columns
from landfall.operators.messages import to_messages
from landfall.operators.nesting import nest_structs
from landfall.sources.topics import Topic


def run(processed: DataFrame, topic: Topic, label: str | None = None) -> None:
    """Publish each row keyed by customer ID, in the raw table's nested schema, without partition date or lineage."""
    records = nest_structs(processed.select(columns([*DATA_FIELDS, CUSTOMER_ID])))
    topic.publish(to_messages(records, CUSTOMER_ID), label)
