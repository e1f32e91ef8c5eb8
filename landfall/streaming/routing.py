"""Enrich incoming messages with customer attributes from the processed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.customers import CUSTOMER_ID, PARTITION_DATE
from landfall.operators.joins import lookup_join
from landfall.operators.messages import KEY, OFFSET, PARTITION, deduplicate_by_offset
from landfall.session import persisted
from landfall.sources.storage import materialize_and_measure
from landfall.sources.tables import Table
from landfall.streaming.runner import StreamRun, rebind_to_session

SMALL_TABLE_BYTES = 32 << 20

TAGGED_SCHEMA = (
    StructType()
    .add(PARTITION, "long")
    .add(OFFSET, "long")
    .add(KEY, "string")
    .add("known", "boolean")
    .add("first_date", "string")
    .add("pii", "boolean")
)


def tag_known_customers(
    messages: DataFrame,
    processed: DataFrame,
    output: Table,
    config: StreamRun,
    max_broadcast_bytes: int = SMALL_TABLE_BYTES,
) -> StreamingQuery:
    """Append each message to ``output`` once, with a known-customer flag, first-seen date and PII flag.

    A customer is flagged as PII unless all of its rows have the flag set to false. ``processed`` is aggregated once
    at stream start. If its keys exceed ``max_broadcast_bytes`` and a batch's keys do not, the summary is pre-filtered
    with a broadcast semi join on the batch's keys, so that a small batch does not shuffle a large summary.
    """
    summary = processed.groupBy(F.col(CUSTOMER_ID).alias(KEY)).agg(
        F.lit(True).alias("known"),
        F.min(PARTITION_DATE).alias("first_date"),
        F.bool_or(F.coalesce("meta_pii_flag", F.lit(True))).alias("pii"),
    )
    key_bytes = F.zeroifnull(F.sum(F.octet_length(KEY))).alias("key_bytes")
    lookup, stats = materialize_and_measure(summary, "known-customers", key_bytes)

    def enrich_and_append(batch: DataFrame, customers: DataFrame, label: str) -> None:
        output.append(
            lookup_join(batch, customers, [KEY]).fillna({"known": False}), label
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = rebind_to_session(batch, lookup.sparkSession)
        if stats["key_bytes"] <= max_broadcast_bytes:
            enrich_and_append(batch, lookup, label)
            return
        with persisted(batch):
            filtered = lookup.join(
                F.broadcast(batch.select(KEY).distinct()), KEY, "left_semi"
            )
            enrich_and_append(
                batch,
                (
                    filtered
                    if batch.agg(key_bytes).first()[0] <= max_broadcast_bytes
                    else lookup
                ),
                label,
            )

    return config.start(deduplicate_by_offset(messages, KEY), process_batch)
