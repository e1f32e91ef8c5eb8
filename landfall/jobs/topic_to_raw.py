"""Ingest topic payloads that exactly match the customer record schema into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, MAX_POSTAL_CODE, RECORD_SCHEMA
from landfall.functions.expressions import with_pushdown_barrier
from landfall.operators.lineage import SOURCE_FILE
from landfall.operators.messages import KEY, POSITION, VALUE, deduplicate_by_offset
from landfall.operators.payloads import normalize_for_parsing, rejection_reason
from landfall.session import persisted
from landfall.warehouse import Warehouse


def load_messages(
    messages: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Append valid payloads to the raw table and invalid messages to the dead-letter table.

    Tombstones are skipped because they are requests for the erasure job.
    """
    with persisted(_with_rejection_reason(messages)) as validated:
        warehouse.dead_letters.append(validated.filter(F.isnotnull("reason")), label)
        records = validated.filter(F.isnull("reason")).select(
            F.from_json(VALUE, RECORD_SCHEMA).alias("record")
        )
        warehouse.raw.append(
            records.select("record.*", F.lit(None).cast("string").alias(SOURCE_FILE)),
            label,
        )


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with their position and ``reason``. Only rejected rows are shuffled."""
    return deduplicate_by_offset(
        _with_rejection_reason(messages).filter(F.isnotnull("reason")),
        KEY,
        VALUE,
        "reason",
    )


def _with_rejection_reason(messages: DataFrame) -> DataFrame:
    with_payload = messages.filter(F.isnotnull(VALUE)).select(*POSITION, KEY, VALUE)
    normalized = with_payload.withColumn(
        "parsable", normalize_for_parsing(F.col(VALUE), RECORD_SCHEMA)
    )
    reason = rejection_reason(
        F.col("parsable"), RECORD_SCHEMA, CUSTOMER_ID, MAX_POSTAL_CODE
    )
    return normalized.withColumn("reason", with_pushdown_barrier(reason)).drop(
        "parsable"
    )
