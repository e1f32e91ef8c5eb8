"""Hourly data quality metrics for the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from landfall.customers import CUSTOMER_ID, MAX_POSTAL_CODE, RECORD_SCHEMA
from landfall.functions.times import to_micros, micros_between
from landfall.operators.merge import MergeRule
from landfall.operators.messages import (
    KEY,
    RECEIVED_AT,
    SENT_AT,
    VALUE,
    deduplicate_by_offset,
)
from landfall.operators.payloads import (
    has_string_member,
    normalize_for_parsing,
    matches_schema_fast,
)
from landfall.sources.tables import Table
from landfall.streaming.runner import StreamRun

LATE_AFTER = timedelta(minutes=10)

_COUNT_COLUMNS = ("messages", "tombstones", "unreadable", "keyless", "late")

QUALITY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        *(StructField(name, LongType()) for name in _COUNT_COLUMNS),
    ]
)


def monitor_quality(
    messages: DataFrame,
    metrics: Table,
    config: StreamRun,
    late_after: timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Upsert :func:`hourly_quality` results into the ``metrics`` table; each batch updates the affected hours."""
    rule = MergeRule(keys=["window_start"], update=_COUNT_COLUMNS, unique_source=True)
    return config.start(
        hourly_quality(messages, late_after),
        lambda batch, label: metrics.merge(batch, rule, label),
    )


def hourly_quality(
    messages: DataFrame, late_after: timedelta = LATE_AFTER
) -> DataFrame:
    """Count messages, tombstones, unreadable payloads, null keys and late arrivals per UTC hour of send time.

    Payloads are reduced to boolean flags before any shuffle. Supports both batch and streaming DataFrames.
    """
    messages = messages.withColumn(
        "parsable", normalize_for_parsing(F.col(VALUE), RECORD_SCHEMA)
    )
    payload = F.col("parsable")
    is_readable = matches_schema_fast(
        payload, RECORD_SCHEMA, MAX_POSTAL_CODE
    ) | has_string_member(payload, CUSTOMER_ID)
    flags = {
        "tombstones": payload.isNull(),
        "unreadable": payload.isNotNull() & ~is_readable,
        "keyless": F.isnull(KEY),
        "late": micros_between(SENT_AT, RECEIVED_AT) > to_micros(late_after),
    }
    return (
        deduplicate_by_offset(
            messages, SENT_AT, *(flag.alias(name) for name, flag in flags.items())
        )
        .groupBy(F.window(SENT_AT, "1 hour"))
        .agg(
            F.count("*").alias("messages"),
            *(F.count_if(name).alias(name) for name in flags)
        )
        .select(F.col("window.start").alias("window_start"), *_COUNT_COLUMNS)
    )
