"""Completeness, ordering, latency and payload reports for the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import DATA_FIELDS, MAX_POSTAL_CODE, RECORD_SCHEMA
from landfall.functions.json import with_json_leaves
from landfall.functions.times import micros_between, utc_date
from landfall.operators.messages import (
    OFFSET,
    PARTITION,
    POSITION,
    RECEIVED_AT,
    SENT_AT,
    VALUE,
    deduplicate_by_offset,
)
from landfall.operators.ordered import with_running_aggregates, running_max
from landfall.operators.payloads import declared_leaves, matches_schema_fast

_LAG_QUANTILES = {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}

# The rank error of an approximate quantile is at most the daily message count divided by this value.
_QUANTILE_ACCURACY = 5000


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report duplicate reads, offset gaps and out-of-order send times for each topic partition.

    Topic partitions are processed in offset ranges, so a large partition is spread across many tasks.
    """
    running_aggs = {
        "previous_offset": running_max(F.col(OFFSET)),
        "latest_sent": running_max(F.col(SENT_AT)),
    }
    gap = F.zeroifnull(F.col(OFFSET) - F.col("previous_offset") - 1)
    metrics = {
        "first_offset": F.min(OFFSET),
        "last_offset": F.max(OFFSET),
        "gaps": F.count_if(gap > 0),
        "missing_offsets": F.sum(gap),
        "largest_gap": F.max(gap),
        "out_of_order": F.count_if(F.col(SENT_AT) < F.col("latest_sent")),
    }
    return (
        with_running_aggregates(
            deduplicate_by_offset(messages, SENT_AT), [PARTITION], OFFSET, running_aggs
        )
        .groupBy(PARTITION)
        .agg(
            F.count("*").alias("messages"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .join(messages.groupBy(PARTITION).count(), PARTITION)
        .select(
            PARTITION,
            "messages",
            (F.col("count") - F.col("messages")).alias("reread_rows"),
            *metrics,
        )
    )


def delivery_lag(messages: DataFrame) -> DataFrame:
    """Report approximate lag percentiles and the exact maximum lag, in microseconds, per UTC day of receipt."""
    lags = deduplicate_by_offset(
        messages,
        utc_date(RECEIVED_AT).alias("day"),
        micros_between(SENT_AT, RECEIVED_AT).alias("lag"),
    )
    quantiles = F.percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    daily_stats = lags.groupBy("day").agg(
        F.count("*").alias("messages"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
        F.max("lag").alias("max_lag"),
    )
    return daily_stats.select(
        F.col("day").cast("string").alias("received_day"), *daily_stats.columns[1:]
    )


def payload_leaves(messages: DataFrame) -> DataFrame:
    """Flatten JSON object payloads of any structure into one row per message and leaf field.

    Standard customer records are parsed with their schema; other payloads are parsed one nesting level at a time.
    """
    payload = F.col(VALUE)
    matches_schema = matches_schema_fast(payload, RECORD_SCHEMA, MAX_POSTAL_CODE)
    conforming_df, fallback_df = (
        deduplicate_by_offset(messages.filter(condition), VALUE)
        for condition in (matches_schema, ~matches_schema)
    )
    fallback_leaves = with_json_leaves(fallback_df, payload, "leaves").select(
        *POSITION, F.inline_outer("leaves")
    )
    conforming_leaves = conforming_df.select(
        *POSITION, F.inline(declared_leaves(payload, RECORD_SCHEMA))
    )
    return conforming_leaves.union(fallback_leaves.filter(F.isnotnull("path")))


def payload_drift(messages: DataFrame) -> DataFrame:
    """Report message counts and first and last seen times for undeclared leaf fields, by path and JSON type."""
    declared_paths = [*RECORD_SCHEMA.names, *DATA_FIELDS]
    drift_candidates = messages.filter(
        ~matches_schema_fast(F.col(VALUE), RECORD_SCHEMA, MAX_POSTAL_CODE)
    )
    leaf_types = F.transform(
        "leaves", lambda leaf: leaf.dropFields("positions", "leaf_value")
    )
    return (
        with_json_leaves(
            deduplicate_by_offset(drift_candidates, RECEIVED_AT, VALUE),
            F.col(VALUE),
            "leaves",
        )
        .select(RECEIVED_AT, F.inline_outer(F.array_distinct(leaf_types)))
        .filter(~F.col("path").isin(declared_paths))
        .groupBy("path", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min(RECEIVED_AT).alias("first_seen"),
            F.max(RECEIVED_AT).alias("last_seen"),
        )
    )
