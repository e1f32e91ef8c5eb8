"""Test the topic queries against a message-by-message reference implementation in pure Python."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from landfall.plans import streams, topic
from landfall.sources.datasets import read_table
from tests.support import plain_json
from tests.support.plain_json import read_distinct_messages, get_partition_and_offset
from tests.support.rows import assert_rows, collect_dicts, collect_tuples


def read_messages_with_payload(data_dir):
    return [
        message
        for message in read_distinct_messages(data_dir)
        if message["msg_value"] is not None
    ]


def test_dead_letters(spark, data_dir):
    validation_results = [
        (message, plain_json.get_rejection_reason(message["msg_value"]))
        for message in read_messages_with_payload(data_dir)
    ]
    expected = [
        (
            *get_partition_and_offset(message),
            message["msg_key"],
            message["msg_value"],
            reason,
        )
        for message, reason in validation_results
        if reason
    ]
    assert_rows(topic.topic_dead_letters(spark, data_dir), expected)


def test_json_leaves(spark, data_dir):
    expected = [
        (*get_partition_and_offset(message), *leaf)
        for message in read_messages_with_payload(data_dir)
        for name, value in (
            plain_json.parse_strict_object(message["msg_value"]) or {}
        ).items()
        for leaf in plain_json.extract_leaves(value, name)
    ]
    assert_rows(topic.topic_json_leaves(spark, data_dir), expected)


def test_schema_drift_counts_undeclared_fields_once_per_message(spark, data_dir):
    declared_paths = {
        *plain_json.TOP_LEVEL_FIELD_TYPES,
        *(f"FullAddress.{name}" for name in plain_json.ADDRESS_FIELD_TYPES),
    }
    received_times = defaultdict(dict)
    for message in read_messages_with_payload(data_dir):
        for name, value in (
            plain_json.parse_strict_object(message["msg_value"]) or {}
        ).items():
            for path, _, json_type, _ in plain_json.extract_leaves(value, name):
                if path not in declared_paths:
                    received_times[path, json_type][
                        get_partition_and_offset(message)
                    ] = message["received_at"]
    expected = [
        (*leaf, len(times), min(times.values()), max(times.values()))
        for leaf, times in received_times.items()
    ]
    assert_rows(topic.topic_schema_drift(spark, data_dir), expected)


def test_quality_windows(spark, data_dir):
    assert_rows(
        streams.stream_quality_windows(spark, data_dir),
        plain_json.compute_expected_hourly_quality(data_dir),
    )


def test_valid_messages_are_written_to_raw_table_once(spark, data_dir):
    assert_rows(
        streams.stream_topic_to_raw(spark, data_dir),
        plain_json.compute_expected_raw_rows(data_dir),
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags_by_day = defaultdict(list)
    for message in read_distinct_messages(data_dir):
        lag = (message["received_at"] - message["sent_at"]) // timedelta(microseconds=1)
        lags_by_day[message["received_at"].date().isoformat()].append(lag)

    report = collect_dicts(topic.approx_delivery_lag(spark, data_dir))
    assert sorted(row["received_day"] for row in report) == sorted(lags_by_day)
    for row in report:
        lags = sorted(lags_by_day[row["received_day"]])
        assert (row["messages"], row["max_lag"]) == (len(lags), lags[-1])
        for name, quantile in {
            "p50_lag": 0.5,
            "p95_lag": 0.95,
            "p99_lag": 0.99,
        }.items():
            ranks = range(
                bisect_left(lags, row[name]) + 1, bisect_right(lags, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(lags)) <= 0.002 * len(lags) + 1
                for rank in ranks
            )


def test_kafka_records_round_trip_to_nested_rows(spark, data_dir):
    contacts_df = read_table(spark, data_dir, "customer_contacts")
    records_df = topic.contact_kafka_records(spark, data_dir)
    parsed_df = records_df.select(
        F.from_json("value", contacts_df.schema).alias("row")
    ).select("row.*")
    expected_df = contacts_df.withColumn(
        "updated_at", F.date_trunc("millisecond", "updated_at")
    )
    assert_rows(parsed_df, collect_tuples(expected_df))
    assert all(
        key == str(json.loads(value)["contact_id"])
        for key, value in collect_tuples(records_df)
    )
