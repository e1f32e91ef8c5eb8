from datetime import UTC, datetime

from landfall.operators.messages import to_messages
from landfall.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tests.support.rows import collect_tuples

TIMESTAMP = datetime(2025, 3, 21, 6, 0, 0, 999_999, tzinfo=UTC)


def test_serializes_rows_to_compact_json_with_utc_timestamps(spark):
    df = spark.createDataFrame(
        [(7, None, 'é "x"/\n', TIMESTAMP)],
        "id int, absent string, `a.b` string, at timestamp",
    )
    records_df = to_kafka_records(to_messages(df, "id"))
    assert records_df.dtypes == [("key", "string"), ("value", "string")]
    assert collect_tuples(records_df) == [
        ("7", r'{"id":7,"a.b":"é \"x\"/\n","at":"2025-03-21T06:00:00.999Z"}')
    ]


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = spark.createDataFrame(
        [("é".encode(), None, "customers", 3, 42, TIMESTAMP)], schema
    )
    assert collect_tuples(from_kafka_records(records_df).drop("received_at")) == [
        (42, 3, "é", None, TIMESTAMP)
    ]


def test_connector_options():
    # The broker's address is made up for the test.
    topic = KafkaTopic(
        "broker.example:9092", "customers", {"kafka.security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "customers",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.read_options(500) == common_options | read_options
    assert topic.write_options() == common_options | {"topic": "customers"}


def test_folder_topics_are_isolated_by_name(spark, tmp_path):
    orders, returns = (
        FolderTopic(spark, str(tmp_path), name) for name in ("orders", "returns")
    )
    orders.publish(to_messages(spark.range(1), "id"))
    assert collect_tuples(orders.read()) == [("orders", "0", '{"id":0}')]
    assert returns.read().isEmpty()
