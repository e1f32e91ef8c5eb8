from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from landfall.operators import changes
from landfall.operators.changes import DELETE, INSERT, POSTIMAGE, PREIMAGE, join_as_of
from landfall.session import scoped_settings
from tests.support.rows import assert_rows

ROWS_SCHEMA = "key string, at timestamp"
CHANGE_FEED_SCHEMA = "key string, value string, _change_type string, _commit_version long, _commit_timestamp timestamp"


def timestamp_at_minute(minute):
    return datetime(1969, 12, 31, 22, tzinfo=UTC) + timedelta(minutes=minute)


def make_rows_and_change_feed(spark, num_rows, key_expr):
    """Return one row per minute, keyed by the SQL expression ``key_expr``, and a change feed with an insert for each."""
    rows_df = spark.range(num_rows, numPartitions=4).selectExpr(
        "id", f"{key_expr} AS key", "timestamp_seconds(60 * id) AS at"
    )
    commit_exprs = (
        "'insert' AS _change_type",
        "id AS _commit_version",
        "at AS _commit_timestamp",
    )
    return rows_df, rows_df.selectExpr("key", "md5(string(id)) AS value", *commit_exprs)


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written by its exchanges."""

    def count_in_subtree(plan):
        if plan.nodeName().endswith("QueryStage"):
            return count_in_subtree(plan.plan())
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            count_in_subtree(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.mark.parametrize(
    "limits",
    [
        pytest.param({}, id="no hot key"),
        pytest.param({"_LEAST_HOT_ROWS": 1, "_MOST_HOT_KEYS": 1}, id="one hot key"),
        pytest.param(
            {"_LEAST_HOT_ROWS": 1, "_MOST_HOT_KEYS": 1, "BLOCK_SIZE": 1},
            id="too many to list",
        ),
    ],
)
def test_joins_latest_change_at_or_before_row_timestamp(spark, monkeypatch, limits):
    """Cover null keys, timestamps and values, duplicate rows, and commit versions out of timestamp order."""
    for name, value in limits.items():
        monkeypatch.setattr(changes, name, value)
    rng = Random(3)
    keys = ["a", "a", "a", "b", "c", "", None]
    change_types = [INSERT, PREIMAGE, POSTIMAGE, DELETE]
    commits = [
        (version, timestamp_at_minute(20 * version + rng.choice([0, 20, 60])))
        for version in range(15)
    ]
    feed = [
        tuple(map(rng.choice, (keys, ["x", "y", None], change_types)))
        + rng.choice(commits)
        for _ in range(120)
    ]
    rows = [
        (
            rng.choice([*keys, "unseen"]),
            timestamp_at_minute(rng.randrange(-20, 400, 10)),
        )
        for _ in range(150)
    ]
    feed, rows = feed + feed[:20], [*rows, *rows[:20], ("a", None), ("b", None)]

    def expected_row(key, as_of):
        candidates = [
            (version, change_type, value)
            for change_key, value, change_type, version, committed_at in feed
            if None not in (key, as_of)
            and change_key == key
            and change_type != PREIMAGE
            and committed_at <= as_of
        ]
        return (
            key,
            as_of,
            max(
                candidates,
                key=lambda c: (c[0], c[1] != DELETE, c[2] or "", c[1]),
                default=None,
            ),
        )

    rows_df = spark.createDataFrame(rows, ROWS_SCHEMA)
    feed_df = spark.createDataFrame(feed, CHANGE_FEED_SCHEMA)
    assert_rows(
        join_as_of(rows_df, feed_df, "key", "at"), [expected_row(*row) for row in rows]
    )
    assert_rows(
        join_as_of(rows_df, spark.createDataFrame([], CHANGE_FEED_SCHEMA), "key", "at"),
        [(*row, None) for row in rows],
    )
    assert_rows(
        join_as_of(spark.createDataFrame([], ROWS_SCHEMA), feed_df, "key", "at"), []
    )


def test_non_skewed_rows_are_shuffled_once(spark):
    rows_df, feed_df = make_rows_and_change_feed(spark, 6000, "id % 500")
    assert count_shuffled_rows(join_as_of(rows_df, feed_df, "key", "at")) == 2 * 6000


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_hot_key_rows_are_spread_across_partitions(spark, hot_key):
    rows_df, feed_df = make_rows_and_change_feed(
        spark, 30_000, f"if(id % 3 = 0, {hot_key}, id)"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = (
            join_as_of(rows_df, feed_df, "key", "at")
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("state"))
        )
        partition_sizes = [size for _, size, _ in counts_df.collect()]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 5
