from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from landfall.operators.ordered import (
    merge_close_intervals,
    with_running_aggregates,
    running_max,
    running_sum,
    with_next_event,
)
from tests.support.rows import assert_rows


def timestamp_at_minute(minute):
    """Return a timestamp near the Unix epoch, so tests cover integer division of negative and positive epoch times."""
    return datetime(1969, 12, 31, 22, tzinfo=UTC) + timedelta(minutes=minute)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_aggregates_are_independent_of_block_size(spark, block_size):
    rng = Random(1)
    rows = [
        (key, position, rng.choice([None, rng.randint(-9, 9)]))
        for key in "ab"
        for position in rng.sample(range(-60, 60), 40)
    ]
    df = spark.createDataFrame(rows, "key string, position long, value long")
    aggregates = {
        "most": running_max(F.col("value")),
        "total": running_sum(F.col("value")),
    }

    def expected_row(key, position, value):
        preceding_values = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < position and row[2] is not None
        ]
        return (
            key,
            position,
            value,
            max(preceding_values, default=None),
            sum(preceding_values),
        )

    assert_rows(
        with_running_aggregates(df, ["key"], "position", aggregates, block_size),
        [expected_row(*row) for row in rows],
    )


def test_finds_next_event_within_horizon(spark):
    rng = Random(2)
    probes = [
        (rng.choice(["a", "b", "c", None]), rng.randrange(0, 240, 5))
        for _ in range(120)
    ]
    events = [
        (rng.choice(["a", "b", None]), rng.randrange(0, 240, 5)) for _ in range(30)
    ]

    def make_df(rows, time_col):
        return spark.createDataFrame(
            [(key, timestamp_at_minute(minute)) for key, minute in rows],
            f"key string, {time_col} timestamp",
        )

    def expected_row(key, minute):
        candidates = [
            timestamp_at_minute(t)
            for event_key, t in events
            if key and event_key == key and minute <= t <= minute + 20
        ]
        return key, timestamp_at_minute(minute), min(candidates, default=None)

    matched_df = with_next_event(
        make_df(probes, "at"),
        make_df(events, "next"),
        "key",
        "at",
        "next",
        timedelta(minutes=20),
    )
    assert_rows(matched_df, [expected_row(*probe) for probe in probes])


def test_merges_intervals_that_overlap_or_are_within_max_gap(spark):
    intervals = [
        (0, 100),
        (20, 25),
        (70, 71),
        (110, 110),
        (121, 121),
        (121, 121),
        (131, 140),
        (300, 300),
    ]
    schema = "key string, start timestamp, end timestamp, n long"
    df = spark.createDataFrame(
        [
            ("a", timestamp_at_minute(start), timestamp_at_minute(end), 1)
            for start, end in intervals
        ],
        schema,
    )
    merged_df = merge_close_intervals(
        df, "key", "start", "end", ["n"], timedelta(minutes=10)
    )
    expected = [(0, 110, 4), (121, 140, 3), (300, 300, 1)]
    assert_rows(
        merged_df,
        [
            ("a", timestamp_at_minute(start), timestamp_at_minute(end), n)
            for start, end, n in expected
        ],
    )
