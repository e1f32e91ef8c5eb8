"""Skew-resistant operations on ordered data that avoid shuffling all rows of a key to a single task."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landfall.functions.expressions import floor_div
from landfall.functions.names import column, columns
from landfall.functions.times import to_micros, micros_between, time_bucket
from landfall.operators.joins import lookup_join

BLOCK_SIZE = 1 << 16


class RunningAggregate(NamedTuple):
    """A running aggregate with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Define the maximum over preceding rows, or null if there are none.

    To get the previous row, pass a struct whose first field is the position.
    """
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Define the minimum over preceding rows, or null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def running_sum(value: Column) -> RunningAggregate:
    """Define the sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    aggregates: Mapping[str, RunningAggregate],
    block_size: int = BLOCK_SIZE,
    span: int | None = None,
) -> DataFrame:
    """Add a column for each of ``aggregates``, computed over rows with the same key and a lower ``position``.

    ``position`` is a sequence number, such as an offset or version, that is unique per key. Keys must be non-null.
    Positions are split into blocks of ``block_size`` and processed independently. The per-key window sees only one
    summary row per block and computes the carry-over from preceding blocks. That step is skipped if all positions
    are known to lie within a ``span`` that fits in one block.
    """

    def preceding_window(
        partition_by: Sequence[Column], order_by: Column
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def build_aggregates(
        window: WindowSpec, get_carry: Callable[[str], Column]
    ) -> dict[str, Column]:
        return {
            name: agg.combine(get_carry(name), agg.aggregate(agg.value).over(window))
            for name, agg in aggregates.items()
        }

    if span is not None and span < block_size:
        return df.withColumns(
            build_aggregates(
                preceding_window(columns(keys), column(position)),
                lambda name: F.lit(None),
            )
        )

    with_block = df.withColumn("__block", floor_div(column(position), block_size))
    block_keys = [*columns(keys), F.col("__block")]
    carry_window = preceding_window(columns(keys), F.col("__block"))
    summaries = with_block.groupBy(*block_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    carry = F.struct(
        *(
            agg.aggregate(column(name)).over(carry_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    block_carries = summaries.select(
        *block_keys,
        F.when(F.count("*").over(carry_window) > 0, carry).alias("__carried")
    )
    return (
        with_block.join(block_carries.dropna(), [*keys, "__block"], "left")
        .withColumns(
            build_aggregates(
                preceding_window(block_keys, column(position)),
                F.col("__carried").getField,
            )
        )
        .select(columns([*df.columns, *aggregates]))
    )


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    key: str,
    start_time: str,
    event_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Add the key's earliest ``event_time`` within ``tolerance`` after ``start_time`` (a forward as-of join).

    Both bounds are inclusive, and unmatched rows get null. The distinct event times divide each key's timeline
    into intervals, so a row matches at most one. Joining on key and time bucket distributes a hot key across
    buckets, and :func:`lookup_join` further splits any skewed bucket.
    """
    event_bucket = time_bucket(event_time, tolerance)
    bucket_window = Window.partitionBy(key, "__slot").orderBy(event_time)
    intervals = (
        events.select(key, event_time)
        .distinct()
        .withColumn("__slot", F.explode(F.array(event_bucket - 1, event_bucket)))
        .withColumn("__previous", F.lag(event_time).over(bucket_window))
    )
    within_tolerance = micros_between(start_time, event_time).between(
        0, to_micros(tolerance)
    )
    is_first = F.isnull("__previous") | (F.col("__previous") < F.col(start_time))
    bucketed = df.withColumn("__slot", time_bucket(start_time, tolerance))
    return lookup_join(
        bucketed, intervals, [key, "__slot"], condition=within_tolerance & is_first
    ).drop("__slot", "__previous")


def merge_close_intervals(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    count_columns: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart, summing ``count_columns``.

    Intervals that start in the same time bucket of length ``max_gap`` always merge, so they are pre-aggregated.
    The window then sees one row per bucket, so its size depends on the time range rather than the key's row count.
    """

    def merge_by_group(df: DataFrame, group: Column) -> DataFrame:
        aggregates = [
            F.min(start).alias(start),
            F.max(end).alias(end),
            *(F.sum(name).alias(name) for name in count_columns),
        ]
        return (
            df.withColumn("__group", group)
            .groupBy(key, "__group")
            .agg(*aggregates)
            .drop("__group")
        )

    key_window = Window.partitionBy(key).orderBy(start)
    previous_max_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preaggregated = merge_by_group(intervals, time_bucket(start, max_gap))
    flagged = preaggregated.withColumn(
        "__after_gap", micros_between(previous_max_end, start) > to_micros(max_gap)
    )
    return merge_by_group(flagged, F.count_if("__after_gap").over(key_window))
