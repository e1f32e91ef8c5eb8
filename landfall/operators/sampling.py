"""Stratified sampling, heavy hitter detection and approximate distinct counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.names import column, columns

# A theta sketch with 2^14 entries is exact up to that many values, with a 0.8% relative standard error above it.
_SKETCH_LOG_ENTRIES = 14


def sample_per_group(
    df: DataFrame, group_column: str, id_columns: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per group without replacement. Smaller groups are returned in full.

    Rows are ranked by a seeded hash of ``id_columns``, so the sample is uniform and independent of
    partitioning. Spark keeps only each group's top ``size`` rows per task before the shuffle.
    """
    rank_window = Window.partitionBy(column(group_column)).orderBy(
        F.xxhash64(F.lit(seed), *columns(id_columns)), *columns(id_columns)
    )
    return (
        df.withColumn("__place", F.row_number().over(rank_window))
        .filter(F.col("__place") <= size)
        .drop("__place")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find the non-null ``key`` values that account for at least ``min_share`` of the rows with a non-null key.

    The first pass finds at most ``2 / min_share`` candidates with a fixed-size sketch. The second counts only
    those, which avoids shuffling every distinct key. Returns the key, ``key_rows`` and ``total_rows``.
    """
    keys = df.select(column(key).alias("key")).dropna()
    candidates = keys.stat.freqItems(["key"], support=min_share / 2).first()[0]
    key_counts = keys.groupBy(
        F.when(F.col("key").isin(candidates), F.col("key")).alias(key)
    ).agg(F.count("*").alias("key_rows"))
    return key_counts.withColumn(
        "total_rows", F.sum("key_rows").over(Window.partitionBy())
    ).filter(
        column(key).isNotNull() & (F.col("key_rows") / F.col("total_rows") >= min_share)
    )


def approx_distinct_per_period(df: DataFrame, period: Column, key: str) -> DataFrame:
    """Estimate per-period and cumulative distinct counts of non-null ``key`` values.

    Only one sketch per task and period is shuffled. A theta sketch retains the smallest hashes, so duplicates
    and row order do not affect the estimates. Returns ``period``, ``rows``, ``keys`` and ``keys_so_far``.
    """
    # Hash the key first because the sketch ignores empty strings.
    key_hash = F.when(column(key).isNotNull(), F.xxhash64(column(key)))
    period_sketches = df.groupBy(period.alias("period")).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(key_hash, _SKETCH_LOG_ENTRIES).alias("sketch"),
    )
    cumulative_sketch = F.theta_union_agg("sketch", _SKETCH_LOG_ENTRIES).over(
        Window.orderBy("period")
    )
    return period_sketches.select(
        "period",
        "rows",
        F.theta_sketch_estimate("sketch").alias("keys"),
        F.theta_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )
