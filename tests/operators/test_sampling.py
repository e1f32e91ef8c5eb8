from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.operators.sampling import (
    approx_distinct_per_period,
    find_heavy_hitters,
    sample_per_group,
)
from tests.support.rows import assert_rows, collect_tuples


def test_sampling_is_approximately_uniform_across_positions(spark):
    df = spark.range(40_000).selectExpr("id div 10 AS file", "id % 10 AS place")
    counts = Counter(
        position
        for _, position in collect_tuples(
            sample_per_group(df, "file", ["file", "place"], 2, seed=1)
        )
    )
    assert counts.total() == 8000
    assert all(
        counts[position] == pytest.approx(800, abs=100) for position in range(10)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        df = spark.range(500, numPartitions=num_partitions).withColumn(
            "group", F.lit(None).cast("int")
        )
        return set(collect_tuples(sample_per_group(df, "group", ["id"], 20, seed)))

    assert (
        collect_sample(1, seed=1)
        == collect_sample(7, seed=1)
        != collect_sample(7, seed=2)
    )


def test_finds_heavy_hitters_among_many_rare_keys(spark):
    key_expr = "CASE WHEN id < 1000 THEN '' WHEN id % 100 = 7 THEN 'almost' WHEN id % 10 = 3 THEN 'hot' ELSE string(id) END"
    keys_df = spark.range(100_000).selectExpr(f"{key_expr} AS key")
    with_nulls_df = keys_df.union(spark.range(50_000).selectExpr("string(NULL)"))
    assert_rows(
        find_heavy_hitters(with_nulls_df, "key", 0.01),
        [("", 1000, 100_000), ("hot", 9900, 100_000)],
    )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    keys_df = spark.range(300_000).selectExpr(
        "id div 100000 AS day", "string(id % 150000) AS key"
    )

    def collect_estimates(df):
        return sorted(
            collect_tuples(
                approx_distinct_per_period(df, F.col("day"), "key").drop("rows")
            )
        )

    estimates = collect_estimates(keys_df)
    assert [row[1] for row in estimates] == pytest.approx([100_000] * 3, rel=0.04)
    assert [row[2] for row in estimates] == pytest.approx(
        [100_000, 150_000, 150_000], rel=0.04
    )
    assert (
        collect_estimates(keys_df.union(keys_df).repartition(5))
        == collect_estimates(keys_df.coalesce(1))
        == estimates
    )
