"""Test skew handling: a hot key with a third of the rows must be distributed across tasks."""

import pytest
from pyspark.sql import functions as F

from landfall.operators.dedupe import drop_duplicates, latest_by_key
from landfall.operators.joins import lookup_join, salted_join
from landfall.operators.merge import MergeRule, merge_frames
from landfall.operators.sampling import sample_per_group
from landfall.session import scoped_settings
from landfall.streaming.runner import StreamRun, rebind_to_session
from tests.support.rows import get_executed_plan

# Disable auto-broadcast and lower the AQE size thresholds so Spark plans small test data like cluster-scale tables.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def facts(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_unmaterialized_aggregate_uses_skew_join(facts, how):
    counts_df = facts.groupBy("key").count().filter("count > 0")
    assert "skew=true" not in get_executed_plan(facts.join(counts_df, "key", how))
    assert "skew=true" in get_executed_plan(lookup_join(facts, counts_df, ["key"], how))


def test_lookup_before_aggregation_on_join_key_uses_skew_join(spark, facts):
    lookup_df = spark.range(1000).toDF("key")
    assert "skew=true" not in get_executed_plan(
        facts.join(lookup_df, "key").groupBy("key").agg(F.max("value"))
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(facts, lookup_df, ["key"], "inner")
        .groupBy("key")
        .agg(F.max("value"))
    )


def test_merge_into_skewed_target_uses_skew_join(facts):
    source_df = facts.dropDuplicates(["key"])
    assert "skew=true" in get_executed_plan(
        merge_frames(facts, source_df, MergeRule(["key"], ["value"]))
    )


def test_lookup_in_stateful_stream_uses_skew_join(spark, facts, tmp_path):
    facts.write.parquet(str(tmp_path / "facts"))
    stream_df = (
        spark.readStream.schema(facts.schema)
        .parquet(str(tmp_path / "facts"))
        .dropDuplicates(["value"])
    )
    plans = []

    def capture_join_plan(batch_df, label):
        plans.append(
            get_executed_plan(
                lookup_join(
                    rebind_to_session(batch_df, spark),
                    facts.groupBy("key").count(),
                    ["key"],
                )
            )
        )

    StreamRun(str(tmp_path / "checkpoint")).start(
        stream_df, capture_join_plan
    ).awaitTermination()
    assert "skew=true" in plans[0]


def test_stream_is_partially_deduplicated_before_shuffle(spark, facts, tmp_path):
    facts.write.parquet(str(tmp_path / "facts"))
    flat_df = (
        spark.readStream.schema(facts.schema)
        .parquet(str(tmp_path / "facts"))
        .toDF("a.key", "a.value")
    )
    stream_df = drop_duplicates(flat_df, ["a.key"])
    counts = []
    query = StreamRun(str(tmp_path / "checkpoint")).start(
        stream_df, lambda batch_df, label: counts.append(batch_df.count())
    )
    query.awaitTermination()
    assert counts == [20_001]
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 10
    )


def test_salted_join_spreads_large_group_across_partitions(spark):
    group_df = (
        spark.range(2000)
        .select(F.lit("g").alias("group"), F.lit(2000).alias("size"), "id")
        .repartition(3)
    )
    pairs_df = salted_join(
        group_df.withColumnRenamed("id", "other"),
        group_df,
        on="group",
        group_size="size",
        item="id",
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 2000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_rows_are_reduced_before_shuffle(facts):
    pre_shuffle_plan = get_executed_plan(
        latest_by_key(facts, ["key"], ["value"])
    ).partition("Exchange")[2]
    assert "partial_max" in pre_shuffle_plan
    pre_shuffle_plan = get_executed_plan(
        sample_per_group(facts, "key", ["value"], 3, seed=0)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
