"""Volume and key distribution reports for the raw table's change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID
from landfall.functions.times import micros_between, utc_date
from landfall.operators.changes import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    has_change_type,
)
from landfall.operators.ordered import with_running_aggregates, running_max, running_sum
from landfall.operators.sampling import approx_distinct_per_period, find_heavy_hitters


def commit_history(feed: DataFrame) -> DataFrame:
    """Report each commit's change counts by type, cumulative net row count, and time since the previous commit."""
    commits = feed.groupBy(COMMIT_VERSION, COMMIT_TIMESTAMP).agg(
        F.count_if(has_change_type(INSERT)).alias("inserted"),
        F.count_if(has_change_type(POSTIMAGE)).alias("updated"),
        F.count_if(has_change_type(DELETE)).alias("deleted"),
        F.count_distinct(CUSTOMER_ID).alias("customers"),
    )
    net_change = F.col("inserted") - F.col("deleted")
    running_aggs = {
        "rows_before": running_sum(net_change),
        "previous_commit": running_max(F.col(COMMIT_TIMESTAMP)),
    }
    return with_running_aggregates(commits, [], COMMIT_VERSION, running_aggs).select(
        *commits.columns,
        (F.col("rows_before") + net_change).alias("net_rows"),
        micros_between("previous_commit", COMMIT_TIMESTAMP).alias("idle_micros"),
    )


def changed_customers(feed: DataFrame) -> DataFrame:
    """Count change rows per UTC day, with approximate daily and cumulative distinct customer counts."""
    daily_counts = approx_distinct_per_period(
        feed, utc_date(COMMIT_TIMESTAMP), CUSTOMER_ID
    )
    formatted_df = daily_counts.withColumn("period", F.col("period").cast("string"))
    return formatted_df.toDF(
        "commit_day", "change_rows", "customers", "customers_so_far"
    )


def hot_customers(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return customers that account for at least ``min_share`` of the change rows with a non-null ID."""
    return find_heavy_hitters(feed, CUSTOMER_ID, min_share).withColumnRenamed(
        "key_rows", "estimated_rows"
    )
