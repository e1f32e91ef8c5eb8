"""Apply customer erasure requests across tables and produce an audit report.

The job writes filtered copies and does not modify its input. Point readers at the copies, and delete the old files
according to your retention policy.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, TABLE_NAME, union_customer_ids
from landfall.operators.joins import lookup_join
from landfall.operators.merge import count_rows_per_key
from landfall.operators.messages import KEY, VALUE
from landfall.session import run_concurrently
from landfall.sources.tables import ParquetTable

_ERASURE_METRICS = ("rows_before", "rows_erased", "rows_after", "customers_erased")


def get_erasure_requests(messages: DataFrame) -> DataFrame:
    """Return the distinct customer IDs that have a tombstone anywhere in the topic."""
    return (
        messages.filter(F.isnull(VALUE) & F.isnotnull(KEY))
        .select(F.col(KEY).alias(CUSTOMER_ID))
        .distinct()
    )


def run(
    messages: DataFrame,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    partition_by: Mapping[str, str],
) -> DataFrame:
    """Write each of ``tables`` under ``output_dir``, excluding customers with an erasure request.

    To resume an interrupted run, rerun with the same ``output_dir``: the job reuses its original snapshot of the
    requests and skips completed tables. ``partition_by`` maps each partitioned table to its partition column.
    Returns the erasure report, one row per table, with ``rows_after`` counted from the written output.
    """
    spark, requests = messages.sparkSession, get_erasure_requests(messages)
    requests_snapshot = ParquetTable(spark, f"{output_dir}/requests", requests.schema)
    requests_snapshot.append(requests, label="frozen")
    requests = requests_snapshot.read()

    def erase_customers(name: str) -> DataFrame:
        target = ParquetTable(
            spark,
            f"{output_dir}/tables/{name}",
            tables[name].schema,
            partition_by.get(name),
        )
        target.append(
            lookup_join(tables[name], requests, [CUSTOMER_ID], "left_anti"),
            label="erased",
        )
        return target.read()

    filtered_tables = dict(
        zip(tables, run_concurrently(spark, erase_customers, tables), strict=True)
    )
    return _build_erasure_report(tables, filtered_tables, requests)


def _build_erasure_report(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], requests: DataFrame
) -> DataFrame:
    row_counts = count_rows_per_key(
        union_customer_ids(before), [TABLE_NAME, CUSTOMER_ID], "rows_before"
    )
    flagged_counts = lookup_join(
        row_counts, requests.withColumn("customers_erased", F.lit(1)), [CUSTOMER_ID]
    )
    metric_dfs = [
        requests.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(list(before))).alias(TABLE_NAME)
        ),
        flagged_counts.withColumn(
            "rows_erased", F.col("rows_before") * F.col("customers_erased")
        ),
        union_customer_ids(after).select(TABLE_NAME, F.lit(1).alias("rows_after")),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return metrics.groupBy(TABLE_NAME).agg(
        *(F.zeroifnull(F.sum(metric)).alias(metric) for metric in _ERASURE_METRICS)
    )
