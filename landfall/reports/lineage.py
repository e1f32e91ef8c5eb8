"""Data lineage report for the processed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, PARTITION_DATE, STORED_LINEAGE_COLUMNS
from landfall.functions.expressions import any_of
from landfall.operators.lineage import Classification


def lineage_audit(processed: DataFrame) -> DataFrame:
    """Report row and customer counts, date range, and validity and completeness flags per lineage combination."""
    is_valid_classification = F.col("meta_data_classification").isin(
        [level.value for level in Classification]
    )
    # Cast to date because min/max on a string column would force a sort-based aggregation of all rows.
    partition_date = F.col(PARTITION_DATE).cast("date")
    return processed.groupBy(*STORED_LINEAGE_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(CUSTOMER_ID).alias("customers"),
        F.min(partition_date).cast("string").alias("first_date"),
        F.max(partition_date).cast("string").alias("last_date"),
        is_valid_classification.eqNullSafe(True).alias("classification_ok"),
        (~any_of(map(F.isnull, STORED_LINEAGE_COLUMNS))).alias("lineage_complete"),
    )
