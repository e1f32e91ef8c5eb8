"""Pre-merge checks and post-merge reconciliation.

Both sides are reduced to one row per customer before joining, which prevents join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, DATA_FIELDS, PARTITION_DATE
from landfall.functions.expressions import first_matching_label
from landfall.functions.names import columns
from landfall.operators.changes import (
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    has_change_type,
    get_latest_changes,
)
from landfall.operators.flatten import flatten_all_structs
from landfall.operators.merge import count_rows_per_key


def dry_run(changes: DataFrame, processed: DataFrame) -> DataFrame:
    """Preview the merge action and target partition range for each customer in ``changes``."""
    action = first_matching_label(
        ignored_delete=has_change_type(DELETE),
        insert=F.isnull("stored_rows"),
        update=_any_stored_row_differs(),
        otherwise="unchanged",
    )
    joined_df = get_latest_changes(changes, [CUSTOMER_ID]).join(
        _summarize_stored_customers(processed), CUSTOMER_ID, "left"
    )
    target_rows = F.zeroifnull("stored_rows").alias("target_rows")
    return joined_df.select(
        CUSTOMER_ID,
        action.alias("merge_action"),
        target_rows,
        "first_date",
        "last_date",
    )


def source_conflicts(changes: DataFrame, processed: DataFrame) -> DataFrame:
    """Return stored customers that would match multiple source rows if ``changes`` were not deduplicated."""
    source_df = flatten_all_structs(changes.filter(has_change_type(INSERT, POSTIMAGE)))
    return (
        count_rows_per_key(source_df, [CUSTOMER_ID, *DATA_FIELDS], "copies")
        .groupBy(CUSTOMER_ID)
        .agg(F.sum("copies").alias("source_rows"), F.count("*").alias("variants"))
        .filter("source_rows > 1")
        .join(count_rows_per_key(processed, [CUSTOMER_ID], "target_rows"), CUSTOMER_ID)
    )


def reconciliation(history: DataFrame, processed: DataFrame) -> DataFrame:
    """Compare each stored customer with the expected state derived from ``history``, the changes merged so far."""
    finding = first_matching_label(
        no_history=F.isnull(COMMIT_VERSION),
        not_deleted=has_change_type(DELETE) & F.isnotnull("stored_rows"),
        missing=~has_change_type(DELETE) & F.isnull("stored_rows"),
        stale=_any_stored_row_differs(),
        otherwise="ok",
    )
    expected_df = get_latest_changes(
        history.filter(F.isnotnull(CUSTOMER_ID)), [CUSTOMER_ID]
    )
    return expected_df.join(
        _summarize_stored_customers(processed), CUSTOMER_ID, "full"
    ).select(
        CUSTOMER_ID,
        finding.alias("finding"),
        F.zeroifnull("stored_rows").alias("stored_rows"),
        COMMIT_VERSION,
    )


def _summarize_stored_customers(processed: DataFrame) -> DataFrame:
    return (
        processed.filter(F.isnotnull(CUSTOMER_ID))
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count("*").alias("stored_rows"),
            F.min(PARTITION_DATE).alias("first_date"),
            F.max(PARTITION_DATE).alias("last_date"),
            F.min(_data_struct()).alias("least_data"),
            F.max(_data_struct()).alias("greatest_data"),
        )
    )


def _any_stored_row_differs() -> Column:
    """Check whether any stored row differs from the change.

    Comparing the min and max is sufficient, and struct comparison treats null fields as equal.
    """
    return (F.col("least_data") != _data_struct()) | (
        F.col("greatest_data") != _data_struct()
    )


def _data_struct() -> Column:
    return F.struct(*columns(DATA_FIELDS))
