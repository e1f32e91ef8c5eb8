"""Queries on lineage, data quality and erasure requests."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import CUSTOMER_ID, PARTITION_DATE, PROCESSED_TABLE
from landfall.jobs import erasure
from landfall.jobs.raw_to_processed import LINEAGE
from landfall.operators.changes import COMMIT_VERSION
from landfall.operators.dedupe import latest_by_key
from landfall.operators.lineage import SOURCE_FILE, add_lineage_fields, with_source_file
from landfall.operators.messages import KEY
from landfall.operators.profile import profile_values
from landfall.plans.inputs import ACCOUNTS, CONTACTS, FEED, MESSAGES, RUN_TIME
from landfall.reports import lineage, links
from landfall.sources.datasets import read_table
from landfall.sources.storage import new_work_folder

_TABLES_WITH_CUSTOMERS = (FEED, PROCESSED_TABLE, CONTACTS, ACCOUNTS)

# Maps each table that references processed customers to its foreign key column.
_CUSTOMER_KEY_BY_TABLE = {
    FEED: CUSTOMER_ID,
    MESSAGES: KEY,
    CONTACTS: CUSTOMER_ID,
    ACCOUNTS: CUSTOMER_ID,
}


def lineage_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all eight lineage columns to every account, using their default values."""
    accounts = read_table(spark, data_dir, ACCOUNTS).select("account_id", CUSTOMER_ID)
    return add_lineage_fields(accounts, meta_source_table=ACCOUNTS)


def restamped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the processed rows' lineage with the job's name and run time, preserving their original source."""
    processed = read_table(spark, data_dir, PROCESSED_TABLE)
    return add_lineage_fields(processed, **LINEAGE, run_time=RUN_TIME).drop(SOURCE_FILE)


RESTAMPED_CUSTOMERS_SQL = f"""
SELECT * REPLACE ('batch_raw_to_processed' AS meta_pipeline_name),
       TIMESTAMPTZ '{RUN_TIME}' AS meta_inserted_timestamp, TIMESTAMPTZ '{RUN_TIME}' AS meta_updated_timestamp
FROM processed_customer_table
"""


def newest_change_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file of each customer's latest change. The path is captured before the shuffle."""
    changes = with_source_file(
        read_table(spark, data_dir, FEED).select(CUSTOMER_ID, COMMIT_VERSION)
    )
    return latest_by_key(changes, [CUSTOMER_ID], [COMMIT_VERSION])


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processed rows by lineage, flagging incomplete lineage and invalid classifications."""
    return lineage.lineage_audit(read_table(spark, data_dir, PROCESSED_TABLE))


LINEAGE_AUDIT_SQL = """
SELECT meta_original_source, meta_source_table, meta_pipeline_name, meta_pii_flag, meta_data_classification,
       count(*) AS row_count, count(DISTINCT _CustomerID) AS customers,
       min("Date") AS first_date, max("Date") AS last_date,
       coalesce(meta_data_classification IN ('Public', 'Restricted Use', 'Highly Confidential'), false)
           AS classification_ok,
       (meta_original_source || meta_source_table || meta_pipeline_name || meta_pii_flag
           || meta_data_classification) IS NOT NULL AS lineage_complete
FROM processed_customer_table
GROUP BY ALL
"""


def processed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each processed column: null, blank and distinct counts, length range and most frequent value."""
    return profile_values(read_table(spark, data_dir, PROCESSED_TABLE))


PROCESSED_COLUMN_PROFILE_SQL = """
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM processed_customer_table)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT column_name, cell, count(*) AS copies FROM cells GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE processed_customer_table)
)
SELECT column_name,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(copies) FILTER (regexp_full_match(cell, ' *')), 0)::BIGINT AS blank_rows,
       count(cell) AS distinct_values, min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length,
       first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(copies) FILTER (cell IS NOT NULL) AS top_rows
FROM counted
GROUP BY column_name
"""


def customer_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity: count each table's rows with a stored, misspelled, unknown or missing customer ID."""
    tables = {
        name: read_table(spark, data_dir, name).select(key).toDF(CUSTOMER_ID)
        for name, key in _CUSTOMER_KEY_BY_TABLE.items()
    }
    return links.link_audit(tables, read_table(spark, data_dir, PROCESSED_TABLE))


_LINKED_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}', {key} FROM {name}"
    for name, key in _CUSTOMER_KEY_BY_TABLE.items()
)
_NORMALIZED_ID_SQL = (
    f"trim(translate(id, '{ascii_uppercase}', '{ascii_lowercase}'), ' ')"
)

CUSTOMER_LINK_AUDIT_SQL = f"""
WITH ids(table_name, id) AS ({_LINKED_IDS_SQL}), stored(id) AS (SELECT _CustomerID FROM processed_customer_table)
SELECT table_name,
       CASE WHEN coalesce({_NORMALIZED_ID_SQL}, '') = '' THEN 'no_id'
            WHEN id IN (SELECT id FROM stored) THEN 'stored'
            WHEN {_NORMALIZED_ID_SQL} IN (SELECT {_NORMALIZED_ID_SQL} FROM stored) THEN 'misspelled'
            ELSE 'unknown' END AS link_state,
       count(*) AS row_count, count(DISTINCT id) AS ids
FROM ids
GROUP BY ALL
"""


def customer_erasure(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the customer tables excluding customers who requested erasure, and return audit counts per table."""
    tables = {
        name: read_table(spark, data_dir, name) for name in _TABLES_WITH_CUSTOMERS
    }
    messages = read_table(spark, data_dir, MESSAGES)
    folder = folder or new_work_folder(spark, "erasure")
    return erasure.run(
        messages, tables, folder, partition_by={PROCESSED_TABLE: PARTITION_DATE}
    )


CUSTOMER_ERASURE_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS table_name, count(*) AS rows_before, count(msg_key) AS rows_erased,
       count(*) - count(msg_key) AS rows_after, count(DISTINCT msg_key) AS customers_erased
FROM {name}
LEFT JOIN (SELECT DISTINCT msg_key FROM topic_messages WHERE msg_value IS NULL) ON _CustomerID = msg_key
""" for name in _TABLES_WITH_CUSTOMERS)
