"""Queries on the raw table's change data feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import (
    CUSTOMER_ID,
    DATA_FIELDS,
    RECORD_SCHEMA,
    with_export_names,
)
from landfall.jobs import restore
from landfall.operators.changes import (
    drop_feed_columns,
    get_field_changes,
    get_latest_changes,
    build_scd2_history,
)
from landfall.operators.flatten import flatten_all_structs
from landfall.plans.inputs import CONTACTS, FEED, read_pending_changes
from landfall.reports import contacts, feed
from landfall.sources.datasets import read_table
from landfall.sources.storage import new_work_folder
from landfall.sources.tables import ParquetTable

RESTORE_TIME = datetime(2025, 3, 24, tzinfo=UTC)

EXPORTED_FIELDS_SQL = ", ".join(
    f'"{name}" AS {name.replace(".", "_")}' for name in DATA_FIELDS
)
DATA_FIELDS_SQL = ", ".join(f'"{name}"' for name in DATA_FIELDS)

NEWEST_FIRST_SQL = "_commit_version DESC, _change_type = 'delete', " + ", ".join(
    f'"{name}" DESC NULLS LAST' for name in (*DATA_FIELDS, "_change_type")
)

# CTEs: the flattened "feed", split into "pending" (at or after the watermark) and "merged" (before it).
FEED_PARTS_SQL = """
feed AS (
    SELECT _CustomerID, CompanyName, ContactName, ContactTitle,
           FullAddress.Address AS "FullAddress.Address", FullAddress.City AS "FullAddress.City",
           FullAddress.Country AS "FullAddress.Country", FullAddress.PostalCode AS "FullAddress.PostalCode",
           FullAddress.Region AS "FullAddress.Region", Phone, _change_type, _commit_version, _commit_timestamp
    FROM raw_customer_feed
), watermark AS (
    SELECT min(last_successful_timestamp) FROM etl_control_table WHERE table_name = 'raw_customer_table'
), pending AS (
    SELECT * FROM feed WHERE coalesce(_commit_timestamp >= (FROM watermark), true)
), merged AS (
    SELECT * FROM feed WHERE _commit_timestamp < (FROM watermark)
)
"""


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened customer changes at or after the watermark, without the feed's metadata columns."""
    return drop_feed_columns(flatten_all_structs(read_pending_changes(spark, data_dir)))


CHANGED_ROWS_SQL = (
    f"WITH {FEED_PARTS_SQL} SELECT _CustomerID, {DATA_FIELDS_SQL} FROM pending"
)


def newest_change_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each customer, including deletes."""
    return get_latest_changes(read_table(spark, data_dir, FEED), [CUSTOMER_ID])


NEWEST_CHANGE_PER_CUSTOMER_SQL = f"""
WITH {FEED_PARTS_SQL}
SELECT * FROM feed WHERE _change_type != 'update_preimage'
QUALIFY row_number() OVER (PARTITION BY _CustomerID ORDER BY {NEWEST_FIRST_SQL}) = 1
"""


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit log with the old and new values per customer and commit."""
    return get_field_changes(read_table(spark, data_dir, FEED), CUSTOMER_ID)


_FIELD_TEXTS_SQL = ", ".join(f'"{name}"::VARCHAR' for name in DATA_FIELDS)

# The "steps" CTE holds each customer's state per commit as "new_values", and the previous state as "old_values".
_STATE_TRANSITIONS_SQL = f"""
{FEED_PARTS_SQL}, states AS (
    SELECT *, if(_change_type = 'delete', NULL, [{_FIELD_TEXTS_SQL}]) AS new_values
    FROM feed WHERE _change_type != 'update_preimage' AND _CustomerID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _CustomerID, _commit_version ORDER BY {NEWEST_FIRST_SQL}) = 1
), steps AS (
    SELECT *, lag(new_values) OVER (PARTITION BY _CustomerID ORDER BY _commit_version) AS old_values FROM states
)
"""

FIELD_CHANGE_LOG_SQL = f"""
WITH {_STATE_TRANSITIONS_SQL}, fields AS (
    SELECT _CustomerID, _commit_version, _commit_timestamp, unnest({list(DATA_FIELDS)}) AS field_name,
           unnest(old_values) AS old_value, unnest(new_values) AS new_value
    FROM steps WHERE old_values IS NOT NULL AND new_values IS NOT NULL
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, with validity intervals for point-in-time joins."""
    return build_scd2_history(read_table(spark, data_dir, FEED), CUSTOMER_ID)


CUSTOMER_HISTORY_SQL = f"""
WITH {_STATE_TRANSITIONS_SQL}
SELECT _CustomerID, {DATA_FIELDS_SQL}, _commit_timestamp AS valid_from,
       lead(_commit_timestamp) OVER (PARTITION BY _CustomerID ORDER BY _commit_version) AS valid_to
FROM steps WHERE new_values IS DISTINCT FROM old_values
QUALIFY new_values IS NOT NULL
"""


def contacts_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each contact revision to its customer's state as of the revision time, ignoring later changes."""
    revisions = read_table(spark, data_dir, CONTACTS)
    changes = read_table(spark, data_dir, FEED)
    return with_export_names(contacts.join_customers_as_of(revisions, changes))


_LIVE_FIELDS_SQL = ", ".join(
    f"if(customer_state = 'live', \"{name}\", NULL) AS {name.replace('.', '_')}"
    for name in DATA_FIELDS
)

CONTACTS_AS_OF_JOIN_SQL = f"""
WITH {FEED_PARTS_SQL}, revisions AS (SELECT DISTINCT contact_id, updated_at, _CustomerID FROM customer_contacts)
SELECT contact_id, updated_at, revisions._CustomerID,
       CASE WHEN _change_type IS NULL THEN 'unknown' WHEN _change_type = 'delete' THEN 'deleted' ELSE 'live' END
           AS customer_state,
       _commit_version, {_LIVE_FIELDS_SQL}
FROM revisions LEFT JOIN (FROM feed WHERE _change_type != 'update_preimage') changes
    ON revisions._CustomerID = changes._CustomerID AND _commit_timestamp <= updated_at
QUALIFY row_number() OVER (PARTITION BY contact_id, updated_at ORDER BY {NEWEST_FIRST_SQL}) = 1
"""


def raw_table_restore(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    restore_time: datetime = RESTORE_TIME,
) -> DataFrame:
    """Write a raw table snapshot as of ``restore_time``, and return each row's restored and current counts."""
    target = ParquetTable(
        spark, folder or new_work_folder(spark, "restored-raw"), RECORD_SCHEMA
    )
    return with_export_names(
        restore.run(read_table(spark, data_dir, FEED), restore_time, target)
    )


RAW_TABLE_RESTORE_SQL = f"""
WITH {FEED_PARTS_SQL}, steps AS (
    SELECT *, if(_change_type IN ('delete', 'update_preimage'), -1, 1)::BIGINT AS step FROM feed
), replayed AS (
    SELECT _CustomerID, {EXPORTED_FIELDS_SQL},
           list(if(_commit_timestamp <= TIMESTAMPTZ '{RESTORE_TIME}', step, 0) ORDER BY _commit_version, step) AS past,
           list(step ORDER BY _commit_version, step) AS whole
    FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (past, whole),
       list_reduce([0] || past, lambda copies, step: greatest(copies + step, 0)) AS copies_then,
       list_reduce([0] || whole, lambda copies, step: greatest(copies + step, 0)) AS copies_now
FROM replayed WHERE copies_then > 0 OR copies_now > 0
"""


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return change counts for each raw table commit, and the idle time since the previous commit."""
    return feed.commit_history(read_table(spark, data_dir, FEED))


COMMIT_HISTORY_SQL = """
WITH commits AS (
    SELECT _commit_version, _commit_timestamp,
           count(*) FILTER (_change_type = 'insert') AS inserted,
           count(*) FILTER (_change_type = 'update_postimage') AS updated,
           count(*) FILTER (_change_type = 'delete') AS deleted,
           count(DISTINCT _CustomerID) AS customers
    FROM raw_customer_feed GROUP BY ALL
)
SELECT *, (sum(inserted - deleted) OVER in_order)::BIGINT AS net_rows,
       epoch_us(_commit_timestamp) - lag(epoch_us(_commit_timestamp)) OVER in_order AS idle_micros
FROM commits WINDOW in_order AS (ORDER BY _commit_version)
"""


def approx_changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of changed customers, for sizing merges."""
    return feed.changed_customers(read_table(spark, data_dir, FEED))


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: customers with at least 1% of all changes, which would skew a naive deduplication or merge."""
    return feed.hot_customers(read_table(spark, data_dir, FEED))


APPROX_HOT_CUSTOMERS_SQL = """
SELECT _CustomerID, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_customer_feed WHERE _CustomerID IS NOT NULL
GROUP BY _CustomerID
QUALIFY estimated_rows * 100 >= total_rows
"""
