"""Queries for the merge into the processed table: its source, its result, and related validation checks."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import (
    CUSTOMER_ID,
    DATA_FIELDS,
    MERGE_RULE,
    PARTITION_DATE,
    PROCESSED_SCHEMA,
    STORED_LINEAGE_COLUMNS,
    with_export_names,
)
from landfall.functions.names import columns
from landfall.jobs import contacts_to_processed, repair
from landfall.jobs import raw_to_processed as refine
from landfall.operators.changes import changes_before, changes_since
from landfall.operators.merge import merge_frames
from landfall.plans.feed import DATA_FIELDS_SQL, FEED_PARTS_SQL, NEWEST_FIRST_SQL
from landfall.plans.inputs import (
    CONTACTS,
    FEED,
    FIRST_LOAD,
    RUN_TIME,
    read_pending_changes,
    read_processed_customers,
    get_raw_watermark,
)
from landfall.reports import merges
from landfall.sources.catalog import CatalogTable
from landfall.sources.control import CONTROL_TABLE
from landfall.sources.datasets import read_table
from landfall.sources.storage import materialize, new_work_folder
from landfall.warehouse import Warehouse

# CTEs for the latest change per customer ("winners" at or after the watermark, "expected" before it) and for the
# processed table ("stored"). Each also packs its data fields into a single "data" struct.
MERGE_SIDES_SQL = f"""
{FEED_PARTS_SQL}, winners AS (
    SELECT *, struct_pack({DATA_FIELDS_SQL}) AS data FROM pending WHERE _change_type != 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY _CustomerID ORDER BY {NEWEST_FIRST_SQL}) = 1
), expected AS (
    SELECT *, struct_pack({DATA_FIELDS_SQL}) AS data FROM merged WHERE _change_type != 'update_preimage'
    QUALIFY row_number() OVER (PARTITION BY _CustomerID ORDER BY {NEWEST_FIRST_SQL}) = 1
), stored AS (
    SELECT *, struct_pack({DATA_FIELDS_SQL}) AS data
    FROM (
        SELECT * RENAME (
            FullAddress_Address AS "FullAddress.Address", FullAddress_City AS "FullAddress.City",
            FullAddress_Country AS "FullAddress.Country", FullAddress_PostalCode AS "FullAddress.PostalCode",
            FullAddress_Region AS "FullAddress.Region"
        )
        FROM processed_customer_table
    )
)
"""


def merge_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for the next merge: one per changed customer, with lineage and partition date."""
    source = refine.build_merge_source(read_pending_changes(spark, data_dir), RUN_TIME)
    return source.select(columns(PROCESSED_SCHEMA.names))


_INSERTED_COLUMNS_SQL = f"""
{DATA_FIELDS_SQL}, _CustomerID, '{RUN_TIME.date()}' AS "Date", 'kafka' AS meta_original_source,
'raw_customer_table' AS meta_source_table, 'batch_raw_to_processed' AS meta_pipeline_name,
false AS meta_pii_flag, 'Public' AS meta_data_classification
"""

MERGE_SOURCE_SQL = f"WITH {MERGE_SIDES_SQL} SELECT {_INSERTED_COLUMNS_SQL} FROM winners WHERE _change_type != 'delete'"


def merged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of the next merge without modifying the processed table."""
    target = read_processed_customers(spark, data_dir).select(
        columns(PROCESSED_SCHEMA.names)
    )
    return merge_frames(
        target, materialize(merge_source(spark, data_dir), "merge-source"), MERGE_RULE
    )


MERGED_CUSTOMERS_SQL = f"""
WITH {MERGE_SIDES_SQL}
SELECT unnest(coalesce(winners.data, stored.data)), stored._CustomerID, "Date", meta_original_source,
       meta_source_table, meta_pipeline_name, meta_pii_flag, meta_data_classification
FROM stored LEFT JOIN winners ON stored._CustomerID = winners._CustomerID AND _change_type != 'delete'
UNION ALL
SELECT * FROM ({MERGE_SOURCE_SQL}) ANTI JOIN stored USING (_CustomerID)
"""


def raw_to_processed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the refine job on a copy of the processed and control tables, and return the processed table."""
    return _build_refined_warehouse(spark, data_dir, folder).processed.read()


def watermarks_after_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the refine job on a copy of the processed and control tables, and return the control table."""
    return _build_refined_warehouse(spark, data_dir, folder).control.read()


WATERMARKS_AFTER_MERGE_SQL = f"""
WITH {FEED_PARTS_SQL}, moved AS (
    SELECT DISTINCT 'raw_customer_table' AS table_name, TIMESTAMPTZ '{RUN_TIME}' AS run_time FROM pending
)
SELECT table_name, coalesce(run_time, last_successful_timestamp) AS last_successful_timestamp
FROM etl_control_table FULL JOIN moved USING (table_name)
"""


def contacts_merge_if_newer(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert each customer's latest contact, if newer, into a copy of the processed table and return the copy."""
    target = Warehouse.in_folder(
        spark, folder or new_work_folder(spark, "warehouse")
    ).processed
    target.append(read_processed_customers(spark, data_dir), FIRST_LOAD)
    contacts_to_processed.run(read_table(spark, data_dir, CONTACTS), target, RUN_TIME)
    merged = target.read().select(
        columns([CUSTOMER_ID, *DATA_FIELDS, PARTITION_DATE, *STORED_LINEAGE_COLUMNS])
    )
    return with_export_names(merged)


CONTACTS_MERGE_IF_NEWER_SQL = f"""
WITH newest AS (
    SELECT DISTINCT ON (_CustomerID) _CustomerID, name, details.title,
           strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%d') AS day
    FROM customer_contacts WHERE _CustomerID IS NOT NULL
    ORDER BY _CustomerID, updated_at DESC, contact_id DESC
)
SELECT stored.* REPLACE (coalesce(name, ContactName) AS ContactName, coalesce(title, ContactTitle) AS ContactTitle)
FROM processed_customer_table stored LEFT JOIN newest ON stored._CustomerID = newest._CustomerID AND day > "Date"
UNION ALL BY NAME
SELECT _CustomerID, name AS ContactName, title AS ContactTitle, '{RUN_TIME.date()}' AS "Date",
       'customer_contacts' AS meta_source_table, false AS meta_pii_flag, 'Restricted Use' AS meta_data_classification
FROM newest ANTI JOIN processed_customer_table USING (_CustomerID)
"""


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next merge's action and affected partitions for each changed customer."""
    return merges.dry_run(
        read_pending_changes(spark, data_dir), read_processed_customers(spark, data_dir)
    )


MERGE_DRY_RUN_SQL = f"""
WITH {MERGE_SIDES_SQL}
SELECT _CustomerID,
       CASE WHEN _change_type = 'delete' THEN 'ignored_delete'
            WHEN count("Date") = 0 THEN 'insert'
            WHEN bool_or(winners.data IS DISTINCT FROM stored.data) THEN 'update'
            ELSE 'unchanged' END AS merge_action,
       count("Date") AS target_rows, min("Date") AS first_date, max("Date") AS last_date
FROM winners LEFT JOIN stored USING (_CustomerID)
GROUP BY _CustomerID, _change_type
"""


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find existing customers whose pending changes would make a merge ambiguous unless deduplicated.

    Given such a source, a merge raises ``AmbiguousMergeError`` before it writes anything.
    """
    return merges.source_conflicts(
        read_pending_changes(spark, data_dir), read_processed_customers(spark, data_dir)
    )


MERGE_SOURCE_CONFLICTS_SQL = f"""
WITH {FEED_PARTS_SQL}, sources AS (
    SELECT _CustomerID, count(*) AS source_rows, count(DISTINCT struct_pack({DATA_FIELDS_SQL})) AS variants
    FROM pending WHERE _change_type IN ('insert', 'update_postimage') GROUP BY ALL
), targets AS (
    SELECT _CustomerID, count(*) AS target_rows FROM processed_customer_table GROUP BY ALL
)
SELECT * FROM sources JOIN targets USING (_CustomerID) WHERE source_rows > 1
"""


def processed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each customer's processed rows against the change feed as of the watermark."""
    return merges.reconciliation(
        _read_merged_changes(spark, data_dir), read_processed_customers(spark, data_dir)
    )


PROCESSED_RECONCILIATION_SQL = f"""
WITH {MERGE_SIDES_SQL}
SELECT _CustomerID,
       CASE WHEN _change_type IS NULL THEN 'no_history'
            WHEN _change_type = 'delete' THEN if(count("Date") > 0, 'not_deleted', 'ok')
            WHEN count("Date") = 0 THEN 'missing'
            WHEN bool_or(expected.data IS DISTINCT FROM stored.data) THEN 'stale'
            ELSE 'ok' END AS finding,
       count("Date") AS stored_rows, _commit_version
FROM expected FULL JOIN stored USING (_CustomerID)
WHERE _CustomerID IS NOT NULL
GROUP BY _CustomerID, _change_type, _commit_version
"""


def processed_repair(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write and return a repaired processed table that matches the change feed as of the watermark."""
    target = Warehouse.in_folder(
        spark, folder or new_work_folder(spark, "warehouse")
    ).processed
    repair.run(
        _read_merged_changes(spark, data_dir),
        read_processed_customers(spark, data_dir),
        target,
        RUN_TIME,
    )
    return target.read()


REPAIRED_CUSTOMERS_SQL = f"""
WITH {MERGE_SIDES_SQL}
SELECT unnest(coalesce(expected.data, stored.data)), _CustomerID, "Date", meta_original_source,
       meta_source_table, meta_pipeline_name, meta_pii_flag, meta_data_classification
FROM stored LEFT JOIN expected USING (_CustomerID)
WHERE _change_type IS DISTINCT FROM 'delete'
UNION ALL
SELECT {_INSERTED_COLUMNS_SQL} FROM expected ANTI JOIN stored USING (_CustomerID)
WHERE _change_type != 'delete' AND _CustomerID IS NOT NULL
"""


def cataloged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a partitioned catalog table from the processed table's DDL, load it, and read it back with SQL.

    The table is external, and is dropped afterwards so that catalog entries do not accumulate.
    """
    name = f"processed_customers_{uuid.uuid4().hex}"
    location = new_work_folder(spark, "catalog-table")
    table = CatalogTable(
        spark, name, PROCESSED_SCHEMA, PARTITION_DATE, "parquet", location
    ).create()
    try:
        table.append(read_processed_customers(spark, data_dir))
        return materialize(
            spark.sql(f"SELECT * FROM {name}").select(columns(PROCESSED_SCHEMA.names)),
            "read-back",
        )
    finally:
        spark.sql(f"DROP TABLE {name}")


CATALOGED_CUSTOMERS_SQL = f"""
WITH {MERGE_SIDES_SQL}
SELECT {DATA_FIELDS_SQL}, _CustomerID, "Date", meta_original_source, meta_source_table, meta_pipeline_name,
       meta_pii_flag, meta_data_classification
FROM stored
"""


def _read_merged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes_before(
        read_table(spark, data_dir, FEED), get_raw_watermark(spark, data_dir)
    )


def _build_refined_warehouse(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Warehouse:
    warehouse = Warehouse.in_folder(
        spark, folder or new_work_folder(spark, "warehouse")
    )
    warehouse.processed.append(read_processed_customers(spark, data_dir), FIRST_LOAD)
    warehouse.control.append(read_table(spark, data_dir, CONTROL_TABLE), FIRST_LOAD)
    refine.run(
        warehouse,
        RUN_TIME,
        read_changes=partial(changes_since, read_table(spark, data_dir, FEED)),
    )
    return warehouse
