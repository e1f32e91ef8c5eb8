"""Upsert contact names and titles from the contact records into the processed table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, PARTITION_DATE
from landfall.functions.times import as_utc, utc_date
from landfall.operators.dedupe import latest_by_key
from landfall.operators.lineage import Classification
from landfall.operators.merge import MergeRule
from landfall.sources.tables import Table


def run(contacts: DataFrame, processed: Table, run_time: datetime) -> None:
    """Upsert each customer's latest contact revision into ``processed``. The job is idempotent.

    An existing row is updated with the contact's non-null name and title if the revision has a later UTC date than
    the row. A new customer is inserted with the date of ``run_time``.
    """
    revisions = contacts.select(
        CUSTOMER_ID, "updated_at", "contact_id", "name", "details.title"
    )
    latest = latest_by_key(
        revisions.filter(F.isnotnull(CUSTOMER_ID)),
        [CUSTOMER_ID],
        ["updated_at", "contact_id"],
    )
    rule = MergeRule(
        keys=[CUSTOMER_ID],
        update_condition=f"source.day > target.{PARTITION_DATE}",
        update={
            "ContactName": "coalesce(source.name, target.ContactName)",
            "ContactTitle": "coalesce(source.title, target.ContactTitle)",
        },
        insert={
            CUSTOMER_ID: f"source.{CUSTOMER_ID}",
            "ContactName": "source.name",
            "ContactTitle": "source.title",
            PARTITION_DATE: f"'{as_utc(run_time).date()}'",
            "meta_source_table": "'customer_contacts'",
            "meta_pii_flag": "false",
            "meta_data_classification": f"'{Classification.RESTRICTED_USE}'",
        },
        unique_source=True,
    )
    processed.merge(
        latest.withColumn("day", utc_date("updated_at").cast("string")), rule
    )
