"""Repair the discrepancies that reconciliation finds in the processed table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, MERGE_RULE
from landfall.jobs.raw_to_processed import to_processed_rows
from landfall.operators.changes import DELETE, has_change_type, get_latest_changes
from landfall.operators.joins import lookup_join
from landfall.operators.merge import merge_frames
from landfall.sources.storage import materialize
from landfall.sources.tables import ParquetTable


def run(
    history: DataFrame, processed: DataFrame, target: ParquetTable, run_time: datetime
) -> None:
    """Overwrite ``target`` with ``processed``, corrected to match ``history``, the changes merged so far.

    Updates stale customers, inserts missing ones as of ``run_time`` and, unlike the regular merge, removes
    deleted ones. Rows with no change history are preserved. ``processed`` may be read from ``target`` itself,
    and the job is idempotent.
    """
    latest = materialize(
        get_latest_changes(history.filter(F.isnotnull(CUSTOMER_ID)), [CUSTOMER_ID]),
        "customer-states",
    )
    active_rows = lookup_join(
        processed,
        latest.filter(has_change_type(DELETE)).select(CUSTOMER_ID),
        [CUSTOMER_ID],
        "left_anti",
    )
    target.replace(
        merge_frames(active_rows, to_processed_rows(latest, run_time), MERGE_RULE)
    )
