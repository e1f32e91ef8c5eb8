"""Merge raw table changes since the last successful run into the processed table."""

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, MERGE_RULE, PARTITION_DATE, RAW_TABLE
from landfall.functions.times import as_utc
from landfall.operators.changes import (
    COMMIT_VERSION,
    DELETE,
    drop_feed_columns,
    has_change_type,
    get_latest_changes,
)
from landfall.operators.lineage import Classification, add_lineage_fields
from landfall.sources.control import get_watermark, set_watermarks
from landfall.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Lineage metadata for the rows that this job inserts.
LINEAGE = {
    "meta_original_source": "kafka",
    "meta_source_table": RAW_TABLE,
    "meta_pipeline_name": "batch_raw_to_processed",
    "pii_flag": False,
    "data_classification": Classification.PUBLIC,
}


def run(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    read_changes: Callable[[datetime | None], DataFrame] | None = None,
) -> bool:
    """Merge the changes since the watermark, then advance the watermark to the start of this run.

    With this ordering, an interruption at worst makes the next run reread the same commits, and that run detects
    the completed merge by its label. Returns ``False`` without writing anything if there are no changes.

    Args:
        run_time: the start time of the run. Defaults to now, truncated to seconds because some storage
            systems record commit timestamps only to the second.
        read_changes: returns the change feed since a watermark. Defaults to the raw table's feed.
    """
    run_time = run_time or datetime.now(UTC).replace(microsecond=0)
    watermark = get_watermark(warehouse.control.read(), RAW_TABLE)
    changes = (read_changes or warehouse.raw.changes_since)(watermark)
    min_version, max_version, count = changes.agg(
        F.min(COMMIT_VERSION), F.max(COMMIT_VERSION), F.count("*")
    ).first()
    if not count:
        _log.info("No changes in %s since %s", RAW_TABLE, watermark)
        return False
    # Concurrent appends may share a version, so the version range alone does not identify a set of changes.
    warehouse.processed.merge(
        build_merge_source(changes, run_time),
        MERGE_RULE,
        f"commits-{min_version}-{max_version}-rows-{count}",
    )
    set_watermarks(warehouse.control, [RAW_TABLE], run_time)
    _log.info("Merged commits %s to %s of %s", min_version, max_version, RAW_TABLE)
    return True


def build_merge_source(changes: DataFrame, run_time: datetime) -> DataFrame:
    """Return the latest state of each changed customer as one flattened row, with lineage and partition date.

    Customers whose latest change is a delete are excluded, so the merge neither reinserts nor deletes them.
    """
    return to_processed_rows(get_latest_changes(changes, [CUSTOMER_ID]), run_time)


def to_processed_rows(latest_changes: DataFrame, run_time: datetime) -> DataFrame:
    """Drop deletes from the flattened changes, and add the lineage and partition date for an insert at ``run_time``."""
    upserts = drop_feed_columns(latest_changes.filter(~has_change_type(DELETE)))
    return add_partition_field(
        add_lineage_fields(upserts, **LINEAGE, run_time=run_time), run_time
    )


def add_partition_field(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the partition column ``Date``: the UTC date of ``run_time`` as a ``yyyy-MM-dd`` string."""
    return df.withColumn(PARTITION_DATE, F.lit(as_utc(run_time).date().isoformat()))
