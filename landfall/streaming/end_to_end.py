"""A single end-to-end stream that loads XML documents into the raw table and merges them into the processed table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.customers import CUSTOMER_ID, MERGE_RULE, RECORD_SCHEMA, ROW_TAG
from landfall.jobs.raw_to_processed import LINEAGE, add_partition_field
from landfall.jobs.xml_to_raw import load_parsed
from landfall.operators.dedupe import latest_by_key
from landfall.operators.flatten import flatten_all_structs
from landfall.operators.lineage import SOURCE_FILE, add_lineage_fields
from landfall.operators.merge import MergeRule
from landfall.operators.xml_records import (
    CONTENT,
    RECORD_INDEX,
    parse_records,
    split_records,
)
from landfall.session import persisted, repartition_small_scan
from landfall.sources.storage import materialize
from landfall.sources.tables import Table
from landfall.sources.xsd import Xsd
from landfall.streaming.runner import StreamRun
from landfall.warehouse import Warehouse

_ARRIVAL = ("landed_at", "file_id", RECORD_INDEX)

# Per-customer high-water mark: the arrival position of the latest record processed so far.
ARRIVALS_SCHEMA = (
    StructType()
    .add(CUSTOMER_ID, "string")
    .add("landed_at", "timestamp")
    .add("file_id", "long")
    .add(RECORD_INDEX, "integer")
)

_LINEAGE = LINEAGE | {
    "meta_original_source": "xml",
    "meta_pipeline_name": "stream_files_to_processed",
}


def merge_deliveries(
    files: DataFrame,
    xsd: Xsd,
    warehouse: Warehouse,
    arrivals: Table,
    config: StreamRun,
    run_time: datetime | None = None,
) -> StreamingQuery:
    """Ingest and merge each batch of the ``files`` stream in one step, replacing the ingest and refine jobs.

    ``files`` has ``file_id``, ``file_path``, ``landed_at`` and the whole document as ``content``. The latest valid
    record per customer, by landing order, is kept. ``arrivals`` tracks its position so that a file processed out of
    order cannot overwrite newer data. Inserted rows are stamped with ``run_time`` (default: batch processing time).
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        records = split_records(
            repartition_small_scan(batch), ROW_TAG, keep_unfinished=True
        )
        with persisted(parse_records(records, RECORD_SCHEMA, xsd)) as parsed:
            latest = latest_by_key(
                flatten_all_structs(load_parsed(parsed, warehouse, label)),
                [CUSTOMER_ID],
                _ARRIVAL,
            )
            last_seen = arrivals.read().select(
                F.col(CUSTOMER_ID).alias("known_id"), F.struct(*_ARRIVAL).alias("known")
            )
            is_stale = (F.col(CUSTOMER_ID) == F.col("known_id")) & (
                F.struct(*_ARRIVAL) < F.col("known")
            )
            updates = materialize(
                latest.join(last_seen, is_stale, "left_anti"), "fresh-records"
            )
        now = run_time or datetime.now(UTC)
        source = add_partition_field(
            add_lineage_fields(updates, **_LINEAGE, run_time=now), now
        )
        warehouse.processed.merge(source, MERGE_RULE, label)
        arrivals.merge(
            updates, MergeRule([CUSTOMER_ID], _ARRIVAL, unique_source=True), label
        )

    return config.start(
        files.select(
            "file_id", "landed_at", F.col("file_path").alias(SOURCE_FILE), CONTENT
        ),
        process_batch,
    )
