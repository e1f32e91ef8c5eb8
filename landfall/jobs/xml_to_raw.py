"""Ingest valid XML records into the raw table, and quarantine invalid ones for later replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.customers import RECORD_SCHEMA, ROW_TAG
from landfall.operators.lineage import SOURCE_FILE
from landfall.operators.quarantine import CORRUPT_RECORD, ValidationSplit, split_valid
from landfall.operators.xml_records import RECORD, parse_records
from landfall.session import persisted
from landfall.sources.tables import ParquetTable, Table
from landfall.sources.xml import read_records
from landfall.sources.xsd import Xsd
from landfall.warehouse import QUARANTINED_AT, Warehouse


def run(
    spark: SparkSession,
    landing_dir: str,
    xsd: Xsd,
    warehouse: Warehouse,
    label: str | None = None,
    split_files: bool = False,
) -> None:
    """Ingest all XML files under ``landing_dir``.

    Args:
        label: the idempotency key for this batch, so that retrying an interrupted run loads no duplicates.
        split_files: split each file across multiple tasks. Use for files larger than a few hundred megabytes.
    """
    load_records(
        read_records(spark, landing_dir, ROW_TAG, split_files), xsd, warehouse, label
    )


def load_records(
    records: DataFrame, xsd: Xsd, warehouse: Warehouse, label: str | None = None
) -> None:
    """Parse ``records`` once, append those that conform to ``xsd`` to the raw table, and quarantine the rest."""
    with persisted(parse_records(records, RECORD_SCHEMA, xsd)) as parsed:
        load_parsed(parsed, warehouse, label)


def load_parsed(
    parsed: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Quarantine the invalid ``parsed`` records, then append the valid ones to the raw table and return them."""
    valid, quarantined = split_for_quarantine(parsed)
    warehouse.quarantine.append(quarantined, label)
    warehouse.raw.append(valid, label)
    return valid


def split_for_quarantine(parsed: DataFrame) -> ValidationSplit:
    """Split ``parsed`` into valid and rejected records, the latter in the quarantine table's schema."""
    valid, quarantined = split_valid(parsed, keep=[SOURCE_FILE])
    return ValidationSplit(
        valid, quarantined.withColumn(QUARANTINED_AT, F.current_timestamp())
    )


def replay_quarantine(
    quarantine: ParquetTable, raw: Table, xsd: Xsd, label: str
) -> None:
    """Revalidate the quarantined records against a newer XSD, and move those that now pass to the raw table.

    The append precedes the removal and both use ``label``, so an interruption cannot lose or duplicate records.
    """
    records = quarantine.read().withColumnRenamed(CORRUPT_RECORD, RECORD)
    with persisted(parse_records(records, RECORD_SCHEMA, xsd)) as parsed:
        recovered, still_rejected = split_valid(
            parsed, keep=[SOURCE_FILE, QUARANTINED_AT]
        )
        raw.append(recovered, label)
        quarantine.replace(still_rejected, label)
