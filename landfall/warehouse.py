"""Table definitions for a deployment, backed by a folder or a catalog database."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from landfall import customers
from landfall.operators.lineage import SOURCE_FILE
from landfall.operators.messages import KEY, OFFSET, PARTITION, VALUE
from landfall.operators.quarantine import CORRUPT_RECORD
from landfall.sources.catalog import DELTA, CatalogTable
from landfall.sources.control import CONTROL_SCHEMA, CONTROL_TABLE
from landfall.sources.tables import ParquetTable, Table

QUARANTINED_AT = "quarantined_at"

QUARANTINE_SCHEMA = (
    StructType()
    .add(SOURCE_FILE, "string")
    .add(CORRUPT_RECORD, "string")
    .add(QUARANTINED_AT, "timestamp")
)

DEAD_LETTER_SCHEMA = (
    StructType()
    .add(PARTITION, "long")
    .add(OFFSET, "long")
    .add(KEY, "string")
    .add(VALUE, "string")
    .add("reason", "string")
)


@dataclass(frozen=True)
class Warehouse:
    """All tables written by the ingest and refine jobs."""

    raw: Table
    quarantine: Table
    dead_letters: Table
    processed: Table
    control: Table

    @classmethod
    def in_folder(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Return a warehouse of Parquet tables under ``root``. Each table is created on first write."""

        def make_table(name: str, schema: StructType, **options: str | bool) -> Table:
            return ParquetTable(spark, f"{root.rstrip('/')}/{name}", schema, **options)

        return cls._of(make_table)

    @classmethod
    def in_catalog(
        cls, spark: SparkSession, database: str, provider: str = DELTA
    ) -> "Warehouse":
        """Return a warehouse of catalog tables in an existing ``database``, creating any that are missing."""

        def make_table(name: str, schema: StructType, **options: str | bool) -> Table:
            return CatalogTable(
                spark, f"{database}.{name}", schema, provider=provider, **options
            ).create()

        return cls._of(make_table)

    @classmethod
    def _of(cls, make_table: Callable[..., Table]) -> "Warehouse":
        return cls(
            raw=make_table(customers.RAW_TABLE, customers.RAW_SCHEMA, change_feed=True),
            quarantine=make_table("quarantined_records", QUARANTINE_SCHEMA),
            dead_letters=make_table("dead_letters", DEAD_LETTER_SCHEMA),
            processed=make_table(
                customers.PROCESSED_TABLE,
                customers.PROCESSED_SCHEMA,
                partition_by=customers.PARTITION_DATE,
            ),
            control=make_table(CONTROL_TABLE, CONTROL_SCHEMA),
        )
