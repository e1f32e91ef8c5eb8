"""Tables in Spark's catalog.

Create, read and append work with any table format. Merges, idempotent (labelled) appends and the change feed
are delegated to the table format and require Delta Lake on the cluster.
"""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.functions.names import columns, quote
from landfall.functions.times import as_utc
from landfall.operators.changes import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION
from landfall.operators.merge import SOURCE, TARGET, MergeRule
from landfall.sources.tables import BatchLabel, balanced_writer

DELTA = "delta"


@dataclass(frozen=True)
class CatalogTable:
    """A :class:`~landfall.sources.tables.Table` identified by a name such as ``catalog.database.table``."""

    spark: SparkSession
    name: str
    schema: StructType
    partition_by: str | None = None
    provider: str = DELTA
    location: str | None = None
    change_feed: bool = False

    def create_statement(self) -> str:
        """Return the ``CREATE TABLE IF NOT EXISTS`` statement for this table."""
        column_defs = ",\n  ".join(StructType([field]).toDDL() for field in self.schema)
        clauses = [
            f"CREATE TABLE IF NOT EXISTS {self.name} (\n  {column_defs})",
            f"USING {self.provider}",
        ]
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({quote(self.partition_by)})")
        if self.location:
            escaped = self.location.replace("\\", "\\\\").replace("'", "\\'")
            clauses.append(f"LOCATION '{escaped}'")
        if self.change_feed and self.provider == DELTA:
            clauses.append("TBLPROPERTIES (delta.enableChangeDataFeed = true)")
        return "\n".join(clauses)

    def create(self) -> "CatalogTable":
        """Create the table if it does not exist, and return it."""
        self.spark.sql(self.create_statement())
        return self

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.spark.table(self.name)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, matching columns by name and dropping any that are not in the table."""
        writer = balanced_writer(
            df.select(columns(self.read().columns)), self.partition_by
        )
        if label is not None:
            self._require_delta("A write that happens at most once")
            app_id, version = label_to_transaction(label)
            writer = writer.options(txnAppId=app_id, txnVersion=version)
        writer.format(self.provider).mode("append").saveAsTable(self.name)

    def merge(
        self, source: DataFrame, rule: MergeRule, label: str | None = None
    ) -> None:
        """Upsert ``source`` with ``MERGE INTO``. ``label`` is ignored: a retry only duplicates rows with null keys."""
        self._require_delta("A merge")
        column_names = self.read().columns
        updates = ", ".join(
            f"{quote(name)} = {value}"
            for name, value in rule.updates(column_names).items()
        )
        inserts = rule.inserts(column_names)
        clauses = [
            f"ON {rule.on}",
            *(
                [f"WHEN MATCHED AND ({rule.delete_condition}) THEN DELETE"]
                if rule.delete_condition != "false"
                else []
            ),
            *(
                [
                    f"WHEN MATCHED AND ({rule.update_condition}) THEN UPDATE SET {updates}"
                ]
                if updates
                else []
            ),
            f"WHEN NOT MATCHED AND ({rule.insert_condition})",
            f"THEN INSERT ({', '.join(map(quote, inserts))}) VALUES ({', '.join(inserts.values())})",
        ]
        view = f"merge_source_{uuid.uuid4().hex}"
        source.createTempView(view)
        try:
            source.sparkSession.sql(
                f"MERGE INTO {self.name} AS {TARGET} USING {view} AS {SOURCE} {' '.join(clauses)}"
            )
        finally:
            source.sparkSession.catalog.dropTempView(view)

    def changes_since(self, watermark: datetime | None) -> DataFrame:
        """Return the change feed from the first commit at or after ``watermark``, or no rows if there is none.

        The table history is queried first to distinguish "no new commits" from a missing or corrupt table.
        """
        self._require_delta("A change feed")
        history = self.spark.sql(f"DESCRIBE HISTORY {self.name}")
        if watermark is not None:
            history = history.filter(F.col("timestamp") >= as_utc(watermark))
        first_version = history.agg(F.min("version")).first()[0]
        if first_version is None:
            cdf_types = {
                CHANGE_TYPE: "string",
                COMMIT_VERSION: "bigint",
                COMMIT_TIMESTAMP: "timestamp",
            }
            return (
                self.read()
                .limit(0)
                .withColumns(
                    {name: F.lit(None).cast(cdf_types[name]) for name in cdf_types}
                )
            )
        return self.spark.read.options(
            readChangeFeed=True, startingVersion=first_version
        ).table(self.name)

    def _require_delta(self, feature: str) -> None:
        if self.provider != DELTA:
            raise ValueError(
                f"{feature} needs a Delta table or a ParquetTable; {self.name} is {self.provider}"
            )


def label_to_transaction(label: str) -> tuple[str, int]:
    """Convert a label to Delta's ``txnAppId`` and ``txnVersion``.

    Delta skips versions lower than one it has already committed, so only batches of the same stream share an
    application ID. Any other label gets its own application ID, regardless of its format.
    """
    return (label.stream, label.batch) if isinstance(label, BatchLabel) else (label, 0)
