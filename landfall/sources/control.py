"""ETL control table that stores each source's watermark: the start time of its last successful run."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from landfall.functions.times import as_utc, from_epoch_micros
from landfall.operators.merge import MergeRule
from landfall.sources.tables import Table

CONTROL_TABLE = "etl_control_table"
SOURCE_NAME = "table_name"
WATERMARK = "last_successful_timestamp"

CONTROL_SCHEMA = StructType(
    [StructField(SOURCE_NAME, StringType()), StructField(WATERMARK, TimestampType())]
)


def get_watermark(control_df: DataFrame, source: str) -> datetime | None:
    """Return the watermark for ``source`` in UTC, or ``None`` if it has never run.

    If multiple rows exist, the earliest is used: reprocessing a change is safe, but skipping one loses data.
    """
    min_micros = (
        control_df.filter(F.col(SOURCE_NAME) == source)
        .agg(F.unix_micros(F.min(WATERMARK)))
        .first()[0]
    )
    return None if min_micros is None else from_epoch_micros(min_micros)


def set_watermarks(
    control_table: Table, sources: Collection[str], watermark: datetime
) -> None:
    """Upsert ``watermark`` for each of ``sources``, updating all of its rows or inserting one if none exist."""
    if not sources:
        return
    cols = F.explode(F.lit(sorted(set(sources)))).alias(SOURCE_NAME), F.lit(
        as_utc(watermark)
    ).alias(WATERMARK)
    updates_df = control_table.spark.range(1, numPartitions=1).select(*cols)
    control_table.merge(
        updates_df,
        MergeRule(keys=[SOURCE_NAME], update=[WATERMARK], unique_source=True),
    )
