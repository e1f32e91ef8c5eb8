"""Queries on incremental extracts and the control table that tracks their watermarks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import RAW_TABLE
from landfall.jobs import extract
from landfall.operators.changes import COMMIT_TIMESTAMP
from landfall.operators.messages import RECEIVED_AT
from landfall.plans.inputs import CONTACTS, FEED, FILES, FIRST_LOAD, MESSAGES, RUN_TIME
from landfall.sources.control import CONTROL_SCHEMA, CONTROL_TABLE
from landfall.sources.datasets import read_table
from landfall.sources.storage import materialize, new_work_folder
from landfall.sources.tables import ParquetTable

# Maps each source name in the control table to its input table and timestamp column.
SOURCES = {
    RAW_TABLE: (FEED, COMMIT_TIMESTAMP),
    FILES: (FILES, "landed_at"),
    MESSAGES: (MESSAGES, RECEIVED_AT),
    CONTACTS: (CONTACTS, "updated_at"),
}


def source_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's watermark, with the count and time range of its pending rows."""
    control = read_table(spark, data_dir, CONTROL_TABLE)
    return reduce(
        DataFrame.union,
        (
            extract.summarize_backlog(source, control)
            for source in _build_sources(spark, data_dir)
        ),
    )


SOURCE_BACKLOG_SQL = "UNION ALL".join(f"""
(WITH mark AS (SELECT min(last_successful_timestamp) FROM etl_control_table WHERE table_name = '{name}')
 SELECT '{name}' AS table_name, (FROM mark) AS watermark, count(*) AS pending_rows,
        min({time_column}) AS oldest_pending, max({time_column}) AS newest_pending
 FROM {table} WHERE coalesce({time_column} >= (FROM mark), true))
""" for name, (table, time_column) in SOURCES.items())


def incremental_extract_all(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally extract every source, and return the old and new watermarks with pending row counts."""
    folder, sources = folder or new_work_folder(spark, "extracts"), _build_sources(
        spark, data_dir
    )
    control = ParquetTable(spark, f"{folder}/{CONTROL_TABLE}", CONTROL_SCHEMA)
    control.append(read_table(spark, data_dir, CONTROL_TABLE), FIRST_LOAD)
    previous_watermarks = materialize(control.read(), "earlier-watermarks")
    targets = {
        source.name: ParquetTable(spark, f"{folder}/{source.name}", source.rows.schema)
        for source in sources
    }
    pending_rows = extract.run(sources, targets, control, RUN_TIME)
    return extract.build_run_report(previous_watermarks, control.read(), pending_rows)


INCREMENTAL_EXTRACT_ALL_SQL = f"""
WITH backlog AS ({SOURCE_BACKLOG_SQL}), listed AS (SELECT *, true AS was_listed FROM etl_control_table)
SELECT table_name, listed.last_successful_timestamp AS previous_timestamp,
       if(pending_rows > 0, TIMESTAMPTZ '{RUN_TIME}', previous_timestamp) AS last_successful_timestamp,
       pending_rows
FROM listed FULL JOIN backlog USING (table_name)
WHERE was_listed OR pending_rows > 0
"""


def _build_sources(spark: SparkSession, data_dir: str) -> list[extract.Source]:
    return [
        extract.Source(name, read_table(spark, data_dir, table), time_column)
        for name, (table, time_column) in SOURCES.items()
    ]
