"""Lineage columns that record each row's source, pipeline and data classification."""

from datetime import datetime
from enum import StrEnum

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.times import as_utc

SOURCE_FILE = "meta_source_file_path"

# Lineage column names and types, in the order they are added.
LINEAGE_COLUMNS = {
    "meta_pii_flag": "boolean",
    "meta_data_classification": "string",
    "meta_original_source": "string",
    "meta_source_table": "string",
    "meta_pipeline_name": "string",
    "meta_inserted_timestamp": "timestamp",
    "meta_updated_timestamp": "timestamp",
    SOURCE_FILE: "string",
}


class Classification(StrEnum):
    """The allowed values of ``meta_data_classification``."""

    PUBLIC = "Public"
    RESTRICTED_USE = "Restricted Use"
    HIGHLY_CONFIDENTIAL = "Highly Confidential"


def add_lineage_fields(
    df: DataFrame,
    meta_original_source: str | None = None,
    meta_source_table: str | None = None,
    meta_pipeline_name: str | None = None,
    pii_flag: bool = False,
    data_classification: str = Classification.RESTRICTED_USE,
    *,
    run_time: datetime | None = None,
) -> DataFrame:
    """Add the eight lineage columns in a single projection.

    Source metadata columns already in ``df`` are preserved. Run metadata (the pipeline name and both
    timestamps) is always overwritten. Both timestamps are ``run_time``, which defaults to the query start time.

    Raises:
        ValueError: if ``data_classification`` is not a :class:`Classification`.
    """
    run_timestamp = F.current_timestamp() if run_time is None else as_utc(run_time)
    source_metadata = {
        "meta_pii_flag": pii_flag,
        "meta_data_classification": Classification(data_classification).value,
        "meta_original_source": meta_original_source,
        "meta_source_table": meta_source_table,
        SOURCE_FILE: source_file(df),
    }
    existing_metadata = {
        name: F.col(name) for name in source_metadata.keys() & df.columns
    }
    run_metadata = {
        "meta_pipeline_name": meta_pipeline_name,
        "meta_inserted_timestamp": run_timestamp,
        "meta_updated_timestamp": run_timestamp,
    }
    lineage = source_metadata | existing_metadata | run_metadata
    return df.withColumns(
        {
            name: F.lit(lineage[name]).cast(data_type)
            for name, data_type in LINEAGE_COLUMNS.items()
        }
    )


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the source file path column unless it already exists.

    Call this immediately after reading. Spark's file metadata is unavailable after joins and aggregations,
    so the path must first be captured in a regular column.
    """
    return (
        df if SOURCE_FILE in df.columns else df.withColumn(SOURCE_FILE, source_file(df))
    )


def source_file(df: DataFrame) -> Column:
    """Return each row's source file URI, or null if ``df`` is not read directly from files."""
    try:
        return df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return F.lit(None).cast("string")
