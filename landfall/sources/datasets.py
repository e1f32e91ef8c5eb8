"""Readers for input tables stored in one directory, each as a ``<name>.parquet`` file or subdirectory."""

import re

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import storage


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream, oldest file first, with an optional rate limit."""
    return stream_parquet(spark, table_path(data_dir, name), max_bytes_per_trigger)


def stream_parquet(
    spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a streaming DataFrame."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if storage.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    return reader.parquet(path)
