"""Input tables and shared settings for the named queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import PROCESSED_TABLE, RAW_TABLE, with_flat_names
from landfall.operators.changes import changes_since
from landfall.sources import storage
from landfall.sources.control import CONTROL_TABLE, get_watermark
from landfall.sources.datasets import read_table, stream_table, table_path
from landfall.sources.xsd import Xsd
from landfall.streaming.runner import StreamRun

ACCOUNTS = "customer_accounts"
CONTACTS = "customer_contacts"
FEED = "raw_customer_feed"
FILES = "xml_files"
MESSAGES = "topic_messages"
PAIRS = "match_reviews"
SCHEMAS = "xml_schemas"

CURRENT_SCHEMA = "customer_v1"
NEXT_SCHEMA = "customer_v2"

# Queries that run a job use a fixed run time so that their results are reproducible.
RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)

# Input tables are read-only, so a job that updates one works on a copy, loaded once under this commit label.
FIRST_LOAD = "first-load"

# Streams backfill large tables in micro-batches, so an interruption loses at most one batch of work.
_BATCH_BYTES_PER_CORE = 1 << 30
_BYTES_PER_PARTITION = 128 << 20


def read_processed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed table, with columns renamed to match the flattened schema."""
    return with_flat_names(read_table(spark, data_dir, PROCESSED_TABLE))


def get_raw_watermark(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the timestamp up to which the raw table has been merged."""
    return get_watermark(read_table(spark, data_dir, CONTROL_TABLE), RAW_TABLE)


def read_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changes that the next merge will process."""
    return changes_since(
        read_table(spark, data_dir, FEED), get_raw_watermark(spark, data_dir)
    )


def load_customer_xsd(
    spark: SparkSession, data_dir: str, schema_name: str = CURRENT_SCHEMA
) -> Xsd:
    """Load a customer record XSD from the schema registry."""
    return Xsd.from_registry(read_table(spark, data_dir, SCHEMAS), schema_name)


def read_rate_limited_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's files in micro-batches of up to ``batch_bytes``, which by default scales with cluster size."""
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return stream_table(spark, data_dir, table_name, batch_bytes)


def build_catch_up_run(
    spark: SparkSession, folder: str, data_dir: str, *tables: str
) -> StreamRun:
    """Configure a run that stops at the end of ``tables``, sizing shuffle partitions by core count and batch size."""
    cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(
        storage.size_in_bytes(spark, table_path(data_dir, name)) for name in tables
    )
    num_partitions = max(
        cores, min(total_bytes, _BATCH_BYTES_PER_CORE * cores) // _BYTES_PER_PARTITION
    )
    return StreamRun(
        f"{folder}/checkpoint",
        settings={"spark.sql.shuffle.partitions": str(num_partitions)},
    )
