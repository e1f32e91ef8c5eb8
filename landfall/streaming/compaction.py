"""A compacted view of the topic: the latest payload for each key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.operators.merge import MergeRule
from landfall.operators.messages import KEY, OFFSET, PARTITION, SENT_AT, VALUE
from landfall.sources.tables import ParquetTable
from landfall.streaming.runner import StreamRun

_SCHEMA = (
    StructType()
    .add(KEY, "string")
    .add(VALUE, "string")
    .add(SENT_AT, "timestamp")
    .add(PARTITION, "long")
    .add(OFFSET, "long")
)

_UPSERT_LATEST_RULE = MergeRule(
    keys=[KEY],
    update=[VALUE, SENT_AT, PARTITION, OFFSET],
    delete_condition=f"source.{VALUE} IS NULL",
    insert_condition=f"source.{VALUE} IS NOT NULL",
    unique_source=True,
)


class CompactedTopic:
    """A table in ``folder`` with the latest message per key, ranked by send time, then partition, then offset.

    The streaming state retains each key's latest message, including tombstones, so that an older, late-arriving
    message cannot reinsert a deleted key. The table contains only keys with a non-null payload.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = ParquetTable(spark, folder, _SCHEMA)

    def follow(self, messages: DataFrame, config: StreamRun) -> StreamingQuery:
        """Update the table after each batch of ``messages``. Messages with a null key are ignored."""
        latest_expr = F.max(F.struct(SENT_AT, PARTITION, OFFSET, KEY, VALUE)).alias(
            "latest"
        )
        latest = (
            messages.filter(F.isnotnull(KEY))
            .groupBy(KEY)
            .agg(latest_expr)
            .select("latest.*")
        )
        return config.start(
            latest,
            lambda batch, label: self._table.merge(batch, _UPSERT_LATEST_RULE, label),
        )

    def read(self) -> DataFrame:
        """Return one row per key whose latest message is not a tombstone."""
        return self._table.read()
