"""Start streaming queries that can be restarted without losing or duplicating data."""

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landfall.session import persisted, scoped_settings
from landfall.sources import storage
from landfall.sources.tables import BatchLabel

# These jobs never drop late rows, so state never expires. RocksDB keeps state on disk rather than on the heap, and
# changelog checkpointing uploads only the changes from each batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate enabled, every state partition preallocates megabytes of disk regardless of its key count.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: the checkpoint location on shared storage. Reuse it to resume the stream.
        interval: a processing-time trigger interval, such as ``"1 minute"``. By default the stream processes all
            available data and stops.
        settings: Spark settings scoped to this stream. The number of state partitions is fixed on the first run
            by ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start ``stream``, calling ``batch_handler`` with each micro-batch and a label for idempotent writes.

        A batch replayed after a restart has the same label, so tables skip writes they have already committed.
        """
        spark, metadata_path = stream.sparkSession, f"{self.checkpoint}/metadata"
        may_be_replay = storage.exists(spark, metadata_path)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            label = BatchLabel(
                json.loads(storage.read_text(spark, metadata_path))["id"], batch_id
            )
            with ExitStack() as stack:
                if may_be_replay:
                    # State is committed as the batch is computed, so force evaluation in case every write is skipped.
                    stack.enter_context(persisted(batch)).count()
                    may_be_replay = False
                batch_handler(batch, label)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        with scoped_settings(spark, {**STATE_SETTINGS, **self.settings}):
            return writer.outputMode("update").foreachBatch(process_batch).start()


def rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Return a micro-batch as a DataFrame bound to the ``spark`` session.

    A stateful stream's session has adaptive query execution (AQE) disabled, which also disables skew join
    optimization.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
