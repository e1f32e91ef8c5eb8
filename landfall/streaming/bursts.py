"""Sessionize each customer's messages into bursts, to detect producers that send excessive or flapping updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.functions.times import from_epoch_micros, utc_date
from landfall.operators.messages import KEY, SENT_AT, VALUE, deduplicate_by_offset
from landfall.operators.ordered import merge_close_intervals
from landfall.sources.storage import materialize_and_measure
from landfall.sources.tables import ParquetTable
from landfall.streaming.runner import StreamRun

MAX_GAP = timedelta(minutes=30)

_START = "burst_start"
_END = "burst_end"
_DAY = "end_day"

_SCHEMA = (
    StructType()
    .add(KEY, "string")
    .add(_START, "timestamp")
    .add(_END, "timestamp")
    .add("messages", "long")
    .add("tombstones", "long")
    .add(_DAY, "date")
)


class UpdateBursts:
    """Per-key sessions of messages sent at most ``max_gap`` apart, stored in ``folder`` and partitioned by end date.

    Spark's session windows require a watermark, drop late data, and process a hot key in a single task. Instead,
    each message starts as its own burst and is merged with the stored bursts, so a late message is still counted
    and can bridge two bursts. Each batch rewrites only the files that contain affected bursts.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap: timedelta = MAX_GAP):
        self._table = ParquetTable(spark, folder, _SCHEMA, _DAY)
        self._max_gap = max_gap

    def follow(self, messages: DataFrame, config: StreamRun) -> StreamingQuery:
        """Update the bursts after each batch of ``messages``. Messages with a null key are ignored."""
        deduped = deduplicate_by_offset(
            messages.filter(F.isnotnull(KEY)),
            KEY,
            SENT_AT,
            F.isnull(VALUE).alias("is_tombstone"),
        )
        single_message_bursts = deduped.select(
            KEY,
            F.col(SENT_AT).alias(_START),
            F.col(SENT_AT).alias(_END),
            F.lit(1).alias("messages"),
            F.col("is_tombstone").cast("int").alias("tombstones"),
        )
        return config.start(single_message_bursts, self._add_batch)

    def read(self) -> DataFrame:
        """Return one row per burst, including bursts that are still open."""
        return self._table.read().drop(_DAY)

    def _add_batch(self, batch: DataFrame, label: str) -> None:
        new_bursts, stats = materialize_and_measure(
            batch, "new-bursts", F.unix_micros(F.min(_START)).alias("earliest")
        )
        if stats["earliest"] is None:
            return

        def find_affected_bursts(existing: DataFrame) -> DataFrame:
            windows = self._merged(new_bursts).select(
                KEY, F.col(_START) - self._max_gap, F.col(_END) + self._max_gap
            )
            overlaps = (
                (F.col(KEY) == F.col("key"))
                & (F.col(_END) >= F.col("since"))
                & (F.col(_START) <= F.col("until"))
            )
            candidates = existing.filter(
                F.col(_DAY)
                >= (from_epoch_micros(stats["earliest"]) - self._max_gap).date()
            )
            return candidates.join(
                windows.toDF("key", "since", "until"), overlaps, "left_semi"
            )

        def merge_new_bursts(existing: DataFrame) -> DataFrame:
            return self._merged(existing.drop(_DAY).unionByName(new_bursts)).withColumn(
                _DAY, utc_date(_END)
            )

        self._table.rewrite(find_affected_bursts, merge_new_bursts, label)

    def _merged(self, bursts: DataFrame) -> DataFrame:
        return merge_close_intervals(
            bursts, KEY, _START, _END, ["messages", "tombstones"], self._max_gap
        )
