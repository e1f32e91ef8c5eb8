"""Measure latency from message send to raw table commit by matching the topic stream with the change feed."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from landfall.customers import CUSTOMER_ID
from landfall.functions.times import (
    from_epoch_micros,
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
)
from landfall.operators.changes import (
    COMMIT_TIMESTAMP,
    INSERT,
    POSTIMAGE,
    has_change_type,
)
from landfall.operators.merge import MergeRule
from landfall.operators.messages import KEY, OFFSET, PARTITION, POSITION, SENT_AT, VALUE
from landfall.operators.ordered import with_next_event
from landfall.sources.storage import materialize_and_measure
from landfall.sources.tables import ParquetTable
from landfall.streaming.runner import StreamRun

HORIZON = timedelta(hours=2)

_COMMITTED_AT = "committed_at"
_SLOT = "slot"
_DAY = "day"
_MESSAGE_COLUMNS = (*POSITION, KEY, SENT_AT, _SLOT, _DAY)

_COMMITS_SCHEMA = (
    StructType()
    .add(KEY, "string")
    .add(_COMMITTED_AT, "timestamp")
    .add(_SLOT, "long")
    .add(_DAY, "date")
)
_MATCHES_SCHEMA = StructType(
    [
        *StructType()
        .add(PARTITION, "long")
        .add(OFFSET, "long")
        .add(SENT_AT, "timestamp"),
        *_COMMITS_SCHEMA,
    ]
)


class CommitLatency:
    """Matches each message to its key's first commit within ``horizon`` of sending; results are stored in ``folder``.

    A stream-stream outer join requires watermarks, so it would drop late rows and withhold the most recent unmatched
    ones. Instead, each batch is matched against the stored history of both streams, and each message keeps the earliest
    commit found by any batch. Rows are assigned to time buckets (slots) of length ``horizon`` and partitioned by slot
    date. A batch reads only its own and adjacent slots, so a late message scans two slots, not all the days in between.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon: timedelta = HORIZON):
        self._horizon = horizon
        self._commits = ParquetTable(spark, f"{folder}/commits", _COMMITS_SCHEMA, _DAY)
        self._matches = ParquetTable(spark, f"{folder}/matches", _MATCHES_SCHEMA, _DAY)

    def follow(
        self, messages: DataFrame, change_feed: DataFrame, config: StreamRun
    ) -> StreamingQuery:
        """Update the matches after each batch. Tombstones, null keys and deletes are ignored."""
        sent = messages.filter(F.isnotnull(VALUE)).select(*POSITION, KEY, SENT_AT)
        committed = change_feed.filter(has_change_type(INSERT, POSTIMAGE)).select(
            CUSTOMER_ID, COMMIT_TIMESTAMP
        )
        events = sent.unionByName(
            committed.toDF(KEY, _COMMITTED_AT), allowMissingColumns=True
        )
        slot = time_bucket(F.coalesce(SENT_AT, _COMMITTED_AT), self._horizon)
        slot_columns = {
            _SLOT: slot,
            _DAY: utc_date(F.timestamp_micros(slot * to_micros(self._horizon))),
        }
        return config.start(
            events.filter(F.isnotnull(KEY)).withColumns(slot_columns), self._add_batch
        )

    def read(self) -> DataFrame:
        """Return one row per message; ``committed_at`` and ``latency_micros`` are null until a commit is matched."""
        latency = micros_between(SENT_AT, _COMMITTED_AT).alias("latency_micros")
        return self._matches.read().select(
            *POSITION, KEY, SENT_AT, _COMMITTED_AT, latency
        )

    def _add_batch(self, batch: DataFrame, label: str) -> None:
        slot_aggs = (
            F.collect_set(F.when(F.isnotnull(ts_col), F.col(_SLOT))).alias(ts_col)
            for ts_col in (SENT_AT, _COMMITTED_AT)
        )
        events, slots = materialize_and_measure(
            batch.distinct(), "latency-events", *slot_aggs
        )
        commit_lookup_slots = {
            slot + step for slot in slots[SENT_AT] for step in (0, 1)
        }
        message_lookup_slots = {
            slot - step for slot in slots[_COMMITTED_AT] for step in (0, 1)
        }

        new_commits = events.filter(F.isnull(SENT_AT))
        new_messages = events.filter(F.isnotnull(SENT_AT))
        existing_commits = self._commits.read().filter(
            self._in_slots(commit_lookup_slots)
        )
        existing_messages = self._matches.read().filter(
            self._in_slots(message_lookup_slots)
        )
        new_matches = self._match(
            new_messages,
            new_commits.select(existing_commits.columns).union(existing_commits),
        )
        late_matches = self._match(existing_messages, new_commits).filter(
            F.isnotnull(_COMMITTED_AT)
        )
        earliest = (
            new_matches.union(late_matches)
            .groupBy(*_MESSAGE_COLUMNS)
            .agg(F.min(_COMMITTED_AT).alias(_COMMITTED_AT))
        )

        rule = MergeRule(
            keys=POSITION,
            update={
                _COMMITTED_AT: f"least(source.{_COMMITTED_AT}, target.{_COMMITTED_AT})"
            },
            match_condition=self._in_slots(
                message_lookup_slots.union(slots[SENT_AT]), "target."
            ),
            unique_source=True,
        )
        self._matches.merge(earliest, rule, label)
        self._commits.append(new_commits, label)

    def _match(self, messages: DataFrame, commits: DataFrame) -> DataFrame:
        commits = commits.select(KEY, _COMMITTED_AT)
        return with_next_event(
            messages.select(*_MESSAGE_COLUMNS),
            commits,
            KEY,
            SENT_AT,
            _COMMITTED_AT,
            self._horizon,
        )

    def _in_slots(self, slots: Collection[int], prefix: str = "") -> str:
        """Build a SQL predicate that selects rows in ``slots``, with a date filter for partition pruning."""
        days = {
            f"DATE '{from_epoch_micros(slot * to_micros(self._horizon)).date()}'"
            for slot in slots
        }
        literals = {_DAY: sorted(days), _SLOT: map(str, sorted(slots))}
        return (
            " AND ".join(
                f"{prefix}{name} IN ({', '.join(literals[name])})" for name in literals
            )
            if slots
            else "false"
        )
