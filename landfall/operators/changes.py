"""Operators for change data feeds: table rows annotated with a change type and commit metadata."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import any_of
from landfall.functions.names import column, columns
from landfall.functions.times import as_utc, to_micros
from landfall.operators.dedupe import latest_by_key
from landfall.operators.flatten import flatten_all_structs
from landfall.operators.ordered import (
    BLOCK_SIZE,
    with_running_aggregates,
    running_max,
    running_min,
    running_sum,
)

# Change feed metadata columns.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
FEED_COLUMNS = (CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

# Change types.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

# Keys with fewer rows do not cause significant skew.
_LEAST_HOT_ROWS = 1000
# The hot key list is sent to every task, so it must not grow with table size.
_MOST_HOT_KEYS = 1000


def has_change_type(*change_types: str) -> Column:
    """Return a predicate matching feed rows with any of ``change_types``."""
    return F.col(CHANGE_TYPE).isin(*change_types)


def changes_since(feed: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the changes committed at or after ``watermark``, or all changes if it is ``None``."""
    return (
        feed
        if watermark is None
        else feed.filter(F.col(COMMIT_TIMESTAMP) >= as_utc(watermark))
    )


def changes_before(feed: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return the changes committed before ``watermark``: the complement of :func:`changes_since`."""
    return (
        feed.limit(0)
        if watermark is None
        else feed.filter(F.col(COMMIT_TIMESTAMP) < as_utc(watermark))
    )


def drop_feed_columns(df: DataFrame) -> DataFrame:
    """Drop the change feed metadata columns, if present."""
    return df.drop(*FEED_COLUMNS)


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, which may be a delete, with structs flattened.

    Pre-images are ignored and the highest commit version is selected. Within a commit, upserts take precedence
    over deletes, and remaining ties go to the greatest data field values, so the result is deterministic.
    """
    candidates = flatten_all_structs(feed.filter(~has_change_type(PREIMAGE)))
    version = [] if COMMIT_VERSION in keys else [COMMIT_VERSION]
    return latest_by_key(
        candidates,
        keys,
        [*version, ~has_change_type(DELETE), *_get_data_fields(candidates, keys)],
    )


def get_field_changes(feed: DataFrame, key: str) -> DataFrame:
    """Return one row per field changed between consecutive states of a key, with old and new values as strings.

    A key has one state per commit. Initial states, deletes, re-inserts after a delete and null keys produce no rows.
    """
    transitions, fields = _build_state_transitions(feed, key, _get_version_span(feed))

    def diff_field(name: str) -> Column:
        old, new = F.col("__before")[name], column(name)
        entry = F.struct(
            F.lit(name).alias("field_name"),
            old.cast("string").alias("old_value"),
            new.cast("string").alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    return (
        transitions.filter(
            ~has_change_type(DELETE) & (F.col("__before")[CHANGE_TYPE] != DELETE)
        )
        .select(
            column(key),
            COMMIT_VERSION,
            COMMIT_TIMESTAMP,
            F.inline(F.array(*map(diff_field, fields))),
        )
        .filter(F.isnotnull("field_name"))
    )


def build_scd2_history(feed: DataFrame, key: str) -> DataFrame:
    """Build a type 2 slowly changing dimension, with one row per interval in which a key's data was unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current record. A delete closes
    an interval without opening a new one, and no-op updates are ignored.
    """
    span = _get_version_span(feed)
    transitions, fields = _build_state_transitions(feed, key, span)
    previous = F.col("__before")
    is_update = ~has_change_type(DELETE) & (previous[CHANGE_TYPE] != DELETE).eqNullSafe(
        True
    )
    changes = transitions.filter(
        ~is_update | any_of(~previous[name].eqNullSafe(column(name)) for name in fields)
    )
    newest_first = changes.drop("__before").withColumn("__age", -F.col(COMMIT_VERSION))
    return (
        with_running_aggregates(
            newest_first,
            [key],
            "__age",
            {"valid_to": running_min(F.col(COMMIT_TIMESTAMP))},
            span=span,
        )
        .filter(~has_change_type(DELETE))
        .select(
            *columns([key, *fields]),
            F.col(COMMIT_TIMESTAMP).alias("valid_from"),
            "valid_to"
        )
    )


def join_as_of(
    rows: DataFrame,
    feed: DataFrame,
    key: str,
    time_col: str,
    slot: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Add ``state`` to ``rows``: the key's latest flattened change as of ``time_col``, or null.

    Rows and changes are unioned into one timeline per key, and each row takes the last change at or before it. This
    avoids a range join. Hot keys are split across tasks in time buckets of width ``slot``. Null keys never match.

    Bucketing takes several shuffles, so this call eagerly counts the keys to detect skew. Changes for non-hot keys
    are shuffled once by key, and that partitioning is reused for both per-commit deduplication and the window.
    """
    is_hot = _is_hot_key(rows.select(column(key)).union(feed.select(column(key))), key)
    hot_joined = _join_as_of_by_window(
        rows.filter(is_hot), feed.filter(is_hot), key, time_col, slot
    )
    other_rows, other_changes = (
        side.filter(~is_hot).repartition(column(key)) for side in (rows, feed)
    )
    return hot_joined.unionByName(
        _join_as_of_by_window(other_rows, other_changes, key, time_col, slot=None)
    )


def replay_row_counts(
    feed: DataFrame, cutoffs: Mapping[str, datetime | None]
) -> DataFrame:
    """Replay a keyless table's feed and return each distinct flattened row with its count as of each of ``cutoffs``.

    ``None`` means the end of the feed. Each commit first decrements the count for every delete and pre-image, stopping
    at zero, and then increments it for every other change. The count is therefore the net sum of all changes plus the
    largest deficit of the running sum, which accounts for removals that matched no row.
    """
    flattened = flatten_all_structs(feed)
    is_removal = has_change_type(DELETE, PREIMAGE)
    content = F.struct(*columns(_get_data_fields(flattened, []))).alias("content")
    commits = flattened.groupBy(content, COMMIT_VERSION, COMMIT_TIMESTAMP).agg(
        F.count_if(is_removal).alias("removed"),
        F.sum(F.when(is_removal, -1).otherwise(1)).alias("net"),
    )
    aggregates = {"before": running_sum(F.col("net"))}
    commits = with_running_aggregates(
        commits, ["content"], COMMIT_VERSION, aggregates, span=_get_version_span(feed)
    )

    def count_as_of(cutoff: datetime | None) -> Column:
        in_range = (
            F.lit(True) if cutoff is None else F.col(COMMIT_TIMESTAMP) <= as_utc(cutoff)
        )
        min_running_sum = F.min(F.when(in_range, F.col("before") - F.col("removed")))
        return F.zeroifnull(F.sum(F.when(in_range, F.col("net")))) - F.least(
            min_running_sum, F.lit(0)
        )

    row_counts = commits.groupBy("content").agg(
        *(count_as_of(cutoff).alias(name) for name, cutoff in cutoffs.items())
    )
    return row_counts.select("content.*", *cutoffs)


def _is_hot_key(keys: DataFrame, key: str) -> Column:
    """Return a predicate matching null keys and the most frequent ``keys``. Others have at most ``BLOCK_SIZE`` rows.

    If there are too many keys above that size to list, every key is treated as hot.
    """
    counts = (
        keys.filter(column(key).isNotNull()).groupBy(column(key).alias("key")).count()
    )
    hot_keys = (
        counts.filter(F.col("count") >= _LEAST_HOT_ROWS)
        .orderBy(F.desc("count"))
        .take(_MOST_HOT_KEYS)
    )
    if len(hot_keys) == _MOST_HOT_KEYS and hot_keys[-1]["count"] > BLOCK_SIZE:
        return F.lit(True)
    return column(key).isNull() | column(key).isin(
        [F.lit(row["key"]) for row in hot_keys]
    )


def _join_as_of_by_window(
    rows: DataFrame, feed: DataFrame, key: str, time_col: str, slot: timedelta | None
) -> DataFrame:
    """Compute :func:`join_as_of` with a window. If ``slot`` is ``None``, each key's timeline is a single block."""
    states = get_latest_changes(
        feed.filter(column(key).isNotNull()), [key, COMMIT_VERSION]
    )
    state = F.struct(
        COMMIT_VERSION, CHANGE_TYPE, *columns(_get_data_fields(states, [key]))
    ).alias("__change")
    changes = states.select(
        column(key), (2 * F.unix_micros(COMMIT_TIMESTAMP)).alias("__place"), state
    )
    probe_rows = rows.withColumn("__place", 2 * F.unix_micros(column(time_col)) + 1)
    timeline = probe_rows.unionByName(changes, allowMissingColumns=True)
    options = {"span": 0} if slot is None else {"block_size": 2 * to_micros(slot)}
    filled = with_running_aggregates(
        timeline, [key], "__place", {"state": running_max(F.col("__change"))}, **options
    )
    return filled.filter(F.isnull("__change")).drop("__place", "__change")


def _build_state_transitions(
    feed: DataFrame, key: str, span: int
) -> tuple[DataFrame, list[str]]:
    """Return each non-null key's state per commit, with the previous state as ``__before``, and the data fields."""
    states = get_latest_changes(
        feed.filter(column(key).isNotNull()), [key, COMMIT_VERSION]
    )
    fields = _get_data_fields(states, [key])
    state = F.struct(COMMIT_VERSION, CHANGE_TYPE, *columns(fields))
    return (
        with_running_aggregates(
            states, [key], COMMIT_VERSION, {"__before": running_max(state)}, span=span
        ),
        fields,
    )


def _get_version_span(feed: DataFrame) -> int:
    """Return the maximum minus the minimum commit version, which bounds the number of states per key."""
    return feed.agg(F.max(COMMIT_VERSION) - F.min(COMMIT_VERSION)).first()[0] or 0


def _get_data_fields(changes: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in changes.columns if name not in (*keys, *FEED_COLUMNS)]
