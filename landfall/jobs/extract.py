"""Incremental extraction from multiple sources, with watermarks tracked in a shared control table."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.names import column
from landfall.session import run_concurrently
from landfall.sources.control import (
    SOURCE_NAME,
    WATERMARK,
    get_watermark,
    set_watermarks,
)
from landfall.sources.tables import Table


class Source(NamedTuple):
    """A source to extract: its name in the control table, its rows and its timestamp column."""

    name: str
    rows: DataFrame
    time_column: str


def run(
    sources: Sequence[Source],
    targets: Mapping[str, Table],
    control: Table,
    run_time: datetime,
) -> dict[str, int]:
    """Append each source's rows at or after its watermark to its table in ``targets``, and return the row counts.

    A watermark advances to ``run_time`` only after its extract is written, and only if the source had pending rows.
    A failure in one source does not block the others.
    """
    watermarks, pending_counts = control.read(), {}

    def extract_source(source: Source) -> None:
        watermark = get_watermark(watermarks, source.name)
        pending_counts[source.name] = _extract(source, watermark, targets[source.name])

    try:
        run_concurrently(control.spark, extract_source, sources)
    finally:
        set_watermarks(
            control, [name for name, count in pending_counts.items() if count], run_time
        )
    return pending_counts


def build_run_report(
    before: DataFrame, after: DataFrame, pending_counts: Mapping[str, int]
) -> DataFrame:
    """Return each control table row ``after`` a run, with its previous watermark and its source's pending row count."""
    row_number = F.row_number().over(Window.partitionBy(SOURCE_NAME).orderBy(WATERMARK))
    join_key = F.struct(SOURCE_NAME, row_number.alias("place")).alias("identity")
    previous_watermarks = before.select(
        join_key, F.col(WATERMARK).alias("previous_timestamp")
    )
    counts_by_source = F.map_from_arrays(
        F.lit(list(pending_counts)), F.lit(list(pending_counts.values()))
    )
    return (
        after.select("*", join_key)
        .join(previous_watermarks, "identity", "left")
        .withColumn("pending_rows", counts_by_source[F.col(SOURCE_NAME)].cast("bigint"))
        .select(SOURCE_NAME, "previous_timestamp", WATERMARK, "pending_rows")
    )


def summarize_backlog(source: Source, control: DataFrame) -> DataFrame:
    """Return one row with the watermark of ``source`` and the count and time range of its pending rows."""
    watermark = get_watermark(control, source.name)
    event_time = column(source.time_column)
    return source.rows.filter(_is_pending(source, watermark)).agg(
        F.lit(source.name).alias(SOURCE_NAME),
        F.lit(watermark).cast("timestamp").alias("watermark"),
        F.count("*").alias("pending_rows"),
        F.min(event_time).alias("oldest_pending"),
        F.max(event_time).alias("newest_pending"),
    )


def _extract(source: Source, watermark: datetime | None, target: Table) -> int:
    pending = source.rows.filter(_is_pending(source, watermark))
    count = pending.count()
    if count:
        # A run interrupted before advancing the watermark may have already written some of these rows.
        existing = target.read().filter(_is_pending(source, watermark))
        target.append(
            pending
            if existing.isEmpty()
            else pending.to(existing.schema).exceptAll(existing)
        )
    return count


def _is_pending(source: Source, watermark: datetime | None) -> Column:
    return F.lit(True) if watermark is None else column(source.time_column) >= watermark
