"""Deduplicate rows by key.

Each task pre-aggregates its rows before the shuffle, so a hot key does not produce a skewed
partition. Null keys form one group.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import column, columns
from landfall.operators.flatten import get_complex_fields


def drop_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep an arbitrary row per key in a batch or stream. Use when rows with the same key are exact duplicates."""
    return (
        _deduplicate_arrow_batches(df, keys) if df.isStreaming else df
    ).dropDuplicates(list(keys))


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key. Nulls sort lowest.

    Ties are broken by the greatest remaining columns in schema order, so the result does not depend on row order
    or task retries. Those columns must therefore be orderable, which excludes maps.
    """
    order_names = [expr for expr in order_by if isinstance(expr, str)]
    order_columns = [
        column(expr) if isinstance(expr, str) else expr.alias(f"__rank_{i}")
        for i, expr in enumerate(order_by)
    ]
    tie_breakers = columns(
        name for name in df.columns if name not in (*keys, *order_names)
    )
    latest = df.groupBy(*columns(keys)).agg(
        F.max(F.struct(*order_columns, *tie_breakers)).alias("__winner")
    )
    return latest.select(
        [
            column(name) if name in keys else F.col("__winner")[name].alias(name)
            for name in df.columns
        ]
    )


def _deduplicate_arrow_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch by key. Otherwise Spark shuffles every duplicate to the key's stateful task."""
    if get_complex_fields(stream).keys() & keys:
        return stream
    # Rename columns to their positions because mapInArrow does not support names with dots.
    renamed = stream.toDF(*map(str, range(len(stream.columns))))
    key_columns = [str(stream.columns.index(key)) for key in keys]

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return renamed.mapInArrow(keep_first_per_key, renamed.schema).toDF(*stream.columns)
