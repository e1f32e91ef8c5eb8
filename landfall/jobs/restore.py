"""Point-in-time restore of the raw table, which has no primary key, from its change feed to roll back bad loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, DATA_FIELDS
from landfall.functions.names import columns
from landfall.operators.changes import replay_row_counts
from landfall.operators.nesting import nest_structs
from landfall.sources.storage import materialize
from landfall.sources.tables import Table

_COPIES_PER_ROW = 1 << 12


def run(
    change_feed: DataFrame,
    restore_time: datetime,
    target: Table,
    label: str | None = "restored",
) -> DataFrame:
    """Load the new table ``target`` with the nested raw rows as of ``restore_time``, preserving duplicates.

    Returns each flattened row present at ``restore_time`` or now, with its counts ``copies_then`` and ``copies_now``.
    """
    counts = replay_row_counts(
        change_feed, {"copies_then": restore_time, "copies_now": None}
    )
    counts = materialize(
        counts.filter("copies_then > 0 OR copies_now > 0"), "raw-copies"
    )

    # Explode in two steps to avoid building one huge array for a heavily duplicated row.
    copies = F.col("copies_then")
    chunk_size = F.lit(_COPIES_PER_ROW)
    chunks = counts.filter(copies > 0).withColumn(
        "made", F.explode(F.sequence(F.lit(0), copies - 1, chunk_size))
    )
    rows = chunks.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.least(copies - F.col("made"), chunk_size))),
    )
    target.append(
        nest_structs(rows.select(columns([*DATA_FIELDS, CUSTOMER_ID]))), label
    )
    return counts.select(
        *columns([CUSTOMER_ID, *DATA_FIELDS]), "copies_then", "copies_now"
    )
