"""Split parsed records into valid and quarantined DataFrames."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import columns

CORRUPT_RECORD = "_corrupt_record"


class ValidationSplit(NamedTuple):
    """The valid and quarantined records of a parsed batch. Each record is in exactly one of the two."""

    verified: DataFrame
    quarantined: DataFrame


def split_valid(parsed: DataFrame, keep: Sequence[str] = ()) -> ValidationSplit:
    """Split ``parsed`` into valid and quarantined rows based on its ``_corrupt_record`` column.

    That column is dropped from valid rows. Quarantined rows contain only the ``keep`` columns and the raw record.
    Persist ``parsed`` before using both outputs: this avoids parsing twice, and Spark disallows queries on raw
    files that reference only the corrupt record column.
    """
    if CORRUPT_RECORD not in parsed.columns:
        # Schema inference adds this column only if at least one record is corrupt.
        parsed = parsed.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    is_valid = F.isnull(CORRUPT_RECORD)
    return ValidationSplit(
        verified=parsed.filter(is_valid).drop(CORRUPT_RECORD),
        quarantined=parsed.filter(~is_valid).select(*columns(keep), CORRUPT_RECORD),
    )
