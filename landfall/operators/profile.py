"""Column profiling statistics, computed in a single scan per table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from landfall.functions.expressions import element_count
from landfall.functions.names import column
from landfall.operators.flatten import get_complex_fields

_NESTED_PROFILE = (
    "struct<column_name: string, column_position: int, kind: string, null_rows: bigint,"
    " empty_rows: bigint, total_elements: bigint, max_elements: int>"
)


def profile_nested_columns(df: DataFrame) -> DataFrame:
    """Return null, empty and element counts, with one row per top-level struct, array or map column."""

    def profile_column(name: str, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            size_metrics = [F.lit(None)] * 3
        else:
            size = element_count(column(name))
            size_metrics = [
                F.count_if(size == 0),
                F.zeroifnull(F.sum(size)),
                F.max(size),
            ]
        metadata = [
            F.lit(name),
            F.lit(df.columns.index(name)),
            F.lit(data_type.typeName()),
        ]
        return F.struct(
            *metadata, F.count_if(column(name).isNull()), *size_metrics
        ).cast(_NESTED_PROFILE)

    profiles = [
        profile_column(name, data_type)
        for name, data_type in get_complex_fields(df).items()
    ]
    return df.agg(
        F.array(*profiles).cast(f"array<{_NESTED_PROFILE}>").alias("all")
    ).select(F.inline("all"))


def profile_values(df: DataFrame) -> DataFrame:
    """Return null, blank and exact distinct counts, min/max length and mode for each column of a flat table.

    Values are cast to strings. Counts are partially aggregated before the shuffle, so neither constant nor
    high-cardinality columns cause skew. Ties for the mode resolve to the lowest value.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*(column(name).cast("string") for name in df.columns)))
    )
    value_counts = (
        unpivoted.toDF("place", "value")
        .groupBy("place", "value")
        .agg(F.count("*").alias("rows"))
    )
    column_positions = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").alias("place")
    )

    value, row_count = F.col("value"), F.col("rows")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-row_count).alias("minus_rows"), value))
    )
    metrics = {
        "null_rows": F.zeroifnull(F.sum(F.when(value.isNull(), row_count))),
        "blank_rows": F.zeroifnull(F.sum(F.when(F.trim(value) == "", row_count))),
        "distinct_values": F.count(value),
        "min_length": F.min(F.length(value)),
        "max_length": F.max(F.length(value)),
        "top_value": most_frequent["value"],
        "top_rows": -most_frequent["minus_rows"],
    }
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy("place")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(F.lit(df.columns)[F.col("place")].alias("column_name"), *metrics)
    )
