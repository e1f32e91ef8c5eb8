"""Jobs that store nested data as flat tables."""

import re
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import find_name_collisions, column, quote
from landfall.operators.flatten import (
    KEY_SEPARATOR,
    MAX_MAP_KEYS,
    flatten_maps,
    collect_keys,
)
from landfall.operators.nesting import split_into_tables
from landfall.session import persisted, run_concurrently, repartition_small_scan
from landfall.sources.storage import write_and_reread

_KEY_REPORT_SCHEMA = pa.schema(
    {
        "column_name": "string",
        "column_position": "int32",
        "collides": "bool",
        "rows": "int64",
        "filled": "int64",
    }
)


def write_child_tables(
    df: DataFrame,
    keys: Sequence[str],
    name: str,
    output_dir: str,
    inherited: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Write the tables from :func:`split_into_tables` under ``output_dir``, and return them as read back."""
    tables = split_into_tables(df, keys, name, inherited)

    def write_table(table: str) -> DataFrame:
        subdir = re.sub(r"\W+", "_", table).strip("_")
        return write_and_reread(
            tables[table], f"{output_dir}/{list(tables).index(table)}_{subdir}"
        )

    with persisted(df):
        return dict(
            zip(
                tables,
                run_concurrently(df.sparkSession, write_table, tables),
                strict=True,
            )
        )


def pivot_map_to_table(
    df: DataFrame,
    id_column: str,
    map_column: str,
    output_dir: str,
    max_keys: int = MAX_MAP_KEYS,
) -> DataFrame:
    """Pivot a map with arbitrary string keys into the table ``output_dir/wide``, and return a per-key report.

    Keys that differ only in case collide as column names, so their entries go to ``output_dir/colliding``, one
    per row. The report has each key's ``column_name``, its ``column_position`` unless it ``collides``, the number of
    ``rows`` containing the key, and its non-null count (``filled``), computed by reading the wide table back.

    Raises:
        TooManyKeysError: before anything is written, if there are more than ``max_keys`` keys.
    """
    spark = df.sparkSession
    source = df.select(column(id_column), column(map_column))
    entries = source.select(
        column(id_column), F.explode(column(map_column)).alias("map_key", "map_value")
    )
    key_counts = sorted(
        collect_keys(
            entries.groupBy("map_key").agg(F.count("*"), F.count("map_value")), max_keys
        )
    )
    keys = [row.map_key for row in key_counts]
    collisions = find_name_collisions(keys)

    tables = {
        "wide": flatten_maps(
            repartition_small_scan(source),
            map_column,
            keys=[key for key in keys if key not in collisions],
        ),
        "colliding": entries.filter(F.col("map_key").isin(*collisions)),
    }
    run_concurrently(
        spark,
        lambda table: tables[table].write.parquet(f"{output_dir}/{table}"),
        tables,
    )

    written_counts = _count_non_nulls(spark.read.parquet(f"{output_dir}/wide"))
    positions = {name: index for index, name in enumerate(written_counts)}
    report = []
    for key, total, non_null in key_counts:
        name = map_column + KEY_SEPARATOR + key
        stats = (
            (None, True, total, non_null)
            if key in collisions
            else (positions[name], False, total, written_counts[name])
        )
        report.append(dict(zip(_KEY_REPORT_SCHEMA.names, (name, *stats), strict=True)))
    return spark.createDataFrame(pa.Table.from_pylist(report, _KEY_REPORT_SCHEMA))


def _count_non_nulls(df: DataFrame) -> dict[str, int]:
    """Return the number of non-null values in each column."""
    counts = df.selectExpr(*(f"count({quote(name)})" for name in df.columns)).first()
    return dict(zip(df.columns, counts, strict=True))
