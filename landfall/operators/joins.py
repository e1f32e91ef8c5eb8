"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.names import column

ROWS_PER_SALT_BUCKET = 256


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``facts``, which may have hot keys, to a ``dimension`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts the dimension if its runtime size is small, and otherwise splits
    skewed partitions of ``facts`` across tasks. It does not split a join that shares its shuffle with an upstream
    or downstream aggregation on the same key. Joining on computed copies of the keys keeps the shuffles separate.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match.
        condition: an additional join predicate, applied along with key equality.
    """
    key_aliases = {name: f"__lookup_key_{i}" for i, name in enumerate(on)}
    rekeyed = dimension.withColumns(
        {alias: skew_join_key(column(name)) for name, alias in key_aliases.items()}
    ).drop(*on)
    join_conditions = [
        skew_join_key(column(name)) == F.col(alias)
        for name, alias in key_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return facts.join(rekeyed, join_conditions, how).drop(*key_aliases.values())


def skew_join_key(key: Column) -> Column:
    """Return a computed copy of a join key so the join gets its own shuffles; see :func:`lookup_join`."""
    return F.greatest(key, key)


def salted_join(
    left: DataFrame, right: DataFrame, on: str, group_size: str, item: str
) -> DataFrame:
    """Inner join with salted keys, for when both sides may have many rows per key.

    A many-to-many join has small inputs and a large output, so AQE does not detect the skew. Each key group of
    ``right`` is therefore hashed on its ``item`` column into salt buckets of about ``ROWS_PER_SALT_BUCKET`` rows
    that are spread across tasks, and neither side is broadcast. On both sides, the ``group_size`` column must hold
    the key's row count in ``right``.
    """
    num_buckets = F.ceil(F.col(group_size) / ROWS_PER_SALT_BUCKET)
    replicated_left = left.withColumn(
        "__slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_right = right.withColumn(
        "__slice", F.pmod(F.xxhash64(item), num_buckets)
    ).hint("merge")
    return (
        replicated_left.drop(group_size)
        .join(salted_right.drop(group_size), [on, "__slice"])
        .drop("__slice")
    )
