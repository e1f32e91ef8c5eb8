"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.sources.storage import materialize, materialize_and_measure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 48
_NUMBERS_PER_ROW = 1 << 12


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols`` from the rows with a non-null ID."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *extra_cols
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` of ``num_folds`` deterministic folds, e.g. for a holdout set."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def deterministic_rand(seed: int, *keys: Column | str) -> Column:
    """Return a number in [0, 1) that depends only on ``seed`` and ``keys``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, seed: int, total: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` of ``total`` rows by ``key``. Rows are prefiltered in the scan, before the sort."""
    random_value = deterministic_rand(seed, key)
    fraction = (1.2 * max_rows + 100) / max(df.count() if total is None else total, 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)


def materialize_for_join(
    df: DataFrame, purpose: str, payload_bytes: Column | None = None
) -> DataFrame:
    """Materialize a narrow DataFrame for joining to the texts, with a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts. Above ``MAX_BROADCAST_BYTES``, a shuffle join gives the same result.
    ``payload_bytes`` is the size of a row's variable-length columns, if any.
    """
    row_bytes = F.lit(_BYTES_PER_ROW) + (0 if payload_bytes is None else payload_bytes)
    materialized, metrics = materialize_and_measure(
        df, purpose, F.zeroifnull(F.sum(row_bytes)).alias("bytes")
    )
    return (
        F.broadcast(materialized)
        if metrics["bytes"] <= MAX_BROADCAST_BYTES
        else materialized
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded``, preserving all columns."""
    ids = materialize_for_join(excluded.select("doc_id"), "unwanted-ids")
    return docs.filter(F.isnotnull("doc_id")).join(
        ids, docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def explode_range(
    rows: DataFrame, first: Column, count: Column, name: str
) -> DataFrame:
    """Explode each row into ``count`` (at least 1) rows numbered from ``first``. Long ranges are split across tasks."""
    last = (first + count - 1).cast("long")
    chunks = rows.withColumn(
        "__from",
        F.explode(F.sequence(first.cast("long"), last, F.lit(_NUMBERS_PER_ROW))),
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = F.sequence(
        "__from", F.least(last, F.col("__from") + _NUMBERS_PER_ROW - 1)
    )
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn(name, F.explode(numbers))
        .drop("__from")
    )


def with_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add ``sums`` as exclusive prefix sums in ``order``, grouped by zero or more non-null ``keys``.

    Range partitioning splits hot keys, and the window over a whole key only processes one subtotal per
    partition. ``df`` is read twice, once to sample the range boundaries, so it should be cheap to compute.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "__range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    group_keys = [*keys, "__range"]
    preceding_ranges = (
        Window.partitionBy(*keys)
        .orderBy("__range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    subtotals = partitioned.groupBy(*group_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    range_offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name) for name in sums)
    )
    local_sums = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    }
    return (
        partitioned.join(
            subtotals.select(*group_keys, range_offsets.alias("__carried")), group_keys
        )
        .withColumns(
            {
                name: F.col("__carried")[name] + value
                for name, value in local_sums.items()
            }
        )
        .select(*df.columns, *sums)
    )
