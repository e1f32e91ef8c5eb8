"""Trigram similarity self-join that uses MinHash LSH to avoid an all-pairs comparison.

1. Deduplicate the texts, so each distinct text is hashed and compared only once.
2. Use MinHash banding to assign likely matches to the same buckets.
3. Split large buckets, such as those caused by a common address, by their texts' rarest trigrams.
4. Generate candidate pairs within each bucket and prefilter them by fingerprint.
5. Verify candidates by exact Jaccard similarity, then expand text pairs to ID pairs.

No bucket is capped or skipped. Only step 2 can produce false negatives.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.expressions import with_pushdown_barrier
from landfall.functions.minhash import Banding, may_be_similar, trigram_sketch
from landfall.functions.text import jaccard
from landfall.operators.joins import lookup_join, salted_join
from landfall.sources.storage import materialize, materialize_and_measure

MISS_RATE = 0.01

# Above roughly this size, splitting a bucket is cheaper than comparing its fingerprints pairwise.
LARGE_BUCKET_THRESHOLD = 2500

_SIDES = ("left", "right")


def find_similar_pairs(
    df: DataFrame,
    threshold: float,
    miss_rate: float = MISS_RATE,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find the pairs of rows whose trigram Jaccard similarity is at least ``threshold``.

    ``df`` must have a unique ``id`` column and a ``text`` column. Returns ``left_id``, ``right_id`` and the exact
    ``similarity``, with ``left_id < right_id``. The false negative rate is ``miss_rate`` at the threshold, much
    lower for more similar pairs, and zero for identical texts.
    """
    df, metrics = materialize_and_measure(
        df.filter(F.length("text") >= 3), "texts", F.count("*").alias("rows")
    )
    sketch = trigram_sketch(
        F.col("text"), Banding.choose(metrics["rows"], threshold, miss_rate)
    )
    text_counts = df.groupBy("text").agg(F.count("*").alias("copies"))
    # The generated IDs only need to be unique. They are materialized before use so that they stay stable.
    with_ids = text_counts.withColumn("sketch", sketch).withColumn(
        "text_id", F.monotonically_increasing_id()
    )
    texts = materialize(with_ids, "distinct-texts")

    # Most entries are in singleton buckets, so drop those before joining the fingerprints.
    entries = _drop_singleton_buckets(
        texts.select("text_id", F.explode("sketch.buckets").alias("bucket"))
    )
    entries = entries.join(texts.select("text_id", "sketch.fingerprint"), "text_id")
    buckets, metrics = materialize_and_measure(
        entries, "buckets", F.max("size").alias("largest")
    )
    if (metrics["largest"] or 0) > large_bucket_threshold:
        is_large = F.col("size") > large_bucket_threshold
        sub_buckets = _drop_singleton_buckets(
            _split_by_rare_trigrams(buckets.filter(is_large), texts, threshold)
        )
        buckets = buckets.filter(~is_large).unionByName(
            materialize(sub_buckets, "split-buckets")
        )

    return _expand_to_id_pairs(
        _verify_candidate_pairs(
            _generate_candidate_pairs(buckets, threshold), texts, threshold
        ),
        texts,
        df,
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket ``size`` to the remaining entries."""
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return lookup_join(entries, bucket_sizes, ["bucket"], "inner")


def _split_by_rare_trigrams(
    entries: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Assign each entry to one sub-bucket for each of its text's rarest trigrams (prefix filtering).

    Matching texts share at least a ``threshold`` fraction of their trigrams. With trigrams sorted rarest first,
    the rarest shared one is within the first ``1 - threshold`` fraction, plus one, of both texts, so no pair
    is lost (Chaudhuri et al., 2006).
    """
    trigrams = _filter_by_text_ids(texts, entries.select("text_id")).select(
        "text_id", F.explode("sketch.trigrams").alias("gram")
    )
    trigrams = materialize(trigrams, "trigrams")
    text_window = Window.partitionBy("text_id")
    trigram_count = F.count("*").over(text_window)
    min_overlap = F.ceil(trigram_count * threshold - 1e-9)
    rare_trigrams = (
        lookup_join(trigrams, trigrams.groupBy("gram").count(), ["gram"], "inner")
        .withColumn(
            "is_rare",
            F.row_number().over(text_window.orderBy("count", "gram"))
            <= trigram_count - min_overlap + 1,
        )
        .filter("is_rare")
    )
    sub_bucket = F.xxhash64("bucket", "gram").alias("bucket")
    return entries.join(rare_trigrams, "text_id").select(
        "text_id", "fingerprint", sub_bucket
    )


def _generate_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    left, right = (
        buckets.withColumnsRenamed({"text_id": f"{side}_text", "fingerprint": side})
        for side in _SIDES
    )
    return (
        salted_join(left, right, on="bucket", group_size="size", item="right_text")
        .filter(
            (F.col("left_text") < F.col("right_text"))
            & may_be_similar(F.col("left"), F.col("right"), threshold)
        )
        .select("left_text", "right_text")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    pairs = materialize(candidates, "candidates")
    candidate_texts = _filter_by_text_ids(
        texts, pairs.select(F.explode(F.array("left_text", "right_text")))
    )
    text_lookup = candidate_texts.select("text_id", "text", "copies", "sketch.trigrams")
    for side in _SIDES:
        join_key = f"{side}_text"
        pairs = lookup_join(
            pairs,
            text_lookup.toDF(join_key, side, f"{side}_copies", f"{side}_grams"),
            [join_key],
            "inner",
        )
    similarity = with_pushdown_barrier(
        jaccard(F.col("left_grams"), F.col("right_grams"))
    ).alias("similarity")
    return pairs.select(*_SIDES, "left_copies", "right_copies", similarity).filter(
        F.col("similarity") >= threshold
    )


def _filter_by_text_ids(texts: DataFrame, text_ids: DataFrame) -> DataFrame:
    return texts.join(text_ids.toDF("text_id").distinct(), "text_id", "left_semi")


def _expand_to_id_pairs(
    text_pairs: DataFrame, texts: DataFrame, df: DataFrame
) -> DataFrame:
    duplicate_texts = texts.select("text", "copies").filter("copies > 1")
    pairs = text_pairs.union(
        duplicate_texts.select("text", "text", "copies", "copies", F.lit(1.0))
    )
    id_lookup = lookup_join(df, duplicate_texts, ["text"]).select(
        "text", F.coalesce("copies", F.lit(1)), "id"
    )
    for side in _SIDES:
        count_column = f"{side}_copies"
        id_column = f"{side}_id"
        pairs = salted_join(
            pairs,
            id_lookup.toDF(side, count_column, id_column),
            on=side,
            group_size=count_column,
            item=id_column,
        )
    return pairs.filter(
        (F.col("left") != F.col("right")) | (F.col("left_id") < F.col("right_id"))
    ).select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        "similarity",
    )
