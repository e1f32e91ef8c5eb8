"""Train a duplicate-customer classifier on pairs labeled by data stewards.

Each feature is the similarity of two customers in one field. Features are symmetric, so the order of a pair does
not affect its score, and logistic regression keeps the weights interpretable for the stewards.
"""

import json
import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, DATA_FIELDS, PARTITION_DATE
from landfall.functions.names import column
from landfall.functions.text import (
    jaccard,
    phone_digits,
    normalize_whitespace,
    trigrams,
)
from landfall.functions.times import as_utc
from landfall.operators.joins import lookup_join
from landfall.session import repartition_small_scan
from landfall.sources import storage

_log = logging.getLogger(__name__)

# These fields vary in spelling and use fuzzy matching; the others use exact matching.
_FUZZY_MATCH_FIELDS = ("CompanyName", "ContactName", "FullAddress.Address")


def run(
    pairs: DataFrame, processed: DataFrame, train_cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the labeled pairs queued before ``train_cutoff`` and score all ``pairs``.

    The model is saved to ``output_dir/model``. Its accuracy on the later, held-out pairs is logged
    and saved to ``output_dir/accuracy.json``.
    """
    features = storage.materialize(
        compare_pairs(repartition_small_scan(pairs), processed), "pair-features"
    )
    is_train = F.col("queued_at") < as_utc(train_cutoff)
    model = train(features.filter(is_train))
    model.save(f"{output_dir}/model")

    scored = score(model, features)
    metrics = evaluate_accuracy(scored.filter(~is_train))
    storage.write_text(
        pairs.sparkSession, f"{output_dir}/accuracy.json", json.dumps(metrics)
    )
    _log.info(
        "Duplicate model saved under %s; on later verdicts: %s", output_dir, metrics
    )
    return scored.select("pair_id", "scorable", "score", "predicted_same")


def load_model(output_dir: str) -> LogisticRegressionModel:
    """Load the model saved by :func:`run` to score new pairs."""
    return LogisticRegressionModel.load(f"{output_dir}/model")


def compare_pairs(pairs: DataFrame, processed: DataFrame) -> DataFrame:
    """Add ``scorable`` (both ``left_id`` and ``right_id`` exist) and ``agreement`` (per-field similarities).

    An id with multiple records is represented by its earliest and latest record.
    """
    customer_ids = pairs.select(
        F.explode(F.array("left_id", "right_id")).alias(CUSTOMER_ID)
    ).distinct()
    row = F.struct(
        PARTITION_DATE, *(_normalise_field(name).alias(name) for name in DATA_FIELDS)
    ).alias("row")
    records = lookup_join(processed, customer_ids, [CUSTOMER_ID], "left_semi").select(
        CUSTOMER_ID, row
    )
    profiles = records.groupBy(CUSTOMER_ID).agg(
        F.array_distinct(F.array(F.min("row"), F.max("row")))
    )
    for side in ("left", "right"):
        pairs = lookup_join(pairs, profiles.toDF(f"{side}_id", side), [f"{side}_id"])
    new_columns = {
        "scorable": F.isnotnull("left") & F.isnotnull("right"),
        "agreement": F.array(*map(_field_similarity, DATA_FIELDS)),
    }
    return pairs.withColumns(new_columns).drop("left", "right")


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the scorable pairs that have an ``is_same`` label.

    Two synthetic examples, one matching on every field and one on none, act as a weak prior. They keep the
    fit well defined when there are no labels yet, or only one class.
    """
    labeled = features.filter(F.col("scorable") & F.isnotnull("is_same"))
    label = F.col("id").cast("double")
    prior = features.sparkSession.range(2, numPartitions=1).select(
        label, F.array_repeat(label, len(DATA_FIELDS))
    )
    examples = labeled.select(
        F.col("is_same").cast("double").alias("label"), "agreement"
    ).union(prior)
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    return estimator.fit(examples.withColumn("features", array_to_vector("agreement")))


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Add each pair's match probability and predicted label; both are null if the pair is not scorable."""
    terms = (
        F.col("agreement")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    probability = F.when(
        F.col("scorable"), F.round(1 / (1 + F.exp(-sum(terms, model.intercept))), 6)
    )
    return features.withColumn("score", probability).withColumn(
        "predicted_same", F.col("score") >= 0.5
    )


def evaluate_accuracy(scored: DataFrame) -> dict[str, float | None]:
    """Return the number of labeled pairs with a prediction and the model's accuracy on them."""
    is_correct = (F.col("predicted_same") == F.col("is_same")).cast("int")
    return (
        scored.agg(
            F.count(is_correct).alias("judged_pairs"),
            F.avg(is_correct).alias("accuracy"),
        )
        .first()
        .asDict()
    )


def _normalise_field(name: str) -> Column:
    text = column(name).cast("string")
    return (
        phone_digits(text)
        if name == "Phone"
        else F.nullif(normalize_whitespace(F.lower(text)), F.lit(""))
    )


def _field_similarity(name: str) -> Column:
    """Return a field's maximum similarity (0 to 1) between left and right records, or 0.5 if either side lacks it."""

    def similarity(left: Column, right: Column) -> Column:
        return (
            jaccard(trigrams(left), trigrams(right))
            if name in _FUZZY_MATCH_FIELDS
            else (left == right).cast("double")
        )

    scores = F.transform(
        "left",
        lambda left: F.transform(
            "right", lambda right: similarity(left[name], right[name])
        ),
    )
    return F.coalesce(F.array_max(F.flatten(scores)), F.lit(0.5))
