"""Detect file deliveries that are anomalous for their sender, before they are merged.

Baselines are fitted per sender with each file weighted equally, so that a single very large or corrupt file does
not dominate them. Each signal is a z-score, the number of standard deviations between a file and its baseline:

* size: the document length on a logarithmic scale, whether too small or too large;
* timing: the circular distance from the sender's mean time of day, so that 23:00 is one hour from 0:00;
* lateness: the delay between the ``yyyy-MM-dd`` date in the file path, if present, and the file's arrival;
* rejects: the excess of rejected records over the number expected from the sender's rate and the record count.
"""

import math
from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.expressions import first_matching_label
from landfall.functions.times import to_micros
from landfall.operators.joins import lookup_join
from landfall.operators.xml_records import CONTENT
from landfall.reports.deliveries import describe_files
from landfall.sources.storage import materialize, write_and_reread
from landfall.sources.xsd import Xsd

THRESHOLD = 3.5
MIN_HISTORY = 5

# Baseline lower bounds. Even a sender with zero variance is allowed a spread of 25% in size, 30 minutes in time
# of day and 6 hours in lateness, and a reject rate of 1%.
_MIN_SIZE_SPREAD = math.log(1.25)
_MIN_CLOCK_SPREAD = math.tau / 48
_MIN_DELAY_SPREAD = 0.25
_MIN_REJECT_RATE = 0.01


def fit_and_score(files: DataFrame, xsd: Xsd, baseline_path: str) -> DataFrame:
    """Fit per-sender baselines on ``files``, write them to ``baseline_path``, and score the same files."""
    features = materialize(_extract_file_features(files, xsd), "delivery-facts")
    return _score_features(
        features,
        write_and_reread(_compute_baselines(features), baseline_path),
        THRESHOLD,
    )


def score_deliveries(
    files: DataFrame, xsd: Xsd, baseline_path: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score new ``files`` against the baselines that :func:`fit_and_score` wrote to ``baseline_path``.

    Each file gets four scores, with their maximum as ``anomaly_score``. At or above ``threshold``, ``is_anomaly`` is
    true and ``main_signal`` names the highest-scoring signal. Senders with fewer than ``MIN_HISTORY`` historical
    files fall back to the global baseline. Files with a null sender are grouped as a single sender.
    """
    return _score_features(
        _extract_file_features(files, xsd),
        files.sparkSession.read.parquet(baseline_path),
        threshold,
    )


def _score_features(
    features: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    scores = {
        "size": F.abs(F.col("log_size") - F.col("usual_log_size"))
        / F.col("log_size_spread"),
        "timing": F.acos(F.cos(F.col("clock_angle") - F.col("usual_clock_angle")))
        / F.col("clock_spread"),
        "lateness": F.greatest(
            (F.col("delay") - F.col("usual_delay")) / F.col("delay_spread"), F.lit(0.0)
        ),
        "rejects": _reject_rate_score(
            F.col("quarantined_records"), F.col("records"), F.col("usual_reject_rate")
        ),
    }
    scores = {name: F.round(score, 4) for name, score in scores.items()}
    max_score = F.greatest(*scores.values())
    is_anomaly = max_score >= threshold
    main_signal = first_matching_label(
        **{name: score == max_score for name, score in scores.items()}
    )
    return _with_baselines(features, baselines).select(
        "file_id",
        "sender",
        "landed_at",
        "size_bytes",
        "records",
        "quarantined_records",
        *(score.alias(f"{name}_score") for name, score in scores.items()),
        max_score.alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, main_signal).alias("main_signal"),
    )


def _with_baselines(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Join each file to its sender's baseline, filling missing values from the global baseline."""
    fallback = baselines.filter(F.isnull("group")).drop("group").first()
    joined = lookup_join(
        features, baselines.filter(F.col("sender_files") >= MIN_HISTORY), ["group"]
    )
    return (
        joined.fillna({k: v for k, v in fallback.asDict().items() if v is not None})
        if fallback
        else joined
    )


def _extract_file_features(files: DataFrame, xsd: Xsd) -> DataFrame:
    size_bytes = F.zeroifnull(F.octet_length(CONTENT)).cast("bigint")
    landed_epoch_days = F.unix_micros("landed_at") / to_micros(timedelta(days=1))
    path_date = F.regexp_substr("file_path", F.lit(r"\d{4}-\d\d-\d\d")).try_cast("date")
    return describe_files(
        files,
        xsd,
        "sender",
        "landed_at",
        F.struct("sender").alias("group"),
        (landed_epoch_days % 1 * math.tau).alias("clock_angle"),
        (landed_epoch_days - F.unix_date(path_date)).alias("delay"),
        size_bytes.alias("size_bytes"),
        F.log1p(size_bytes).alias("log_size"),
    )


def _compute_baselines(features: DataFrame) -> DataFrame:
    """Compute one baseline row per sender, plus a global baseline with a null ``group``.

    If a sender delivers throughout the day, its circular standard deviation is so large that no time is anomalous.
    """
    mean_sin = F.avg(F.sin("clock_angle"))
    mean_cos = F.avg(F.cos("clock_angle"))
    circular_stddev = F.sqrt(
        2 * F.abs(F.log(F.greatest(F.hypot(mean_sin, mean_cos), F.lit(1e-9))))
    )
    reject_rate = F.avg(F.try_divide("quarantined_records", "records"))
    return features.rollup("group").agg(
        F.count("*").alias("sender_files"),
        *_median_and_spread("log_size", (0.25, 0.75), _MIN_SIZE_SPREAD),
        # Delays are right-skewed, so estimate their spread from the upper tail.
        *_median_and_spread("delay", (0.5, 0.95), _MIN_DELAY_SPREAD),
        F.atan2(mean_sin, mean_cos).alias("usual_clock_angle"),
        F.greatest(circular_stddev, F.lit(_MIN_CLOCK_SPREAD)).alias("clock_spread"),
        F.greatest(reject_rate, F.lit(_MIN_REJECT_RATE)).alias("usual_reject_rate"),
    )


def _median_and_spread(
    column_name: str, probabilities: tuple[float, float], min_spread: float
) -> list[Column]:
    """Estimate the median and, assuming normality, the standard deviation from the quantiles at ``probabilities``."""
    quantiles = F.percentile_approx(column_name, [0.5, *probabilities])
    z_low, z_high = map(NormalDist().inv_cdf, probabilities)
    spread = F.greatest(
        (quantiles[2] - quantiles[1]) / (z_high - z_low), F.lit(min_spread)
    )
    return [
        quantiles[0].alias(f"usual_{column_name}"),
        spread.alias(f"{column_name}_spread"),
    ]


def _reject_rate_score(
    rejected: Column, total: Column, baseline_rate: Column
) -> Column:
    """Score excess rejects as the square root of the binomial deviance, close to a z-score even for small files."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)

    expected = total * baseline_rate
    deviance = 2 * (
        deviance_term(rejected, expected)
        + deviance_term(total - rejected, total - expected)
    )
    return F.when(
        rejected > expected, F.sqrt(F.greatest(deviance, F.lit(0.0)))
    ).otherwise(0.0)
