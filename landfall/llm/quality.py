"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad.

The CRF uses the features of each line and its neighbours. It is trained on a bounded sample of labelled documents,
whose lines inherit the document's label. A document's score is the length-weighted mean of its lines' probabilities
of being good, which is the expected fraction of good text.

Each row is scored only on its text, so duplicate rows get identical results. An empty text counts as one empty line.
Labels other than 0 and 1 are ignored, and conflicting labels resolve to the lower one. With no labels every score is
0.5, which passes the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    split_lines,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    positions_in_segments,
)
from landfall.llm.corpus import (
    bounded_sample,
    deterministic_rand,
    select_texts,
    exclude_doc_ids,
)
from landfall.llm.crf import Crf, fit_crf
from landfall.llm.line_features import (
    NUM_MEASURES,
    iter_feature_blocks,
    build_context_features,
    measure_lines,
    text_sizes_per_line,
)
from landfall.session import repartition_small_scan

THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling limits and hyperparameters for training the CRF.

    Attributes:
        max_documents: maximum number of labelled documents to sample.
        max_lines: maximum number of consecutive lines taken from each sampled document, at a seeded random offset.
        transition_penalty: regularization strength for the transition weights. Inherited labels never change within a
            document, so without a strong penalty the CRF would learn to give all of its lines the same label.
    """

    max_documents: int = 10_000
    max_lines: int = 32
    steps: int = 150
    feature_penalty: float = 1e-3
    transition_penalty: float = 3e-2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained CRF with the mean and scale used to standardise its line features."""

    field: Crf
    centre: np.ndarray
    scale: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``quality`` is 1 (good) or 0 (bad)."""
    min_label = F.min("quality").cast("int").alias("label")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(min_label)
    )
    sampled_labels = bounded_sample(
        valid_labels, "doc_id", config.max_documents, config.seed
    )
    texts = select_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    def measure_sampled_lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines, line_counts = split_lines(batch["text"])
        sample_sizes = np.minimum(line_counts, config.max_lines)
        starts = lengths_to_offsets(line_counts)[:-1] + (
            batch["place"].to_numpy() * (line_counts - sample_sizes + 1)
        ).astype(np.int64)
        line_indices = np.repeat(starts, sample_sizes) + positions_in_segments(
            sample_sizes
        )
        measures = measure_lines(
            lines.take(line_indices),
            text_sizes_per_line(lines, line_counts)[line_indices],
        )
        return batch.append_column(
            "measures", to_list_array(measures.ravel(), sample_sizes * NUM_MEASURES)
        )

    texts_with_rand = texts.withColumn(
        "place", deterministic_rand(config.seed + 1, "doc_id")
    )
    sample = (
        map_chunks(
            texts_with_rand,
            measure_sampled_lines,
            "doc_id long, label int, measures array<float>",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    lengths = pc.list_value_length(sample["measures"]).to_numpy() // NUM_MEASURES
    measures = pc.list_flatten(sample["measures"]).to_numpy().reshape(-1, NUM_MEASURES)
    scaling_data = measures if len(measures) else np.zeros((1, NUM_MEASURES))
    mean = scaling_data.mean(axis=0, dtype=np.float64)
    scale = scaling_data.std(axis=0, dtype=np.float64) + 0.01
    features = build_context_features(measures, lengths, mean, scale)
    line_labels = np.repeat(sample["label"].to_numpy(), lengths)
    penalties = config.feature_penalty, config.transition_penalty
    return QualityModel(
        fit_crf(features, lengths, line_labels, config.steps, penalties), mean, scale
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if score >= 0.5) and per-line probabilities in ``line_scores``."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        lines, line_counts = split_lines(batch["text"])
        line_scores = model.field.marginals(
            iter_feature_blocks(lines, line_counts, model.centre, model.scale),
            line_counts,
        )
        weights = pc.utf8_length(lines).to_numpy() + 1.0
        starts = lengths_to_offsets(line_counts)[:-1]
        scores = np.add.reduceat(line_scores * weights, starts) / np.add.reduceat(
            weights, starts
        )
        return {
            "doc_id": batch["doc_id"],
            "score": scores.clip(0, 1),
            "line_scores": to_list_array(line_scores, line_counts),
        }

    scored = map_chunks(
        repartition_small_scan(select_texts(docs)),
        score_batch,
        "doc_id long, score double, line_scores array<float>",
    )
    return scored.select(
        "doc_id",
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "line_scores",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter out the rows whose ``doc_id`` is classified as low quality, preserving all columns."""
    return exclude_doc_ids(docs, score_quality(docs, model).filter("predicted = 0"))
