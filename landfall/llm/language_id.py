"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample. At inference it labels every byte of every text in batches of windows, and
a document's probabilities are the mean over its bytes.

Predictions depend only on the text, so duplicate rows get identical results. A text with no letters is ``und`` with
score 0, as is every text if there was no training data. Ties are broken alphabetically by language name.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.adam import minimise
from landfall.llm.batches import (
    to_utf8_bytes,
    map_chunks,
    lengths_to_offsets,
    positions_in_segments,
)
from landfall.llm.corpus import deterministic_rand, select_texts
from landfall.llm.gru import PAD, ByteGru
from landfall.operators.joins import lookup_join
from landfall.session import repartition_small_scan
from landfall.sources.storage import materialize_and_measure

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WINDOW_BATCH_SIZE = 640


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Sampling limits and network hyperparameters.

    Attributes:
        max_documents: the maximum sample size, split equally across languages.
        excerpt_chars: the maximum length of the excerpt taken from each sampled text, at a seeded random offset.
        window: the network's input length in bytes, for both training and inference.
        units: the hidden state size per direction. Larger values cost more per byte but are needed for many languages.
    """

    max_documents: int = 8000
    excerpt_chars: int = 1024
    window: int = 64
    units: int = 16
    steps: int = 200
    batch_windows: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language for each of its labels."""

    languages: tuple[str, ...]
    network: ByteGru
    window: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return (text, language) probabilities averaged over each text's bytes. Empty texts get zeros."""
        data, lengths = to_utf8_bytes(pc.ascii_lower(texts))
        window_counts = np.maximum(-(-lengths // self.window), 1)
        remaining_bytes = (
            np.repeat(lengths, window_counts)
            - positions_in_segments(window_counts) * self.window
        )
        windows = np.full((len(remaining_bytes), self.window), PAD, np.int16)
        windows[np.arange(self.window) < remaining_bytes[:, None]] = data
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        sums = np.concatenate(
            [
                self.network.probabilities(batch.T.copy()).sum(axis=0).T
                for batch in batches
            ]
        )
        return (
            np.add.reduceat(
                sums, lengths_to_offsets(window_counts)[:-1], dtype=np.float64
            )
            / np.maximum(lengths, 1)[:, None]
        )


def train_language_model(
    labelled_docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``. ``doc_id`` is used only for sampling."""
    sample = _sample_excerpts(labelled_docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = ByteGru.random(config.units, len(languages), rng)
    if len(languages) > 1:
        data, lengths = to_utf8_bytes(pc.ascii_lower(sample["text"].combine_chunks()))
        offsets = lengths_to_offsets(lengths)
        sampling_probs = lengths / np.bincount(labels, lengths)[labels] / len(languages)

        def compute_gradients() -> ByteGru:
            rows = rng.choice(len(labels), config.batch_windows, p=sampling_probs)
            # Truncate some windows to simulate short texts.
            sizes = np.minimum(
                lengths[rows],
                rng.integers(4, 4 * config.window, len(rows)).clip(0, config.window),
            )
            positions = np.arange(config.window)[:, None]
            byte_indices = (
                offsets[rows] + rng.integers(0, lengths[rows] - sizes + 1) + positions
            )
            windows = np.where(
                positions < sizes, data.take(byte_indices, mode="clip"), np.int16(PAD)
            )
            return network.gradients(windows, labels[rows])

        minimise(network, compute_gradients, config.steps, config.rate)
    return LanguageModel(tuple(languages), network, config.window)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict languages in a single pass, returning ``doc_id``, ``lang_pred`` and its probability ``score``."""
    if not model.languages:
        return select_texts(docs).select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )

    def predict(batch: pa.RecordBatch) -> dict:
        probabilities = model.probabilities(batch["text"])
        predictions = pa.array(model.languages).take(probabilities.argmax(axis=1))
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": pc.if_else(batch["has_letter"], predictions, UNDETERMINED),
            "score": pc.if_else(
                batch["has_letter"], probabilities.max(axis=1).clip(0, 1), 0.0
            ),
        }

    texts = repartition_small_scan(select_texts(docs)).withColumn(
        "has_letter", F.col("text").rlike(_LETTER_PATTERN)
    )
    return map_chunks(texts, predict, "doc_id long, lang_pred string, score double")


def _sample_excerpts(
    labelled_docs: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    texts = select_texts(
        labelled_docs, F.col("lang").cast("string").alias("lang")
    ).filter(F.isnotnull("lang"))
    counts, metrics = materialize_and_measure(
        texts.groupBy("lang").count(), "languages", F.count("*").alias("languages")
    )
    max_offset = F.greatest(F.length("text") - config.excerpt_chars, F.lit(0))
    start = (deterministic_rand(config.seed + 1, "doc_id") * (max_offset + 1)).cast(
        "int"
    ) + 1
    excerpts = texts.withColumn(
        "text", F.substring("text", start, config.excerpt_chars)
    )
    # The row's approximate rank within its language, in random sampling order.
    approx_rank = deterministic_rand(config.seed, "doc_id") * F.col("count")
    sample = lookup_join(excerpts, counts, ["lang"], "inner").filter(
        approx_rank * metrics["languages"] < config.max_documents
    )
    sample = (
        sample.filter(F.col("text").rlike(_LETTER_PATTERN))
        .orderBy(approx_rank, "lang", "text")
        .limit(config.max_documents)
    )
    return sample.select("lang", "text").toArrow()
