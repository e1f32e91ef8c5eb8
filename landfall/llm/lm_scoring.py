"""Score texts with a maximum-entropy language model trained on the whole corpus; see :mod:`.maxent`.

A text is tokenized into its words, with A-Z lower-cased, plus an end token, so an empty text has one token. Rows are
not deduplicated for training or scoring. A model trained on an empty corpus gives every text a score of 0.

Words are identified by 64-bit hashes. The driver builds the lexicon but holds no weights. Tasks read both from
``spark.checkpoint.dir``; see :mod:`.model_files`. Gradients are never shuffled, since each token produces dozens.
Instead, tokens are routed to the weight stripes they affect, and each stripe's task computes its gradient locally.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.batches import (
    EncodedWords,
    hash_strings,
    map_chunks,
    lengths_to_offsets,
    segment_indices,
    prepare_tasks,
    get_worker_cached,
    iter_chunks,
    split_words,
)
from landfall.llm.corpus import deterministic_rand, select_texts
from landfall.llm.maxent import END_TOKEN, SMOOTHING, Features, Lexicon, hash_bits
from landfall.llm.model_files import (
    WeightTable,
    packed,
    read_arrays,
    unpack_array,
    write_arrays,
)
from landfall.session import scoped_settings, repartition_small_scan
from landfall.sources.storage import (
    ScratchFolder,
    materialize_and_measure,
    write_and_reread,
)

_MAX_BUFFERED_WORDS = 1 << 20
_COOCCURRENCE_HASH_BITS = 31
_WEIGHTS_PER_STRIPE = 1 << 20
_STRETCHES_AT_ONCE = 1 << 18
# Update the table one part at a time, so only one part's shuffle files and old stripes are on disk with the new ones.
_MAX_PARTS = 8
_LEAST_STRIPES_PER_PART = 8
# Without this, shuffle files from every update stay on disk until the driver JVM runs garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Rows of packed arrays are large and already compressed, and their files are too small to justify one task each.
_PACKED_ROWS_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.files.openCostInBytes": "64k",
}


@dataclass(frozen=True)
class LmTrainingConfig:
    """Training hyperparameters. The model size is derived from the corpus.

    Attributes:
        features: the lookback distances of each feature's context tokens. Defaults to bigram, trigram and skip bigram.
        updates: the number of mini-batches to split the documents into. Each gives one cluster-wide gradient.
        rate: the learning rate, which damps each weight's update because the features overlap.
        prior_events: the strength of the prior that pulls each weight towards zero, as a pseudo-count.
    """

    features: Features = ((1,), (1, 2), (2,))
    updates: int = 4
    rate: float = 0.7
    prior_events: float = 4.0
    seed: int = 0


@dataclass(frozen=True)
class StoredLexicon:
    """A lexicon in shared storage. A broadcast would leave a copy on each executor's disk and in each worker."""

    features: Features
    uri: str

    @classmethod
    def of(cls, lexicon: Lexicon, folder: ScratchFolder) -> "StoredLexicon":
        write_arrays(
            folder.uri,
            {
                name: values
                for name, values in vars(lexicon).items()
                if name != "features"
            },
        )
        return cls(lexicon.features, folder.uri)

    @lru_cache(maxsize=1)
    def open(self) -> Lexicon:
        """Load the lexicon, caching it across tasks."""
        return Lexicon(self.features, **read_arrays(self.uri))


@dataclass(frozen=True)
class MaxentModel:
    """A trained model. ``vocabulary`` holds the ``word`` and ``count`` of each distinct training token."""

    vocabulary: DataFrame
    tokens: int
    words: int
    lexicon: Lexicon
    table: WeightTable
    stored_lexicon: StoredLexicon

    @property
    def weights(self) -> np.ndarray:
        """All weights, loaded for inspection. Neither training nor scoring loads them on the driver."""
        return self.table.weights()


def train_maxent(
    docs: DataFrame, config: LmTrainingConfig = LmTrainingConfig()
) -> MaxentModel:
    """Build the vocabulary of ``docs``, then train the model for one epoch."""
    spark = docs.sparkSession
    texts = select_texts(docs)
    prepare_tasks(spark)
    partial_counts = (
        repartition_small_scan(texts)
        .select("text")
        .mapInArrow(_count_words, "word string, count long, company long")
    )
    metrics = F.zeroifnull(F.sum("count")).alias("tokens"), F.count("*").alias("words")
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.max("company").alias("company")
    )
    with scoped_settings(spark, _RELEASE_SHUFFLES):
        vocabulary, stats = materialize_and_measure(word_counts, "vocabulary", *metrics)

    lexicon = _build_lexicon(vocabulary, config.features)
    stored_lexicon = StoredLexicon.of(lexicon, ScratchFolder(spark, "lexicon"))
    table = WeightTable(
        1 << hash_bits(config.features, stats["tokens"], stats["words"]),
        _WEIGHTS_PER_STRIPE,
    )
    table = _train_weights(table, texts, stored_lexicon, config)
    return MaxentModel(
        vocabulary, stats["tokens"], stats["words"], lexicon, table, stored_lexicon
    )


def score_texts(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per text.

    ``base_score`` comes from the smoothed unigram model, and ``score`` from the trained model.
    """
    lexicon, table = model.stored_lexicon, model.table
    total = model.tokens + SMOOTHING * (model.words + 1)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    texts = repartition_small_scan(select_texts(docs))
    return map_chunks(
        texts,
        lambda chunk: _score(
            chunk, lexicon.open(), get_worker_cached(WeightTable.weights, table), total
        ),
        schema,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the tokens in a partition, flushing partial counts whenever the buffer is full."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        merged = by_word.aggregate([("count", "sum"), ("company", "max")]).select(
            ["word", "count_sum", "company_max"]
        )
        return merged.rename_columns(["word", "count", "company"]).to_batches()

    buffer = []
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        tokens = pa.concat_arrays(
            [words.distinct.cast("string"), pa.array([END_TOKEN])]
        )
        counts = np.append(np.bincount(words.codes), len(chunk))
        cooc_keys = np.append(_cooccurrence_keys(words), 0)
        buffer.append(pa.table({"word": tokens, "count": counts, "company": cooc_keys}))
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _cooccurrence_keys(words: EncodedWords) -> np.ndarray:
    """Return a key per distinct word, identifying the word with the highest term frequency in any text containing it.

    The key packs that frequency into the high bits and the top word's hash prefix into the low bits. Words with the
    same top word tend to share a language or genre, so they form classes that can be predicted from context.
    """
    text_ids = segment_indices(words.per_text)
    pairs, term_freqs = np.unique(
        text_ids * len(words.distinct) + words.codes, return_counts=True
    )
    pair_text_ids, pair_codes = np.divmod(pairs, len(words.distinct))
    hash_prefixes = (
        hash_strings(words.distinct) >> np.uint64(64 - _COOCCURRENCE_HASH_BITS)
    ).view(np.int64)
    text_keys = np.zeros(len(words.per_text), np.int64)
    word_keys = np.zeros(len(words.distinct), np.int64)
    np.maximum.at(
        text_keys,
        pair_text_ids,
        term_freqs << _COOCCURRENCE_HASH_BITS | hash_prefixes[pair_codes],
    )
    np.maximum.at(word_keys, words.codes, text_keys[text_ids])
    return word_keys


def _build_lexicon(vocabulary: DataFrame, features: Features) -> Lexicon:
    group = (F.col("company") % (1 << _COOCCURRENCE_HASH_BITS)).cast("int")
    hashes, counts, groups = map(
        np.asarray,
        vocabulary.select(F.xxhash64("word"), "count", group).toArrow().columns,
    )
    return Lexicon.of(features, hashes.view(np.uint64), counts, groups)


def _train_weights(
    table: WeightTable,
    texts: DataFrame,
    lexicon: StoredLexicon,
    config: LmTrainingConfig,
) -> WeightTable:
    """Run all updates and return the trained table. Intermediate files are deleted once they are no longer needed."""
    spark = texts.sparkSession
    part_size = max(table.stripes // _MAX_PARTS, _LEAST_STRIPES_PER_PART)
    parts = [
        range(table.stripes)[start : start + part_size]
        for start in range(0, table.stripes, part_size)
    ]
    old_part_dirs, old_flat_dirs = [], []
    for update in range(config.updates):
        batch = texts.filter(
            F.floor(deterministic_rand(config.seed, "doc_id") * config.updates)
            == update
        )
        tokens_dir = ScratchFolder(spark, "tokens")
        flat_dir = ScratchFolder(spark, "weights")
        tokens = write_and_reread(
            _route_tokens(batch.select("text"), lexicon, table, len(parts)),
            tokens_dir.path,
        )
        part_dirs = [ScratchFolder(spark, "stripes") for _ in parts]
        for stripes, folder in zip(parts, part_dirs):
            updated = _update_stripes(
                table,
                stripes,
                _extract_weight_slices(tokens, lexicon, table, stripes),
                lexicon,
                config,
            )
            with scoped_settings(spark, _RELEASE_SHUFFLES | _PACKED_ROWS_CONF):
                updated.write.partitionBy("stripe").parquet(folder.path)
            # Without a flat file, the remaining parts still read weights from all of the old parts.
            if table.flat:
                old_part_dirs.pop(0).remove()
        for folder in tokens_dir, *old_part_dirs, *old_flat_dirs:
            folder.remove()
        table = replace(
            table, parts=tuple(folder.uri for folder in part_dirs), flat=None
        ).flattened(spark, flat_dir.uri)
        old_part_dirs = part_dirs
        old_flat_dirs = [flat_dir]
    if not table.flat:
        return table
    for folder in old_part_dirs:
        folder.remove()
    return replace(table, parts=())


def _route_tokens(
    texts: DataFrame, stored: StoredLexicon, table: WeightTable, parts: int
) -> DataFrame:
    """Encode ``texts`` as word IDs and routing bitmasks over the ``parts`` of ``table``, one row per chunk."""

    def route_chunk(chunk: pa.RecordBatch) -> dict:
        lexicon = stored.open()
        entries, routes = lexicon.routed(
            lexicon.tokens(chunk["text"]), table.size, parts
        )
        return {"entries": [packed(entries)], "routes": [packed(routes)]}

    return map_chunks(texts, route_chunk, "entries binary, routes binary")


def _extract_weight_slices(
    tokens: DataFrame, stored: StoredLexicon, table: WeightTable, stripes: range
) -> DataFrame:
    """Return the weight slices of ``tokens`` that fall in one part's ``stripes``, one row per chunk and stripe."""

    def extract_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = stored.open()
        part = stripes.start // len(stripes)
        for row in (row for batch in batches for row in batch.to_pylist()):
            entries = unpack_array(row["entries"], lexicon.index_type)
            mask = (
                unpack_array(row["routes"], np.uint8).reshape(-1, len(entries))
                & (1 << part)
            ) > 0
            slices = lexicon.stretches(
                entries, mask, table.size, table.width, has_weights=bool(table.parts)
            )
            if by_stripe := {
                stripe: packed(columns)
                for stripe, columns in slices
                if stripe in stripes
            }:
                yield pa.record_batch(
                    {"stripe": list(by_stripe), "stretches": list(by_stripe.values())}
                )

    return tokens.mapInArrow(extract_slices, "stripe long, stretches binary")


def _update_stripes(
    table: WeightTable,
    stripes: range,
    stretches: DataFrame,
    stored: StoredLexicon,
    config: LmTrainingConfig,
) -> DataFrame:
    """Shuffle the weight slices in ``stretches`` by stripe and apply one update to the given ``stripes``."""

    def update_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = stored.open()
        old_weights = table.weights() if table.parts else None
        first_batch = next(batches)
        stripe = first_batch["stripe"][0].as_py()
        errors = np.zeros((table.width, 2))
        for slices in _iter_slice_batches(chain([first_batch], batches), lexicon):
            errors += lexicon.stripe_errors(
                slices, table.size, table.width, old_weights
            )
        left_errors, right_errors = errors.astype(np.float32).T
        # Take a Newton step per weight: divide the gradient by the curvature accumulated over all batches so far.
        curvature = (
            table.read(stripe, "curvature", config.prior_events)
            + (left_errors + right_errors) / 2
        )
        weights = (
            table.read(stripe, "weights")
            + np.float32(config.rate) * (right_errors - left_errors) / curvature
        )
        yield pa.record_batch(
            {
                "stripe": [stripe],
                "weights": [packed(weights)],
                "curvature": [packed(curvature)],
            }
        )

    # Give every stripe its own task, even if no token in the batch affects it.
    all_stripes = stretches.sparkSession.range(
        stripes.start, stripes.stop, numPartitions=1
    ).toDF("stripe")
    rows = stretches.unionByName(all_stripes, allowMissingColumns=True)
    by_stripe = rows.repartitionById(
        len(stripes), (F.col("stripe") - stripes.start).cast("int")
    )
    return by_stripe.mapInArrow(
        update_stripe, "stripe long, weights binary, curvature binary"
    )


def _iter_slice_batches(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[np.ndarray]:
    """Yield a partition's weight slices in batches, so that memory use does not depend on the compression ratio."""
    buffer, count = [], 0
    for payload in (
        payload for batch in batches for payload in batch["stretches"].drop_null()
    ):
        buffer.append(
            unpack_array(payload.as_py(), lexicon.index_type).reshape(
                lexicon.stretch_fields, -1
            )
        )
        count += buffer[-1].shape[1]
        if count >= _STRETCHES_AT_ONCE:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _score(
    chunk: pa.RecordBatch, lexicon: Lexicon, weights: np.ndarray, total: float
) -> dict:
    tokens = lexicon.tokens(chunk["text"])
    offsets = lengths_to_offsets(tokens.per_text)[:-1]
    base_scores = np.add.reduceat(
        np.log10((tokens.counts + SMOOTHING) / total)[tokens.codes], offsets
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": tokens.per_text,
        "n_known": np.add.reduceat(
            (tokens.counts > 0)[tokens.codes], offsets, dtype=np.int64
        ),
        "base_score": base_scores,
        "score": base_scores
        + np.add.reduceat(lexicon.context_gains(tokens, weights), offsets)
        / math.log(10),
    }
