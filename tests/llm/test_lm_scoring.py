import math
import tracemalloc
import zlib
from collections import Counter
from functools import reduce
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import lm_scoring, maxent
from landfall.llm.batches import chain_hash, hash_strings
from landfall.llm.corpus import deterministic_rand
from landfall.llm.lm_scoring import LmTrainingConfig, score_texts, train_maxent
from landfall.llm.maxent import Lexicon, hash_bits
from landfall.llm.model_files import packed
from landfall.llm.queries import document_likelihoods
from landfall.sources.storage import list_names, work_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df,
    generate_sentence,
    words_in,
)
from tests.support.rows import assert_rows, read_rows

FEATURES = (1,), (1, 2), (2,)


def patterned(seed, closers=("shut", "stop")):
    """Generate word triples where the first word determines the third and the middle word is random."""
    rng = Random(seed)
    pairs = rng.choices(list(zip(("open", "start"), closers)), k=40)
    return " ".join(
        f"{first} {generate_sentence(rng.random(), 1)} {last}" for first, last in pairs
    )


TRAINING_TEXTS = [*map(patterned, range(60)), *EDGE_CASE_TEXTS, patterned(0)]


def compute_expected_unigram_stats(text, counts, total):
    tokens = [*words_in(text), None]
    base_score = sum(
        math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(counts[token] > 0 for token in tokens),
        pytest.approx(base_score, rel=1e-9),
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in [*words_in(text), None])


@pytest.fixture(scope="module")
def model(spark):
    return train_maxent(make_df(spark, [*enumerate(TRAINING_TEXTS), (None, "no id")]))


def test_counts_and_unigram_scores_are_exact(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        patterned(99),
        "OPEN unheard-of",
        generate_sentence(5, 100_000),
    ]
    counts = count_tokens(TRAINING_TEXTS)
    assert (model.tokens, model.words) == (counts.total(), len(counts))
    scored = score_texts(
        make_df(spark, [*enumerate(texts), (7, texts[7]), (None, "no id")]), model
    ).collect()
    assert len(scored) == len(texts) + 1
    for row in scored:
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
        ) == compute_expected_unigram_stats(texts[row.doc_id], counts, model.tokens)
        assert -math.inf < row.score < 0


def test_skip_gram_feature_captures_non_adjacent_dependency(spark, model):
    scored = collect_by_doc_id(
        score_texts(
            make_df(spark, [(1, patterned(99)), (2, patterned(99, ("stop", "shut")))]),
            model,
        )
    )
    assert scored[1].score > scored[2].score + 10
    assert scored[1].score > scored[1].base_score + 30


@pytest.mark.parametrize("history", ["", "open", "start ta.", "never seen"])
def test_next_token_probabilities_sum_to_one(model, history):
    counts = count_tokens(TRAINING_TEXTS)
    tokens = model.lexicon.tokens(
        pa.array([f"{history} {word or ''}" for word in counts])
    )
    positions = np.cumsum(tokens.per_text) - tokens.per_text + len(history.split())
    unigram_probs = (np.array(list(counts.values())) + 0.5) / (
        model.tokens + 0.5 * (model.words + 1)
    )
    in_vocab_prob = (
        unigram_probs
        * np.exp(model.lexicon.context_gains(tokens, model.weights)[positions])
    ).sum()
    assert 0.999 < in_vocab_prob < 1


def test_learns_every_bigram_in_large_vocabulary(spark):
    """All words share a suffix and frequency, so only word identity can predict the next word."""
    num_pairs = 1500
    matched = [f"a{i}ing b{i}ing" for i in range(num_pairs)]
    mismatched = [f"a{i}ing b{(i + 1) % num_pairs}ing" for i in range(num_pairs)]
    model = train_maxent(make_df(spark, enumerate(matched * 20)))
    scored = collect_by_doc_id(
        score_texts(make_df(spark, enumerate(matched + mismatched)), model)
    )
    assert all(
        scored[i].score > scored[num_pairs + i].score + 0.1 for i in range(num_pairs)
    )


def test_weight_table_scales_with_corpus_size(model):
    assert len(model.weights) == 2 ** hash_bits(FEATURES, model.tokens, model.words)
    for num_tokens in 10**7, 10**9, 10**11:
        assert (
            num_tokens
            < 2 ** hash_bits(FEATURES, num_tokens, num_tokens // 100)
            < 3 * num_tokens
        )


@pytest.mark.parametrize("words", [1, 64, 777])
def test_vectorized_errors_and_gains_match_per_token_reference(words):
    rng = np.random.default_rng(0)
    hashes = hash_strings(pa.array(map(str, range(words))))
    lexicon = Lexicon.of(
        FEATURES, hashes, rng.zipf(1.7, words), rng.integers(0, 5, words)
    )
    weights = rng.normal(size=1 << 10)
    total = lexicon.counts.sum() + 0.5 * (words + 1)
    tokens = lexicon.tokens(
        pa.array(
            [
                " ".join(map(str, rng.integers(0, 999, size)))
                for size in (900, 0, 1, 300)
            ]
        )
    )
    expected_gains = []
    expected_errors = np.zeros((len(weights), 2))
    for codes in np.split(tokens.codes, np.cumsum(tokens.per_text)[:-1]):
        for position, code in enumerate(codes):
            history, branch, node, prob = (
                [0, 0, *tokens.hashes[codes[:position]]],
                tokens.branches[code],
                None,
                1,
            )
            keys = (
                np.uint64([i, *(history[-lag] for lag in feature)])
                for i, feature in enumerate(FEATURES, 1)
            )
            offsets = [reduce(chain_hash, key[:, None]).item() for key in keys]
            while node != 0:
                node, child = divmod(int(branch), 2)
                indices = [(offset + node) % len(weights) for offset in offsets]
                exp_logits = np.exp(
                    [0, lexicon.log_odds[node] + weights[indices].sum()]
                )
                prob *= exp_logits[child] / exp_logits.sum()
                np.add.at(
                    expected_errors,
                    (indices, child),
                    exp_logits[1 - child] / exp_logits.sum(),
                )
                branch = lexicon.class_branches[node]
            expected_gains.append(math.log(prob * total / (tokens.counts[code] + 0.5)))

    actual_errors = np.zeros_like(expected_errors)
    lexicon.add_errors(tokens, weights, actual_errors)
    assert np.allclose(actual_errors, expected_errors)
    assert np.allclose(lexicon.context_gains(tokens, weights), expected_gains)


def test_weights_are_independent_of_partitioning(spark, model):
    retrained = train_maxent(
        make_df(spark, list(enumerate(TRAINING_TEXTS))[::-1], partitions=9)
    )
    assert np.abs(retrained.weights - model.weights).max() < 1e-4


def test_training_and_scoring_do_not_collect_weights_to_driver(spark, model):
    docs = make_df(spark, enumerate(map(patterned, range(20))))
    tracemalloc.start()
    try:
        trained = train_maxent(docs)
        scored = score_texts(docs, trained).collect()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < trained.weights.nbytes / 2
    assert len(scored) == 20 and all(row.score > row.base_score for row in scored)


def test_empty_batches_preserve_weights_and_only_final_weights_are_retained(
    spark, model
):
    names_before = set(list_names(spark, work_folder(spark, "")))
    first, *others = (
        train_maxent(make_df(spark, [(doc_id, patterned(0))])).weights
        for doc_id in range(3)
    )
    assert first.any() and all(np.array_equal(first, weights) for weights in others)
    names_after = set(list_names(spark, work_folder(spark, "")))
    assert names_before <= names_after
    assert sum(name.startswith("weights-") for name in names_after - names_before) == 3


def test_training_shuffle_bytes_per_token_are_bounded(spark, monkeypatch):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    monkeypatch.setattr(lm_scoring, "_RELEASE_SHUFFLES", {})
    docs = make_df(
        spark,
        [(seed, generate_sentence(seed, 1000)) for seed in range(200)],
        partitions=16,
    )
    files_before = list_shuffle_files()
    trained = train_maxent(docs)
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - files_before)
        < 30 * trained.tokens
    )


def generate_zipf_corpus(vocab_size=200_000, num_tokens=100_000):
    """Return a lexicon with Zipf-distributed counts and a synthetic text sampled from it."""
    rng = np.random.default_rng(0)
    vocab = [*map(str, range(vocab_size)), "\n"]
    counts = vocab_size // np.arange(1, vocab_size + 1)
    lexicon = Lexicon.of(
        FEATURES,
        hash_strings(pa.array(vocab)),
        np.append(counts, 1),
        rng.integers(0, 5, vocab_size + 1),
    )
    return lexicon, " ".join(
        map(str, rng.choice(vocab_size, num_tokens, p=counts / counts.sum()))
    )


def test_slices_serialize_compactly_for_large_vocabulary():
    lexicon, text = generate_zipf_corpus()
    entries, routes = lexicon.routed(lexicon.tokens(pa.array([text])), 1 << 24, 1)
    rows = [
        columns for _, columns in lexicon.stretches(entries, routes, 1 << 24, 1 << 20)
    ]
    assert sum(len(packed(columns)) for columns in rows) < 6 * sum(
        columns.shape[1] for columns in rows
    )


def test_first_update_pruning_shrinks_payload_without_changing_errors():
    (lexicon, text), table_size, width = generate_zipf_corpus(), 1 << 21, 1 << 20
    entries, routes = lexicon.routed(
        lexicon.tokens(pa.array([text, "", "7", "7"])), table_size, 1
    )
    unpruned, pruned = (
        dict(lexicon.stretches(entries, routes, table_size, width, flag))
        for flag in (True, False)
    )
    assert unpruned.keys() == pruned.keys() == {0, 1}
    for stripe in unpruned:
        assert len(packed(pruned[stripe])) < 0.85 * len(packed(unpruned[stripe]))
        assert np.array_equal(
            *(
                lexicon.stripe_errors(rows[stripe], table_size, width, None)
                for rows in (unpruned, pruned)
            )
        )


def test_model_is_independent_of_lexicon_entry_order(monkeypatch):
    def compute_outputs():
        lexicon, text = generate_zipf_corpus(5000, 3000)
        tokens = lexicon.tokens(
            pa.array([text, text, *(edge_case or "" for edge_case in EDGE_CASE_TEXTS)])
        )
        weights = np.random.default_rng(0).normal(size=1 << 16)
        return tokens.counts, tokens.branches, lexicon.context_gains(tokens, weights)

    tiered_outputs = compute_outputs()
    monkeypatch.setattr(maxent, "_TIER_GROWTH", 1 << 30)
    assert all(map(np.array_equal, tiered_outputs, compute_outputs()))


def test_slices_are_deserialized_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_STRETCHES_AT_ONCE", 250)
    lexicon, _ = generate_zipf_corpus(100, 0)
    rows = [
        np.full((lexicon.stretch_fields, 100), i, lexicon.index_type) for i in range(10)
    ]
    batch = pa.record_batch({"stretches": [None, *map(packed, rows)]})
    slice_batches = list(
        lm_scoring._iter_slice_batches([batch[:1], batch[1:9], batch[9:]], lexicon)
    )
    assert [slices.shape[1] for slices in slice_batches] == [300, 300, 300, 100]
    assert np.array_equal(np.hstack(slice_batches), np.hstack(rows))


@pytest.mark.parametrize(
    ("words", "width", "parts"), [(1, 512, 1), (64, 16, 4), (777, 16, 8), (777, 256, 2)]
)
def test_combined_stripe_errors_match_full_table_errors(words, width, parts):
    """Use a table small enough that paths cross stripe and partition boundaries and wrap around."""
    rng = np.random.default_rng(0)
    hashes = hash_strings(pa.array([*map(str, range(words)), "\n"]))
    lexicon = Lexicon.of(
        FEATURES, hashes, rng.zipf(1.7, words + 1), rng.integers(0, 5, words + 1)
    )
    tokens = lexicon.tokens(
        pa.array(
            [
                " ".join(map(str, rng.integers(0, words, size)))
                for size in (900, 0, 1, 300)
            ]
        )
    )
    weights = rng.normal(size=1 << 10)
    expected = np.zeros((1 << 10, 2))
    lexicon.add_errors(tokens, weights, expected)

    entries, routes = lexicon.routed(tokens, len(weights), parts)
    actual = np.zeros((len(weights) // width, width, 2))
    for partition in range(parts):
        for stripe, slices in lexicon.stretches(
            entries, routes & (1 << partition), len(weights), width
        ):
            if stripe * parts // len(actual) == partition:
                actual[stripe] += lexicon.stripe_errors(
                    slices, len(weights), width, weights
                )
    assert np.allclose(actual.reshape(-1, 2), expected, rtol=1e-4)


@pytest.mark.parametrize("mounted", [True, False])
def test_partitioned_training_matches_local_updates(spark, monkeypatch, mounted):
    monkeypatch.setattr(lm_scoring, "_LEAST_STRIPES_PER_PART", 1)
    if not mounted:
        monkeypatch.setattr(
            lm_scoring.WeightTable, "flattened", lambda table, *_: table
        )
    docs = make_df(spark, enumerate(map(patterned, range(40))))
    config = LmTrainingConfig()
    names_before = set(list_names(spark, work_folder(spark, "")))
    trained = train_maxent(docs, config)
    retained = Counter(
        name.partition("-")[0]
        for name in set(list_names(spark, work_folder(spark, ""))) - names_before
    )
    assert (retained["tokens"], retained["stripes"], retained["weights"]) == (
        (0, 0, 1) if mounted else (0, 2, 0)
    )

    rows = docs.select("text", deterministic_rand(config.seed, "doc_id")).collect()
    weights = np.zeros(len(trained.weights))
    curvature = config.prior_events
    for update in range(config.updates):
        batch = pa.array(
            [
                text
                for text, rand_value in rows
                if int(rand_value * config.updates) == update
            ]
        )
        errors = np.zeros((len(weights), 2))
        trained.lexicon.add_errors(trained.lexicon.tokens(batch), weights, errors)
        curvature = curvature + errors.mean(axis=1)
        weights += config.rate * (errors[:, 1] - errors[:, 0]) / curvature
    assert np.abs(trained.weights - weights).max() < 1e-4


def test_handles_empty_input(spark, model):
    assert score_texts(make_df(spark, []), model).isEmpty()
    assert_rows(
        score_texts(make_df(spark, [(1, "a b")]), train_maxent(make_df(spark, []))),
        [(1, 3, 0, 0.0, 0.0)],
    )


def test_beats_unigram_baseline_on_held_out_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    counts = count_tokens(
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 5 != 1
    )
    scored = collect_by_doc_id(document_likelihoods(spark, sample_dir))
    total = counts.total()
    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
        ) == compute_expected_unigram_stats(texts[doc_id], counts, total)
        assert row.train_tokens == total
    held_out = [row for row in scored.values() if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
