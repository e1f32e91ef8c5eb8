"""Tests for quality scoring. The low-quality texts are synthetic and deliberately corrupted."""

import tracemalloc
import zlib
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.batches import split_lines
from landfall.llm.crf import Crf
from landfall.llm.line_features import (
    NUM_MEASURES,
    iter_feature_blocks,
    build_context_features,
    measure_lines,
    text_sizes_per_line,
)
from landfall.llm.quality import (
    QualityTrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)
from landfall.llm.queries import document_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df,
    generate_sentence,
)
from tests.support.rows import assert_rows, read_rows

LABELS_SCHEMA = "doc_id long, quality int"
CHAIN_LENGTHS = np.array([3, 1, 5, 2])
IDENTITY_SCALING = np.zeros(NUM_MEASURES), np.ones(NUM_MEASURES)


def good(seed, lines):
    return "\n".join(
        generate_sentence(f"{seed} {line}", 10 + 7 * ((seed + line) % 5))
        for line in range(lines)
    )


def junk(seed, lines):
    return good(seed, lines).upper().replace(" ", "$$ ").replace(".", "")


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (doc_id, (junk, good)[doc_id % 2](doc_id, 1 + doc_id % 7))
        for doc_id in range(120)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(120)),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    config = QualityTrainingConfig(max_documents=100, max_lines=5)
    return train_quality_model(
        make_df(spark, [*docs, docs[5], (None, "")]),
        make_df(spark, labels, LABELS_SCHEMA),
        config,
    )


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return Crf(rng.normal(size=4), rng.normal(size=(2, 2))), rng.normal(
        size=(CHAIN_LENGTHS.sum(), 4)
    )


def compute_labelling_probabilities(crf, features):
    """Return the probability of every possible label sequence for a single chain."""
    weights = {
        labels: np.exp(
            features @ crf.weights @ labels
            + sum(crf.transitions[pair] for pair in pairwise(labels))
        )
        for labels in product((0, 1), repeat=len(features))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def split_by_chain(values):
    return np.split(values, np.cumsum(CHAIN_LENGTHS)[:-1])


def test_forward_backward_marginals_match_brute_force(chains):
    crf, features = chains
    distributions = (
        compute_labelling_probabilities(crf, chain)
        for chain in split_by_chain(features)
    )
    expected = [
        sum(np.array(labels) * prob for labels, prob in probs.items())
        for probs in distributions
    ]
    assert crf.marginals(np.array_split(features, 3), CHAIN_LENGTHS) == pytest.approx(
        np.concatenate(expected)
    )


def test_long_chain_with_extreme_scores_matches_sequential_message_passing():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=3001) * rng.choice([0.1, 1, 900], 3001)
    transitions = np.array([[4.0, -3.0], [-5.0, 2.0]])
    scores = np.column_stack([np.zeros_like(emissions), emissions])
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for i in range(1, len(emissions)):
        forward[i] += np.logaddexp.reduce(forward[i - 1, :, None] + transitions, axis=0)
        backward[-i - 1] = np.logaddexp.reduce(
            backward[-i] + scores[-i] + transitions, axis=1
        )
    log_score_0, log_score_1 = (forward + backward).T
    actual = Crf(np.ones(1), transitions).marginals(
        [emissions[:, None]], np.array([len(emissions)])
    )
    assert actual == pytest.approx(
        np.exp(log_score_1 - np.logaddexp(log_score_0, log_score_1)), abs=1e-8
    )


@pytest.mark.parametrize("block_lines", [1, 2, 5, 100])
def test_features_are_independent_of_block_size(block_lines):
    lines, line_counts = split_lines(
        pa.array([good(1, 7), *(text or "" for text in EDGE_CASE_TEXTS), junk(2, 4)])
    )
    expected = build_context_features(
        measure_lines(lines, text_sizes_per_line(lines, line_counts)),
        line_counts,
        *IDENTITY_SCALING,
    )
    assert np.array_equal(
        np.vstack(
            list(
                iter_feature_blocks(lines, line_counts, *IDENTITY_SCALING, block_lines)
            )
        ),
        expected,
    )


def test_peak_memory_stays_below_feature_matrix_size_for_long_text():
    lines, line_counts = split_lines(pa.array(["a\n" * 500_000]))
    crf = Crf(np.ones(3 * NUM_MEASURES + 3, np.float32), np.eye(2, dtype=np.float32))
    tracemalloc.start()
    marginals = crf.marginals(
        iter_feature_blocks(lines, line_counts, *IDENTITY_SCALING), line_counts
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(marginals) == len(lines)
    assert peak < len(lines) * crf.weights.nbytes


def test_gradient_matches_finite_differences(chains):
    (crf, features), rng = chains, np.random.default_rng(1)
    labels = rng.integers(0, 2, len(features))
    sample_weights = rng.random(len(CHAIN_LENGTHS))

    def compute_loss():
        pairs = zip(split_by_chain(features), split_by_chain(labels))
        return -sample_weights @ np.log(
            [
                compute_labelling_probabilities(crf, chain)[tuple(chain_labels)]
                for chain, chain_labels in pairs
            ]
        )

    for weights, gradient in zip(
        crf, crf.gradients(features, CHAIN_LENGTHS, labels, sample_weights)
    ):
        delta = 1e-7 * rng.normal(size=weights.shape)
        initial_loss = compute_loss()
        weights += delta
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    text = f"{good(500, 4)}\n{junk(501, 2)}"
    (row,) = score_quality(make_df(spark, [(1, text)]), model).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 4 + [False] * 2
    line_lengths = [len(line) + 1 for line in text.split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=line_lengths))


def test_long_text_is_scored_without_truncation(spark, model):
    low_quality_tail = f"{good(1, 1000)}\n{junk(1, 3000)}"
    high_quality_tail = f"{junk(1, 1000)}\n{good(1, 3000)}"
    docs = make_df(spark, [(1, low_quality_tail), (2, high_quality_tail), (None, "")])
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows(filtered_df.select("doc_id"), [(2,)])


def test_handles_edge_case_rows(spark, model):
    scored = score_quality(
        make_df(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "no id")]), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_TEXTS) + 1
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert scores[0] == pytest.approx(scores[1])
    assert score_quality(make_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_accepts_all_documents(spark):
    docs = make_df(spark, [(1, junk(1, 2))])
    untrained = train_quality_model(docs, make_df(spark, [], LABELS_SCHEMA))
    assert_rows(score_quality(docs, untrained).drop("line_scores"), [(1, 0.5, 1)])


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = collect_by_doc_id(document_quality(spark, sample_dir))
    assert len(scored) == len(read_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scored.items()
    )
    held_out = [
        row for row in read_rows(sample_dir, "labels") if scored[row["doc_id"]].held_out
    ]
    for quality in (0, 1):
        assert (
            mean(
                scored[row["doc_id"]].predicted == quality
                for row in held_out
                if row["quality"] == quality
            )
            > 0.9
        )
