import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.gru import PAD, ByteGru
from landfall.llm.language_id import (
    LanguageTrainingConfig,
    identify_languages,
    train_language_model,
)
from landfall.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df,
    generate_sentence,
)
from tests.support.rows import assert_rows, read_rows

SCHEMA = "doc_id long, text string, lang string"

# Two synthetic languages with identical letter frequencies, distinguishable only by letter order.
SYLLABLES = {"forth": ("abc", "def", "ghi"), "back": ("cba", "fed", "ihg")}


@pytest.fixture(scope="module")
def model(spark):
    languages = ["forth"] * 40 + ["back"] * 8
    rows = [
        (doc_id, generate_sentence(doc_id, 80, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_cases = [
        (100, None, "forth"),
        (101, "123", "digits"),
        (102, "words", None),
        (None, "words", "nameless"),
        rows[0],
    ]
    return train_language_model(
        make_df(spark, rows + edge_cases, SCHEMA),
        LanguageTrainingConfig(steps=60, window=32),
    )


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru.random(3, 3, rng, np.float64)
    labels = np.array([0, 2])
    windows = np.array([[1, 2, 1, 3, 2], [3, 1, 2, PAD, PAD]]).T

    def compute_loss():
        return -np.log(
            network.probabilities(windows)[:, labels, [0, 1]][windows != PAD]
        ).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_gru_is_bidirectional_and_ignores_padding():
    network = ByteGru.random(4, 2, np.random.default_rng(0), np.float64)
    windows = np.array(
        [[1, 2, 3, PAD, PAD], [9, 2, 3, PAD, PAD], [1, 2, 9, PAD, PAD]]
    ).T
    assert len(set(network.probabilities(windows)[1, 0])) == 3
    assert network.probabilities(windows)[:3] == pytest.approx(
        network.probabilities(windows[:3])
    )


def test_distinguishes_languages_by_letter_order(spark, model):
    assert model.languages == ("back", "forth")
    expected = {500 + i: lang for i, lang in enumerate(["forth", "back"] * 10)}
    docs = make_df(
        spark,
        [
            (doc_id, generate_sentence(doc_id, 5, SYLLABLES[lang]))
            for doc_id, lang in expected.items()
        ],
    )
    assert_rows(
        identify_languages(docs, model).select("doc_id", "lang_pred"), expected.items()
    )


def test_long_text_is_scored_without_truncation(model):
    text = generate_sentence(1, 20_000, SYLLABLES["forth"]) + generate_sentence(
        2, 60_000, SYLLABLES["back"]
    )
    assert model.probabilities(pa.array([text]))[0] == pytest.approx(
        [0.75, 0.25], abs=0.03
    )


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        make_df(spark, [*enumerate(EDGE_CASE_TEXTS), (4, "x"), (None, "abc")]), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_TEXTS) + 1
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(n, 0) for n in (0, 1, 2, 3, 6)}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert identify_languages(make_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "abc", "only")], ("only", 1.0))]
)
def test_training_with_fewer_than_two_languages(spark, rows, expected):
    model = train_language_model(make_df(spark, rows, SCHEMA))
    assert_rows(
        identify_languages(make_df(spark, [(7, "text")]), model), [(7, *expected)]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = collect_by_doc_id(document_languages(spark, sample_dir))
    docs = read_rows(sample_dir, "documents")
    assert len(predictions) == len(docs)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert (
        mean(
            predictions[doc["doc_id"]].lang_pred == doc["lang"]
            for doc in docs
            if predictions[doc["doc_id"]].held_out
        )
        > 0.97
    )
