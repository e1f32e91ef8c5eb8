from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import near_dedup
from landfall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from landfall.llm.queries import near_duplicates
from landfall.llm.shingles import (
    SimilarityConfig,
    permutations,
    shingle_sets,
    minhash_signatures,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_sentence, words_in
from tests.support.rows import assert_rows, read_rows


def apply_random_edits(text, num_edits, seed):
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def corpus():
    """Build a corpus with a near-threshold cluster, an edit chain, a shared passage, and short and very long texts."""
    cluster = [
        apply_random_edits(generate_sentence("crowd", 150), seed % 5, seed)
        for seed in range(60)
    ]
    chain = [generate_sentence("chain", 100)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 1, seed))
    overlapping = [
        f"{generate_sentence('passage', 120)} {apply_random_edits(generate_sentence(seed // 2, 25), 1, seed)}"
        for seed in range(60)
    ]
    short = [
        "a b",
        "A  b",
        "b a",
        "a b c",
        "a b c d e",
        "a a a a a a",
        "a a a a a a a a a",
    ]
    long = [
        generate_sentence("long", 40_000),
        apply_random_edits(generate_sentence("long", 40_000), 300, 1),
        generate_sentence("long", 20_000),
    ]
    texts = [*EDGE_CASE_TEXTS, *cluster, *chain, *overlapping, *short, *long]
    return list(zip(Random(0).sample(range(-50, 500), len(texts)), texts))


def cluster_by_brute_force(rows, similarity):
    shingles = {}
    for doc_id, text in rows:
        words = words_in(text)
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + similarity.words]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if min_size and 100 * min_size >= similarity.percent * max_size:
            overlap = len(shingles[left_id] & shingles[right_id])
            if 100 * overlap >= similarity.percent * (min_size + max_size - overlap):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (SimilarityConfig(), {}),
        (
            SimilarityConfig(words=3, percent=85),
            {"small_bucket": 2, "block_shingles": 1000},
        ),
    ],
    ids=["usual", "many tiles"],
)
def test_components_match_brute_force(spark, similarity, sizes):
    result = find_near_duplicates(make_df(spark, corpus()), similarity, **sizes)
    assert_rows(result, cluster_by_brute_force(corpus(), similarity))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (size, " ".join(f"{size % 2}-{word}" for word in range(size)))
        for size in (100, 80, 101, 79)
    ]
    result = find_near_duplicates(make_df(spark, rows), SimilarityConfig(words=1))
    assert_rows(
        result.select("doc_id", "component_id"),
        [(100, 80), (80, 80), (101, 101), (79, 79)],
    )


def test_candidate_pair_count_is_linear_in_cluster_size(spark):
    duplicates = [
        apply_random_edits(generate_sentence("crowd", 300), 1, seed)
        for seed in range(400)
    ]
    overlapping = [
        f"{generate_sentence('passage', 100)} {generate_sentence(seed, 40)}"
        for seed in range(400)
    ]
    with mock.patch.object(
        near_dedup, "_confirmed_links", wraps=near_dedup._confirmed_links
    ) as confirm_spy:
        assert (
            find_near_duplicates(make_df(spark, enumerate(duplicates + overlapping)))
            .filter("kept")
            .count()
            == 401
        )
    assert confirm_spy.call_args.args[0].count() < 15 * 800


def test_dedup_preserves_schema_and_treats_duplicate_ids_as_one_document(spark):
    text = generate_sentence(1, 200)
    docs = make_df(
        spark,
        [
            (1, text),
            (1, text),
            (2, apply_random_edits(text, 1, 0)),
            (2, "less"),
            (3, None),
            (4, ""),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (1,), (3,), (4,)])


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_df(spark, [])).isEmpty()


def test_minhash_uses_circular_shifts_of_one_permutation():
    similarity = SimilarityConfig(universe_bits=9)
    (shingles,) = shingle_sets(pa.array([generate_sentence(1, 30)]), similarity.words)
    (signature,) = minhash_signatures([shingles], similarity)
    initial_permutation, shifts = permutations(9, len(signature), similarity.seed)
    assert sorted(initial_permutation) == sorted(shifts[:, 0]) == list(range(512))
    positions = initial_permutation[shingles >> np.uint64(55)]
    assert signature.tolist() == [
        np.roll(shifts[:, 0], -shift)[positions].min()
        for shift in range(len(signature))
    ]


def test_signature_agreement_approximates_jaccard_similarity():
    shingles = shingle_sets(
        pa.array(
            [" ".join(map(str, range(start, start + 1500))) for start in (0, 500)]
        ),
        1,
    )
    assert np.equal(
        *minhash_signatures(shingles, SimilarityConfig())
    ).mean() == pytest.approx(0.5, abs=0.1)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_rows(
        near_duplicates(spark, sample_dir),
        cluster_by_brute_force(rows, SimilarityConfig(words=3, percent=85)),
    )
