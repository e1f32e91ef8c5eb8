import math

import numpy as np
import pytest

from landfall.llm.dimension_scan import Vectors, random_rotation, prune_candidates
from landfall.llm.neighbours import IndexSettings, build_index
from landfall.llm.queries import nearest_embeddings
from tests.llm.support import make_df
from tests.support.rows import assert_rows, read_rows, collect_tuples

SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        ]
        yield from (
            (query_id, rank, vec_id, dist)
            for rank, (dist, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def assert_recall(actual, vectors, query_ids):
    actual, expected = sorted(collect_tuples(actual)), sorted(
        find_exact_neighbours(vectors, query_ids, 10)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


def test_recall_with_skew_from_duplicate_vectors(spark):
    points = np.random.default_rng(0).normal(size=(1500, 40))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, vectors.items(), SCHEMA)
    index = build_index(
        df,
        IndexSettings(segment_numbers=40 * 40, max_sample=800, max_tuning_queries=50),
    )
    assert index.members.count() == 1500
    assert max(segments for _, segments in collect_tuples(index.lists)) > 10
    assert_recall(
        index.search(df.filter("vec_id % 20 = 0")), vectors, range(0, 1500, 20)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {
        1: [1.0, 0.0],
        5: [0.0, 1.0],
        4: [0.0, -1.0],
        3: [1.0, 0.0],
        2: [1e30, 1e-30],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    df = make_df(
        spark,
        [
            *valid.items(),
            *enumerate(invalid, 10),
            (None, [1.0, 0.0]),
            (5, [0.0, 1.0]),
            (6, [3.0]),
        ],
        SCHEMA,
    )
    valid[6] = [3.0, 0.0]
    assert_rows(build_index(df).search(df), find_exact_neighbours(valid, valid, 10))


def test_searches_remaining_lists_when_probed_lists_have_too_few_candidates(spark):
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(100, 3)).tolist()))
    df = make_df(spark, vectors.items(), SCHEMA)
    result = build_index(df).search(df.filter("vec_id < 3"), k=60, probes=1)
    assert_rows(result, find_exact_neighbours(vectors, range(3), 60))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    df = make_df(spark, rows, SCHEMA)
    result = build_index(df).search(df)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.isEmpty()


def test_prunes_distant_candidates_after_first_block_and_keeps_near_ones():
    rng = np.random.default_rng(2)
    # The vectors differ only in the trailing dimensions, so the first block needs the rotation to distinguish them.
    points = np.zeros((2000, 128))
    points[:, -64:] = rng.normal(size=(2000, 64))
    points *= (np.repeat([0.99, 3.0], 1000) / np.linalg.norm(points, axis=1))[:, None]
    rotation = random_rotation(128, 32, rng)
    origin = np.zeros((1, 128))
    query, candidates = (
        Vectors(np.arange(len(rows)), rows, rows @ rotation)
        for rows in (origin, points)
    )
    candidates.blocks[1:, 1000:] = 0
    assert prune_candidates(query, np.ones(1), candidates, 2.1)[1].tolist() == list(
        range(1000)
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    assert_recall(
        nearest_embeddings(spark, sample_dir),
        vectors,
        [vec_id for vec_id in vectors if vec_id % 100 == 0],
    )
