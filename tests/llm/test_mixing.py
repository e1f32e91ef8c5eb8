from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from landfall.llm.mixing import (
    MixPlan,
    cyclic_weights,
    document_sizes,
    mix_sources,
    repeat_documents,
)
from landfall.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_df, words_in
from tests.support.rows import assert_rows, read_rows, collect_tuples

SCHEMA = "doc_id long, text string, source string"
PLAN = MixPlan(block_tokens=8, shard_blocks=50)


def corpus():
    rng = Random(3)
    sources = ["hot"] * 6 + ["a", "B", "", None, "é", "😀", "～"]
    rows = [(i, "w " * rng.randint(1, 60), rng.choice(sources)) for i in range(150)]
    edge_case_rows = [(200 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *edge_case_rows,
        (300, "long " * 3000, "hot"),
        (301, None, "without words"),
    ]


def compute_expected_targets(rows):
    """Allocate the token budget by weight, redistributing the excess until no source exceeds its cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_in(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        tokens_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source in weights
            if tokens_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return sizes, {
                source: targets.get(source, tokens_per_weight * weights.get(source, 0))
                for source in sorted_sources
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_near_targets(result, rows, slack):
    sizes, targets = compute_expected_targets(rows)
    sampled_tokens = Counter()
    assert len(result) == len(rows)
    for doc_id, text, source in rows:
        row = result[doc_id]
        assert (row.size, row.source_size) == (len(words_in(text)), sizes[source])
        assert row.target == pytest.approx(float(targets[source]))
        assert 0 <= row.taken <= 2 * row.size
        sampled_tokens[source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= slack
        for source, target in targets.items()
    )


def run_mix(docs, plan=PLAN):
    sizes = document_sizes(docs)
    return mix_sources(sizes, cyclic_weights(sizes, (3, 1, 2)), plan)


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix(make_df(spark, corpus(), SCHEMA))


def test_each_source_is_within_one_token_of_target(mix):
    assert_near_targets(collect_by_doc_id(mix.per_document()), corpus(), slack=1)


def test_small_sources_meet_targets_when_source_sizes_are_skewed(spark):
    rows = [(i, "w " * 50_000, "large") for i in range(30)]
    rows += [
        (100 + num_words, "w " * num_words, f"tiny {num_words}")
        for num_words in (1, 7, 30)
    ]
    docs = make_df(spark, rows, SCHEMA)
    mix = run_mix(docs, MixPlan())
    assert_near_targets(collect_by_doc_id(mix.per_document()), rows, slack=0)
    assert_rows(
        repeat_documents(docs, mix).select("doc_id").filter("doc_id > 100"),
        [(101,), (107,), (130,)] * 2,
    )


def test_quotas_match_sequential_block_allocation(mix):
    targets = dict(sorted(collect_tuples(mix.targets.select("source_key", "target"))))
    remaining = Counter(dict(collect_tuples(mix.targets.select("source_key", "due"))))
    assert abs(remaining.total() - sum(targets.values())) < 1
    allocated = Counter()
    quotas = Counter()
    shard_tokens = Counter()
    while candidates := sorted(+remaining):
        block = allocated.total()
        selected = max(
            candidates, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        shard_tokens[block // PLAN.shard_blocks] += min(
            remaining[selected], PLAN.block_tokens
        )
        remaining[selected] -= PLAN.block_tokens
        allocated[selected] += 1
        quotas[block // PLAN.shard_blocks, selected] += 1
    assert_rows(mix.quotas, [(*key, quota) for key, quota in quotas.items()])
    assert_rows(mix.spans.groupBy("shard").sum("length"), shard_tokens.items())


def test_tokens_are_unique_per_epoch_and_shards_respect_capacity(mix):
    spans = mix.spans.collect()
    tokens = [
        (span.shard, span.doc_id, span.epoch, span.start + i)
        for span in spans
        for i in range(span.length)
    ]
    assert len({token[1:] for token in tokens}) == len(tokens)
    assert (
        max(Counter(token[0] for token in tokens).values())
        == PLAN.block_tokens * PLAN.shard_blocks
    )


def test_mix_is_unaffected_by_partitioning_duplicates_and_null_ids(
    spark, mix, many_tasks
):
    rerun = run_mix(
        make_df(
            spark,
            [*corpus()[::-1], *corpus()[:9], (None, "no id", "a")],
            SCHEMA,
            partitions=5,
        )
    )
    assert_rows(rerun.per_document(), collect_tuples(mix.per_document()))


def test_repeat_documents_replicates_rows_by_sampling_ratio(spark, mix):
    docs = make_df(spark, corpus(), SCHEMA)
    repeated_df = repeat_documents(docs, mix)
    assert repeated_df.dtypes == docs.dtypes
    expected_counts = {
        row.doc_id: int(row.taken / row.size + 0.5)
        for row in mix.per_document().collect()
        if row.size
    }
    assert Counter(row.doc_id for row in repeated_df.collect()) == +Counter(
        expected_counts
    )
    assert max(expected_counts.values()) == 2


def test_unweighted_source_is_not_sampled_and_others_are_capped(spark):
    sizes = document_sizes(
        make_df(spark, [(1, "w " * 20, "a"), (2, "w " * 100, "b")], SCHEMA)
    )
    weights = spark.createDataFrame(
        [("a", 0.5), ("absent", 9.0)], "source string, weight double"
    )
    assert_rows(
        mix_sources(sizes, weights, PLAN).per_document().select("target", "taken"),
        [(40.0, 40), (0.0, 0)],
    )


def test_small_corpus_is_within_one_token_of_targets(spark):
    rows = [(1, "one two three", "a"), (2, "w " * 9, "b"), (3, "w " * 5, None)]
    assert_near_targets(
        collect_by_doc_id(
            run_mix(make_df(spark, rows, SCHEMA), MixPlan()).per_document()
        ),
        rows,
        slack=1,
    )


def test_handles_empty_input(spark):
    assert run_mix(make_df(spark, [], SCHEMA)).per_document().isEmpty()


def test_meets_targets_on_sample_corpus(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    assert_near_targets(collect_by_doc_id(source_mix(spark, sample_dir)), rows, slack=1)
