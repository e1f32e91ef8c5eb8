from itertools import accumulate

import pyarrow as pa
from pyspark.sql import functions as F

from landfall.llm import corpus
from landfall.llm.batches import hash_strings, iter_chunks, split_words
from landfall.session import scoped_settings
from tests.llm.support import EDGE_CASE_TEXTS, make_df, words_in
from tests.support.rows import assert_rows, get_executed_plan, collect_tuples

TEXTS = [text or "" for text in EDGE_CASE_TEXTS] + [" A b\tA "]


def test_prefix_sums_span_range_partitions_of_hot_key(spark, many_tasks):
    df = spark.range(600).selectExpr("if(id % 3 = 0, id % 7, 9) AS key", "id")
    keys = [i % 7 if i % 3 == 0 else 9 for i in range(600)]
    ids_by_key = {key: [i for i in range(600) if keys[i] == key] for key in keys}
    expected = [
        (key, *pair)
        for key, ids in ids_by_key.items()
        for pair in zip(ids, accumulate(ids, initial=0))
    ]
    assert_rows(
        corpus.with_prefix_sums(df, ["key"], ["id"], {"before": F.col("id")}), expected
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_tuples(
            corpus.bounded_sample(spark.range(5000, numPartitions=n), "id", 50, 1)
        )
        for n in (1, 7)
    )
    assert len(first) == 50
    assert first == second


def test_ids_are_broadcast_only_below_threshold(spark, monkeypatch):
    docs = make_df(spark, [(1, "a"), (2, "b"), (None, "c")])
    excluded_ids = spark.range(2).toDF("doc_id")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for threshold, is_broadcast in [(1 << 20, True), (1, False)]:
            monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", threshold)
            filtered_df = corpus.exclude_doc_ids(docs, excluded_ids)
            assert ("Broadcast" in get_executed_plan(filtered_df)) == is_broadcast
            assert filtered_df.columns == docs.columns
            assert_rows(filtered_df.select("doc_id"), [(2,)])


def test_words_are_split_on_ascii_whitespace_only():
    words = split_words(pa.array(["skipped", *TEXTS]).slice(1))
    assert words.distinct.take(words.codes).to_pylist() == [
        word for text in TEXTS for word in words_in(text)
    ]
    assert words.per_text.tolist() == [len(words_in(text)) for text in TEXTS]


def test_hash_strings_matches_spark_xxhash64(spark):
    hashes = hash_strings(pa.array(TEXTS)).view("int64").tolist()
    assert_rows(
        make_df(spark, enumerate(TEXTS)).select("doc_id", F.xxhash64("text")),
        enumerate(hashes),
    )


def test_chunks_are_bounded_and_do_not_split_rows():
    batch = pa.record_batch(
        {"text": ["a" * 40, None, "b" * 500, "c", "d" * 90, "e" * 90]}
    )
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([batch, batch.slice(0, 0)], run_bytes=100)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist()
    assert all(sum(len(text or "") for text in texts[:-1]) <= 100 for texts in chunks)
