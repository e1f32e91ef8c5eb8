"""Test the pipeline stages on a synthetic corpus containing low-quality documents and duplicates."""

from collections import Counter

import pytest

import corpus_pipeline
from landfall.sources.storage import write_and_reread
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_sentence
from tests.support.rows import assert_rows, collect_tuples

SCHEMA = "doc_id long, text string, source string"

CLEAN_DOCS = {
    i: f"{generate_sentence(i, 100)}\n{generate_sentence(-i - 0.5, 60)}"
    for i in range(60)
}
LOW_QUALITY_DOCS = {
    100 + i: generate_sentence(1000 + i, 160).upper().replace(" ", "!! ")
    for i in range(20)
}
EXACT_DUPLICATES = {200: CLEAN_DOCS[0], 201: CLEAN_DOCS[1].replace("\n", "")}
NEAR_DUPLICATES = {300: CLEAN_DOCS[2] + " One more.", 301: "Instead " + CLEAN_DOCS[2]}


def write_tables(spark, data_dir, texts, repeated=()):
    sources = ["hot", "hot", "rare", None]
    rows = [
        (doc_id, text, sources[(doc_id or 0) % 4])
        for doc_id, text in [*texts.items(), *repeated]
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in (*CLEAN_DOCS, *LOW_QUALITY_DOCS)
        if doc_id % 2 and doc_id in texts
    ]
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return write_and_reread(
        make_df(spark, rows, SCHEMA), f"{data_dir}/documents.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS | LOW_QUALITY_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES,
    )
    input_dtypes, id_counts = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_and_reread(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs.select("doc_id")))
        )

    expected_by_stage = (
        CLEAN_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES,
        CLEAN_DOCS | NEAR_DUPLICATES,
        CLEAN_DOCS,
    )
    assert id_counts[:3] == [Counter(expected.keys()) for expected in expected_by_stage]
    assert sum(count for doc_id, count in id_counts[3].items() if doc_id % 4 == 2) == 15
    assert id_counts[3].total() == 90
    assert id_counts[4] == id_counts[3]
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), collect_tuples(docs))


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd rows", "no rows"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, is_empty):
    texts = (
        {}
        if is_empty
        else {
            **dict(enumerate(EDGE_CASE_TEXTS, 500)),
            600: generate_sentence(1, 30_000),
            None: "no id",
        }
    )
    write_tables(spark, tmp_path, texts, repeated=texts.items())
    packed_ids = {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.run(spark, str(tmp_path)).select("doc_id")
        )
    }
    assert packed_ids <= texts.keys() - {None}
    assert (600 in packed_ids) != is_empty
