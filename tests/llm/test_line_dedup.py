from collections import defaultdict
from random import Random

import pytest

from landfall.llm import queries
from landfall.llm.line_dedup import (
    apply_keep_bitmaps,
    decode_bitmap,
    encode_bitmap,
    build_keep_bitmaps,
)
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, make_df, generate_sentence
from tests.support.faults import fail_first_task_attempts
from tests.support.rows import assert_matches_sql, assert_rows

HOT = "A line that is in very many documents"


def corpus():
    rng = Random(8)
    lines = [generate_sentence(seed, 6) for seed in range(150)] + [
        "short",
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ] * 3
    lines += [HOT, HOT.upper(), f" \t{HOT}\r", f"\u00a0{HOT}"] * 20
    texts = [
        *EDGE_CASE_TEXTS,
        f"{HOT}\n" * 20_000,
        *("\n".join(rng.choices(lines, k=9)) for _ in range(80)),
    ]
    return [*enumerate(texts), (20, texts[20]), (21, texts[30]), (None, HOT)]


def compute_expected_deduped_docs(rows, min_docs):
    rows = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_ids_by_line = defaultdict(set)

    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    for doc_id, lines in rows:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= min_docs
    }
    for doc_id, lines in rows:
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("min_docs", [2, 3, 5])
def test_keys_spanning_range_partitions_and_arrow_batches(
    spark, many_tasks, request, min_docs
):
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    docs = make_df(spark, corpus())
    assert_rows(
        apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_docs=min_docs)),
        compute_expected_deduped_docs(corpus(), min_docs),
    )


def test_task_retries_do_not_change_results(spark):
    docs = fail_first_task_attempts(make_df(spark, corpus()))
    assert_rows(
        apply_keep_bitmaps(docs, build_keep_bitmaps(docs)),
        compute_expected_deduped_docs(corpus(), 3),
    )


def test_bitmaps_are_compact_and_round_trip():
    dropped_indices = [0, 7, 8, *range(1000, 90_000)]
    bitmap = encode_bitmap(dropped_indices)
    assert len(bitmap) < 100
    assert (~decode_bitmap(bitmap, 100_000)).nonzero()[0].tolist() == dropped_indices


def test_empty_input(spark):
    docs = make_df(spark, [])
    assert apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).isEmpty()


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_lines(spark, sample_dir),
        queries.REPEATED_LINES_SQL,
        sample_dir,
    )
