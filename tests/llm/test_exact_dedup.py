import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from landfall.llm import queries
from landfall.llm.exact_dedup import DedupStream, drop_exact_duplicates, sha256
from landfall.session import scoped_settings
from landfall.sources import storage
from landfall.streaming.runner import STATE_SETTINGS
from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_sentence
from tests.support.rows import assert_matches_sql, assert_rows

LONG_TEXT = generate_sentence(1, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "ab",
    "a  b",
    " a b",
    "A b",
    "ba",
    "b a",
    "a\u00a0b",
    LONG_TEXT,
    LONG_TEXT + "\n",
    LONG_TEXT + "x",
]
ROWS = [
    *enumerate(TEXTS),
    *[(doc_id, "hot") for doc_id in range(100, 130)],
    (7, "a b"),
    (9, "a  b"),
    (None, "a    b"),
]


def compute_expected_decisions(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    sorted_groups = map(sorted, groups.values())
    return [
        (row[1], group[0][1], len(group), rank == 0)
        for group in sorted_groups
        for rank, row in enumerate(group)
    ]


def weak_digest(content):
    return (F.length(content) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_new_files_are_deduplicated_against_state_from_previous_runs(
    spark, tmp_path, digest
):
    stream = DedupStream(
        spark, str(tmp_path / "corpus"), str(tmp_path / "dedup"), digest, 1
    )
    ingested_rows = []
    for rows in (ROWS[::2], ROWS[1::2]):
        make_df(spark, rows, partitions=2).write.parquet(stream.corpus, "append")
        ingested_rows += rows
        assert_rows(
            stream.catch_up().drop("digest", "locator"),
            compute_expected_decisions(ingested_rows),
        )

    num_checks = spark.read.parquet(f"{stream.folder}/checks").count()
    assert_rows(
        stream.catch_up().drop("digest", "locator"),
        compute_expected_decisions(ingested_rows),
    )
    assert spark.read.parquet(f"{stream.folder}/checks").count() == num_checks


def test_state_stores_id_and_locator_without_text(spark, tmp_path):
    make_df(spark, [(5, LONG_TEXT), (4, LONG_TEXT)], partitions=1).write.parquet(
        str(tmp_path / "corpus")
    )
    DedupStream(spark, str(tmp_path / "corpus"), str(tmp_path / "dedup")).catch_up()
    with scoped_settings(spark, STATE_SETTINGS):
        (entry,) = (
            spark.read.format("statestore")
            .load(str(tmp_path / "dedup" / "state"))
            .collect()
        )
    canonical_doc, count = entry.value
    assert (canonical_doc.doc_id, canonical_doc.locator.row, count) == (4, 1, 2)
    assert len(str(entry)) < 1000


@pytest.mark.parametrize("is_stored", [False, True])
def test_keeps_one_full_row_per_duplicate_group(spark, tmp_path, is_stored):
    docs = make_df(spark, ROWS)
    if is_stored:
        docs = storage.write_and_reread(docs, str(tmp_path / "stored here"))
    staging_dirs = set(storage.list_names(spark, storage.work_folder(spark, "")))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [
            (row[0], dict(ROWS)[row[0]])
            for row in compute_expected_decisions(ROWS)
            if row[3]
        ],
    )
    staging_dirs = (
        set(storage.list_names(spark, storage.work_folder(spark, ""))) - staging_dirs
    )
    assert any(name.startswith("dedup-corpus") for name in staging_dirs) != is_stored


def test_respects_filter_on_file_backed_input(spark, tmp_path):
    docs = storage.write_and_reread(
        make_df(spark, [(1, "a"), (2, "a"), (3, "a")]), str(tmp_path / "stored")
    )
    assert_rows(
        drop_exact_duplicates(docs.filter("doc_id > 1")).select("doc_id"), [(2,)]
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(make_df(spark, [])).isEmpty()


def test_matches_reference_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        queries.EXACT_DUPLICATES_SQL,
        sample_dir,
    )


def test_digest_match_raises_when_stored_text_is_missing(spark, tmp_path):
    stream = DedupStream(spark, str(tmp_path / "corpus"), str(tmp_path / "dedup"))
    make_df(spark, [(1, "same")], partitions=1).withColumn(
        "_metadata", F.lit("extra")
    ).write.parquet(stream.corpus)
    stream.catch_up()
    make_df(spark, [(2, "same")], partitions=1).write.parquet(
        stream.corpus, "overwrite"
    )
    with pytest.raises(Exception, match="is gone"):
        stream.catch_up()
