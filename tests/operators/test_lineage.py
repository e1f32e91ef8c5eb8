from datetime import UTC, datetime

import pytest

from landfall.operators.lineage import (
    LINEAGE_COLUMNS,
    Classification,
    add_lineage_fields,
    with_source_file,
)
from tests.support.rows import collect_dicts

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


def test_missing_arguments_become_typed_nulls(spark):
    lineage_df = add_lineage_fields(spark.range(1), run_time=NOON.replace(tzinfo=None))
    assert lineage_df.dtypes == [("id", "bigint"), *LINEAGE_COLUMNS.items()]
    assert list(collect_dicts(lineage_df)[0].values()) == [
        0,
        False,
        "Restricted Use",
        None,
        None,
        None,
        NOON,
        NOON,
        None,
    ]


def test_reapplying_lineage_preserves_source_fields_and_overwrites_run_fields(spark):
    first_df = add_lineage_fields(
        spark.range(1),
        "ftp",
        "landing",
        "load",
        True,
        Classification.HIGHLY_CONFIDENTIAL,
    )
    second_df = add_lineage_fields(
        first_df, "kafka", "raw", "refine", False, "Public", run_time=NOON
    )
    assert second_df.columns == first_df.columns
    expected = [
        0,
        True,
        "Highly Confidential",
        "ftp",
        "landing",
        "refine",
        NOON,
        NOON,
        None,
    ]
    assert list(collect_dicts(second_df)[0].values()) == expected


@pytest.mark.parametrize("classification", ["public", "Public ", "Secret", None])
def test_rejects_unknown_classification(spark, classification):
    with pytest.raises(ValueError, match="Classification"):
        add_lineage_fields(spark.range(1), data_classification=classification)


def test_each_row_keeps_source_file_path_after_shuffle(spark, tmp_path):
    for part_id in (1, 2):
        spark.range(part_id, part_id + 1).write.parquet(
            str(tmp_path / f"part{part_id}")
        )
    df = with_source_file(spark.read.parquet(str(tmp_path / "part*")))
    rows = collect_dicts(add_lineage_fields(df.dropDuplicates(["id"])))
    assert len(rows) == 2
    assert all(f"/part{row['id']}/" in row["meta_source_file_path"] for row in rows)
