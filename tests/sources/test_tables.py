from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall import customers
from landfall.operators.merge import AmbiguousMergeError, MergeRule
from landfall.sources import storage
from landfall.sources.catalog import CatalogTable, label_to_transaction
from landfall.sources.control import CONTROL_SCHEMA, get_watermark, set_watermarks
from landfall.sources.tables import BatchLabel, ParquetTable
from landfall.warehouse import Warehouse
from tests.support.faults import fail_first_task_attempts
from tests.support.rows import assert_rows, collect_tuples

SCHEMA = StructType().add("id", "integer").add("day", "string").add("a.b", "string")
MERGE_RULE = MergeRule(keys=["id"], update=["a.b"])
EXISTING_ROWS = [
    (1, "2025-03-01", "one"),
    (2, "2025-03-02", "two"),
    (3, "2025-03-02", "three"),
    (4, None, "four"),
]
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "a table"), SCHEMA, partition_by="day")
    table.append(frame(*EXISTING_ROWS))
    return table


def test_table_without_commits_is_empty_with_declared_schema(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "new"), SCHEMA, change_feed=True)
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()
    assert table.changes_since(None).isEmpty()


def test_read_preserves_column_order_and_string_partition_type(table):
    assert table.read().schema == SCHEMA
    assert_rows(table.read(), EXISTING_ROWS)


def test_partition_values_support_special_characters(table, frame):
    rows = [(5, "a/b\nc %20=d:é+[*]", "five")]
    table.merge(frame((5, rows[0][1], "at first")), MERGE_RULE)
    table.merge(frame(*rows), MERGE_RULE)
    assert_rows(table.read(), EXISTING_ROWS + rows)
    table.replace(table.read())
    assert_rows(table.read(), EXISTING_ROWS + rows)


def test_labelled_writes_are_idempotent(table, frame):
    for _ in range(2):
        table.append(frame((5, "2025-03-01", "five")), label="batch-1")
        table.merge(frame((None, "2025-03-01", "none")), MERGE_RULE, label="batch-2")
    assert_rows(
        table.read(),
        [*EXISTING_ROWS, (5, "2025-03-01", "five"), (None, "2025-03-01", "none")],
    )


def test_rejects_label_with_path_traversal(table, frame):
    with pytest.raises(ValueError, match="label"):
        table.append(frame(*EXISTING_ROWS), label="../elsewhere")


def test_failed_write_commits_nothing_and_can_be_retried(table, frame):
    df = frame((5, "2025-03-01", "five"), (6, "2025-03-01", "six"))
    failing_df = df.withColumn(
        "id", F.when(F.col("id") == 6, F.raise_error("lost")).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, label="batch-1")
    assert_rows(table.read(), EXISTING_ROWS)
    table.append(df, label="batch-1")
    assert table.read().count() == 6


def test_task_retries_do_not_drop_or_duplicate_rows(table, frame):
    rows = [(row_id, None, "new") for row_id in range(10, 50)]
    materialized_df, metrics = storage.materialize_and_measure(
        fail_first_task_attempts(frame(*rows).coalesce(2)),
        "test",
        F.count("*").alias("rows"),
    )
    assert metrics == {"rows": len(rows)}
    table.merge(fail_first_task_attempts(materialized_df), MERGE_RULE)
    assert_rows(table.read(), EXISTING_ROWS + rows)


def test_merge_rewrites_only_files_with_changed_rows(spark, table, frame):
    files_before = set(table.read().inputFiles())
    source_df = frame(
        (1, "2025-03-09", "one"),
        (2, "2025-03-09", "2"),
        (4, "2025-03-09", "4"),
        (9, "2025-03-01", "9"),
    )
    table.merge(source_df, MERGE_RULE)

    expected_rows = [
        EXISTING_ROWS[0],
        (2, "2025-03-02", "2"),
        EXISTING_ROWS[2],
        (4, None, "4"),
        (9, "2025-03-01", "9"),
    ]
    assert_rows(table.read(), expected_rows)
    files_after = set(table.read().inputFiles())
    assert ["day=2025-03-01" in path for path in files_before & files_after] == [True]
    table.merge(source_df, MERGE_RULE)
    assert set(table.read().inputFiles()) == files_after

    parquet_df = spark.read.parquet(table.path)
    assert sorted(parquet_df.columns) == sorted(SCHEMA.names)
    assert_rows(parquet_df.selectExpr("id", "string(day)", "`a.b`"), expected_rows)


@pytest.mark.parametrize("moves", range(5))
def test_merge_interrupted_between_file_moves_recovers_on_next_access(
    table, frame, moves
):
    original_move = storage.move

    def move_then_fail(spark, destinations):
        if len(destinations) == 1:
            return original_move(spark, destinations)
        for source_path in list(destinations)[:moves]:
            original_move(spark, {source_path: destinations[source_path]})
        raise OSError("stopped")

    source_df = frame((1, None, "1"), (2, None, "2"), (None, "2025-03-01", "new"))
    with mock.patch.object(storage, "move", move_then_fail), pytest.raises(
        OSError, match="stopped"
    ):
        table.merge(source_df, MERGE_RULE, "once")
    table.merge(source_df, MERGE_RULE, "once")
    upserted_rows = [
        (1, "2025-03-01", "1"),
        (2, "2025-03-02", "2"),
        (None, "2025-03-01", "new"),
    ]
    assert_rows(table.read(), EXISTING_ROWS[2:] + upserted_rows)


def test_inserts_preserve_existing_rows_in_partition(table, frame):
    table.merge(frame((9, "2025-03-01", "9")), MERGE_RULE)
    table.append(frame((10, "2025-03-01", "10")))
    assert_rows(
        table.read(), [*EXISTING_ROWS, (9, "2025-03-01", "9"), (10, "2025-03-01", "10")]
    )


def test_ambiguous_merge_leaves_table_unchanged(table, frame):
    with pytest.raises(AmbiguousMergeError):
        table.merge(
            frame(
                (9, "2025-03-09", "new"), (1, "2025-03-09", "a"), (1, "2025-03-09", "b")
            ),
            MERGE_RULE,
        )
    assert_rows(table.read(), EXISTING_ROWS)


def test_merge_with_custom_conditions_can_update_partition_column_and_delete_rows(
    table, frame
):
    rule = MergeRule(
        [],
        ["day"],
        match_condition="target.id = -source.id",
        delete_condition="source.day IS NULL",
    )
    table.merge(
        frame((-1, "2025-03-02", "x"), (-4, None, "x"), (-9, "2025-03-09", "new")), rule
    )
    assert_rows(
        table.read(),
        [(1, "2025-03-02", "one"), *EXISTING_ROWS[1:3], (-9, "2025-03-09", "new")],
    )


def test_change_feed_records_appends(spark, frame, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, change_feed=True)
    table.append(frame(*EXISTING_ROWS))
    between_commits = datetime.now(UTC)
    table.append(frame((5, "2025-03-01", "five")))

    ((*change, committed_at),) = collect_tuples(table.changes_since(between_commits))
    assert change == [5, "2025-03-01", "five", "insert", 1]
    assert between_commits < committed_at < datetime.now(UTC)
    assert table.changes_since(committed_at).count() == 1
    assert table.changes_since(committed_at + timedelta(microseconds=1)).isEmpty()
    first_commit_df = table.changes_since(None).filter("id < 5")
    assert_rows(
        first_commit_df.drop("_commit_timestamp"),
        [(*row, "insert", 0) for row in EXISTING_ROWS],
    )
    assert spark.read.parquet(table.path).columns == [
        *SCHEMA.names,
        "_commit_version",
        "_commit_timestamp",
    ]
    with pytest.raises(ValueError, match="only be added"):
        table.replace(frame(*EXISTING_ROWS))


def test_only_streaming_batch_labels_set_delta_transaction_version():
    assert label_to_transaction("2025-03-10") == ("2025-03-10", 0)
    assert label_to_transaction(BatchLabel("a-stream", 7)) == ("a-stream", 7)


def test_watermarks_are_upserted(spark, tmp_path):
    control_table = ParquetTable(spark, str(tmp_path), CONTROL_SCHEMA)
    new_watermark = NOON + timedelta(microseconds=1)
    assert get_watermark(control_table.read(), "raw") is None
    set_watermarks(control_table, ["raw", "RAW"], NOON)
    set_watermarks(control_table, ["raw"], new_watermark)
    assert_rows(control_table.read(), [("raw", new_watermark), ("RAW", NOON)])
    assert get_watermark(control_table.read(), "raw") == new_watermark


def test_catalog_table_supports_create_and_append(spark, frame, tmp_path):
    table = (
        CatalogTable(
            spark, "appended", SCHEMA, "day", "parquet", str(tmp_path / "it's here")
        )
        .create()
        .create()
    )
    for _ in range(2):
        table.append(frame(*EXISTING_ROWS).withColumn("extra", F.lit(1)))
    assert_rows(spark.sql("SELECT id, day, `a.b` FROM appended"), EXISTING_ROWS * 2)
    with pytest.raises(ValueError, match="needs a Delta table"):
        table.merge(frame(*EXISTING_ROWS), MERGE_RULE)


def test_catalog_merge_resolves_all_column_references(spark, frame):
    CatalogTable(spark, "default.merged", SCHEMA, "day", "parquet").create()
    fake_delta_table = CatalogTable(spark, "default.merged", SCHEMA, "day")
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        fake_delta_table.merge(
            frame(*EXISTING_ROWS),
            MergeRule(keys=["id"], update={"day": "source.absent"}),
        )
    with pytest.raises(Exception, match="does not support MERGE INTO"):
        fake_delta_table.merge(frame(*EXISTING_ROWS), MERGE_RULE)


def test_warehouse_creates_tables_in_database(spark):
    spark.sql("CREATE DATABASE sales")
    warehouse = Warehouse.in_catalog(spark, "sales", provider="parquet")
    assert warehouse.control.read().schema == CONTROL_SCHEMA
    assert warehouse.raw.read().schema == customers.RAW_SCHEMA
    assert set(warehouse.processed.read().schema) == set(customers.PROCESSED_SCHEMA)
    columns = spark.catalog.listColumns("sales.processed_customer_table")
    assert [column.name for column in columns if column.isPartition] == ["Date"]


def test_delta_raw_table_ddl_enables_change_data_feed(spark):
    statement = CatalogTable(
        spark, "raw", customers.RAW_SCHEMA, change_feed=True
    ).create_statement()
    assert statement.endswith(
        "USING delta\nTBLPROPERTIES (delta.enableChangeDataFeed = true)"
    )


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.new_work_folder(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = mock.Mock(**{"conf.get.return_value": None})
    cluster_spark.sparkContext = mock.Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_work_folder(cluster_spark, "test")


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.txt")
    storage.write_text(spark, path, "größe")
    with pytest.raises(Exception, match="already exists"):
        storage.write_text(spark, path, "other")
    assert storage.read_text(spark, path) == "größe"
