"""Test batch jobs across multiple runs, with injected failures. All records are synthetic."""

from datetime import UTC, datetime, timedelta
from functools import partial
from unittest import mock

import pytest

from landfall.customers import RECORD_SCHEMA
from landfall.jobs import (
    erasure,
    extract,
    raw_to_processed,
    repair,
    reshape,
    xml_to_raw,
)
from landfall.operators.changes import changes_since
from landfall.operators.flatten import TooManyKeysError, flatten_all_structs
from landfall.plans import feed, governance, merges, streams, topic
from landfall.plans.inputs import RUN_TIME, read_processed_customers
from landfall.reports.merges import reconciliation
from landfall.sources import storage
from landfall.sources.control import CONTROL_SCHEMA, get_watermark
from landfall.sources.datasets import read_table
from landfall.sources.storage import materialize
from landfall.sources.tables import ParquetTable
from landfall.warehouse import Warehouse
from tests.support.awkward import (
    PHONE_XML,
    WATERMARK,
    make_customer_xml,
    make_xml_document,
)
from tests.support.faults import stopped_at
from tests.support.rows import assert_matches_sql, assert_rows, collect_tuples

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
XML_WITH_FAX = make_customer_xml("fax").replace(
    PHONE_XML, PHONE_XML + "<Fax>555-0101</Fax>"
)
MALFORMED_XML = make_customer_xml("amp", CompanyName="A & B")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.in_folder(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, tmp_path, warehouse, xsds):
    def ingest_records(name, *records):
        path = tmp_path / f"{name}.xml"
        path.write_text(make_xml_document(*records))
        xml_to_raw.run(spark, str(path), xsds["customer_v1"], warehouse, label=name)

    return ingest_records


def test_incremental_loads_from_landing_to_processed(warehouse, deliver):
    assert not raw_to_processed.run(warehouse)

    deliver(
        "first", make_customer_xml("same"), make_customer_xml("moves"), XML_WITH_FAX
    )
    first_run = datetime.now(UTC)
    assert raw_to_processed.run(warehouse, first_run)

    deliver("second", make_customer_xml("moves", City="Zell"), make_customer_xml("new"))
    deliver("third", make_customer_xml("moves", City="Bonn"))
    second_run = first_run + timedelta(days=1)
    assert raw_to_processed.run(warehouse, second_run)
    assert not raw_to_processed.run(warehouse, second_run + timedelta(days=1))

    first_day = str(first_run.date())
    second_day = str(second_run.date())
    assert_rows(
        warehouse.processed.read().select("_CustomerID", "`FullAddress.City`", "Date"),
        [
            ("same", "Ulm", first_day),
            ("moves", "Bonn", first_day),
            ("new", "Ulm", second_day),
        ],
    )
    assert collect_tuples(warehouse.control.read()) == [
        ("raw_customer_table", second_run)
    ]
    assert collect_tuples(warehouse.quarantine.read().select("_corrupt_record")) == [
        (XML_WITH_FAX,)
    ]


@pytest.mark.parametrize("state", ["open", "ready"])
def test_slow_append_is_not_lost_after_concurrent_append_and_refine(
    warehouse, deliver, state
):
    original_move, interleaved = storage.move, []

    def delayed_move(spark, destinations):
        if not interleaved and f"raw_customer_table/_writes/{state}" in next(
            iter(destinations)
        ):
            interleaved.append(True)
            deliver("fast", make_customer_xml("fast"))
            assert raw_to_processed.run(warehouse, datetime.now(UTC))
        original_move(spark, destinations)

    with mock.patch.object(storage, "move", delayed_move):
        deliver("slow", make_customer_xml("slow"))
    raw_to_processed.run(warehouse, datetime.now(UTC))
    for table in (warehouse.raw, warehouse.processed):
        assert_rows(table.read().select("_CustomerID"), [("fast",), ("slow",)])


def test_contacts_merge_is_idempotent(spark, awkward_dir, tmp_path):
    files = merges.contacts_merge_if_newer(
        spark, awkward_dir, str(tmp_path)
    ).inputFiles()
    assert set(
        merges.contacts_merge_if_newer(spark, awkward_dir, str(tmp_path)).inputFiles()
    ) == set(files)


def test_restore_preserves_nested_schema_and_duplicates(spark, awkward_dir, tmp_path):
    counts = collect_tuples(
        feed.raw_table_restore(
            spark, awkward_dir, str(tmp_path), restore_time=WATERMARK
        )
    )
    assert any(row[10] != row[11] for row in counts)
    restored_df = spark.read.parquet(str(tmp_path))
    assert restored_df.schema == RECORD_SCHEMA
    assert_rows(
        flatten_all_structs(restored_df),
        [(*row[1:10], row[0]) for row in counts for _ in range(row[10])],
    )


def test_erasure_writes_plain_parquet_with_original_columns(
    spark, awkward_dir, tmp_path
):
    for name, _, _, rows_after, _ in collect_tuples(
        governance.customer_erasure(spark, awkward_dir, str(tmp_path))
    ):
        df = spark.read.parquet(str(tmp_path / "tables" / name))
        assert (df.count(), set(df.columns)) == (
            rows_after,
            set(read_table(spark, awkward_dir, name).columns),
        )


def test_ingest_recovers_from_failure_between_writes(warehouse, deliver):
    with stopped_at("raw_customer_table"):
        deliver("first", make_customer_xml(), MALFORMED_XML)
    deliver("first", make_customer_xml(), MALFORMED_XML)
    assert (warehouse.raw.read().count(), warehouse.quarantine.read().count()) == (1, 1)


def test_replay_recovers_from_failure_between_writes(warehouse, deliver, xsds):
    deliver("first", XML_WITH_FAX, MALFORMED_XML)
    replay = partial(
        xml_to_raw.replay_quarantine,
        warehouse.quarantine,
        warehouse.raw,
        xsds["customer_v2"],
        "v2",
    )
    with stopped_at("quarantined_records"):
        replay()
    replay()
    assert collect_tuples(warehouse.raw.read().select("_CustomerID")) == [("fax",)]
    assert collect_tuples(warehouse.quarantine.read().select("_corrupt_record")) == [
        (MALFORMED_XML,)
    ]


@pytest.mark.parametrize(
    "table_name", ["processed_customer_table", "etl_control_table"]
)
def test_refine_retry_inserts_null_ids_once(spark, awkward_dir, warehouse, table_name):
    warehouse.processed.append(read_processed_customers(spark, awkward_dir))
    warehouse.control.append(read_table(spark, awkward_dir, "etl_control_table"))
    read_changes = partial(
        changes_since, read_table(spark, awkward_dir, "raw_customer_feed")
    )
    with stopped_at(table_name):
        raw_to_processed.run(warehouse, RUN_TIME, read_changes)
    assert get_watermark(warehouse.control.read(), "raw_customer_table") < RUN_TIME

    raw_to_processed.run(warehouse, RUN_TIME, read_changes)
    assert get_watermark(warehouse.control.read(), "raw_customer_table") == RUN_TIME
    assert_matches_sql(
        warehouse.processed.read(), merges.MERGED_CUSTOMERS_SQL, awkward_dir
    )


@pytest.mark.parametrize(
    ("table_name", "moved"), [("orders", ["returns"]), ("control", [])]
)
def test_extract_retried_later_copies_each_row_once(spark, tmp_path, table_name, moved):
    initial_rows = [(1, NOON - timedelta(hours=1))] * 2 + [
        (2, NOON + timedelta(hours=1))
    ]
    new_rows = [(2, NOON + timedelta(hours=1)), (3, NOON + timedelta(hours=2))]

    def make_sources(rows):
        df = spark.createDataFrame(rows, "id int, at timestamp")
        return [extract.Source(name, df, "at") for name in ("orders", "returns")]

    control = ParquetTable(spark, str(tmp_path / "control"), CONTROL_SCHEMA)
    extracts = {
        src.name: ParquetTable(spark, str(tmp_path / src.name), src.rows.schema)
        for src in make_sources(initial_rows)
    }
    with stopped_at(table_name):
        extract.run(make_sources(initial_rows), extracts, control, NOON)
    assert collect_tuples(control.read()) == [(name, NOON) for name in moved]

    extract.run(
        make_sources(initial_rows + new_rows),
        extracts,
        control,
        NOON + timedelta(days=1),
    )
    for table in extracts.values():
        assert_rows(table.read(), initial_rows + new_rows)
    assert extract.run(
        make_sources(initial_rows + new_rows), extracts, control, RUN_TIME
    ) == {"orders": 0, "returns": 0}
    assert get_watermark(control.read(), "orders") == NOON + timedelta(days=1)


def test_erasure_resumes_remaining_tables_with_original_requests(spark, tmp_path):
    rows = [
        ("gone", "mon"),
        ("gone", "tue"),
        ("later", "mon"),
        (None, "mon"),
        (None, "mon"),
    ]
    tables = dict.fromkeys(
        ["first", "second"],
        spark.createDataFrame(rows, "_CustomerID string, day string"),
    )

    def run_erasure(*customer_ids):
        messages = spark.createDataFrame(
            [(key, None) for key in customer_ids], "msg_key string, msg_value string"
        )
        return erasure.run(
            messages, tables, str(tmp_path), partition_by={"second": "day"}
        )

    with stopped_at("second"):
        run_erasure("gone", "gone", "unknown", None)
    assert_rows(
        run_erasure("gone", "later"), [("first", 5, 2, 3, 1), ("second", 5, 2, 3, 1)]
    )
    assert len(list(tmp_path.glob("tables/first/_writes/done/*"))) == 1
    assert [path.name for path in tmp_path.glob("tables/second/day=*")] == ["day=mon"]


def test_map_pivot_preserves_all_entries(spark, tmp_path):
    rows = [
        (1, {"b`c": "1", "": "2", "k": "3"}),
        (2, {"K": None, "a.b": "4"}),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "id int, m map<string, string>")
    with pytest.raises(TooManyKeysError):
        reshape.pivot_map_to_table(df, "id", "m", str(tmp_path), max_keys=4)
    assert not list(tmp_path.iterdir())

    reshape.pivot_map_to_table(df, "id", "m", str(tmp_path))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert wide_df.columns == ["id", "m->", "m->a.b", "m->b`c"]
    assert_rows(
        wide_df, [(1, "2", None, "1"), (2, None, "4", None), (3, None, None, None)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "colliding")), [(1, "k", "3"), (2, "K", None)]
    )


def test_repair_reconciles_table_and_is_idempotent(spark, awkward_dir, warehouse):
    history = read_table(spark, awkward_dir, "raw_customer_feed")
    table = warehouse.processed
    drifted_df = read_processed_customers(spark, awkward_dir)
    assert {"stale", "missing", "not_deleted"} <= {
        row[1] for row in collect_tuples(reconciliation(history, drifted_df))
    }

    repair.run(history, drifted_df, table, RUN_TIME)
    repaired_df = materialize(table.read(), "test")
    assert {row[1] for row in collect_tuples(reconciliation(history, repaired_df))} == {
        "ok",
        "no_history",
    }
    repair.run(history, table.read(), table, RUN_TIME + timedelta(days=1))
    assert_rows(table.read(), collect_tuples(repaired_df))


@pytest.mark.parametrize(
    ("query", "stop_after", "sql"),
    [
        (merges.raw_to_processed, "etl_control_table", merges.MERGED_CUSTOMERS_SQL),
        (
            governance.customer_erasure,
            "customer_contacts",
            governance.CUSTOMER_ERASURE_SQL,
        ),
        (topic.processed_to_topic, "topic1", topic.PROCESSED_TO_TOPIC_SQL),
        (streams.stream_dedupe_messages, "messages", streams.DEDUPLICATED_MESSAGES_SQL),
    ],
    ids=["refine", "erasure", "republish", "stream"],
)
def test_interrupted_query_resumes_from_work_directory(
    spark, awkward_dir, tmp_path, query, stop_after, sql
):
    with stopped_at(stop_after, after_write=True):
        query(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(query(spark, awkward_dir, str(tmp_path)), sql, awkward_dir)
