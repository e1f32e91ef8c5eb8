"""Streams fed out of order, in small batches and with a stop, must end where a single batch does."""

import json
from datetime import timedelta
from random import Random

import pytest

from landfall.customers import DATA_FIELDS
from landfall.functions.names import columns
from landfall.operators.flatten import flatten_all_structs
from landfall.plans import streams
from landfall.plans.inputs import (
    FEED,
    FILES,
    MESSAGES,
    RUN_TIME,
    read_processed_customers,
)
from landfall.sources.datasets import stream_table
from landfall.sources.tables import ParquetTable
from landfall.sources.topics import FolderTopic
from landfall.sources.xml import stream_documents
from landfall.streaming.bursts import UpdateBursts
from landfall.streaming.compaction import CompactedTopic
from landfall.streaming.end_to_end import ARRIVALS_SCHEMA, merge_deliveries
from landfall.streaming.ingest import (
    ingest_topic,
    ingest_xml,
    store_deduplicated_messages,
)
from landfall.streaming.latency import CommitLatency
from landfall.streaming.publish import publish_rows, publish_xml
from landfall.streaming.quality import QUALITY_SCHEMA, monitor_quality
from landfall.streaming.routing import (
    SMALL_TABLE_BYTES,
    TAGGED_SCHEMA,
    tag_known_customers,
)
from landfall.streaming.runner import StreamRun
from landfall.warehouse import Warehouse
from tests.support import plain_json
from tests.support.awkward import (
    START,
    make_customer_xml,
    make_xml_document,
    write_file,
)
from tests.support.faults import stopped_at
from tests.support.plain_xml import (
    find_truncated_records,
    compute_expected_processed_rows,
    read_records,
)
from tests.support.rows import assert_matches_sql, assert_rows, read_rows

NUM_BATCHES = 4


class MicroBatchFeeder:
    """Feeds the edge-case tables to a streaming job in randomized micro-batches and injects a failure."""

    def __init__(self, spark, source_dir, folder):
        self.spark = spark
        self.source_dir = source_dir
        self.folder = folder
        self.run = StreamRun(
            str(folder / "checkpoint"), settings={"spark.sql.shuffle.partitions": "3"}
        )
        self.output = str(folder / "output")
        self._land(0)

    def stream(self, table):
        return stream_table(
            self.spark, str(self.folder), table, max_bytes_per_trigger=1
        )

    def feed(self, start_query, stop_after="output"):
        """Run all micro-batches, failing the second after it writes ``stop_after`` but before its checkpoint commit."""
        start_query().awaitTermination()
        self._land(1)
        with stopped_at(stop_after, after_write=True):
            start_query().awaitTermination()
        for batch_id in range(2, NUM_BATCHES):
            self._land(batch_id)
        query = start_query()
        query.awaitTermination()
        assert query.lastProgress["batchId"] == NUM_BATCHES - 1

    def _land(self, batch_id):
        for table in (MESSAGES, FEED, FILES):
            rows = read_rows(self.source_dir, table)
            dir_name = f"{table}.parquet"
            Random(table).shuffle(rows)
            (self.folder / dir_name).mkdir(exist_ok=True)
            write_file(
                rows[batch_id::NUM_BATCHES],
                table,
                self.folder / dir_name / f"{batch_id}.parquet",
            )


@pytest.fixture
def trickle(spark, awkward_dir, tmp_path):
    return MicroBatchFeeder(spark, awkward_dir, tmp_path)


def test_feed_to_topic(spark, trickle, awkward_dir):
    topic = FolderTopic(spark, str(trickle.folder), "output")
    trickle.feed(
        lambda: publish_rows(trickle.stream(FEED), "_CustomerID", topic, trickle.run)
    )
    assert_matches_sql(
        topic.read().drop("topic"), streams.FEED_MESSAGES_SQL, awkward_dir
    )


def test_message_deduplication(spark, trickle, awkward_dir):
    schema = trickle.stream(MESSAGES).select("msg_key", "msg_value", "sent_at").schema
    output = ParquetTable(spark, trickle.output, schema)
    trickle.feed(
        lambda: store_deduplicated_messages(
            trickle.stream(MESSAGES), output, trickle.run
        )
    )
    assert_matches_sql(output.read(), streams.DEDUPLICATED_MESSAGES_SQL, awkward_dir)


def test_topic_to_raw(spark, trickle, awkward_dir):
    warehouse = Warehouse.in_folder(spark, trickle.output)
    trickle.feed(
        lambda: ingest_topic(trickle.stream(MESSAGES), warehouse, trickle.run),
        stop_after="dead_letters",
    )
    raw_df = flatten_all_structs(warehouse.raw.read().drop("meta_source_file_path"))
    assert_rows(raw_df, plain_json.compute_expected_raw_rows(awkward_dir))
    distinct_messages = {
        (msg["msg_key"], msg["msg_value"], msg["sent_at"])
        for msg in plain_json.read_distinct_messages(awkward_dir)
    }
    assert raw_df.count() + warehouse.dead_letters.read().count() == sum(
        msg[1] is not None for msg in distinct_messages
    )


def test_compacted_topic(spark, trickle, awkward_dir):
    view = CompactedTopic(spark, trickle.output)
    trickle.feed(lambda: view.follow(trickle.stream(MESSAGES), trickle.run))
    assert_matches_sql(view.read(), streams.LATEST_PER_KEY_SQL, awkward_dir)
    assert_matches_sql(
        spark.read.parquet(trickle.output), streams.LATEST_PER_KEY_SQL, awkward_dir
    )


def test_quality_metrics(spark, trickle, awkward_dir):
    metrics = ParquetTable(spark, trickle.output, QUALITY_SCHEMA)
    trickle.feed(
        lambda: monitor_quality(trickle.stream(MESSAGES), metrics, trickle.run)
    )
    assert_rows(metrics.read(), plain_json.compute_expected_hourly_quality(awkward_dir))


def test_update_bursts(spark, trickle, awkward_dir):
    bursts = UpdateBursts(spark, trickle.output)
    trickle.feed(lambda: bursts.follow(trickle.stream(MESSAGES), trickle.run))
    assert_matches_sql(bursts.read(), streams.UPDATE_BURSTS_SQL, awkward_dir)
    assert_matches_sql(
        spark.read.parquet(trickle.output).drop("end_day"),
        streams.UPDATE_BURSTS_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize(
    "small_bytes",
    [0, 2000, SMALL_TABLE_BYTES],
    ids=["both large", "small batches", "small table"],
)
def test_tagged_messages(spark, trickle, awkward_dir, small_bytes):
    output = ParquetTable(spark, trickle.output, TAGGED_SCHEMA)
    processed = read_processed_customers(spark, awkward_dir)
    inactive_customers = spark.range(1000).selectExpr(
        "concat('silent-', id) AS _CustomerID"
    )
    customers = processed.unionByName(inactive_customers, allowMissingColumns=True)
    trickle.feed(
        lambda: tag_known_customers(
            trickle.stream(MESSAGES), customers, output, trickle.run, small_bytes
        )
    )
    assert_matches_sql(output.read(), streams.TAGGED_MESSAGES_SQL, awkward_dir)


@pytest.mark.parametrize("stop_after", ["matches", "commits"])
def test_commit_latency(spark, trickle, awkward_dir, stop_after):
    latency = CommitLatency(spark, trickle.output)
    trickle.feed(
        lambda: latency.follow(
            trickle.stream(MESSAGES), trickle.stream(FEED), trickle.run
        ),
        stop_after,
    )
    assert_matches_sql(latency.read(), streams.COMMIT_LATENCY_SQL, awkward_dir)


def test_commit_latency_prunes_intermediate_partitions_for_late_message(
    spark, tmp_path
):
    latency = CommitLatency(spark, str(tmp_path / "stored"))
    noon = START.replace(hour=12)

    def run_batch(batch_id, message_days, commit_days):
        message = {"partition_id": batch_id, "msg_key": "k", "msg_value": "{}"}
        commit = {"_CustomerID": "k", "_change_type": "insert"}
        tables = {
            MESSAGES: [
                message | {"msg_offset": day, "sent_at": noon + timedelta(day)}
                for day in message_days
            ],
            FEED: [
                commit | {"_commit_timestamp": noon + timedelta(day, seconds=1)}
                for day in commit_days
            ],
        }
        for table, rows in tables.items():
            (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
            write_file(
                rows, table, tmp_path / f"{table}.parquet" / f"{batch_id}.parquet"
            )
        input_streams = (stream_table(spark, str(tmp_path), table) for table in tables)
        latency.follow(
            *input_streams, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    run_batch(0, range(6), range(5))
    intermediate_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("stored/*/day=2025-03-2[1-4]/*.parquet")
    }
    assert len(intermediate_files) == 8
    # Corrupt the files so that any attempt to read them fails.
    for path, content in intermediate_files.items():
        path.write_bytes(bytes(len(content)))
    run_batch(1, [0, 5], [5])
    for path, content in intermediate_files.items():
        path.write_bytes(content)
    assert_rows(latency.read().select("latency_micros"), [(1_000_000,)] * 8)


@pytest.mark.parametrize("stop_after", ["processed_customer_table", "arrivals"])
def test_files_to_processed(spark, trickle, awkward_dir, xsds, stop_after):
    warehouse = Warehouse.in_folder(spark, trickle.output)
    warehouse.processed.append(read_processed_customers(spark, awkward_dir))
    tables = warehouse, ParquetTable(
        spark, f"{trickle.output}/arrivals", ARRIVALS_SCHEMA
    )
    xsd = xsds["customer_v1"]
    trickle.feed(
        lambda: merge_deliveries(
            trickle.stream(FILES), xsd, *tables, trickle.run, RUN_TIME
        ),
        stop_after,
    )

    processed = warehouse.processed.read()
    rejected = [bool(record.reason()) for record in read_records(awkward_dir)]
    assert_rows(
        processed.select(columns(["_CustomerID", *DATA_FIELDS, "Date"])),
        compute_expected_processed_rows(awkward_dir),
    )
    num_inserted = processed.count() - len(
        read_rows(awkward_dir, "processed_customer_table")
    )
    assert (
        processed.filter("meta_pipeline_name = 'stream_files_to_processed'").count()
        == num_inserted
        > 0
    )
    assert warehouse.raw.read().count() == rejected.count(False)
    assert warehouse.quarantine.read().count() == rejected.count(True) + len(
        find_truncated_records(awkward_dir)
    )


def test_xml_ingest_loads_each_landed_file_once(spark, tmp_path, xsds):
    landing = tmp_path / "landing"
    warehouse = Warehouse.in_folder(spark, str(tmp_path / "warehouse"))

    def write_landing_file(name):
        (landing / name).mkdir(parents=True)
        (landing / name / "customers.xml").write_text(
            make_xml_document(
                make_customer_xml(name), make_customer_xml(PostalCode="x")
            )
        )

    def run_ingest():
        files = stream_documents(
            spark, str(landing), "Customer", max_files_per_trigger=1
        )
        ingest_xml(
            files,
            xsds["customer_v1"],
            warehouse,
            StreamRun(str(tmp_path / "checkpoint")),
        ).awaitTermination()

    write_landing_file("a")
    write_landing_file("b")
    with stopped_at("quarantined_records", after_write=True):
        run_ingest()
    write_landing_file("c")
    run_ingest()
    assert_rows(warehouse.raw.read().select("_CustomerID"), zip("abc"))
    assert warehouse.quarantine.read().count() == 3
    assert_rows(
        warehouse.raw.changes_since(None).select("_commit_version"), [(0,), (1,), (2,)]
    )


def test_producer_publishes_all_well_formed_records_after_restart(
    spark, awkward_dir, tmp_path
):
    records = list(
        {record.text: record for record in read_records(awkward_dir)}.values()
    )
    (tmp_path / "landing").mkdir()
    for i, record in enumerate(records):
        (tmp_path / "landing" / f"{i}.xml").write_text(
            make_xml_document(record.text), newline=""
        )
    topic = FolderTopic(spark, str(tmp_path), "customers")
    quarantine = Warehouse.in_folder(spark, str(tmp_path)).quarantine

    def run_producer():
        files = stream_documents(
            spark, str(tmp_path / "landing"), "Customer", max_files_per_trigger=20
        )
        publish_xml(
            files, topic, quarantine, StreamRun(str(tmp_path / "checkpoint"))
        ).awaitTermination()

    with stopped_at("customers"):
        run_producer()
    run_producer()
    messages = [record.message() for record in records if record.tree is not None]
    to_compact_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode
    assert_rows(
        topic.read(),
        [
            ("customers", msg.get("_CustomerID"), to_compact_json(msg))
            for msg in messages
        ],
    )
    assert quarantine.read().count() == len(records) - len(messages)
