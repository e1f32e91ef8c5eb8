"""Command line: run a job against a warehouse and show the table that it wrote, or run a named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.customers import ROW_TAG
from landfall.jobs import onboarding, raw_to_processed, republish, xml_to_raw
from landfall.plans import (
    deliveries,
    duplicates,
    extracts,
    feed,
    governance,
    merges,
    nested,
    streams,
    topic,
)
from landfall.session import build_session
from landfall.sources.topics import DEFAULT_TOPIC, FolderTopic, KafkaTopic, Topic
from landfall.sources.xml import read_records, stream_documents
from landfall.sources.xsd import Xsd
from landfall.streaming.ingest import ingest_topic, ingest_xml
from landfall.streaming.publish import publish_xml
from landfall.streaming.runner import StreamRun
from landfall.warehouse import Warehouse

_QUERY_MODULES = (
    deliveries,
    feed,
    merges,
    extracts,
    nested,
    governance,
    topic,
    streams,
    duplicates,
)

# The optional arguments that a named query may have.
_QUERY_OPTIONS = {
    "folder": {
        "help": "where to store the output; give a stopped run's folder to carry on"
    },
    "topic_name": {"help": "the topic to publish to"},
    "max_keys": {"type": int, "help": "the most map keys that may become columns"},
    "batch_bytes": {"type": int, "help": "the most bytes of input files in one batch"},
    "restore_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it names a zone",
    },
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv`` and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    options.command(spark or build_session(), options).show(options.rows)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of :mod:`landfall.plans` by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load XML files into the raw table, and their rejects into quarantine."""
    warehouse = _create_warehouse(spark, options)
    xsd = Xsd.from_file(spark, options.xsd)
    xml_to_raw.run(
        spark, options.landing, xsd, warehouse, options.label, options.split_files
    )
    return warehouse.raw.read()


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Like ingest, as a stream that loads each landed file once."""
    warehouse = _create_warehouse(spark, options)
    xsd = Xsd.from_file(spark, options.xsd)
    ingest_xml(
        _read_landing_stream(spark, options),
        xsd,
        warehouse,
        _create_stream_run(options),
    ).awaitTermination()
    return warehouse.raw.read()


def _replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Move the quarantined records that a newer XSD allows to the raw table, and show those that remain."""
    warehouse = Warehouse.in_folder(spark, options.warehouse)
    xsd = Xsd.from_file(spark, options.xsd)
    xml_to_raw.replay_quarantine(
        warehouse.quarantine, warehouse.raw, xsd, options.label
    )
    return warehouse.quarantine.read()


def _produce(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish landed XML records to a topic, and show those that had to be quarantined."""
    quarantine = _create_warehouse(spark, options).quarantine
    run = _create_stream_run(options)
    publish_xml(
        _read_landing_stream(spark, options),
        _create_topic(spark, options),
        quarantine,
        run,
    ).awaitTermination()
    return quarantine.read()


def _consume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a Kafka topic into the raw table, and its unusable messages into the dead letters."""
    warehouse = _create_warehouse(spark, options)
    messages = KafkaTopic(options.brokers, options.topic).stream(
        spark, options.batch_size
    )
    ingest_topic(messages, warehouse, _create_stream_run(options)).awaitTermination()
    return warehouse.raw.read()


def _refine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge what is new in the raw table into the processed table."""
    warehouse = _create_warehouse(spark, options)
    raw_to_processed.run(warehouse, options.run_time)
    return warehouse.processed.read()


def _republish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the whole processed table to a topic, to fill a new consumer."""
    processed = _create_warehouse(spark, options).processed.read()
    republish.run(processed, _create_topic(spark, options))
    return processed


def _onboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Infer the schema of unknown XML files, and store their records as one flat table."""
    return onboarding.run(
        read_records(spark, options.landing, options.row_tag, options.split_files),
        options.folder,
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a table of the warehouse."""
    return getattr(_create_warehouse(spark, options), options.table).read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of tables."""
    given = {name: getattr(options, name) for name in _QUERY_OPTIONS if name in options}
    return options.query(spark, options.data_dir, **given)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.database:
        return Warehouse.in_catalog(spark, options.database)
    return Warehouse.in_folder(spark, options.warehouse)


def _create_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    if options.brokers:
        return KafkaTopic(options.brokers, options.topic)
    return FolderTopic(spark, options.topic_folder, options.topic)


def _read_landing_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return stream_documents(
        spark, options.landing, ROW_TAG, options.split_files, options.batch_size
    )


def _create_stream_run(options: argparse.Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, options.interval)


def _build_parser() -> argparse.ArgumentParser:
    shown, tables, landing, xsd, stream, sink = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    shown.add_argument("--rows", type=int, default=20, help="rows to show")
    where = tables.add_mutually_exclusive_group(required=True)
    where.add_argument("--warehouse", help="folder of the Parquet tables")
    where.add_argument("--database", help="catalog database of the Delta tables")
    landing.add_argument("landing", help="folder of XML files")
    landing.add_argument(
        "--split-files",
        action="store_true",
        help="share each very large file among many tasks",
    )
    xsd.add_argument("--xsd", required=True, help="XML Schema of one record")
    stream.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream.add_argument(
        "--batch-size", type=int, help="most files or messages in one batch"
    )
    sink.add_argument("--topic", default=DEFAULT_TOPIC)
    where = sink.add_mutually_exclusive_group(required=True)
    where.add_argument("--brokers", help="Kafka bootstrap servers")
    where.add_argument("--topic-folder", help="folder that stands in for a broker")

    parser = argparse.ArgumentParser(
        prog="landfall", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            function.__name__.lstrip("_"), parents=parents, **_get_help_kwargs(function)
        )
        subparser.set_defaults(command=function)
        return subparser

    ingest = command(_ingest, landing, xsd, tables, shown)
    ingest.add_argument(
        "--label", help="name of this delivery; a second run with it loads nothing"
    )

    command(_watch, landing, xsd, tables, stream, shown)

    replay = command(_replay, xsd, shown)
    replay.add_argument(
        "--warehouse", required=True, help="folder of the Parquet tables"
    )
    replay.add_argument(
        "--label", required=True, help="name of this replay, to finish it after a stop"
    )

    command(_produce, landing, sink, tables, stream, shown)

    consume = command(_consume, tables, stream, shown)
    consume.add_argument("--topic", default=DEFAULT_TOPIC)
    consume.add_argument("--brokers", required=True, help="Kafka bootstrap servers")

    refine = command(_refine, tables, shown)
    refine.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time, UTC unless it names a zone",
    )

    command(_republish, tables, sink, shown)

    onboard = command(_onboard, landing, shown)
    onboard.add_argument(
        "--row-tag", required=True, help="the element that is one record"
    )
    onboard.add_argument(
        "--folder", required=True, help="new folder for the schema and the tables"
    )

    command(_show, tables, shown).add_argument(
        "table", choices=[field.name for field in fields(Warehouse)]
    )

    _add_named_queries(command(_query), shown)
    return parser


def _add_named_queries(
    parser: argparse.ArgumentParser, shown: argparse.ArgumentParser
) -> None:
    names = parser.add_subparsers(required=True, metavar="name")
    for name, query in get_named_queries().items():
        subparser = names.add_parser(name, parents=[shown], **_get_help_kwargs(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        for option, details in _QUERY_OPTIONS.items():
            if option in inspect.signature(query).parameters:
                subparser.add_argument(
                    "--" + option.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    **details
                )


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function)
    return {"help": text.partition("\n")[0].replace("%", "%%"), "description": text}
