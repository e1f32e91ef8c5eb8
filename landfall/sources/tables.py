"""The interface for job output tables, and an implementation backed by a plain Parquet directory."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from landfall.functions.names import column, columns
from landfall.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INSERT,
    changes_since,
)
from landfall.operators.merge import (
    MergeRule,
    classify_matches,
    get_rows_to_insert,
    require_unambiguous,
    apply_updates_and_deletes,
)
from landfall.session import persisted, scoped_settings
from landfall.sources import storage

_FILE = "__file"
_REPLACED_MANIFEST = "_replaced.txt"
_COMMIT_FIELDS = (
    StructField(COMMIT_VERSION, LongType()),
    StructField(COMMIT_TIMESTAMP, TimestampType()),
)

# Every file has a fixed open cost, so prevent AQE from coalescing many small partitions into a single task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


class BatchLabel(str):
    """The write label of a micro-batch. Unlike other labels, these increase monotonically within a ``stream``."""

    stream: str
    batch: int

    def __new__(cls, stream: str, batch: int) -> "BatchLabel":
        label = super().__new__(cls, f"{stream}-{batch}")
        label.stream, label.batch = stream, batch
        return label


class Table(Protocol):
    """The table operations that jobs depend on.

    ``label`` is an idempotency key: a labelled write is applied at most once, so it is safe to retry after a restart.
    """

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df`` atomically."""

    def merge(
        self, source: DataFrame, rule: MergeRule, label: str | None = None
    ) -> None:
        """Upsert ``source`` atomically. Fails if multiple source rows match the same target row."""

    def changes_since(self, watermark: datetime | None) -> DataFrame:
        """Return the change feed starting at ``watermark``, or the full feed if it is ``None``."""


@dataclass(frozen=True)
class ParquetTable:
    """A :class:`Table` backed by a plain Parquet directory: ``spark.read.parquet(path)`` returns its current rows.

    New rows are written to a staging directory under ``_writes``, which Parquet readers skip. The staged files are
    then moved into the table, and replaced files are archived in ``_writes/done/<label>``; nothing is deleted.
    Interrupted moves are completed on the next access. Concurrent appends are supported. Merges and rewrites
    require that a single job owns the table, and they invalidate any DataFrame read before the write.

    Attributes:
        change_feed: if true, the table is append-only and each append is partitioned by commit version and timestamp.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    change_feed: bool = False

    def read(self) -> DataFrame:
        """Return the table's current rows with the declared schema."""
        return self._scan().select(columns(self.schema.names))

    def changes_since(self, watermark: datetime | None) -> DataFrame:
        """Return rows appended at or after ``watermark`` as inserts. Older partitions are pruned.

        Appends are timestamped at commit rather than at start, so a watermark cannot skip a slow append.
        """
        if not self.change_feed:
            raise ValueError(f"{self.path} has no change feed")
        change_type = F.lit(INSERT).alias(CHANGE_TYPE)
        feed = self._scan().select(
            *columns(self.schema.names), change_type, COMMIT_VERSION, COMMIT_TIMESTAMP
        )
        return changes_since(feed, watermark)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, matching columns by name and dropping any that are not in the table."""
        if not self.has_label(label):
            self._write(df, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if not self.has_label(label):
            self._write(df, label, self._scan().inputFiles())

    def merge(
        self, source: DataFrame, rule: MergeRule, label: str | None = None
    ) -> None:
        """Upsert ``source``, rewriting only the files with changed rows. One column-pruned scan finds those files."""
        if self.has_label(label):
            return
        if not self._has_files():
            self._write(get_rows_to_insert(source, None, self.schema, rule), label)
            return
        target_df = self._scan()
        cols = columns(self.schema.names)
        with persisted(source):
            require_unambiguous(target_df.select(cols), source, rule)
            matches = classify_matches(target_df, source, rule, _FILE)
            matches, metrics = storage.materialize_and_measure(
                matches, "matches", F.collect_set(_FILE).alias("files")
            )
            updated_df = apply_updates_and_deletes(
                target_df.filter(_in_files(metrics["files"])).select(cols), source, rule
            )
            self._write(
                updated_df.union(
                    get_rows_to_insert(source, matches, self.schema, rule)
                ),
                label,
                metrics["files"],
            )

    def rewrite(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Rewrite the files containing rows selected by ``row_filter``, applying ``transform`` to all their rows."""
        if not self.has_label(label):
            target_df = self._scan()
            files = (
                row_filter(target_df).agg(F.collect_set(_FILE)).first()[0]
                if self._has_files()
                else []
            )
            self._write(
                transform(
                    target_df.filter(_in_files(files)).select(
                        columns(self.schema.names)
                    )
                ),
                label,
                files,
            )

    def has_label(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is not None and not re.fullmatch(r"[\w-]+", label, re.ASCII):
            raise ValueError(
                f"A label may hold letters, digits, '_' and '-' only, not {label!r}"
            )
        self._finish_writes()
        return label is not None and storage.exists(
            self.spark, self._folder("done", label)
        )

    def _scan(self) -> DataFrame:
        """Read all stored columns plus each row's file path."""
        self._finish_writes()
        schema = StructType(
            [*self.schema, *(_COMMIT_FIELDS if self.change_feed else ())]
        )
        if not self._has_files():
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return (
                self.spark.range(0).select(*null_cols, F.lit("").alias(_FILE)).limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .withColumn(_FILE, F.col("_metadata.file_path"))
        )

    def _has_files(self) -> bool:
        return bool(_list_visible_names(self.spark, self.path))

    def _folder(self, state: str, name: str = "") -> str:
        return f"{self.path}/_writes/{state}/{name}"

    def _write(
        self, df: DataFrame, label: str | None, replaced_files: Collection[str] = ()
    ) -> None:
        if replaced_files and self.change_feed:
            raise ValueError(
                f"{self.path} has a change feed, so rows can only be added to it"
            )
        attempt_id = uuid.uuid4().hex
        staging_dir = self._folder("open", attempt_id)
        df = df.select(columns(self.schema.names))
        with scoped_settings(
            df.sparkSession, _PARALLEL_WRITE_SETTINGS if self.partition_by else {}
        ):
            balanced_writer(df.to(self.schema.toNullable()), self.partition_by).parquet(
                staging_dir
            )
        if replaced_files:
            depth = 2 if self.partition_by else 1
            relative_paths = (
                "/".join(uri.split("/")[-depth:]) for uri in replaced_files
            )
            storage.write_text(
                self.spark,
                f"{staging_dir}/{_REPLACED_MANIFEST}",
                "\n".join(relative_paths),
            )
        storage.move(
            self.spark, {staging_dir: self._folder("ready", label or attempt_id)}
        )
        self._finish_writes()

    def _finish_writes(self) -> None:
        """Commit fully staged writes by moving their files into place. Safe to call from concurrent processes."""
        for name in storage.list_names(self.spark, self._folder("ready")):
            staging_dir, moves = self._folder("ready", name), {}
            if storage.exists(self.spark, f"{staging_dir}/{_REPLACED_MANIFEST}"):
                for file in storage.read_text(
                    self.spark, f"{staging_dir}/{_REPLACED_MANIFEST}"
                ).split("\n"):
                    moves[f"{self.path}/{unquote(file)}"] = (
                        f"{staging_dir}/_{quote(file, safe='')}"
                    )
            if self.change_feed:
                storage.make_folder(self.spark, self._folder("done", name))
                moves[staging_dir] = self._next_commit()
            else:
                moves |= {
                    f"{staging_dir}/{file}": f"{self.path}/{file}"
                    for file in self._files_in(staging_dir)
                }
                moves[staging_dir] = self._folder("done", name)
            storage.move(self.spark, moves)

    def _files_in(self, folder: str) -> list[str]:
        names = _list_visible_names(self.spark, folder)
        if self.partition_by is None:
            return names
        return [
            f"{name}/{file}"
            for name in names
            for file in _list_visible_names(self.spark, f"{folder}/{name}")
        ]

    def _next_commit(self) -> str:
        versions = [
            int(name.partition("=")[2])
            for name in _list_visible_names(self.spark, self.path)
        ]
        now = quote(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%fZ}")
        return f"{self.path}/{COMMIT_VERSION}={max(versions, default=-1) + 1}/{COMMIT_TIMESTAMP}={now}"


def balanced_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    """Return a writer that writes one file per small partition and splits large partitions across tasks."""
    if partition_by is None:
        return df.write
    return df.hint("rebalance", column(partition_by)).write.partitionBy(partition_by)


def _list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the data files and partition directories in ``folder`` that are visible to Spark readers."""
    return [
        name
        for name in storage.list_names(spark, folder)
        if re.match("[^._]|_.*=", name)
    ]


def _in_files(files: Sequence[str]) -> Column:
    """Build a file metadata predicate that lets Spark prune all files except ``files``."""
    return F.col(_FILE).isin(list(files))
