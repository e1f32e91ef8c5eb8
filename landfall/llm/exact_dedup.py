"""Exact deduplication as a stateful stream, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the text with the most
code points, breaking ties by smallest id. Null, empty and blank texts form one group. Every row is counted, including
rows with a duplicate id, and exactly one row per group is marked ``kept``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import WHITESPACE_PATTERN, materialize_for_join, select_texts
from landfall.operators.joins import lookup_join
from landfall.session import scoped_settings
from landfall.sources import storage
from landfall.sources.datasets import stream_parquet
from landfall.streaming.runner import STATE_SETTINGS

_BATCH_BYTES_PER_CORE = 1 << 30
_CORPUS_BYTES_PER_STATE_PARTITION = 8 << 30

# A row's sort key within its duplicate group. The row with the smallest key is kept.
_CANDIDATE_TYPE = (
    "struct<shortness int, doc_id long, locator struct<file string, row long>>"
)
_STREAM_ROW_SCHEMA = f"digest string, claim {_CANDIDATE_TYPE}"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as a lowercase hex string."""
    return F.sha2(content, 256)


@dataclass(frozen=True)
class DedupStream:
    """Incrementally deduplicates the Parquet files that arrive in ``corpus``, across any number of runs.

    State is stored on disk in RocksDB and never expires. For each digest it holds the kept row's id, its locator (file
    path and row index) and a count, but no text. Each task pre-aggregates to one row per digest before the shuffle, so
    a hot key does not skew a state partition. Input files must not change once they have arrived.

    Attributes:
        folder: shared storage for the state and logs. Reuse the same folder to process only new files.
        digest: the hash function for the deduplication key. A weak hash affects performance but not correctness,
            because matches are verified byte by byte.
    """

    spark: SparkSession
    corpus: str
    folder: str
    digest: Callable[[Column], Column] = sha256
    max_bytes_per_trigger: int | None = None

    def catch_up(self) -> DataFrame:
        """Process new files and return the deduplication result for every row so far. Safe to retry after a failure.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        self._log_arrivals()
        self._update_state()
        fingerprints = self.spark.read.schema(_STREAM_ROW_SCHEMA).parquet(
            f"{self.folder}/arrivals"
        )
        rows_with_state = storage.materialize(
            lookup_join(fingerprints, self._state(), ["digest"], "inner"), "dedup-seen"
        )
        return _resolve_duplicates(rows_with_state, self._check_hits(rows_with_state))

    def _fingerprints(self, source_df: DataFrame) -> DataFrame:
        texts = select_texts(source_df, _row_locator(source_df))
        candidate = F.struct(
            (-F.length("text")).alias("shortness"), "doc_id", "locator"
        )
        return texts.select(
            self.digest(_text_without_whitespace()).alias("digest"),
            candidate.alias("claim"),
        )

    def _pace(self) -> int:
        return (
            self.max_bytes_per_trigger
            or _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )

    def _log_arrivals(self) -> None:
        """Read each new file once and log every row's digest and sort key."""
        writer = self._fingerprints(
            stream_parquet(self.spark, self.corpus, self._pace())
        ).writeStream
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/arrivals-progress"
        ).trigger(availableNow=True)
        writer.start(f"{self.folder}/arrivals", "parquet").awaitTermination()

    def _update_state(self) -> None:
        """Aggregate newly logged rows into the keyed state and append the updated entries to the changelog."""
        reader = self.spark.readStream.schema(_STREAM_ROW_SCHEMA).option(
            "maxBytesPerTrigger", self._pace()
        )
        entries = (
            reader.parquet(f"{self.folder}/arrivals")
            .groupBy("digest")
            .agg(*_state_aggregations())
        )
        writer = entries.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state"
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: batch_df.write.parquet(
                f"{self.folder}/entries", "append"
            )
        )
        cores = self.spark.sparkContext.defaultParallelism
        n_partitions = max(
            cores,
            storage.size_in_bytes(self.spark, self.corpus)
            // _CORPUS_BYTES_PER_STATE_PARTITION,
        )
        with scoped_settings(
            self.spark,
            {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_partitions)},
        ):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _state(self) -> DataFrame:
        """Return the latest state entry for each digest. Updates are monotonic, so replayed batches are harmless."""
        entries = self._log(
            "entries", f"digest string, keeper {_CANDIDATE_TYPE}, group_size long"
        )
        return entries.groupBy("digest").agg(
            F.min("keeper").alias("keeper"), F.max("group_size").alias("group_size")
        )

    def _check_hits(self, rows_with_state: DataFrame) -> DataFrame:
        """Detect hash collisions by comparing each unchecked digest match with its kept row, byte by byte.

        Returns the ``claim`` and ``content`` of the rows that differ. Only the texts being compared are shuffled.
        """
        schema = f"claim {_CANDIDATE_TYPE}, keeper {_CANDIDATE_TYPE}, content string"
        digest_matches = rows_with_state.filter("claim != keeper").select(
            "claim", "keeper"
        )
        unchecked = digest_matches.join(
            self._log("checks", schema), ["claim", "keeper"], "left_anti"
        )
        locator_hashes = F.explode(
            F.array(F.xxhash64("claim.locator"), F.xxhash64("keeper.locator"))
        ).alias("wanted")
        lookup_keys = materialize_for_join(
            unchecked.select(locator_hashes).distinct(), "dedup-wanted"
        )
        corpus_df = self.spark.read.parquet(self.corpus)
        join_condition = F.xxhash64("locator") == F.col("wanted")
        contents = select_texts(corpus_df, _row_locator(corpus_df)).join(
            lookup_keys, join_condition, "left_semi"
        )
        contents = contents.select(
            "locator", _text_without_whitespace().alias("content")
        )

        candidates = unchecked.withColumn("locator", F.col("claim.locator")).join(
            contents, "locator", "left"
        )
        candidates = candidates.withColumn("locator", F.col("keeper.locator"))
        pairs = lookup_join(
            candidates,
            contents.withColumnRenamed("content", "kept_content"),
            ["locator"],
        )
        is_collision = F.coalesce(
            F.col("content") != F.col("kept_content"),
            F.raise_error("A file of the corpus is gone"),
        )
        collision_content = F.when(is_collision, F.col("content")).alias("content")
        pairs.select("claim", "keeper", collision_content).write.parquet(
            f"{self.folder}/checks", "append"
        )
        mismatches = (
            self._log("checks", schema).filter(F.isnotnull("content")).distinct()
        )
        collisions = rows_with_state.join(mismatches, ["claim", "keeper"]).select(
            "digest", "claim", "content"
        )
        return storage.materialize(collisions, "dedup-collisions")

    def _log(self, name: str, schema: str) -> DataFrame:
        if not storage.list_names(self.spark, f"{self.folder}/{name}"):
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
                .select("row.*")
            )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")


def find_exact_duplicates(spark: SparkSession, corpus_path: str) -> DataFrame:
    """Run a new :class:`DedupStream` over the Parquet file or folder at ``corpus_path`` and return its results."""
    return DedupStream(
        spark, corpus_path, storage.new_work_folder(spark, "exact-dedup")
    ).catch_up()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the kept row of each duplicate group, with all its columns.

    A plain scan of a Parquet folder is streamed from its source path. Any other DataFrame is staged to Parquet first.
    """
    spark = docs.sparkSession
    corpus_path = _get_scan_path(docs)
    row_struct = F.struct("*")
    if corpus_path is None:
        corpus_path = storage.new_work_folder(spark, "dedup-corpus")
        docs.select(
            "doc_id", "text", row_struct.withField("text", F.lit("")).alias("row")
        ).write.parquet(corpus_path)
        row_struct = F.col("row").withField("text", F.col("text"))
    duplicates = (
        find_exact_duplicates(spark, corpus_path).filter("NOT kept").select("locator")
    )
    duplicates = materialize_for_join(
        duplicates, "dedup-dropped", F.octet_length("locator.file")
    )
    corpus_df = spark.read.parquet(corpus_path)
    rows = corpus_df.filter(F.isnotnull("doc_id")).select(
        row_struct.alias("row"), _row_locator(corpus_df)
    )
    return rows.join(duplicates, "locator", "left_anti").select("row.*")


def _row_locator(source_df: DataFrame) -> Column:
    """Return a struct of the file path and row index for each row of a Parquet scan."""
    metadata = source_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _text_without_whitespace() -> Column:
    return F.regexp_replace("text", WHITESPACE_PATTERN, "")


def _state_aggregations() -> list[Column]:
    return [F.min("claim").alias("keeper"), F.count("*").alias("group_size")]


def _resolve_duplicates(rows_with_state: DataFrame, collisions: DataFrame) -> DataFrame:
    """Derive each row's result from the state, splitting hash collisions into separate groups by content."""
    if not collisions.isEmpty():
        collision_counts = collisions.groupBy("digest").agg(
            F.count("*").alias("strays")
        )
        verified = lookup_join(
            rows_with_state.join(collisions, "claim", "left_anti"),
            collision_counts,
            ["digest"],
        )
        verified = verified.withColumn(
            "group_size", F.col("group_size") - F.zeroifnull("strays")
        )
        regrouped = lookup_join(
            collisions,
            collisions.groupBy("digest", "content").agg(*_state_aggregations()),
            ["digest", "content"],
        )
        rows_with_state = verified.drop("strays").unionByName(regrouped.drop("content"))
    keep_id = F.col("keeper.doc_id").alias("keep_id")
    is_kept = (F.col("claim") == F.col("keeper")).alias("kept")
    return rows_with_state.select(
        "claim.doc_id", keep_id, "group_size", is_kept, "digest", "claim.locator"
    )


def _get_scan_path(docs: DataFrame) -> str | None:
    """Return the source path if ``docs`` is a full, untransformed scan of a Parquet file or folder, else ``None``."""
    first_file = next(iter(docs.inputFiles()), "")
    if not first_file.endswith(".parquet") or "_metadata" in map(
        str.lower, docs.columns
    ):
        return None
    uri = unquote(
        first_file.rpartition("/")[0]
        if first_file.rpartition("/")[2].startswith("part-")
        else first_file
    )
    candidate_paths = [urlparse(uri).path, uri] if uri.startswith("file:") else [uri]
    return next(
        (
            path
            for path in candidate_paths
            if docs.sameSemantics(docs.sparkSession.read.parquet(path))
        ),
        None,
    )
