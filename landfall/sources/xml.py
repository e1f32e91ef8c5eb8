"""Read XML files into one row per record, tagged with its source file.

All reads load UTF-8 files as text, split them into records, and delegate validation and parsing to
:mod:`landfall.operators.xml_records`. Spark's XML file source is not used because it drops the rest of a file after an
end tag that is missing or contains a space.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from landfall.operators.joins import lookup_join
from landfall.operators.lineage import SOURCE_FILE, source_file
from landfall.operators.xml_records import (
    CONTENT,
    RECORD_INDEX,
    parse_records,
    split_records,
)
from landfall.operators.xml_schema import (
    decode_case_sensitive,
    infer_nodes,
    to_read_schema,
)
from landfall.session import set_default_conf
from landfall.sources.storage import materialize
from landfall.sources.xsd import Xsd

BATCH_BYTES_PER_CORE = 128 << 20

_BLOCK_START = "block_start"
_FILE_SIZE = "file_size"


def read_documents(
    spark: SparkSession, path: str, row_tag: str, split_files: bool = False
) -> DataFrame:
    """Read each file under ``path`` into a ``content`` column, for use with :func:`extract_records`.

    Args:
        split_files: split each file into chunks at the end tag of ``row_tag``, so that it is read in parallel and no
            task holds the whole file in memory. Yields the same records at the cost of a second pass over the files.
    """
    return _load_documents(spark.read, path, row_tag, split_files)


def stream_documents(
    spark: SparkSession,
    path: str,
    row_tag: str,
    split_files: bool = False,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving files under ``path``, in the same format as :func:`read_documents`.

    Micro-batches contain whole files and are always bounded, by one of the two limits or by ``BATCH_BYTES_PER_CORE``.
    """
    cores = spark.sparkContext.defaultParallelism
    # Cap file listing parallelism; otherwise every batch launches one task per file just to list it again.
    set_default_conf(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", 2 * cores
    )
    if max_files_per_trigger is None and max_bytes_per_trigger is None:
        max_bytes_per_trigger = BATCH_BYTES_PER_CORE * cores
    limits = {
        "maxFilesPerTrigger": max_files_per_trigger,
        "maxBytesPerTrigger": max_bytes_per_trigger,
    }
    reader = spark.readStream.options(
        **{name: limit for name, limit in limits.items() if limit is not None}
    )
    return _load_documents(reader, path, row_tag, split_files)


def extract_records(documents: DataFrame, row_tag: str) -> DataFrame:
    """Extract the raw XML of each ``row_tag`` element in a batch of documents into a ``record`` column.

    A truncated record at the end of a file is kept so that it can be quarantined.
    """
    if _BLOCK_START in documents.columns:
        documents = _with_end_tags(documents, f"</{row_tag}>")
    return split_records(documents, row_tag, keep_unfinished=True).drop(RECORD_INDEX)


def read_records(
    spark: SparkSession, path: str, row_tag: str, split_files: bool = False
) -> DataFrame:
    """Read the files under ``path`` and split them into records with :func:`extract_records`."""
    return extract_records(read_documents(spark, path, row_tag, split_files), row_tag)


def read_xml(
    spark: SparkSession,
    path: str,
    row_tag: str,
    schema: StructType | None = None,
    xsd: Xsd | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Parse the ``row_tag`` elements under ``path`` into columns, keeping invalid ones as text in ``_corrupt_record``.

    Args:
        schema: the record schema. If omitted, it is inferred from all records, which reads the data twice and
            may infer a numeric type for an all-digit ID.
        xsd: the XML Schema to validate each record against. It is distributed to executors through shared storage.
    """
    records = read_records(spark, path, row_tag, split_files)
    if schema is None:
        schema = to_read_schema(infer_nodes(records), records.columns)
    # XSD validation rejects names with the wrong case, so records can be parsed directly when an XSD is given.
    return (
        decode_case_sensitive(records, schema)
        if xsd is None
        else parse_records(records, schema, xsd)
    )


def _load_documents(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    row_tag: str,
    split_files: bool,
) -> DataFrame:
    text_options = {"lineSep": f"</{row_tag}>"} if split_files else {"wholetext": True}
    df = reader.option("recursiveFileLookup", True).text(path, **text_options)
    metadata = [
        F.col("_metadata.file_block_start").alias(_BLOCK_START),
        F.col("_metadata.file_size").alias(_FILE_SIZE),
    ]
    return df.select(
        source_file(df).alias(SOURCE_FILE),
        F.col("value").alias(CONTENT),
        *metadata * split_files,
    )


def _with_end_tags(chunks: DataFrame, end_tag: str) -> DataFrame:
    """Restore the end tag that was stripped from each chunk as the line separator.

    Only a file's last chunk may have had no end tag. In that case, the chunks plus one tag each exceed the file size.
    """
    indexed = chunks.withColumn(
        "place", F.struct(_BLOCK_START, F.monotonically_increasing_id())
    )
    lacks_end_tag = F.sum(F.octet_length(CONTENT) + len(end_tag.encode())) > F.max(
        _FILE_SIZE
    )
    file_endings = indexed.groupBy(SOURCE_FILE).agg(
        F.when(lacks_end_tag, F.max("place")).alias("open_place")
    )
    is_unterminated = F.col("place") == F.col("open_place")
    restored = (
        F.when(is_unterminated, F.col(CONTENT))
        .otherwise(F.concat(CONTENT, F.lit(end_tag)))
        .alias(CONTENT)
    )
    return lookup_join(
        indexed, materialize(file_endings, "file-endings"), [SOURCE_FILE]
    ).select(SOURCE_FILE, restored)
