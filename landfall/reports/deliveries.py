"""Audit and data quality reports for delivered XML files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.customers import CUSTOMER_ID, ROOT_TAG, ROW_TAG
from landfall.functions.expressions import first_matching_label
from landfall.functions.xml import WHITESPACE_CHARS, extract_xml_nodes, shape
from landfall.operators.joins import lookup_join
from landfall.operators.lineage import SOURCE_FILE
from landfall.operators.quarantine import CORRUPT_RECORD, split_valid
from landfall.operators.sampling import sample_per_group
from landfall.operators.validation import conforms_to_xsd_fast
from landfall.operators.xml_records import (
    CONTENT,
    RECORD,
    RECORD_INDEX,
    validate_records,
    parse_records,
    extract_record_texts,
)
from landfall.operators.xml_schema import explode_record_nodes, violation_reason
from landfall.session import repartition_small_scan
from landfall.sources.deliveries import delivered_records, rejected_records
from landfall.sources.storage import materialize
from landfall.sources.xsd import Xsd

# The ID is the only required attribute of a customer, and the postal code is the only numeric field.
_CUSTOMER_REASONS = {
    "missing_attribute": "missing_id",
    "bad_unsigned_int": "bad_postal_code",
}


def describe_files(files: DataFrame, xsd: Xsd, *extra_cols: Column | str) -> DataFrame:
    """Return ``extra_cols``, ``records``, ``valid_records`` and ``quarantined_records`` for each ``file_id``.

    All columns are computed in a single pass over the documents.
    """
    files_df = repartition_small_scan(files).select("file_id", *extra_cols, CONTENT)
    records = files_df.withColumn(
        RECORD, F.explode_outer(extract_record_texts(F.col(CONTENT), ROW_TAG))
    )
    return (
        validate_records(records, xsd)
        .groupBy(files_df.drop(CONTENT).columns)
        .agg(
            F.count(RECORD).alias("records"),
            (F.count(RECORD) - F.count(CORRUPT_RECORD)).alias("valid_records"),
            F.count(CORRUPT_RECORD).alias("quarantined_records"),
        )
    )


def file_audit(files: DataFrame, xsd: Xsd) -> DataFrame:
    """Report each file's state, its record counts, and the earlier file it duplicates, if any.

    Duplicates are detected by SHA-256 digest to avoid shuffling document contents.
    """
    trimmed_content = F.rtrim(CONTENT, F.lit(WHITESPACE_CHARS))
    file_state = first_matching_label(
        unreadable=F.isnull(CONTENT),
        blank=trimmed_content == "",
        cut_off=~trimmed_content.endswith(f"</{ROOT_TAG}>"),
        otherwise="complete",
    )
    extra_cols = (
        "file_path",
        "landed_at",
        file_state.alias("file_state"),
        F.sha2(CONTENT, 256).alias("digest"),
    )
    file_stats = materialize(describe_files(files, xsd, *extra_cols), "file-details")
    originals = file_stats.groupBy("digest").agg(
        F.min(_arrival_order()).file_id.alias("original")
    )
    audit_df = lookup_join(file_stats, originals, ["digest"])
    return audit_df.withColumn("copy_of", F.nullif("original", "file_id")).drop(
        "landed_at", "digest", "original"
    )


def violation_reasons(files: DataFrame, xsd: Xsd) -> DataFrame:
    """Count rejected records and their source files by sender and first violated rule.

    Only rejected records are parsed into nodes, once per record shape.
    """
    rejected_df = rejected_records(files, xsd, "sender", "file_id")
    reason = violation_reason(F.col("nodes"), xsd.declarations(ROW_TAG))
    return (
        rejected_df.withColumn("nodes", extract_xml_nodes(shape(F.col(CORRUPT_RECORD))))
        .groupBy("sender", reason.alias("reason"))
        .agg(F.count("*").alias("records"), F.count_distinct("file_id").alias("files"))
        .replace(_CUSTOMER_REASONS, subset=["reason"])
    )


def schema_drift(files: DataFrame, xsd: Xsd) -> DataFrame:
    """Report paths in each sender's well-formed records that ``xsd`` does not declare, and when they were seen."""
    declared_paths = [declaration.path for declaration in xsd.declarations(ROW_TAG)]
    records = delivered_records(files, "sender", "file_id", "landed_at")
    drift_candidates = records.filter(~conforms_to_xsd_fast(F.col(RECORD), xsd))
    return (
        explode_record_nodes(drift_candidates.withColumn(RECORD, shape(F.col(RECORD))))
        .filter(F.col("is_first") & ~F.col("path").isin(declared_paths))
        .groupBy("sender", "path")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("file_id").alias("files"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )


def source_trace(files: DataFrame, xsd: Xsd) -> DataFrame:
    """Return the first and last source file for each customer, considering valid records only."""
    records = delivered_records(files, "file_id", "file_path", "landed_at")
    valid_df = split_valid(
        parse_records(records, StructType().add(CUSTOMER_ID, "string"), xsd)
    ).verified
    counts_per_file = valid_df.groupBy(
        CUSTOMER_ID, "landed_at", "file_id", "file_path"
    ).count()
    first_file = F.min(_arrival_order("file_path"))
    last_file = F.max(_arrival_order("file_path"))
    return counts_per_file.groupBy(CUSTOMER_ID).agg(
        first_file.file_path.alias("first_file_path"),
        first_file.landed_at.alias("first_landed_at"),
        last_file.file_path.alias(SOURCE_FILE),
        last_file.landed_at.alias("last_landed_at"),
        F.sum("count").alias("records"),
        F.count("*").alias("files"),
    )


def sample_rejected_records(
    files: DataFrame, xsd: Xsd, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` rejected records per sender and attach the sender's total reject count."""
    rejected_df = materialize(
        rejected_records(files, xsd, "sender", "file_id"), "rejects"
    )
    sampled_df = sample_per_group(
        rejected_df, "sender", ["file_id", RECORD_INDEX], sample_size, seed
    )
    totals = rejected_df.groupBy(F.col("sender").alias("counted")).agg(
        F.count("*").alias("sender_rejects")
    )
    return sampled_df.join(totals, F.col("sender").eqNullSafe(F.col("counted"))).select(
        "sender", "file_id", CORRUPT_RECORD, "sender_rejects"
    )


def _arrival_order(*extra_cols: str) -> Column:
    """Build a sort key that orders files by arrival time, with the file ID as a tiebreaker."""
    return F.struct("landed_at", "file_id", *extra_cols)
