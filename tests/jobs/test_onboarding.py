"""Tests for listing the values of a feed with an unknown schema. Records are synthetic, some deliberately malformed."""

from pyspark.sql.types import StructType
from landfall.operators.quarantine import split_valid
from landfall.operators.xml_schema import decode_case_sensitive

BROKEN, CUT_OFF = "<R><a>1 & 2</a></R>", "<R><a>"
DOCUMENTS_SCHEMA = "file long, content string"


def make_xml_record(value):
    return f"<R><a>{value}</a></R>"


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows read from files. The plan must have one scan and no shuffle."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_valid_and_corrupt_splits_scan_only_their_own_rows(spark):
    records = [make_xml_record(i) if i % 20 else BROKEN for i in range(1000)]
    decoded_df = decode_case_sensitive(
        spark.createDataFrame(zip(records), "record string"),
        StructType().add("a", "long"),
    )
    assert decoded_df.columns == ["a", "_corrupt_record"]
    assert [count_scanned_rows(split_df) for split_df in split_valid(decoded_df)] == [
        950,
        50,
    ]
