"""Tests for reading XML files. The records are synthetic, and some are intentionally malformed."""

import pytest

from landfall.customers import RECORD_SCHEMA
from landfall.operators.quarantine import split_valid
from landfall.operators.xml_records import parse_records, split_records
from landfall.session import persisted, scoped_settings
from landfall.sources.storage import materialize, new_work_folder
from landfall.sources.xml import read_xml, extract_records, stream_documents
from landfall.sources.xsd import Declaration, Xsd
from landfall.streaming.runner import StreamRun
from tests.support.awkward import PHONE_XML, make_customer_xml, make_xml_document
from tests.support.rows import assert_rows, get_executed_plan, collect_tuples

XML_WITH_FAX = make_customer_xml("fax").replace(
    PHONE_XML, PHONE_XML + "<Fax>555-0101</Fax>"
)
MALFORMED_XML = make_customer_xml("amp", CompanyName="A & B")
NEGATIVE_POSTAL_CODE_XML = make_customer_xml("neg", PostalCode="-1")


def write_landing_files(folder, **documents):
    folder.mkdir(exist_ok=True)
    for name, content in documents.items():
        (folder / f"{name}.xml").write_text(content)
    return str(folder)


def as_whole_files(spark, landing, xsd=None):
    return read_xml(spark, landing, "Customer", RECORD_SCHEMA, xsd)


def as_split_files(spark, landing, xsd=None):
    return read_xml(spark, landing, "Customer", RECORD_SCHEMA, xsd, split_files=True)


def without_a_schema(spark, landing, xsd=None):
    return read_xml(spark, landing, "Customer", xsd=xsd)


def as_a_stream_of_parts(spark, landing, xsd=None):
    batches = []
    run_config = StreamRun(new_work_folder(spark, "test"))

    def capture_batch(batch_df, label):
        batches.append(materialize(extract_records(batch_df, "Customer"), "test"))

    run_config.start(
        stream_documents(spark, landing, "Customer", split_files=True), capture_batch
    ).awaitTermination()
    return parse_records(*batches, RECORD_SCHEMA, xsd)


@pytest.fixture(
    params=[as_whole_files, as_split_files, without_a_schema, as_a_stream_of_parts]
)
def read(request):
    return request.param


def test_quarantines_invalid_records_and_keeps_valid_records(
    spark, tmp_path, xsds, read
):
    mixed_xml = make_xml_document(
        MALFORMED_XML,
        make_customer_xml("007", PostalCode="00501"),
        XML_WITH_FAX,
        NEGATIVE_POSTAL_CODE_XML,
        make_customer_xml("last"),
    )
    landing = write_landing_files(
        tmp_path, mixed=mixed_xml, empty="", none=make_xml_document()
    )
    with persisted(read(spark, landing, xsds["customer_v1"])) as parsed_df:
        valid_df, quarantined_df = split_valid(parsed_df)
        assert_rows(
            valid_df.select("_CustomerID", "FullAddress.PostalCode"),
            [("007", 501), ("last", 89073)],
        )
        assert_rows(
            quarantined_df,
            [(MALFORMED_XML,), (XML_WITH_FAX,), (NEGATIVE_POSTAL_CODE_XML,)],
        )
        assert collect_tuples(parsed_df.select("meta_source_file_path").distinct()) == [
            (f"file:{landing}/mixed.xml",)
        ]


def test_quarantines_partial_record_in_truncated_file(spark, tmp_path, read):
    landing = write_landing_files(
        tmp_path,
        cut=make_xml_document(make_customer_xml("whole"), make_customer_xml("half"))[
            :-120
        ],
    )
    with persisted(read(spark, landing)) as parsed_df:
        valid_df, quarantined_df = split_valid(parsed_df)
        assert collect_tuples(valid_df.select("_CustomerID")) == [("whole",)]
        assert [text[:28] for (text,) in collect_tuples(quarantined_df)] == [
            '<Customer CustomerID="half">'
        ]


def test_quarantines_record_missing_only_end_tag(spark, tmp_path, xsds, read):
    unclosed_xml = make_customer_xml("cut").removesuffix("</Customer>")
    landing = write_landing_files(
        tmp_path,
        cut=f"\ufeff{make_customer_xml('é')}{unclosed_xml}",
        exact=f"\ufeff{make_customer_xml('😀')}",
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        valid_df, quarantined_df = split_valid(
            read(spark, landing, xsds["customer_v1"])
        )
        assert_rows(valid_df.select("_CustomerID"), [("é",), ("😀",)])
        assert_rows(quarantined_df, [(unclosed_xml,)])


def test_whitespace_in_end_tag_does_not_drop_subsequent_records(spark, tmp_path, read):
    spaced_tag_xml = make_customer_xml("first").replace("</Customer>", "</Customer >")
    records_df = read(
        spark,
        write_landing_files(
            tmp_path, one=make_xml_document(spaced_tag_xml, make_customer_xml("second"))
        ),
    )
    assert_rows(
        records_df.select("_CustomerID", "_corrupt_record"),
        [("first", None), ("second", None)],
    )


def test_type_mismatch_marks_record_as_corrupt(spark, tmp_path):
    wrong_type_xml = make_customer_xml(PostalCode="x")
    records_df = as_whole_files(
        spark,
        write_landing_files(
            tmp_path,
            one=make_xml_document(
                wrong_type_xml, make_customer_xml("blank", PostalCode="")
            ),
        ),
    )
    assert_rows(
        records_df.select("_CustomerID", "_corrupt_record"),
        [(None, wrong_type_xml), ("blank", None)],
    )


def test_large_file_is_split_across_partitions(spark, tmp_path, xsds):
    landing = write_landing_files(
        tmp_path,
        large=make_xml_document(
            *(make_customer_xml(f"é{number}") for number in range(1000))
        ),
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        records_df = as_split_files(spark, landing, xsds["customer_v1"]).select(
            "_CustomerID"
        )
        assert records_df.rdd.getNumPartitions() > 50
        assert_rows(records_df, [(f"é{number}",) for number in range(1000)])


def test_split_valid_handles_inferred_schema_without_corrupt_records(spark, tmp_path):
    valid_df, quarantined_df = split_valid(
        read_xml(
            spark,
            write_landing_files(tmp_path, good=make_xml_document(XML_WITH_FAX)),
            "Customer",
        )
    )
    assert collect_tuples(valid_df.select("_CustomerID", "Fax")) == [
        ("fax", "555-0101")
    ]
    assert quarantined_df.isEmpty()


def test_driver_local_xsd_is_distributed_to_executors(spark, tmp_path, xsds):
    xsd_path = tmp_path / "only_on_this_machine.xsd"
    xsd_path.write_text(xsds["customer_v1"].text)
    landing = write_landing_files(
        tmp_path / "landing",
        one=make_xml_document(make_customer_xml("good"), XML_WITH_FAX),
    )
    records_df = read_xml(
        spark, landing, "Customer", RECORD_SCHEMA, Xsd.from_file(spark, str(xsd_path))
    )
    assert_rows(
        records_df.select("_CustomerID", "_corrupt_record"),
        [("good", None), (None, XML_WITH_FAX)],
    )


def test_xsd_publish_is_idempotent(spark, xsds):
    xsd = xsds["customer_v1"]
    assert (
        xsd.publish(spark) == xsd.publish(spark) != xsds["customer_v2"].publish(spark)
    )
    assert Xsd.from_file(spark, xsd.publish(spark)) == xsd


def test_split_records_ignores_many_unclosed_start_tags(spark):
    documents_df = spark.createDataFrame(
        [(make_customer_xml() + "<Customer >" * 200_000,)], "content string"
    )
    assert_rows(split_records(documents_df, "Customer"), [(0, make_customer_xml())])


def test_filtering_valid_records_parses_xml_only_once(spark):
    records_df = spark.createDataFrame([(make_customer_xml(),)], "record string")
    assert (
        get_executed_plan(
            split_valid(parse_records(records_df, RECORD_SCHEMA)).verified
        ).count("from_xml")
        == 1
    )


def make_xsd(content):
    return Xsd(
        '<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">'
        f'<xs:element name="R"><xs:complexType>{content}</xs:complexType></xs:element></xs:schema>'
    )


def test_declarations_of_inline_types():
    xsd = make_xsd(
        '<xs:sequence><xs:element name="Box" minOccurs="0" maxOccurs="unbounded"><xs:complexType>'
        '<xs:attribute name="id" type="xs:unsignedInt" use="required"/></xs:complexType></xs:element></xs:sequence>'
    )
    box, box_id = xsd.declarations("R")
    assert box == Declaration("Box", "", 0, float("inf"))
    assert (*box_id, box_id.path, box_id.parent) == (
        "Box/@id",
        "unsignedInt",
        1,
        1,
        "Box._id",
        "Box",
    )


def test_declarations_rejects_unsupported_construct_or_unknown_element():
    with pytest.raises(ValueError, match="choice"):
        make_xsd('<xs:choice><xs:element name="A"/></xs:choice>').declarations("R")
    with pytest.raises(ValueError, match="'Other'"):
        make_xsd("").declarations("Other")
