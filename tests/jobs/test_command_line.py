"""End-to-end CLI tests, from landing files to tables and topics. All records are synthetic."""

import pytest

from landfall.cli import main
from landfall.operators.flatten import TooManyKeysError
from landfall.sources.topics import FolderTopic
from tests.support.awkward import PHONE_XML, make_customer_xml, make_xml_document
from tests.support.rows import assert_rows


@pytest.fixture
def landing(tmp_path):
    with_fax = make_customer_xml("FAXED").replace(
        PHONE_XML, PHONE_XML + "<Fax>555-0101</Fax>"
    )
    malformed = make_customer_xml("AMP", CompanyName="A & B")
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "one.xml").write_text(
        make_xml_document(make_customer_xml("FIRST"), with_fax, malformed)
    )
    return tmp_path / "landing"


@pytest.fixture
def warehouse(tmp_path):
    """Write ``--warehouse`` to a per-environment arguments file and return its ``@file`` reference."""
    (tmp_path / "test.args").write_text(f"--warehouse\n{tmp_path / 'warehouse'}\n")
    return f"@{tmp_path / 'test.args'}"


@pytest.fixture
def printed(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_cli


def test_pipeline_from_landing_to_processed_to_topic(
    spark, printed, landing, warehouse, xsds, tmp_path
):
    current_xsd, next_xsd = (
        xsds[name].publish(spark) for name in ("customer_v1", "customer_v2")
    )
    assert "FIRST" in printed("ingest", landing, "--xsd", current_xsd, warehouse)
    assert "FAXED" not in printed("show", "raw", warehouse)
    printed("replay", "--xsd", next_xsd, "--label", "v2", warehouse)
    assert "FAXED" in printed("refine", warehouse)
    assert "raw_customer_table" in printed("show", "control", warehouse)
    printed("republish", "--topic-folder", tmp_path, "--topic", "all", warehouse)
    assert_rows(
        FolderTopic(spark, str(tmp_path), "all").read().select("msg_key"),
        [("FIRST",), ("FAXED",)],
    )


def test_watch_rerun_does_not_reload_files(
    spark, printed, landing, warehouse, xsds, tmp_path
):
    watch_args = [
        "watch",
        landing,
        "--xsd",
        xsds["customer_v1"].publish(spark),
        "--checkpoint",
        tmp_path / "progress",
    ]
    assert (
        printed(*watch_args, warehouse).count("FIRST")
        == printed(*watch_args, warehouse).count("FIRST")
        == 1
    )


def test_produce_publishes_well_formed_records(
    spark, printed, landing, warehouse, tmp_path
):
    printed(
        "produce",
        landing,
        "--topic-folder",
        tmp_path,
        "--checkpoint",
        tmp_path / "progress",
        warehouse,
    )
    assert_rows(
        FolderTopic(spark, str(tmp_path)).read().select("msg_key"),
        [("FIRST",), ("FAXED",)],
    )


def test_onboard_prints_field_values(printed, landing, tmp_path):
    assert "555-0101" in printed(
        "onboard", landing, "--row-tag", "Customer", "--folder", tmp_path / "new"
    )


def test_max_keys_is_configurable(printed, awkward_dir):
    with pytest.raises(TooManyKeysError, match="Over 2 "):
        printed("query", "account_scores", awkward_dir, "--max-keys", "2")
    assert "scores->risk" in printed(
        "query", "account_scores", awkward_dir, "--max-keys", "3"
    )
