"""Test anomaly detection by injecting anomalous deliveries among normal ones. All files are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from random import Random
from landfall.reports.anomalies import fit_and_score, score_deliveries
from tests.support.awkward import make_customer_xml, make_xml_document
from tests.support.rows import collect_tuples


def make_delivery(sender, hour, num_valid, num_invalid=0):
    """Build a delivery that arrives ``hour`` hours after midnight on the date in its file path."""
    return (
        sender,
        hour,
        make_xml_document(
            *[make_customer_xml()] * num_valid,
            *[make_customer_xml(PostalCode="x")] * num_invalid,
        ),
    )


def make_files_df(spark, deliveries):
    days = [
        datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset)
        for offset in range(len(deliveries))
    ]
    rows = [
        (
            file_id,
            f"in/{days[file_id].date()}/a.xml",
            sender,
            days[file_id] + timedelta(hours=hour),
            content,
        )
        for file_id, (sender, hour, content) in enumerate(deliveries)
    ]
    schema = "file_id long, file_path string, sender string, landed_at timestamp, content string"
    return spark.createDataFrame(rows, schema)


def collect_anomalies(scores_df):
    return sorted(
        collect_tuples(scores_df.filter("is_anomaly").select("file_id", "main_signal"))
    )


def test_flags_only_injected_anomalies_with_expected_signal(spark, xsds, tmp_path):
    randint = Random(1).randint
    normal_deliveries = [
        *(
            make_delivery(
                "nightly", randint(23, 25) % 24, randint(8, 14), randint(0, 1)
            )
            for _ in range(60)
        ),
        *(
            make_delivery("sloppy", randint(0, 23), randint(40, 60), randint(40, 60))
            for _ in range(60)
        ),
        *(make_delivery(None, 9, 2) for _ in range(20)),
        make_delivery("newcomer", 1, 1),
    ]
    labeled_anomalies = [
        ("size", make_delivery("nightly", 0, 200)),
        ("size", ("sloppy", 5, None)),
        ("size", make_delivery(None, 9, 60)),
        ("timing", make_delivery("nightly", 13, 11)),
        ("lateness", make_delivery("sloppy", 80, 50, 50)),
        ("rejects", make_delivery("nightly", 0, 2, 9)),
        ("rejects", make_delivery("newcomer", 13, 0, 300)),
        ("rejects", make_delivery("stranger", 3, 0, 50)),
    ]
    expected = list(enumerate(signal for signal, _ in labeled_anomalies))
    xsd = xsds["customer_v1"]
    anomalies = [delivery for _, delivery in labeled_anomalies]
    assert (
        collect_anomalies(
            fit_and_score(
                make_files_df(spark, anomalies + normal_deliveries),
                xsd,
                str(tmp_path / "all"),
            )
        )
        == expected
    )

    fit_and_score(
        make_files_df(spark, normal_deliveries), xsd, str(tmp_path / "earlier")
    )
    incoming_df = make_files_df(
        spark,
        [*anomalies, make_delivery("nightly", 0, 10), make_delivery("stranger", 3, 50)],
    )
    assert (
        collect_anomalies(score_deliveries(incoming_df, xsd, str(tmp_path / "earlier")))
        == expected
    )
