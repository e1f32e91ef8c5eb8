"""Test column profiles, approximate counts and lineage metadata against results computed in pure Python."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.operators.lineage import LINEAGE_COLUMNS
from landfall.plans import feed, governance, nested
from tests.support.rows import assert_rows, read_rows, collect_tuples

NESTED_TYPE_NAMES = {pa.StructType: "struct", pa.ListType: "array", pa.MapType: "map"}


def test_nested_column_profile(spark, data_dir):
    expected = []
    for table_name in ("customer_contacts", "customer_accounts", "raw_customer_feed"):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        for index, field in enumerate(table.schema):
            if type_name := NESTED_TYPE_NAMES.get(type(field.type)):
                sizes = [
                    len(value)
                    for value in table[index].to_pylist()
                    if value is not None
                ]
                size_stats = (
                    [None] * 3
                    if type_name == "struct"
                    else [sizes.count(0), sum(sizes), max(sizes, default=None)]
                )
                expected.append(
                    (
                        table_name,
                        field.name,
                        index,
                        type_name,
                        len(table) - len(sizes),
                        *size_stats,
                    )
                )
    assert_rows(nested.nested_column_profile(spark, data_dir), expected)


def test_approx_changed_customers_is_within_tolerance(spark, data_dir):
    feed_rows = read_rows(data_dir, "raw_customer_feed")
    changes = [
        (str(row["_commit_timestamp"].date()), row["_CustomerID"]) for row in feed_rows
    ]
    report = sorted(collect_tuples(feed.approx_changed_customers(spark, data_dir)))
    assert [row[0] for row in report] == sorted({day for day, _ in changes})
    for report_day, change_count, daily_estimate, cumulative_estimate in report:
        daily_ids = [customer_id for day, customer_id in changes if day == report_day]
        cumulative_ids = {
            customer_id for day, customer_id in changes if day <= report_day
        }
        assert change_count == len(daily_ids)
        assert daily_estimate == pytest.approx(len(set(daily_ids) - {None}), rel=0.01)
        assert cumulative_estimate == pytest.approx(
            len(cumulative_ids - {None}), rel=0.01
        )


def test_default_lineage(spark, data_dir):
    started_at = datetime.now(UTC)
    lineage_df = governance.lineage_defaults(spark, data_dir)
    rows = collect_tuples(lineage_df)
    accounts = read_rows(data_dir, "customer_accounts")
    assert lineage_df.dtypes[2:] == list(LINEAGE_COLUMNS.items())
    assert sorted(row[0] for row in rows) == sorted(
        account["account_id"] for account in accounts
    )
    assert len({row[2:] for row in rows}) <= 1
    for *constants, inserted_at, updated_at, path in {row[2:] for row in rows}:
        assert constants == [False, "Restricted Use", None, "customer_accounts", None]
        assert started_at <= inserted_at == updated_at <= datetime.now(UTC)
        assert path.endswith("/customer_accounts.parquet")


def test_source_file_path_is_preserved_after_shuffle(spark, data_dir):
    changes = sorted(
        read_rows(data_dir, "raw_customer_feed"), key=lambda row: row["_commit_version"]
    )
    latest_versions = {row["_CustomerID"]: row["_commit_version"] for row in changes}
    path = f"file:{data_dir}/raw_customer_feed.parquet"
    assert_rows(
        governance.newest_change_files(spark, data_dir),
        [(*change, path) for change in latest_versions.items()],
    )
