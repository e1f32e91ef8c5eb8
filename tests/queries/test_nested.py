"""Test nested-data queries that have data-dependent schemas or write additional output tables."""

from collections import Counter
from itertools import product

from landfall.plans import nested
from tests.support.rows import assert_rows, collect_dicts, read_rows

MAP_COLUMNS = ("holder.consents", "scores", "quotas", "codes", "spend", "extras")


def flatten_to_rows(path, value):
    """Flatten ``value`` into rows, each a dict of its non-null columns."""
    if isinstance(value, dict):
        rows_per_child = [
            flatten_to_rows(f"{path}.{field}".lstrip("."), child)
            for field, child in value.items()
        ]
    elif isinstance(value, list) and path.startswith(MAP_COLUMNS):
        rows_per_child = [
            flatten_to_rows(f"{path}->{key}", child) for key, child in value
        ]
    elif isinstance(value, list):
        return [
            row for element in value for row in flatten_to_rows(f"{path}[]", element)
        ] or [{}]
    else:
        return [{} if value is None else {path: value}]
    return [
        {name: cell for row in combination for name, cell in row.items()}
        for combination in product(*rows_per_child)
    ]


def test_flat_accounts_preserves_all_nested_values(spark, data_dir):
    expected = [
        row
        for account in read_rows(data_dir, "customer_accounts")
        for row in flatten_to_rows("", account)
    ]
    flat_df = nested.flat_accounts(spark, data_dir)
    assert len({name.lower() for name in flat_df.columns}) == len(flat_df.columns)
    rows = collect_dicts(flat_df)
    actual = [
        {
            name.removesuffix("#2"): cell
            for name, cell in row.items()
            if cell is not None
        }
        for row in rows
    ]
    assert Counter(frozenset(row.items()) for row in actual) == Counter(
        frozenset(row.items()) for row in expected
    )


def test_first_colliding_key_in_code_point_order_has_no_suffix(spark, awkward_dir):
    column_names = set(nested.flat_accounts(spark, awkward_dir).columns)
    assert {
        "extras->Tier",
        "extras->tier#2",
        "extras->É",
        "extras->é#2",
        "slots[][]",
    } <= column_names


def test_parent_table_has_one_flat_row_per_revision(spark, data_dir, tmp_path):
    nested.contacts_to_child_tables(spark, data_dir, str(tmp_path))
    parent_df = spark.read.parquet(str(tmp_path / "0_contacts"))
    detail_columns = [
        "details.age",
        "details.title",
        "details.address.city",
        "details.address.state",
    ]
    assert parent_df.columns == [
        "contact_id",
        "_CustomerID",
        "name",
        "updated_at",
        *detail_columns,
    ]
    revisions = (
        row | {"phone_numbers": None, "subjects": None}
        for row in read_rows(data_dir, "customer_contacts")
    )
    assert_rows(
        parent_df,
        {
            tuple(map(flatten_to_rows("", revision)[0].get, parent_df.columns))
            for revision in revisions
        },
    )
