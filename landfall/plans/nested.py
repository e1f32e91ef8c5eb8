"""Queries on structs, arrays and maps."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.names import column
from landfall.jobs import reshape
from landfall.operators import flatten
from landfall.operators.dedupe import drop_duplicates
from landfall.operators.profile import profile_nested_columns
from landfall.plans.inputs import ACCOUNTS, CONTACTS, FEED, read_processed_customers
from landfall.reports import accounts, contacts
from landfall.session import repartition_small_scan
from landfall.sources.datasets import read_table
from landfall.sources.storage import new_work_folder


def flat_contacts_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully flatten each contact revision, including the array index of each phone, subject and grade."""
    return flatten.flatten_dataframe(
        read_table(spark, data_dir, CONTACTS), add_array_index=True
    )


FLAT_CONTACTS_WITH_POSITIONS_SQL = """
WITH phones AS (
    SELECT *, unnest(if(len(phone_numbers) > 0, range(len(phone_numbers)), [NULL])) AS p FROM customer_contacts
), subjects AS (
    SELECT *, unnest(if(len(subjects) > 0, range(len(subjects)), [NULL])) AS s FROM phones
), chosen AS (
    SELECT * EXCLUDE (subjects), phone_numbers[p + 1] AS phone, t.subjects[s + 1] AS subject FROM subjects t
), grades AS (
    SELECT *, unnest(if(len(subject.grades) > 0, range(len(subject.grades)), [NULL])) AS g FROM chosen
)
SELECT contact_id, _CustomerID, name, updated_at,
       details.age AS "details.age", details.title AS "details.title",
       p::INT AS phone_numbers_index, s::INT AS subjects_index,
       details.address.city AS "details.address.city", details.address.state AS "details.address.state",
       phone.type AS "phone_numbers[].type", phone.number AS "phone_numbers[].number",
       subject.name AS "subjects[].name",
       g::INT AS "subjects[].grades_index", subject.grades[g + 1] AS "subjects[].grades[]"
FROM grades
"""


def flat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully flatten each contact revision into one row per phone, subject and grade."""
    return flatten.flatten_dataframe(read_table(spark, data_dir, CONTACTS))


FLAT_CONTACTS_SQL = f"""
SELECT * EXCLUDE (phone_numbers_index, subjects_index, "subjects[].grades_index")
FROM ({FLAT_CONTACTS_WITH_POSITIONS_SQL})
"""


def flat_contacts_in_name_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully flatten each contact revision and sort the columns by name."""
    return flatten.flatten_dataframe(
        read_table(spark, data_dir, CONTACTS), sort_columns=True
    )


FLAT_CONTACTS_IN_NAME_ORDER_SQL = f"""
SELECT _CustomerID, contact_id, "details.address.city", "details.address.state", "details.age", "details.title",
       name, "phone_numbers[].number", "phone_numbers[].type", "subjects[].grades[]", "subjects[].name",
       updated_at
FROM ({FLAT_CONTACTS_SQL})
"""


def flat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the change feed's address struct into top-level columns."""
    return flatten.flatten_structs(read_table(spark, data_dir, FEED), "FullAddress")


FLAT_ADDRESSES_SQL = """
SELECT * EXCLUDE (FullAddress),
       FullAddress.Address AS "FullAddress.Address", FullAddress.City AS "FullAddress.City",
       FullAddress.Country AS "FullAddress.Country", FullAddress.PostalCode AS "FullAddress.PostalCode",
       FullAddress.Region AS "FullAddress.Region"
FROM raw_customer_feed
"""


def account_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tags into one row per account and tag. An account without tags keeps one row."""
    return flatten.explode_arrays(
        read_table(spark, data_dir, ACCOUNTS).select("account_id", "tags"), "tags"
    )


ACCOUNT_TAGS_SQL = """
SELECT account_id, unnest(if(len(tags) > 0, tags, [NULL])) AS "tags[]" FROM customer_accounts
"""


def account_tags_with_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tags into one row per account and tag, including the tag's array index."""
    tags = read_table(spark, data_dir, ACCOUNTS).select("account_id", "tags")
    return flatten.explode_arrays(tags, "tags", add_array_index=True)


ACCOUNT_TAGS_WITH_POSITIONS_SQL = """
SELECT account_id, place::INT AS tags_index, tags[place + 1] AS "tags[]"
FROM (SELECT *, unnest(if(len(tags) > 0, range(len(tags)), [NULL])) AS place FROM customer_accounts)
"""


def delivery_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested ``slots`` arrays into one row per account, delivery day and hour."""
    slots = read_table(spark, data_dir, ACCOUNTS).select("account_id", "slots")
    return flatten.flatten_dataframe(slots, add_array_index=True)


DELIVERY_HOURS_SQL = """
WITH days AS (
    SELECT account_id, slots, unnest(if(len(slots) > 0, range(len(slots)), [NULL])) AS d FROM customer_accounts
), hours AS (
    SELECT *, unnest(if(len(slots[d + 1]) > 0, range(len(slots[d + 1])), [NULL])) AS h FROM days
)
SELECT account_id, d::INT AS slots_index, h::INT AS "slots[]_index", slots[d + 1][h + 1] AS "slots[][]"
FROM hours
"""


def account_scores(
    spark: SparkSession, data_dir: str, max_keys: int = flatten.MAX_MAP_KEYS
) -> DataFrame:
    """Flatten the ``scores`` map into one column per distinct key, keeping one row per account."""
    scores = read_table(spark, data_dir, ACCOUNTS).select("account_id", "scores")
    return flatten.flatten_maps(scores, "scores", max_keys=max_keys)


ACCOUNT_SCORES_SQL = """
SELECT account_id, scores['credit'] AS "scores->credit", scores['loyalty'] AS "scores->loyalty",
       scores['risk'] AS "scores->risk"
FROM customer_accounts
"""


def flat_accounts(
    spark: SparkSession, data_dir: str, max_keys: int = flatten.MAX_MAP_KEYS
) -> DataFrame:
    """Fully flatten accounts, including maps nested in structs or maps, unusual keys, and sibling and nested arrays.

    When free-form keys differ only in case, all but the first in code point order get a numeric suffix.
    """
    accounts_df = repartition_small_scan(read_table(spark, data_dir, ACCOUNTS))
    return flatten.flatten_dataframe(
        accounts_df, max_keys=max_keys, number_collisions=True
    )


def flatten_open_map(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_keys: int = flatten.MAX_MAP_KEYS,
) -> DataFrame:
    """Write the accounts' free-form ``extras`` map as a wide table and return per-key statistics."""
    folder = folder or new_work_folder(spark, "open-map")
    report = reshape.pivot_map_to_table(
        read_table(spark, data_dir, ACCOUNTS), "account_id", "extras", folder, max_keys
    )
    return report.withColumnRenamed("rows", "accounts")


FLATTEN_OPEN_MAP_SQL = """
WITH keys AS (
    SELECT entry.key AS map_key, count(*) AS accounts, count(entry.value) AS filled
    FROM (SELECT unnest(map_entries(extras)) AS entry FROM customer_accounts)
    GROUP BY ALL
), marked AS (
    SELECT *, count(*) OVER (PARTITION BY lower(map_key)) > 1 AS collides FROM keys
)
SELECT 'extras->' || map_key AS column_name,
       if(collides, NULL, row_number() OVER (PARTITION BY collides ORDER BY map_key))::INT AS column_position,
       collides, accounts, filled
FROM marked
"""


def nested_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nested columns of each table for null values, empty values and size."""
    profiles = (
        profile_nested_columns(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in (CONTACTS, ACCOUNTS, FEED)
    )
    return reduce(DataFrame.union, profiles)


def flatten_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 contacts with the largest row fan-out, computed without flattening them."""
    return contacts.largest_fanouts(read_table(spark, data_dir, CONTACTS))


FLATTEN_FANOUT_SQL = f"""
WITH flat AS (SELECT contact_id, count(*) AS flat_rows FROM ({FLAT_CONTACTS_SQL}) GROUP BY ALL),
     nested AS (SELECT contact_id, count(*) AS input_rows FROM customer_contacts GROUP BY ALL)
SELECT contact_id, row_number() OVER (ORDER BY flat_rows DESC, contact_id)::INT AS place, input_rows, flat_rows,
       flat_rows / sum(flat_rows) OVER () AS share
FROM flat JOIN nested USING (contact_id)
QUALIFY place <= 100
"""


def contacts_to_child_tables(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write contact revisions as a parent table and one child table per array; return the union of the children."""
    folder = folder or new_work_folder(spark, "child-tables")
    revision_key = ["contact_id", "updated_at"]
    revisions = drop_duplicates(read_table(spark, data_dir, CONTACTS), revision_key)
    tables = reshape.write_child_tables(
        revisions, revision_key, "contacts", folder, inherited=["subjects[].name"]
    )

    def project_child(
        child_name: str, child_df: DataFrame, **source_columns: str
    ) -> DataFrame:
        renamed_columns = [
            column(source).alias(name) for name, source in source_columns.items()
        ]
        return child_df.select(
            F.lit(child_name).alias("child"), *revision_key, *renamed_columns
        )

    subject_columns = {"item_index": "subjects_index", "label": "subjects[].name"}
    grade_columns = {
        "grade_index": "subjects[].grades_index",
        "item_value": "subjects[].grades[]",
    }
    phone_columns = {
        "item_index": "phone_numbers_index",
        "label": "phone_numbers[].type",
        "item_value": "phone_numbers[].number",
    }
    return (
        project_child(
            "grades", tables["subjects[].grades"], **subject_columns, **grade_columns
        )
        .unionByName(
            project_child("subjects", tables["subjects"], **subject_columns),
            allowMissingColumns=True,
        )
        .unionByName(
            project_child("phone_numbers", tables["phone_numbers"], **phone_columns),
            allowMissingColumns=True,
        )
        .select(
            "child", *revision_key, "item_index", "grade_index", "label", "item_value"
        )
    )


CONTACTS_TO_CHILD_TABLES_SQL = """
WITH revisions AS (
    SELECT DISTINCT ON (contact_id, updated_at) * FROM customer_contacts
), phones AS (
    SELECT contact_id, updated_at, unnest(range(len(phone_numbers))) AS place, unnest(phone_numbers) AS item
    FROM revisions
), topics AS (
    SELECT contact_id, updated_at, unnest(range(len(subjects))) AS place, unnest(subjects) AS item
    FROM revisions
)
SELECT 'phone_numbers' AS child, contact_id, updated_at, place::INT AS item_index, NULL::INT AS grade_index,
       item.type AS label, item.number AS item_value
FROM phones
UNION ALL
SELECT 'subjects', contact_id, updated_at, place::INT, NULL, item.name, NULL FROM topics
UNION ALL
SELECT 'grades', contact_id, updated_at, place::INT, unnest(range(len(item.grades)))::INT, item.name,
       unnest(item.grades)
FROM topics
"""


def grades_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the grades in each contact's latest revision by customer country, subject and grade."""
    return contacts.grades_by_country(
        read_table(spark, data_dir, CONTACTS), read_processed_customers(spark, data_dir)
    )


GRADES_BY_COUNTRY_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (contact_id) * FROM customer_contacts ORDER BY contact_id, updated_at DESC
), countries AS (
    SELECT DISTINCT ON (_CustomerID) _CustomerID, FullAddress_Country AS country
    FROM processed_customer_table
    ORDER BY _CustomerID, "Date" DESC, country DESC NULLS LAST
), items AS (
    SELECT contact_id, country, unnest(subjects) AS item FROM latest LEFT JOIN countries USING (_CustomerID)
)
SELECT country, subject, grade, count(*) AS answers, count(DISTINCT contact_id) AS contacts
FROM (SELECT contact_id, country, item.name AS subject, unnest(item.grades) AS grade FROM items)
WHERE grade IS NOT NULL
GROUP BY ALL
"""


def account_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root account and depth, handling cycles and arbitrarily deep hierarchies."""
    return accounts.account_hierarchy(read_table(spark, data_dir, ACCOUNTS))


ACCOUNT_HIERARCHY_FLATTEN_SQL = """
WITH RECURSIVE below AS (
    SELECT account_id, if(parent_account_id IS NULL, 'rooted', 'orphaned') AS chain_state,
           account_id AS top_account_id, _CustomerID AS top_customer_id, 0 AS depth
    FROM customer_accounts
    WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM customer_accounts)
    UNION ALL
    SELECT child.account_id, chain_state, top_account_id, top_customer_id, depth + 1
    FROM customer_accounts child JOIN below ON child.parent_account_id = below.account_id
)
SELECT account_id, coalesce(chain_state, 'cyclic') AS chain_state, top_account_id, top_customer_id, depth
FROM customer_accounts LEFT JOIN below USING (account_id)
"""
