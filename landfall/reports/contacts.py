"""Reports on the nested contact records, which have one row per ``contact_id`` and revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, DATA_FIELDS, PARTITION_DATE
from landfall.functions.expressions import first_matching_label
from landfall.functions.names import column
from landfall.operators.changes import CHANGE_TYPE, COMMIT_VERSION, DELETE, join_as_of
from landfall.operators.dedupe import latest_by_key
from landfall.operators.flatten import flatten_dataframe
from landfall.operators.joins import lookup_join
from landfall.operators.nesting import flat_row_count


def largest_fanouts(contacts: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` contacts by flattened row count, with their share of all flattened rows."""
    fanouts = contacts.select(
        "contact_id", flat_row_count(contacts.schema).alias("flat_rows")
    )
    sort_order = F.desc("flat_rows"), F.asc("contact_id")
    return (
        fanouts.groupBy("contact_id")
        .agg(F.count("*").alias("input_rows"), F.sum("flat_rows").alias("flat_rows"))
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            "contact_id",
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "input_rows",
            "flat_rows",
            (F.col("flat_rows") / fanouts.agg(F.sum("flat_rows")).scalar()).alias(
                "share"
            ),
        )
    )


def grades_by_country(contacts: DataFrame, processed: DataFrame) -> DataFrame:
    """Count the grades in each contact's latest revision by the customer's country, subject and grade.

    The country is joined before the grades are exploded, while there is still one row per contact.
    """
    revisions = contacts.select("contact_id", "updated_at", CUSTOMER_ID, "subjects")
    latest_revisions = latest_by_key(revisions, ["contact_id"], ["updated_at"])
    customers = processed.select(
        CUSTOMER_ID, PARTITION_DATE, column("FullAddress.Country").alias("country")
    )
    countries = latest_by_key(customers, [CUSTOMER_ID], [PARTITION_DATE, "country"])
    grades = flatten_dataframe(
        lookup_join(latest_revisions, countries, [CUSTOMER_ID])
    ).withColumnsRenamed({"subjects[].name": "subject", "subjects[].grades[]": "grade"})
    return (
        grades.filter(F.isnotnull("grade"))
        .groupBy("country", "subject", "grade")
        .agg(
            F.count("*").alias("answers"),
            F.count_distinct("contact_id").alias("contacts"),
        )
    )


def join_customers_as_of(contacts: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each distinct contact revision to its customer's state in the change feed as of the revision time.

    ``customer_state`` is ``live``, ``deleted`` or ``unknown``. Data fields are null unless the customer is live.
    """
    revisions = contacts.select("contact_id", "updated_at", CUSTOMER_ID).distinct()
    state = F.col("state")
    is_live = state[CHANGE_TYPE] != DELETE
    return join_as_of(revisions, feed, CUSTOMER_ID, "updated_at").select(
        *revisions.columns,
        first_matching_label(live=is_live, deleted=~is_live, otherwise="unknown").alias(
            "customer_state"
        ),
        state[COMMIT_VERSION].alias(COMMIT_VERSION),
        *(F.when(is_live, state[name]).alias(name) for name in DATA_FIELDS),
    )
