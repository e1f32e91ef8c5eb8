"""Referential integrity report for unenforced foreign keys to the processed table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, TABLE_NAME, union_customer_ids
from landfall.functions.expressions import first_matching_label
from landfall.functions.text import ascii_lower
from landfall.operators.joins import lookup_join
from landfall.operators.merge import count_rows_per_key


def link_audit(tables: Mapping[str, DataFrame], processed: DataFrame) -> DataFrame:
    """Count each table's rows and distinct IDs by ``link_state``.

    The state is ``no_id`` for a null or blank ID, ``stored`` for an exact match in ``processed``, ``misspelled`` for
    a match that differs in case or padding (a merge would insert a duplicate customer), and ``unknown`` otherwise.
    """
    normalized_id = F.trim(ascii_lower(F.col(CUSTOMER_ID)))
    ids = count_rows_per_key(
        union_customer_ids(tables), [TABLE_NAME, CUSTOMER_ID], "rows"
    ).withColumn("spelling", normalized_id)
    ids = lookup_join(
        ids, count_rows_per_key(processed, [CUSTOMER_ID], "equal"), [CUSTOMER_ID]
    )
    ids = lookup_join(
        ids,
        count_rows_per_key(
            processed.withColumn("spelling", normalized_id), ["spelling"], "alike"
        ),
        ["spelling"],
    )
    link_state = first_matching_label(
        no_id=F.isnull("spelling") | (F.col("spelling") == ""),
        stored=F.isnotnull("equal"),
        misspelled=F.isnotnull("alike"),
        otherwise="unknown",
    )
    return ids.groupBy(TABLE_NAME, link_state.alias("link_state")).agg(
        F.sum("rows").alias("row_count"), F.count(CUSTOMER_ID).alias("ids")
    )
