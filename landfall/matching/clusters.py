"""Cluster customer ids by shared phone numbers or addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID
from landfall.functions.names import column
from landfall.functions.text import ascii_lower, phone_digits
from landfall.operators.graph import connected_components
from landfall.operators.joins import lookup_join


def customer_clusters(processed: DataFrame) -> DataFrame:
    """Return each id with its ``cluster_id`` (the minimum id in its connected component) and ``cluster_size``.

    Each id is linked only to the minimum id with the same match key. This gives the same components as linking
    all pairs, with one edge per id and key even if a switchboard number appears on millions of rows.
    """
    customers = processed.filter(F.col(CUSTOMER_ID) != "")
    street = F.nullif(F.trim(ascii_lower(column("FullAddress.Address"))), F.lit(""))
    address = F.concat(
        column("FullAddress.PostalCode").cast("string"), F.lit(" "), street
    )
    # Phone keys are all digits and address keys contain a space, so they cannot collide.
    match_keys = customers.select(
        CUSTOMER_ID,
        F.explode(F.array(phone_digits(F.col("Phone")), address)).alias("detail"),
    ).dropna()
    min_ids = match_keys.groupBy("detail").agg(
        F.min(CUSTOMER_ID).alias("anchor"), F.count("*").alias("rows")
    )
    edges = lookup_join(
        match_keys, min_ids.filter("rows > 1"), ["detail"], "inner"
    ).select(CUSTOMER_ID, "anchor")

    non_roots = connected_components(edges).toDF(CUSTOMER_ID, "cluster_id")
    cluster_sizes = non_roots.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = non_roots.union(cluster_sizes.select("cluster_id", "cluster_id"))
    return (
        customers.select(CUSTOMER_ID)
        .distinct()
        .join(
            lookup_join(members, cluster_sizes, ["cluster_id"], "inner"),
            CUSTOMER_ID,
            "left",
        )
        .withColumn("cluster_id", F.coalesce("cluster_id", CUSTOMER_ID))
        .fillna({"cluster_size": 1})
    )
