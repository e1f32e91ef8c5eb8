"""Find near-duplicate customers by fuzzy matching on company name and street address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID, PARTITION_DATE
from landfall.functions.names import column
from landfall.functions.text import ascii_lower, normalize_whitespace
from landfall.operators.dedupe import latest_by_key
from landfall.operators.similarity import find_similar_pairs


def find_similar_customers(processed: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return the id pairs whose combined name and address have a trigram similarity of at least ``threshold``.

    Case and whitespace are normalized. For an id with multiple records, the latest partition is used.
    """
    customer_id = F.col(CUSTOMER_ID)
    name = F.col("CompanyName")
    address = column("FullAddress.Address")
    texts = processed.filter(
        (customer_id != "") & (name != "") & (address != "")
    ).select(
        customer_id.alias("id"),
        PARTITION_DATE,
        normalize_whitespace(ascii_lower(F.concat_ws(" ", name, address))).alias(
            "text"
        ),
    )
    return find_similar_pairs(
        latest_by_key(texts, ["id"], [PARTITION_DATE, "text"]).drop(PARTITION_DATE),
        threshold,
    )
