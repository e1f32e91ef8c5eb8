"""Report on the billing account hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.customers import CUSTOMER_ID
from landfall.functions.expressions import first_matching_label
from landfall.operators.graph import find_roots


def account_hierarchy(accounts: DataFrame) -> DataFrame:
    """Return each account's root account and depth in the hierarchy.

    ``chain_state`` is ``rooted`` if the root has no parent, ``orphaned`` if it references a missing parent, and
    ``cyclic`` if the parent links lead to a cycle, in which case there is no root.
    """
    edges = accounts.select("account_id", "parent_account_id", CUSTOMER_ID)
    root = F.col("top")
    state = first_matching_label(
        cyclic=root.isNull(),
        rooted=root.parent_account_id.isNull(),
        otherwise="orphaned",
    )
    return find_roots(edges, "account_id", "parent_account_id").select(
        "account_id",
        state.alias("chain_state"),
        root.account_id.alias("top_account_id"),
        root[CUSTOMER_ID].alias("top_customer_id"),
        F.col("depth").cast("int"),
    )
