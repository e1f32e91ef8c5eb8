"""Entity resolution queries that find the same business stored under multiple customer IDs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.matching import model
from landfall.matching.clusters import customer_clusters
from landfall.matching.pairs import find_similar_customers
from landfall.plans.inputs import PAIRS, read_processed_customers
from landfall.sources.datasets import read_table
from landfall.sources.storage import new_work_folder

# Labeled pairs queued at or after this time are held out for model evaluation.
TRAINING_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs that fuzzy-match on company name and street address."""
    return find_similar_customers(read_processed_customers(spark, data_dir))


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into connected components linked by shared phone numbers or addresses."""
    return customer_clusters(read_processed_customers(spark, data_dir))


DUPLICATE_CUSTOMER_CLUSTERS_SQL = """
WITH RECURSIVE details AS (
    SELECT _CustomerID AS id, unnest([
        if(regexp_matches(Phone, '[1-9]'), 'phone ' || regexp_replace(Phone, '[^0-9]', '', 'g'), NULL),
        'address ' || FullAddress_PostalCode || ' ' || nullif(trim(
            translate(FullAddress_Address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '')
    ]) AS detail
    FROM processed_customer_table WHERE _CustomerID != ''
), links AS (
    SELECT DISTINCT one.id AS near, other.id AS far FROM details one JOIN details other USING (detail)
), reached AS (
    SELECT id, id AS member FROM details
    UNION
    SELECT id, far FROM reached JOIN links ON member = near
)
SELECT id AS _CustomerID, min(member) AS cluster_id, count(DISTINCT member) AS cluster_size
FROM reached
GROUP BY id
"""


def duplicate_pair_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a model on the data stewards' earlier labels, and score every pair in the review queue."""
    pairs = read_table(spark, data_dir, PAIRS)
    customers = read_processed_customers(spark, data_dir)
    return model.run(
        pairs,
        customers,
        TRAINING_CUTOFF,
        folder or new_work_folder(spark, "duplicate-model"),
    )
