import pytest

from landfall.session import scoped_settings


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that ranges and groups in small inputs are partitioned as on a cluster."""
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
