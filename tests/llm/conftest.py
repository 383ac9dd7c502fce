import pytest

from tests.support import settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions to launch fewer Python tasks while still spreading groups across partitions."""
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        yield
