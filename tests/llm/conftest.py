import pytest

from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use few shuffle partitions to reduce per-task Python startup overhead on tiny tables."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
