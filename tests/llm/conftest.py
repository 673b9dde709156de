import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a small table: ``table(rows, schema)``, over several partitions."""

    def build(rows, schema):
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
