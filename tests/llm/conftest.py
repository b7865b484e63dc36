"""Use fewer shuffle partitions: the test corpora are tiny, so a few tasks are enough to exercise partition boundaries."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield spark
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
