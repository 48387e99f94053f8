"""Test training data partitioning for MLlib and limits on concurrent model fits."""

from pyspark import SparkContext

from riskloom.models import base
from riskloom.models.base import Examples


def test_partitions_fill_before_partition_count_increases(spark):
    df = spark.range(200_000).selectExpr(
        "id AS row_key", "0 AS label", "array(double(id)) AS features"
    )
    partitioned_df = Examples.of(df).laid_out()
    assert (
        partitioned_df.rdd.getNumPartitions() == 12
        and partitioned_df.count() == 200_000
    )
    assert base.learner_partitions(12_000) == base.partition_count(12_000)
    assert all(
        n / base.learner_partitions(n) <= base.MOST_ROWS_PER_TASK
        for n in (6_000_001, 2 * 10**7, 10**10)
    )


def test_fits_run_concurrently_until_one_saturates_the_cluster(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    row_counts = (1000, 1_000_000, 3_000_000, 4_000_001)
    assert [
        Examples(spark.range(0), row_count, 0, 1).concurrent_fits
        for row_count in row_counts
    ] == [16, 4, 2, 1]
