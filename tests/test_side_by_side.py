"""Models of one job that are fitted side by side, and the stored stages that they read."""

from __future__ import annotations

from pyspark.sql import functions as F
from touchdown.jobs.context import Context


def test_a_small_stage_is_stored_in_one_partition(spark, sf0001):
    stage = Context(spark, sf0001).persist(spark.range(100).groupBy((F.col("id") % 50).alias("k")).count())
    assert stage.rdd.getNumPartitions() == 1 and stage.count() == 50
