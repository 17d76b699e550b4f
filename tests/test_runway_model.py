"""Scoring the stored runway model on lookahead-joined inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchdown.jobs import engineering as E
from touchdown.jobs import workflows as W
from touchdown.jobs.context import Context
from touchdown.ml.runway import plain_label


def test_upstream_prediction_only_where_matched_and_from_known_labels(spark, sf001):
    pred = W.upstream_runway_prediction(spark, sf001)
    joined = E.lookahead_asof_join(spark, sf001).select("gufi", "timestamp", "timestamp_arr_rwy")
    both = pred.join(joined, ["gufi", "timestamp"])
    assert both.count() == pred.count() == joined.count()
    assert both.where(F.col("timestamp_arr_rwy").isNull() & F.col("predicted_arrival_runway").isNotNull()).count() == 0
    known = Context(spark, sf001).airport.known_runways
    labels = {*known} | {r[0] for r in spark.read.parquet(f"{sf001}/runway_model_inputs.parquet").where(
        F.col("arrival_runway_actual").isNotNull()).select(plain_label(F.col("arrival_runway_actual"))).distinct().collect()}
    got = {r[0] for r in pred.where(F.col("predicted_arrival_runway").isNotNull())
           .select("predicted_arrival_runway").distinct().collect()}
    assert got and got <= labels
