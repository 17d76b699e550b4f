"""Model jobs on the sf0.01 tables: guard laws and accuracy against the baseline."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchdown.jobs import modelling as M

LABEL = "seconds_to_arrival_runway_actual_time_via_surveillance"


@pytest.fixture(scope="module")
def frame(spark, sf001):
    mf = M.model_input_frame(spark, sf001).select("gufi", "timestamp", "group", LABEL)
    guard = M.guarded_predictions(spark, sf001)
    return mf.join(guard, ["gufi", "timestamp"]).cache()


@pytest.mark.parametrize("job,col", [(M.random_forest_residual, "pred_RandomForestRegressor"),
                                     (M.boosted_trees_residual, "pred_XGBRegressor"),
                                     (M.lasso_residual, "pred_Lasso")])
def test_model_laws(spark, sf001, frame, job, col):
    scored = job(spark, sf001)
    test = frame.where(F.col("group") == "test")
    joined = test.join(scored, ["gufi", "timestamp"], "left")
    assert scored.count() == test.count()
    r = joined.agg(
        F.count_if(~F.col("valid_inputs") & F.col(col).isNotNull()).alias("unguarded"),
        F.count_if((F.col(col) < -60) | (F.col(col) > 36000)).alias("out_of_range"),
        F.avg(F.when(F.col(col).isNotNull() & F.col("pred_guarded").isNotNull(),
                     F.abs(F.col(LABEL) - F.col(col)))).alias("mae"),
        F.avg(F.when(F.col(col).isNotNull() & F.col("pred_guarded").isNotNull(),
                     F.abs(F.col(LABEL) - F.col("pred_guarded")))).alias("base")).first()
    assert r.unguarded == 0 and r.out_of_range == 0
    assert r.mae <= 1.1 * r.base


def test_score_models_keeps_every_tick(spark, sf001, frame):
    scored = M.score_models(spark, sf001)
    assert scored.count() == frame.count()
    bad = scored.join(frame.select("gufi", "timestamp", "valid_inputs"), ["gufi", "timestamp"]).where(
        ~F.col("valid_inputs") & (F.col("pred_baseline").isNotNull() | F.col("pred_RandomForestRegressor").isNotNull()))
    assert bad.count() == 0
