"""Model wrappers: the validity guard, the lasso objective, residual forests and persistence."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from touchdown.ml import models as MO
from touchdown.ml.features import FittedFeatures
from touchdown.ml.spec import DEFAULT_INPUTS

T0 = dt.datetime(2024, 3, 1, 12)


def test_guard_nulls_where_rules_fail(spark):
    rows = [(T0, T0, T0, 100.0, 10.0, True), (T0, None, T0, 100.0, 10.0, False), (T0, T0, None, 100.0, 10.0, False),
            (T0, T0, T0, -60.0, -61.0, True), (T0, T0, T0, 36000.0, 36001.0, True), (T0, T0, T0, -61.0, 5.0, False)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, arrival_runway_best_time timestamp_ntz, "
                                     "time_first_tracked timestamp_ntz, p double, "
                                     "seconds_to_arrival_runway_actual_time_via_surveillance double, ok boolean")
    out = df.select(MO.guard(F.col("p")).alias("g"), MO.valid_for_fit().alias("fit"), "ok", "p").collect()
    assert [r.g is not None for r in out] == [r.ok for r in out]
    assert [r.fit for r in out] == [True, False, False, False, False, True]


def _lasso_objective(x, r, b, w, alpha):
    resid = r - b - x @ w
    return 0.5 * np.mean(resid ** 2) + alpha * np.abs(w).sum()


def _lasso_cd(x, r, alpha, iters=20000):
    n, p = x.shape
    w, b = np.zeros(p), r.mean()
    for _ in range(iters):
        for j in range(p):
            resid = r - b - x @ w + x[:, j] * w[j]
            rho = (x[:, j] * resid).mean()
            z = (x[:, j] ** 2).mean()
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / z
        b = (r - x @ w).mean()
    return b, w


def test_lasso_reaches_the_minimum(spark):
    from pyspark.ml.linalg import Vectors

    rng = np.random.default_rng(7)
    x = rng.normal(0, 50, size=(300, 3))
    r = 3.0 * x[:, 0] - 0.01 * x[:, 1] + rng.normal(0, 20, 300) + 40
    df = spark.createDataFrame([(Vectors.dense(row), float(y)) for row, y in zip(x, r)], ["features", "__residual"])
    m = MO.lasso(5.0).fit(df)
    got = _lasso_objective(x, r, m.intercept, m.coefficients.toArray(), 5.0)
    b, w = _lasso_cd(x, r, 5.0)
    best = _lasso_objective(x, r, b, w, 5.0)
    assert got <= best * (1 + 1e-4)


def _frame(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    base = rng.uniform(100, 5000, n)
    late = rng.uniform(-600, 600, n)
    label = base + 0.5 * late + rng.normal(0, 5, n)
    rows = [(float(b), float(s), float(y)) for b, s, y in zip(base, late, label)]
    df = spark.createDataFrame(rows, "seconds_to_arrival_runway_best_time double, seconds_departure_runway_late double, "
                                     "seconds_to_arrival_runway_actual_time_via_surveillance double")
    for d in ("seconds_since_departure_runway_actual_time", "seconds_departure_stand_late",
              "seconds_since_time_first_tracked", "seconds_arrival_runway_late"):
        df = df.withColumn(d, F.lit(0.0))
    return (df.withColumn("timestamp", F.lit(T0).cast("timestamp_ntz"))
            .withColumn("arrival_runway_best_time", F.lit(T0).cast("timestamp_ntz"))
            .withColumn("time_first_tracked", F.lit(T0).cast("timestamp_ntz")))


def test_residual_forest_beats_the_baseline_on_a_planted_signal(spark, tmp_path):
    times_only = tuple(i for i in DEFAULT_INPUTS if i.encoder is None)
    feats = FittedFeatures({}, [], [], times_only, flag_nulls=True)
    train, test = _frame(spark, seed=3), _frame(spark, seed=4)
    model = MO.fit_residual("rf", MO.forest({"n_estimators": 30, "max_depth": 6, "min_samples_leaf": 2}), train, feats)
    scored = model.predict(test, out="pred")
    label = "seconds_to_arrival_runway_actual_time_via_surveillance"
    r = scored.agg(F.avg(F.abs(F.col(label) - F.col("pred"))).alias("m"),
                   F.avg(F.abs(F.col(label) - F.col(MO.BASE))).alias("b"), F.count("pred").alias("n")).first()
    assert r.n == test.count() and r.m < 0.5 * r.b
    again = model.predict(test, out="pred")
    assert sorted(x.pred for x in again.collect()) == sorted(x.pred for x in scored.collect())
    path = str(tmp_path / "rf")
    model.save(path)
    loaded = RandomForestRegressionModel.load(f"{path}/model")
    assert loaded.getNumTrees == 30


def test_forest_grid_has_48_candidates():
    grid = MO.forest_grid()
    assert len(grid) == 48 and len({tuple(sorted(g.items())) for g in grid}) == 48


@pytest.mark.parametrize("split,leaf,expected", [(2, 1, 1), (20, 1, 10), (20, 20, 20), (2, 20, 20)])
def test_split_minimum_raises_the_leaf_minimum(split, leaf, expected):
    est = MO.forest({"min_samples_split": split, "min_samples_leaf": leaf})
    assert est.getMinInstancesPerNode() == expected
