"""Large forests, grown in parts that are stored and let go of one by one."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import functions as F

from touchdown.ml import forests
from touchdown.ml.models import forest, ordered_for_fit


@pytest.mark.parametrize("rows", [2_000, 200_000, 20_000_000])
def test_the_trees_that_grow_at_once_are_bounded(spark, rows):
    """Nodes of all growing trees together, at the most that their rows and depth allow."""
    estimator = forest()
    sizes = forests.part_sizes(estimator, rows)
    assert sum(sizes) == 300
    nodes = 2 * min(2 ** estimator.getMaxDepth(), rows // estimator.getMinInstancesPerNode())
    assert max(sizes) * nodes <= forests.PART_NODES
    at_once = sum(sorted(sizes)[-forests.PARTS_AT_ONCE:])
    assert at_once * nodes * 500 <= 400e6  # bytes of the driver's heap


def test_a_forest_in_parts_predicts_the_mean_of_all_its_trees(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(forests, "PART_TREES", 2)
    rows = [(Vectors.dense(float(i % 17), float(i % 5)), float(i % 17) * 3, i) for i in range(400)]
    data, n = ordered_for_fit(spark.createDataFrame(rows, ["features", "__residual", "i"]), ["i"])
    model = forests.grow_forest(forest({"n_estimators": 5, "min_samples_leaf": 2}), data, n)
    assert model.sizes == [2, 2, 1]
    model.save(str(tmp_path / "forest"))
    parts = [RandomForestRegressionModel.load(str(tmp_path / "forest" / f"forest-{i}")) for i in range(3)]
    trees = [t for p in parts for t in p.trees]
    assert len(trees) == 5
    for r in model.transform(data).limit(20).collect():
        assert r["__residual_hat"] == pytest.approx(sum(t.predict(r.features) for t in trees) / 5)
    loaded = forests.ForestInParts(str(tmp_path / "forest"), model.sizes, "__residual_hat")
    assert loaded.transform(data).exceptAll(model.transform(data)).isEmpty()


def test_every_tree_is_read_once_however_many_parts_there_are(spark, tmp_path, monkeypatch):
    """One function scores a row; a column for each part would walk through all of the forest's memory for every row."""
    monkeypatch.setattr(forests, "PART_TREES", 1)
    rows = [(Vectors.dense(float(i % 7), float(i % 3)), float(i % 7), i) for i in range(100)]
    data, n = ordered_for_fit(spark.createDataFrame(rows, ["features", "__residual", "i"]), ["i"])
    scored = forests.grow_forest(forest({"n_estimators": 4, "min_samples_leaf": 1}), data, n).transform(data)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "__residual_hat_" not in plan
    assert scored.where("abs(__residual - __residual_hat) > 0.5").isEmpty()


def test_few_rows_are_fitted_in_one_partition(spark):
    rows = spark.range(500, numPartitions=9).select(F.col("id"), F.col("id").alias("key"))
    data, n = ordered_for_fit(rows, ["key"])
    assert n == 500 and data.rdd.getNumPartitions() == 1


def test_fitting_rows_are_not_bound_to_the_executor_that_placed_them(spark):
    """Cached rows would draw the forests that grow from them to one executor."""
    rows = spark.range(500).select(F.col("id"), F.col("id").alias("key"))
    data, _ = ordered_for_fit(rows, ["key"])
    assert "InMemory" not in data._jdf.queryExecution().executedPlan().toString()
    assert [r.id for r in data.collect()] == list(range(500))
