"""Regressors that correct the best estimate's lookahead, with validity guards.

A residual model fits ``label - base`` and adds ``base`` back when
scoring.  The guard withholds a prediction when a core input is missing or
the prediction leaves the target's range, and keeps out-of-range labels
out of fitting.  Fitting is distributed by MLlib; only model parameters
reach the driver.
"""

from __future__ import annotations

import json
import time
from dataclasses import asdict, dataclass, field
from typing import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.ml.features import FittedFeatures, valid_inputs
from touchdown.ml.forests import ForestInParts, grow_forest
from touchdown.ml.spec import DEFAULT_INPUTS, DEFAULT_TARGET, Duration, InputSpec, TargetSpec
from touchdown.session import shared_dir

BASE = "seconds_to_arrival_runway_best_time"


def in_range(c: Column, target: TargetSpec = DEFAULT_TARGET) -> Column:
    """Inclusive target bounds."""
    return (c >= F.lit(target.min)) & (c <= F.lit(target.max))


def guard(prediction: Column, spec: Sequence[InputSpec] = DEFAULT_INPUTS,
          target: TargetSpec = DEFAULT_TARGET) -> Column:
    """The prediction where core inputs are present and it lies in range, else null."""
    return F.when(valid_inputs(spec) & in_range(prediction, target), prediction)


def valid_for_fit(label: str = DEFAULT_TARGET.name, spec: Sequence[InputSpec] = DEFAULT_INPUTS,
                  target: TargetSpec = DEFAULT_TARGET) -> Column:
    """Rows that may be used for fitting: core inputs present and the label in range."""
    return F.coalesce(valid_inputs(spec) & in_range(F.col(label), target), F.lit(False))


def baseline(df: DataFrame, feature: str = BASE, out: str = "pred_baseline") -> DataFrame:
    """The prediction is one feature, unchanged; nothing is fitted."""
    return df.withColumn(out, F.col(feature).cast("double"))


def add_predicted_time(df: DataFrame, pred: str, out: str = "predicted_arrival_runway_time",
                       ts: str = "timestamp") -> DataFrame:
    """Tick time plus the predicted seconds, rounded to the microsecond."""
    from touchdown.functions.time import add_seconds

    return df.withColumn(out, add_seconds(F.col(ts), F.col(pred)))


#: Random-forest parameter names of the search grid, mapped to MLlib.
FOREST_DEFAULTS = {"n_estimators": 300, "max_features": "all", "min_samples_leaf": 20,
                   "min_samples_split": 2, "max_depth": 15}


def forest(params: dict | None = None, seed: int = 1234):
    """MLlib random forest from the search grid's parameter names.

    ``max_features`` 'sqrt' or 'all' (every feature at each split);
    ``min_samples_leaf`` is ``minInstancesPerNode``.  MLlib has no minimum
    node size for splitting, so ``min_samples_split`` raises the leaf
    minimum to ``ceil(min_samples_split / 2)``, the smallest leaf size a
    split of a node that small could produce evenly.  Each row's node is
    remembered between levels, so deep trees need not be sent to the workers.
    """
    p = {**FOREST_DEFAULTS, **(params or {})}
    if int(p["max_depth"]) > 30:
        raise ValueError(f"max_depth is {p['max_depth']}; MLlib's trees have at most 30 levels")
    leaf = max(int(p["min_samples_leaf"]), -(-int(p["min_samples_split"]) // 2))
    return RandomForestRegressor(
        numTrees=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
        featureSubsetStrategy="sqrt" if p["max_features"] == "sqrt" else "all",
        minInstancesPerNode=leaf, seed=seed, featuresCol="features", labelCol="__residual",
        predictionCol="__residual_hat", maxBins=64, subsamplingRate=1.0, bootstrap=True, cacheNodeIds=True)


def boosted_trees(seed: int = 1234, rounds: int = 300, learning_rate: float = 0.01, depth: int = 5):
    """MLlib gradient-boosted trees with absolute loss, the robust loss MLlib offers."""
    from pyspark.ml.regression import GBTRegressor

    return GBTRegressor(maxIter=rounds, stepSize=learning_rate, maxDepth=depth, lossType="absolute",
                        seed=seed, featuresCol="features", labelCol="__residual", predictionCol="__residual_hat")


def lasso(alpha: float = 5.0):
    """L1-regularised least squares: ``1/(2n)·Σ(r - b - w·x)² + alpha·Σ|w|`` on unscaled features."""
    from pyspark.ml.regression import LinearRegression

    return LinearRegression(regParam=alpha, elasticNetParam=1.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12, solver="auto", featuresCol="features",
                            labelCol="__residual", predictionCol="__residual_hat")


@dataclass
class ResidualModel:
    """A fitted regressor of ``label - base`` and the feature encoders it was fitted with."""

    name: str
    model: object
    features: FittedFeatures
    base: str = BASE
    params: dict = field(default_factory=dict)
    training_rows: int | None = None
    training_seconds: float | None = None
    scale: float = 1.0
    test_rows: int | None = None

    def predict(self, df: DataFrame, out: str | None = None, guarded: bool = True) -> DataFrame:
        """Add ``pred_<name>``: base plus fitted residual, guarded."""
        out = out or f"pred_{self.name}"
        scored = self.model.transform(self.features.transform(df))
        raw = F.col(self.base) + F.col("__residual_hat") * self.scale
        pred = guard(raw, self.features.spec) if guarded else raw
        return scored.withColumn(out, pred).drop("features", "__residual_hat")

    def save(self, path: str) -> None:
        """Store the MLlib model, and a JSON record of everything else that scoring needs."""
        f = self.features
        self.model.save(f"{path}/model")
        meta = {"name": self.name, "base": self.base, "params": self.params, "features": f.names(), "vocab": f.vocab,
                "runways": f.runways, "classes": f.classes, "spec": [asdict(i) for i in f.spec],
                "flag_nulls": f.flag_nulls, "numeric": list(f.numeric), "scale": self.scale,
                "training_rows": self.training_rows, "training_seconds": self.training_seconds,
                "test_rows": self.test_rows,
                "forest_parts": self.model.sizes if isinstance(self.model, ForestInParts) else None}
        spark = SparkSession.active()
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("errorifexists").text(
            f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ResidualModel:
        """A stored model with its encoders and guard, ready to score."""
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        spec = tuple(InputSpec(**{**i, "duration": Duration(**i["duration"]) if i["duration"] else None})
                     for i in meta["spec"])
        features = FittedFeatures(meta["vocab"], meta["runways"], meta["classes"], spec, meta["flag_nulls"],
                                  tuple(meta["numeric"]))
        if meta.get("forest_parts"):
            model = ForestInParts(f"{path}/model", meta["forest_parts"], "__residual_hat")
        else:
            model = DefaultParamsReader.loadParamsInstance(f"{path}/model", spark.sparkContext)
        return cls(meta["name"], model, features, meta["base"], meta["params"], meta["training_rows"],
                   meta["training_seconds"], meta["scale"], meta["test_rows"])


def fit_residual(name: str, estimator, train: DataFrame, features: FittedFeatures, label: str = DEFAULT_TARGET.name,
                 base: str = BASE, params: dict | None = None, require_features: bool = False,
                 scaled: bool = False) -> ResidualModel:
    """Fit ``estimator`` on ``label - base`` over the given (already filtered) training rows.

    ``scaled`` divides the residuals by their spread while fitting.  Boosting
    with absolute loss needs it: its steps have a fixed size, whatever the
    residuals' unit.
    """
    rows = train.withColumn("__residual", F.col(label) - F.col(base))
    if require_features:
        from touchdown.ml.spec import durations
        for d in durations(features.spec):
            rows = rows.where(F.col(d.name).isNotNull())
    scale = 1.0
    if scaled:
        scale = rows.agg(F.stddev_pop("__residual")).first()[0] or 1.0
        rows = rows.withColumn("__residual", F.col("__residual") / scale)
    keys = [c for c in ("gufi", "timestamp") if c in rows.columns]
    rows = features.transform(rows).select("features", "__residual", *keys)
    t0 = time.time()
    data, n = ordered_for_fit(rows, keys)
    model = grow_forest(estimator, data, n) if isinstance(estimator, RandomForestRegressor) else estimator.fit(data)
    return ResidualModel(name, model, features, base, dict(params or {}), n, time.time() - t0, scale)


#: Fitting rows in one partition.  Tree learners send statistics of every node from
#: every partition, so few large partitions cost less than many small ones.
FIT_ROWS = 100_000


def ordered_for_fit(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Store the fitting rows, placed and ordered by ``keys``, and count them.

    Tree learners draw their samples by partition and position, so the same
    rows give the same model in every run and at every size of cluster.  The
    rows lie in a checkpoint, which every executor reads alike.  Cached, they
    would draw forests that grow side by side to the executors that hold them,
    while the others wait.
    """
    from pyspark import StorageLevel

    shared_dir(rows.sparkSession)
    found = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n = found.count()
    placed = found.repartition(max(1, -(-n // FIT_ROWS)), *keys)
    placed = placed.sortWithinPartitions(*keys) if keys else placed
    cached = placed.drop(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    data = cached.checkpoint(eager=True)
    cached.unpersist()
    found.unpersist()
    return data, n


#: Configured model names and their builders; the baseline is not fitted.
MODEL_BUILDERS = {
    "RandomForestRegressor": lambda params, seed: forest(params, seed),
    "XGBRegressor": lambda params, seed: boosted_trees(seed, **(params or {})),
    "Lasso": lambda params, seed: lasso(**(params or {})),
}


def build_model(name: str, params: dict | None = None, seed: int = 1234):
    """The MLlib estimator for a configured model name; an unknown name is an error."""
    if name not in MODEL_BUILDERS:
        raise ValueError(f"unknown model {name!r}; configured models are {sorted(MODEL_BUILDERS)} and 'baseline'")
    return MODEL_BUILDERS[name](params, seed)


def forest_grid(trees=(300, 500), max_features=("sqrt", "all"), leaf=(1, 20), split=(2, 20),
                depth=(8, 15, 30)) -> list[dict]:
    """The 48 candidates of the shipped search grid."""
    return [{"n_estimators": t, "max_features": f, "min_samples_leaf": l, "min_samples_split": s, "max_depth": d}
            for t in trees for f in max_features for l in leaf for s in split for d in depth]
