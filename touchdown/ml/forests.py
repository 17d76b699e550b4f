"""Large random forests, grown and stored a few trees at a time.

MLlib grows a forest's trees on the driver, where those of a deep forest over
many rows need gigabytes.  The trees don't depend on each other, so a forest is
grown in parts of bounded size.  Each part is stored and let go of before the
next one starts; the forest's prediction is the mean over all trees of all parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool
from threading import BoundedSemaphore

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.session import run_dir

#: The most trees and, by estimate, tree nodes in one part; a node takes about 500 bytes while its tree grows.
PART_TREES = 40
PART_NODES = 100_000
#: Parts that grow side by side, those of all forests together.
PARTS_AT_ONCE = 8
_GROWING = BoundedSemaphore(PARTS_AT_ONCE)


def part_sizes(estimator: RandomForestRegressor, rows: int) -> list[int]:
    """Trees in each part of a forest over that many rows."""
    leaves = min(2 ** estimator.getMaxDepth(), max(1, rows // estimator.getMinInstancesPerNode()))
    size = max(1, min(PART_TREES, PART_NODES // (2 * leaves)))
    trees = estimator.getNumTrees()
    return [min(size, trees - done) for done in range(0, trees, size)]


def mean_prediction(trees: Sequence[tuple[np.ndarray, ...]], rows: np.ndarray) -> np.ndarray:
    """Mean over all trees for each row; one tree at a time serves all rows, so that it stays in the processor's cache."""
    values, first, total = rows.ravel(), np.arange(len(rows)) * rows.shape[1], np.zeros(len(rows))
    for feature, value, left, right in trees:
        # A leaf leads to itself, so rows that arrived early wait there for the others.
        inner, own = left >= 0, np.arange(len(left))
        feature = np.where(inner, feature, 0).astype(np.intp)
        below = np.stack([np.where(inner, right, own), np.where(inner, left, own)], axis=1).ravel().astype(np.intp)
        at, reached = None, np.zeros(len(rows), np.intp)
        while at is None or not np.array_equal(at, reached):
            at = reached
            reached = below.take(2 * at + (values.take(first + feature.take(at)) <= value.take(at)))
        total += value.take(at)
    return total / len(trees)


class ForestInParts:
    """A forest whose parts lie in ``folder``, ``sizes`` being their numbers of trees."""

    def __init__(self, folder: str, sizes: Sequence[int], prediction: str):
        self.folder, self.sizes, self.prediction = folder, list(sizes), prediction

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the mean prediction of all trees, which are broadcast as arrays of about 20 bytes a node."""
        with ThreadPool(PARTS_AT_ONCE) as pool:
            parts = pool.map(lambda i: self._trees(df.sparkSession, i), range(len(self.sizes)), chunksize=1)
        trees = df.sparkSession.sparkContext.broadcast([tree for part in parts for tree in part])

        def predict(features: pa.Array) -> pa.Array:
            return pa.array(mean_prediction(trees.value, features.flatten().to_numpy().reshape(len(features), -1)))

        return df.withColumn(self.prediction, F.arrow_udf(predict, "double")(vector_to_array("features")))

    def _trees(self, spark: SparkSession, part: int) -> list[tuple[np.ndarray, ...]]:
        """Each tree's nodes: feature, threshold (in leaves the prediction), left and right child (in leaves -1)."""
        node, split = F.col("nodeData"), F.col("nodeData.split")
        leaf = node.leftChild < 0
        value = F.when(leaf, node.prediction).otherwise(F.get(split.leftCategoriesOrThreshold, F.lit(0)))
        nodes = spark.read.parquet(f"{self.folder}/forest-{part}/data").select(
            "treeID", node.id.alias("id"), split.featureIndex.alias("feature"), value.alias("value"),
            node.leftChild.alias("left"), node.rightChild.alias("right")).toArrow()
        nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        starts = np.flatnonzero(nodes["id"].to_numpy() == 0)[1:]
        return list(zip(*(np.split(nodes[c].to_numpy(), starts) for c in ("feature", "value", "left", "right"))))

    def save(self, path: str) -> None:
        """Copy the parts to a new folder."""
        context = SparkSession.active().sparkContext
        fs, conf = context._jvm.org.apache.hadoop.fs, context._jsc.hadoopConfiguration()
        source, target = fs.Path(self.folder), fs.Path(path)
        fs.FileUtil.copy(source.getFileSystem(conf), source, target.getFileSystem(conf), target, False, conf)


def grow_forest(estimator: RandomForestRegressor, data: DataFrame, rows: int) -> RandomForestRegressionModel | ForestInParts:
    """Fit the forest on ``data``, which has that many rows; one of a single part is a plain MLlib model."""
    sizes = part_sizes(estimator, rows)
    if len(sizes) == 1:
        with _GROWING:
            return estimator.fit(data)
    folder = run_dir(data.sparkSession, "forests")

    def grow(i: int) -> None:
        part = estimator.copy({estimator.numTrees: sizes[i], estimator.seed: estimator.getSeed() + sum(sizes[:i])})
        with _GROWING:
            part.fit(data).save(f"{folder}/forest-{i}")

    with ThreadPool(PARTS_AT_ONCE) as pool:
        pool.map(grow, range(len(sizes)), chunksize=1)
    return ForestInParts(folder, sizes, estimator.getPredictionCol())
