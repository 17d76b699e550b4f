"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors of cosine c differ by a squared distance of 2 - 2c.  Rotated at
random and split into blocks, two such vectors must be at least as close in
some block as that block's share of the squared distance.  Each block is
therefore range-joined under its share alone, in a tree of boxes: a vector is
at home in one leaf and within reach of others.  Of two leaves, one receives
the other's vectors as guests, so each pair meets once.  Pairs that pass are
confirmed by their exact cosine, and counted only in the block where they are
closest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.components import connected_components
from touchdown.llm.storage import stored

BLOCKS = 4
#: Vectors at home in a leaf, about; a fuller leaf is dealt out to several tasks.
LEAF = 6000
#: Vectors that the trees' splits are learned from, at most.
SAMPLE = 20_000
#: Rounding allowed for when boxes and budgets are compared.
SLACK = 1e-6


@dataclass
class Trees:
    """A random rotation, and for every block a complete tree of splits at medians."""

    rotation: np.ndarray
    depth: int
    budget: float
    splits: list[list[tuple[int, float]]]

    def rotate(self, x: np.ndarray) -> np.ndarray:
        """Unit vectors in rotated coordinates, (rows, blocks, width); each row's result is its own alone."""
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        out = np.zeros((len(x), self.rotation.shape[1]))
        for j in range(x.shape[1]):
            out += unit[:, j:j + 1] * self.rotation[j]
        return out.reshape(len(x), BLOCKS, out.shape[1] // BLOCKS)

    def homes(self, z: np.ndarray, block: int) -> np.ndarray:
        """Each row's own leaf in a block's tree."""
        node = np.ones(len(z), np.int64)
        axis, cut = (np.array([s[k] for s in self.splits[block]]) for k in (0, 1))
        for _ in range(self.depth):
            node = 2 * node + (z[np.arange(len(z)), axis[node - 1]] >= cut[node - 1])
        return node

    def visits(self, z: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Leaves of a block's tree, the rows that go there, and whether they are at home.

        Guests go from the higher leaf to the lower where the sum of both
        numbers is even, and the other way where it is odd, so that all leaves
        get their share.
        """
        reach, own, found = math.sqrt(self.budget) + SLACK, self.homes(z, block), []

        def down(node: int, rows: np.ndarray, away: np.ndarray, level: int) -> None:
            if not len(rows):
                return
            if level == self.depth:
                from_leaf = own[rows]
                goes = (from_leaf == node) | (((from_leaf + node) % 2 == 0) == (node < from_leaf))
                found.append((np.full(goes.sum(), node), rows[goes], from_leaf[goes] == node))
                return
            axis, cut = self.splits[block][node - 1]
            beyond = z[rows, axis] - cut
            for side, over in ((2 * node, np.where(beyond >= 0, beyond + SLACK, 0)),
                               (2 * node + 1, np.where(beyond < 0, -beyond, 0))):
                new = away.copy()
                new[:, axis] = np.maximum(new[:, axis], over)
                near = (new ** 2).sum(axis=1) <= reach ** 2
                down(side, rows[near], new[near], level + 1)

        down(1, np.arange(len(z)), np.zeros((len(z), z.shape[1])), 0)
        return tuple(map(np.concatenate, zip(*found)))


def plant_trees(sample: np.ndarray, rows: int, cosine: float, seed: int = 3) -> Trees:
    """Trees whose number of leaves follows the number of rows, so that leaves keep their size."""
    width = -(-sample.shape[1] // BLOCKS)
    full = np.random.default_rng(seed).normal(size=(width * BLOCKS, width * BLOCKS))
    depth = max(0, math.ceil(math.log2(max(rows, 1) / LEAF)))
    trees = Trees(np.linalg.qr(full)[0][:sample.shape[1]], depth, (2 - 2 * cosine) / BLOCKS, [])
    z = trees.rotate(sample)
    for block in range(BLOCKS):
        splits, own = [], {1: z[:, block]}
        for node in range(1, 1 << depth):
            here = own.pop(node)
            axis = int(here.var(axis=0).argmax()) if len(here) else 0
            cut = float(np.median(here[:, axis])) if len(here) else 0.0
            splits.append((axis, cut))
            own[2 * node], own[2 * node + 1] = here[here[:, axis] < cut], here[here[:, axis] >= cut]
        trees.splits.append(splits)
    return trees


def merge_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of rows i and j, pair by pair; ``root`` names each row's group by its first row."""
    while True:
        low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
        if (low == high).all():
            return
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root[:] = root[root]


def leaf_links(trees: Trees, block: int, cosine: float, x: np.ndarray, size: np.ndarray, weight: np.ndarray,
               home: np.ndarray, member: np.ndarray, guest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of the rows at home with the members, as far as they belong to this block, and the groups they form.

    A link with a guest is found here alone and counts for both; two rows at
    home find each other from either side.
    """
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    width = trees.rotation.shape[1] // BLOCKS
    turn = trees.rotation[:, block * width:(block + 1) * width]
    own = unit.astype(np.float32) @ turn.astype(np.float32)
    z, turned = np.zeros((len(x), BLOCKS, width)), np.zeros(len(x), bool)
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    homes, members = np.flatnonzero(home), np.flatnonzero(member)
    # With half the squared length as a further coordinate, products are minus half the squared distances.
    half, one = -(own ** 2).sum(axis=1, keepdims=True) / 2, np.ones((len(x), 1), np.float32)
    left, right = np.hstack([own, half, one])[homes], np.ascontiguousarray(np.hstack([own, one, half])[members].T)
    for at in range(0, len(homes), 128):
        near = np.flatnonzero(left[at:at + 128] @ right >= -(trees.budget + 1e-5) / 2)
        i, j = homes[at + near // len(members)], members[near % len(members)]
        for part in range(0, len(i), 100_000):
            a, b = i[part:part + 100_000], j[part:part + 100_000]
            a, b = a[a != b], b[a != b]
            close = (np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine) & (size[a] == size[b])
            a, b = a[close], b[close]
            new = np.setdiff1d(np.union1d(a, b), np.flatnonzero(turned))
            z[new], turned[new] = trees.rotate(x[new]), True
            here = ((z[a] - z[b]) ** 2).sum(axis=2).argmin(axis=1) == block
            a, b = a[here], b[here]
            np.add.at(links, a, weight[b])
            np.add.at(links, b[guest[b]], weight[a[guest[b]]])
            merge_groups(root, a, b)
    return links, root


def embedding_duplicates(vectors: DataFrame, cosine: float = 0.95, key: str = "vec_id",
                         vector: str = "embedding") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row.

    Rows link where the cosine of their vectors, in double precision, is at
    least ``cosine``.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest key reached by links.  Equal vectors are
    compared once and counted as often as they occur.  Links are summed where
    they are found, so no list of pairs is ever made.

    Vectors that are null, zero, or hold null or non-finite components, and
    rows without a key, link with nothing; vectors of different lengths do not
    link either.  Rows that share a key are one vector to the components.
    """
    usable = (F.col("key").isNotNull() & F.exists("vector", lambda v: v != 0)
              & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    rows = rows.withColumn("content", F.when(usable, F.struct(
        F.xxhash64("vector").alias("h"), F.xxhash64(F.lit(1), "vector").alias("g"))))
    nodes = stored(rows.where("content IS NOT NULL").groupBy("content").agg(
        F.min("key").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector")), "vectors")
    stats = nodes.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("size")).first()
    named = rows.select("key", "content")
    if not stats["n"]:
        return named.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"),
                            F.col("key").alias("component_id"), F.lit(True).alias("kept"))

    wide = stats["size"]
    chance = F.xxhash64(F.lit("sample"), "id").bitwiseAND((1 << 40) - 1) / float(1 << 40)
    drawn = nodes.where(chance * stats["n"] <= SAMPLE).select("vector").toPandas()["vector"]
    trees = plant_trees(padded(drawn, wide) if len(drawn) else np.ones((1, wide)), stats["n"], cosine)
    shared = vectors.sparkSession.sparkContext.broadcast(trees)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = padded(batch["vector"], wide)
            z = shared.value.rotate(x)
            data, size = np.array([r.tobytes() for r in x], dtype=object), batch["vector"].str.len().values
            for block in range(BLOCKS):
                leaf, row, home = shared.value.visits(z[:, block], block)
                yield pd.DataFrame({"block": block, "leaf": leaf, "home": home, "id": batch["id"].values[row],
                                    "weight": batch["weight"].values[row], "size": size[row], "data": data[row]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        x = np.frombuffer(b"".join(group["data"]), np.float32 if single else np.float64).reshape(len(group), -1)
        links, root = leaf_links(shared.value, int(group["block"].iloc[0]), cosine, x.astype(float),
                                 group["size"].values, group["weight"].values, group["home"].values,
                                 group["member"].values, group["guest"].values)
        ids = group["id"].values
        found = pd.DataFrame({"id": ids, "links": links, "other": ids[root]})
        return found[(links > 0) | (found["id"] != found["other"])]

    single = "array<float>" in vectors.schema[vector].dataType.simpleString()
    kind = "float" if single else "double"
    nodes = nodes.withColumn("vector", F.col("vector").cast(f"array<{kind}>"))
    placed = stored(nodes.select("id", "weight", "vector").mapInPandas(
        settle, "block int, leaf int, home boolean, id long, weight long, size int, data binary"), "leaves")
    found = stored(_dealt(placed).groupBy("block", "leaf", "i", "j").applyInPandas(
        link, "id long, links long, other long"), "links")

    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("id", "other"), "id", "other")
    known = nodes.select("content", "id", "weight").join(counted, "id", "left").join(groups, "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    out = named.join(known, "content", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "key").cast("long").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))


def padded(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of one array, shorter ones filled up with zeros."""
    if (vectors.str.len() == size).all():
        return np.stack(vectors.tolist())
    return np.stack([np.pad(v, (0, size - len(v))) for v in vectors])


def _dealt(placed: DataFrame) -> DataFrame:
    """Deals the rows of a full leaf out to a grid of tasks.

    Those at home take one row ``i`` of the grid, all members one column ``j``;
    each pair of them meets in one cell.  Leaves of ordinary size have one cell.
    """
    sizes = placed.groupBy("block", "leaf").agg(
        F.ceil(F.count_if("home") / (4.0 * LEAF)).cast("int").alias("rows"),
        F.ceil(F.count("*") / (16.0 * LEAF)).cast("int").alias("columns"))
    at = placed.join(sizes.withColumn("rows", F.greatest("rows", F.lit(1))), ["block", "leaf"]).withColumns({
        "row": F.pmod(F.xxhash64("id"), "rows").cast("int"), "column": F.pmod(F.xxhash64("id"), "columns").cast("int")})
    as_member = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    as_home = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))
    cells = F.when(F.col("home"), F.array_union(as_member, as_home)).otherwise(as_member)
    at = at.withColumn("cell", F.explode(cells))
    return at.select("block", "leaf", "cell.i", "cell.j", "id", "weight", "size", "data",
                     (F.col("home") & (F.col("cell.i") == F.col("row"))).alias("home"),
                     (F.col("cell.j") == F.col("column")).alias("member"), (~F.col("home")).alias("guest"))
