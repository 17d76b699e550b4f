"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.storage import stored


def _ranked(column: str):
    """A node with a hashed rank before its id, so that long chains contract quickly."""
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``id`` and ``component``: the smallest id that each linked node reaches.

    Every round each node joins its lowest-ranked neighbour, and the links are
    rewritten between the groups that arise; groups at least halve in number,
    so rounds grow with the logarithm of the longest chain.  Ids without a
    link, and links with a null end, give no row.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(_ranked(a).alias("u"), _ranked(b).alias("v")).distinct(),
                   "links")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        step = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to"))
        step = stored(step, "steps")
        hop = step.select(F.col("u").alias("to"), F.col("to").alias("root"))
        step = stored(step.join(hop, "to").select("u", "root"), "roots")
        if labels is None:
            labels = step.select(F.col("u").alias("node"), "root")
        else:
            moved = step.select(F.col("u").alias("root"), F.col("root").alias("next"))
            labels = stored(labels.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root")),
                            "labels")
        for end in ("u", "v"):
            edges = edges.join(step.select(F.col("u").alias(end), F.col("root").alias(f"{end}_root")), end)
        edges = stored(edges.select(F.col("u_root").alias("u"), F.col("v_root").alias("v"))
                       .where("u != v").distinct(), "links")
    if labels is None:
        return links.select(F.col(a).alias("id"), F.col(a).alias("component")).limit(0)
    smallest = labels.groupBy("root").agg(F.min("node.id").alias("component"))
    return labels.join(smallest, "root").select(F.col("node.id").alias("id"), "component")
