"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of half keys, each made of a few minhashes, are combined
pairwise into the keys of all tables: 12 + 12 half keys of 3 minhashes give 144
tables of 6, from 72 minhashes instead of 864.  Two documents of similarity 0.8
meet in some table with a probability of 0.9996, more similar ones more surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchdown.llm.components import connected_components
from touchdown.llm.storage import stored, text_session

HALF_KEYS = 12
MINHASHES_PER_HALF = 3
SIMILAR_PERCENT = 80
KEYS_PER_TASK = 1_000_000


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``words``-word shingles.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(each) - words + 1)
    joined = np.full(n, min(len(each), words), np.uint64)
    for k in range(min(words, len(each))):
        joined = (joined ^ each[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The two collections of half keys, one after the other."""
    rng = np.random.default_rng(11)
    n = 2 * HALF_KEYS * MINHASHES_PER_HALF
    factors = rng.integers(1, 1 << 62, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    smallest = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(smallest, (shingles[None, at:at + 4096] * factors[:, None]).min(axis=1), out=smallest)
    halves = smallest.reshape(-1, MINHASHES_PER_HALF)
    key = np.arange(len(halves), dtype=np.uint64)
    for k in range(MINHASHES_PER_HALF):
        key = (key ^ halves[:, k]) * np.uint64(0xD6E8FEB86659FD93)
        key ^= key >> np.uint64(32)
    return key.view(np.int64)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``id, n_shingles, content`` (a 128-bit digest of the shingle set) and both collections of half keys."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["id"], batch["text"]):
                s = shingle_hashes(text, words)
                keys = half_keys(s) if len(s) else np.zeros(0, np.int64)
                rows.append((i, len(s), xxhash.xxh3_128_digest(s.tobytes()), keys[:HALF_KEYS], keys[HALF_KEYS:]))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "content", "left", "right"])

    return docs.mapInPandas(sign, "id long, n_shingles long, content binary, left array<long>, right array<long>")


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, shingles`` of every row."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at:at + 100]
                yield pd.DataFrame({"id": part["id"], "shingles": [
                    shingle_hashes(t, words).view(np.int64) for t in part["text"]]})

    return docs.mapInPandas(cut, "id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    of_a, of_b = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(of_a, "a").join(of_b, "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    sized = both.select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return sized.where(100 * F.col("shared") >= SIMILAR_PERCENT * (F.col("total") - F.col("shared"))).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """``key, n_shingles, component_id, kept`` for every row.

    Documents link where their sets of ``words``-word shingles have a Jaccard
    similarity of 0.8 or more; ``component_id`` is the smallest key reached by
    links.  Equal sets are one node, so copies never multiply.  Members of a
    table's bucket are first compared with the smallest members of their
    buckets, then with every member that is still in another component, so
    large groups of near copies cost a few comparisons a document and no link
    is given up.

    Documents without words link with nothing.  Rows without a key are
    returned with a null component, kept, and link with nothing.  Rows that
    share a key are one document: links of either count for both.  ``key`` is
    an integer column.
    """
    text_session(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(_signatures(docs, words), "signatures")
    usable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    nodes = stored(usable.groupBy("content").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("left").alias("left"),
        F.first("right").alias("right")), "nodes")

    # Every row becomes 144 keys, so the rows are dealt to as many tasks as the keys need.
    placed = nodes.repartition(max(1, -(-nodes.count() * HALF_KEYS ** 2 // KEYS_PER_TASK)))
    keys = (placed.select("id", "n", "right", F.posexplode("left").alias("i", "l"))
            .select("id", "n", "i", "l", F.posexplode("right").alias("j", "r"))
            .select("id", "n", F.xxhash64("i", "l", "j", "r").alias("key")))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = stored(keys.join(shared, "key").select("key", "id", "n", "first"), "buckets")
    sets = stored(_shingle_sets(docs.join(members.select("id").distinct(), "id"), words), "shingle_sets")

    nearest = members.where("id != first").groupBy(F.col("id").alias("a")).agg(F.min("first").alias("b"))
    links = stored(_confirmed(nearest, sets), "links")
    for pairs in (_next_nearest, _unsettled):
        groups = stored(connected_components(links, "a", "b"), "groups")
        links = links.unionByName(stored(_confirmed(pairs(_open_buckets(members, groups), sets), sets), "links"))
    groups = stored(connected_components(links, "a", "b"), "groups")

    classes = nodes.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    found = signed.join(classes, "content", "left")
    linked = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), linked)
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _open_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their own ``c`` and that of the smallest member."""
    placed = members.join(groups, "id", "left").withColumn("c", F.coalesce("component", "id")).drop("component")
    several = placed.groupBy("key").agg(F.min("c").alias("low"), F.max("c").alias("high"),
                                        F.max(F.when(F.col("id") == F.col("first"), F.col("c"))).alias("lead"))
    return stored(placed.join(several.where("low < high").select("key", "lead"), "key"), "open_buckets")


def _next_nearest(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """For members outside the component of their bucket's smallest member, up to eight such smallest members."""
    outside = placed.where("c != lead").groupBy(F.col("id").alias("a")).agg(F.collect_set("first").alias("others"))
    return outside.select("a", F.explode(F.slice(F.sort_array("others"), 1, 8)).alias("b"))


def _unsettled(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of open documents in different components that can still be similar enough.

    With every set's shingles in one order, rarest first, two sets that share
    enough must already share one among their first fifths, and what follows
    their first common shingle must still suffice.  Loose copies, each with
    edits of its own, begin with those edits and pair with few others.  One side of a pair is always outside the component of its
    bucket's smallest member, so a settled group is never paired with itself.
    """
    open_ids = placed.groupBy("id").agg(F.first("c").alias("c"), F.first("n").alias("n"),
                                        F.max(F.col("c") != F.col("lead")).alias("outside"))
    each = sets.join(open_ids, "id").select("id", "c", "n", "outside", F.explode("shingles").alias("shingle"))
    holders = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("holders", F.lit(1)), "shingle"))
    early = (each.join(holders, "shingle", "left").withColumn("rank", rank)
             .where(f"rank <= n - ceil(n * {SIMILAR_PERCENT} / 100) + 1 AND holders > 1"))
    early = stored(early.select("id", "c", "n", "outside", "shingle", "rank"), "rare_shingles")
    side = ("id", "n", "c", "rank")
    outside = early.where("outside").select("shingle", *[F.col(x).alias(f"{x}_a") for x in side])
    others = early.select("shingle", *[F.col(x).alias(f"{x}_b") for x in side])
    pairs = outside.join(others, "shingle").where("c_a != c_b").where(
        f"{100 + SIMILAR_PERCENT} * (least(n_a - rank_a, n_b - rank_b) + 1) >= {SIMILAR_PERCENT} * (n_a + n_b)")
    return pairs.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5) -> DataFrame:
    """The rows, with all their columns, that remain when one of each group of near duplicates stays.

    Of rows that repeat both key and text one stays, also where the key is
    null; otherwise rows without a key all stay.
    """
    found = near_duplicates(docs, key, text, words)
    dropped = found.where("NOT kept").select(key).distinct()
    return docs.join(dropped, key, "left_anti").dropDuplicates([key, text])
