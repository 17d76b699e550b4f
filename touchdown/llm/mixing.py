"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
#: Each source takes, of so many seeded draws, the one that comes nearest to its target.
DRAWS = 16


def text_size(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target`` to ``source, source_size``, one row per source.

    Sources in code point order (null last) take the weights in turn and share
    the total size by them.  No target passes ``most`` times its source's
    size; the excess goes to the others by weight.  With sources ordered by
    the share at which they reach that bound, the common share follows from
    running sums.  The windows see one small row per source, not documents.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    bound = F.col("source_size") * most
    ranked = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn)).withColumn("full", bound / F.col("weight"))
    everything = Window.partitionBy()
    before = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(before), F.lit(0))
    shares = ranked.withColumn("share", left / F.sum("weight").over(after))
    common = F.max(F.when(F.col("share") <= F.col("full"), F.col("share"))).over(everything)
    return (shares.withColumn("common", common)
            .select("source", "source_size", F.least(bound.cast("double"), F.col("common") * F.col("weight")).alias("target")))


def _copies(rate: Column, key: Column, draw: Column) -> Column:
    """floor(rate) copies, and one more with the fraction's probability, decided by the key's hash."""
    chance = F.xxhash64(key, draw).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """One row per source: size, target, repetition rate and the chosen draw.

    ``sizes`` has ``key, source, size`` per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(totals, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rates = rates.withColumnRenamed("source", "of")
    joined = sizes.join(rates, F.col("source").eqNullSafe(F.col("of")))
    taken = joined.groupBy("of").agg(F.array(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), F.lit(k))) for k in range(DRAWS)]).alias("taken"))
    taken = taken.withColumnRenamed("of", "drawn")
    nearest = F.array_min(F.transform("taken", lambda x, k: F.struct(F.abs(x - F.col("target")), k.alias("k"))))["k"]
    return (rates.join(taken, F.col("of").eqNullSafe(F.col("drawn")))
            .select("of", "source_size", "target", "rate", nearest.alias("draw")))


def with_copies(docs: DataFrame, plan: DataFrame, key: str, source: str) -> DataFrame:
    """Adds the plan's ``source_size``, ``target`` and the document's number of ``copies`` in the mix.

    Null sources are one source.  The same document, weights and table give the
    same copies in every run.  Repeated rows with one key share their draw.
    """
    joined = docs.join(plan, F.col(source).eqNullSafe(F.col("of")))
    return joined.withColumn("copies", _copies(F.col("rate"), F.col(key), F.col("draw")))


def mix(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixed corpus: the input's columns, each document as often as the mix takes it."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), text_size(F.col(text)).alias("size"))
    keyed = docs.select(row, F.col(key).alias("key"), F.col(source).alias("source"))
    mixed = with_copies(keyed, mixing_plan(sizes), "key", "source")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
