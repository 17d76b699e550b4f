"""Overlapping date batches for incremental builds, and their merge."""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_bounds(start: _dt.date, end: _dt.date, batch_days: int,
                 overlap_days: int) -> list[tuple[int, _dt.date, _dt.date]]:
    """Batch ``i`` runs from ``start + i*days`` to ``min(start + (i+1)*days, end) + overlap``.

    Batches exist while their start is before ``end``.  The list is small
    and derived from parameters only.
    """
    out, i = [], 0
    while start + _dt.timedelta(days=i * batch_days) < end:
        b0 = start + _dt.timedelta(days=i * batch_days)
        b1 = min(start + _dt.timedelta(days=(i + 1) * batch_days), end) + _dt.timedelta(days=overlap_days)
        out.append((i, b0, b1))
        i += 1
    return out


def batch_table(spark: SparkSession, start: _dt.date, end: _dt.date, batch_days: int,
                overlap_days: int) -> DataFrame:
    """The batches as a DataFrame ``(batch_index, batch_start, batch_end)``."""
    schema = T.StructType([T.StructField("batch_index", T.IntegerType(), False),
                           T.StructField("batch_start", T.DateType(), False),
                           T.StructField("batch_end", T.DateType(), False)])
    return spark.createDataFrame(batch_bounds(start, end, batch_days, overlap_days), schema)


def assign_batches(df: DataFrame, batches: DataFrame, ts: str) -> DataFrame:
    """Pair each row with every batch whose closed range (at midnight) holds ``ts``.

    The batch table has one row per batch, a count fixed by the run's
    parameters, so it is broadcast for the range condition.
    """
    b0 = F.col("batch_start").cast("timestamp_ntz")
    b1 = F.col("batch_end").cast("timestamp_ntz")
    return df.join(F.broadcast(batches), (F.col(ts) >= b0) & (F.col(ts) <= b1), "inner")


def merge_batches(frames: Sequence[DataFrame], keys: Sequence[str], batch_col: str = "batch_index") -> DataFrame:
    """Union per-batch frames; for a key present in several, keep the largest batch's row.

    Each frame carries ``batch_col``.  The pick is a ``max`` over
    ``struct(batch, row)``, aggregated partially before the shuffle.
    """
    keys = list(keys)
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    rest = [c for c in both.columns if c not in keys and c != batch_col]
    pick = F.max(F.struct(F.col(batch_col).alias("b"), F.struct(*rest).alias("row")))
    out = both.groupBy(*keys).agg(pick.alias("__p"))
    return out.select(*keys, F.col("__p.b").alias(batch_col), *[F.col(f"__p.row.{c}").alias(c) for c in rest])
