"""Error reports over trailing days that grow by one day at a time.

Each day's errors are kept as one mergeable quantile sketch (KLL) per bin of
lookahead.  A report over several days merges their sketches, so scored rows
are read once, on the day that they are added, and never again.

A reported quantile is one of the bin's values.  Bins of up to ``SKETCH_SIZE``
rows are exact; in larger ones its rank is off by about 0.15 % of the rows,
however many days are merged.
"""

from __future__ import annotations

import datetime as _dt
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.operators.evaluation import ERROR_QUANTILES, QUANTILE_NAMES, by_lookahead
from touchdown.sources.versions import VersionedStore

SKETCH_SIZE = 2000
BIN = ("lookahead_kind", "bin_lower")


def summarise_days(scored: DataFrame, label: str, width: float = 600.0) -> DataFrame:
    """One row per ``day``, lookahead kind and bin of the rows with a ``prediction``: count and sketches of the error."""
    return by_lookahead(scored, label, width).groupBy("day", *BIN).agg(
        F.count(F.lit(1)).alias("num_samples"),
        F.kll_sketch_agg_double(F.col("__err"), SKETCH_SIZE).alias("errors"),
        F.kll_sketch_agg_double(F.abs("__err"), SKETCH_SIZE).alias("sizes"))


def replace_days(store: VersionedStore, summaries: DataFrame, days: Iterable[_dt.date]) -> None:
    """Make ``summaries`` all that the store holds for ``days``; a day without rows there is emptied.

    Days that the store holds already are replaced, so a day can be added
    again, and in any order.
    """
    for day in days:
        store.replace(day.isoformat(), summaries.where(F.col("day") == F.lit(day)).coalesce(1))


def trailing_report(store: VersionedStore, days: Iterable[_dt.date], length: int = 7) -> DataFrame:
    """For each of ``days`` that has rows: error quantiles per bin over the ``length`` days that end with it."""
    days = sorted(set(days))
    needed = {(day - _dt.timedelta(back)).isoformat() for day in days for back in range(length)}
    stored = store.read(needed)
    reported = stored.where(F.col("day").isin(days)).select("day").distinct()
    spread = stored.withColumn("day", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(length - 1)), lambda ahead: F.date_add("day", ahead.cast("int")))))
    merged = spread.join(F.broadcast(reported), "day", "left_semi").groupBy("day", *BIN).agg(
        F.sum("num_samples").alias("num_samples"), F.kll_merge_agg_double("errors").alias("errors"),
        F.kll_merge_agg_double("sizes").alias("sizes"))
    return merged.select(
        "day", "lookahead_kind", F.col("bin_lower").cast("double").alias("bin_lower"), "num_samples",
        *[F.kll_sketch_get_quantile_double("errors", F.lit(q)).alias(n) for q, n in zip(ERROR_QUANTILES, QUANTILE_NAMES)],
        F.kll_sketch_get_quantile_double("sizes", F.lit(0.5)).alias("median_absolute_error"))
