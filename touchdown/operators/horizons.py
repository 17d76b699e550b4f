"""What a log of estimates announced for fixed times ahead."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.functions.time import add_seconds, epoch_micros, ts_lit
from touchdown.operators.asof import asof_join


def announced_intervals(log: DataFrame, key: str, ts: str, estimate: str, start, width_seconds: float,
                        horizons_minutes: Sequence[int], bucket_width: float = 3600.0) -> DataFrame:
    """``key, horizon_minutes, interval_start``: the intervals for which a key was announced, each once.

    A key counts for an interval if its last log row up to ``horizon`` before
    the interval's start has an estimate within the interval.  A row's estimate
    names the one interval that it can count for, and the row was the last one
    then if the moment lies between its own time and the next row's; so no log
    is joined with a grid of times.
    """
    rows = log.select(key, ts).withColumnRenamed(ts, "__next")
    spans = asof_join(log.select(key, ts, estimate), rows, [key], ts, "__next", payload=[], direction="forward",
                      allow_exact_matches=False, right_on_alias="__until", bucket_width=bucket_width)
    width = int(width_seconds * 1_000_000)
    since = epoch_micros(F.col(estimate)) - epoch_micros(ts_lit(start))
    begin = add_seconds(ts_lit(start), F.floor(since / F.lit(width)) * F.lit(float(width_seconds)))
    each = spans.where(since >= 0).select("*", begin.alias("interval_start"),
                                          F.explode(F.array(*map(F.lit, horizons_minutes))).alias("horizon_minutes"))
    moment = add_seconds(F.col("interval_start"), F.col("horizon_minutes") * F.lit(-60.0))
    asked = each.where((F.col(ts) <= moment) & (F.col("__until").isNull() | (moment < F.col("__until"))))
    return asked.select(key, "horizon_minutes", "interval_start")
