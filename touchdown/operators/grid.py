"""Regular time grids per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def time_grid(df: DataFrame, key: str, start: str, stop: str, step_seconds: float = 30.0,
              ts_name: str = "timestamp", keep: tuple[str, ...] = (), chunk: int = 1024) -> DataFrame:
    """Rows ``start + k*step`` for ``k >= 0`` while not after ``stop``, per entity row.

    Anchored at ``start``, not at the clock.  A null ``start`` or ``stop``,
    or a start after the stop, gives no rows; a start equal to the stop
    gives one.  Ticks are generated in two levels, first chunk offsets and
    then up to ``chunk`` ticks per chunk, so one very long span never builds
    one huge array and its rows spread over partitions after the first explode.
    """
    step_us = int(round(step_seconds * 1e6))
    span = F.timestamp_diff("MICROSECOND", F.col(start), F.col(stop))
    n = F.when(span >= 0, F.floor(span / F.lit(step_us)) + 1)
    base = df.select(F.col(key), F.col(start).alias("__start"), n.alias("__n"), *[F.col(c) for c in keep])
    base = base.where(F.col("__n").isNotNull() & (F.col("__n") > 0))
    chunks = base.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__n") - 1, F.lit(chunk).cast("long"))).alias("__k0"))
    ticks = chunks.select(
        "*", F.explode(F.sequence(F.col("__k0"), F.least(F.col("__k0") + chunk - 1, F.col("__n") - 1))).alias("__k"))
    ts = F.timestamp_add("MICROSECOND", F.col("__k") * F.lit(step_us), F.col("__start"))
    return ticks.select(F.col(key), ts.alias(ts_name), *[F.col(c) for c in keep])

