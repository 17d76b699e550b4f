"""Data-quality reports: column profiles, filter attrition and coverage shares."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Rows whose values one task tells apart at a time.
PROFILE_ROWS = 200_000


def _plain(dtype: T.DataType) -> bool:
    """Whether equal values of the type, and only these, have the same text."""
    return isinstance(dtype, (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampNTZType))


def _distinct_values(df: DataFrame, columns: dict[int, str]) -> DataFrame:
    """``i, n``: distinct non-null values of each column, found in one shuffle of single values."""
    values = []
    for i, name in columns.items():
        c = F.col(f"`{name}`")
        if isinstance(df.schema[name].dataType, T.FractionalType):
            c = F.when(c == 0, F.abs(c)).otherwise(c)  # 0 and -0 are one value
        values.append(F.struct(F.lit(i).alias("i"), c.cast("string").alias("v")))
    long = df.select(F.explode(F.array(*values)).alias("e")).select("e.*").where(F.col("v").isNotNull())
    return long.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct non-null values, min and max as text.

    Distinct counts are exact.  ``df`` is read three times, so a frame that is
    costly to compute should be stored first.  Columns of types without an
    order (maps, say) report null min and max.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    plain = {i: f.name for i, f in enumerate(df.schema.fields) if _plain(f.dataType)}
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"nn{i}"))
        if i not in plain:
            aggs.append(F.count_distinct(c).alias(f"d{i}"))
        orderable = not isinstance(f.dataType, T.MapType)
        aggs.append((F.min(c) if orderable else F.lit(None)).cast("string").alias(f"mn{i}"))
        aggs.append((F.max(c) if orderable else F.lit(None)).cast("string").alias(f"mx{i}"))
    wide = df.agg(*aggs)
    if plain:
        names = [F.col(f"`{name}`") for name in plain.values()]
        parts = df.repartition(max(1, -(-df.count() // PROFILE_ROWS)), F.xxhash64(*names))
        found = _distinct_values(parts, plain).agg(F.map_from_entries(F.collect_list(F.struct("i", "n"))).alias("__found"))
        wide = wide.crossJoin(F.broadcast(found))
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col("__rows").alias("rows"),
                     (F.col("__rows") - F.col(f"nn{i}")).alias("nulls"),
                     (F.coalesce(F.try_element_at("__found", F.lit(i)), F.lit(0).cast("long")) if i in plain
                      else F.col(f"d{i}")).alias("distinct_values"),
                     F.col(f"mn{i}").alias("min_value"), F.col(f"mx{i}").alias("max_value"))
            for i, f in enumerate(df.schema.fields)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def cumulative_attrition(df: DataFrame, steps: Sequence[tuple[str, Column]]) -> DataFrame:
    """Attrition of successive row filters over one frame, in one aggregation.

    ``steps`` are ``(name, keep_condition)``; step k sees the rows that passed
    steps 1..k-1.  A null condition removes the row.
    """
    aggs, passed = [F.count(F.lit(1)).alias("b0")], F.lit(True)
    for i, (_, cond) in enumerate(steps, start=1):
        passed = passed & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(passed).alias(f"b{i}"))
    counts = df.agg(*aggs)
    rows = []
    for i, (name, _) in enumerate(steps, start=1):
        before, after = F.col(f"b{i-1}"), F.col(f"b{i}")
        rows.append(F.struct(F.lit(i).alias("step_index"), F.lit(name).alias("step"),
                             before.alias("rows_before"), (before - after).alias("rows_removed"),
                             F.try_divide((before - after) * F.lit(100.0), before).alias("percent_removed")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def differs(a: Column, b: Column) -> Column:
    """True where ``a`` and ``b`` differ, a null on either side counting as differing."""
    return ~F.coalesce(a == b, F.lit(False))

