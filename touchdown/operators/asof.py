"""As-of joins and forward filling, partitioned by key *and* time bucket.

Spark has no public as-of join.  A window partitioned by the key alone would
put every row of a hot key (a long survey flight, say) into one task, so the
running state is computed in two levels:

1. Rows are partitioned by ``(key, bucket)``, ``bucket = floor(on / width)``.
   A running ``last(..., ignorenulls)`` gives the answer for every row whose
   match lies in its own bucket, and the same window yields each bucket's
   final state.
2. The final states (one row per occupied key and bucket, far fewer than the
   rows) are carried forward over buckets per key, and joined back to rows
   that found nothing in their own bucket.

No pairs are formed, so the cost is a sort of the two inputs, whatever the
key distribution.  Backward direction finds the latest right row at or
before each left row; forward runs the same plan on the negated order
column.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchdown.functions.time import epoch_micros

_SIDE = "__asof_side"
_ON = "__asof_on"
_BUCKET = "__asof_bucket"
_VAL = "__asof_val"


def _numeric_on(df: DataFrame, col: str) -> Column:
    """The order column as a number (seconds for timestamps)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return epoch_micros(F.col(col)).cast("double") / F.lit(1e6)
    return F.col(col).cast("double")


def running_last(df: DataFrame, keys: Sequence[str], on: str, order: Sequence[Column],
                 values: Sequence[str], bucket_width: float) -> DataFrame:
    """Add ``<v>__last`` = the last non-null ``v`` at or before each row, per key.

    ``on`` is a numeric column that increases along ``order``; ``order`` is a
    list of columns compared ascending with nulls lowest.  Rows with a null
    ``on`` get nulls.  One window over ``(key, bucket)`` gives both the
    running answer and each bucket's final state; the final states are
    carried forward over buckets and joined back.
    """
    keys = list(keys)
    df = df.withColumn(_BUCKET, F.floor(F.col(on) / F.lit(float(bucket_width))))
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*[c.asc_nulls_first() for c in order])
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    staged = df.select(
        "*",
        *[F.last(v, ignorenulls=True).over(run).alias(f"{v}__run") for v in values],
        *[F.last(v, ignorenulls=True).over(whole).alias(f"{v}__end") for v in values],
    )
    ends = (staged.where(F.col(_BUCKET).isNotNull())
            .groupBy(*keys, _BUCKET)
            .agg(*[F.first(f"{v}__end", ignorenulls=True).alias(f"{v}__end") for v in values]))
    prior = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, _BUCKET,
                        *[F.last(f"{v}__end", ignorenulls=True).over(prior).alias(f"{v}__carry")
                          for v in values])
    joined = staged.drop(*[f"{v}__end" for v in values]).join(carry, [*keys, _BUCKET], "left")
    return joined.select(
        *[c for c in df.columns if c != _BUCKET],
        *[F.coalesce(F.col(f"{v}__run"), F.col(f"{v}__carry")).alias(f"{v}__last") for v in values],
    )


def fill_forward(df: DataFrame, keys: Sequence[str], on: str, values: Sequence[str],
                 tie_break: Sequence[Column] = (), bucket_width: float = 3600.0) -> DataFrame:
    """Replace each of ``values`` by its latest non-null value at or before the row, per key.

    Each column is carried forward on its own.  ``on`` is a timestamp or a
    number; rows sharing ``on`` are ordered by ``tie_break``.
    """
    num = _numeric_on(df, on)
    staged = df.withColumn(_ON, num)
    filled = running_last(staged, keys, _ON, [F.col(_ON), *tie_break], values, bucket_width)
    return filled.select(
        *[F.col(f"{c}__last").alias(c) if c in values else F.col(c) for c in df.columns])


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              payload: Sequence[str] | None = None, *, direction: str = "backward",
              allow_exact_matches: bool = True, tolerance: float | None = None,
              tie_break: Sequence[Column] | None = None, suffix: str = "",
              right_on_alias: str | None = None, bucket_width: float = 3600.0) -> DataFrame:
    """Left as-of join: each left row takes at most one right row of the same ``by`` keys.

    * ``backward``: the right row with the greatest ``right_on`` <= the left
      ``left_on`` (strictly less when ``allow_exact_matches`` is false).
    * ``forward``: the right row with the smallest ``right_on`` >= it.
    * ``tolerance`` (seconds for timestamps, units otherwise) drops matches
      farther away than that.
    * Among right rows sharing the matched ``right_on``, the greatest under
      ``tie_break`` (columns over the right row compared in order, nulls
      lowest; by default the payload columns) is taken.  To prefer the
      smallest of a timestamp, pass its negated epoch value.

    The whole right row is taken, nulls included.  Left rows with a null
    ``left_on`` or without a match keep null payload columns; every left row
    appears exactly once, with its columns unchanged.  Payload columns get
    ``suffix``; the matched ``right_on`` is output as ``right_on_alias`` when given.
    Keys compare as in an equi-join: null keys never match.
    """
    by = list(by)
    if direction not in ("backward", "forward"):
        raise ValueError(f"direction must be backward or forward, not {direction!r}")
    payload = list(payload) if payload is not None else [
        c for c in right.columns if c not in by and c != right_on]
    tie_break = list(tie_break) if tie_break is not None else [F.col(c) for c in payload]
    sign = F.lit(1.0 if direction == "backward" else -1.0)

    right_struct = F.struct(F.col(right_on).alias("__on"), *[F.col(c) for c in payload])
    ties = [f"__asof_tb{i}" for i in range(len(tie_break))]
    r = (right.where(F.col(right_on).isNotNull())
         .where(reduce(and_, [F.col(k).isNotNull() for k in by], F.lit(True)))
         .select(*by, (_numeric_on(right, right_on) * sign).alias(_ON),
                 F.lit(0 if allow_exact_matches else 2).alias(_SIDE),
                 right_struct.alias(_VAL), *[e.alias(n) for e, n in zip(tie_break, ties)]))
    val_type = r.schema[_VAL].dataType
    left_struct = F.struct(*[F.col(c) for c in left.columns])
    lt = left.select(*by, (_numeric_on(left, left_on) * sign).alias(_ON), F.lit(1).alias(_SIDE),
                     F.lit(None).cast(val_type).alias(_VAL),
                     *[F.lit(None).cast(r.schema[n].dataType).alias(n) for n in ties],
                     left_struct.alias("__asof_left"))
    r = r.withColumn("__asof_left", F.lit(None).cast(lt.schema["__asof_left"].dataType))
    both = r.unionByName(lt)
    order = [F.col(_ON), F.col(_SIDE), *[F.col(n) for n in ties]]
    matched = running_last(both, by, _ON, order, [_VAL], bucket_width).where(F.col(_SIDE) == 1)
    val = F.col(f"{_VAL}__last")
    if tolerance is not None:
        r_num = _numeric_on_struct(right, right_on, val) * sign
        too_far = (F.col(_ON) - r_num) > F.lit(float(tolerance))
        val = F.when(too_far, F.lit(None).cast(val_type)).otherwise(val)
    matched = matched.select("__asof_left", val.alias(_VAL))
    out = [F.col(f"__asof_left.{c}").alias(c) for c in left.columns]
    if right_on_alias:
        out.append(F.col(f"{_VAL}.__on").alias(right_on_alias))
    out += [F.col(f"{_VAL}.{c}").alias(f"{c}{suffix}") for c in payload]
    return matched.select(*out)


def _numeric_on_struct(right: DataFrame, right_on: str, val: Column) -> Column:
    field = val.getField("__on")
    dtype = right.schema[right_on].dataType
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return epoch_micros(field).cast("double") / F.lit(1e6)
    return field.cast("double")
