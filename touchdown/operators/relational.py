"""Projections, filters, keyed joins and per-key reductions."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def suffix_columns(df: DataFrame, suffix: str, except_cols: Iterable[str] = ("gufi", "timestamp")) -> DataFrame:
    """Append ``suffix`` to every column name except ``except_cols``."""
    keep = set(except_cols)
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns if c not in keep})


def select_inputs(df: DataFrame, keys: Sequence[str], inputs: Sequence[str] = (),
                  train_only: Sequence[str] = (), except_cols: Sequence[str] = ()) -> DataFrame:
    """Keep keys, inputs, train-only inputs and exceptions, in that order.

    Names that are absent are skipped; a name listed twice appears once.
    """
    seen, out = set(), []
    for c in [*keys, *inputs, *train_only, *except_cols]:
        if c in df.columns and c not in seen:
            seen.add(c)
            out.append(c)
    return df.select(*out)


def not_null_all(cols: Sequence[str]) -> Column:
    """True where every one of ``cols`` is not null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null."""
    return df.where(not_null_all(cols)) if cols else df


def keyed_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
               lsuffix: str = "_left", rsuffix: str = "_right") -> DataFrame:
    """Equi-join on ``on``; only columns present on both sides get suffixes.

    Repeated keys on either side multiply rows, as in any equi-join.
    """
    on = list(on)
    clash = (set(left.columns) & set(right.columns)) - set(on)
    l2 = left.withColumnsRenamed({c: f"{c}{lsuffix}" for c in clash})
    r2 = right.withColumnsRenamed({c: f"{c}{rsuffix}" for c in clash})
    return l2.join(r2, on, how)


def distinct_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop repeated rows (whole rows by default; the key is always part of the row)."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool, bool]],
                    keep: str = "first", count_as: str | None = None) -> DataFrame:
    """Keep one row per key: the first or last under ``order``, or only unique keys.

    ``order`` is a list of ``(column, ascending, nulls_last)``.  Implemented
    as a ``min``/``max`` of a struct, which aggregates partially before the
    shuffle, so a key holding a large share of the rows is reduced map-side
    instead of landing whole in one task.  Rows tied under ``order`` are
    settled by the rest of the row.  ``count_as`` adds the per-key row count.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    fields = []
    for i, (c, asc, nl) in enumerate(order):
        if asc:
            fields += [F.col(c).isNull().alias(f"n{i}") if nl else F.col(c).isNotNull().alias(f"n{i}"),
                       F.col(c).alias(f"v{i}")]
        else:
            raise ValueError("one_row_per_key orders ascending; express descending orders with keep='last'")
    packed = F.struct(*fields, F.struct(*[F.col(c) for c in rest]).alias("row"))
    if keep == "first":
        agg = [F.min(packed).alias("__pick")]
    elif keep == "last":
        agg = [F.max(packed).alias("__pick")]
    elif keep == "none":
        agg = [F.min(packed).alias("__pick")]
    else:
        raise ValueError(f"keep must be first, last or none, not {keep!r}")
    n = F.count(F.lit(1)).alias("__n")
    out = df.groupBy(*keys).agg(*agg, n)
    if keep == "none":
        out = out.where(F.col("__n") == 1)
    cols = [*[F.col(k) for k in keys], *[F.col(f"__pick.row.{c}").alias(c) for c in rest]]
    if count_as:
        cols.append(F.col("__n").alias(count_as))
    return out.select(*cols)


def min_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The minimum of each non-key column separately, per key."""
    keys = list(keys)
    return df.groupBy(*keys).agg(*[F.min(c).alias(c) for c in df.columns if c not in keys])


def first_by_time(df: DataFrame, keys: Sequence[str], ts: str, value: str, cond: Column | None = None,
                  ts_as: str | None = None, value_as: str | None = None) -> DataFrame:
    """Per key, the row with the smallest ``ts`` (ties: smallest ``value``) among rows meeting ``cond``."""
    keys = list(keys)
    cond = F.col(value).isNotNull() if cond is None else cond
    pick = F.min(F.when(cond, F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))))
    out = df.groupBy(*keys).agg(pick.alias("__p")).where(F.col("__p").isNotNull())
    return out.select(*keys, F.col("__p.t").alias(ts_as or ts), F.col("__p.v").alias(value_as or value))


def add_placeholders(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add null columns of the given types where absent."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in columns.items() if c not in df.columns})
