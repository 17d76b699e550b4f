"""Time-range scans.

A run reads one airport's rows between two times.  Update feeds start some
hours early so that the state at the first tick is known.  On Parquet a
single range predicate is pushed to the scan; the day chunks exist for
sources such as JDBC, where each chunk becomes one partition's predicate.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.time import as_timestamp, ts_lit


def window_bounds(start, end, lookback_hours: float = 0.0) -> tuple[_dt.datetime, _dt.datetime]:
    """The scanned interval: ``start - lookback`` through ``end``, both inclusive."""
    lo = as_timestamp(start) - _dt.timedelta(hours=lookback_hours)
    return lo, as_timestamp(end)


def in_window(ts: Column | str, start, end, lookback_hours: float = 0.0) -> Column:
    """Inclusive range predicate on ``ts``, in a form the Parquet reader pushes down."""
    lo, hi = window_bounds(start, end, lookback_hours)
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_lit(lo)) & (col <= ts_lit(hi))


def day_chunks(start, end, chunk_days: float = 1.0,
               lookback_hours: float = 0.0) -> list[tuple[_dt.datetime, _dt.datetime, bool]]:
    """Non-overlapping chunks ``[lo, hi)`` covering the window; the last is closed.

    Returns ``(lo, hi, closed)`` triples.  The first chunk starts at
    ``start - lookback``, so the union of chunks is exactly the window.
    """
    lo, hi = window_bounds(start, end, lookback_hours)
    step = _dt.timedelta(days=chunk_days)
    chunks = []
    cur = lo
    while cur + step < hi:
        chunks.append((cur, cur + step, False))
        cur = cur + step
    chunks.append((cur, hi, True))
    return chunks


def chunk_predicates(ts: str, start, end, chunk_days: float = 1.0,
                     lookback_hours: float = 0.0) -> list[str]:
    """SQL predicates, one per chunk, for ``DataFrameReader.jdbc(predicates=...)``."""
    out = []
    for lo, hi, closed in day_chunks(start, end, chunk_days, lookback_hours):
        op = "<=" if closed else "<"
        out.append(f"{ts} >= TIMESTAMP '{lo.isoformat(sep=' ')}' AND {ts} {op} TIMESTAMP '{hi.isoformat(sep=' ')}'")
    return out


def scan_time_range(df: DataFrame, ts: str, start, end, lookback_hours: float = 0.0) -> DataFrame:
    """Rows of ``df`` with ``ts`` in the window (one pushed-down predicate)."""
    return df.where(in_window(ts, start, end, lookback_hours))


def scan_in_chunks(df: DataFrame, ts: str, start, end, chunk_days: float = 1.0,
                   lookback_hours: float = 0.0) -> DataFrame:
    """The same rows as :func:`scan_time_range`, read chunk by chunk and unioned.

    Used where a source must be read in bounded pieces; every row falls in
    exactly one chunk, so nothing is read twice.
    """
    parts = []
    for lo, hi, closed in day_chunks(start, end, chunk_days, lookback_hours):
        c = F.col(ts)
        upper = (c <= ts_lit(hi)) if closed else (c < ts_lit(hi))
        parts.append(df.where((c >= ts_lit(lo)) & upper))
    return reduce(DataFrame.unionByName, parts)


def read_jdbc_chunked(spark, url: str, table: str, ts: str, start, end, chunk_days: float = 1.0,
                      lookback_hours: float = 0.0, properties: dict | None = None) -> DataFrame:
    """Read a database table's window with one partition per day chunk.

    Each chunk's predicate goes to the database, and the chunks are read in
    parallel; together they hold exactly the window's rows.
    """
    preds = chunk_predicates(ts, start, end, chunk_days, lookback_hours)
    return spark.read.jdbc(url, table, predicates=preds, properties=properties or {})
