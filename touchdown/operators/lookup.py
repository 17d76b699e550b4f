"""Joins against small lookup tables, broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Row limit under which a lookup table is broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(df: DataFrame, lookup: DataFrame, on: Column | list, how: str = "left",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``lookup`` onto ``df``; broadcast it when it has at most ``max_broadcast_rows`` rows.

    The count is one cheap aggregation over the lookup; beyond the limit the
    join is left to the planner (a shuffle join, or AQE's runtime choice).
    """
    n = lookup.count()
    side = F.broadcast(lookup) if n <= max_broadcast_rows else lookup
    return df.join(side, on, how)
