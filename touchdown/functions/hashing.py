"""Deterministic uniform numbers from row content.

Spark's ``rand`` depends on partitioning, so samples and splits are defined
by a hash of the row's identity instead: the same rows are chosen however
the data is split into partitions or batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int | str, *parts: Column) -> Column:
    """First 8 hex digits of ``md5(seed|part1|part2...)`` divided by 2**32, in [0, 1).

    Callers render dates as ISO text and timestamps as epoch microseconds
    so that the text is the same in every engine.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))
