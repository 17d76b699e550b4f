"""Seeded samples and train/test splits defined by hashes, not row positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.hashing import uniform_hash
from touchdown.functions.time import as_timestamp, epoch_micros, ts_lit


def tick_hash(seed: int, key: str = "gufi", ts: str = "timestamp") -> Column:
    """``u(seed, key, epoch micros of ts)``."""
    return uniform_hash(seed, F.col(key), epoch_micros(F.col(ts)))


def sample_flag(df: DataFrame, fraction: float = 0.02, seed: int = 1234, key: str = "gufi",
                ts: str = "timestamp", flag: str = "train_sample", keep_unsampled: bool = False) -> DataFrame:
    """Bernoulli sample: ``flag`` is ``u < fraction``; unflagged rows are dropped unless kept."""
    out = df.withColumn(flag, tick_hash(seed, key, ts) < F.lit(float(fraction)))
    return out if keep_unsampled else out.where(F.col(flag))


def sample_rows(df: DataFrame, n: int = 10, seed: int = 1234, key: str = "gufi", ts: str = "timestamp") -> DataFrame:
    """The ``n`` rows with the smallest hash (ties by key, time); a top-k, not a full sort."""
    return (df.withColumn("__u", tick_hash(seed, key, ts))
            .orderBy("__u", key, ts).limit(n).drop("__u"))


def day_group(date_col: Column, test_size: float = 0.3, seed: int = 1234) -> Column:
    """'test' when ``u(seed, ISO date) < test_size``, else 'train'."""
    u = uniform_hash(seed, F.date_format(date_col, "yyyy-MM-dd"))
    return F.when(u < F.lit(float(test_size)), F.lit("test")).otherwise(F.lit("train"))


def day_fold(date_col: Column, folds: int = 5, seed: int = 1234, test_size: float = 0.3) -> Column:
    """Fold number in ``[0, folds)`` from the same date hash as :func:`day_group`.

    Training days have ``u`` in ``[test_size, 1)``; that range is cut into
    ``folds`` equal parts, so one day's rows share a fold and every fold can
    receive days.
    """
    u = uniform_hash(seed, F.date_format(date_col, "yyyy-MM-dd"))
    scaled = (u - F.lit(float(test_size))) / F.lit(1.0 - float(test_size))
    return F.least(F.greatest(F.floor(scaled * F.lit(folds)), F.lit(0)), F.lit(folds - 1)).cast("int")


def cutoff_group(ts_col: Column, cutoff) -> Column:
    """'test' at or after ``cutoff`` (a date means its midnight), else 'train'; null stays null."""
    return (F.when(ts_col >= ts_lit(as_timestamp(cutoff)), F.lit("test"))
            .when(ts_col.isNotNull(), F.lit("train")))
