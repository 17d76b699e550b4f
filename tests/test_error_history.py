"""Trailing error reports: merged summaries equal a report over all rows, in whatever order days are added."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from touchdown.operators import error_history as EH
from touchdown.sources.versions import VersionedStore

SCHEMA = "day date, label double, prediction double"
DAY = dt.date(2024, 3, 1)


def made_up(seed: int, days: list[int], rows: int = 60) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for d in days:
        for _ in range(rows):
            label = rng.uniform(-50, 1500)
            out.append((DAY + dt.timedelta(d), label, None if rng.random() < 0.1 else label + rng.gauss(0, 90)))
    return out


def plain_report(rows: list[tuple], length: int = 7) -> dict:
    out = {}
    present = {d for d, _, p in rows if p is not None}
    for day in present:
        bins: dict = {}
        for d, label, p in rows:
            if p is not None and 0 <= (day - d).days < length:
                for kind, x in (("actual", label), ("predicted", p)):
                    bins.setdefault((day, kind, x // 600 * 600), []).append(label - p)
        out |= bins
    return out


def add(spark, store, rows):
    summaries = EH.summarise_days(spark.createDataFrame(rows, SCHEMA), "label")
    EH.replace_days(store, summaries, sorted({r[0] for r in rows}))


def check(found, rows):
    wanted = plain_report(rows)
    assert {(r.day, r.lookahead_kind, r.bin_lower) for r in found} == set(wanted)
    for r in found:
        errors = sorted(wanted[r.day, r.lookahead_kind, r.bin_lower])
        n = len(errors)
        assert r.num_samples == n
        for q, v in zip((0.05, 0.25, 0.5, 0.75, 0.95), (r.q05, r.q25, r.q50, r.q75, r.q95)):
            assert v in errors
            assert sum(e < v for e in errors) <= q * n + 1 and sum(e <= v for e in errors) >= q * n - 1
        assert r.median_absolute_error in [abs(e) for e in errors]


def test_days_added_in_any_order_and_again(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, gap, late = made_up(1, [0, 1]), made_up(2, [5, 9]), made_up(3, [3])
    for rows in (gap, made_up(9, [1]), late, first):
        add(spark, store, rows)
    rows = first + gap + late
    days = {r[0] for r in rows}
    check(EH.trailing_report(store, days).collect(), rows)
    only = EH.trailing_report(store, [DAY + dt.timedelta(5)]).collect()
    assert {r.day for r in only} == {DAY + dt.timedelta(5)}


def test_a_day_without_rows_is_emptied(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = made_up(4, [0, 1])
    add(spark, store, rows)
    EH.replace_days(store, EH.summarise_days(spark.createDataFrame([], SCHEMA), "label"), [DAY])
    check(EH.trailing_report(store, {r[0] for r in rows}).collect(), [r for r in rows if r[0] != DAY])


def test_large_bins_stay_within_the_rank_error(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    n = 40_000
    rows = spark.range(n).selectExpr("date_add(date'2024-03-01', int(id % 4)) AS day", "100D AS label",
                                     "100D - (id * 7919) % 40000 AS prediction")
    days = [DAY + dt.timedelta(d) for d in range(4)]
    EH.replace_days(store, EH.summarise_days(rows, "label"), days)
    r = EH.trailing_report(store, days[-1:]).where("lookahead_kind = 'actual'").first()
    assert r.num_samples == n
    assert [r.q05, r.q25, r.q50, r.q75, r.q95] == pytest.approx([n * q for q in (0.05, 0.25, 0.5, 0.75, 0.95)], abs=0.01 * n)
