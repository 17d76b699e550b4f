"""Generic operators on small hand-made frames, including their edge cases."""

from __future__ import annotations

import datetime as dt
import hashlib

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchdown.functions.hashing import uniform_hash
from touchdown.functions.time import add_seconds, operational_date, seconds_between
from touchdown.operators.asof import asof_join, fill_forward
from touchdown.operators.batches import batch_bounds, merge_batches
from touchdown.operators.grid import time_grid
from touchdown.operators.quality import column_profile, cumulative_attrition
from touchdown.operators.relational import keyed_join, min_per_key, one_row_per_key

T0 = dt.datetime(2024, 1, 1, 10, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_asof_backward_takes_whole_row_and_latest_tie(spark):
    right = spark.createDataFrame([("a", at(10), "x"), ("a", at(25), None), ("a", at(35), "y"), ("a", at(35), "z")],
                                  "k string, ts timestamp_ntz, v string")
    left = spark.createDataFrame([("a", at(s)) for s in (5, 10, 20, 30, 40)], "k string, ts timestamp_ntz")
    got = {r.ts: r.v for r in asof_join(left, right, ["k"], "ts", "ts", ["v"], bucket_width=7).collect()}
    assert got == {at(5): None, at(10): "x", at(20): "x", at(30): None, at(40): "z"}


def test_asof_forward_with_tolerance(spark):
    right = spark.createDataFrame([("a", 600.0, "p", 1), ("a", 900.0, "q", 1), ("a", 900.0, "r", 2)],
                                  "k string, la double, v string, t int")
    left = spark.createDataFrame([("a", float(x)) for x in (479, 480, 600, 601, 800)] + [("a", None)],
                                 "k string, L double")
    # the smallest t wins among rows with equal lookahead
    out = asof_join(left, right, ["k"], "L", "la", ["v"], direction="forward", tolerance=120,
                    tie_break=[-F.col("t")], bucket_width=100).collect()
    got = {r.L: r.v for r in out}
    assert got == {479.0: None, 480.0: "p", 600.0: "p", 601.0: None, 800.0: "q", None: None}


def test_asof_exact_matches_can_be_excluded(spark):
    right = spark.createDataFrame([("a", at(10), 1), ("a", at(20), 2)], "k string, ts timestamp_ntz, v int")
    left = spark.createDataFrame([("a", at(20))], "k string, ts timestamp_ntz")
    assert asof_join(left, right, ["k"], "ts", "ts", ["v"]).first().v == 2
    assert asof_join(left, right, ["k"], "ts", "ts", ["v"], allow_exact_matches=False).first().v == 1


def test_asof_null_keys_never_match(spark):
    right = spark.createDataFrame([(None, at(1), 1)], "k string, ts timestamp_ntz, v int")
    left = spark.createDataFrame([(None, at(5))], "k string, ts timestamp_ntz")
    assert asof_join(left, right, ["k"], "ts", "ts", ["v"]).first().v is None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 200), st.integers(0, 5)), min_size=1, max_size=25),
       st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 200)), min_size=1, max_size=25),
       st.sampled_from([5.0, 37.0, 1000.0]))
def test_asof_matches_pandas_merge_asof(spark, rights, lefts, width):
    r = pd.DataFrame(rights, columns=["k", "t", "v"]).drop_duplicates(["k", "t"])
    lf = pd.DataFrame(lefts, columns=["k", "t"])
    lf["i"] = range(len(lf))
    expected = pd.merge_asof(lf.sort_values("t"), r.sort_values("t"), on="t", by="k", direction="backward")
    sr = spark.createDataFrame(r, "k string, t long, v long")
    sl = spark.createDataFrame(lf, "k string, t long, i long")
    got = {row.i: row.v for row in asof_join(sl, sr, ["k"], "t", "t", ["v"], bucket_width=width).collect()}
    want = {int(i): (None if pd.isna(v) else int(v)) for i, v in zip(expected["i"], expected["v"])}
    assert got == want


def test_asof_result_does_not_depend_on_partitioning(spark):
    right = spark.range(300).select(F.lit("a").alias("k"), (F.col("id") * 7).alias("t"), F.col("id").alias("v"))
    left = spark.range(200).select(F.lit("a").alias("k"), (F.col("id") * 11).alias("t"))
    a = sorted(asof_join(left, right, ["k"], "t", "t", ["v"], bucket_width=50).collect())
    b = sorted(asof_join(left.repartition(7), right.repartition(3), ["k"], "t", "t", ["v"], bucket_width=500).collect())
    assert a == b


def test_fill_forward_carries_each_column_on_its_own(spark):
    df = spark.createDataFrame([("a", at(1), 1, None), ("a", at(2), None, "x"), ("a", at(3), None, None)],
                               "k string, ts timestamp_ntz, x int, y string")
    got = [(r.x, r.y) for r in fill_forward(df, ["k"], "ts", ["x", "y"], bucket_width=1.5).orderBy("ts").collect()]
    assert got == [(1, None), (1, "x"), (1, "x")]


@pytest.mark.parametrize("start,landing,expected", [
    (0, 60, [0, 30, 60, 90]),
    (0, 70, [0, 30, 60, 90]),
    (80, 60, [80]),
    (120, 60, []),
])
def test_time_grid_edges(spark, start, landing, expected):
    df = spark.createDataFrame([("f", at(start), at(landing + 30))], "k string, s timestamp_ntz, e timestamp_ntz")
    got = sorted(r.timestamp for r in time_grid(df, "k", "s", "e", 30).collect())
    assert got == [at(x) for x in expected]


def test_time_grid_long_span_is_split_but_complete(spark):
    df = spark.createDataFrame([("f", at(0), at(30 * 5000))], "k string, s timestamp_ntz, e timestamp_ntz")
    out = time_grid(df, "k", "s", "e", 30, chunk=64)
    assert out.count() == 5001 and out.select("timestamp").distinct().count() == 5001


@pytest.mark.parametrize("utc,expected", [
    ("2020-01-15 09:59:59", "2020-01-14"), ("2020-01-15 10:00:00", "2020-01-15"),
    ("2020-03-08 08:59:59", "2020-03-07"), ("2020-03-08 09:00:00", "2020-03-08"),
    ("2020-11-01 09:59:59", "2020-10-31"), ("2020-11-01 10:00:00", "2020-11-01"),
    ("2024-03-10 08:59:59", "2024-03-09"), ("2024-03-10 09:00:00", "2024-03-10"),
])
def test_operational_date_across_daylight_saving(spark, utc, expected):
    df = spark.createDataFrame([(dt.datetime.fromisoformat(utc),)], "ts timestamp_ntz")
    got = df.select(operational_date("ts", "America/Chicago").alias("d")).first().d
    assert got == dt.date.fromisoformat(expected)


def test_uniform_hash_matches_md5_text(spark):
    df = spark.createDataFrame([("g1", 123456789)], "g string, t long")
    got = df.select(uniform_hash(1234, F.col("g"), F.col("t")).alias("u")).first().u
    want = int(hashlib.md5(b"1234|g1|123456789").hexdigest()[:8], 16) / 2**32
    assert got == pytest.approx(want, abs=1e-12)


def test_seconds_and_rounding(spark):
    df = spark.createDataFrame([(at(0), at(1.5))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(seconds_between("a", "b").alias("d"), add_seconds(F.col("a"), F.lit(-0.0000015)).alias("t")).first()
    assert r.d == 1.5 and r.t == at(0) - dt.timedelta(microseconds=2)


def test_keyed_join_suffixes_only_clashes(spark):
    left = spark.createDataFrame([("g", 1, "a")], "gufi string, t int, x string")
    right = spark.createDataFrame([("g", 2, 3.0), ("g", 4, 5.0)], "gufi string, t int, d double")
    out = keyed_join(left, right, ["gufi"], "left", "_MFS", "_via_surveillance")
    assert sorted(out.columns) == sorted(["gufi", "t_MFS", "x", "t_via_surveillance", "d"]) and out.count() == 2


def test_min_per_key_takes_each_column_separately(spark):
    df = spark.createDataFrame([("k", 1, 9), ("k", 2, 3)], "g string, a int, b int")
    r = min_per_key(df, ["g"]).first()
    assert (r.a, r.b) == (1, 3)


def test_one_row_per_key_first_last_none(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", None, "y"), ("a", 1, "z"), ("b", 5, "w")],
                               "g string, t int, v string")
    first = {r.g: r.v for r in one_row_per_key(df, ["g"], [("t", True, True)], "first").collect()}
    last = {r.g: r.v for r in one_row_per_key(df, ["g"], [("t", True, True)], "last").collect()}
    none = {r.g: (r.v, r.n) for r in one_row_per_key(df, ["g"], [("t", True, True)], "none", count_as="n").collect()}
    assert first == {"a": "z", "b": "w"} and last == {"a": "y", "b": "w"} and none == {"b": ("w", 1)}


def test_batches_and_later_batch_wins(spark):
    assert batch_bounds(dt.date(2020, 1, 1), dt.date(2020, 2, 1), 10, 1) == [
        (0, dt.date(2020, 1, 1), dt.date(2020, 1, 12)), (1, dt.date(2020, 1, 11), dt.date(2020, 1, 22)),
        (2, dt.date(2020, 1, 21), dt.date(2020, 2, 1)), (3, dt.date(2020, 1, 31), dt.date(2020, 2, 2))]
    b1 = spark.createDataFrame([("A", 1, 1, "old"), ("B", 1, 1, "b")], "gufi string, ts int, batch_index int, v string")
    b2 = spark.createDataFrame([("A", 1, 2, "new")], "gufi string, ts int, batch_index int, v string")
    got = {r.gufi: (r.batch_index, r.v) for r in merge_batches([b1, b2], ["gufi", "ts"]).collect()}
    assert got == {"A": (2, "new"), "B": (1, "b")}


def test_attrition_null_percent_on_empty(spark):
    empty = spark.createDataFrame([], "x int")
    r = cumulative_attrition(empty, [("keep", F.col("x") > 0)]).first()
    assert (r.rows_before, r.rows_removed, r.percent_removed) == (0, 0, None)
    df = spark.createDataFrame([(1,), (-1,), (None,), (5,)], "x int")
    r = cumulative_attrition(df, [("keep", F.col("x") > 0)]).first()
    assert (r.rows_before, r.rows_removed, r.percent_removed) == (4, 2, 50.0)


def test_column_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "s string, n int")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values, r.min_value, r.max_value)
           for r in column_profile(df).collect()}
    assert got == {"s": (3, 1, 1, "a", "a"), "n": (3, 1, 2, "1", "3")}


def test_column_profile_counts_values_one_by_one(spark):
    """No task keeps whole rows per column, as one aggregate of many distinct counts does."""
    df = spark.createDataFrame([(0.0, "a", True), (-0.0, "A", None), (1.5, None, False), (float("nan"), "a ", True)],
                               "x double, s string, b boolean")
    profile = column_profile(df)
    assert {r.column_name: r.distinct_values for r in profile.collect()} == {"x": 3, "s": 3, "b": 2}
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert [r.distinct_values for r in column_profile(df.limit(0)).collect()] == [0, 0, 0]
