"""State that survives a stop: epochs of a stream, batches of a build; and values that survive a round trip."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from touchdown.ml.models import forest
from touchdown.operators.asof import asof_join
from touchdown.sources.extracts import read_csv_typed, write_extract


def test_csv_extract_keeps_padding_and_quotes(spark, tmp_path):
    # Made-up runway labels for the test.
    rows = spark.createDataFrame([(1, " 17L "), (2, 'a "b", c'), (3, None)], "n int, label string")
    path = write_extract(rows, str(tmp_path), "x", "KQRA", dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2), fmt="csv")
    assert sorted(read_csv_typed(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_asof_join_never_matches_a_null_second_key(spark):
    left = spark.createDataFrame([("a", None, 5)], "k string, m string, t int")
    right = spark.createDataFrame([("a", None, 4, 1)], "k string, m string, u int, v int")
    assert asof_join(left, right, ["k", "m"], "t", "u").select("v").first().v is None


def test_a_forest_deeper_than_possible_is_an_error():
    with pytest.raises(ValueError, match="max_depth"):
        forest({"max_depth": 31})
