"""CSV export and typed read-back give back the extract's rows exactly."""

from __future__ import annotations

import pytest

from touchdown.jobs import extracts as X
from touchdown.jobs import workflows as W
from touchdown.sources.extracts import read_csv_typed
from touchdown.sources.schemas import RUNWAY_DETECTIONS
from touchdown.sources.tables import MissingColumnError


def _rows(df):
    cols = ["gufi", "arrival_runway_actual_time", "arrival_runway_actual", "distance_from_runway", "points_on_runway"]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_csv_round_trip_is_exact(spark, request, folder):
    data = request.getfixturevalue(folder)
    back = W.csv_extract_roundtrip(spark, data)
    assert dict(back.dtypes)["arrival_runway_actual"] == "string"
    assert _rows(back) == _rows(X.extract_runway_truth(spark, data))


def test_missing_declared_column_fails_early(spark, tmp_path):
    path = str(tmp_path / "runways")
    spark.createDataFrame([("g", "04")], "gufi string, arrival_runway_actual string").write.option(
        "header", True).csv(path)
    with pytest.raises(MissingColumnError):
        read_csv_typed(spark, path, RUNWAY_DETECTIONS, parse_dates=["arrival_runway_actual_time"])
