"""Incremental builds: merged overlapping batches equal one run over the whole range."""

from __future__ import annotations

from touchdown.jobs import engineering as E
from touchdown.jobs import workflows as W
from touchdown.plans import flights as FL


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_batched_equals_unbatched(spark, sf001):
    cols = list(FL.TICK_COLUMNS)
    merged = W.merge_batches(spark, sf001)
    whole = E.tick_training_frame(spark, sf001)
    assert _rows(merged, cols) == _rows(whole, cols)
    assert merged.count() == merged.select("gufi", "timestamp").distinct().count()


def test_all_airports_equals_single_airport_runs(spark, sf001):
    from touchdown.plans.config import RunConfig

    allt = E.tick_training_frame_all_airports(spark, sf001)
    icaos = [r.airport_icao for r in spark.read.parquet(f"{sf001}/airport_settings.parquet").collect()]
    single = []
    for icao in icaos:
        df = E.tick_training_frame(spark, sf001, RunConfig(airport=icao))
        single += [(icao, *tuple(r)) for r in df.select(*FL.TICK_COLUMNS).collect()]
    assert sorted(tuple(r) for r in allt.select("airport_icao", *FL.TICK_COLUMNS).collect()) == sorted(single)
