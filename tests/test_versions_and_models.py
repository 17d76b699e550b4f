"""Tables and models that are stored, replaced and loaded again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchdown.jobs import extracts, workflows
from touchdown.jobs import modelling as M
from touchdown.jobs.context import Context
from touchdown.ml import runway
from touchdown.ml.models import ResidualModel
from touchdown.plans import flights as FL
from touchdown.plans.config import RunConfig
from touchdown.sources.versions import VersionedStore


def new_run() -> RunConfig:
    return RunConfig(run_id=f"test-{dt.datetime.now():%H%M%S%f}")


def test_readers_see_committed_versions_only(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read()
    store.replace("a", spark.range(3))
    store.replace("b", spark.range(10, 12))
    spark.range(100, 105).write.parquet(store.new_version("a"))
    assert store.parts() == ["a", "b"] and sorted(r.id for r in store.read().collect()) == [0, 1, 2, 10, 11]
    before = store.read()
    store.replace("a", spark.range(7, 8))
    assert before.count() == 5 and sorted(r.id for r in store.read().collect()) == [7, 10, 11]
    store.replace("b", spark.range(0))
    assert [r.id for r in store.read().collect()] == [7] and store.parts() == ["a", "b"]


def test_a_rerun_replaces_its_airport_alone(spark, sf0001, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    late = RunConfig(start=dt.datetime(2024, 3, 11))
    runs = [RunConfig(), RunConfig(airport="KZMB"), late]
    stored = workflows.store_tick_frames(spark, sf0001, store, runs)
    wanted = [Context(spark, sf0001, c).ticks.select(F.lit(c.airport).alias("airport_icao"), *FL.TICK_COLUMNS) for c in runs[1:]]
    wanted = wanted[0].unionByName(wanted[1])
    assert stored.count() == wanted.count() > 0 and stored.exceptAll(wanted).isEmpty()
    again = workflows.store_tick_frames(spark, sf0001, store, [late])
    assert again.exceptAll(wanted).isEmpty() and again.count() == wanted.count()
    nothing = workflows.store_tick_frames(spark, sf0001, store, [late.with_(start=dt.datetime(2020, 1, 1), end=dt.datetime(2020, 1, 2))])
    assert {r.airport_icao for r in nothing.select("airport_icao").distinct().collect()} == {"KZMB"}


def test_runway_labels_compare_without_leading_zeros(spark):
    rows = spark.createDataFrame([("test", "04", "4", "04"), ("test", "17L", "17R", "17L"), ("test", "8R", None, "08R"),
                                  ("test", "0", "00", None)], "group string, arrival_runway_actual string, "
                                 "arrival_runway_tbfm string, predicted_arrival_runway string")
    r = runway.runway_accuracy(rows).first()
    assert (r.num_rows, r.metering_percent, r.model_percent, r.differ_percent) == (4, 50.0, 75.0, 75.0)


def test_runway_model_is_fitted_on_training_days_and_shared(spark, sf001):
    cfg = new_run()
    report = {r.group: r for r in workflows.runway_model_accuracy(spark, sf001, cfg).collect()}
    assert report["test"].model_percent >= 0.8 * report["test"].metering_percent
    ctx = Context(spark, sf001, cfg)
    stored = ctx.models.current("KQRA-arrival_runway")
    seen = {plain for stage in runway.load_runway_model(ctx.models, "KQRA").stages[-1:] for plain in stage.getLabels()}
    train = ctx.runway_rows.where("group = 'train'").select(runway.plain_label(F.col("arrival_runway_actual"))).distinct()
    assert seen == {r[0] for r in train.collect()}
    told = workflows.build_training_set(spark, sf001, cfg).where("predicted_arrival_runway IS NOT NULL")
    assert told.count() > 0 and ctx.models.current("KQRA-arrival_runway") == stored


def test_without_labels_there_is_no_runway_model(spark, sf0001):
    rows = Context(spark, sf0001).runway_rows
    assert runway.fit_runway_model(rows.limit(0)) is None
    assert runway.predict_runway(rows, None).where("predicted_arrival_runway IS NOT NULL").isEmpty()


def test_a_loaded_model_predicts_as_before(spark, sf0001, tmp_path):
    ctx = Context(spark, sf0001)
    prepared = ctx.persist(M._prepared(ctx)).withColumn("extra", F.lit(1))
    features = M._fitted_features(ctx, prepared)
    features.numeric = ("extra",)
    model = M.MO.fit_residual("RandomForestRegressor", M.MO.forest({"n_estimators": 3}), prepared, features)
    model.save(str(tmp_path / "m"))
    loaded = ResidualModel.load(spark, str(tmp_path / "m"))
    assert loaded.features == model.features and loaded.params == model.params
    old, new = (m.predict(prepared, "p").select("gufi", "timestamp", "p") for m in (model, loaded))
    assert old.where("p IS NOT NULL").count() > 0 and old.exceptAll(new).isEmpty()


def test_a_stopped_batch_extraction_goes_on_with_the_missing_extracts(spark, sf0001, tmp_path, monkeypatch):
    cfg, whole = new_run(), VersionedStore(spark, str(tmp_path / "whole"))
    assert len(extracts.write_extract_batches(spark, sf0001, cfg, whole, 20)) == 14
    assert extracts.write_extract_batches(spark, sf0001, cfg, whole, 20) == []
    stopped, frame = VersionedStore(spark, str(tmp_path / "stopped")), extracts._wired_frame

    def stop(ctx, name):
        if name == "tfms_eta_updates" and ctx.cfg.start > cfg.start:
            raise KeyboardInterrupt
        return frame(ctx, name)

    monkeypatch.setattr(extracts, "_wired_frame", stop)
    with pytest.raises(KeyboardInterrupt):
        extracts.write_extract_batches(spark, sf0001, cfg, stopped, 20)
    monkeypatch.setattr(extracts, "_wired_frame", frame)
    assert extracts.write_extract_batches(spark, sf0001, cfg, stopped, 20) == [
        "tfms_eta_updates-1", "tbfm_updates-1", "track_updates-1"]
    assert stopped.parts() == whole.parts()
    for part in whole.parts():
        a, b = (spark.read.parquet(s.current(part)) for s in (whole, stopped))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
    merged = spark.read.parquet(whole.current("first_tracked"))
    assert merged.count() == merged.select("gufi").distinct().count() > 0


def test_batch_manifest_counts_repeats_and_zeros(spark, sf0001):
    rows = extracts.extract_batches(spark, sf0001, new_run(), 20).collect()
    assert len(rows) == 14 and all(0 <= r.flights <= r.num_rows for r in rows)


def test_a_run_in_batches_trains_on_the_merged_ticks(spark, sf0001):
    whole, batched = ({(r.model, r.group): r for r in workflows.end_to_end_run(spark, sf0001, new_run(), batch_days=days).collect()}
                      for days in (None, 20))
    assert whole.keys() == batched.keys() and whole
    for key, r in whole.items():
        b = batched[key]
        assert (b.num_rows, b.num_predictions) == (r.num_rows, r.num_predictions)
        if r.mean_absolute_error is not None:
            assert b.mean_absolute_error == pytest.approx(r.mean_absolute_error, rel=1e-9 if key[0] == "baseline" else 0.5)


def test_the_metrics_of_a_whole_run_read_stored_predictions(spark, sf0001, monkeypatch):
    """Metrics take several passes, none of which may score the ticks again."""
    measure, plans = workflows.EV.error_metrics, []

    def noted(long, label):
        plans.append(long._jdf.queryExecution().executedPlan().toString())
        return measure(long, label)

    monkeypatch.setattr(workflows.EV, "error_metrics", noted)
    assert workflows.end_to_end_run(spark, sf0001, new_run()).count() > 0
    assert len(plans) == 1 and "EvalPython" not in plans[0]
