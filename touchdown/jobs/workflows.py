"""Composed workflows: snapshot and training sets, batched rebuilds, model training and evaluation."""

from __future__ import annotations

import datetime as _dt
import time
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchdown.jobs import modelling as MJ
from touchdown.jobs.context import Context
from touchdown.ml import models as MO
from touchdown.ml import runway as RW
from touchdown.operators import evaluation as EV
from touchdown.operators.batches import batch_bounds, merge_batches as _merge
from touchdown.operators.sampling import sample_rows
from touchdown.plans import flights as FL
from touchdown.plans.config import RunConfig
from touchdown.session import run_dir
from touchdown.sources.extracts import read_csv_typed, write_extract
from touchdown.sources.schemas import RUNWAY_DETECTIONS
from touchdown.sources.versions import VersionedStore


def _ctx(spark, data_dir, cfg=None) -> Context:
    return Context(spark, data_dir, cfg)


def build_snapshot_table(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Sampled 30 s ticks with metering state, best estimate, track, runway-model inputs and the predicted runway."""
    return _ctx(spark, data_dir, cfg).snapshots


def _replace_airport(store: VersionedStore, airport: str, ticks: DataFrame) -> None:
    """Make ``ticks`` all that the store holds for the airport, clustered by flight and sorted by time."""
    placed = ticks.withColumn("airport_icao", F.lit(airport)).repartition("gufi").sortWithinPartitions("gufi", "timestamp")
    store.replace(airport, placed.select("airport_icao", *ticks.columns))


def build_training_set(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Labelled training set, stored by airport and sorted by flight and time.

    A rerun under the same run id replaces the airport's former set.
    """
    ctx = _ctx(spark, data_dir, cfg)
    store = VersionedStore(spark, run_dir(spark, "training_set", ctx.cfg.run_id))
    _replace_airport(store, ctx.cfg.airport, FL.training_set(ctx.snapshots))
    return spark.read.parquet(store.current(ctx.cfg.airport))


def store_tick_frames(spark: SparkSession, data_dir: str, store: VersionedStore, runs: Sequence[RunConfig]) -> DataFrame:
    """Run the tick frame for each airport and range in turn, each replacing all that its airport had stored.

    Returns the store's content after the last run.  Repeating that run
    changes nothing, and a run without rows leaves its airport empty.
    """
    for cfg in runs:
        _replace_airport(store, cfg.airport, _ctx(spark, data_dir, cfg).ticks)
    return store.read()


def replace_stored_training_set(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Two airports' training frames in one store, the first of them run again over later dates.

    What is left is the second airport's frame and the rerun; nothing of the first run remains.
    """
    cfg = cfg or RunConfig()
    runs = [cfg.with_(airport=airport, start=_dt.datetime(2024, *first), end=_dt.datetime(2024, *last))
            for airport, first, last in (("KQRA", (3, 1), (3, 21)), ("KZMB", (3, 1), (4, 1)), ("KQRA", (3, 11), (4, 1)))]
    return store_tick_frames(spark, data_dir, VersionedStore(spark, run_dir(spark, "tick_frames", cfg.run_id)), runs)


def _batch_configs(cfg: RunConfig, batch_days: int, overlap_days: int):
    for i, b0, b1 in batch_bounds(cfg.start.date(), cfg.end.date(), batch_days, overlap_days):
        yield i, cfg.with_(start=_dt.datetime.combine(b0, _dt.time()), end=_dt.datetime.combine(b1, _dt.time()))


def write_batches(spark: SparkSession, data_dir: str, cfg: RunConfig, path: str, batch_days: int = 10,
                  overlap_days: int = 1, frame: str = "ticks") -> list[int]:
    """Build each batch's frame into its own ``batch_index`` partition; existing complete batches are kept.

    A batch is complete when its marker file exists, so a stopped run
    restarts from the first missing batch.  Each write replaces only its own
    partition (dynamic partition overwrite).  Returns the batches written.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    written = []
    for i, bcfg in _batch_configs(cfg, batch_days, overlap_days):
        marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_done/batch_index={i}")
        fs = marker.getFileSystem(hconf)
        if fs.exists(marker):
            continue
        ctx = Context(spark, data_dir, bcfg)
        df = FL.training_set(ctx.snapshots) if frame == "training_set" else getattr(ctx, frame)
        (df.withColumn("batch_index", F.lit(i)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_index").parquet(path))
        fs.create(marker, True).close()
        written.append(i)
    return written


def merge_batches(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None, batch_days: int = 10,
                  overlap_days: int = 1) -> DataFrame:
    """Tick frames of overlapping batches merged; a tick in several batches comes from the latest."""
    ctx = _ctx(spark, data_dir, cfg)
    path = run_dir(spark, "tick_batches", ctx.cfg.run_id)
    write_batches(spark, data_dir, ctx.cfg, path, batch_days, overlap_days)
    merged = _merge([spark.read.parquet(path)], ["gufi", "timestamp"])
    return merged.select("gufi", "timestamp", F.col("batch_index").cast("int"), *FL.TICK_COLUMNS[2:])


def rebuild_training_set_batches(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                                 batch_days: int = 10, overlap_days: int = 1) -> DataFrame:
    """Incremental training-set build in overlapping batches, restartable, merged with the later batch winning."""
    ctx = _ctx(spark, data_dir, cfg)
    path = run_dir(spark, "training_set_batches", ctx.cfg.run_id)
    write_batches(spark, data_dir, ctx.cfg, path, batch_days, overlap_days, frame="training_set")
    return _merge([spark.read.parquet(path)], ["gufi", "timestamp"])


def csv_extract_roundtrip(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Export the runway-truth extract as CSV named by airport and range, and read it back typed."""
    ctx = _ctx(spark, data_dir, cfg)
    path = write_extract(ctx.truth_x, ctx.out_dir, "runway_truth_csv", ctx.cfg.airport, ctx.cfg.start, ctx.cfg.end,
                         fmt="csv")
    schema = T.StructType([RUNWAY_DETECTIONS[c] for c in ("gufi", "arrival_runway_actual_time",
                                                          "arrival_runway_actual", "distance_from_runway",
                                                          "points_on_runway")])
    return read_csv_typed(spark, path, schema, parse_dates=["arrival_runway_actual_time"])


def runway_model_accuracy(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """How often the runway model, and the metering runway, name the runway that a flight used, by group.

    The model is fitted on the airport's training days and stored; jobs of the same run load it from there.
    """
    ctx = _ctx(spark, data_dir, cfg)
    rows = ctx.persist(ctx.runway_rows)
    return RW.runway_accuracy(RW.predict_runway(rows, ctx.runway_model, ctx.airport.known_runways))


def upstream_runway_prediction(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """What the stored runway model predicts at each tick, from the inputs joined by lookahead."""
    ctx = _ctx(spark, data_dir, cfg)
    joined = FL.lookahead_join(ctx.ticks.select("gufi", "timestamp", FL.BEST_SECONDS), ctx.runway_inputs_x, ctx.cfg)
    return ctx.with_predicted_runway(joined).select("gufi", "timestamp", RW.PREDICTED)


def feature_matrix(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """One feature vector per tick compiled from the input specification (encoders fitted on train rows)."""
    ctx = _ctx(spark, data_dir, cfg)
    prepared = MJ._prepared(ctx)
    feats = MJ._fitted_features(ctx, prepared)
    return feats.transform(prepared).select("gufi", "timestamp", "group", MJ.LABEL, "features")


def train_and_evaluate(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                       grid_search: bool = False,
                       models: tuple[str, ...] = ("baseline", "RandomForestRegressor")) -> DataFrame:
    """Train the configured models on sampled training ticks, score both groups and report metrics.

    Stores the fitted models, the scored frame, the lookahead summaries and
    ten example rows; returns the error metrics per model and group.  With
    ``grid_search`` the forest's settings come from the five-fold search.
    An unknown model name is an error before anything runs.
    """
    ctx = _ctx(spark, data_dir, cfg)
    fitted = [m for m in models if m != "baseline"]
    for m in fitted:
        MO.build_model(m)
    params = {"RandomForestRegressor": dict(MO.FOREST_DEFAULTS)}
    if grid_search and "RandomForestRegressor" in fitted:
        cand = MJ.forest_grid_search(spark, data_dir, ctx.cfg)
        best = cand.where(F.col("rank") == 1).first()
        params["RandomForestRegressor"].update({k: best[k] for k in (
            "n_estimators", "max_features", "min_samples_leaf", "min_samples_split", "max_depth")})
    keys = ["gufi", "timestamp", "group", MJ.LABEL]
    scored = MO.baseline(ctx.model_frame).withColumn("pred_baseline", MO.guard(F.col(MO.BASE))).select(
        *keys, "pred_baseline")
    for m in fitted:
        p = params.get(m, {})
        _, s = MJ._fit_and_score(ctx, m, MO.build_model(m, p if m == "RandomForestRegressor" else None,
                                                         ctx.cfg.seed), p, f"pred_{m}", groups=("train", "test"))
        scored = scored.join(s.select("gufi", "timestamp", f"pred_{m}"), ["gufi", "timestamp"], "left")
    path = f"{ctx.out_dir}/evaluation"
    scored.write.mode("errorifexists").parquet(f"{path}/scored")
    back = spark.read.parquet(f"{path}/scored")
    long = EV.long_predictions(back, {m: f"pred_{m}" for m in models}, ["group", MJ.LABEL])
    EV.median_error_by_lookahead(long, MJ.LABEL).write.mode("errorifexists").parquet(f"{path}/median_error_by_lookahead")
    EV.error_quantiles_by_lookahead(long, MJ.LABEL).write.mode("errorifexists").parquet(f"{path}/error_quantiles")
    EV.percent_within(long, MJ.LABEL).write.mode("errorifexists").parquet(f"{path}/percent_within")
    sample_rows(back, 10, ctx.cfg.seed).write.mode("errorifexists").parquet(f"{path}/examples")
    metrics = EV.error_metrics(long, MJ.LABEL)
    metrics.write.mode("errorifexists").parquet(f"{path}/metrics")
    return spark.read.parquet(f"{path}/metrics")


def end_to_end_run(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None, batch_days: int | None = None,
                   overlap_days: int = 1) -> DataFrame:
    """Extract, engineer, train and evaluate one airport and range in sequence.

    The extracts are written first and the later stages read them back,
    so each stage starts from stored data.  With ``batch_days`` the ticks are
    built in overlapping batches, and the model is trained on the merged ones.
    Returns the metrics.
    """
    from touchdown.jobs.extracts import extract_airport_window
    from touchdown.sources.extracts import read_extract

    ctx = _ctx(spark, data_dir, cfg)
    listing = extract_airport_window(spark, data_dir, ctx.cfg).collect()
    paths = {r.extract: r.path for r in listing}
    stored = Context(spark, data_dir, ctx.cfg)
    stored._out = ctx.out_dir
    for name, attr in (("flight_summary", "summary_x"), ("runway_truth", "truth_x"),
                       ("first_tracked", "first_tracked_x"), ("landing_position", "landing_x"),
                       ("tfms_eta_updates", "tfms_x"), ("tbfm_updates", "tbfm_x"), ("track_updates", "track_x")):
        stored.__dict__[attr] = read_extract(spark, paths[name])
    flights = stored.persist(stored.flights)
    stored.__dict__["flights"] = flights
    if batch_days:
        path = run_dir(spark, "model_tick_batches", ctx.cfg.run_id)
        write_batches(spark, data_dir, ctx.cfg, path, batch_days, overlap_days, frame="ticks_wide")
        merged = _merge([spark.read.parquet(path)], ["gufi", "timestamp"]).drop("batch_index")
        # The last batch reaches beyond the range; its later flights are left out.
        stored.__dict__["ticks_wide"] = stored.persist(merged.join(flights.select("gufi"), "gufi", "left_semi"))
    t0 = time.time()
    params = dict(MO.FOREST_DEFAULTS)
    model, scored = MJ._fit_and_score(stored, "RandomForestRegressor", MO.forest(params, ctx.cfg.seed), params,
                                      "pred_RandomForestRegressor", groups=("train", "test"))
    # The metrics read the predictions several times; the forest makes them once.
    scored = stored.persist(scored.withColumn("pred_baseline", MO.guard(F.col(MO.BASE))).select(
        "group", MJ.LABEL, "pred_baseline", "pred_RandomForestRegressor"))
    long = EV.long_predictions(scored, {"baseline": "pred_baseline",
                                        "RandomForestRegressor": "pred_RandomForestRegressor"}, ["group", MJ.LABEL])
    out = EV.error_metrics(long, MJ.LABEL).withColumn("run_seconds", F.lit(time.time() - t0))
    out.write.mode("errorifexists").parquet(f"{ctx.out_dir}/end_to_end_metrics")
    return spark.read.parquet(f"{ctx.out_dir}/end_to_end_metrics")

