"""Model-input, feature, model and evaluation jobs."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions.time import seconds_between
from touchdown.jobs.context import Context
from touchdown.ml import features as FE
from touchdown.ml import models as MO
from touchdown.ml.spec import DEFAULT_INPUTS, DEFAULT_TARGET, core_inputs, durations, string_inputs
from touchdown.operators import evaluation as EV
from touchdown.operators.asof import asof_join
from touchdown.operators.quality import column_profile as _profile
from touchdown.operators.quality import cumulative_attrition, differs
from touchdown.operators.relational import drop_missing
from touchdown.operators.sampling import sample_flag, sample_rows
from touchdown.plans import flights as FL
from touchdown.plans.config import RunConfig
from touchdown.session import shared_dir

KEYS = ("gufi", "timestamp")
LABEL = DEFAULT_TARGET.name


def _ctx(spark, data_dir, cfg=None) -> Context:
    return Context(spark, data_dir, cfg)


def model_input_frame(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Ticks with all fourteen specified inputs, the label and the group."""
    return _ctx(spark, data_dir, cfg).model_frame


def normalize_missing(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                      markers: tuple[str, ...] = ("",)) -> DataFrame:
    """String inputs equal to a missing marker become null; NaN lookaheads become null."""
    mf = _ctx(spark, data_dir, cfg).model_frame
    out = FE.normalize_missing(mf, DEFAULT_INPUTS, markers)
    return out.select(*KEYS, *string_inputs(), FL.BEST_SECONDS)


def _categoricals(ctx: Context, markers=("",)) -> DataFrame:
    out = FE.impute_constants(FE.normalize_missing(ctx.model_frame, DEFAULT_INPUTS, markers))
    return out


def impute_categoricals(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """The six string inputs with missing values filled with ``UNKN``."""
    return _categoricals(_ctx(spark, data_dir, cfg)).select(*KEYS, *string_inputs())


def _imputed_times(ctx: Context) -> DataFrame:
    return FE.impute_from_columns(ctx.model_frame)


def impute_departure_times(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Departure and schedule times filled from related columns in dependency order."""
    out = _imputed_times(_ctx(spark, data_dir, cfg))
    return out.select(*KEYS, "departure_runway_actual_time", "departure_stand_actual_time",
                      "departure_stand_initial_time", "departure_runway_scheduled_time",
                      "arrival_runway_scheduled_time")


def duration_features(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """The six duration features, in seconds, after imputation."""
    out = FE.add_durations(_imputed_times(_ctx(spark, data_dir, cfg)))
    return out.select(*KEYS, *[d.name for d in durations()])


def one_hot_runways(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Metering and predicted runway one-hot against the airport's runway list, in long form."""
    ctx = _ctx(spark, data_dir, cfg)
    cats = _categoricals(ctx)
    return FE.one_hot_long(cats, KEYS, ["arrival_runway_tbfm", "predicted_arrival_runway"],
                           list(ctx.airport.known_runways))


def aircraft_class_encode(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Each tick's aircraft class through the stored lookup; unknown types get none."""
    ctx = _ctx(spark, data_dir, cfg)
    cats = _categoricals(ctx).select(*KEYS, "aircraft_type")
    return FE.attach_class(cats, ctx.class_map).select(*KEYS, "aircraft_type", "aircraft_class")


def learned_category_vocabulary(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Categories of the learned one-hot inputs, from training rows only."""
    ctx = _ctx(spark, data_dir, cfg)
    train = _categoricals(ctx).where(F.col("group") == "train")
    learned = [i.name for i in DEFAULT_INPUTS if i.encoder == "onehot_learned"]
    return FE.learn_vocabulary(train, learned)


def _baseline(ctx: Context) -> DataFrame:
    return MO.baseline(ctx.model_frame)


def baseline_predictions(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Baseline: the best estimate's own lookahead is the prediction."""
    return _baseline(_ctx(spark, data_dir, cfg)).select(*KEYS, "group", "pred_baseline")


def _guarded(ctx: Context) -> DataFrame:
    b = _baseline(ctx)
    return b.select("*", FE.valid_inputs().alias("valid_inputs"), MO.valid_for_fit().alias("valid_for_fit"),
                    MO.guard(F.col("pred_baseline")).alias("pred_guarded"))


def guarded_predictions(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Validity rules around the baseline: core inputs present, predictions and labels in range."""
    return _guarded(_ctx(spark, data_dir, cfg)).select(*KEYS, "valid_inputs", "valid_for_fit", "pred_guarded")


def predicted_landing_time(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Predicted landing timestamp: tick plus guarded predicted seconds."""
    g = _guarded(_ctx(spark, data_dir, cfg)).select(*KEYS, "pred_guarded")
    return MO.add_predicted_time(g, "pred_guarded")


def _long_baseline(ctx: Context) -> DataFrame:
    """Baseline predictions in long form, checkpointed: every report reads them in several passes."""
    return ctx.persist(EV.long_predictions(_guarded(ctx), {"baseline": "pred_guarded"}, ["group", LABEL]))


def error_metrics(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Counts and error metrics per model and group; appended to the run's record."""
    ctx = _ctx(spark, data_dir, cfg)
    out = EV.error_metrics(_long_baseline(ctx), LABEL)
    path = f"{ctx.out_dir}/run_metrics"
    out.withColumn("airport_icao", F.lit(ctx.cfg.airport)).write.mode("append").parquet(path)
    return spark.read.parquet(path).drop("airport_icao")


def percent_within(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Share of predictions within 10, 30 and 60 s per model and group."""
    return EV.percent_within(_long_baseline(_ctx(spark, data_dir, cfg)), LABEL)


def error_quantiles_by_lookahead(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Exact error quantiles per 600 s bin of actual and predicted lookahead."""
    return EV.error_quantiles_by_lookahead(_long_baseline(_ctx(spark, data_dir, cfg)), LABEL)


def approx_error_quantiles_by_lookahead(spark: SparkSession, data_dir: str,
                                        cfg: RunConfig | None = None) -> DataFrame:
    """Approximate error quantiles (rank error at most 1/10000 of the bin) for large scored sets."""
    return EV.error_quantiles_by_lookahead(_long_baseline(_ctx(spark, data_dir, cfg)), LABEL,
                                           approx_accuracy=10000)


def median_error_by_lookahead(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Median absolute error and count per bin of actual and of predicted lookahead."""
    return EV.median_error_by_lookahead(_long_baseline(_ctx(spark, data_dir, cfg)), LABEL)


def actual_vs_predicted_counts(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Counts of (actual minute, predicted minute) pairs per model and group."""
    return EV.actual_vs_predicted(_long_baseline(_ctx(spark, data_dir, cfg)), LABEL)


def sample_ticks(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                 keep_non_train: bool = False) -> DataFrame:
    """Seeded 2 % hash sample of ticks flagged ``train_sample``."""
    ctx = _ctx(spark, data_dir, cfg)
    return sample_flag(ctx.tick_keys, ctx.cfg.sample_fraction, ctx.cfg.seed, keep_unsampled=keep_non_train)


def sample_examples(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None, n: int = 10) -> DataFrame:
    """Ten example rows (inputs and labels) with the smallest hash; a top-k, not a sort of all rows."""
    ctx = _ctx(spark, data_dir, cfg)
    cols = [*KEYS, FL.BEST_SECONDS, LABEL, "major_carrier", "aircraft_type"]
    return sample_rows(ctx.ticks.select(*cols), n, ctx.cfg.seed)


def drop_missing_core(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Tick rows with every core input present; how many went is stored as ``drop_missing_core_report``."""
    ctx = _ctx(spark, data_dir, cfg)
    ticks = ctx.persist(ctx.ticks)
    ctx.store("drop_missing_core_report", _core_attrition(ticks))
    return drop_missing(ticks, core_inputs())


def _core_attrition(ticks: DataFrame) -> DataFrame:
    return cumulative_attrition(ticks, [("drop_missing_core", FE.valid_inputs())])


def drop_missing_core_report(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Rows before, removed and percent removed (null on empty input) by the core-input filter."""
    return _core_attrition(_ctx(spark, data_dir, cfg).ticks)


def column_profile(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per column of the model frame: rows, nulls, distinct values, min and max."""
    ctx = _ctx(spark, data_dir, cfg)
    return _profile(ctx.persist(ctx.model_frame))


def runway_match_coverage(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Share of ticks matched by the lookahead join and share with disagreeing metering runway."""
    ctx = _ctx(spark, data_dir, cfg)
    la = FL.lookahead_join(ctx.model_frame.select(*KEYS, FL.BEST_SECONDS, "arrival_runway_tbfm", FL.TRUTH_RUNWAY),
                           ctx.runway_inputs_x, ctx.cfg)
    agg = la.agg(F.count(F.lit(1)).alias("ticks"),
                 F.count("timestamp_arr_rwy").alias("__m"),
                 F.count_if(differs(F.col("arrival_runway_tbfm"), F.col(FL.TRUTH_RUNWAY))).alias("__d"))
    return agg.select("ticks", F.try_divide(F.col("__m") * F.lit(100.0), F.col("ticks")).alias("matched_percent"),
                      F.try_divide(F.col("__d") * F.lit(100.0), F.col("ticks")).alias("tbfm_runway_disagree_percent"))


def feed_error_by_lookahead(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Median absolute error of each landing-time feed's latest value at a tick, by lookahead bin."""
    ctx = _ctx(spark, data_dir, cfg)
    frame = ctx.persist(ctx.model_frame.select(*KEYS, "group", LABEL, FL.BEST, "arrival_runway_eta_tbfm",
                                               "arrival_runway_sta_tbfm"))
    with_tfms = asof_join(frame, ctx.tfms_x, ["gufi"], "timestamp", "timestamp", ["tfms_eta"],
                          tie_break=[F.col("tfms_eta")], bucket_width=ctx.cfg.asof_bucket_seconds)
    feeds = F.array(*[F.struct(F.lit(n).alias("feed"), F.col(c).alias("v")) for n, c in
                      (("best", FL.BEST), ("tbfm_eta", "arrival_runway_eta_tbfm"),
                       ("tbfm_sta", "arrival_runway_sta_tbfm"), ("tfms_eta", "tfms_eta"))])
    # truth - feed = (truth - tick) - (feed - tick)
    long = ctx.persist(with_tfms.select("timestamp", "group", LABEL, F.explode(feeds).alias("f"))
                       .where(F.col("f.v").isNotNull())
                       .select("group", LABEL, F.col("f.feed").alias("feed"),
                               (F.col(LABEL) - seconds_between("timestamp", F.col("f.v"))).alias("__err")))
    out = EV.median_error_by_bin(long, F.col(LABEL), F.col("__err"), 600.0, ["feed", "group"])
    return out.select("feed", "group", "bin_lower", "median_absolute_error", "num_samples")


# -- models -----------------------------------------------------------------

def _prepared(ctx: Context) -> DataFrame:
    runways = list(ctx.airport.known_runways)
    mf = sample_flag(ctx.model_frame, ctx.cfg.sample_fraction, ctx.cfg.seed, keep_unsampled=True)
    return FE.prepare_inputs(mf, runways, ctx.class_map)


def _fit_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where((F.col("group") == "train") & F.col("train_sample") & MO.valid_for_fit())


def _fitted_features(ctx: Context, prepared: DataFrame, flag_nulls=True) -> FE.FittedFeatures:
    return FE.fit_features(prepared.where(F.col("group") == "train"), list(ctx.airport.known_runways),
                           ctx.class_map, flag_nulls=flag_nulls)


def _fit_and_score(ctx: Context, name: str, estimator, params: dict, out_col: str,
                   feats: FE.FittedFeatures | None = None, require_features: bool = False,
                   groups=("test",)) -> tuple[MO.ResidualModel, DataFrame]:
    prepared = ctx.persist(_prepared(ctx))
    feats = feats or _fitted_features(ctx, prepared)
    fit_rows = _fit_rows(prepared)
    model = MO.fit_residual(name, estimator, fit_rows, feats, params=params, require_features=require_features,
                            scaled=name == "XGBRegressor")
    model.test_rows = prepared.where(F.col("group") == "test").count()
    ctx.store_model(model)
    scored = model.predict(prepared.where(F.col("group").isin(*groups)), out=out_col)
    if require_features:
        has = F.lit(True)
        for d in durations():
            has = has & F.col(d.name).isNotNull()
        scored = scored.withColumn(out_col, F.when(has, F.col(out_col)))
    return model, scored


def fit_forest(ctx: Context, params: dict | None = None) -> DataFrame:
    """Fit the forest, make it the airport's current model, and score the test ticks."""
    p = {**MO.FOREST_DEFAULTS, **(params or {})}
    return _fit_and_score(ctx, "RandomForestRegressor", MO.forest(p, ctx.cfg.seed), p, "pred_RandomForestRegressor")[1]


def random_forest_residual(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                           params: dict | None = None) -> DataFrame:
    """Random forest on the residual of the best estimate's lookahead, scored on test ticks.

    The fitted model is stored with its parameters, training rows and time,
    test rows, and ten example rows.
    """
    ctx = _ctx(spark, data_dir, cfg)
    scored = fit_forest(ctx, params)
    sample_rows(ctx.ticks, 10, ctx.cfg.seed).write.mode("errorifexists").parquet(f"{ctx.out_dir}/model_examples")
    return scored.select(*KEYS, "pred_RandomForestRegressor")


def boosted_trees_residual(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Gradient-boosted trees (absolute loss) on the residual, scored on test ticks."""
    ctx = _ctx(spark, data_dir, cfg)
    p = {"n_estimators": 300, "learning_rate": 0.01, "max_depth": 5, "loss": "absolute"}
    _, scored = _fit_and_score(ctx, "XGBRegressor", MO.boosted_trees(ctx.cfg.seed), p, "pred_XGBRegressor")
    return scored.select(*KEYS, "pred_XGBRegressor")


def lasso_residual(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                   alpha: float = 5.0) -> DataFrame:
    """L1-regularised linear model of the residual on the six unscaled durations."""
    ctx = _ctx(spark, data_dir, cfg)
    times_only = tuple(i for i in DEFAULT_INPUTS if i.encoder is None)
    feats = FE.FittedFeatures({}, [], [], times_only, flag_nulls=False)
    _, scored = _fit_and_score(ctx, "Lasso", MO.lasso(alpha), {"alpha": alpha}, "pred_Lasso", feats=feats,
                               require_features=True)
    return scored.select(*KEYS, "pred_Lasso")


def forest_grid_search(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                       grid: list[dict] | None = None, folds: int = 5, parallelism: int = 8) -> DataFrame:
    """Five-fold search of forest settings on mean absolute error; the best is refitted and stored.

    Folds hash the operational date, so one flight's ticks share a fold.
    """
    from touchdown.functions.time import operational_date
    from touchdown.ml.forests import grow_forest
    from touchdown.ml.search import cross_validated_errors
    from touchdown.operators.sampling import day_fold

    ctx = _ctx(spark, data_dir, cfg)
    grid = grid or MO.forest_grid()
    prepared = ctx.persist(_prepared(ctx))
    feats = _fitted_features(ctx, prepared)
    rows = _fit_rows(prepared).withColumn("__residual", F.col(LABEL) - F.col(MO.BASE))
    truth_at = F.col("timestamp") + F.make_dt_interval(secs=F.col(LABEL).cast("decimal(18,6)"))
    rows = rows.withColumn("__fold", day_fold(operational_date(truth_at, ctx.airport.tz_name,
                                                               ctx.cfg.day_start_hour), folds, ctx.cfg.seed,
                                                               ctx.cfg.test_size))
    data, n = MO.ordered_for_fit(feats.transform(rows).select("features", "__residual", "__fold", *KEYS), KEYS)
    t0 = time.time()
    errors = cross_validated_errors(data, grid, ctx.cfg.seed, parallelism)
    best_i = min(range(len(grid)), key=lambda i: (errors[i], i))
    model = grow_forest(MO.forest(grid[best_i], ctx.cfg.seed), data, n)
    best = MO.ResidualModel("RandomForestRegressor", model, feats, params=grid[best_i], training_rows=n,
                            training_seconds=time.time() - t0)
    best.save(f"{ctx.out_dir}/models/RandomForestRegressor_search")
    table = [(int(g["n_estimators"]), str(g["max_features"]), int(g["min_samples_leaf"]),
              int(g["min_samples_split"]), int(g["max_depth"]), float(m)) for g, m in zip(grid, errors)]
    order = sorted(range(len(table)), key=lambda i: (table[i][5], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    out = spark.createDataFrame([(*t, rank[i]) for i, t in enumerate(table)],
                                "n_estimators int, max_features string, min_samples_leaf int, "
                                "min_samples_split int, max_depth int, mean_absolute_error double, rank int")
    out.coalesce(1).write.mode("errorifexists").parquet(f"{ctx.out_dir}/models/RandomForestRegressor_search/candidates")
    return out


def score_models(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Every tick of both groups scored by the baseline and the forest; time per row recorded."""
    ctx = _ctx(spark, data_dir, cfg)
    model, scored = _fit_and_score(ctx, "RandomForestRegressor", MO.forest(None, ctx.cfg.seed),
                                   dict(MO.FOREST_DEFAULTS), "pred_RandomForestRegressor", groups=("train", "test"))
    out = scored.withColumn("pred_baseline", MO.guard(F.col(MO.BASE))).select(
        *KEYS, "group", "pred_baseline", "pred_RandomForestRegressor")
    path = f"{ctx.out_dir}/scored"
    t0 = time.time()
    out.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    n = back.count()
    spark.createDataFrame([("RandomForestRegressor", (time.time() - t0) / max(n, 1))],
                          "model string, prediction_time_avg_seconds double").write.mode("append").parquet(
        f"{ctx.out_dir}/prediction_times")
    return back


def run_summary(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per model: training and test sample counts, airport and number of features; appended to the runs table."""
    ctx = _ctx(spark, data_dir, cfg)
    g = _guarded(ctx)
    flag = sample_flag(g, ctx.cfg.sample_fraction, ctx.cfg.seed, keep_unsampled=True)
    counts = flag.agg(
        F.count_if((F.col("group") == "train") & F.col("train_sample") & F.col("valid_for_fit")).alias("tr"),
        F.count_if(F.col("group") == "test").alias("te"))
    feats = FE.FittedFeatures({}, list(ctx.airport.known_runways), [])
    models = F.array(F.struct(F.lit("baseline").alias("model"), F.lit(1).alias("nf")),
                     F.struct(F.lit("RandomForestRegressor").alias("model"),
                              F.lit(len(feats.names())).alias("nf")))
    told = F.when(F.col("model") == "baseline", F.struct(F.lit("{}").alias("parameters"), F.array(F.lit(MO.BASE)).alias(
        "features"))).otherwise(F.struct(F.lit(json.dumps(MO.FOREST_DEFAULTS)).alias("parameters"),
                                         F.array(*map(F.lit, feats.names())).alias("features")))
    out = counts.select(F.explode(models).alias("m"), "tr", "te").select(
        F.col("m.model").alias("model"), F.lit(ctx.cfg.airport).alias("airport_icao"),
        F.col("tr").cast("long").alias("num_training_samples"), F.col("te").cast("long").alias("num_test_samples"),
        F.col("m.nf").cast("int").alias("num_features"))
    runs, run_id = f"{shared_dir(spark)}/touchdown/runs", ctx.cfg.run_id or uuid.uuid4().hex
    out.withColumn("run_id", F.lit(run_id)).withColumn("told", told).select("*", "told.*").drop("told").write.mode(
        "append").parquet(runs)
    return spark.read.parquet(runs).where(F.col("run_id") == run_id).select(*out.columns)

