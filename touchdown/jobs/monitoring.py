"""Reports on how forecasts hold up in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions.time import add_seconds, epoch_micros, operational_date, ts_lit
from touchdown.jobs.context import Context
from touchdown.ml import models as MO
from touchdown.operators import error_history as EH
from touchdown.operators.horizons import announced_intervals
from touchdown.plans import flights as FL
from touchdown.plans.config import RunConfig
from touchdown.session import run_dir
from touchdown.sources.versions import VersionedStore

HORIZONS_MINUTES = (30, 60, 120)
INTERVAL_SECONDS = 900.0


def arrival_demand_forecast(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Landings per quarter-hour as announced 30, 60 and 120 minutes ahead, against those that came.

    ``hits`` are the flights in both counts.  Every interval and horizon has a row, zeros included.
    """
    ctx = Context(spark, data_dir, cfg)
    start, end = ts_lit(ctx.cfg.start), ts_lit(ctx.cfg.end)
    announced = announced_intervals(ctx.best_log, "gufi", "timestamp", FL.BEST, ctx.cfg.start, INTERVAL_SECONDS,
                                    HORIZONS_MINUTES, ctx.cfg.asof_bucket_seconds)
    landed = ctx.truth_x.groupBy("gufi").agg(F.min("arrival_runway_actual_time").alias("t"))
    at = F.floor((epoch_micros("t") - epoch_micros(start)) / F.lit(INTERVAL_SECONDS * 1e6))
    landed = landed.where(F.col("t").isNotNull()).select(
        "gufi", add_seconds(start, at * F.lit(INTERVAL_SECONDS)).alias("interval_start"),
        F.explode(F.array(*map(F.lit, HORIZONS_MINUTES))).alias("horizon_minutes"), F.lit(True).alias("landed"))
    keys = ["horizon_minutes", "interval_start"]
    both = announced.withColumn("announced", F.lit(True)).join(landed, ["gufi", *keys], "full")
    counts = both.groupBy(*keys).agg(F.count("announced").alias("p"), F.count("landed").alias("a"),
                                     F.count_if(F.col("announced") & F.col("landed")).alias("h"))
    intervals = -(-int((ctx.cfg.end - ctx.cfg.start).total_seconds()) // int(INTERVAL_SECONDS))
    grid = spark.range(intervals).select(
        F.explode(F.array(*map(F.lit, HORIZONS_MINUTES))).alias("horizon_minutes"),
        add_seconds(start, F.col("id") * F.lit(INTERVAL_SECONDS)).alias("interval_start")).where(F.col("interval_start") < end)
    told = [F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
        ("p", "predicted_landings"), ("a", "actual_landings"), ("h", "hits"))]
    return grid.join(counts, keys, "left").select(*keys, *told)


def trailing_week_errors(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Errors of the guarded baseline by lookahead, for every day over the seven days that end with it.

    A tick belongs to the operational day of its flight's landing.  The days of
    this run are added to the store of the run id, or replaced there; a run over
    one new day reads that day's ticks and the summaries of the six before it.
    """
    ctx = Context(spark, data_dir, cfg)
    landed = add_seconds("timestamp", FL.LABEL)
    scored = MO.baseline(ctx.model_frame).select(
        operational_date(landed, ctx.airport.tz_name, ctx.cfg.day_start_hour).alias("day"), FL.LABEL,
        MO.guard(F.col("pred_baseline")).alias("prediction"))
    summaries = ctx.persist(EH.summarise_days(scored, FL.LABEL))
    days = [r.day for r in summaries.select("day").distinct().collect()]
    store = VersionedStore(spark, run_dir(spark, f"error_history/{ctx.cfg.airport}", ctx.cfg.run_id))
    # A run without ticks still leaves a store that can be read.
    EH.replace_days(store, summaries, days or [ctx.cfg.start.date()])
    return EH.trailing_report(store, days or [ctx.cfg.start.date()])
