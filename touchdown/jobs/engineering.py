"""Feature-engineering jobs: clean flights, estimate logs, tick frames and state at each tick."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.functions.time import operational_date, seconds_between
from touchdown.jobs.context import Context
from touchdown.operators.batches import assign_batches, batch_table
from touchdown.operators.evaluation import median_error_by_bin
from touchdown.operators.relational import distinct_rows, keyed_join, one_row_per_key
from touchdown.operators.sampling import cutoff_group, day_group
from touchdown.plans import flights as FL
from touchdown.plans.config import RunConfig


def _ctx(spark, data_dir, cfg=None) -> Context:
    return Context(spark, data_dir, cfg)


def build_aircraft_class_map(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Aircraft type to class, one row per exact type key, the key's last stored row winning.

    Written as a table for later jobs.
    """
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("aircraft_class_map", ctx.class_map)


def build_flight_table(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """One clean row per flight; stored for the snapshot and training jobs.

    What each filter removed is stored beside it, as ``flight_table_attrition``.
    """
    ctx = _ctx(spark, data_dir, cfg)
    ctx.store("flight_table_attrition", FL.flight_attrition(ctx.flight_stages))
    return ctx.store("flight_table", ctx.flights)


def filter_attrition(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Rows before, removed and percent removed for each filter of the flight-table build."""
    ctx = _ctx(spark, data_dir, cfg)
    return FL.flight_attrition(ctx.flight_stages)


def flight_truth_join(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Summary rows left-joined with detections; clashing columns suffixed on both sides."""
    ctx = _ctx(spark, data_dir, cfg)
    joined = keyed_join(ctx.summary_x, ctx.truth_x, ["gufi"], "left", "_MFS", "_via_surveillance")
    return joined.select("gufi", "arrival_runway_actual_time_MFS", "arrival_runway_actual_MFS",
                         "arrival_runway_actual_time_via_surveillance", "arrival_runway_actual_via_surveillance",
                         "distance_from_runway", "points_on_runway", "departure_runway_actual_time",
                         "aircraft_type")


def landing_time_quarantine(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Rows of the truth join that fail the landing checks, with the first failing reason.

    Written as their own table.
    """
    ctx = _ctx(spark, data_dir, cfg)
    j = flight_truth_join(spark, data_dir, ctx.cfg)
    a, b = F.col("arrival_runway_actual_time_MFS"), F.col("arrival_runway_actual_time_via_surveillance")
    diff = seconds_between(a, b)
    reason = (F.when(~F.coalesce(F.col("points_on_runway"), F.lit(False)), F.lit("no_runway_points"))
              .when(a.isNull() | b.isNull(), F.lit("missing_time"))
              .when(F.abs(diff) > F.lit(ctx.cfg.max_arrival_time_difference_seconds), F.lit("time_difference")))
    out = j.select("gufi", a, b, diff.alias("difference_seconds"), reason.alias("reason")).where(
        F.col("reason").isNotNull())
    return ctx.store("landing_time_quarantine", out)


def distinct_summary_rows(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Flight summary rows with exact repeats dropped; the key is part of the row."""
    ctx = _ctx(spark, data_dir, cfg)
    return distinct_rows(ctx.t.flight_summary)


def one_row_per_flight(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                       keep: str = "first") -> DataFrame:
    """One extracted summary row per flight by an explicit order, with its row count."""
    ctx = _ctx(spark, data_dir, cfg)
    src = ctx.summary_x.select("gufi", "arrival_runway_actual_time", "departure_runway_actual_time",
                               "arrival_stand_actual", "aircraft_type")
    order = [("arrival_runway_actual_time", True, True), ("departure_runway_actual_time", True, True),
             ("arrival_stand_actual", True, True)]
    return one_row_per_key(src, ["gufi"], order, keep=keep, count_as="summary_rows")


def operational_date_job(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Operational date of each reported landing at a configured airport.

    The settings table has one row per airport, so it is broadcast.
    """
    ctx = _ctx(spark, data_dir, cfg)
    s = ctx.t.airport_settings.select(F.col("airport_icao").alias("arrival_aerodrome_icao_name"), "tz_name")
    rows = (ctx.t.flight_summary.where(F.col("arrival_runway_actual_time").isNotNull())
            .select("gufi", "arrival_aerodrome_icao_name", "arrival_runway_actual_time").distinct())
    out = rows.join(F.broadcast(s), "arrival_aerodrome_icao_name", "inner")
    return out.select("gufi", "arrival_aerodrome_icao_name", "arrival_runway_actual_time",
                      operational_date("arrival_runway_actual_time", F.col("tz_name"),
                                       ctx.cfg.day_start_hour).alias("operational_date"))


def split_by_day(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Train or test per operational date of the detected landing, with flights per date."""
    ctx = _ctx(spark, data_dir, cfg)
    d = operational_date(FL.TRUTH_TIME, ctx.airport.tz_name, ctx.cfg.day_start_hour)
    out = ctx.flights.select(d.alias("operational_date")).groupBy("operational_date").agg(
        F.count(F.lit(1)).alias("flights"))
    return out.select("operational_date", day_group(F.col("operational_date"), ctx.cfg.test_size,
                                                    ctx.cfg.seed).alias("group"), "flights")


def split_by_cutoff(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                    cutoff=_dt.date(2024, 3, 22)) -> DataFrame:
    """Test when the detected landing is at or after the cutoff, else train."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.flights.select("gufi", FL.TRUTH_TIME, cutoff_group(F.col(FL.TRUTH_TIME), cutoff).alias("group"))


def build_best_estimate_log(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Best available landing estimate per flight and feed timestamp."""
    return _ctx(spark, data_dir, cfg).best_log


def time_grid(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """30-second ticks of each clean flight from takeoff (or first tracking) to landing plus a step."""
    ctx = _ctx(spark, data_dir, cfg)
    return FL.tick_grid(ctx.flights, ctx.cfg)


def write_tick_frame(ticks: DataFrame, path: str, airport_col: str = "airport_icao",
                     mode: str = "errorifexists") -> None:
    """Store ticks partitioned by airport, clustered by flight and sorted by time within files.

    With ``mode='overwrite'`` only the airports written are replaced
    (dynamic partition overwrite); by default an existing folder is an error.
    """
    (ticks.repartition(airport_col, "gufi")
     .sortWithinPartitions(airport_col, "gufi", "timestamp")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(airport_col).parquet(path))


def tick_training_frame(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Every tick of each clean flight with the best estimate then and the label; stored by airport."""
    ctx = _ctx(spark, data_dir, cfg)
    path = f"{ctx.out_dir}/tick_training_frame"
    write_tick_frame(ctx.ticks.withColumn("airport_icao", F.lit(ctx.cfg.airport)), path)
    back = spark.read.parquet(path).where(F.col("airport_icao") == ctx.cfg.airport)
    return back.select(*FL.TICK_COLUMNS)


def tick_training_frame_all_airports(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """The tick frame of every configured airport, each with its own settings, stored by airport.

    The sources are staged once, partitioned by airport, so each airport's
    plan reads only its own partition instead of rescanning every table.
    """
    from touchdown.sources.staging import stage_by_airport

    base = cfg or RunConfig()
    ctx0 = _ctx(spark, data_dir, base)
    icaos = sorted(r.airport_icao for r in ctx0.t.airport_settings.select("airport_icao").distinct().collect())
    staged = stage_by_airport(spark, data_dir, f"{ctx0.out_dir}/staged", icaos)
    frames = []
    for icao in icaos:
        ctx = Context(spark, data_dir, base.with_(airport=icao), staged_dir=staged)
        frames.append(ctx.ticks.select(F.lit(icao).alias("airport_icao"), *FL.TICK_COLUMNS))
    allt = reduce(DataFrame.unionByName, frames)
    path = f"{ctx0.out_dir}/tick_training_frame_all_airports"
    write_tick_frame(allt, path)
    return spark.read.parquet(path).select("airport_icao", *FL.TICK_COLUMNS)


def tbfm_state_at_tick(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Latest whole metering update at or before each tick."""
    return _ctx(spark, data_dir, cfg).tbfm_at_tick


def track_state_at_tick(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Latest whole track update at or before each tick."""
    ctx = _ctx(spark, data_dir, cfg)
    return FL.track_state(ctx.tick_keys, ctx.track_x, ctx.cfg)


def config_at_tick(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Airport configuration broadcast in force at each tick."""
    ctx = _ctx(spark, data_dir, cfg)
    return FL.config_state(ctx.tick_keys, ctx.configs_x, ctx.cfg)


def route_at_tick(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Latest filed route of the flight at or before each tick."""
    ctx = _ctx(spark, data_dir, cfg)
    return FL.route_state(ctx.tick_keys, ctx.routes_x, ctx.cfg)


def lookahead_asof_join(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Runway-model inputs joined onto ticks by nearest larger lookahead within the tolerance."""
    ctx = _ctx(spark, data_dir, cfg)
    ticks = ctx.ticks.select("gufi", "timestamp", FL.BEST_SECONDS)
    out = FL.lookahead_join(ticks, ctx.runway_inputs_x, ctx.cfg)
    return out.drop(FL.BEST_SECONDS)


def substitute_predicted_runway(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """The metering runway stands in for the runway model's prediction at every tick."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.tbfm_at_tick.select("gufi", "timestamp", F.col("arrival_runway_tbfm").alias("predicted_arrival_runway"))


def estimate_error_by_lookahead(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """How wrong the best estimate is by time left to landing: median |error| per 600 s bin."""
    ctx = _ctx(spark, data_dir, cfg)
    t = ctx.persist(ctx.ticks.where(F.col(FL.BEST_SECONDS).isNotNull()).select("group", FL.LABEL, FL.BEST_SECONDS))
    return median_error_by_bin(t, F.col(FL.LABEL), F.col(FL.LABEL) - F.col(FL.BEST_SECONDS), 600.0, ["group"])


def overlapping_batches(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                        batch_days: int = 10, overlap_days: int = 1) -> DataFrame:
    """Each flight landing in range paired with every overlapping batch covering its landing."""
    ctx = _ctx(spark, data_dir, cfg)
    c = ctx.cfg
    batches = batch_table(spark, c.start.date(), c.end.date(), batch_days, overlap_days)
    rows = ctx.t.flight_summary.where(F.col("arrival_aerodrome_icao_name") == c.airport).select(
        "gufi", "arrival_runway_actual_time")
    out = assign_batches(rows, batches, "arrival_runway_actual_time")
    return out.select("batch_index", "batch_start", "batch_end", "gufi").distinct()


def daily_flight_coverage(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per operational date: flights extracted, flights kept after clean-up, and their ticks."""
    ctx = _ctx(spark, data_dir, cfg)
    tz, h = ctx.airport.tz_name, ctx.cfg.day_start_hour
    ex = (ctx.summary_x.select(operational_date("arrival_runway_actual_time", tz, h).alias("operational_date"),
                               "gufi").groupBy("operational_date")
          .agg(F.count_distinct("gufi").alias("extracted_flights")))
    fl = ctx.flights.select("gufi", operational_date(FL.TRUTH_TIME, tz, h).alias("operational_date"))
    clean = fl.groupBy("operational_date").agg(F.count(F.lit(1)).alias("clean_flights"))
    per_flight = ctx.ticks.groupBy("gufi").agg(F.count(F.lit(1)).alias("n"))
    ticks = fl.join(per_flight, "gufi", "inner").groupBy("operational_date").agg(F.sum("n").alias("ticks"))
    out = ex.join(clean, "operational_date", "full").join(ticks, "operational_date", "full")
    out = out.select("operational_date",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ("extracted_flights", "clean_flights", "ticks")])
    return out.where((F.col("extracted_flights") > 0) | (F.col("clean_flights") > 0) | (F.col("ticks") > 0))

