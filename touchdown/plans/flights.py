"""Per-flight table, best-estimate log, tick frame and state at each tick."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.functions.time import add_seconds, epoch_micros, operational_date, seconds_between
from touchdown.operators.asof import asof_join, fill_forward
from touchdown.operators.grid import time_grid
from touchdown.operators.relational import distinct_rows, one_row_per_key, suffix_columns
from touchdown.operators.sampling import day_group
from touchdown.plans.config import Airport, RunConfig

TRUTH_TIME = "arrival_runway_actual_time_via_surveillance"
TRUTH_RUNWAY = "arrival_runway_actual_via_surveillance"
LABEL = "seconds_to_arrival_runway_actual_time_via_surveillance"
BEST = "arrival_runway_best_time"
BEST_SECONDS = "seconds_to_arrival_runway_best_time"

#: Columns of the clean flight table.
FLIGHT_TABLE_COLUMNS = (
    "gufi", "departure_runway_actual_time", "departure_stand_actual_time", "departure_stand_initial_time",
    "departure_runway_scheduled_time", "time_first_tracked", "arrival_runway_scheduled_time",
    "major_carrier", "aircraft_type", TRUTH_RUNWAY, TRUTH_TIME, "position_source_at_landing",
    "position_timestamp_at_landing", "position_altitude_at_landing", "position_latitude_at_landing",
    "position_longitude_at_landing", "position_speed_at_landing", "position_heading_at_landing", "group",
)

#: Columns of the deterministic tick frame.
TICK_COLUMNS = (
    "gufi", "timestamp", BEST, BEST_SECONDS, LABEL, "time_first_tracked", "departure_runway_actual_time",
    "major_carrier", "aircraft_type", TRUTH_RUNWAY, "group",
)


def truth_join(summary_x: DataFrame, truth_x: DataFrame) -> DataFrame:
    """Left join of detections onto summary rows; truth time and runway renamed ``_via_surveillance``."""
    truth = truth_x.withColumnsRenamed({"arrival_runway_actual_time": TRUTH_TIME,
                                        "arrival_runway_actual": TRUTH_RUNWAY})
    return summary_x.join(truth, "gufi", "left")


@dataclass
class FlightTableStages:
    """The flight-table build with the frames between its filters."""

    extracted: DataFrame
    attached: DataFrame
    conditions: list[tuple[str, Column]]
    flights: DataFrame


def build_flight_stages(summary_x: DataFrame, truth_x: DataFrame, first_tracked_x: DataFrame,
                        landing_x: DataFrame, airport: Airport, cfg: RunConfig) -> FlightTableStages:
    """Clean one-row-per-flight table with ground truth, landing position and group.

    Steps: drop repeated summary rows; left-join detections; keep rows with
    runway points (only where the airport has surface surveillance), with
    landing times agreeing within the limit and truth present; attach the
    first-tracked time and the landing position (both one row per flight,
    so row counts do not change); keep landing positions agreeing with
    truth; keep one row per flight (earliest reported, then earliest
    detected landing); assign the day-level group.
    """
    distinct = distinct_rows(summary_x)
    joined = truth_join(distinct, truth_x)
    landing = suffix_columns(landing_x, "_at_landing", except_cols=("gufi",))
    attached = (joined.join(first_tracked_x, "gufi", "left")
                .join(landing, "gufi", "left"))
    truth = F.col(TRUTH_TIME)
    points = F.col("points_on_runway") if airport.surface_surveillance else F.lit(True)
    conditions = [
        ("points_on_runway", points),
        ("landing_time_agreement",
         F.abs(seconds_between("arrival_runway_actual_time", truth)) <= F.lit(cfg.max_arrival_time_difference_seconds)),
        ("ground_truth_present", truth.isNotNull()),
        ("landing_position_agreement",
         F.abs(seconds_between(truth, "position_timestamp_at_landing"))
         <= F.lit(cfg.max_at_landing_time_difference_seconds)),
    ]
    passed = F.lit(True)
    for _, c in conditions:
        passed = passed & F.coalesce(c, F.lit(False))
    survivors = attached.where(passed)
    one = one_row_per_key(survivors, ["gufi"],
                          [("arrival_runway_actual_time", True, True), (TRUTH_TIME, True, True)])
    flights = one.withColumn(
        "group", day_group(operational_date(truth, airport.tz_name, cfg.day_start_hour), cfg.test_size, cfg.seed))
    return FlightTableStages(summary_x, attached, conditions, flights.select(*FLIGHT_TABLE_COLUMNS))


def flight_table(summary_x, truth_x, first_tracked_x, landing_x, airport: Airport, cfg: RunConfig) -> DataFrame:
    """See :func:`build_flight_stages`."""
    return build_flight_stages(summary_x, truth_x, first_tracked_x, landing_x, airport, cfg).flights


def flight_attrition(stages: FlightTableStages) -> DataFrame:
    """Rows before, removed and percent removed for each filter of the flight-table build.

    Two one-row aggregations: one over the extracted rows (distinct rows),
    one over the attached rows (the four filters and the per-flight reduction).
    """
    ex = stages.extracted
    first = (ex.groupBy(*ex.columns).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.sum("n").alias("before"), F.count(F.lit(1)).alias("after"))
             .select(F.array(F.struct(F.lit(1).alias("i"), F.lit("distinct_rows").alias("step"),
                                      F.coalesce(F.col("before"), F.lit(0)).cast("long").alias("before"),
                                      F.col("after").cast("long").alias("after"))).alias("rows")))
    aggs, passed = [F.count(F.lit(1)).alias("c0")], F.lit(True)
    for i, (_, cond) in enumerate(stages.conditions, start=1):
        passed = passed & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(passed).alias(f"c{i}"))
    k = len(stages.conditions)
    aggs.append(F.count_distinct(F.when(passed, F.col("gufi"))).alias(f"c{k + 1}"))
    rest = stages.attached.agg(*aggs)
    names = [n for n, _ in stages.conditions] + ["one_row_per_flight"]
    rows = [F.struct(F.lit(i + 2).alias("i"), F.lit(n).alias("step"), F.col(f"c{i}").cast("long").alias("before"),
                     F.col(f"c{i + 1}").cast("long").alias("after")) for i, n in enumerate(names)]
    rest = rest.select(F.array(*rows).alias("rows"))
    both = first.unionByName(rest).select(F.explode("rows").alias("r"))
    removed = F.col("r.before") - F.col("r.after")
    return both.select(
        F.col("r.i").cast("int").alias("step_index"), F.col("r.step").alias("step"),
        F.col("r.before").alias("rows_before"), removed.alias("rows_removed"),
        F.try_divide(removed * F.lit(100.0), F.col("r.before")).alias("percent_removed"))


def best_estimate_log(tfms_x: DataFrame, tbfm_x: DataFrame, first_tracked_x: DataFrame,
                      cfg: RunConfig) -> DataFrame:
    """One row per (gufi, timestamp) of either feed with the best landing estimate then.

    Each of STA, ETA (metering) and the TFM estimate is carried forward on
    its own; among one feed's rows at one timestamp the largest counts.
    Once the flight is tracked the estimate is the first non-null in
    ``cfg.best_time_precedence``; before, the TFM estimate.
    """
    ts_null = F.lit(None).cast("timestamp_ntz")
    feed = (tfms_x.select("gufi", "timestamp", ts_null.alias("sta"), ts_null.alias("eta"), "tfms_eta")
            .unionByName(tbfm_x.select("gufi", "timestamp", F.col("arrival_runway_sta").alias("sta"),
                                       F.col("arrival_runway_eta").alias("eta"), ts_null.alias("tfms_eta")))
            .groupBy("gufi", "timestamp")
            .agg(F.max("sta").alias("sta"), F.max("eta").alias("eta"), F.max("tfms_eta").alias("tfms")))
    filled = fill_forward(feed, ["gufi"], "timestamp", ["sta", "eta", "tfms"], bucket_width=cfg.asof_bucket_seconds)
    with_ft = filled.join(first_tracked_x, "gufi", "left")
    tracked = F.col("time_first_tracked").isNotNull() & (F.col("time_first_tracked") <= F.col("timestamp"))
    best = F.when(tracked, F.coalesce(*[F.col(c) for c in cfg.best_time_precedence])).otherwise(F.col("tfms"))
    return with_ft.select("gufi", "timestamp", best.alias(BEST))


def tick_grid(flights: DataFrame, cfg: RunConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ticks from takeoff (or first tracking) through the detected landing plus one step."""
    staged = flights.select(
        "*", F.coalesce("departure_runway_actual_time", "time_first_tracked").alias("__start"),
        add_seconds(F.col(TRUTH_TIME), F.lit(cfg.tick_seconds)).alias("__stop"))
    return time_grid(staged, "gufi", "__start", "__stop", cfg.tick_seconds, keep=keep)


def tracked_ticks(flights: DataFrame, cfg: RunConfig, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ticks of each clean flight from its first tracking on; a never-tracked flight has none."""
    ticks = tick_grid(flights, cfg, keep=("time_first_tracked", *keep))
    return ticks.where(F.col("time_first_tracked") <= F.col("timestamp"))


def tick_frame(flights: DataFrame, best_log: DataFrame, cfg: RunConfig, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every tick of each clean flight with the best estimate known then and the label.

    The estimate comes from a backward as-of join on the log; the
    label is the detected landing minus the tick, negative after landing.
    ``extra`` flight columns are carried onto every tick, which saves a
    join back on the flight key later.
    """
    ticks = tracked_ticks(flights, cfg, ("departure_runway_actual_time", "major_carrier", "aircraft_type",
                                         TRUTH_RUNWAY, "group", TRUTH_TIME, *extra))
    joined = asof_join(ticks, best_log, ["gufi"], "timestamp", "timestamp", [BEST],
                       bucket_width=cfg.asof_bucket_seconds)
    out = joined.withColumns({
        BEST_SECONDS: seconds_between("timestamp", BEST),
        LABEL: seconds_between("timestamp", TRUTH_TIME),
    })
    return out.select(*TICK_COLUMNS, *[c for c in extra if c not in TICK_COLUMNS])


#: Flight columns the model frame adds to the tick frame.
MODEL_FLIGHT_COLUMNS = ("departure_stand_actual_time", "departure_stand_initial_time",
                        "departure_runway_scheduled_time", "arrival_runway_scheduled_time")

#: Columns of the model input frame.
MODEL_FRAME_COLUMNS = (*TICK_COLUMNS, "arrival_meter_fix_tbfm", "arrival_runway_tbfm", "arrival_runway_sta_tbfm",
                       "arrival_runway_eta_tbfm", "arrival_stream_class_tbfm", "predicted_arrival_runway",
                       *MODEL_FLIGHT_COLUMNS)


def model_frame(ticks_wide: DataFrame, tbfm_x: DataFrame, cfg: RunConfig) -> DataFrame:
    """Ticks with the metering state at each tick and the stand-in runway prediction.

    ``ticks_wide`` carries :data:`MODEL_FLIGHT_COLUMNS`.  The metering
    runway stands in for the separate runway model's prediction.
    """
    with_tbfm = tbfm_state(ticks_wide, tbfm_x, cfg)
    return with_tbfm.withColumn("predicted_arrival_runway", F.col("arrival_runway_tbfm")).select(
        *MODEL_FRAME_COLUMNS)


def class_map(classes_with_order: DataFrame) -> DataFrame:
    """Aircraft type to class: one row per exact type key, the last stored row winning.

    Input carries ``_row_order``; the pick is a ``max`` of ``struct(order,
    category)``, aggregated partially, so a null category on the last row wins.
    """
    return (classes_with_order.where(F.col("aircraft_type").isNotNull())
            .select(F.col("aircraft_type").cast("string").alias("aircraft_type"), "category", "_row_order")
            .groupBy("aircraft_type")
            .agg(F.max(F.struct("_row_order", "category")).alias("__p"))
            .select("aircraft_type", F.col("__p.category").alias("category")))


def keys_of(frame: DataFrame) -> DataFrame:
    return frame.select("gufi", "timestamp")


def tbfm_state(ticks: DataFrame, tbfm_x: DataFrame, cfg: RunConfig) -> DataFrame:
    """The whole latest metering update at or before each tick, suffixed ``_tbfm``."""
    payload = ["arrival_meter_fix", "arrival_runway", "arrival_runway_sta", "arrival_runway_eta",
               "arrival_stream_class"]
    return asof_join(ticks, tbfm_x, ["gufi"], "timestamp", "timestamp", payload, suffix="_tbfm",
                     bucket_width=cfg.asof_bucket_seconds)


def track_state(ticks: DataFrame, track_x: DataFrame, cfg: RunConfig) -> DataFrame:
    """The whole latest track update at or before each tick."""
    payload = ["last_tfm_position_timestamp", "last_tfm_position_altitude", "last_tfm_position_heading",
               "last_tfm_position_latitude", "last_tfm_position_longitude", "last_tfm_position_speed"]
    return asof_join(ticks, track_x, ["gufi"], "timestamp", "timestamp", payload,
                     bucket_width=cfg.asof_bucket_seconds)


def config_state(ticks: DataFrame, configs_x: DataFrame, cfg: RunConfig) -> DataFrame:
    """The airport configuration broadcast in force at each tick (keyed by airport, not flight)."""
    left = ticks.withColumn("__airport", F.lit(cfg.airport))
    right = configs_x.withColumnRenamed("airport_id", "__airport")
    out = asof_join(left, right, ["__airport"], "timestamp", "timestamp",
                    ["arrival_runways", "departure_runways", "weather_report"],
                    right_on_alias="config_timestamp", bucket_width=cfg.asof_bucket_seconds)
    return out.drop("__airport", "weather_report")


def route_state(ticks: DataFrame, routes_x: DataFrame, cfg: RunConfig) -> DataFrame:
    """The latest filed route at or before each tick, with its number of fixes."""
    count = F.when(F.col("fix_list_values").isNotNull(), F.size("fix_list_values")).cast("int")
    right = routes_x.select("gufi", "timestamp", "route_text", count.alias("route_fix_count"))
    out = asof_join(ticks, right, ["gufi"], "timestamp", "timestamp",
                    ["route_text", "route_fix_count"], tie_break=[F.col("route_text")],
                    right_on_alias="route_timestamp", bucket_width=cfg.asof_bucket_seconds)
    return out


def lookahead_join(ticks: DataFrame, runway_inputs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Runway-model inputs joined on lookahead: the smallest right lookahead >= the tick's.

    At most ``cfg.lookahead_tolerance_seconds`` larger; ties go to the
    smallest timestamp, then the greatest other columns.  Right columns get
    ``_arr_rwy``; ``lookahead_arr_rwy`` is the tick's own lookahead.
    """
    others = ["arrival_runway_actual", "arrival_runway_tbfm", "arrival_meter_fix_tbfm", "aircraft_type",
              "seconds_since_time_first_tracked"]
    right = runway_inputs.where(F.col("lookahead").isNotNull())
    left = ticks.withColumn("lookahead_arr_rwy", F.col(BEST_SECONDS))
    out = asof_join(left, right, ["gufi"], "lookahead_arr_rwy", "lookahead", ["timestamp", *others],
                    direction="forward", tolerance=cfg.lookahead_tolerance_seconds,
                    tie_break=[-epoch_micros(F.col("timestamp")), *[F.col(c) for c in others]],
                    suffix="_arr_rwy", bucket_width=cfg.asof_bucket_seconds)
    return out


#: Bands of the neighbour counts, in minutes relative to the flight's own estimate.
NEIGHBOUR_BANDS = ((-15, -10), (-10, -5), (-5, -2), (-2, 2), (2, 5), (5, 10), (10, 15))
NEIGHBOUR_NAMES = tuple(
    "num_arrival_runway_best_time_" + "_".join(("m" if x < 0 else "p") + str(abs(x)) for x in band)
    for band in NEIGHBOUR_BANDS)


def flight_states(best_log: DataFrame, tbfm_x: DataFrame, cfg: RunConfig) -> DataFrame:
    """Each flight's (runway, best estimate) state between its change points.

    Change points are the feed timestamps of either the estimate log or the
    metering feed.  At each, the state is the latest log value and the
    latest metering runway at or before it (whole-row: a null is taken as
    is; among one feed's rows at one time the greatest value).  Output:
    ``gufi, timestamp, runway, best, next_timestamp`` (null for the last).
    """
    b = best_log.select("gufi", "timestamp", F.struct(F.col(BEST).alias("v")).alias("b"),
                        F.lit(None).cast("struct<v:string>").alias("r"))
    r = (tbfm_x.groupBy("gufi", "timestamp").agg(F.max("arrival_runway").alias("v"))
         .select("gufi", "timestamp", F.lit(None).cast(f"struct<v:timestamp_ntz>").alias("b"),
                 F.struct("v").alias("r")))
    cp = b.unionByName(r).groupBy("gufi", "timestamp").agg(F.max("b").alias("b"), F.max("r").alias("r"))
    filled = fill_forward(cp, ["gufi"], "timestamp", ["b", "r"], bucket_width=cfg.asof_bucket_seconds)
    nxt = asof_join(filled, cp.select("gufi", F.col("timestamp").alias("__next")), ["gufi"], "timestamp", "__next",
                    payload=[], direction="forward", allow_exact_matches=False, right_on_alias="next_timestamp",
                    bucket_width=cfg.asof_bucket_seconds)
    return nxt.select("gufi", "timestamp", F.col("r.v").alias("runway"), F.col("b.v").alias("best"),
                      "next_timestamp")


def neighbour_counts(ticks: DataFrame, states: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per tick, other flights on the same runway whose estimate lies in each band around this one's.

    A tick's own runway and estimate are its flight's state at the tick; a
    tick with either null gets null counts.  See :mod:`touchdown.operators.bands`.
    """
    from touchdown.operators.bands import band_counts

    own = asof_join(ticks.select("gufi", "timestamp"), states.select("gufi", "timestamp", "runway", "best"),
                    ["gufi"], "timestamp", "timestamp", ["runway", "best"], bucket_width=cfg.asof_bucket_seconds)
    queries = own.select(F.col("gufi").alias("qkey"), epoch_micros("timestamp").alias("t"),
                         F.col("runway").alias("grp"), epoch_micros("best").alias("v"))
    st = states.select(epoch_micros("timestamp").alias("start"), epoch_micros("next_timestamp").alias("end"),
                       F.col("runway").alias("grp"), epoch_micros("best").alias("v"))
    minute = 60_000_000
    bands = [(lo * minute, hi * minute) for lo, hi in NEIGHBOUR_BANDS]
    counted = band_counts(queries, st, bands, NEIGHBOUR_NAMES, self_band=NEIGHBOUR_BANDS.index((-2, 2)))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return counted.select(F.col("qkey").alias("gufi"), F.timestamp_add("MICROSECOND", F.col("t"), epoch)
                          .alias("timestamp"), *NEIGHBOUR_NAMES)


def snapshot_table(flights: DataFrame, best_log: DataFrame, tbfm_x: DataFrame, track_x: DataFrame,
                   runway_inputs: DataFrame, cfg: RunConfig, keep_unsampled: bool = False) -> DataFrame:
    """Sampled ticks with everything known at each: metering state, best estimate, track, runway inputs.

    The sample is drawn right after the grid, before the as-of joins, so the
    joins only see the sampled ticks.  Flight attributes ride along from the
    grid, so no join back on the flight key is needed.
    """
    from touchdown.operators.sampling import sample_flag

    carried = ("time_first_tracked", "departure_runway_actual_time", "major_carrier", "aircraft_type",
               TRUTH_RUNWAY, "group", TRUTH_TIME, *MODEL_FLIGHT_COLUMNS)
    ticks = tick_grid(flights, cfg, keep=carried)
    ticks = sample_flag(ticks, cfg.sample_fraction, cfg.seed, keep_unsampled=keep_unsampled)
    ticks = asof_join(ticks, best_log, ["gufi"], "timestamp", "timestamp", [BEST], bucket_width=cfg.asof_bucket_seconds)
    ticks = ticks.withColumn(BEST_SECONDS, seconds_between("timestamp", BEST))
    ticks = tbfm_state(ticks, tbfm_x, cfg)
    ticks = track_state(ticks, track_x, cfg)
    return lookahead_join(ticks, runway_inputs, cfg)


#: Train-only columns of the training set: kept for evaluation, never model features.
TRAIN_ONLY = (TRUTH_RUNWAY, TRUTH_TIME, LABEL, "group", "train_sample")


def training_set(snapshot: DataFrame, inputs: tuple[str, ...] | None = None,
                 placeholders: dict[str, str] | None = None) -> DataFrame:
    """Label the snapshot: ticks before first tracking dropped, seconds to detected landing, null labels dropped.

    ``inputs`` (default: the fourteen specified inputs) are kept with the
    keys and the train-only columns; ``placeholders`` adds null columns for
    configured inputs that no step fills yet (the neighbour counts, say).
    """
    from touchdown.ml.spec import DEFAULT_INPUTS
    from touchdown.operators.relational import add_placeholders, select_inputs

    out = snapshot.where(F.col("time_first_tracked") <= F.col("timestamp"))
    out = out.withColumn(LABEL, seconds_between("timestamp", TRUTH_TIME))
    out = out.where(F.col(LABEL).isNotNull())
    names = inputs if inputs is not None else tuple(i.name for i in DEFAULT_INPUTS)
    extra = [c for c in out.columns if c.endswith("_arr_rwy") or c.startswith("last_tfm_position_")]
    out = select_inputs(out, ["gufi", "timestamp"], names, TRAIN_ONLY, [BEST_SECONDS, *extra])
    return add_placeholders(out, placeholders or {})
