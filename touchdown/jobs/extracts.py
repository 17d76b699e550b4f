"""Extraction jobs: one airport's records and feeds for the run range, stored as named extracts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.jobs.context import Context
from touchdown.operators.batches import batch_bounds, batch_table
from touchdown.operators.relational import min_per_key
from touchdown.plans import extract as X
from touchdown.plans.config import RunConfig
from touchdown.session import run_dir
from touchdown.sources.versions import VersionedStore


def _ctx(spark, data_dir, cfg=None) -> Context:
    return Context(spark, data_dir, cfg)


def extract_flight_summary(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Flights landed at the airport in range, stored as an extract.

    The range is one predicate pushed to the Parquet scan, which Spark splits
    into tasks by file block; it selects the same rows as reading the range in
    one-day chunks (:func:`touchdown.sources.scan.scan_in_chunks`), which is
    how a database source is read (one partition per day, see
    :func:`touchdown.sources.scan.chunk_predicates`).
    """
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("flight_summary", ctx.summary_x)


def extract_runway_truth(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Surveillance-detected landings of the airport in range."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("runway_truth", ctx.truth_x)


def extract_first_tracked(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """First TFM/TMA position message per flight, with the feed lookback."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("first_tracked", ctx.first_tracked_x)


def extract_landing_position(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Position nearest the surface-reported landing per flight."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("landing_position", ctx.landing_x)


def extract_tfms_eta_updates(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """TFM arrival estimates of flights bound for the airport."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("tfms_eta_updates", ctx.tfms_x)


def extract_tbfm_updates(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Non-sync metering updates of flights summarised as bound for the airport."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("tbfm_updates", ctx.tbfm_x)


def extract_track_updates(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Track updates of flights summarised as bound for the airport."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("track_updates", ctx.track_x)


def extract_stand_scheduled_times(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """First still-future airline stand times per flight, arrival and departure sides."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("stand_scheduled_times", X.stand_scheduled_times(ctx.t.flight_messages, ctx.cfg))


def earliest_stand_times(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Earliest-reported airline stand times per flight, either side present."""
    ctx = _ctx(spark, data_dir, cfg)
    return X.earliest_stand_times(ctx.t.flight_messages, ctx.cfg)


def extract_airport_configs(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Runway configuration and weather broadcasts of the airport."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("airport_configs", ctx.configs_x)


def extract_route_updates(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None) -> DataFrame:
    """Filed route text and fix lists of flights bound for the airport."""
    ctx = _ctx(spark, data_dir, cfg)
    return ctx.store("route_updates", ctx.routes_x)


#: The seven extractions of the extract job, by extract name.
WIRED_EXTRACTS = ("flight_summary", "runway_truth", "first_tracked", "landing_position",
                  "tfms_eta_updates", "tbfm_updates", "track_updates")


def _wired_frame(ctx: Context, name: str) -> DataFrame:
    """The extract of that name, planned when it is asked for."""
    stage = {"flight_summary": "summary_x", "runway_truth": "truth_x", "first_tracked": "first_tracked_x",
             "landing_position": "landing_x", "tfms_eta_updates": "tfms_x", "tbfm_updates": "tbfm_x",
             "track_updates": "track_x"}[name]
    return getattr(ctx, stage)


def extract_airport_window(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                           version: str | None = None) -> DataFrame:
    """Run the seven wired extractions for one airport and range and store each.

    Feeds start ``lookback_hours`` early; every range is a predicate pushed to
    the scan.  Each extract is written under its name, airport and range (and
    version when given).  Returns one row per extract: name, path and row count.
    """
    ctx = _ctx(spark, data_dir, cfg)
    c = ctx.cfg
    from touchdown.sources.extracts import write_extract
    rows = []
    for name in WIRED_EXTRACTS:
        path = write_extract(_wired_frame(ctx, name), ctx.out_dir, name, c.airport, c.start, c.end, version)
        rows.append((name, path))
    listing = spark.createDataFrame(rows, "extract string, path string")
    counts = None
    for name, path in rows:
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("extract"), "rows")
        counts = n if counts is None else counts.unionByName(n)
    return listing.join(counts, "extract")


def write_extract_batches(spark: SparkSession, data_dir: str, cfg: RunConfig, store: VersionedStore, batch_days: int = 10,
                          overlap_days: int = 1) -> list[str]:
    """Write the seven extracts of every batch that the store lacks, and return the parts written.

    An extract counts once it is committed, so a run that was stopped goes on
    with the first missing one.  Part ``first_tracked`` has each flight's
    earliest first-tracked time over all batches.
    """
    written = []
    for i, first, last in batch_bounds(cfg.start.date(), cfg.end.date(), batch_days, overlap_days):
        midnight = [_dt.datetime.combine(d, _dt.time()) for d in (first, last)]
        ctx = Context(spark, data_dir, cfg.with_(start=midnight[0], end=midnight[1]))
        for name in WIRED_EXTRACTS:
            part = f"{name}-{i}"
            if store.current(part) is None:
                store.replace(part, _wired_frame(ctx, name))
                written.append(part)
    if written or store.current("first_tracked") is None:
        tracked = spark.read.parquet(*[store.current(p) for p in store.parts() if p.startswith("first_tracked-")])
        store.replace("first_tracked", min_per_key(tracked, ["gufi"]))
    return written


def extract_batches(spark: SparkSession, data_dir: str, cfg: RunConfig | None = None, batch_days: int = 10,
                    overlap_days: int = 1) -> DataFrame:
    """Extract a long range in overlapping batches and list what each batch holds of each extract.

    The run id names the store; under the same one a stopped run goes on where it ended.
    """
    ctx = _ctx(spark, data_dir, cfg)
    store = VersionedStore(spark, run_dir(spark, "extract_batches", ctx.cfg.run_id))
    write_extract_batches(spark, data_dir, ctx.cfg, store, batch_days, overlap_days)
    batches = batch_table(spark, ctx.cfg.start.date(), ctx.cfg.end.date(), batch_days, overlap_days)
    listed = batches.select("*", F.explode(F.array(*map(F.lit, WIRED_EXTRACTS))).alias("name"))
    held = None
    for name in WIRED_EXTRACTS:
        stored = spark.read.parquet(*[store.current(p) for p in store.parts() if p.startswith(f"{name}-")])
        index = F.regexp_extract("_metadata.file_path", r"/part=[a-z_]+-(\d+)/", 1).cast("int")
        counts = stored.groupBy(index.alias("batch_index")).agg(
            F.count(F.lit(1)).alias("num_rows"), F.count_distinct("gufi").alias("flights")).withColumn("name", F.lit(name))
        held = counts if held is None else held.unionByName(counts)
    return listed.join(held, ["batch_index", "name"], "left").select(
        "batch_index", "batch_start", "batch_end", F.concat(F.lit("extract_"), "name").alias("extract_name"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("num_rows", "flights")])
