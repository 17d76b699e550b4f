"""Per-flight state maintained from the feeds read as streams.

Each query is a streaming aggregation keyed by flight.  The aggregates are
``min`` or ``max`` over structs ordered so that the wanted row is the
extreme one; they are order-insensitive, so late or repeated rows never
push the state backwards and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def first_tracked_stream(messages: DataFrame, airport: str) -> DataFrame:
    """Running first-tracked time: the smallest timestamp of a TFM/TMA message with a position."""
    kept = messages.where((F.col("arrival_aerodrome_icao_name") == airport) & F.col("position_latitude").isNotNull()
                          & F.col("last_update_source").isin("TFM", "TMA"))
    return kept.groupBy("gufi").agg(F.min("timestamp").alias("time_first_tracked"))


def latest_position_stream(positions: DataFrame) -> DataFrame:
    """Latest measured position per flight, ordered by measurement time, then receipt and values."""
    kept = positions.where(F.col("position_timestamp").isNotNull() & F.col("position_latitude").isNotNull()
                           & F.col("position_longitude").isNotNull())
    pick = F.max(F.struct("position_timestamp", "timestamp", "last_update_source", "position_altitude",
                          "position_speed", "position_heading", "position_latitude", "position_longitude"))
    return kept.groupBy("gufi").agg(pick.alias("s"))


def metering_state_stream(tbfm: DataFrame) -> DataFrame:
    """Latest non-sync metering update per flight, whole row; ties to the greatest values."""
    kept = tbfm.where(F.col("sync_message") == F.lit(False))
    pick = F.max(F.struct("timestamp", "arrival_meter_fix", "arrival_runway", "arrival_runway_sta",
                          "arrival_runway_eta", "arrival_stream_class"))
    return kept.groupBy("gufi").agg(pick.alias("s"))


def landing_event_stream(messages: DataFrame) -> DataFrame:
    """Earliest surface landing report per flight (ties: earliest reported landing time)."""
    kept = messages.where((F.col("last_update_source") == "SMES") & F.col("arrival_runway_actual_time").isNotNull())
    pick = F.min(F.struct(F.col("timestamp").alias("reported_at"), "arrival_runway_actual_time",
                          "arrival_aerodrome_icao_name"))
    return kept.groupBy("gufi").agg(pick.alias("s"))


def best_estimate_stream(messages: DataFrame, tbfm: DataFrame, summary: DataFrame, airport: str) -> DataFrame:
    """Per flight: latest feed time, latest non-null STA, ETA and TFM estimate, and first-tracked time.

    The metering feed is restricted to flights summarised as bound for the
    airport (a stream-static semi join).
    """
    bound = summary.where(F.col("arrival_aerodrome_icao_name") == airport).select("gufi").distinct()
    ts_null = F.lit(None).cast("timestamp_ntz")
    m = messages.where(F.col("arrival_aerodrome_icao_name") == airport).select(
        "gufi", "timestamp",
        ((F.col("last_update_source") == "TFM") & F.col("arrival_runway_estimated_time").isNotNull()).alias("feed"),
        ts_null.alias("sta"), ts_null.alias("eta"),
        F.when(F.col("last_update_source") == "TFM", F.col("arrival_runway_estimated_time")).alias("tfms"),
        (F.col("position_latitude").isNotNull() & F.col("last_update_source").isin("TFM", "TMA")).alias("tracked"))
    t = (tbfm.where(F.col("sync_message") == F.lit(False)).join(bound, "gufi", "left_semi")
         .select("gufi", "timestamp", F.lit(True).alias("feed"), F.col("arrival_runway_sta").alias("sta"),
                 F.col("arrival_runway_eta").alias("eta"), ts_null.alias("tfms"), F.lit(False).alias("tracked")))
    both = m.unionByName(t)

    def latest(c):
        return F.max(F.when(F.col("feed") & F.col(c).isNotNull(), F.struct(F.col("timestamp").alias("t"),
                                                                           F.col(c).alias("v"))))

    return both.groupBy("gufi").agg(
        F.max(F.when(F.col("feed"), F.col("timestamp"))).alias("last_update"),
        latest("sta").alias("sta"), latest("eta").alias("eta"), latest("tfms").alias("tfms"),
        F.min(F.when(F.col("tracked"), F.col("timestamp"))).alias("time_first_tracked"))


def best_from_state(state: DataFrame, precedence=("sta", "eta", "tfms")) -> DataFrame:
    """The best estimate at each flight's latest feed time, from the maintained state."""
    tracked = F.col("time_first_tracked").isNotNull() & (F.col("time_first_tracked") <= F.col("last_update"))
    best = F.when(tracked, F.coalesce(*[F.col(f"{c}.v") for c in precedence])).otherwise(F.col("tfms.v"))
    return state.where(F.col("last_update").isNotNull()).select("gufi", "last_update",
                                                                best.alias("arrival_runway_best_time"))
