"""Staging the source tables by airport, so per-airport plans read only their own rows.

A multi-airport run would otherwise scan every source once per airport.
Each source is read once and written partitioned by ``__airport``:
tables with an airport column use it; tables keyed only by flight take the
airports of the flight's summary rows (metering, track, runway-model
inputs) or of its surface landing reports (positions).  A row that belongs
to several airports is written to each.  Per-airport reads then prune to
one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.sources.tables import read_table

AIRPORT = "__airport"

#: Tables staged by airport; the others are read as they are.
STAGED = ("flight_summary", "runway_detections", "flight_messages", "datis_messages", "tbfm_messages",
          "tfm_track_messages", "position_reports", "runway_model_inputs")


def _by_flight(df: DataFrame, flights: DataFrame) -> DataFrame:
    return df.join(flights, "gufi", "inner")


def stage_by_airport(spark: SparkSession, data_dir: str, out_dir: str, airports: list[str]) -> str:
    """Write the staged copies below ``out_dir`` and return it."""
    settings = read_table(spark, data_dir, "airport_settings").where(F.col("airport_icao").isin(airports))
    summary = read_table(spark, data_dir, "flight_summary").where(
        F.col("arrival_aerodrome_icao_name").isin(airports))
    messages = read_table(spark, data_dir, "flight_messages").where(
        F.col("arrival_aerodrome_icao_name").isin(airports))
    summary_flights = summary.select("gufi", F.col("arrival_aerodrome_icao_name").alias(AIRPORT)).distinct()
    landing_flights = (messages.where((F.col("last_update_source") == "SMES")
                                      & F.col("arrival_runway_actual_time").isNotNull())
                       .select("gufi", F.col("arrival_aerodrome_icao_name").alias(AIRPORT)).distinct())
    iata = settings.select(F.col("airport_iata").alias("arrival_aerodrome_iata_name"),
                           F.col("airport_icao").alias(AIRPORT))
    staged = {
        "flight_summary": summary.withColumn(AIRPORT, F.col("arrival_aerodrome_icao_name")),
        "flight_messages": messages.withColumn(AIRPORT, F.col("arrival_aerodrome_icao_name")),
        "datis_messages": read_table(spark, data_dir, "datis_messages").where(F.col("airport_id").isin(airports))
        .withColumn(AIRPORT, F.col("airport_id")),
        # one row per configured airport: a fixed, small table
        "runway_detections": read_table(spark, data_dir, "runway_detections").join(
            F.broadcast(iata), "arrival_aerodrome_iata_name", "inner"),
        "tbfm_messages": _by_flight(read_table(spark, data_dir, "tbfm_messages"), summary_flights),
        "tfm_track_messages": _by_flight(read_table(spark, data_dir, "tfm_track_messages"), summary_flights),
        "runway_model_inputs": _by_flight(read_table(spark, data_dir, "runway_model_inputs"), summary_flights),
        "position_reports": _by_flight(read_table(spark, data_dir, "position_reports"), landing_flights),
    }
    for name, df in staged.items():
        df.write.mode("errorifexists").partitionBy(AIRPORT).parquet(f"{out_dir}/{name}")
    return out_dir


def read_staged(spark: SparkSession, staged_dir: str, name: str, airport: str) -> DataFrame:
    """One airport's rows of a staged table (partition pruning), without the airport column."""
    from touchdown.sources.schemas import SOURCE_SCHEMAS

    df = spark.read.parquet(f"{staged_dir}/{name}").where(F.col(AIRPORT) == airport)
    return df.select(*SOURCE_SCHEMAS[name].fieldNames())
