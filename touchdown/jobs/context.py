"""Shared state of one job: tables, parameters and the lazily built stages."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.ml import runway as RW
from touchdown.ml.models import ResidualModel
from touchdown.plans import extract as X
from touchdown.plans import flights as FL
from touchdown.plans.config import Airport, RunConfig, airport_settings
from touchdown.session import configure, run_dir
from touchdown.sources.extracts import read_extract, write_extract
from touchdown.sources.tables import Tables
from touchdown.sources.versions import VersionedStore


class Context:
    """Tables and stages for one airport and date range.

    Stages are built once per context.  Those that several later stages read
    (the first-tracked times, the estimate and metering feeds, the flight
    table and the estimate log) are checkpointed to the shared folder when
    first used, so later plans read them instead of recomputing them in
    every branch, and a lost executor does not send the job back to the
    source scans.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: RunConfig | None = None,
                 staged_dir: str | None = None):
        self.spark = configure(spark)
        # Lets small stages be stored in few partitions, which saves hundreds of tiny tasks and files each.
        spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
        self.data_dir = data_dir
        self.cfg = cfg or RunConfig()
        self.t = Tables(spark, data_dir, staged_dir, self.cfg.airport if staged_dir else None)
        self._out: str | None = None

    # -- storage -------------------------------------------------------
    @property
    def out_dir(self) -> str:
        if self._out is None:
            self._out = run_dir(self.spark, "run")
        return self._out

    @cached_property
    def models(self) -> VersionedStore:
        """Fitted models by airport and name; jobs with the same run id share them."""
        return VersionedStore(self.spark, run_dir(self.spark, "models", self.cfg.run_id))

    def store_model(self, model: ResidualModel) -> None:
        """Make ``model`` the airport's current model of its name."""
        part = f"{self.cfg.airport}-{model.name}"
        folder = self.models.new_version(part)
        model.save(folder)
        self.models.commit(part, folder)

    def load_model(self, name: str) -> ResidualModel | None:
        """The airport's current model of that name, or None."""
        folder = self.models.current(f"{self.cfg.airport}-{name}")
        return ResidualModel.load(self.spark, folder) if folder else None

    def store(self, name: str, df: DataFrame, version: str | None = None) -> DataFrame:
        """Write ``df`` as the named extract for this airport and range and read it back."""
        path = write_extract(df, self.out_dir, name, self.cfg.airport, self.cfg.start, self.cfg.end, version)
        return read_extract(self.spark, path)

    def persist(self, df: DataFrame) -> DataFrame:
        """Cut lineage with a reliable checkpoint in the shared folder.

        The frame is cached while the checkpoint is written, so the plan runs
        once rather than once to count and once to write.
        """
        from pyspark import StorageLevel

        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out

    # -- settings ------------------------------------------------------
    @cached_property
    def airport(self) -> Airport:
        return airport_settings(self.t.airport_settings, self.cfg.airport)

    # -- extracts ------------------------------------------------------
    @cached_property
    def summary_x(self) -> DataFrame:
        return X.flight_summary(self.t.flight_summary, self.cfg)

    @cached_property
    def truth_x(self) -> DataFrame:
        return X.runway_truth(self.t.runway_detections, self.airport, self.cfg)

    @cached_property
    def first_tracked_x(self) -> DataFrame:
        return self.persist(X.first_tracked(self.t.flight_messages, self.cfg))

    @cached_property
    def landing_x(self) -> DataFrame:
        return X.landing_position(self.t.flight_messages, self.t.position_reports, self.cfg)

    @cached_property
    def tfms_x(self) -> DataFrame:
        return self.persist(X.tfms_eta_updates(self.t.flight_messages, self.cfg))

    @cached_property
    def tbfm_x(self) -> DataFrame:
        return self.persist(X.tbfm_updates(self.t.tbfm_messages, self.t.flight_summary, self.cfg))

    @cached_property
    def track_x(self) -> DataFrame:
        return X.track_updates(self.t.tfm_track_messages, self.t.flight_summary, self.cfg)

    @cached_property
    def configs_x(self) -> DataFrame:
        return X.airport_configs(self.t.datis_messages, self.cfg)

    @cached_property
    def routes_x(self) -> DataFrame:
        return X.route_updates(self.t.flight_messages, self.cfg)

    @cached_property
    def runway_inputs_x(self) -> DataFrame:
        """Runway-model inputs of this run's flights only, so that no other flight's rows are sorted."""
        return self.t.runway_model_inputs.join(self.flights.select("gufi"), "gufi", "left_semi")

    # -- engineered stages ----------------------------------------------
    @cached_property
    def flight_stages(self) -> FL.FlightTableStages:
        return FL.build_flight_stages(self.summary_x, self.truth_x, self.first_tracked_x, self.landing_x,
                                      self.airport, self.cfg)

    @cached_property
    def flights(self) -> DataFrame:
        return self.persist(self.flight_stages.flights)

    @cached_property
    def best_log(self) -> DataFrame:
        return self.persist(FL.best_estimate_log(self.tfms_x, self.tbfm_x, self.first_tracked_x, self.cfg))

    @cached_property
    def ticks_wide(self) -> DataFrame:
        return FL.tick_frame(self.flights, self.best_log, self.cfg, extra=FL.MODEL_FLIGHT_COLUMNS)

    @cached_property
    def ticks(self) -> DataFrame:
        return self.ticks_wide.select(*FL.TICK_COLUMNS)

    @cached_property
    def model_frame(self) -> DataFrame:
        return FL.model_frame(self.ticks_wide, self.tbfm_x, self.cfg)

    @cached_property
    def class_map(self) -> DataFrame:
        from touchdown.sources.tables import read_with_row_order

        return FL.class_map(read_with_row_order(self.spark, self.data_dir, "aircraft_classes"))

    @cached_property
    def runway_rows(self) -> DataFrame:
        """Runway-model inputs of the clean flights whose runway is known, with the flight's group."""
        labelled = self.t.runway_model_inputs.where(F.col(RW.ACTUAL).isNotNull())
        return labelled.join(self.flights.select("gufi", "group"), "gufi")

    @cached_property
    def runway_model(self):
        """The airport's stored runway model; without one, it is fitted on the training days and stored first."""
        if self.models.current(f"{self.cfg.airport}-arrival_runway") is None:
            model = RW.fit_runway_model(self.runway_rows.where(F.col("group") == "train"))
            if model is None:
                return None
            RW.store_runway_model(self.models, self.cfg.airport, model)
        return RW.load_runway_model(self.models, self.cfg.airport)

    @cached_property
    def snapshots(self) -> DataFrame:
        """The snapshot table, with the runway model's prediction at each tick."""
        ticks = FL.snapshot_table(self.flights, self.best_log, self.tbfm_x, self.track_x, self.runway_inputs_x, self.cfg)
        return self.with_predicted_runway(ticks)

    def with_predicted_runway(self, ticks: DataFrame) -> DataFrame:
        """Ticks joined with runway-model inputs (``_arr_rwy``), and what the model makes of these; null without inputs."""
        own = F.struct(*[F.col(c) for c in ticks.columns if c != RW.PREDICTED]).alias("tick")
        rows = ticks.select(own, *[F.col(f"{c}_arr_rwy").alias(c) for c in RW.INPUTS])
        found = RW.predict_runway(rows, self.runway_model, self.airport.known_runways)
        told = F.when(F.col("tick.timestamp_arr_rwy").isNotNull(), F.col(RW.PREDICTED))
        return found.select("tick.*", told.alias(RW.PREDICTED))

    @cached_property
    def tick_keys(self) -> DataFrame:
        """Flight and time of every tick; needs no estimates."""
        return FL.keys_of(FL.tracked_ticks(self.flights, self.cfg))

    @cached_property
    def tbfm_at_tick(self) -> DataFrame:
        return FL.tbfm_state(self.tick_keys, self.tbfm_x, self.cfg)
