"""The input specification: per model input, its role, imputation, encoding and transform.

The specification is data; :mod:`touchdown.ml.features` compiles it into
Column expressions and MLlib stages.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Duration:
    """A feature ``end - start`` in fractional seconds."""

    start: str
    end: str
    name: str


@dataclass(frozen=True)
class InputSpec:
    """One model input.

    ``core`` inputs must be present for a prediction.  ``fill_value`` or
    ``impute_from`` fill missing values; ``encoder`` is ``onehot_learned``
    (categories from training rows), ``onehot_runways`` (the airport's
    runway list) or ``aircraft_class`` (through the class lookup).
    ``include_runways`` maps values outside the runway list to the fill value.
    """

    name: str
    dtype: str
    core: bool = False
    fill_value: str | None = None
    impute_from: str | None = None
    encoder: str | None = None
    duration: Duration | None = None
    include_runways: bool = False
    drop_before_model: bool = False


@dataclass(frozen=True)
class TargetSpec:
    name: str = "seconds_to_arrival_runway_actual_time_via_surveillance"
    min: float = -60.0
    max: float = 36000.0


#: The shipped specification: eight times (all dropped before the model,
#: six feeding duration features) and six strings.
DEFAULT_INPUTS: tuple[InputSpec, ...] = (
    InputSpec("timestamp", "timestamp", core=True, drop_before_model=True),
    InputSpec("arrival_runway_best_time", "timestamp", core=True, drop_before_model=True,
              duration=Duration("timestamp", "arrival_runway_best_time", "seconds_to_arrival_runway_best_time")),
    InputSpec("departure_runway_actual_time", "timestamp", impute_from="time_first_tracked", drop_before_model=True,
              duration=Duration("departure_runway_actual_time", "timestamp",
                                "seconds_since_departure_runway_actual_time")),
    InputSpec("departure_stand_actual_time", "timestamp", impute_from="departure_runway_actual_time",
              drop_before_model=True),
    InputSpec("departure_stand_initial_time", "timestamp", impute_from="departure_stand_actual_time",
              drop_before_model=True,
              duration=Duration("departure_stand_initial_time", "departure_stand_actual_time",
                                "seconds_departure_stand_late")),
    InputSpec("departure_runway_scheduled_time", "timestamp", impute_from="departure_runway_actual_time",
              drop_before_model=True,
              duration=Duration("departure_runway_scheduled_time", "departure_runway_actual_time",
                                "seconds_departure_runway_late")),
    InputSpec("time_first_tracked", "timestamp", core=True, drop_before_model=True,
              duration=Duration("time_first_tracked", "timestamp", "seconds_since_time_first_tracked")),
    InputSpec("arrival_runway_scheduled_time", "timestamp", impute_from="arrival_runway_best_time",
              drop_before_model=True,
              duration=Duration("arrival_runway_scheduled_time", "arrival_runway_best_time",
                                "seconds_arrival_runway_late")),
    InputSpec("arrival_stream_class_tbfm", "string", fill_value="UNKN", encoder="onehot_learned"),
    InputSpec("arrival_meter_fix_tbfm", "string", fill_value="UNKN", encoder="onehot_learned"),
    InputSpec("arrival_runway_tbfm", "string", fill_value="UNKN", encoder="onehot_runways", include_runways=True),
    InputSpec("predicted_arrival_runway", "string", fill_value="UNKN", encoder="onehot_runways",
              include_runways=True),
    InputSpec("major_carrier", "string", fill_value="UNKN", encoder="onehot_learned"),
    InputSpec("aircraft_type", "string", fill_value="UNKN", encoder="aircraft_class"),
)

DEFAULT_TARGET = TargetSpec()


def core_inputs(spec=DEFAULT_INPUTS) -> list[str]:
    return [i.name for i in spec if i.core]


def string_inputs(spec=DEFAULT_INPUTS) -> list[str]:
    return [i.name for i in spec if i.dtype == "string"]


def durations(spec=DEFAULT_INPUTS) -> list[Duration]:
    return [i.duration for i in spec if i.duration is not None]
