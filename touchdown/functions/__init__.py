"""Column-level building blocks: time arithmetic, hashing, geometry."""
from touchdown.functions.hashing import uniform_hash
from touchdown.functions.time import (
    add_seconds,
    epoch_micros,
    operational_date,
    seconds_between,
)

__all__ = [
    "add_seconds",
    "epoch_micros",
    "operational_date",
    "seconds_between",
    "uniform_hash",
]
