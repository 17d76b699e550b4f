"""What a run's stages read and store beside their results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchdown.jobs.context import Context
from touchdown.ml.models import forest
from touchdown.plans import flights as FL


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    return Context(spark, sf001)


def test_tick_keys_need_no_estimates(ctx):
    keys = ctx.tick_keys
    assert "best_log" not in ctx.__dict__
    frame = FL.keys_of(ctx.ticks)
    assert keys.count() == frame.count() > 0 and keys.exceptAll(frame).isEmpty()


def test_runway_inputs_are_those_of_the_run(ctx):
    flights = {r.gufi for r in ctx.flights.select("gufi").collect()}
    everything = ctx.t.runway_model_inputs
    own = ctx.runway_inputs_x
    assert {r.gufi for r in own.select("gufi").distinct().collect()} <= flights
    assert own.count() == everything.where(F.col("gufi").isin(*flights)).count() < everything.count()


def test_forests_remember_nodes_between_levels():
    assert forest().getCacheNodeIds()
