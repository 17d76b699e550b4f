"""Physical plans: no row-at-a-time Python, no cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import pytest

from touchdown.jobs.context import Context


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ctx(spark, sf001):
    return Context(spark, sf001)


@pytest.mark.parametrize("stage", ["flights", "best_log", "ticks", "model_frame", "landing_x"])
def test_core_plans_stay_in_the_jvm(ctx, stage):
    plan = physical(getattr(ctx, stage))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{stage} plan contains {bad}"


def test_range_filters_reach_the_scan(ctx):
    plan = physical(ctx.summary_x)
    assert "PushedFilters" in plan and "arrival_runway_actual_time" in plan.split("PushedFilters")[1][:600]


def test_landing_position_scan_reads_only_needed_columns(spark, ctx):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = physical(ctx.landing_x.select("*"))
    scans = [line for line in plan.splitlines() if "position_reports" in line and "ReadSchema" in line]
    assert scans, plan
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "position_speed" in schema and "route_text" not in schema


def test_windows_are_partitioned(ctx):
    plan = physical(ctx.ticks)
    for line in plan.splitlines():
        if "Window [" in line:
            assert "__asof_bucket" in line or "gufi" in line, line


def test_landing_band_join_keys_on_time_bucket(ctx):
    plan = physical(ctx.landing_x.select("*"))
    joins = [line for line in plan.splitlines() if "Join" in line and "gufi" in line and "Inner" in line]
    assert joins, plan
    assert all("bucket" in line for line in joins), joins


def test_asof_windows_partition_by_key_and_bucket(ctx):
    plan = physical(ctx.tbfm_at_tick.select("*"))
    windows = [line for line in plan.splitlines() if "Window [" in line and "__asof_val" in line]
    assert windows and all("__asof_bucket" in line for line in windows), windows
