"""Physical plan shapes: pruned scans, top-k without a global sort, no Python in analyses."""

from __future__ import annotations

import contextlib
import io

import pytest

from skytrace.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_flagship_prunes_and_uses_top_k(spark, folder):
    df = jobs.highest_aircraft(spark, folder)
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<hex:string,t:string,altitude:double>" in plan
    assert "IsNotNull(hex)" in plan


@pytest.mark.parametrize("name", [
    "unique_aircraft_per_day", "category_distribution", "highest_aircraft_per_day",
    "aircraft_daily_summary", "flight_segments", "proximity_pairs", "cross_feed_overlap",
    "traffic_rollup", "aircraft_enriched", "snapshot_gaps", "fetch_outcomes",
])
def test_analyses_stay_in_the_jvm(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    plan = _plan(jobs.highest_aircraft_per_category(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan
