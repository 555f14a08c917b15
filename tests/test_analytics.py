"""Analyses over stored observations against brute-force pandas versions."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import brute
from skytrace.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def obs(folder):
    return pd.DataFrame(brute.observations(folder))


def _max_str(values: pd.Series):
    present = [v for v in values if isinstance(v, str)]
    return max(present) if present else None


def _spark_rows(sdf) -> list[tuple]:
    return sorted(tuple(r) for r in sdf.collect())


def test_highest_aircraft(spark, folder, obs):
    tracked = obs[obs.hex.notna()]
    per = tracked.groupby("hex").agg(max_alt=("altitude", "max"), t=("t", _max_str)).reset_index()
    per = per[per.max_alt.notna()].sort_values(["max_alt", "hex"], ascending=[False, True]).head(10)
    want = [(i + 1, r.hex, r.max_alt, None if pd.isna(r.t) else r.t)
            for i, r in enumerate(per.itertuples())]
    got = [tuple(r) for r in jobs.highest_aircraft(spark, folder).orderBy("rank").collect()]
    assert got == want
    types = jobs.highest_aircraft_types(spark, folder).collect()
    assert sum(r.n_aircraft for r in types) == len(want)


def test_highest_aircraft_per_day(spark, folder, obs):
    tracked = obs[obs.hex.notna()]
    per = tracked.groupby(["day", "hex"]).agg(max_alt=("altitude", "max"),
                                               t=("t", _max_str)).reset_index()
    per = per[per.max_alt.notna()].sort_values(["day", "max_alt", "hex"], ascending=[True, False, True])
    per["rank"] = per.groupby("day").cumcount() + 1
    per = per[per["rank"] <= 10]
    want = sorted((r.day, r.rank, r.hex, r.max_alt, None if pd.isna(r.t) else r.t)
                  for r in per.itertuples())
    assert _spark_rows(jobs.highest_aircraft_per_day(spark, folder)) == want


def test_category_distribution_laws(spark, folder, obs):
    n_hex = obs.hex.dropna().nunique()
    by_aircraft = jobs.category_distribution(spark, folder).collect()
    assert sum(r.n for r in by_aircraft) == n_hex
    cats = obs[obs.hex.notna()].groupby("hex").category.agg(_max_str).fillna("unknown")
    assert {r.category: r.n for r in by_aircraft} == cats.value_counts().to_dict()
    by_row = jobs.category_distribution_by_observation(spark, folder).collect()
    assert sum(r.n for r in by_row) == len(obs)


def test_unique_and_new_aircraft_per_day(spark, folder, obs):
    want = obs[obs.hex.notna()].groupby("day").hex.nunique().to_dict()
    got = {r.day: r.n_aircraft for r in jobs.unique_aircraft_per_day(spark, folder).collect()}
    assert got == want
    new = {r.day: r.n_new + r.n_returning for r in jobs.new_aircraft_per_day(spark, folder).collect()}
    assert new == want
    approx = {r.day: r.n_aircraft_approx
              for r in jobs.approx_unique_aircraft_per_day(spark, folder).collect()}
    assert all(abs(approx[d] - n) <= 0.02 * n for d, n in want.items())


def test_hourly_traffic_peak(spark, folder, obs):
    t = obs[obs.hex.notna()].copy()
    t["hour_start"] = t.snapshot_ts.dt.floor("h")
    per = t.groupby(["feed_id", "day", "hour_start"]).hex.nunique().reset_index(name="n")
    per = per.sort_values(["feed_id", "day", "n", "hour_start"], ascending=[True, True, False, True])
    best = per.groupby(["feed_id", "day"]).head(1)
    want = sorted((r.feed_id, r.day, r.hour_start.to_pydatetime(), r.n) for r in best.itertuples())
    assert _spark_rows(jobs.hourly_traffic_peak(spark, folder)) == want


def test_aircraft_daily_summary_feeds_and_callsigns(spark, folder, obs):
    got = {(r.day, r.hex): r for r in jobs.aircraft_daily_summary(spark, folder).collect()}
    t = obs[obs.hex.notna()]
    assert len(got) == len(t.groupby(["day", "hex"]))
    for (day, hx), g in list(t.groupby(["day", "hex"]))[:200]:
        r = got[(day, hx)]
        assert r.n_observations == len(g)
        assert r.feeds == sorted(g.feed_id.unique().tolist())
        calls = sorted({c.strip() for c in g.flight.dropna() if c.strip()})
        assert r.callsigns == calls
        assert r.n_ground == int((g.alt_baro == "ground").sum())


def test_approx_quantiles_within_rank_error(spark, folder, obs):
    rows = jobs.approx_altitude_quantiles(spark, folder).collect()
    for r in rows:
        alts = sorted(obs[(obs.feed_id == r.feed_id) & obs.altitude.notna()].altitude)
        n = len(alts)
        assert r.n == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(alts) if a == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_flight_segments(spark, folder, obs):
    t = obs[obs.hex.notna()]
    want = []
    for hx, g in t.groupby("hex"):
        times = sorted(g.snapshot_ts.unique())
        start = prev = times[0]
        bounds = []
        for ts in times[1:]:
            if (ts - prev).total_seconds() > 900:
                bounds.append((start, prev))
                start = ts
            prev = ts
        bounds.append((start, prev))
        for s, e in bounds:
            seg = g[(g.snapshot_ts >= s) & (g.snapshot_ts <= e)]
            mx = seg.altitude.max()
            want.append((hx, pd.Timestamp(s).to_pydatetime(), pd.Timestamp(e).to_pydatetime(),
                         len(seg), seg.feed_id.nunique(), None if pd.isna(mx) else mx))
    assert _spark_rows(jobs.flight_segments(spark, folder)) == sorted(want)


def test_cross_feed_overlap(spark, folder, obs):
    t = obs[obs.hex.notna()].copy()
    t["minute"] = t.snapshot_ts.dt.floor("min")
    seen = t[["feed_id", "hex", "minute"]].drop_duplicates()
    pairs = seen.merge(seen, on=["hex", "minute"])
    pairs = pairs[pairs.feed_id_x < pairs.feed_id_y]
    agg = pairs.groupby(["feed_id_x", "feed_id_y"]).agg(
        m=("minute", "size"), a=("hex", "nunique")).reset_index()
    want = sorted((r.feed_id_x, r.feed_id_y, r.m, r.a) for r in agg.itertuples())
    assert _spark_rows(jobs.cross_feed_overlap(spark, folder)) == want
    comps = jobs.feed_connectivity_components(spark, folder).collect()
    assert len(comps) == 4


def test_cross_feed_dedup_law(spark, folder, obs):
    rows = jobs.cross_feed_dedup(spark, folder)
    assert rows.agg({"n_rows": "sum"}).first()[0] == int(obs.hex.notna().sum())


def test_traffic_rollup_total(spark, folder, obs):
    rows = jobs.traffic_rollup(spark, folder).collect()
    total = [r for r in rows if r.level == "total"]
    assert len(total) == 1 and total[0].n_observations == len(obs)
    assert total[0].n_aircraft == obs.hex.dropna().nunique()
    days = {r.day: r.n_observations for r in rows if r.level == "day"}
    assert days == obs.groupby("day").size().to_dict()
