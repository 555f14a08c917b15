"""More analyses against brute-force pandas versions of their definitions."""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd
import pytest

import brute
from skytrace.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def obs(folder):
    return pd.DataFrame(brute.observations(folder))


@pytest.fixture(scope="module")
def cat(folder):
    return brute.catalog(brute.read_rows(folder, "snapshot_files"))


@pytest.fixture(scope="module")
def feeds(folder):
    return pd.DataFrame(brute.read_rows(folder, "feeds")).set_index("feed_id")


def _py(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return (a is None and b is None) or (a is not None and b is not None
                                             and abs(a - b) <= 1e-6 * max(1.0, abs(b)))
    return a == b


def _assert_rows(got: dict, want: dict):
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert all(_close(x, y) for x, y in zip(g, w)), (k, g, w)


def test_unique_per_feed_day_and_heavy_hitters(spark, folder, obs):
    want = {(f, d): (g.hex.dropna().nunique(), len(g)) for (f, d), g in obs.groupby(["feed_id", "day"])}
    got = {(r.feed_id, r.day): (r.n_aircraft, r.n_observations)
           for r in jobs.unique_aircraft_per_feed_day(spark, folder).collect()}
    assert got == want
    t = obs[obs.hex.notna()]
    per = t.groupby("hex").agg(n=("hex", "size"), f=("feed_id", "nunique")).reset_index()
    per = per.sort_values(["n", "hex"], ascending=[False, True]).head(20)
    want_hh = [(i + 1, r.hex, r.n, r.f) for i, r in enumerate(per.itertuples())]
    got_hh = [tuple(r) for r in jobs.heavy_hitter_aircraft(spark, folder).orderBy("rank").collect()]
    assert got_hh == want_hh


def test_type_and_category_rankings(spark, folder, obs):
    t = obs[obs.hex.notna()]
    types = t.groupby("hex").t.agg(lambda s: max([v for v in s if isinstance(v, str)], default=None))
    want = types.value_counts(dropna=False).to_dict()
    want = {(None if isinstance(k, float) else k): v for k, v in want.items()}
    got = {r.t: r.n_aircraft for r in jobs.type_distribution(spark, folder).collect()}
    assert got == want
    per = t.groupby("hex").agg(
        category=("category", lambda s: max([v for v in s if isinstance(v, str)], default="unknown")),
        max_alt=("altitude", "max")).reset_index()
    per = per[per.max_alt.notna()].sort_values(["category", "max_alt", "hex"],
                                               ascending=[True, False, True])
    per["rank"] = per.groupby("category").cumcount() + 1
    want_top = {(r.category, r.rank): (r.hex, r.max_alt) for r in per[per["rank"] <= 3].itertuples()}
    got_top = {(r.category, r.rank): (r.hex, r.max_alt)
               for r in jobs.highest_aircraft_per_category(spark, folder).collect()}
    assert got_top == want_top


def test_altitude_bands_ground_share_and_grid(spark, folder, obs):
    a = obs[obs.altitude.notna()].copy()
    a["band"] = (a.altitude // 1000 * 1000).astype(int)
    want = {(d, b): (len(g), g.hex.dropna().nunique()) for (d, b), g in a.groupby(["day", "band"])}
    got = {(r.day, r.band_ft): (r.n_observations, r.n_aircraft)
           for r in jobs.altitude_band_histogram(spark, folder).collect()}
    assert got == want
    o = obs.copy()
    o["hour"] = o.snapshot_ts.dt.floor("h")
    want_g = {h.to_pydatetime(): (len(g), int((g.alt_baro == "ground").sum()))
              for h, g in o.groupby("hour")}
    got_g = {r.hour_start: (r.n_observations, r.n_ground)
             for r in jobs.ground_share_per_hour(spark, folder).collect()}
    assert got_g == want_g
    p = o[o.lat.notna() & o.lon.notna()].copy()
    p["la"], p["lo"] = p.lat.apply(math.floor), p.lon.apply(math.floor)
    want_d = {(h.to_pydatetime(), la, lo): (len(g), g.hex.dropna().nunique())
              for (h, la, lo), g in p.groupby(["hour", "la", "lo"])}
    got_d = {(r.hour_start, r.lat_cell, r.lon_cell): (r.n_observations, r.n_aircraft)
             for r in jobs.grid_density_hourly(spark, folder).collect()}
    assert got_d == want_d


def test_callsign_queries(spark, folder, obs):
    t = obs[obs.hex.notna()].copy()
    t["call"] = t.flight.apply(lambda f: f.strip() if isinstance(f, str) and f.strip() else None)
    want = {}
    for (d, hx), g in t.groupby(["day", "hex"]):
        calls = sorted(set(g.call.dropna()))
        if len(calls) >= 2:
            want[(d, hx)] = (len(calls), calls)
    got = {(r.day, r.hex): (r.n_callsigns, r.callsigns)
           for r in jobs.callsign_changes(spark, folder).collect()}
    assert got == want
    t["prefix"] = t.call.apply(
        lambda c: c[:3] if isinstance(c, str) and re.match(r"^[A-Z]{3}[0-9]", c) else None)
    p = t[t.prefix.notna()]
    want_p = {(d, pre): (g.hex.nunique(), g.call.nunique(), len(g))
              for (d, pre), g in p.groupby(["day", "prefix"])}
    got_p = {(r.day, r.prefix): (r.n_aircraft, r.n_callsigns, r.n_observations)
             for r in jobs.callsign_prefix_activity(spark, folder).collect()}
    assert got_p == want_p


def test_climb_descent_and_disagreement(spark, folder, obs):
    t = obs[obs.hex.notna() & obs.baro_rate.notna()]
    want = {}
    for d, g in t.groupby("day"):
        climb = g.sort_values(["baro_rate", "hex", "snapshot_ts", "feed_id"],
                              ascending=[False, True, True, True]).iloc[0]
        desc = g.sort_values(["baro_rate", "hex", "snapshot_ts", "feed_id"]).iloc[0]
        for kind, r in (("climb", climb), ("descent", desc)):
            want[(d, kind)] = (r.hex, r.feed_id, _py(r.snapshot_ts), int(r.baro_rate),
                               _py(r.altitude))
    got = {(r.day, r.kind): tuple(r)[2:] for r in jobs.climb_descent_extremes(spark, folder).collect()}
    _assert_rows(got, want)
    a = obs[obs.altitude.notna() & obs.alt_geom.notna()].copy()
    a["diff"] = a.alt_geom - a.altitude
    want_a = {f: (len(g), g["diff"].mean(), g["diff"].abs().max(), int((g["diff"].abs() > 1000).sum()))
              for f, g in a.groupby("feed_id")}
    got_a = {r.feed_id: tuple(r)[1:] for r in jobs.altitude_disagreement(spark, folder).collect()}
    _assert_rows(got_a, want_a)


def test_hex_violations_and_new_aircraft(spark, folder, obs):
    t = obs[obs.hex.notna()]
    bad = t[~t.hex.str.fullmatch(r"[0-9a-f]{6}")]
    want = {hx: (len(g), "non_address" if re.fullmatch(r"~[0-9a-f]{6}", hx) else "malformed")
            for hx, g in bad.groupby("hex")}
    got = {r.hex: (r.n_observations, r.reason) for r in jobs.hex_format_violations(spark, folder).collect()}
    assert got == want
    first = t.groupby("hex").day.min()
    want_n = {}
    for d, g in t.groupby("day"):
        hexes = set(g.hex)
        new = sum(1 for h in hexes if first[h] == d)
        want_n[d] = (new, len(hexes) - new)
    got_n = {r.day: (r.n_new, r.n_returning) for r in jobs.new_aircraft_per_day(spark, folder).collect()}
    assert got_n == want_n


def test_cross_feed_dedup_choice(spark, folder, obs):
    t = obs[obs.hex.notna()].copy()
    t["k_seen"] = t.seen.isna()
    t["k_rssi"] = t.rssi.isna()
    t["k_alt"] = t.altitude.isna()
    t["k_lat"] = t.lat.isna()
    t["k_lon"] = t.lon.isna()
    t["neg_rssi"] = -t.rssi
    t["neg_alt"] = -t.altitude
    order = ["hex", "snapshot_ts", "k_seen", "seen", "k_rssi", "neg_rssi", "feed_id",
             "k_alt", "neg_alt", "k_lat", "lat", "k_lon", "lon"]
    best = t.sort_values(order).groupby(["hex", "snapshot_ts"]).head(1).set_index(["hex", "snapshot_ts"])
    counts = t.groupby(["hex", "snapshot_ts"]).agg(n=("hex", "size"), f=("feed_id", "nunique"))
    got = {(r.hex, r.snapshot_ts): tuple(r)[2:] for r in jobs.cross_feed_dedup(spark, folder).collect()}
    want = {}
    for (hx, ts), r in best.iterrows():
        c = counts.loc[(hx, ts)]
        want[(hx, ts.to_pydatetime())] = (int(c.n), int(c.f), int(r.feed_id), _py(r.seen),
                                          _py(r.rssi), _py(r.altitude), _py(r.lat), _py(r.lon))
    _assert_rows(got, want)


def test_snapshot_tables_against_catalog(spark, folder, cat):
    snaps = brute.snapshots(cat)
    hours: dict = {}
    for (f, ts), c in snaps.items():
        h = hours.setdefault((f, pd.Timestamp(ts).floor("h").to_pydatetime()), [0, 0, set()])
        elems = c["body"].get("aircraft") or []
        h[0] += 1
        h[1] += len(elems)
        h[2].update(e["hex"] for e in elems if e.get("hex") is not None)
    want = {k: (v[0], v[1], len(v[2])) for k, v in hours.items()}
    got = {(r.feed_id, r.hour_start): (r.n_snapshots, r.n_observations, r.n_aircraft)
           for r in jobs.observations_per_hour(spark, folder).collect()}
    assert got == want
    lags: dict = {}
    for (f, ts), c in snaps.items():
        now = c["body"].get("now")
        if now is not None:
            lags.setdefault(f, []).append((ts - dt.datetime(1970, 1, 1)).total_seconds() - now)
    want_l = {f: (len(v), sum(v) / len(v), min(v), max(v), sum(1 for x in v if x > 30))
              for f, v in lags.items()}
    got_l = {r.feed_id: tuple(r)[1:] for r in jobs.snapshot_lag(spark, folder).collect()}
    _assert_rows(got_l, want_l)


def test_downsample_minutely(spark, folder, cat, obs):
    snaps = brute.snapshots(cat)
    chosen: dict = {}
    for (f, ts) in snaps:
        m = ts.replace(second=0, microsecond=0)
        if (f, m) not in chosen or ts < chosen[(f, m)]:
            chosen[(f, m)] = ts
    keep = {(f, ts) for (f, _), ts in chosen.items()}
    want = obs[[(f, ts.to_pydatetime()) in keep for f, ts in zip(obs.feed_id, obs.snapshot_ts)]]
    got = jobs.downsample_minutely(spark, folder)
    assert got.count() == len(want)
    per = got.groupBy("feed_id", "snapshot_ts").count().collect()
    assert {(r.feed_id, r.snapshot_ts) for r in per} <= keep


def test_ingest_audit_exact(spark, folder, cat, feeds):
    rows = brute.read_rows(folder, "snapshot_files")
    files: dict = {}
    for r in rows:
        ts = brute.name_time(r["file_name"])
        if ts is not None:
            files.setdefault((r["feed_id"], ts.date()), set()).add(r["path"])
    snaps = brute.snapshots(cat)
    per_snap: dict = {}
    for (f, ts), c in snaps.items():
        v = per_snap.setdefault((f, ts.date()), [0, 0])
        v[0] += 1
        v[1] += len(c["body"].get("aircraft") or [])
    got = {(r.feed_id, r.day): tuple(r)[2:] for r in jobs.ingest_audit(spark, folder).collect()}
    for (f, d), v in got.items():
        step = int(feeds.loc[f].step_s)
        assert v[0] == math.ceil(86400 / step)
        assert v[1] == len(files.get((f, d), set()))
        assert (v[2], v[3]) == tuple(per_snap.get((f, d), [0, 0]))
        assert v[4] == v[3]
    assert len(got) == len(feeds) * 2


def test_compression_ratio_json_bytes(spark, folder):
    rows = brute.read_rows(folder, "snapshot_files")
    sizes = {r["path"]: r["length"] for r in rows if r["file_name"].endswith(".json")}
    row = jobs.compression_ratio(spark, folder).first()
    assert row.json_bytes == sum(sizes.values())
    assert row.parquet_bytes > 0 and row.ratio == pytest.approx(row.json_bytes / row.parquet_bytes)


def _saved_fields(cat) -> set[str]:
    days = sorted(c["snapshot_ts"].date() for c in cat.values() if c["reason"] is None)
    return {k.split(".", 1)[1] for k in brute.schema_fields(cat, days[0]) if k.startswith("aircraft.")}


def test_schema_drift_and_read_with_schema(spark, folder, cat):
    kept = _saved_fields(cat)
    snaps = brute.snapshots(cat)
    want: dict = {}
    for (f, ts), c in snaps.items():
        for e in c["body"].get("aircraft") or []:
            for key in e:
                w = want.setdefault(key, [ts, ts, 0])
                w[0], w[1], w[2] = min(w[0], ts), max(w[1], ts), w[2] + 1
    got = {r.field: (r.first_seen, r.last_seen, r.n_elements, r.in_saved_schema)
           for r in jobs.schema_drift_fields(spark, folder).collect()}
    assert got == {k: (v[0], v[1], v[2], k in kept) for k, v in want.items()}
    want_r = {}
    for p, c in cat.items():
        if c["reason"] is not None:
            continue
        body = c["body"]
        arr = body.get("aircraft") if "aircraft" in body else None
        keys = sorted({k for e in (arr or []) for k in e} - kept)
        want_r[p] = (None if arr is None else len(arr), keys)
    got_r = {r.path: (r.n_aircraft, r.dropped_fields)
             for r in jobs.read_snapshots_with_schema(spark, folder).collect()}
    assert got_r == want_r


def test_gaps_and_coverage_exact(spark, folder, cat, feeds):
    snaps = brute.snapshots(cat)
    have = set(snaps)
    days = sorted({c["snapshot_ts"].date() for c in cat.values() if c["snapshot_ts"] is not None})
    span = [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    want_gaps, want_cov = set(), {}
    for f, feed in feeds.iterrows():
        grid = [dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=k * int(feed.step_s))
                for d in span for k in range(math.ceil(86400 / int(feed.step_s)))]
        run = []
        for ts in grid + [None]:
            if ts is not None and (f, ts) not in have:
                run.append(ts)
                continue
            if run:
                want_gaps.add((f, run[0], run[-1], len(run)))
                run = []
        for ts in grid:
            h = ts.replace(minute=0, second=0)
            v = want_cov.setdefault((f, h), [0, 0])
            v[0] += 1
            v[1] += (f, ts) in have
    got_gaps = {tuple(r) for r in jobs.snapshot_gaps(spark, folder).collect()}
    assert got_gaps == want_gaps
    got_cov = {(r.feed_id, r.hour_start): (r.n_expected, r.n_present)
               for r in jobs.hourly_coverage(spark, folder).collect()}
    assert got_cov == {k: tuple(v) for k, v in want_cov.items()}


def test_wake_and_manufacturer(spark, folder, obs):
    enriched = {r.hex: r for r in jobs.aircraft_enriched(spark, folder).collect()}
    t = obs[obs.hex.notna()]
    want: dict = {}
    for (d, hx), _ in t.groupby(["day", "hex"]):
        w = enriched[hx].wtc or "unknown"
        want[(d, w)] = want.get((d, w), 0) + 1
    got = {(r.day, r.wtc): r.n_aircraft for r in jobs.wake_category_distribution(spark, folder).collect()}
    assert got == want
    makers: dict = {}
    for hx, e in enriched.items():
        m = e.manufacturer.strip().lower() if e.manufacturer else "unknown"
        v = makers.setdefault(m, [0, 0])
        v[0] += 1
        v[1] += e.n_observations
    got_m = {r.manufacturer: (r.n_aircraft, r.n_observations)
             for r in jobs.manufacturer_activity(spark, folder).collect()}
    assert got_m == {k: tuple(v) for k, v in makers.items()}
