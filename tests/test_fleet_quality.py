"""Registry joins, landing quality and code sequences against brute-force versions."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from skytrace.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def obs(folder):
    return pd.DataFrame(brute.observations(folder))


@pytest.fixture(scope="module")
def registry(folder):
    reg = pd.DataFrame(brute.read_rows(folder, "registry"))
    reg["hex_lc"] = reg.hex.str.lower()
    return reg.sort_values("updated_at").groupby("hex_lc").tail(1).set_index("hex_lc")


@pytest.fixture(scope="module")
def cat(folder):
    return brute.catalog(brute.read_rows(folder, "snapshot_files"))


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def _max_str(values):
    present = [v for v in values if isinstance(v, str)]
    return max(present) if present else None


def test_aircraft_enriched(spark, folder, obs, registry):
    types = pd.DataFrame(brute.read_rows(folder, "type_designators")).set_index("code")
    want = {}
    for hx, g in obs[obs.hex.notna()].groupby("hex"):
        reg = registry.loc[hx.lower()] if hx.lower() in registry.index else None
        reg_r = _none(reg.registration) if reg is not None else None
        registration = reg_r.strip() if reg_r is not None else _max_str(g.r)
        reg_t = _none(reg.type_code) if reg is not None else None
        type_code = reg_t if reg_t is not None else _max_str(g.t)
        td = types.loc[type_code] if type_code in types.index else None
        want[hx] = (registration, type_code,
                    _none(reg.operator) if reg is not None else None,
                    _none(td.wtc) if td is not None else None,
                    td.manufacturer.strip() if td is not None else None,
                    reg is not None, len(g))
    got = {r.hex: tuple(r)[1:] for r in jobs.aircraft_enriched(spark, folder).collect()}
    assert got == want


def test_unknown_aircraft(spark, folder, obs, registry):
    t = obs[obs.hex.notna() & obs.hex.str.fullmatch(r"[0-9a-f]{6}")]
    t = t[~t.hex.str.lower().isin(registry.index)]
    want = {hx: (len(g), g.feed_id.nunique(), g.snapshot_ts.min().to_pydatetime(),
                 g.snapshot_ts.max().to_pydatetime()) for hx, g in t.groupby("hex")}
    got = {r.hex: tuple(r)[1:] for r in jobs.unknown_aircraft(spark, folder).collect()}
    assert got == want


def test_registry_mismatch(spark, folder, obs, registry):
    want: dict = {}
    for row in obs[obs.hex.notna()].itertuples():
        lc = row.hex.lower()
        if lc not in registry.index:
            continue
        reg = registry.loc[lc]
        reg_r, reg_t = _none(reg.registration), _none(reg.type_code)
        if _none(row.r) is not None and reg_r is not None and row.r.strip() != reg_r.strip():
            k = (lc, "r", row.r.strip(), reg_r.strip())
            want[k] = want.get(k, 0) + 1
        if _none(row.t) is not None and reg_t is not None and row.t != reg_t:
            k = (lc, "t", row.t, reg_t)
            want[k] = want.get(k, 0) + 1
    got = {tuple(r)[:4]: r.n_observations for r in jobs.registry_mismatch(spark, folder).collect()}
    assert got == want


def test_military_and_operator_activity(spark, folder, obs, registry):
    t = obs[obs.hex.notna()]
    flagged = set(t[t.db_flags.fillna(0).astype(int) & 1 == 1].hex)
    flagged |= {hx for hx in t.hex.unique()
                if hx.lower() in registry.index and int(registry.loc[hx.lower()].db_flags) & 1}
    want = {(hx, day): (len(g), g.feed_id.nunique()) for (hx, day), g in
            t[t.hex.isin(flagged)].groupby(["hex", "day"])}
    got = {(r.hex, r.day): (r.n_observations, r.n_feeds)
           for r in jobs.military_aircraft_seen(spark, folder).collect()}
    assert got == want
    ops = obs.copy()
    ops["operator"] = [
        (_none(registry.loc[h.lower()].operator) if isinstance(h, str) and h.lower() in registry.index
         else None) or "unknown" for h in ops.hex]
    want_ops = {(day, op): (g.hex.dropna().nunique(), int(g.altitude.notna().sum()), len(g))
                for (day, op), g in ops.groupby(["day", "operator"])}
    got_ops = {(r.day, r.operator): (r.n_aircraft, r.n_airborne, r.n_observations)
               for r in jobs.operator_activity(spark, folder).collect()}
    assert got_ops == want_ops


def test_late_landings_and_duplicates(spark, folder, cat):
    want = {p: (c["landed_at"] - c["snapshot_ts"]).total_seconds() for p, c in cat.items()
            if c["reason"] is None and (c["landed_at"] - c["snapshot_ts"]).total_seconds() > 60}
    got = {r.path: r.delay_s for r in jobs.late_landings(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[p] - want[p]) < 1e-6 for p in want)
    rows = brute.read_rows(folder, "snapshot_files")
    groups: dict = {}
    for r in rows:
        ts = brute.name_time(r["file_name"])
        if ts is None:
            continue
        g = groups.setdefault((r["feed_id"], ts), {"n": 0, "paths": set()})
        g["n"] += 1
        g["paths"].add(r["path"])
    want_dup = {k: (g["n"], len(g["paths"]), sum(cat[p]["reason"] is None for p in g["paths"]))
                for k, g in groups.items() if g["n"] > 1}
    got_dup = {(r.feed_id, r.snapshot_ts): (r.n_rows, r.n_paths, r.n_valid_paths)
               for r in jobs.duplicate_snapshot_files(spark, folder).collect()}
    assert got_dup == want_dup


def test_stale_snapshots_and_sizes(spark, folder, cat):
    snaps = brute.snapshots(cat)
    by_feed: dict = {}
    for (feed, ts), c in sorted(snaps.items(), key=lambda kv: (kv[0][0], kv[0][1])):
        if c["body"].get("now") is not None:
            by_feed.setdefault(feed, []).append((ts, float(c["body"]["now"])))
    want = {}
    for feed, seq in by_feed.items():
        run_start = None
        for i, (ts, now) in enumerate(seq):
            if i and now == seq[i - 1][1]:
                want[(feed, ts)] = (now, run_start)
            else:
                run_start = ts
    got = {(r.feed_id, r.snapshot_ts): (r.snapshot_now, r.run_start)
           for r in jobs.stale_snapshots(spark, folder).collect()}
    assert got == want
    sizes: dict = {}
    for (feed, ts), c in snaps.items():
        sizes.setdefault((feed, ts.date()), []).append(len(c["body"].get("aircraft") or []))
    want_sizes = {k: (len(v), min(v), max(v), sum(v) / len(v), sum(1 for x in v if x == 0))
                  for k, v in sizes.items()}
    got_sizes = {(r.feed_id, r.day): (r.n_snapshots, r.min_size, r.max_size, r.avg_size, r.n_empty)
                 for r in jobs.snapshot_size_stats(spark, folder).collect()}
    assert got_sizes.keys() == want_sizes.keys()
    for k, v in want_sizes.items():
        assert got_sizes[k][:3] == v[:3] and got_sizes[k][4] == v[4]
        assert got_sizes[k][3] == pytest.approx(v[3])


def test_squawk_changes_and_emergencies(spark, folder, obs):
    t = obs[obs.hex.notna() & obs.squawk.notna()]
    want = set()
    for (feed, hx), g in t.groupby(["feed_id", "hex"]):
        per = g.groupby("snapshot_ts").squawk.min().sort_index()
        prev = None
        for ts, sq in per.items():
            if prev is not None and sq != prev:
                want.add((feed, hx, ts.to_pydatetime(), prev, sq))
            prev = sq
    got = {tuple(r) for r in jobs.squawk_changes(spark, folder).collect()}
    assert got == want
    e = obs[obs.hex.notna()].copy()
    sq_em = e.squawk.isin(["7500", "7600", "7700"])
    declared = e.emergency.notna() & (e.emergency != "none")
    e = e[sq_em | declared].copy()
    e["code"] = [s if s in ("7500", "7600", "7700") else em for s, em in zip(e.squawk, e.emergency)]
    want_ep = set()
    for (hx, code), g in e.groupby(["hex", "code"]):
        times = sorted(g.snapshot_ts.unique())
        start = prev = times[0]
        bounds = []
        for ts in times[1:]:
            if (ts - prev) > pd.Timedelta(seconds=600):
                bounds.append((start, prev))
                start = ts
            prev = ts
        bounds.append((start, prev))
        for s, en in bounds:
            ep = g[(g.snapshot_ts >= s) & (g.snapshot_ts <= en)]
            want_ep.add((hx, code, pd.Timestamp(s).to_pydatetime(), pd.Timestamp(en).to_pydatetime(),
                         len(ep), ep.feed_id.nunique()))
    got_ep = {tuple(r) for r in jobs.emergency_events(spark, folder).collect()}
    assert got_ep == want_ep
