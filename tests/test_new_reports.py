"""Uptime, unusable fetches, take-offs and landings, identity history: against plain loops."""

from __future__ import annotations

import datetime as dt

import brute
import pytest
from pyspark.sql import functions as F
from skytrace.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def catalog(folder):
    return brute.catalog(brute.read_rows(folder, "snapshot_files"))


def test_feed_uptime(spark, folder, catalog):
    have = {(c["feed_id"], c["snapshot_ts"]) for c in catalog.values() if c["reason"] is None}
    want = {}
    for feed in brute.read_rows(folder, "feeds"):
        for day in (dt.datetime(2026, 2, 14), dt.datetime(2026, 2, 15)):
            slots = [day + dt.timedelta(seconds=s) for s in range(0, 86400, feed["step_s"])]
            longest, start, run = 0, None, 0
            for i, ts in enumerate(slots):
                run = 0 if (feed["feed_id"], ts) in have else run + 1
                if run > longest:
                    longest, start = run, slots[i - run + 1]
            present = sum((feed["feed_id"], ts) in have for ts in slots)
            want[feed["feed_id"], day.date()] = (len(slots), present, present / len(slots), longest, start)
    got = {(r.feed_id, r.day): (r.n_expected, r.n_present, r.uptime, r.longest_outage_slots, r.longest_outage_start)
           for r in jobs.feed_uptime_daily(spark, folder).collect()}
    assert got == want


def test_fetched_but_unusable(spark, folder, catalog):
    valid = {(c["feed_id"], c["snapshot_ts"]) for c in catalog.values() if c["reason"] is None}
    files = {}
    for c in catalog.values():
        files.setdefault((c["feed_id"], c["file_name"].removesuffix(".gz")), []).append(c["length"])
    success = {r.url: r.last_logged_at for r in jobs.parse_fetch_log(spark, folder).filter("status = 'success'")
               .groupBy("url").agg(F.max("logged_at").alias("last_logged_at")).collect()}
    want = {}
    for r in jobs.snapshot_manifest(spark, folder).collect():
        if r.url in success and (r.feed_id, r.snapshot_ts) not in valid:
            own = files.get((r.feed_id, r.file_name), [])
            want[r.url] = (success[r.url], len(own), "missing" if not own else "damaged" if max(own) else "empty")
    got = {r.url: (r.last_success_at, r.n_files, r.finding) for r in jobs.fetched_but_unusable(spark, folder).collect()}
    assert got == want and want


def test_takeoffs_and_landings(spark, folder):
    times, grounds = {}, {}
    for r in brute.observations(folder):
        if r["hex"] is not None:
            seen = times.setdefault(r["hex"], {}).setdefault(r["snapshot_ts"], [])
            seen.append("ground" if r["alt_baro"] == "ground" else "air" if r["altitude"] is not None else None)
            if r["lat"] is not None and r["lon"] is not None:
                grounds.setdefault((r["hex"], r["snapshot_ts"]), []).append((r["feed_id"], r["lat"], r["lon"]))
    want = set()
    for hex_id, seen in times.items():
        last = state_at = before = None
        for ts in sorted(seen):
            if last and (ts - last).total_seconds() > 900:
                before = None
            last = ts
            state = "ground" if "ground" in seen[ts] else "air" if "air" in seen[ts] else None
            if state is None:
                continue
            if before and before != state:
                at = state_at if before == "ground" else ts
                place = min(grounds.get((hex_id, at), [(None, None, None)]))[1:]
                want.add((hex_id, "takeoff" if before == "ground" else "landing", state_at, ts, *place))
            before, state_at = state, ts
    got = {tuple(r) for r in jobs.takeoffs_landings(spark, folder).collect()}
    assert got == want and want


def brute_history(rows):
    best = {}
    for hex_id, ts, r, t in rows:
        if None not in (hex_id, r, t):
            best[hex_id, ts] = max(best.get((hex_id, ts), ("", "")), (r, t))
    out, last = [], {}
    for (hex_id, ts), pair in sorted(best.items()):
        if hex_id not in last or last[hex_id][1:3] != list(pair):
            if hex_id in last:
                last[hex_id][4] = ts
            last[hex_id] = [hex_id, *pair, ts, None]
            out.append(last[hex_id])
    return sorted(map(tuple, out), key=str)


def test_identity_history(spark, folder):
    rows = [(r["hex"], r["snapshot_ts"], r["r"], r["t"]) for r in brute.observations(folder)]
    assert sorted(map(tuple, jobs.aircraft_identity_history(spark, folder).collect()), key=str) == brute_history(rows)
