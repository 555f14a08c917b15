"""Airfields, logbook, spans of days and areas against plain loops."""

from __future__ import annotations

import math
import random

import brute
import pytest
from pyspark.sql import functions as F

from skytrace.operators import spans
from skytrace.plans import jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def nm(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 3440.065 * math.asin(min(1.0, math.sqrt(h)))


def dbscan(points, radius=3.0, least=3):
    """Airfield of each point, by comparing all of them."""
    near = {p: [q for q in points if nm(p, q) <= radius] for p in set(points)}
    cores = {p for p, around in near.items() if len(around) >= least}
    root = {}
    for core in sorted(cores):
        waiting = [core] if core not in root else []
        while waiting:
            p = waiting.pop()
            if p not in root:
                root[p] = core
                waiting += [q for q in near[p] if q in cores]
    for p in near.keys() - cores:
        reach = [q for q in near[p] if q in cores]
        if reach:
            root[p] = root[min(reach, key=lambda q: (nm(p, q), q))]
    return root


def airfield_rows(moves):
    root = dbscan([m[2:] for m in moves])
    out = {}
    for hex_id, movement, lat, lon in moves:
        if (lat, lon) in root:
            out.setdefault(root[lat, lon], []).append((hex_id, movement))
    return sorted((*core, sum(m == "takeoff" for _, m in of), sum(m == "landing" for _, m in of), len({h for h, _ in of})) for core, of in out.items())


def test_airfields_and_logbook_of_the_table(spark, data_root):
    folder = f"{data_root}/sf0.1"
    moves = jobs.takeoffs_landings(spark, folder).collect()
    placed = [(m.hex, m.movement, m.lat, m.lon) for m in moves if m.lat is not None and m.lon is not None]
    root = dbscan([m[2:] for m in placed])
    assert sorted(map(tuple, jobs.airfields_from_landings(spark, folder).collect())) == airfield_rows(placed) and root

    book = jobs.flight_logbook(spark, folder).collect()
    assert len({(f.hex, f.first_seen) for f in book}) == len(book)
    where = lambda m: (m.hex, m.from_ts if m.movement == "takeoff" else m.to_ts, *root.get((m.lat, m.lon), (None, None)))
    assert sorted((f.hex, f.took_off_at, f.from_lat, f.from_lon) for f in book if f.took_off_at) == sorted(where(m) for m in moves if m.movement == "takeoff")
    assert sorted((f.hex, f.landed_at, f.to_lat, f.to_lon) for f in book if f.landed_at) == sorted(where(m) for m in moves if m.movement == "landing")

    signs, history, points = {}, {}, {}
    for r in jobs.observations(spark, folder).filter("trim(flight) != ''").select("hex", "snapshot_ts", "flight").distinct().collect():
        signs.setdefault(r.hex, []).append((r.snapshot_ts, r.flight.strip(" ")))
    for r in jobs.aircraft_identity_history(spark, folder).collect():
        history.setdefault(r.hex, []).append(r)
    for r in jobs.flight_tracks(spark, folder).collect():
        points.setdefault(r.hex, []).extend(r.points)
    for f in book:
        own = [s for s in signs.get(f.hex, []) if f.first_seen <= s[0] <= f.last_seen]
        assert f.callsign == (max(own)[1] if own else None)
        valid = [h for h in history.get(f.hex, []) if h.valid_from <= f.last_seen and (h.valid_to is None or f.last_seen < h.valid_to)]
        assert (f.r, f.t) == ((valid[0].r, valid[0].t) if valid else (None, None))
        path = [(p.lat, p.lon) for p in points.get(f.hex, []) if f.first_seen <= p.ts <= f.last_seen]
        assert f.dist_nm == pytest.approx(sum(map(nm, path, path[1:])), abs=1e-6)


def test_spans_of_days(spark, folder, tmp_path):
    """Days made up for the test, added one by one, with aircraft in common and a late row."""
    days, path = [range(0, 3000), range(2000, 2600), range(100, 9000)], str(tmp_path / "summaries")
    rows = lambda day, ids: spark.createDataFrame([(f"2026-01-{1 + 2 * day:02d}", f"{i:06x}") for i in ids], "d string, hex string").selectExpr("cast(d as date) day", "hex")
    before = []
    for n, ids in enumerate(days):
        spans.add_summaries(rows(n, ids), path, n)
        got = {(r.first_day.day, r.last_day.day): r.n_aircraft_approx for r in spans.aircraft_over_spans(spans.read_summaries(spark, path)).collect()}
        assert len(got) == (n + 1) * (n + 2) // 2 and all(got[k] == v for k, v in before)
        before = list(got.items())
    spans.add_summaries(rows(0, range(50_000, 50_500)), path, 3)
    days[0] = [*days[0], *range(50_000, 50_500)]
    for r in spans.aircraft_over_spans(spans.read_summaries(spark, path)).collect():
        exact = len(set().union(*days[r.first_day.day // 2:r.last_day.day // 2 + 1]))
        assert abs(r.n_aircraft_approx - exact) <= math.ceil(0.02 * exact)
    per_day = {r.day: r.n_aircraft for r in jobs.unique_aircraft_per_day(spark, folder).collect()}
    own = {r.first_day: r.n_aircraft_approx for r in jobs.aircraft_over_any_span(spark, folder).collect() if r.first_day == r.last_day}
    assert own.keys() == per_day.keys() and all(abs(own[d] - n) <= math.ceil(0.02 * n) for d, n in per_day.items())


def test_area_traffic(spark, folder):
    cells = {}
    for r in brute.observations(folder):
        if r["lat"] is not None and r["lon"] is not None:
            cells.setdefault((math.floor(r["lat"]), math.floor(r["lon"])), []).append(r["hex"])
    own = {f["feed_id"]: cells.get((math.floor(f["lat"]), math.floor(f["lon"])), []) for f in brute.read_rows(folder, "feeds")}
    got = jobs.area_traffic(spark, folder).collect()
    assert {r.feed_id: (r.n_observations, r.n_aircraft) for r in got} == {k: (len(v), len({h for h in v if h})) for k, v in own.items()}
    assert any(own.values()) and sum(r.bytes_read for r in got) < sum(r.bytes_read_before for r in got) / 2
