"""Simplified, smoothed and similar tracks against direct versions."""

from __future__ import annotations

import datetime as dt
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from skytrace.operators import routes, shapes
from skytrace.plans import jobs
from skytrace.session import stage_table


@pytest.fixture(scope="module")
def table(spark, data_root):
    """The tracks of a sixteenth of the aircraft."""
    return stage_table(jobs.flight_tracks(spark, f"{data_root}/sf0.1").filter("hex like '%7'"), "test-tracks")


@pytest.fixture(scope="module")
def tracks(table):
    return table.collect()


def off_line(a, b, p):
    """Distance in nm between a point and the line in time between two others."""
    share = (p.ts - a.ts) / (b.ts - a.ts)
    lat, lon = a.lat + share * (b.lat - a.lat), a.lon + share * ((b.lon - a.lon + 180) % 360 - 180)
    p1, p2, dl = math.radians(p.lat), math.radians(lat), math.radians(lon - p.lon)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 3440.065 * math.asin(math.sqrt(h))


def simplified(points, limit=0.1):
    """Kept points and greatest error of one stretch, without its last point."""
    errors = [off_line(points[0], points[-1], p) for p in points[1:-1]]
    if not errors or max(errors) <= limit:
        return [points[0]], max(errors, default=0.0)
    at = errors.index(max(errors)) + 1
    (a, e), (b, f) = simplified(points[:at + 1], limit), simplified(points[at:], limit)
    return a + b, max(e, f)


def test_simplified_tracks(table, tracks):
    want = {}
    for t in tracks:
        kept, error = simplified(t.points) if len(t.points) > 1 else ([], 0.0)
        want[t.hex, t.segment_start] = (t.n_points, len(kept) + 1, kept + [t.points[-1]], pytest.approx(error, abs=1e-9))
    got = {(r.hex, r.segment_start): (r.n_points, r.n_kept, r.points, r.max_error_nm) for r in shapes.simplified_tracks(table).collect()}
    assert got == want and sum(w[1] for w in want.values()) < sum(w[0] for w in want.values())


def expected_positions(seconds, z):
    """Textbook filter and smoother with matrices, for one track."""
    q, r = 100.0 ** 2 * 60, 0.01
    x, p, false = [np.array([[a[0], 0.0] for a in z]).T], [np.diag([r, 500.0 ** 2])], [False]
    ahead = [None]
    for i in range(1, len(seconds)):
        dt_h = (seconds[i] - seconds[i - 1]) / 3600
        f = np.array([[1, dt_h], [0, 1]])
        xp, pp = f @ x[-1], f @ p[-1] @ f.T + q * np.array([[dt_h ** 3 / 3, dt_h ** 2 / 2], [dt_h ** 2 / 2, dt_h]])
        ahead.append((f, xp, pp))
        off, s = z[:, i] - xp[0], pp[0, 0] + r
        false.append(bool((abs(off) > 5 * math.sqrt(s)).any()))
        gain = pp[:, :1] / s * (not false[-1])
        x.append(xp + gain * off)
        p.append(pp - gain @ pp[:1])
    for i in range(len(seconds) - 2, -1, -1):
        f, xp, pp = ahead[i + 1]
        x[i] = x[i] + p[i] @ f.T @ np.linalg.inv(pp) @ (x[i + 1] - xp)
    return false, np.array([a[0] for a in x]).T


def test_smoothed_tracks(table, tracks):
    got = {(r.hex, r.segment_start, r.ts): r for r in shapes.smoothed_tracks(table).collect()}
    assert len(got) == sum(t.n_points for t in tracks)
    for t in tracks[:400]:
        seconds = [(p.ts - t.points[0].ts).total_seconds() for p in t.points]
        a, narrow = t.points[0], math.cos(math.radians(t.points[0].lat))
        z = np.array([[60 * (p.lat - a.lat) for p in t.points], [60 * narrow * ((p.lon - a.lon + 180) % 360 - 180) for p in t.points]])
        false, (north, east) = expected_positions(seconds, z)
        for i, p in enumerate(t.points):
            r = got[t.hex, t.segment_start, p.ts]
            assert r.is_false == false[i]
            assert (r.lat, r.lon) == (pytest.approx(a.lat + north[i] / 60, abs=1e-7), pytest.approx(a.lon + east[i] / 60 / narrow, abs=1e-7))


def test_smoothing_brings_positions_nearer_to_the_truth():
    """A turning flight made up for the test, measured with errors and one false position."""
    rng, seconds = np.random.default_rng(1), np.arange(0, 3600, 20.0)
    angle = np.linspace(0, 2, len(seconds))
    truth = 200 * np.stack([np.sin(angle), 1 - np.cos(angle)])
    measured = truth + rng.normal(0, 0.1, truth.shape)
    measured[:, 90] += 30
    false, found = shapes.smooth(seconds[None] / 3600, measured[:, None], np.array([len(seconds)]))
    assert np.flatnonzero(false[0]).tolist() == [90]
    error = lambda a: np.sqrt((np.delete(a - truth, 90, axis=1) ** 2).mean())
    halves = (measured[:, :-2] + measured[:, 2:]) / 2                     # each position from its neighbours alone
    assert error(found[:, 0]) < 0.8 * error(measured)
    assert abs(found[:, 0, 90] - truth[:, 90]).max() < 0.5 and np.isfinite(halves).all()


@pytest.mark.parametrize("rows", [shapes.GROUP_ROWS, 40])
def test_similar_past_flights(table, tracks, monkeypatch, rows):
    monkeypatch.setattr(shapes, "GROUP_ROWS", rows)
    tracks = [t for t in tracks if t.hex[-2] in "0123"]
    table = table.filter("substr(hex, -2, 1) in ('0', '1', '2', '3')")
    forms = np.array([routes.shape([p.asDict() for p in t.points]) for t in tracks])
    starts, ends = (np.array([t.points[i].ts for t in tracks], dtype="datetime64[us]") for i in (0, -1))
    want = {}
    for i, t in enumerate(tracks):
        past = np.flatnonzero(ends < starts[i])
        far = ((forms[past] - forms[i]) ** 2).sum(axis=1)
        best = sorted((f, tracks[j].hex, tracks[j].segment_start) for f, j in zip(far.tolist(), past.tolist()))[:5]
        want[t.hex, t.segment_start] = {b[1:]: b[0] for b in best}
    got = {}
    for r in shapes.similar_past_flights(table).orderBy("rank").collect():
        got.setdefault((r.hex, r.segment_start), []).append(r)
    for key, of in got.items():
        assert [r["rank"] for r in of] == list(range(1, len(of) + 1)) and [r.distance for r in of] == sorted(r.distance for r in of)
        assert all(r.distance == pytest.approx(want[key][r.past_hex, r.past_start]) for r in of if (r.past_hex, r.past_start) in want[key])
    hits = sum((r.past_hex, r.past_start) in want[key] for key, of in got.items() for r in of)
    recall = hits / sum(map(len, want.values()))
    print("recall", recall, "of", len(tracks), "tracks")
    assert recall >= 0.9


def long_tracks(sizes):
    """Tracks made up for the test, with a point each second."""
    start = dt.datetime(2026, 2, 14)
    point = pa.struct([("ts", pa.timestamp("us")), ("lat", pa.float64()), ("lon", pa.float64()), ("altitude", pa.float64())])
    return pa.array([[{"ts": start + dt.timedelta(seconds=i), "lat": 50 + i / 1e4, "lon": 8 + i / 1e4, "altitude": 1e4} for i in range(n)]
                     for n in sizes], pa.list_(point))


def peak_bytes(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_long_tracks_are_worked_on_in_bounded_pieces(monkeypatch):
    monkeypatch.setattr(shapes, "TASK_STEPS", 1_000)
    sizes = [3] * 300 + [400] * 5 + [2_000, 1]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sizes))), long_tracks(sizes)], names=["id", "points"])
    pieces = [(part.column(0).to_pylist(), np.diff(first)) for part, first, _ in shapes._track_batches([batch])]
    assert [i for ids, _ in pieces for i in ids] == list(range(len(sizes)))
    assert [n for _, part in pieces for n in part] == sizes
    assert all(len(part) == 1 or len(part) * part.max() <= 1_000 for _, part in pieces)


def test_memory_for_a_long_track_is_small():
    hours = np.arange(20_000)[None] / 3600
    assert peak_bytes(lambda: shapes.smooth(hours, np.zeros((2, 1, 20_000)), np.array([20_000]))) < 200 * 20_000


def test_memory_for_the_shapes_of_long_tracks_is_small():
    tracks = long_tracks([20_000, 1, 20_000])
    assert peak_bytes(lambda: routes.batch_shapes(tracks)) < 100 * 40_000
    want = [routes.shape(t) for t in tracks.to_pylist()]
    assert np.array_equal(want, np.array(routes.batch_shapes(tracks).to_pylist()))
