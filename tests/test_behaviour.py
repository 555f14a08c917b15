"""Category imputation on held-out aircraft; holding-pattern detection on a made-up circling track."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from skytrace.operators import behaviour, routes
from skytrace.plans import jobs


def test_imputation_beats_majority_on_held_out_aircraft(spark, data_root):
    obs = jobs.ingest_observations(spark, f"{data_root}/sf0.1")
    feats = behaviour.aircraft_features(obs).filter(F.col("category").isNotNull())
    held = F.pmod(F.xxhash64("hex"), F.lit(5)) == 0
    train, test = feats.filter(~held), feats.filter(held)
    model = behaviour.category_centroids(train)
    pred = behaviour.assign_categories(test.drop("category"), model).join(
        test.select("hex", "category"), "hex")
    n = pred.count()
    accuracy = pred.filter(F.col("predicted_category") == F.col("category")).count() / n
    majority = test.groupBy("category").count().agg(F.max("count")).first()[0] / n
    assert n > 50 and accuracy > majority


def test_holding_pattern_found_on_circling_track(spark):
    # A made-up aircraft circling about 2.5 turns at 8000 ft within ten minutes, one position every 8 s.
    rows = []
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    for i in range(75):
        heading = (i * 12.0) % 360.0
        ang = math.radians(i * 12.0)
        rows.append({"feed_id": 1, "snapshot_ts": t0 + dt.timedelta(seconds=8 * i),
                     "hex": "abc123", "track": heading, "altitude": 8000.0,
                     "lat": 50.0 + 0.04 * math.sin(ang), "lon": 8.0 + 0.06 * math.cos(ang)})
    schema = ", ".join(f"{c} {t}" for c, t in [("feed_id", "bigint"), ("snapshot_ts", "timestamp_ntz"),
                                                ("hex", "string"), ("track", "double"),
                                                ("altitude", "double"), ("lat", "double"),
                                                ("lon", "double")])
    df = spark.createDataFrame([tuple(r[k] for k in r) for r in rows], schema)
    found = behaviour.holding_patterns(df).collect()
    assert [r.hex for r in found] == ["abc123"] and found[0].n_turns >= 2


def _made_up_tracks(n_routes, copies):
    """Made-up tracks: noisy copies of straight routes, some with a single point."""
    t0, rows = dt.datetime(2025, 1, 1), []
    for r in range(n_routes):
        la0, lo0, la1, lo1 = 40 + 3 * (r % 5), -5 + 9 * (r // 5), 43 + 3 * (r % 4), 9 + 4 * (r % 3)
        for copy in range(copies):
            n = 1 if (r, copy) == (0, 0) else 12 + copy
            pts = [(t0 + dt.timedelta(seconds=30 * i * i), la0 + i / 20 * (la1 - la0) + 0.001 * copy, lo0 + i / 20 * (lo1 - lo0), 30000.0)
                   for i in range(n)]
            rows.append((f"{copy}-{r:02}", t0 + dt.timedelta(hours=copy), pts))
    return rows


def _brute_routes(rows):
    """The same grouping by plain loops."""
    def shape(points):
        out = []
        for j in range(33):
            span = (points[-1][0] - points[0][0]).total_seconds()
            at, i = span * j / 32, 0
            times = [(p[0] - points[0][0]).total_seconds() for p in points]
            vectors = [(math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])),
                        math.sin(math.radians(p[1]))) for p in points]
            while i < len(points) - 2 and times[i + 1] < at:
                i += 1
            nxt = min(i + 1, len(points) - 1)
            share = (at - times[i]) / (times[nxt] - times[i]) if nxt > i else 0
            out += [a + share * (b - a) for a, b in zip(vectors[i], vectors[nxt])]
        return out

    rows = sorted(rows, key=lambda r: (r[0].encode(), r[1]))
    shapes, n, k = [shape(r[2]) for r in rows], len(rows), 1
    while 2 * k * k < n:
        k += 1
    centres, before = [shapes[math.ceil(i * n / k) - 1] for i in range(1, k + 1)], math.inf
    while True:
        near = [min((sum((a - b) ** 2 for a, b in zip(s, c)), i) for i, c in enumerate(centres)) for s in shapes]
        total = sum(d for d, _ in near)
        if total >= 0.99 * before:
            return {(r[0], r[1]): i + 1 for r, (_, i) in zip(rows, near)}
        before = total
        for i in range(k):
            own = [s for s, (_, j) in zip(shapes, near) if j == i]
            if own:
                centres[i] = [sum(c) / len(own) for c in zip(*own)]


def test_routes_equal_plain_loops(spark):
    rows = _made_up_tracks(12, 6)
    tracks = spark.createDataFrame(rows, "hex string, segment_start timestamp_ntz, "
                                         "points array<struct<ts:timestamp_ntz,lat:double,lon:double,altitude:double>>")
    got = {(r.hex, r.segment_start): r.route_id for r in routes.group_routes(tracks.repartition(5)).collect()}
    assert got == _brute_routes(rows)
    assert routes.group_routes(tracks.limit(0)).count() == 0


def _track(spark, hex_id, n, step_s, heading, lat, lon, alt):
    t0 = dt.datetime(2025, 1, 1, 12, 0)
    rows = [(1, t0 + dt.timedelta(seconds=step_s * i), hex_id, heading(i), alt(i), lat(i), lon(i))
            for i in range(n)]
    return spark.createDataFrame(rows, "feed_id bigint, snapshot_ts timestamp_ntz, hex string, "
                                       "track double, altitude double, lat double, lon double")


def test_holding_detection_rejects_straight_climbing_and_wide_tracks(spark):
    # Made-up tracks: a straight line, a circling climb, and a circle too wide for a hold.
    straight = _track(spark, "aaa001", 75, 8, lambda i: 90.0, lambda i: 50.0,
                      lambda i: 8.0 + 0.01 * i, lambda i: 8000.0)
    climbing = _track(spark, "aaa002", 75, 8, lambda i: (i * 12.0) % 360.0,
                      lambda i: 50.0 + 0.04 * math.sin(math.radians(i * 12.0)),
                      lambda i: 8.0 + 0.06 * math.cos(math.radians(i * 12.0)),
                      lambda i: 8000.0 + 40.0 * i)
    wide = _track(spark, "aaa003", 75, 8, lambda i: (i * 12.0) % 360.0,
                  lambda i: 50.0 + 0.5 * math.sin(math.radians(i * 12.0)),
                  lambda i: 8.0 + 0.8 * math.cos(math.radians(i * 12.0)), lambda i: 8000.0)
    wobbling = _track(spark, "aaa004", 75, 8, lambda i: 90.0 + 20 * (-1) ** i, lambda i: 50.0,
                      lambda i: 8.0 + 0.001 * i, lambda i: 8000.0)
    found = behaviour.holding_patterns(straight.unionByName(climbing).unionByName(wide).unionByName(wobbling)).collect()
    assert found == []


def test_hold_is_found_wherever_it_begins(spark):
    """Made-up holds of two and a half turns, starting at any minute; a break of ten minutes makes two of one."""
    for late in (0, 250, 450):
        circling = _track(spark, "abc123", 75, 8, lambda i: (i * 12.0) % 360.0, lambda i: 50.0 + 0.04 * math.sin(math.radians(i * 12.0)),
                          lambda i: 8.0 + 0.06 * math.cos(math.radians(i * 12.0)), lambda i: 8000.0)
        moved = circling.withColumn("snapshot_ts", F.timestamp_add("SECOND", F.lit(late), F.col("snapshot_ts")))
        again = moved.withColumn("snapshot_ts", F.timestamp_add("SECOND", F.lit(1200), F.col("snapshot_ts")))
        assert behaviour.holding_patterns(moved).count() == 1
        assert behaviour.holding_patterns(moved.unionByName(again)).count() == 2
