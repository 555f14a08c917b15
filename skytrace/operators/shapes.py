"""Tracks with fewer points, without measuring errors, and compared with earlier flights."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions.geo import EARTH_RADIUS_NM
from skytrace.operators import routes
from skytrace.session import stage_table

TASK_TRACKS = 256            # tracks that a task works on at once
TASK_STEPS = 1 << 19         # points of these, if each had as many as the longest
POINTS = "points array<struct<ts: timestamp_ntz, lat: double, lon: double, altitude: double>>"


def _track_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.StructArray]]:
    """Pieces of batches with each track's first point, counted over the piece, and all points; ``points`` comes last."""
    for batch in batches:
        sizes, start = batch.column(batch.num_columns - 1).value_lengths().to_numpy(), 0
        while start < batch.num_rows:
            longest = np.maximum.accumulate(sizes[start:start + TASK_TRACKS])
            part = batch.slice(start, max(1, int((longest * np.arange(1, len(longest) + 1) <= TASK_STEPS).sum())))
            lists, start = part.column(part.num_columns - 1), start + part.num_rows
            yield part, np.r_[0, np.cumsum(lists.value_lengths().to_numpy())], lists.flatten()


def _columns(points: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seconds, latitude and longitude of points."""
    seconds = points.field("ts").cast(pa.int64()).to_numpy() / 1e6
    return seconds, points.field("lat").to_numpy(), points.field("lon").to_numpy()


# ---------------------------------------------------------------- fewer points

def short_way(degrees: np.ndarray) -> np.ndarray:
    """A difference of longitudes, from -180 up to 180."""
    return (degrees + 180) % 360 - 180


def line_errors(seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Distance in nm of each point from where the line in time between the first and the last one is at its moment."""
    share = (seconds - seconds[0]) / (seconds[-1] - seconds[0])
    at_lat, at_lon = lat[0] + share * (lat[-1] - lat[0]), lon[0] + share * short_way(lon[-1] - lon[0])
    p, q = np.radians(lat), np.radians(at_lat)
    h = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(at_lon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_NM * np.arcsin(np.sqrt(np.clip(h, 0, 1)))


def needed_points(seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray, limit_nm: float) -> tuple[np.ndarray, float]:
    """Which points to keep so that no other is off the line by more than the limit, and the greatest error left."""
    keep, left = np.zeros(len(seconds), dtype=bool), 0.0
    keep[[0, -1]] = True
    open_ = [(0, len(seconds) - 1)]
    while open_:
        first, last = open_.pop()
        if last - first < 2:
            continue
        error = line_errors(*(a[first:last + 1] for a in (seconds, lat, lon)))[1:-1]
        worst = int(error.argmax())
        if error[worst] > limit_nm:
            keep[middle := first + 1 + worst] = True
            open_ += [(first, middle), (middle, last)]
        else:
            left = max(left, float(error[worst]))
    return keep, left


def simplified_tracks(tracks: DataFrame, limit_nm: float = 0.1) -> DataFrame:
    """Tracks without the points that the others tell within ``limit_nm``: ``n_points``, ``n_kept``, ``points``, ``max_error_nm``.

    Between kept points, lat and lon run linearly in time.  First and last
    points stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, points in _track_batches(batches):
            columns = _columns(points)
            found = [needed_points(*(c[a:b] for c in columns), limit_nm) for a, b in zip(first[:-1], first[1:])]
            keep, kept = np.concatenate([k for k, _ in found]), [int(k.sum()) for k, _ in found]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(kept)].astype(np.int32)), points.filter(pa.array(keep)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(np.diff(first)), pa.array(kept, pa.int64()), lists, pa.array([e for _, e in found], pa.float64())],
                names=["hex", "segment_start", "n_points", "n_kept", "points", "max_error_nm"])

    return tracks.select("hex", "segment_start", "points").mapInArrow(
        run, f"hex string, segment_start timestamp_ntz, n_points long, n_kept long, {POINTS}, max_error_nm double")


# ------------------------------------------------------------- measuring errors

POSITION_NM, START_KT = 0.1, 500.0       # standard deviations of a measured position, and of the speed before any is known
TURN_KT_PER_MINUTE = 100.0               # of the change of speed within a minute
FALSE_FROM = 5.0                         # standard deviations from the expected position


def smooth(hours: np.ndarray, measured: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """False positions, and the positions expected given all others, of several tracks at once.

    ``hours`` has a row for each track, filled up to the longest; ``measured``
    has the two axes first.  A forward pass expects each position from those
    before it, and a backward pass brings in those after it.  Both axes share
    their uncertainty, as a position is false as a whole.
    """
    steps, noise = hours.shape[1], TURN_KT_PER_MINUTE ** 2 * 60
    false = np.zeros(hours.shape, dtype=bool)
    place, speed = measured[..., 0], np.zeros(measured.shape[:2])
    pp, ps, ss = (np.full(len(hours), v) for v in (POSITION_NM ** 2, 0.0, START_KT ** 2))
    # one array each: many small ones would take several times the memory
    known, expected = (np.zeros((steps, 7, len(hours))) for _ in range(2))

    def keep(kept: np.ndarray) -> None:
        kept[:2], kept[2:4], kept[4], kept[5], kept[6] = place, speed, pp, ps, ss

    keep(known[0])
    for i in range(1, steps):
        dt = np.where(i < sizes, hours[:, i] - hours[:, i - 1], 0.0)
        place = place + dt * speed
        pp, ps, ss = pp + 2 * dt * ps + dt ** 2 * ss + noise * dt ** 3 / 3, ps + dt * ss + noise * dt ** 2 / 2, ss + noise * dt
        keep(expected[i])
        off, spread = measured[..., i] - place, pp + POSITION_NM ** 2
        false[:, i] = (np.abs(off) > FALSE_FROM * np.sqrt(spread)).any(axis=0)
        used = ~false[:, i] & (i < sizes)
        gain, turn = np.where(used, pp / spread, 0.0), np.where(used, ps / spread, 0.0)
        place, speed = place + gain * off, speed + turn * off
        pp, ps, ss = (1 - gain) * pp, (1 - gain) * ps, ss - turn * ps
        keep(known[i])
    out = np.empty(measured.shape)
    out[..., -1] = place
    for i in range(steps - 2, -1, -1):
        (p, s), (pp, ps, ss) = known[i, :4].reshape(2, 2, -1), known[i, 4:]
        (next_p, next_s), (a, b, c) = expected[i + 1, :4].reshape(2, 2, -1), expected[i + 1, 4:]
        dt = np.where(i + 1 < sizes, hours[:, i + 1] - hours[:, i], 0.0)
        inside = i + 1 < sizes
        det = np.where(inside, a * c - b * b, 1.0)
        x, y = pp + dt * ps, ps + dt * ss                       # how the state now and the next place go together
        moved_p, moved_s = place - next_p, speed - next_s
        later_p = p + ((x * c - ps * b) * moved_p + (ps * a - x * b) * moved_s) / det
        later_s = s + ((y * c - ss * b) * moved_p + (ss * a - y * b) * moved_s) / det
        place, speed = np.where(inside, later_p, p), np.where(inside, later_s, s)
        out[..., i] = place
    return false, out


def smoothed_tracks(tracks: DataFrame) -> DataFrame:
    """Each point of each track: whether it is false, and its most likely position given all points that are not."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, points in _track_batches(batches):
            (seconds, lat, lon), sizes = _columns(points), np.diff(first)
            track, step = np.repeat(np.arange(len(sizes)), sizes), np.arange(first[-1]) - np.repeat(first[:-1], sizes)
            north0, east0 = lat[first[:-1]][track], lon[first[:-1]][track]
            narrow = np.maximum(np.cos(np.radians(north0)), 1e-12)
            hours, measured = np.zeros((len(sizes), sizes.max())), np.zeros((2, len(sizes), sizes.max()))
            hours[track, step] = (seconds - seconds[first[:-1]][track]) / 3600
            measured[:, track, step] = 60 * (lat - north0), 60 * narrow * short_way(lon - east0)
            false, found = smooth(hours, measured, sizes)
            north, east = found[:, track, step]
            rows = pa.array(track)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows), points.field("ts"), pa.array(false[track, step]),
                 pa.array(north0 + north / 60), pa.array(short_way(east0 + east / (60 * narrow)))],
                names=["hex", "segment_start", "ts", "is_false", "lat", "lon"])

    return tracks.select("hex", "segment_start", "points").mapInArrow(
        run, "hex string, segment_start timestamp_ntz, ts timestamp_ntz, is_false boolean, lat double, lon double")


# ------------------------------------------------------------- earlier flights

LOOKED_AT = 32               # groups whose tracks a track is compared with
GROUP_ROWS = 4_096           # tracks of a group, and tracks that ask, which a task holds


def _past(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` nearest tracks that ended before each asking one began."""
    def run(rows: pa.Table, asking: pa.Table) -> pa.Table:
        ends, starts = rows.column("ends").to_numpy(), asking.column("starts").to_numpy()
        matrix = lambda column: column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
        query, place, distance = [], [], []
        if rows.num_rows and asking.num_rows:
            shapes, asked = matrix(rows.column("shape")), matrix(asking.column("asked"))
            squares = (shapes ** 2).sum(axis=1)
            for i in range(0, len(asked), TASK_TRACKS):
                part = asked[i:i + TASK_TRACKS]
                about = np.where(ends < starts[i:i + TASK_TRACKS, None], squares - 2 * part @ shapes.T, np.inf)
                near = np.argsort(about, axis=1, kind="stable")[:, :2 * k]             # more than k, as these distances are rounded
                own, at = np.nonzero(np.isfinite(np.take_along_axis(about, near, axis=1)))
                query.append(own + i)
                place.append(near[own, at])
                distance.append(((part[own] - shapes[near[own, at]]) ** 2).sum(axis=1))
        query, place = (pa.array(np.concatenate([*x, np.zeros(0, dtype=np.int64)])) for x in (query, place))
        return pa.table({"hex": asking.column("own_hex").take(query), "segment_start": asking.column("own_start").take(query),
                         "past_hex": rows.column("hex").take(place), "past_start": rows.column("segment_start").take(place),
                         "distance": pa.array(np.concatenate([*distance, np.zeros(0)]))})
    return run


def similar_past_flights(tracks: DataFrame, k: int = 5, looked_at: int = LOOKED_AT) -> DataFrame:
    """For each track up to ``k`` tracks that ended before it began and lie nearest to it, with their exact distance.

    Tracks are grouped around some of them, whose number grows with the square
    root of all.  A track is compared with those in the groups nearest to it,
    so a similar track in a further group may be missed.
    """
    times = tracks.select("hex", "segment_start", F.get("points", F.lit(0))["ts"].alias("starts"), F.element_at("points", -1)["ts"].alias("ends"))
    shaped = stage_table(routes.track_shapes(tracks).join(times, ["hex", "segment_start"]), "timed-shapes")
    count = shaped.count()
    groups = max(1, math.isqrt(count // 2))
    first = [i * count // groups + 1 for i in range(groups)]
    middle = np.array([r["shape"] for r in shaped.filter(F.col("number").isin(first)).orderBy("number").collect()])
    shared, probes = shaped.sparkSession.sparkContext.broadcast(middle), min(groups, looked_at)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TASK_TRACKS):
                part, centres = batch.slice(start, TASK_TRACKS), shared.value
                shapes = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
                about = (centres ** 2).sum(axis=1) - 2 * shapes @ centres.T
                order = np.argsort(about, axis=1, kind="stable")[:, :probes].astype(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(order.tolist(), pa.list_(pa.int64()))], names=[*part.schema.names, "groups"])

    columns = ["shape", "hex", "segment_start", "starts", "ends"]
    placed = stage_table(shaped.select(*columns).mapInArrow(
        nearest, "shape array<double>, hex string, segment_start timestamp_ntz, starts timestamp_ntz, ends timestamp_ntz, groups array<long>"), "grouped-shapes")
    own = placed.select("shape", "hex", "segment_start", "ends", F.get("groups", F.lit(0)).alias("group"))
    asking = placed.select(F.col("shape").alias("asked"), F.col("hex").alias("own_hex"), F.col("segment_start").alias("own_start"), "starts",
                           F.explode("groups").alias("group"))

    def cut(tracks: DataFrame, name: str) -> DataFrame:
        return tracks.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias(name))

    # a group's tracks and those that ask are each cut into parts of bounded size, and every part meets every other
    parts = stage_table(cut(own, "parts").join(cut(asking, "others"), "group"), "group-parts")
    again = parts.select(F.col("group").alias("group"), F.col("parts").alias("own_parts"), F.col("others").alias("own_others"))
    dealt = lambda count, *key: F.pmod(F.xxhash64(*key), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = own.join(parts, "group").withColumn("part", dealt("parts", "hex", "segment_start")).withColumn("other", every("others"))
    asking = asking.join(again, "group").withColumn("other", dealt("own_others", "own_hex", "own_start")).withColumn("part", every("own_parts"))
    found = rows.groupBy("group", "part", "other").cogroup(asking.groupBy("group", "part", "other")).applyInArrow(
        _past(k), "hex string, segment_start timestamp_ntz, past_hex string, past_start timestamp_ntz, distance double")
    rank = F.row_number().over(Window.partitionBy("hex", "segment_start").orderBy("distance", "past_hex", "past_start"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("hex", "segment_start", F.col("rank").cast("long").alias("rank"), "past_hex", "past_start", "distance"))
