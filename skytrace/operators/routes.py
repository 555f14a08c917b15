"""Flight tracks grouped into common routes.

A track's shape is its position at ``SAMPLES`` evenly spaced times, as unit
vectors from the Earth's centre.  Routes start as the shapes of evenly spaced
tracks; each round assigns every track to its nearest route and makes each
route the mean of its tracks, until the total distance hardly falls.

The number of routes grows with the square root of the number of tracks, so
the routes that every task needs stay small beside the tracks it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions import slots
from skytrace.session import stage_table

SAMPLES = 33
SETTLED = 0.99               # a round that keeps this share of the distance is the last
BLOCK_TRACKS = 256


def shape(points: list[dict]) -> np.ndarray:
    """Positions of a track at ``SAMPLES`` evenly spaced times, linear in time between its points."""
    seconds = np.array([(p["ts"] - points[0]["ts"]).total_seconds() for p in points])
    return sampled(seconds, *(np.array([p[c] for p in points]) for c in ("lat", "lon")))


def sampled(seconds: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """The same, of a track's seconds from its first point and its degrees."""
    lat, lon, at = np.radians(lat), np.radians(lon), np.linspace(0, seconds[-1], SAMPLES)
    place = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    return np.column_stack([np.interp(at, seconds, axis) for axis in place]).ravel()


def batch_shapes(tracks: pa.ListArray) -> pa.Array:
    """The shape of each track; the points stay in Arrow's arrays, as Python objects take many times their memory."""
    ends, points = np.cumsum(tracks.value_lengths().to_numpy()), tracks.flatten()
    moment, lat, lon = points.field("ts").cast(pa.int64()).to_numpy(), points.field("lat").to_numpy(), points.field("lon").to_numpy()
    shapes = [sampled((moment[a:b] - moment[a]) / 1e6, lat[a:b], lon[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
    return pa.array(shapes, pa.list_(pa.float64()))


def points_of_shape(points: Column) -> Column:
    """The points that a shape is made of: those around each of its ``SAMPLES`` times, without altitude.

    A track has more points the more often it was seen, but its shape needs no
    more than a few for each sample.  A point is left out if no sample time
    lies between the second point before it and the second one after it.
    """
    last = F.size(points) - 1
    since_first = lambda i: slots.seconds_between(F.get(points, F.lit(0))["ts"], F.get(points, i)["ts"])
    sample = lambda i: F.floor(F.try_divide(since_first(i) * (SAMPLES - 1), since_first(last)))
    needed = F.filter(points, lambda _, i: (i < 2) | (i >= last - 1) | (sample(i - 2) != sample(i + 2)))
    return F.transform(needed, lambda p: F.struct(p["ts"].alias("ts"), p["lat"].alias("lat"), p["lon"].alias("lon")))


def track_shapes(tracks: DataFrame) -> DataFrame:
    """``hex``, ``segment_start``, ``number`` and ``shape`` of every track, numbered from 1 in that order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), batch_shapes(block.column(2))],
                                             names=["hex", "segment_start", "shape"])

    shaped = (tracks.select("hex", "segment_start", points_of_shape(F.col("points")).alias("points"))
              .mapInArrow(run, "hex string, segment_start timestamp_ntz, shape array<double>"))
    # the id numbers the rows within each sorted partition; the partitions' sizes do the rest
    placed = stage_table(shaped.orderBy("hex", "segment_start").withColumn("id", F.monotonically_increasing_id()), "shapes")
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, []
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets.append((row.part, before))
        before += row["count"]
    table = placed.sparkSession.createDataFrame(offsets, "part long, before long")
    return (placed.withColumn("part", part).join(table, "part")
            .select("hex", "segment_start", (F.col("before") + place + 1).alias("number"), "shape"))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of ``BLOCK_TRACKS``, so that what is worked out at once does not grow with a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_TRACKS):
            yield batch.slice(start, BLOCK_TRACKS)


def nearest(shapes: np.ndarray, routes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number (from 0) of each shape's nearest route, the first of equals, and its squared distance."""
    each = np.stack([((shapes - r) ** 2).sum(axis=1) for r in routes], axis=1)
    return each.argmin(axis=1), each.min(axis=1)


def _assign(shapes: DataFrame, routes: np.ndarray) -> DataFrame:
    shared = shapes.sparkSession.sparkContext.broadcast(routes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values = block.column(2).flatten().to_numpy().reshape(block.num_rows, -1)
            route, distance = nearest(values, shared.value)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(route + 1), pa.array(distance)],
                                             names=["hex", "segment_start", "shape", "route_id", "distance"])

    return shapes.select("hex", "segment_start", "shape").mapInArrow(
        run, "hex string, segment_start timestamp_ntz, shape array<double>, route_id long, distance double")


def group_routes(tracks: DataFrame) -> DataFrame:
    """``hex``, ``segment_start``, ``route_id`` and squared ``distance`` to the route, for every track.

    With n tracks there are k routes, the least k with 2 * k * k >= n.  A route
    that loses all its tracks stays as it was.
    """
    shapes = stage_table(track_shapes(tracks), "numbered-shapes")
    count = shapes.count()
    if not count:
        return shapes.select("hex", "segment_start", F.lit(None).cast("long").alias("route_id"),
                             F.lit(None).cast("double").alias("distance"))
    k = math.isqrt((count + 1) // 2)
    k += 2 * k * k < count
    first = [-(-i * count // k) for i in range(1, k + 1)]
    routes = np.array([r["shape"] for r in shapes.filter(F.col("number").isin(first)).orderBy("number").collect()])
    before = math.inf
    while True:
        assigned = stage_table(_assign(shapes, routes), "assigned-tracks")
        total = assigned.agg(F.sum("distance")).first()[0]
        if total >= SETTLED * before:
            return assigned.select("hex", "segment_start", "route_id", "distance")
        before = total
        means = (assigned.select("route_id", F.posexplode("shape").alias("place", "value"))
                 .groupBy("route_id", "place").agg(F.avg("value").alias("value")).toArrow())
        route, place, value = (means.column(c).to_numpy() for c in ("route_id", "place", "value"))
        routes[route - 1, place] = value
