"""Flights followed while snapshots arrive: they open, change and close, and late files correct them.

Each aircraft keeps its flights in the query's checkpoint, as spans with the
last position.  A sighting joins every flight that it is close enough to in
time, so a file that lands late may extend a flight, open it again, or join
two.  A timer closes a flight once the latest snapshot of any feed is too far
past its last sighting.

Every change is appended to a table, exactly once; ``read_flights`` gives the
flights as they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from skytrace.operators.timejoins import seconds_of
from skytrace.sources import landing

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A flight: first and last sighting, their number, and its last position (time, feed, place).  Times are in seconds.
FLIGHT = "first long, last long, n long, point_at long, point_feed long, lat double, lon double, is_open boolean"
CHANGE = f"hex string, {FLIGHT}, is_removed boolean"


@dataclass(frozen=True)
class Flight:
    """One row of ``FLIGHT``."""

    first: int
    last: int
    n: int
    point_at: int | None
    point_feed: int | None
    lat: float | None
    lon: float | None
    is_open: bool

    def joined(self, other: Flight) -> Flight:
        """Both as one flight; of positions at the same time that of the smallest feed counts, then lat and lon."""
        order = lambda f: (f.point_at is None, -(f.point_at or 0), f.point_feed is not None, f.point_feed or 0, f.lat or 0.0, f.lon or 0.0)
        point = min(self, other, key=order)
        return replace(point, first=min(self.first, other.first), last=max(self.last, other.last), n=self.n + other.n)


def join_flights(flights: list[Flight], gap_s: int) -> list[Flight]:
    """Join flights that are at most ``gap_s`` apart."""
    out: list[Flight] = []
    for flight in sorted(flights, key=lambda f: f.first):
        if out and flight.first - out[-1].last <= gap_s:
            out[-1] = out[-1].joined(flight)
        else:
            out.append(flight)
    return out


class FlightKeeper(StatefulProcessor):
    """Keeps the flights of each aircraft and passes on what changes."""

    def __init__(self, gap_s: int, keep_s: int) -> None:
        self.gap_s, self.keep_s = gap_s, keep_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.flights = handle, handle.getListState("flights", FLIGHT)

    def _known(self) -> list[Flight]:
        return [Flight(*f) for f in self.flights.get()]

    def _keep(self, key: tuple, before: list[Flight], now: list[Flight], clock_ms: int) -> Iterator[Row]:
        now = [replace(f, is_open=(f.last + self.gap_s) * 1000 >= clock_ms) for f in now]
        old, firsts = {f.first: f for f in before}, {f.first for f in now}
        for flight in now:
            if old.get(flight.first) != flight:
                if flight.is_open:
                    self.handle.registerTimer((flight.last + self.gap_s) * 1000 + 1)
                yield Row(hex=key[0], **vars(flight), is_removed=False)
        for flight in before:
            if flight.first not in firsts:
                yield Row(hex=key[0], **vars(flight), is_removed=True)
        self.flights.put([astuple(f) for f in now if (f.last + self.keep_s) * 1000 >= clock_ms])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self._known()
        new = [Flight(r.at, r.at, 1, *((r.at, r.feed_id, r.lat, r.lon) if r.lat is not None and r.lon is not None else (None,) * 4), True)
               for r in rows]
        yield from self._keep(key, before, join_flights(before + new, self.gap_s), timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        before = self._known()
        yield from self._keep(key, before, before, timerValues.getCurrentWatermarkInMs())

    def close(self) -> None:
        pass


def sightings(listing: DataFrame) -> DataFrame:
    """``hex``, ``feed_id``, ``at``, ``lat``, ``lon`` of every aircraft in the valid snapshots, each slot of a feed taken once.

    The time of the latest snapshot, empty or not, is the stream's watermark.
    It moves the timers only: no column carries it further, so that late
    files are not left out.
    """
    valid = landing.valid_files(landing.classify(listing))
    aircraft = F.from_json("text", "aircraft array<struct<hex:string,lat:double,lon:double>>")["aircraft"]
    clocked = (valid.select("feed_id", seconds_of(F.col("snapshot_ts")).alias("at"), aircraft.alias("aircraft"),
                            F.col("snapshot_ts").cast("timestamp").alias("clock")).withWatermark("clock", "0 seconds"))
    return (clocked.select("feed_id", "at", "aircraft").dropDuplicates(["feed_id", "at"])
            .select("feed_id", "at", F.inline("aircraft")).filter("hex is not null"))


def follow_flights(spark: SparkSession, listing: DataFrame, workdir: str, gap_s: int = 900, keep_days: int = 60,
                   available_now: bool = True) -> str:
    """Follow the flights in a stream of landed files; return the path of the table of changes under ``workdir``.

    A flight stays in the state, where late files can change it, for
    ``keep_days`` after its last sighting.  Started again on the same
    ``workdir``, the query goes on where it stopped.
    """
    changes = sightings(listing).groupBy("hex").transformWithState(FlightKeeper(gap_s, keep_days * 86_400), CHANGE, "append", "eventTime")
    path = f"{workdir}/flight-changes"
    writer = changes.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{workdir}/checkpoint")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, STATE_STORE)             # timers and lists need it; a query keeps what it was started with
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(provider, before)
    if available_now:
        query.awaitTermination()
    return path


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The flights as they stand: span, sightings, last position, and whether they are open.

    A flight only ever gains sightings, closes with none new, and goes when it
    joins an earlier one, which orders its changes.
    """
    changes = spark.read.schema(CHANGE).parquet(path)
    order = F.struct("is_removed", "n", (~F.col("is_open")).alias("is_closed"))
    latest = changes.groupBy("hex", "first").agg(F.max_by(F.struct("last", "n", "point_at", "lat", "lon", "is_open", "is_removed"), order).alias("f"))

    def time(seconds: str) -> Column:
        return F.timestamp_add("SECOND", F.col(seconds), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))

    return (latest.filter("not f.is_removed")
            .select("hex", time("first").alias("segment_start"), time("f.last").alias("segment_end"), F.col("f.n").alias("n_observations"),
                    time("f.point_at").alias("last_ts"), F.col("f.lat").alias("last_lat"), F.col("f.lon").alias("last_lon"), "f.is_open"))
