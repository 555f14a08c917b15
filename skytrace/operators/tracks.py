"""Movement analyses: segments, tracks, jumps, code changes, proximity and overlap.

Sequence questions use windows partitioned by aircraft (and feed).  Rows are
first reduced to one per aircraft and time, so a window partition holds at
most one row per distinct snapshot time of the span: time bounds it, not the
data volume, however many feeds report the aircraft.

Pair questions never compare all rows of a snapshot: proximity candidates
come from an equi-join on a spatial grid whose cells are as large as the
search radius, and feed overlap pairs feeds once per aircraft and day.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import fields, geo, slots
from skytrace.operators.components import component_roots


def _tracked(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("hex").isNotNull())


def _segment_starts(per_time: DataFrame, gap_s: int) -> DataFrame:
    """Add ``segment_start`` to rows of distinct (hex, snapshot_ts).

    A new segment starts at a time more than ``gap_s`` after the previous one;
    the running maximum of start times carries it forward.
    """
    w = Window.partitionBy("hex").orderBy("snapshot_ts")
    prev = F.lag("snapshot_ts").over(w)
    is_start = prev.isNull() | (slots.seconds_between(prev, F.col("snapshot_ts")) > gap_s)
    start_ts = F.max(F.when(F.col("is_start"), F.col("snapshot_ts"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_time.withColumn("is_start", is_start).withColumn(
        "segment_start", start_ts).drop("is_start")


def segment_times(obs: DataFrame, gap_s: int = 900) -> DataFrame:
    """(hex, snapshot_ts, segment_start) for each distinct time an aircraft was seen."""
    times = _tracked(obs).select("hex", "snapshot_ts").distinct()
    return _segment_starts(times, gap_s).select("hex", "snapshot_ts", "segment_start")


def flight_segments(obs: DataFrame, gap_s: int = 900) -> DataFrame:
    """Continuous sightings per aircraft, all feeds merged, split at gaps over ``gap_s``.

    Time is cut into slots of ``gap_s``, as times within one slot are never a
    gap apart.  So rows are first reduced to one per aircraft, slot and feed,
    and only these are shuffled and put in order, however often feeds report.
    """
    slot = F.floor(slots.seconds_between(F.lit("1970-01-01"), F.col("snapshot_ts")) / gap_s)
    heard = _tracked(obs).groupBy("hex", slot.alias("slot"), "feed_id").agg(
        F.min("snapshot_ts").alias("first"), F.max("snapshot_ts").alias("last"),
        F.count(F.lit(1)).alias("n"), F.max("altitude").alias("max_alt"))
    w = Window.partitionBy("hex").orderBy("slot")
    begin = F.min("first").over(w.rangeBetween(0, 0))
    prev = F.max("last").over(w.rangeBetween(Window.unboundedPreceding, -1))
    started = heard.withColumn("begin", begin).withColumn("prev", prev).withColumn(
        "start", F.when(F.col("prev").isNull() | (slots.seconds_between(F.col("prev"), F.col("begin")) > gap_s), F.col("begin")))
    seg = started.withColumn("segment_start", F.max("start").over(w.rangeBetween(Window.unboundedPreceding, 0)))
    return (seg.groupBy("hex", "segment_start")
            .agg(F.max("last").alias("segment_end"), F.sum("n").cast("bigint").alias("n_observations"),
                 F.count_distinct("feed_id").alias("n_feeds"), F.max("max_alt").alias("max_alt")))


def track_points(obs: DataFrame) -> DataFrame:
    """One position per aircraft and time: the row with the smallest feed, then lat, then lon."""
    located = _tracked(obs).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    point = F.struct("lat", "lon", "altitude")
    return (located.groupBy("hex", "snapshot_ts")
            .agg(F.min_by(point, F.struct("feed_id", "lat", "lon")).alias("p"))
            .select("hex", "snapshot_ts", "p.lat", "p.lon", "p.altitude"))


def sightings(obs: DataFrame, gap_s: int = 900) -> DataFrame:
    """One row per aircraft and time, all feeds merged: ``segment_start``, ``state``, ``callsign`` and the position ``p``.

    An aircraft is on the ground if any feed says so, else in the air if any
    gives an altitude, else its state is null.  The position is that of
    ``track_points``, null where no feed gives one.

    Rows are dealt out by aircraft before they are merged.  Hardly two rows of
    a task share aircraft and time, so merging them earlier would only sort
    them once more; and all that follows in an aircraft's order needs no
    further shuffle.
    """
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = _tracked(obs).select("hex", "snapshot_ts", "feed_id", "lat", "lon", "altitude", fields.callsign(F.col("flight")).alias("callsign"),
                                F.coalesce(F.col("alt_baro") == fields.GROUND, F.lit(False)).alias("ground")).repartition("hex")
    merged = rows.groupBy("hex", "snapshot_ts").agg(
        F.when(F.max("ground"), "ground").when(F.count("altitude") > 0, "air").alias("state"), F.max("callsign").alias("callsign"),
        F.min_by(F.struct("lat", "lon", "altitude"), F.when(located, F.struct("feed_id", "lat", "lon"))).alias("p"))
    return _segment_starts(merged, gap_s)


def flight_tracks(obs: DataFrame, gap_s: int = 900) -> DataFrame:
    """Each segment's positions ordered by time: hex, segment_start, n_points, points."""
    point = F.struct(F.col("snapshot_ts").alias("ts"), "p.lat", "p.lon", "p.altitude")
    return (sightings(obs, gap_s).filter("p is not null").groupBy("hex", "segment_start")
            .agg(F.array_sort(F.collect_list(point)).alias("points"))
            .select("hex", "segment_start", F.size("points").cast("bigint").alias("n_points"),
                    "points"))


def takeoffs_landings(obs: DataFrame, gap_s: int = 900) -> DataFrame:
    """Changes between ground and air within a segment, with the aircraft's position on the ground."""
    in_order = Window.partitionBy("hex").orderBy("snapshot_ts")
    before = F.lag(F.struct("segment_start", "state", "snapshot_ts", "p")).over(in_order)
    changes = (sightings(obs, gap_s).filter("state is not null").withColumn("before", before)
               .filter("before.segment_start = segment_start and before.state != state"))
    takeoff = F.col("before.state") == "ground"
    on_ground = F.when(takeoff, F.col("before.p")).otherwise(F.col("p"))
    return changes.select("hex", F.when(takeoff, "takeoff").otherwise("landing").alias("movement"), F.col("before.snapshot_ts").alias("from_ts"),
                          F.col("snapshot_ts").alias("to_ts"), on_ground["lat"].alias("lat"), on_ground["lon"].alias("lon"))


def position_jumps(obs: DataFrame, max_speed_kt: float = 1000.0) -> DataFrame:
    """Consecutive positions of one aircraft in one feed that imply more than ``max_speed_kt``."""
    located = _tracked(obs).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    per_time = (located.groupBy("feed_id", "hex", "snapshot_ts")
                .agg(F.min(F.struct("lat", "lon")).alias("p"))
                .select("feed_id", "hex", "snapshot_ts", "p.lat", "p.lon"))
    w = Window.partitionBy("feed_id", "hex").orderBy("snapshot_ts")
    paired = per_time.select(
        "feed_id", "hex",
        F.lag("snapshot_ts").over(w).alias("from_ts"), F.col("snapshot_ts").alias("to_ts"),
        F.lag("lat").over(w).alias("lat0"), F.lag("lon").over(w).alias("lon0"), "lat", "lon")
    dist = geo.great_circle_nm(F.col("lat0"), F.col("lon0"), F.col("lat"), F.col("lon"))
    hours = slots.seconds_between(F.col("from_ts"), F.col("to_ts")) / 3600.0
    return (paired.filter(F.col("from_ts").isNotNull())
            .select("feed_id", "hex", "from_ts", "to_ts", dist.alias("dist_nm"),
                    (dist / hours).alias("speed_kt"))
            .filter(F.col("speed_kt") > max_speed_kt))


def squawk_changes(obs: DataFrame) -> DataFrame:
    """Every change of transponder code per aircraft and feed."""
    per_time = (_tracked(obs).filter(F.col("squawk").isNotNull())
                .groupBy("feed_id", "hex", "snapshot_ts").agg(F.min("squawk").alias("squawk")))
    w = Window.partitionBy("feed_id", "hex").orderBy("snapshot_ts")
    prev = F.lag("squawk").over(w)
    return (per_time.select("feed_id", "hex", F.col("snapshot_ts").alias("changed_at"),
                            prev.alias("old_squawk"), F.col("squawk").alias("new_squawk"))
            .filter(F.col("old_squawk").isNotNull() & (F.col("old_squawk") != F.col("new_squawk"))))


def emergency_events(obs: DataFrame, gap_s: int = 600) -> DataFrame:
    """Episodes of emergency squawks or declared emergencies per aircraft and code."""
    squawking = F.col("squawk").isin(*fields.EMERGENCY_SQUAWKS)
    declared = F.col("emergency").isNotNull() & (F.col("emergency") != "none")
    code = F.when(squawking, F.col("squawk")).otherwise(F.col("emergency"))
    rows = (_tracked(obs).filter(squawking | declared)
            .select("hex", code.alias("code"), "snapshot_ts", "feed_id"))
    per_time = rows.groupBy("hex", "code", "snapshot_ts").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("feed_id").alias("feeds"))
    w = Window.partitionBy("hex", "code").orderBy("snapshot_ts")
    prev = F.lag("snapshot_ts").over(w)
    start = prev.isNull() | (slots.seconds_between(prev, F.col("snapshot_ts")) > gap_s)
    marked = per_time.withColumn("is_start", start).withColumn(
        "start_ts", F.max(F.when(F.col("is_start"), F.col("snapshot_ts"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (marked.groupBy("hex", "code", "start_ts")
            .agg(F.max("snapshot_ts").alias("end_ts"),
                 F.sum("n").cast("bigint").alias("n_observations"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("feeds")))).cast("bigint")
                 .alias("n_feeds"))
            .select("hex", "code", "start_ts", "end_ts", "n_observations", "n_feeds"))


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    p, q = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)


def proximity_pairs(obs: DataFrame, max_nm: float = 5.0, max_ft: float = 1000.0) -> DataFrame:
    """Pairs of airborne aircraft closer than ``max_nm`` and ``max_ft`` in one snapshot.

    Points go on a 3-D grid over the unit sphere with cells twice the chord
    of ``max_nm``.  Any pair within range lies in the same or an adjacent
    cell on each axis, on the side each point is nearest to, so each point
    looks up at most 2 x 2 x 2 cells: an equi-join on (feed, time, cell)
    instead of all pairs of a snapshot.
    """
    chord = 2.0 * math.sin(max_nm / (2.0 * geo.EARTH_RADIUS_NM))
    cell = 2.0 * chord
    rows = (_tracked(obs)
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                    & F.col("altitude").isNotNull())
            .select("feed_id", "snapshot_ts", "hex", "lat", "lon", "altitude"))
    x, y, z = _unit_vector(F.col("lat"), F.col("lon"))
    scaled = rows.select("*", (x / cell).alias("gx"), (y / cell).alias("gy"), (z / cell).alias("gz"))
    own = scaled.select(
        "feed_id", "snapshot_ts", "hex", "lat", "lon", "altitude",
        F.floor("gx").alias("cx"), F.floor("gy").alias("cy"), F.floor("gz").alias("cz"))

    def near(axis: str) -> Column:
        c = F.floor(F.col(axis))
        side = F.when(F.col(axis) - c >= 0.5, c + 1).otherwise(c - 1)
        return F.array(c, side)

    probes = scaled.select(
        "feed_id", "snapshot_ts", F.col("hex").alias("hex_a"), F.col("lat").alias("lat_a"),
        F.col("lon").alias("lon_a"), F.col("altitude").alias("alt_a"),
        F.explode(near("gx")).alias("cx"), near("gy").alias("ny"), near("gz").alias("nz"))
    probes = probes.select("*", F.explode("ny").alias("cy")).select(
        "*", F.explode("nz").alias("cz")).drop("ny", "nz")
    cand = probes.join(own, ["feed_id", "snapshot_ts", "cx", "cy", "cz"]).filter(
        F.col("hex_a") < F.col("hex"))
    dist = geo.great_circle_nm(F.col("lat_a"), F.col("lon_a"), F.col("lat"), F.col("lon"))
    vert = F.abs(F.col("alt_a") - F.col("altitude"))
    close = (cand.select("feed_id", "snapshot_ts", "hex_a", F.col("hex").alias("hex_b"),
                         dist.alias("dist_nm"), vert.alias("vert_ft"))
             .filter((F.col("dist_nm") < max_nm) & (F.col("vert_ft") < max_ft)))
    return (close.groupBy("feed_id", "snapshot_ts", "hex_a", "hex_b")
            .agg(F.min(F.struct("dist_nm", "vert_ft")).alias("m"))
            .select("feed_id", "snapshot_ts", "hex_a", "hex_b", "m.dist_nm", "m.vert_ft"))


def aircraft_minutes(obs: DataFrame) -> DataFrame:
    """Distinct (feed_id, hex, minute) an aircraft was heard by a feed."""
    return (_tracked(obs)
            .select("feed_id", "hex", slots.minute_start(F.col("snapshot_ts")).alias("minute"))
            .distinct())


def cross_feed_overlap(obs: DataFrame) -> DataFrame:
    """Aircraft-minutes and aircraft that each pair of feeds shares.

    Each feed's minutes with an aircraft are one list per day, so feeds are
    paired once for each aircraft and day, not for each minute.
    """
    lists = (aircraft_minutes(obs).groupBy("hex", F.col("minute").cast("date").alias("day"), "feed_id")
             .agg(F.collect_list("minute").alias("minutes")))
    a = lists.select("hex", "day", F.col("feed_id").alias("feed_a"), F.col("minutes").alias("minutes_a"))
    b = lists.select("hex", "day", F.col("feed_id").alias("feed_b"), F.col("minutes").alias("minutes_b"))
    shared = (a.join(b, ["hex", "day"]).filter("feed_a < feed_b")
              .select("feed_a", "feed_b", "hex", F.size(F.array_intersect("minutes_a", "minutes_b")).alias("n")).filter("n > 0"))
    return shared.groupBy("feed_a", "feed_b").agg(
        F.sum("n").alias("n_shared_minutes"), F.count_distinct("hex").alias("n_shared_aircraft"))


def feed_networks(feeds: DataFrame, obs: DataFrame) -> DataFrame:
    """Feeds linked by shared aircraft-minutes, directly or through others: ``component_id`` and ``component_size``.

    Each feed is linked to the least feed that heard the same aircraft in the
    same minute, which connects what all pairs would.
    """
    seen = aircraft_minutes(obs)
    least = seen.groupBy("hex", "minute").agg(F.min("feed_id").alias("b"))
    roots = component_roots(seen.join(least, ["hex", "minute"]).select(F.col("feed_id").alias("a"), "b").distinct())
    labelled = (feeds.join(roots, feeds.feed_id == roots.id, "left")
                .select("feed_id", F.coalesce("root", "feed_id").alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("feed_id", "component_id", "component_size")


def cross_feed_dedup(obs: DataFrame) -> DataFrame:
    """One best row per aircraft and time across feeds.

    The chosen row has the least ``seen``, then the greatest ``rssi``, the
    smallest feed, the greatest altitude, the smallest lat and lon; nulls
    lose every comparison.  ``min_by`` combines map-side, so an aircraft heard
    by many feeds never gathers all its rows in one place.
    """
    pick = F.struct("feed_id", "seen", "rssi", "altitude", "lat", "lon")
    rank_key = F.struct(
        F.col("seen").isNull().alias("seen_null"), F.col("seen"),
        F.col("rssi").isNull().alias("rssi_null"), (-F.col("rssi")).alias("neg_rssi"),
        F.col("feed_id"),
        F.col("altitude").isNull().alias("alt_null"), (-F.col("altitude")).alias("neg_alt"),
        F.col("lat").isNull().alias("lat_null"), F.col("lat"),
        F.col("lon").isNull().alias("lon_null"), F.col("lon"))
    return (_tracked(obs).groupBy("hex", "snapshot_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("feed_id").alias("n_feeds"),
                 F.min_by(pick, rank_key).alias("b"))
            .select("hex", "snapshot_ts", "n_rows", "n_feeds", "b.feed_id", "b.seen", "b.rssi",
                    "b.altitude", "b.lat", "b.lon"))
