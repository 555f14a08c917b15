"""What happened around a moment or an outage: positions at events, flights out of sight, positions for a map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators import timejoins, tracks


def event_positions(obs: DataFrame) -> DataFrame:
    """Each emergency and change of transponder code with the aircraft's last known position, from any feed.

    A change that several feeds hear at once is one event.
    """
    emergencies = tracks.emergency_events(obs).select(F.lit("emergency").alias("event"), "hex", F.col("start_ts").alias("event_ts"), "code")
    changes = tracks.squawk_changes(obs).select(F.lit("code_change").alias("event"), "hex", F.col("changed_at").alias("event_ts"),
                                                F.col("new_squawk").alias("code")).distinct()
    points = tracks.track_points(obs).select("hex", F.col("snapshot_ts").alias("pos_ts"), "lat", "lon")
    return timejoins.last_before(emergencies.unionByName(changes), points, "hex", "event_ts", "pos_ts", ["lat", "lon"])


def hidden_flights(outages: DataFrame, obs: DataFrame, gap_s: int = 900) -> DataFrame:
    """Flight segments that overlap an outage of a feed that heard them, and whether any feed heard the aircraft meanwhile.

    ``outages`` has ``feed_id``, ``gap_start`` and ``gap_end``.
    """
    times = tracks.segment_times(obs, gap_s)
    spans = times.groupBy("hex", "segment_start").agg(F.max("snapshot_ts").alias("segment_end"))
    heard = (obs.select("feed_id", "hex", "snapshot_ts").distinct().join(times, ["hex", "snapshot_ts"])
             .select("feed_id", "hex", "segment_start").distinct().join(spans, ["hex", "segment_start"]))
    pairs = timejoins.overlapping(outages.select("feed_id", "gap_start", "gap_end"), heard, ["feed_id"],
                                  ("gap_start", "gap_end"), ("segment_start", "segment_end"))
    # heard during the outage: the last time up to its end is not before its start
    seen = timejoins.last_before(pairs, times.select("hex", F.col("snapshot_ts").alias("seen_ts")), "hex", "gap_end", "seen_ts", [])
    return seen.select("feed_id", "gap_start", "gap_end", "hex", "segment_start", "segment_end",
                       F.coalesce(F.col("seen_ts") >= F.col("gap_start"), F.lit(False)).alias("covered"))


def last_positions(obs: DataFrame, window_s: int = 3600) -> DataFrame:
    """Latest position of every aircraft in each window of ``window_s`` seconds from midnight.

    At equal times the smallest feed counts, then the smallest lat and lon, then
    the greatest altitude and track.
    """
    located = obs.filter("hex is not null and lat is not null and lon is not null")
    midnight = F.col("snapshot_ts").cast("date").cast("timestamp_ntz")
    window = F.floor(F.timestamp_diff("SECOND", midnight, F.col("snapshot_ts")) / window_s) * window_s
    order = F.struct((-timejoins.seconds_of(F.col("snapshot_ts"))).alias("age"), F.col("feed_id").isNull().alias("no_feed"), "feed_id", "lat", "lon",
                     *(c for name in ("altitude", "track") for c in (F.col(name).isNull().alias(f"no_{name}"), (-F.col(name)).alias(f"less_{name}"))))
    return (located.groupBy(F.timestamp_add("SECOND", window, midnight).alias("window_start"), "hex")
            .agg(F.min_by(F.struct(F.col("snapshot_ts").alias("seen_at"), "lat", "lon", "altitude", "track"), order).alias("p"))
            .select("window_start", "hex", "p.*"))
