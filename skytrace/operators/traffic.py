"""Traffic analyses over stored observations.

All are aggregates with partial (map-side) combining; top-k questions use a
global ``TakeOrderedAndProject`` or a per-group ``row_number`` filter, which
Spark turns into a partial window group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import fields, slots

UNKNOWN = "unknown"


def _tracked(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("hex").isNotNull())


def _count_rows() -> Column:
    return F.count(F.lit(1))


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows of ``df`` by ``order`` with rank 1..k (global top-k)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def aircraft_peaks(obs: DataFrame, type_col: str | None = "t",
                   by: list[str] | None = None) -> DataFrame:
    """Per aircraft (and ``by`` keys): greatest altitude and greatest non-null type.

    Aircraft without any numeric altitude are dropped.  The type is the
    greatest over all the aircraft's rows, so a peak row without one keeps it.
    """
    keys = list(by or []) + ["hex"]
    aircraft_type = F.max(type_col) if type_col else F.lit(None).cast("string")
    return (_tracked(obs).groupBy(*keys)
            .agg(F.max("altitude").alias("max_alt"), aircraft_type.alias("aircraft_type"))
            .filter(F.col("max_alt").isNotNull()))


def highest_aircraft(obs: DataFrame, k: int = 10, type_col: str | None = "t") -> DataFrame:
    """The ``k`` aircraft that flew highest, ties by hex: rank, hex, max_alt, aircraft_type."""
    peaks = aircraft_peaks(obs, type_col)
    ranked = _ranked(peaks, [F.col("max_alt").desc(), F.col("hex").asc()], k)
    return ranked.select("rank", "hex", "max_alt", "aircraft_type")


def highest_aircraft_types(obs: DataFrame, k: int = 10, type_col: str | None = "t") -> DataFrame:
    """How many of the ``k`` highest aircraft have each type (null is a group)."""
    return (highest_aircraft(obs, k, type_col).groupBy("aircraft_type")
            .agg(_count_rows().alias("n_aircraft")))


def _top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k))


def highest_aircraft_per_day(obs: DataFrame, k: int = 10, type_col: str | None = "t"
                             ) -> DataFrame:
    """Each day's ``k`` highest aircraft, ranked within the day."""
    peaks = aircraft_peaks(obs, type_col, by=["day"])
    top = _top_per_group(peaks, ["day"], [F.col("max_alt").desc(), F.col("hex").asc()], k)
    return top.select("day", "rank", "hex", "max_alt", "aircraft_type")


def aircraft_categories(obs: DataFrame) -> DataFrame:
    """Per distinct hex: its greatest non-null category, else 'unknown'."""
    return (_tracked(obs).groupBy("hex")
            .agg(F.coalesce(F.max("category"), F.lit(UNKNOWN)).alias("category")))


def highest_aircraft_per_category(obs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest aircraft in each emitter category."""
    per = (_tracked(obs).groupBy("hex")
           .agg(F.coalesce(F.max("category"), F.lit(UNKNOWN)).alias("category"),
                F.max("altitude").alias("max_alt"))
           .filter(F.col("max_alt").isNotNull()))
    top = _top_per_group(per, ["category"], [F.col("max_alt").desc(), F.col("hex").asc()], k)
    return top.select("category", "rank", "hex", "max_alt")


def category_distribution(obs: DataFrame, unit: str = "aircraft") -> DataFrame:
    """Rows behind the category chart.

    ``unit='aircraft'``: each distinct hex once under its greatest category.
    ``unit='observation'``: every row under its own category (null as unknown).
    """
    if unit == "aircraft":
        return aircraft_categories(obs).groupBy("category").agg(_count_rows().alias("n"))
    if unit == "observation":
        return (obs.select(F.coalesce("category", F.lit(UNKNOWN)).alias("category"))
                .groupBy("category").agg(_count_rows().alias("n")))
    raise ValueError(f"unit must be 'aircraft' or 'observation', not {unit!r}")


def type_distribution(obs: DataFrame) -> DataFrame:
    """Distinct aircraft per greatest reported type designator (null is a group)."""
    return (_tracked(obs).groupBy("hex").agg(F.max("t").alias("t"))
            .groupBy("t").agg(_count_rows().alias("n_aircraft")))


def unique_aircraft_per_day(obs: DataFrame) -> DataFrame:
    """Exact distinct non-null hex per day, over all feeds."""
    return obs.groupBy("day").agg(F.count_distinct("hex").alias("n_aircraft"))


def day_report(obs: DataFrame, added: DataFrame) -> DataFrame:
    """Per day of ``obs``: snapshots among the rows ``added`` last, distinct aircraft, the highest ones, and categories."""
    new = added.groupBy("day").agg(F.count_distinct("feed_id", "snapshot_ts").alias("n_added"))
    ranked = highest_aircraft_per_day(obs).groupBy("day").agg(F.array_sort(F.collect_list(
        F.struct("rank", "hex", "max_alt", "aircraft_type"))).alias("highest"))
    per_category = (_tracked(obs).groupBy("day", "hex").agg(F.coalesce(F.max("category"), F.lit(UNKNOWN)).alias("category"))
                    .groupBy("day", "category").agg(_count_rows().alias("n")))
    categories = per_category.groupBy("day").agg(F.array_sort(F.collect_list(F.struct("category", "n"))).alias("categories"))
    days = unique_aircraft_per_day(obs)
    for part in (new, ranked, categories):
        days = days.join(part, "day", "left")
    return days.select(
        "day", F.coalesce("n_added", F.lit(0)).alias("n_snapshots_added"), "n_aircraft",
        F.coalesce("highest", F.array().cast(ranked.schema["highest"].dataType)).alias("highest"),
        F.coalesce("categories", F.array().cast(categories.schema["categories"].dataType)).alias("categories"))


def approx_unique_aircraft_per_day(obs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct hex per day: fixed memory per day, ~rsd relative error."""
    return obs.groupBy("day").agg(
        F.approx_count_distinct("hex", rsd).cast("bigint").alias("n_aircraft_approx"))


def unique_aircraft_per_feed_day(obs: DataFrame) -> DataFrame:
    """Distinct aircraft and rows per feed and day."""
    return obs.groupBy("feed_id", "day").agg(
        F.count_distinct("hex").alias("n_aircraft"), _count_rows().alias("n_observations"))


def heavy_hitter_aircraft(obs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` aircraft with most observations, ties by hex, with their feed count."""
    per = _tracked(obs).groupBy("hex").agg(
        _count_rows().alias("n_observations"), F.count_distinct("feed_id").alias("n_feeds"))
    ranked = _ranked(per, [F.col("n_observations").desc(), F.col("hex").asc()], k)
    return ranked.select("rank", "hex", "n_observations", "n_feeds")


def new_aircraft_per_day(obs: DataFrame) -> DataFrame:
    """Per day: aircraft seen for the first time, and aircraft seen on an earlier day."""
    seen = _tracked(obs).select("day", "hex").distinct()
    first = seen.withColumn("first_day", F.min("day").over(Window.partitionBy("hex")))
    return first.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).alias("n_new"),
        F.count_if(F.col("day") > F.col("first_day")).alias("n_returning"))


def altitude_band_histogram(obs: DataFrame, band_ft: int = 1000) -> DataFrame:
    """Rows and distinct aircraft per altitude band of ``band_ft`` per day."""
    band = (F.floor(F.col("altitude") / band_ft) * band_ft).cast("bigint")
    return (obs.filter(F.col("altitude").isNotNull()).withColumn("band_ft", band)
            .groupBy("day", "band_ft")
            .agg(_count_rows().alias("n_observations"),
                 F.count_distinct("hex").alias("n_aircraft")))


def ground_share_per_hour(obs: DataFrame) -> DataFrame:
    """Share of rows reporting 'ground' per hour over all feeds."""
    return (obs.withColumn("hour_start", slots.hour_start(F.col("snapshot_ts")))
            .groupBy("hour_start")
            .agg(_count_rows().alias("n_observations"),
                 F.count_if(F.col("alt_baro") == fields.GROUND).alias("n_ground"))
            .withColumn("ground_share",
                        (F.col("n_ground") / F.col("n_observations")).cast("double")))


def grid_density_hourly(obs: DataFrame) -> DataFrame:
    """Rows and distinct aircraft per one-degree cell per hour."""
    return (obs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(slots.hour_start(F.col("snapshot_ts")).alias("hour_start"),
                    F.floor("lat").cast("int").alias("lat_cell"),
                    F.floor("lon").cast("int").alias("lon_cell"), "hex")
            .groupBy("hour_start", "lat_cell", "lon_cell")
            .agg(_count_rows().alias("n_observations"),
                 F.count_distinct("hex").alias("n_aircraft")))


def hourly_traffic_peak(obs: DataFrame) -> DataFrame:
    """Each feed's busiest hour of each day by distinct aircraft (ties: earliest)."""
    hourly = (_tracked(obs)
              .withColumn("hour_start", slots.hour_start(F.col("snapshot_ts")))
              .groupBy("feed_id", "day", "hour_start")
              .agg(F.count_distinct("hex").alias("n_aircraft")))
    best = F.min_by(F.struct("hour_start", "n_aircraft"),
                    F.struct(-F.col("n_aircraft"), F.col("hour_start")))
    return (hourly.groupBy("feed_id", "day").agg(best.alias("b"))
            .select("feed_id", "day", F.col("b.hour_start").alias("peak_hour_start"),
                    F.col("b.n_aircraft").alias("n_aircraft")))


def traffic_rollup(obs: DataFrame) -> DataFrame:
    """Rows and distinct aircraft per hour, feed-day, day and in total, in one result.

    Only groups with rows appear; counts of distinct aircraft do not add up
    across levels.
    """
    # One row per (day, feed, hour, hex) with its row count before the rollup:
    # the grouping-set expansion then works on aircraft-hours, not observations.
    hourly = (obs.select("day", "feed_id",
                         slots.hour_start(F.col("snapshot_ts")).alias("hour_start"), "hex")
              .groupBy("day", "feed_id", "hour_start", "hex")
              .agg(_count_rows().alias("n")))
    rolled = hourly.rollup("day", "feed_id", "hour_start").agg(
        F.sum("n").cast("bigint").alias("n_observations"),
        F.count_distinct("hex").alias("n_aircraft"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "hour").when(F.col("gid") == 1, "feed_day")
             .when(F.col("gid") == 3, "day").otherwise("total"))
    return rolled.select(level.alias("level"), "day", "feed_id", "hour_start",
                         "n_observations", "n_aircraft")


def aircraft_daily_summary(obs: DataFrame) -> DataFrame:
    """Per aircraft and day: first/last seen, altitude range, ground rows, feeds, callsigns."""
    call = fields.callsign(F.col("flight"))
    return (_tracked(obs).groupBy("day", "hex").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
        _count_rows().alias("n_observations"),
        F.max("altitude").alias("max_alt"), F.min("altitude").alias("min_alt"),
        F.count_if(F.col("alt_baro") == fields.GROUND).alias("n_ground"),
        F.array_sort(F.collect_set("feed_id")).alias("feeds"),
        F.array_sort(F.collect_set(call)).alias("callsigns")))


def callsign_changes(obs: DataFrame) -> DataFrame:
    """Aircraft that used two or more callsigns in a day."""
    call = fields.callsign(F.col("flight"))
    per = _tracked(obs).groupBy("day", "hex").agg(F.array_sort(F.collect_set(call)).alias("callsigns"))
    return (per.withColumn("n_callsigns", F.size("callsigns").cast("bigint"))
            .filter(F.col("n_callsigns") >= 2)
            .select("day", "hex", "n_callsigns", "callsigns"))


def callsign_prefix_activity(obs: DataFrame) -> DataFrame:
    """Traffic per airline-style callsign prefix per day."""
    call = fields.callsign(F.col("flight"))
    with_prefix = (_tracked(obs).select("day", "hex", call.alias("callsign"))
                   .withColumn("prefix", fields.callsign_prefix(F.col("callsign")))
                   .filter(F.col("prefix").isNotNull()))
    return with_prefix.groupBy("day", "prefix").agg(
        F.count_distinct("hex").alias("n_aircraft"),
        F.count_distinct("callsign").alias("n_callsigns"),
        _count_rows().alias("n_observations"))


def climb_descent_extremes(obs: DataFrame) -> DataFrame:
    """Per day, the steepest climb and steepest descent observation."""
    rows = _tracked(obs).filter(F.col("baro_rate").isNotNull())
    payload = F.struct("hex", "feed_id", "snapshot_ts", "baro_rate", "altitude")
    tie = [F.col("hex"), F.col("snapshot_ts"), F.col("feed_id")]
    per_day = rows.groupBy("day").agg(
        F.min_by(payload, F.struct(-F.col("baro_rate"), *tie)).alias("climb"),
        F.min_by(payload, F.struct(F.col("baro_rate"), *tie)).alias("descent"))
    both = per_day.select("day", F.inline(F.array(
        F.struct(F.lit("climb").alias("kind"), F.col("climb").alias("o")),
        F.struct(F.lit("descent").alias("kind"), F.col("descent").alias("o")))))
    return both.select("day", "kind", "o.hex", "o.feed_id", "o.snapshot_ts", "o.baro_rate",
                       "o.altitude")


def altitude_disagreement(obs: DataFrame) -> DataFrame:
    """Geometric minus barometric altitude per feed."""
    diff = F.col("alt_geom") - F.col("altitude")
    return (obs.filter(F.col("altitude").isNotNull() & F.col("alt_geom").isNotNull())
            .withColumn("diff", diff.cast("double"))
            .groupBy("feed_id")
            .agg(_count_rows().alias("n"), F.avg("diff").alias("avg_diff"),
                 F.max(F.abs("diff")).alias("max_abs_diff"),
                 F.count_if(F.abs("diff") > 1000).alias("n_over_1000")))


def approx_altitude_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 altitude per feed (rank error about n / accuracy)."""
    q = F.percentile_approx("altitude", [0.5, 0.9, 0.99], accuracy)
    return (obs.filter(F.col("altitude").isNotNull()).groupBy("feed_id")
            .agg(_count_rows().alias("n"), q.alias("q"))
            .select("feed_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def hex_format_violations(obs: DataFrame) -> DataFrame:
    """Identifiers that are not plain 24-bit addresses, with counts and a reason."""
    bad = _tracked(obs).filter(~fields.is_address(F.col("hex")))
    reason = F.when(F.col("hex").rlike(fields.NON_ADDRESS_PATTERN), "non_address").otherwise(
        "malformed")
    return (bad.groupBy("hex").agg(_count_rows().alias("n_observations"))
            .withColumn("reason", reason))


def observations_per_hour(snapshots: DataFrame, obs: DataFrame) -> DataFrame:
    """Per feed and hour with a valid snapshot: snapshots, rows and distinct aircraft."""
    snaps = (snapshots.withColumn("hour_start", slots.hour_start(F.col("snapshot_ts")))
             .groupBy("feed_id", "hour_start").agg(_count_rows().alias("n_snapshots")))
    rows = (obs.withColumn("hour_start", slots.hour_start(F.col("snapshot_ts")))
            .groupBy("feed_id", "hour_start")
            .agg(_count_rows().alias("n_observations"),
                 F.count_distinct("hex").alias("n_aircraft")))
    joined = snaps.join(rows, ["feed_id", "hour_start"], "left")
    return joined.select("feed_id", "hour_start", "n_snapshots",
                         F.coalesce("n_observations", F.lit(0)).cast("bigint").alias("n_observations"),
                         F.coalesce("n_aircraft", F.lit(0)).cast("bigint").alias("n_aircraft"))


def snapshot_size_stats(snapshots: DataFrame) -> DataFrame:
    """Aircraft per snapshot per feed and day: count, min, max, mean, empty ones."""
    size = F.coalesce(F.col("n_aircraft"), F.lit(0)).cast("bigint")
    return (snapshots.withColumn("size", size).groupBy("feed_id", "day")
            .agg(_count_rows().alias("n_snapshots"), F.min("size").alias("min_size"),
                 F.max("size").alias("max_size"), F.avg("size").cast("double").alias("avg_size"),
                 F.count_if(F.col("size") == 0).alias("n_empty")))


def downsample_minutely(snapshots: DataFrame, obs: DataFrame) -> DataFrame:
    """Observations of each feed's earliest valid snapshot per minute (empty ones count)."""
    chosen = (snapshots.groupBy("feed_id", slots.minute_start(F.col("snapshot_ts")).alias("minute"))
              .agg(F.min("snapshot_ts").alias("snapshot_ts"))
              .select("feed_id", "snapshot_ts"))
    return obs.join(chosen, ["feed_id", "snapshot_ts"], "left_semi")
