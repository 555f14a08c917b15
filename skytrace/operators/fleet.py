"""Observations against the aircraft registry and the type table.

Observations are first reduced to one row per aircraft (or aircraft and
day), so joins against the registry touch one row per aircraft, not per
observation.  The type table has a fixed size (one row per aircraft type) and
is broadcast; the registry grows with the fleet and is left to the planner,
which broadcasts it only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import fields

UNKNOWN = "unknown"


def registry_by_address(registry: DataFrame) -> DataFrame:
    """Registry keyed by lower-case hex; the latest entry wins when case variants collide."""
    entry = F.struct("registration", "type_code", "operator", "db_flags", "updated_at")
    return (registry.groupBy(F.lower("hex").alias("hex_lc"))
            .agg(F.max_by(entry, F.col("updated_at")).alias("e"))
            .select("hex_lc", "e.registration", "e.type_code", "e.operator",
                    F.col("e.db_flags").alias("reg_db_flags")))


def aircraft_enriched(obs: DataFrame, registry: DataFrame, types: DataFrame) -> DataFrame:
    """One row per tracked hex with type, registration and operator, registry first."""
    seen = (obs.filter(F.col("hex").isNotNull()).groupBy("hex")
            .agg(F.max("r").alias("obs_r"), F.max("t").alias("obs_t"),
                 F.count(F.lit(1)).alias("n_observations"))
            .withColumn("hex_lc", F.lower("hex")))
    reg = registry_by_address(registry).withColumn("in_registry", F.lit(True))
    td = F.broadcast(types.select(F.col("code").alias("type_code"), "wtc",
                                  F.trim("manufacturer").alias("manufacturer")))
    joined = seen.join(reg, "hex_lc", "left").select(
        "hex",
        F.coalesce(F.trim("registration"), F.col("obs_r")).alias("registration"),
        F.coalesce(F.col("type_code"), F.col("obs_t")).alias("type_code"),
        "operator",
        F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
        "n_observations")
    return joined.join(td, "type_code", "left").select(
        "hex", "registration", "type_code", "operator", "wtc", "manufacturer", "in_registry",
        "n_observations")


def unknown_aircraft(obs: DataFrame, registry: DataFrame) -> DataFrame:
    """Plain addresses seen in the feeds that the registry does not know (ignoring case)."""
    per = (obs.filter(fields.is_address(F.col("hex"))).groupBy("hex")
           .agg(F.count(F.lit(1)).alias("n_observations"),
                F.count_distinct("feed_id").alias("n_feeds"),
                F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"))
           .withColumn("hex_lc", F.lower("hex")))
    known = registry.select(F.lower("hex").alias("hex_lc")).distinct()
    return per.join(known, "hex_lc", "left_anti").select(
        "hex", "n_observations", "n_feeds", "first_seen", "last_seen")


def registry_mismatch(obs: DataFrame, registry: DataFrame) -> DataFrame:
    """Reported registration or type that differs from the registry entry."""
    reported = (obs.filter(F.col("hex").isNotNull())
                .groupBy(F.lower("hex").alias("hex_lc"), "r", "t")
                .agg(F.count(F.lit(1)).alias("n")))
    reg = registry_by_address(registry)
    joined = reported.join(reg, "hex_lc")
    r_obs, r_reg = F.trim("r"), F.trim("registration")
    checks = F.array(
        F.when(F.col("r").isNotNull() & F.col("registration").isNotNull() & (r_obs != r_reg),
               F.struct(F.lit("r").alias("field"), r_obs.alias("observed"),
                        r_reg.alias("registered"))),
        F.when(F.col("t").isNotNull() & F.col("type_code").isNotNull()
               & (F.col("t") != F.col("type_code")),
               F.struct(F.lit("t").alias("field"), F.col("t").alias("observed"),
                        F.col("type_code").alias("registered"))))
    flat = joined.select("hex_lc", "n", F.explode(checks).alias("c")).filter(F.col("c").isNotNull())
    return (flat.groupBy(F.col("hex_lc").alias("hex"), F.col("c.field").alias("field"),
                         F.col("c.observed").alias("observed"),
                         F.col("c.registered").alias("registered"))
            .agg(F.sum("n").cast("bigint").alias("n_observations")))


def military_aircraft_seen(obs: DataFrame, registry: DataFrame) -> DataFrame:
    """Per military aircraft (feed flags or registry flags) and day: when, how high, feeds."""
    daily = (obs.filter(F.col("hex").isNotNull()).groupBy("hex", "day")
             .agg(F.count(F.lit(1)).alias("n_observations"),
                  F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"),
                  F.max("altitude").alias("max_alt"),
                  F.count_distinct("feed_id").alias("n_feeds"),
                  F.max(F.coalesce(fields.is_military(F.col("db_flags")), F.lit(False)))
                  .alias("flag_seen")))
    reg = registry_by_address(registry).select(
        "hex_lc", fields.is_military(F.col("reg_db_flags")).alias("flag_registry"))
    joined = daily.withColumn("hex_lc", F.lower("hex")).join(reg, "hex_lc", "left")
    military = (F.max("flag_seen").over(Window.partitionBy("hex"))
                | F.coalesce(F.col("flag_registry"), F.lit(False)))
    return (joined.withColumn("military", military).filter("military")
            .select("hex", "day", "n_observations", "first_seen", "last_seen", "max_alt",
                    "n_feeds"))


def manufacturer_activity(enriched: DataFrame) -> DataFrame:
    """Distinct aircraft and their rows per manufacturer (case and outer spaces ignored).

    ``enriched`` holds one row per aircraft with its observation count.
    """
    maker = F.coalesce(F.lower(F.trim("manufacturer")), F.lit(UNKNOWN))
    return (enriched.withColumn("manufacturer", maker).groupBy("manufacturer")
            .agg(F.count(F.lit(1)).alias("n_aircraft"),
                 F.sum("n_observations").cast("bigint").alias("n_observations")))


def operator_activity(obs: DataFrame, registry: DataFrame) -> DataFrame:
    """Per day and registered operator: distinct aircraft, airborne rows, all rows."""
    daily = (obs.groupBy("day", "hex")
             .agg(F.count_if(F.col("altitude").isNotNull()).alias("n_airborne"),
                  F.count(F.lit(1)).alias("n_observations"))
             .withColumn("hex_lc", F.lower("hex")))
    reg = registry_by_address(registry).select("hex_lc", "operator")
    joined = daily.join(reg, "hex_lc", "left").withColumn(
        "operator", F.coalesce("operator", F.lit(UNKNOWN)))
    return joined.groupBy("day", "operator").agg(
        F.count("hex").alias("n_aircraft"),
        F.sum("n_airborne").cast("bigint").alias("n_airborne"),
        F.sum("n_observations").cast("bigint").alias("n_observations"))


def wake_category_distribution(obs: DataFrame, enriched: DataFrame) -> DataFrame:
    """Distinct aircraft per wake category per day ('unknown' without a type match)."""
    seen = obs.filter(F.col("hex").isNotNull()).select("day", "hex").distinct()
    wtc = enriched.select("hex", F.coalesce("wtc", F.lit(UNKNOWN)).alias("wtc"))
    return (seen.join(wtc, "hex", "left")
            .withColumn("wtc", F.coalesce("wtc", F.lit(UNKNOWN)))
            .groupBy("day", "wtc").agg(F.count(F.lit(1)).alias("n_aircraft")))
