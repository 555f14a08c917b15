"""Behaviour models over observations: category imputation and holding patterns.

Category imputation learns, per emitter category, the mean and spread of a
few per-aircraft features (typical and peak altitude, typical and peak ground
speed, share of ground reports) with plain aggregates, then assigns each
aircraft that never reports a category to the nearest standardized centroid.
The model has one entry per category, a small fixed code set, and scores
each aircraft through literal column expressions, without a join.

Holding patterns: over each aircraft's last ten minutes, the sum of its signed
turns, its altitude band and the size of the area it covered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import fields, geo, slots
from skytrace.session import stage_table

FEATURES = ["med_alt", "max_alt", "med_gs", "max_gs", "ground_share"]


def aircraft_features(obs: DataFrame) -> DataFrame:
    """Per aircraft: movement features (null if never reported) and its greatest category (null if none)."""
    ground = (F.col("alt_baro") == fields.GROUND).cast("double")
    return (obs.filter(F.col("hex").isNotNull()).groupBy("hex").agg(
        F.percentile_approx("altitude", 0.5, 1000).alias("med_alt"), F.max("altitude").alias("max_alt"),
        F.percentile_approx("gs", 0.5, 1000).alias("med_gs"), F.max("gs").alias("max_gs"),
        F.avg(F.coalesce(ground, F.lit(0.0))).alias("ground_share"),
        F.max("category").alias("category")))


@dataclass
class CategoryModel:
    """Per-category feature means and global feature spreads (one entry per category)."""

    means: dict[str, dict[str, float | None]]
    spreads: dict[str, float]


def category_centroids(features: DataFrame) -> CategoryModel:
    """Fit the nearest-centroid model: two small aggregates over aircraft that report a category.

    The result has one entry per emitter category (a small, fixed code set),
    so it is brought to the Spark driver as model parameters.
    """
    known = features.filter(F.col("category").isNotNull())
    spread_row = known.agg(*[F.stddev_pop(c).alias(c) for c in FEATURES]).first()
    rows = known.groupBy("category").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
    spreads = {c: float(spread_row[c] or 0.0) for c in FEATURES}
    means = {r["category"]: {c: r[c] for c in FEATURES} for r in rows}
    return CategoryModel(means, spreads)


def assign_categories(features: DataFrame, model: CategoryModel) -> DataFrame:
    """Nearest centroid per aircraft in standardized feature space (no join: literal centres)."""
    if not model.means:
        return features.select("hex", F.lit(None).cast("string").alias("predicted_category"),
                               F.lit(None).cast("double").alias("distance"))

    def distance(centre: dict[str, float | None]):
        # a feature that the aircraft or the category lacks counts as one spread apart
        terms = [F.coalesce(F.pow((F.col(c) - F.lit(centre[c])) / F.lit(max(model.spreads[c], 1e-9)), 2), F.lit(1.0))
                 for c in FEATURES]
        return F.sqrt(sum(terms[1:], terms[0]))

    candidates = F.array(*[F.struct(distance(mu).alias("d"), F.lit(cat).alias("candidate"))
                           for cat, mu in sorted(model.means.items())])
    best = F.array_min(candidates)
    return features.select("hex", best.getField("candidate").alias("predicted_category"),
                           best.getField("d").alias("distance"))


def category_imputation(obs: DataFrame) -> DataFrame:
    """Predicted category for each aircraft that never reports one."""
    feats = stage_table(aircraft_features(obs), "aircraft-features")
    model = category_centroids(feats)
    unknown = feats.filter(F.col("category").isNull())
    return assign_categories(unknown, model)


def holding_patterns(obs: DataFrame, window_s: int = 600, min_turn_deg: float = 720.0,
                     max_alt_range_ft: float = 500.0, max_extent_nm: float = 15.0,
                     max_gap_s: int = 60) -> DataFrame:
    """Holds: at least two full turns the same way within ``window_s``, at steady altitude in a small area.

    Turns are signed, so a heading that wobbles adds up to nothing.  The
    window slides from point to point, so a hold is found wherever it begins;
    a gap of over ``max_gap_s`` ends it.  One row per hold: overlapping
    windows of one aircraft that qualify are one hold.
    """
    pts = (obs.filter(F.col("hex").isNotNull() & F.col("track").isNotNull()
                      & F.col("lat").isNotNull() & F.col("lon").isNotNull())
           .groupBy("hex", "snapshot_ts")
           .agg(F.min_by(F.struct("track", "lat", "lon", "altitude"), F.col("feed_id")).alias("p"))
           .select("hex", "snapshot_ts", F.floor(slots.epoch_seconds(F.col("snapshot_ts"))).alias("at"), "p.*"))
    by_time = Window.partitionBy("hex").orderBy("at")
    apart = F.col("at") - F.lag("at").over(by_time)
    turn = F.pmod(F.col("track") - F.lag("track").over(by_time) + 540.0, F.lit(360.0)) - 180.0
    pts = pts.withColumn("new", F.coalesce(apart > max_gap_s, F.lit(True))).withColumn("turn", F.when(~F.col("new"), turn).otherwise(0.0))
    pts = pts.withColumn("run", F.count_if("new").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    recent = Window.partitionBy("hex", "run").orderBy("at").rangeBetween(-window_s, Window.currentRow)

    def over(value) -> Column:
        return value.over(recent)

    seen = pts.select(
        "hex", "run", "at", "snapshot_ts", over(F.min("snapshot_ts")).alias("since"), F.abs(over(F.sum("turn"))).alias("turned"),
        over(F.min("altitude")).alias("low"), over(F.max("altitude")).alias("high"),
        geo.great_circle_nm(over(F.min("lat")), over(F.min("lon")), over(F.max("lat")), over(F.max("lon"))).alias("extent"))
    holding = seen.filter((F.col("turned") >= min_turn_deg) & (F.col("extent") <= max_extent_nm)
                          & (F.col("high") - F.col("low") <= max_alt_range_ft))
    after = F.lag("snapshot_ts").over(Window.partitionBy("hex").orderBy("at"))
    joined = holding.withColumn("begins", F.coalesce(F.col("since") > after, F.lit(True)))
    numbered = joined.withColumn("hold", F.count_if("begins").over(
        Window.partitionBy("hex").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("hex", "hold")
            .agg(F.min("since").alias("hold_start"), F.max("snapshot_ts").alias("hold_end"),
                 (F.max("turned") / 360.0).alias("n_turns"), F.min("low").alias("min_alt"), F.max("high").alias("max_alt"),
                 F.max("extent").alias("extent_nm"))
            .drop("hold"))
