"""Landing-area and feed health: late, repeated, frozen and lagging snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace.functions import geo, slots
from skytrace.operators import ingest


def late_landings(catalog: DataFrame, threshold_s: float = 60.0) -> DataFrame:
    """Valid snapshot files that landed more than ``threshold_s`` after their slot."""
    delay = slots.seconds_between(F.col("snapshot_ts"), F.col("landed_at"))
    return (catalog.filter(F.col("reason").isNull())
            .select("path", "feed_id", "snapshot_ts", "landed_at", delay.alias("delay_s"))
            .filter(F.col("delay_s") > threshold_s))


def duplicate_snapshot_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Slots landed more than once: repeated listing rows or '.json' plus '.json.gz'."""
    named = (files.filter(slots.is_snapshot_name(F.col("file_name")))
             .select("feed_id", "path", slots.name_time(F.col("file_name")).alias("snapshot_ts"))
             .filter(F.col("snapshot_ts").isNotNull()))
    groups = (named.groupBy("feed_id", "snapshot_ts")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("path").alias("n_paths"))
              .filter(F.col("n_rows") > 1))
    valid = (catalog.filter(F.col("reason").isNull())
             .groupBy("feed_id", "snapshot_ts").agg(F.count(F.lit(1)).alias("n_valid_paths")))
    return (groups.join(valid, ["feed_id", "snapshot_ts"], "left")
            .select("feed_id", "snapshot_ts", "n_rows", "n_paths",
                    F.coalesce("n_valid_paths", F.lit(0)).cast("bigint").alias("n_valid_paths")))


def stale_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots repeating their feed's previous body time, with the start of the frozen run.

    The windows hold one feed's snapshots of the span, which the span bounds.
    """
    rows = snapshots.filter(F.col("snapshot_now").isNotNull()).select(
        "feed_id", "snapshot_ts", "snapshot_now")
    w = Window.partitionBy("feed_id").orderBy("snapshot_ts")
    prev = F.lag("snapshot_now").over(w)
    flagged = rows.withColumn("stale", F.coalesce(prev == F.col("snapshot_now"), F.lit(False)))
    runs = flagged.withColumn(
        "run", F.sum(F.when(F.col("stale"), 0).otherwise(1)).over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    started = runs.withColumn(
        "run_start", F.min("snapshot_ts").over(Window.partitionBy("feed_id", "run")))
    return started.filter("stale").select("feed_id", "snapshot_ts", "snapshot_now", "run_start")


def snapshot_lag(snapshots: DataFrame, late_s: float = 30.0) -> DataFrame:
    """How far the body time trails the slot time, per feed."""
    lag = slots.epoch_seconds(F.col("snapshot_ts")) - F.col("snapshot_now")
    return (snapshots.filter(F.col("snapshot_now").isNotNull()).withColumn("lag_s", lag)
            .groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("n_snapshots"), F.avg("lag_s").alias("avg_lag_s"),
                 F.min("lag_s").alias("min_lag_s"), F.max("lag_s").alias("max_lag_s"),
                 F.count_if(F.col("lag_s") > late_s).alias("n_over_30s")))


def _name_array(names: list[str]):
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


def with_field_counts(bodies: DataFrame) -> DataFrame:
    """Add ``fields``, an array of ``field`` and ``n``: each key name and the number of elements that carry it.

    The names of all elements are sorted, so a name's count is how far on the
    next one begins.  Each step is a column of its own, as an expression inside
    a lambda function is worked out again for every element.
    """
    every = F.sort_array(F.flatten(F.filter("keys", lambda ks: ks.isNotNull())))
    starts = F.transform("_names", lambda name: F.array_position("_every", name))
    end = lambda i: F.coalesce(F.get("_starts", i + 1), F.size("_every") + 1)
    return (bodies.withColumn("_every", every).withColumn("_names", F.array_distinct("_every")).withColumn("_starts", starts)
            .withColumn("fields", F.transform("_names", lambda name, i: F.struct(
                name.alias("field"), (end(i) - F.get("_starts", i)).alias("n"))))
            .drop("_every", "_names", "_starts"))


def schema_drift_fields(bodies: DataFrame, saved: StructType) -> DataFrame:
    """Every element key in the raw bodies: first/last snapshot, elements carrying it, kept or not.

    ``bodies`` are valid files with the keys of their elements.  One file per
    feed and slot counts, chosen as the ingest chooses it.
    """
    # of each file, only the number of elements with each key is shuffled
    per_snapshot = (with_field_counts(bodies).groupBy("feed_id", "snapshot_ts")
                    .agg(F.min_by("fields", F.struct("landed_at", "path")).alias("fields")))
    kept = _name_array(ingest.element_field_names(saved))
    return (per_snapshot.select("snapshot_ts", F.inline("fields")).groupBy("field")
            .agg(F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"), F.sum("n").alias("n_elements"))
            .withColumn("in_saved_schema", F.array_contains(kept, F.col("field"))))


def read_with_schema(bodies: DataFrame, saved: StructType) -> DataFrame:
    """Each distinct valid file as read with the saved schema, with the fields it drops.

    ``bodies`` are valid files with the keys of their elements.  ``n_aircraft`` is the
    array length (0 when empty, null when the key is absent);
    ``dropped_fields`` are element keys of the body the schema lacks, sorted.
    """
    names = F.coalesce(F.flatten(F.filter("keys", lambda ks: ks.isNotNull())), F.array().cast("array<string>"))
    dropped = F.array_sort(F.array_except(names, _name_array(ingest.element_field_names(saved))))
    return bodies.select("path", "feed_id", "snapshot_ts", "snapshot_now", "snapshot_messages", F.col("n_aircraft").cast("int").alias("n_aircraft"),
                         dropped.alias("dropped_fields")).dropDuplicates(["path"])


def feed_distance(obs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Observations with a position, with their great-circle distance to the feed's receiver."""
    rx = feeds.select("feed_id", F.col("lat").alias("rx_lat"), F.col("lon").alias("rx_lon"))
    located = obs.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.join(rx, "feed_id").withColumn(
        "dist_nm", geo.great_circle_nm(F.col("rx_lat"), F.col("rx_lon"), F.col("lat"), F.col("lon")))


def feed_receiver_range(obs: DataFrame, feeds: DataFrame, far_nm: float = 250.0) -> DataFrame:
    """How far from its receiver each feed hears aircraft."""
    return (feed_distance(obs, feeds).groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("n"), F.max("dist_nm").alias("max_dist_nm"),
                 F.avg("dist_nm").alias("avg_dist_nm"),
                 F.count_if(F.col("dist_nm") > far_nm).alias("n_beyond_250")))


def rssi_by_distance_band(obs: DataFrame, feeds: DataFrame, band_nm: int = 25) -> DataFrame:
    """Signal strength per feed and distance band."""
    with_rssi = feed_distance(obs.filter(F.col("rssi").isNotNull()), feeds)
    band = (F.floor(F.col("dist_nm") / band_nm) * band_nm).cast("bigint")
    return (with_rssi.withColumn("band_nm", band).groupBy("feed_id", "band_nm")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("rssi").alias("avg_rssi"),
                 F.min("rssi").alias("min_rssi"), F.max("rssi").alias("max_rssi")))
