"""Live windowed counts over the landing stream, tolerating late files.

A valid snapshot counts in its tumbling window when it landed by the window's
end plus the allowed lateness; the test is made per file row, so a late
``.json.gz`` copy of a counted snapshot is dropped while the on-time file
counts.

The stream turns each snapshot into facts: that it was seen, and which
aircraft it holds.  Spark's streaming de-duplication keeps the facts of a window
as state in the query's checkpoint and appends new ones to a table, exactly
once.  The counts are plain aggregates over that table.

Files may reach the stream in any order of landing, up to ``DISORDER`` apart;
that long the state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.sources import landing

DISORDER = "7 days"


def window_facts(listing: DataFrame, window_s: int, lateness_s: int) -> DataFrame:
    """For each valid, on-time file: one row with its slot and size, and one for each distinct address in it."""
    valid = landing.valid_files(landing.classify(listing))
    hexes = F.from_json("text", "aircraft array<struct<hex:string>>")["aircraft"]["hex"]
    midnight = F.col("snapshot_ts").cast("date").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", midnight, F.col("snapshot_ts"))
    rows = (valid.select("feed_id", "snapshot_ts", "landed_at", F.coalesce(hexes, F.array().cast("array<string>")).alias("hexes"),
                         F.timestamp_add("SECOND", F.floor(seconds / window_s) * window_s, midnight).alias("window_start"))
            .withColumn("window_end", F.timestamp_add("SECOND", F.lit(window_s), F.col("window_start")))
            .filter(F.col("landed_at") <= F.timestamp_add("SECOND", F.lit(lateness_s), F.col("window_end"))))
    seen = F.struct(F.col("snapshot_ts").alias("snapshot_ts"), F.size("hexes").alias("n_elements"), F.lit(None).cast("string").alias("hex"))
    present = F.filter(F.array_distinct("hexes"), lambda h: h.isNotNull())
    aircraft = F.transform(present, lambda h: F.struct(F.lit(None).cast("timestamp_ntz").alias("snapshot_ts"),
                                                       F.lit(None).cast("int").alias("n_elements"), h.alias("hex")))
    return rows.select("feed_id", "window_start", "window_end", F.col("landed_at").cast("timestamp").alias("landed"),
                       F.inline(F.concat(F.array(seen), aircraft)))


def stream_facts(spark: SparkSession, facts: DataFrame, workdir: str, available_now: bool = True) -> DataFrame:
    """Append the stream's new facts to a table under ``workdir`` and return the table."""
    key = ["feed_id", "window_start", "snapshot_ts", "hex"]
    new = (facts.withWatermark("landed", DISORDER).dropDuplicatesWithinWatermark([c for c in key if c in facts.columns])
           .drop("landed"))
    writer = (new.writeStream.format("parquet").option("path", f"{workdir}/facts")
              .option("checkpointLocation", f"{workdir}/checkpoint"))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return spark.read.schema(new.schema).parquet(f"{workdir}/facts")


def feed_health_windows(spark: SparkSession, listing: DataFrame, workdir: str,
                        window_s: int = 600, lateness_s: int = 1800,
                        available_now: bool = True) -> DataFrame:
    """Snapshots, observations and aircraft per feed in tumbling windows from midnight."""
    facts = stream_facts(spark, window_facts(listing, window_s, lateness_s), workdir, available_now)
    return (facts.groupBy("feed_id", "window_start", "window_end")
            .agg(F.count("snapshot_ts").alias("n_snapshots"),
                 F.coalesce(F.sum("n_elements"), F.lit(0)).alias("n_observations"),
                 F.count("hex").alias("n_aircraft")))


def unique_aircraft_windows(spark: SparkSession, listing: DataFrame, workdir: str,
                            window_s: int = 3600, lateness_s: int = 3600,
                            available_now: bool = True) -> DataFrame:
    """Distinct addresses over all feeds per tumbling window."""
    # that a window was seen at all is one fact, whatever the feed and slot
    facts = window_facts(listing, window_s, lateness_s).select("window_start", "window_end", "landed", "hex")
    facts = stream_facts(spark, facts, workdir, available_now)
    return facts.groupBy("window_start", "window_end").agg(F.count("hex").alias("n_aircraft"))
