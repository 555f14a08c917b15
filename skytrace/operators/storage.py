"""Storing observations as Parquet and accounting for what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.operators.ingest import observation_columns, observation_schema

DEALT_PARTS = 128            # parts that each task deals its rows to; so few are written straight to disk, without a sort


def write_observations(obs: DataFrame, path: str, dynamic_days: bool = False) -> None:
    """Write observations as Parquet partitioned by ``day``.

    By default the whole target is replaced (static overwrite: days absent
    from ``obs`` are deleted).  With ``dynamic_days`` only the days present in
    ``obs`` are replaced and other day partitions stay as they are.  The flat
    rows are dealt out by hour in even parts, so that a day has few files, of
    a good size, however many tasks made the rows; within a file they are
    sorted by feed and time, which keeps its statistics tight.

    A large part is only split between the rows of different tasks.  What one
    task makes of a whole day can be more than a sort holds in memory; what it
    makes of an hour is not.
    """
    mode = "dynamic" if dynamic_days else "static"
    (obs.withColumn("_hour", F.date_trunc("hour", "snapshot_ts")).hint("rebalance", DEALT_PARTS, "_hour")
     .sortWithinPartitions("day", "feed_id", "snapshot_ts").drop("_hour")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", mode)
     .partitionBy("day")
     .parquet(path))


def read_observations(spark: SparkSession, path: str,
                      extra: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Read stored observations back in their column order.

    The table's schema is known, so it is given to the reader instead of
    inferred: a table that holds no rows (no data files) reads as empty, and
    days written before ``extra`` columns existed read them as null.
    """
    schema = observation_schema(extra)
    return spark.read.schema(schema).parquet(path).select(*observation_columns(extra))


def stored_day_summary(stored: DataFrame) -> DataFrame:
    """Per stored day: rows and distinct non-null hex."""
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("hex").alias("n_aircraft"))


def files_per_day(spark: SparkSession, path: str) -> DataFrame:
    """``day``, ``n_files`` and ``bytes`` of the data files of a table partitioned by day."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path))
    day = F.regexp_extract("path", r"/day=([0-9-]+)/[^/]*\z", 1).cast("date")
    return files.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes"))


def with_parts(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Deal the rows of each day to as many parts as it shall have files.

    ``days`` has a row for each day and is broadcast: any other join would
    gather all rows of a day in one task.
    """
    part = F.pmod(F.xxhash64("feed_id", "snapshot_ts"), F.col("wanted"))
    return rows.join(F.broadcast(days.select("day", "wanted")), "day").withColumn("part", part)


def compact_observations(spark: SparkSession, path: str, new_path: str, target_bytes: int = 128 << 20) -> str:
    """Merge the files of each day into as few as ``target_bytes`` allows; return where the table now is.

    The merged table is written to ``new_path``, so the old one stays readable
    whatever happens.  If no day has files to merge, nothing is written and the
    table stays where it is.
    """
    days = files_per_day(spark, path).withColumn("wanted", F.ceil(F.col("bytes") / target_bytes))
    if days.filter("n_files > wanted").isEmpty():
        return path
    rows = read_observations(spark, path)
    (with_parts(rows, days).repartition("day", "part").sortWithinPartitions("day", "part", "feed_id", "snapshot_ts")
     .select(*observation_columns()).write.partitionBy("day").parquet(new_path))
    return new_path


def run_report(batches: DataFrame) -> DataFrame:
    """One row per run of a store whose batches are labelled by date, with the rows stored up to then."""
    so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batches.select(
        F.to_date("label").alias("run_day"), F.col("paths").alias("n_files"), F.col("quarantined").alias("n_rejected"),
        F.col("snapshots").alias("n_snapshots"), F.col("stored").alias("n_observations"),
        F.sum("stored").over(so_far).alias("n_stored"), "bytes_read", "bytes_written")


def data_file_bytes(spark: SparkSession, path: str, glob: str = "*.parquet") -> int:
    """Total bytes of the data files under ``path`` (markers and metadata excluded).

    Lists the folder with the binaryFile source without reading any content;
    only the one summed number reaches the Spark driver.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", "true")
               .option("pathGlobFilter", glob)
               .load(path)
               .select("length"))
    return int(listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def compression_ratio(files: DataFrame, parquet_bytes: int) -> DataFrame:
    """JSON bytes of the '*.json' listing against the stored Parquet bytes.

    ``json_bytes`` sums ``length`` over distinct paths ending in '.json'
    (whatever their content); the ratio is null when no Parquet bytes exist.
    """
    json_bytes = (files.filter(F.col("file_name").endswith(".json"))
                  .select("path", "length").dropDuplicates(["path"])
                  .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("json_bytes")))
    pq = F.lit(parquet_bytes).cast("bigint")
    return json_bytes.select(
        "json_bytes", pq.alias("parquet_bytes"),
        F.when(pq > 0, F.col("json_bytes") / pq).cast("double").alias("ratio"))
