"""Per-URL fetch status maintained continuously from the downloader log.

Log lines stream in, are parsed as :func:`~skytrace.operators.acquire.parse_fetch_log`
does (a stream-static join with the feeds), and feed a streaming aggregate
keyed by URL whose state lives in the query checkpoint.  Every micro-batch
emits the URLs it changed (update mode), which are upserted into a status
table partitioned by slot day: only the days touched are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import acquire
from skytrace.session import stage_table

STATUS = ("url string, feed_id long, snapshot_ts timestamp_ntz, n_lines long, n_errors long, first_logged_at timestamp_ntz, "
          "last_logged_at timestamp_ntz, final_status string, ever_success boolean")


def upsert_by_key(spark: SparkSession, table_path: str, updates: DataFrame, key: list[str],
                  staging_path: str, exists: bool) -> None:
    """Replace rows of ``table_path`` sharing ``key`` with ``updates``, one day at a time."""
    days = [r.day for r in updates.select("day").distinct().collect()]
    if not days:
        return
    merged = updates
    if exists:
        old = spark.read.parquet(table_path)
        old = old.filter(F.col("day").isin([d for d in days if d is not None])
                         | (F.col("day").isNull() if None in days else F.lit(False)))
        merged = old.join(updates.select(*key), key, "left_anti").unionByName(updates)
    merged.write.mode("overwrite").partitionBy("day").parquet(staging_path)
    (spark.read.parquet(staging_path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path))


def stream_fetch_status(spark: SparkSession, log_stream: DataFrame, feeds: DataFrame,
                        workdir: str, available_now: bool = True) -> str:
    """Run the status stream; return the status table's path."""
    table = f"{workdir}/status"
    status = acquire.fetch_outcomes(acquire.parse_fetch_log(log_stream, feeds))
    state = {"exists": False}

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        # stored once: the batch is read several times, and each would repeat the stateful step
        updates = stage_table(batch.withColumn("day", F.col("snapshot_ts").cast("date")), "status-updates")
        upsert_by_key(spark, table, updates, ["url"], f"{workdir}/staging/epoch={epoch_id}",
                      state["exists"] or _exists(spark, table))
        state["exists"] = True

    writer = (status.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", f"{workdir}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return table


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The status table in its column order; without rows as long as no line could be used."""
    if not _exists(spark, table):
        return spark.createDataFrame([], STATUS)
    return spark.read.schema(STATUS).parquet(table).drop("day")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise
