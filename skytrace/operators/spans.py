"""Distinct aircraft over any span of days, from one small mergeable summary per ingest and day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_BUCKETS = 16             # 2 ** 16 buckets: a standard error of 0.4 %, in at most 64 KB
SUMMARY = "day date, sketch binary, batch int"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: ``day``, ``sketch``, and the ``batch`` up to which they were taken in."""
    try:
        return spark.read.schema(SUMMARY).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARY)


def add_summaries(new: DataFrame, path: str, batch: int) -> None:
    """Summarise the observations taken in up to ``batch`` since the last call, and store that beside the earlier ones.

    Late rows of an earlier day get a summary of their own; the day's
    summaries are merged when they are read.
    """
    (new.groupBy("day").agg(F.hll_sketch_agg("hex", LOG_BUCKETS).alias("sketch"))
     .write.mode("overwrite").parquet(f"{path}/batch={batch}"))


def aircraft_over_spans(summaries: DataFrame) -> DataFrame:
    """``first_day``, ``last_day``, ``n_aircraft_approx`` for every pair of days in that order.

    Each first day merges the days after it one by one, so a span costs one
    merge however long it is.
    """
    days = summaries.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    first = days.agg(F.min("day").alias("least"))
    starts = days.select(F.col("day").alias("first_day"))
    spans = (days.join(F.broadcast(first)).withColumn("first_day", F.explode(F.sequence("least", "day")))
             .join(starts, "first_day", "left_semi"))
    so_far = F.hll_union_agg("sketch").over(Window.partitionBy("first_day").orderBy("day"))
    return spans.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(so_far).alias("n_aircraft_approx"))
