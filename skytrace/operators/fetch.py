"""Fetch pending snapshot URLs on the executors into a landing table.

The requested slots are spread over ``parallelism`` tasks (the number of
concurrent downloads); each task fetches its URLs one by one with a timeout
and returns the bodies as rows.  Nothing is written from inside a task:
the results are staged once with Spark's writer (so a retried task only
fetches again and the commit stays atomic), then the fetched bodies are
appended to the landing table in the ``snapshot_files`` layout (path,
feed_id, file_name, length, landed_at, content), on any storage Spark can
write.  Slots already present in the landing table are not requested and
are reported as skipped.  One status row per URL: fetched, skipped or error
with its text.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.operators import acquire

RESULT_SCHEMA = ("url string, feed_id bigint, code string, file_name string, status string, "
                 "error string, fetched_at timestamp_ntz, content binary")
HELD_BODIES = 16             # bodies a task holds before it passes them on
STATUS_COLUMNS = ["url", "feed_id", "file_name", "status", "error"]


def worth_retrying(error: Exception) -> bool:
    """Whether another attempt may succeed: after a timeout, a broken connection, or a server that is overloaded or failing."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code == 429 or error.code >= 500
    reason = error.reason if isinstance(error, urllib.error.URLError) else error
    return isinstance(reason, TimeoutError | ConnectionError)


def download(url: str, timeout_s: float, headers: dict[str, str], attempts: int, wait_s: float = 1.0) -> bytes:
    """The body at ``url``; waits twice as long before each further attempt."""
    for attempt in range(attempts):
        try:
            with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout_s) as response:
                return response.read()
        except Exception as error:
            if attempt + 1 == attempts or not worth_retrying(error):
                raise
            time.sleep(wait_s * 2 ** attempt)
    raise ValueError("attempts must be at least 1")


def _fetch_partition(timeout_s: float, headers: dict[str, str], attempts: int):
    columns = ["url", "feed_id", "code", "file_name", "status", "error", "fetched_at", "content"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for url, feed_id, code, name in zip(pdf["url"], pdf["feed_id"], pdf["code"], pdf["file_name"]):
                try:
                    body = download(url, timeout_s, headers, attempts)
                    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    out.append((url, feed_id, code, name, "fetched", None, stamp, body))
                except Exception as err:
                    out.append((url, feed_id, code, name, "error", f"{type(err).__name__}: {err}", None, None))
                if len(out) == HELD_BODIES:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            yield pd.DataFrame(out, columns=columns)
    return run


def _landed(spark: SparkSession, landing_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(landing_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def fetch_into_table(spark: SparkSession, requests: DataFrame, feeds: DataFrame,
                     landing_path: str, workdir: str, parallelism: int = 5,
                     timeout_s: float = 10.0, headers: dict[str, str] | None = None, attempts: int = 3) -> DataFrame:
    """Fetch ``requests`` (feed_id, url, file_name) and append the bodies to ``landing_path``.

    ``headers`` are sent with every request, for servers that answer only
    known clients.

    Returns the status table (url, feed_id, file_name, status, error), stored
    under ``workdir`` so it is computed once.
    """
    wanted = requests.select("feed_id", "url", "file_name")
    landed = _landed(spark, landing_path)
    if landed is not None:
        present = acquire.landed_slots(landed)
        skipped = wanted.join(present, ["feed_id", "file_name"], "left_semi")
        wanted = wanted.join(present, ["feed_id", "file_name"], "left_anti")
    else:
        skipped = wanted.limit(0)
    work = (wanted.join(feeds.select("feed_id", "code"), "feed_id")
            .select("url", "feed_id", "code", "file_name")
            .repartition(parallelism, "url"))
    results_path = f"{workdir}/fetch_results"
    work.mapInPandas(_fetch_partition(timeout_s, headers or {}, attempts), RESULT_SCHEMA).write.mode(
        "overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    fetched = results.filter(F.col("status") == "fetched").select(
        F.concat(F.lit("raw/"), F.col("code"), F.lit("/"), F.col("file_name")).alias("path"),
        "feed_id", "file_name", F.length("content").cast("bigint").alias("length"),
        F.col("fetched_at").alias("landed_at"), "content")
    fetched.write.mode("append").parquet(landing_path)
    status = results.select(*STATUS_COLUMNS).unionByName(
        skipped.select("url", "feed_id", "file_name", F.lit("skipped").alias("status"),
                       F.lit(None).cast("string").alias("error")))
    status.write.mode("overwrite").parquet(f"{workdir}/fetch_status")
    return spark.read.parquet(f"{workdir}/fetch_status")


def fetch_report(feeds: DataFrame, status: DataFrame, snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Per feed: slots requested, fetched and failed, valid snapshots, their rows, and rows read back from the table."""
    fetched = F.col("status") != "error"
    parts = [
        status.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_requested"), F.count_if(fetched).alias("n_fetched"),
                                      F.count_if(~fetched).alias("n_failed")),
        snapshots.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_snapshots"), F.sum("n_aircraft").alias("n_observations")),
        stored.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_stored"))]
    report = feeds.select("feed_id")
    for part in parts:
        report = report.join(part, "feed_id", "left")
    return report.na.fill(0)
