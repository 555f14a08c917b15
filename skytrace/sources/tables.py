"""Load the input tables of a data folder.

``snapshot_files`` is the landing-area listing with each file's bytes;
``feeds``, ``fetch_log``, ``registry`` and ``type_designators`` describe the
receivers, the downloader's console output and the aircraft database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("snapshot_files", "feeds", "fetch_log", "registry", "type_designators")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; Parquet scans prune columns and push filters down."""
    return spark.read.parquet(table_path(folder, name))


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing listing: path, feed_id, file_name, length, landed_at, content."""
    return read_table(spark, folder, "snapshot_files")


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver feeds: feed_id, code, base_url, step_s, lat, lon, started_at."""
    return read_table(spark, folder, "feeds")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Downloader console lines: run_id, logged_at, line."""
    return read_table(spark, folder, "fetch_log")


def registry(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft database keyed by hex."""
    return read_table(spark, folder, "registry")


def type_designators(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft types keyed by code."""
    return read_table(spark, folder, "type_designators")
