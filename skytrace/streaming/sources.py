"""Streaming sources: a table's Parquet files read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.sources import tables


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` as they appear.

    The table may be one file or a folder of files.  The schema is taken from
    its metadata once; new files that land in it, or beside it with the
    table's name, are picked up batch by batch.
    """
    path = tables.table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path}*")


def directory_stream(spark: SparkSession, path: str, like: DataFrame,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path``, with the schema of ``like``."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
