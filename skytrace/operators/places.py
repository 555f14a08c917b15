"""Observations stored by place, so that questions about an area read few files.

Rows are sorted along a curve that visits each square region before it goes on
to the next, which keeps near places in one file.  A directory beside the
table lists the one-degree cells that each file holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.session import stage_table

BITS = 16                    # of latitude and longitude each: cells of about 300 m
# Shifts and masks that spread 16 bits to every second place.
SPREAD = ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555))


def curve_place(lat: Column, lon: Column) -> Column:
    """Place of a position on the curve: the bits of its scaled latitude and longitude in turn."""
    def spread(share: Column) -> Column:
        bits = F.least(F.greatest(F.floor(share * 2 ** BITS), F.lit(0)), F.lit(2 ** BITS - 1)).cast("long")
        for shift, mask in SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits
    return F.shiftleft(spread((lat + 90) / 180), 1).bitwiseOR(spread((lon + 180) / 360))


def write_by_place(obs: DataFrame, path: str, files: int) -> None:
    """Store all rows in about ``files`` files along the curve; rows without a position come first."""
    placed = obs.withColumn("_place", curve_place(F.col("lat"), F.col("lon")))
    (placed.repartitionByRange(files, "_place", "snapshot_ts").sortWithinPartitions("_place", "snapshot_ts")
     .drop("_place").write.parquet(path))


def cell_columns() -> list[Column]:
    """The one-degree cell of ``lat`` and ``lon``."""
    return [F.floor("lat").alias("cell_lat"), F.floor("lon").alias("cell_lon")]


def file_directory(table: DataFrame) -> DataFrame:
    """``file``, ``bytes``, ``cell_lat``, ``cell_lon``: which cells each data file of a stored table holds."""
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
    return table.filter("lat is not null and lon is not null").select(*file, *cell_columns()).distinct()


def area_traffic(spark: SparkSession, areas: DataFrame, by_place: str, directory: DataFrame, before: DataFrame) -> DataFrame:
    """Traffic in the one-degree cell of each area, read from the files that may hold it.

    ``areas`` has ``feed_id``, ``lat`` and ``lon``; ``directory`` lists the
    files of the table at ``by_place``, ``before`` those of the same rows as
    they were first stored.  Also returns the bytes of the files that each of
    them would read.
    """
    cell = ["cell_lat", "cell_lon"]
    asked = areas.select("feed_id", *cell_columns())
    cells = stage_table(asked.select(*cell).distinct(), "areas")

    def size(files: DataFrame, name: str) -> DataFrame:
        return files.join(cells, cell, "left_semi").groupBy(*cell).agg(F.sum("bytes").alias(name))

    needed = [r.file for r in directory.join(cells, cell, "left_semi").select("file").distinct().collect()]
    found = asked.join(size(directory, "bytes_read"), cell, "left").join(size(before, "bytes_read_before"), cell, "left")
    rows = spark.read.parquet(*needed) if needed else spark.read.parquet(by_place).limit(0)
    counts = (rows.select("hex", *cell_columns()).join(cells, cell, "left_semi").groupBy(*cell)
              .agg(F.count(F.lit(1)).alias("n_observations"), F.count_distinct("hex").alias("n_aircraft")))
    figures = ["n_observations", "n_aircraft", "bytes_read", "bytes_read_before"]
    return found.join(counts, cell, "left").select("feed_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in figures))
