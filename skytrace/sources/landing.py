"""The landing area: list landed files, decode and validate their bodies.

A landed file becomes a snapshot when its name is a slot time
(``yyyyMMddHHmmssZ.json``, optionally ``.gz``), it is not empty, and its body,
gunzipped when it starts with the gzip magic bytes, is one JSON object.  Every
other file is set aside with the first reason it fails.  Classification is a
narrow, per-row plan: no shuffle, and only gzip bodies leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.functions import codec, slots

# Reasons a landed file cannot become a snapshot, in the order they are tested.
BAD_NAME = "bad_name"
EMPTY = "empty"
NOT_JSON = "not_json"

META_COLUMNS = ["path", "feed_id", "file_name", "length", "landed_at"]


class NoSnapshotFiles(RuntimeError):
    """Raised when a listing or ingest finds no file to work on."""


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (one-row probe, no full scan); else return it."""
    if df.isEmpty():
        raise NoSnapshotFiles(f"no {what} found")
    return df


def slot_time() -> Column:
    """Slot time in a listing's file names, null for other names."""
    return slots.name_time(F.col("file_name"))


def of_days(files: DataFrame, days: list[dt.date]) -> DataFrame:
    """Listing rows whose file names fall on ``days``."""
    return files.filter(slot_time().cast("date").isin(days))


def list_snapshot_files(files: DataFrame, fail_when_empty: bool = True) -> DataFrame:
    """What a case-sensitive '*.json' listing of the landing folders returns.

    One row per distinct path whose file name ends in '.json' (so '.json.gz'
    and '.json.part' are not listed, zero-byte files are).  The distinct runs
    over narrow metadata only, never the file bytes.
    """
    listed = (files.filter(F.col("file_name").endswith(".json"))
              .select("path", "feed_id", "file_name", "length")
              .dropDuplicates(["path"]))
    if fail_when_empty:
        require_rows(listed, "'*.json' snapshot files")
    return listed


def spread(files: DataFrame) -> DataFrame:
    """Deal listing rows out to all tasks before their bodies are decoded.

    A listing is often stored in few files, each with one feed's bodies of one
    span of time, and tasks that read them would differ much in their work.
    """
    return files.repartition("path")


def classify(files: DataFrame) -> DataFrame:
    """Per listing row: slot time, gzip flag, decoded text and failure reason.

    Returns the metadata columns plus ``snapshot_ts`` (name time), ``is_gzip``,
    ``text`` (decoded body, null unless it decodes) and ``reason`` (null for a
    valid snapshot file).  Rows are not de-duplicated; repeated listing rows
    are identical and collapse where a later step groups them.
    """
    ts = slots.name_time(F.col("file_name"))
    decoded = files.select(
        *META_COLUMNS,
        ts.alias("snapshot_ts"),
        F.coalesce(codec.is_gzip(F.col("content")), F.lit(False)).alias("is_gzip"),
        F.when(ts.isNotNull() & (F.col("length") > 0), codec.decoded_bytes(F.col("content"))).alias("body"),
    )
    # a column of its own: as the text uses it twice, it would be inflated twice
    staged = decoded.withColumn("text", codec.decoded_text(F.col("body"))).drop("body")
    reason = (F.when(F.col("snapshot_ts").isNull(), F.lit(BAD_NAME))
              .when(F.col("length") <= 0, F.lit(EMPTY))
              .when(~codec.is_json_object(F.col("text")), F.lit(NOT_JSON)))
    text_bytes = F.length(F.col("text").cast("binary")).cast("bigint")
    return staged.withColumn("reason", reason).withColumn("text_bytes", text_bytes)


def valid_files(classified: DataFrame) -> DataFrame:
    """Listing rows that are valid snapshot files (repeats kept)."""
    return classified.filter(F.col("reason").isNull())


def file_catalog(classified: DataFrame) -> DataFrame:
    """One row per distinct path: metadata, slot time, gzip flag, decoded size, reason.

    The text itself is dropped before the distinct, so only narrow columns
    are shuffled.
    """
    return (classified
            .select(*META_COLUMNS, "snapshot_ts", "is_gzip", "text_bytes", "reason")
            .dropDuplicates(["path"]))


def read_compressed(files: DataFrame) -> DataFrame:
    """Decode every snapshot-named, non-empty body whether plain or gzip.

    One row per path: ``is_gzip`` from the magic bytes whatever the name
    says, ``text_bytes`` the decoded byte length (null when gunzip fails),
    and ``is_json`` whether the decoded text is one JSON object.
    """
    named = files.filter(F.col("file_name").rlike(slots.SNAPSHOT_NAME_PATTERN)
                         & (F.col("length") > 0))
    body = codec.decoded_bytes(F.col("content"))
    decoded = named.select(
        "path", "feed_id",
        F.coalesce(codec.is_gzip(F.col("content")), F.lit(False)).alias("is_gzip"),
        body.alias("body"))
    return (decoded
            .select("path", "feed_id", "is_gzip",
                    F.length("body").cast("bigint").alias("text_bytes"),
                    codec.is_json_object(codec.decoded_text(F.col("body"))).alias("is_json"))
            .dropDuplicates(["path"]))


# The '*.json' listing in DuckDB SQL over the snapshot_files view, for tests.
LIST_SNAPSHOT_FILES_SQL = r"""
SELECT DISTINCT ON (path) path, feed_id, file_name, length
FROM snapshot_files WHERE file_name LIKE '%.json'
"""


def read_landing_folder(spark, path: str, feeds: DataFrame | None = None,
                        glob: str = "*.json*") -> DataFrame:
    """A landing folder of downloaded files as the listing DataFrame the ingest takes.

    Files are found recursively with the binaryFile source (``glob`` filters
    names; bytes are read only when a plan needs them).  ``file_name`` is the
    last path component, ``landed_at`` the file's modification time (UTC wall
    clock) and the feed is the name of the file's parent folder, looked up in
    ``feeds`` by ``code`` when given (null otherwise).  The result has the
    columns of the ``snapshot_files`` table: path, feed_id, file_name, length,
    landed_at, content.  Zero-byte files yield no split, so the source never
    lists them: they are not quarantined and their slots stay pending.
    """
    found = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob)
             .load(path))
    listing = found.select(
        F.col("path"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("feed_code"),
        F.regexp_extract("path", r"[^/]+$", 0).alias("file_name"),
        F.col("length").cast("bigint").alias("length"),
        F.to_utc_timestamp(F.col("modificationTime"), F.current_timezone())
        .cast("timestamp_ntz").alias("landed_at"),
        F.col("content"))
    if feeds is None:
        with_feed = listing.withColumn("feed_id", F.lit(None).cast("bigint"))
    else:
        codes = feeds.select(F.col("code").alias("feed_code"), "feed_id")
        with_feed = listing.join(codes, "feed_code", "left")
    return with_feed.select("path", "feed_id", "file_name", "length", "landed_at", "content")
