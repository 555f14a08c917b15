"""A lasting store of observations that takes in landed files batch by batch.

The store is a folder that outlives the application: the saved body schema, the
paths taken in, the files set aside, the snapshots, and the observations by day.
``take_in`` ingests the files of a listing that the store has not seen, as one
numbered batch:

1. Classify the new files and parse valid bodies in one pass over the bytes,
   written as a staged table; nothing later touches the raw bytes.  A batch
   that must infer the schema first keeps the decoded bodies for both steps.
2. Choose one file for each new feed and slot.  Only slots that several valid
   files hold are grouped; all other bodies go straight on.
3. Write the observations, then the batch's record, which commits it.

Readers see the batches up to the last record.  A batch that was stopped
before it is written again under the same number, so no file is lost and none
counts twice.  One application at a time may write to a store.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace.operators import ingest, storage
from skytrace.session import stage_table
from skytrace.sources import landing

CATALOG = ("path string, feed_id long, file_name string, length long, landed_at timestamp_ntz, "
           "snapshot_ts timestamp_ntz, is_gzip boolean, text_bytes long, reason string")
SNAPSHOTS = ("feed_id long, snapshot_ts timestamp_ntz, day date, path string, landed_at timestamp_ntz, "
             "snapshot_now double, snapshot_messages long, n_aircraft int")
# One row per batch: what it was called, what it took in and wrote, and what the listing held then.
RECORD = ("label string, listed long, paths long, valid_paths long, quarantined long, misfits long, snapshots long, "
          "unnested long, stored long, bytes_read long, bytes_written long, "
          "listing_rows long, listing_bytes long, listing_latest timestamp_ntz")


@dataclass
class ObservationStore:
    """The tables under ``path``; ``schema_path`` may name a schema that several stores share."""

    spark: SparkSession
    path: str
    schema_path: str = ""

    def __post_init__(self) -> None:
        self.schema_path = self.schema_path or f"{self.path}/schema.json"

    # ------------------------------------------------------------ reading

    def batches(self) -> DataFrame:
        """The records of the committed batches; ``batch`` numbers them from 0."""
        return self._read("batches", RECORD)

    def last_batch(self) -> int:
        """Number of the last committed batch, -1 if there is none."""
        found = self.batches().agg(F.max("batch")).first()[0]
        return -1 if found is None else found

    def catalog(self) -> DataFrame:
        """One row per path taken in, with its slot time and the reason if it was set aside."""
        return self._committed("catalog", CATALOG).drop("batch")

    def quarantine(self) -> DataFrame:
        """Paths set aside, with the first reason they fail."""
        return self._committed("quarantine", CATALOG).select(*landing.META_COLUMNS, "reason")

    def snapshots(self) -> DataFrame:
        """One row per valid snapshot (feed, slot time), empty ones included."""
        return self._committed("snapshots", SNAPSHOTS).drop("batch")

    def bodies(self) -> DataFrame:
        """Every listing row taken in, with its parsed body if it was valid."""
        last = self.last_batch()
        return self.spark.read.parquet(f"{self.path}/bodies").filter(F.col("batch") <= last).drop("batch")

    def observations(self, since: int = 0) -> DataFrame:
        """The stored observation rows, of the batches from ``since`` on."""
        rows = self._committed("observations", ingest.observation_schema())
        return rows.filter(F.col("batch") >= since).select(*ingest.observation_columns())

    def schema(self) -> StructType:
        """The saved body schema."""
        return ingest.load_schema(self.spark, self.schema_path)

    def _read(self, table: str, schema: str | StructType) -> DataFrame:
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        fields = StructType([*fields.fields]).add("batch", "integer")
        try:
            return self.spark.read.schema(fields).parquet(f"{self.path}/{table}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], fields)

    def _committed(self, table: str, schema: str | StructType) -> DataFrame:
        return self._read(table, schema).filter(F.col("batch") <= self.last_batch())

    # ------------------------------------------------------------ writing

    def unseen(self, files: DataFrame) -> DataFrame:
        """``path`` and first ``landed_at`` of the listed files that no batch has taken in."""
        return (files.groupBy("path").agg(F.min("landed_at").alias("landed_at"))
                .join(self.catalog().select("path"), "path", "left_anti"))

    def take_in(self, files: DataFrame, label: str = "", infer_day: dt.date | None = None) -> bool:
        """Ingest the files that the store has not seen; return whether there were any.

        The first batch infers the schema and saves it, unless one is saved.
        It fails without a valid snapshot file; later batches may hold none.
        """
        batch, listing = self.last_batch() + 1, listing_state(files)
        if batch:
            new = stage_table(self.unseen(files), "new-paths")
            if new.isEmpty():
                return False
            files = landed_since(files, new.agg(F.min("landed_at")).first()[0]).join(new, "path", "left_semi")
        landing.require_rows(files, "landed files")
        decoded = landing.classify(landing.spread(files))
        if not ingest.schema_exists(self.spark, self.schema_path):
            # both the schema and the rows are made from them, so they are decoded once and kept
            kept = stage_table(decoded, "decoded-bodies", compression="zstd")
            ensure_schema(self.spark, kept, self.schema_path, f"{self.path}/schema_staging", infer_day, decoded=True)
            decoded = landing.spread(kept)          # they are small when compressed, so few tasks would read them
        schema = ingest.load_schema(self.spark, self.schema_path)
        bodies = self._write(ingest.staged_bodies(decoded, schema), "bodies", batch)
        catalog = self._write(landing.file_catalog(bodies), "catalog", batch)
        self._write(catalog.filter(F.col("reason").isNotNull()), "quarantine", batch)
        valid = landing.valid_files(bodies)
        if not batch:
            landing.require_rows(valid, "valid snapshot files")
        stored = self.snapshots().select(*ingest.SNAPSHOT_KEY) if batch else None
        chosen = ingest.choose_snapshots(valid, stored)
        snapshots = self._write(ingest.summaries(chosen), "snapshots", batch)
        target = self._folder("observations", batch)
        storage.write_observations(ingest.observations_from_snapshots(chosen, schema), target)
        self._commit(batch, label, bodies, catalog, snapshots, target, listing)
        return True

    def _folder(self, table: str, batch: int) -> str:
        return f"{self.path}/{table}/batch={batch}"

    def _write(self, rows: DataFrame, table: str, batch: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(self._folder(table, batch))
        return self.spark.read.schema(rows.schema).parquet(self._folder(table, batch))

    def _commit(self, batch: int, label: str, bodies: DataFrame, catalog: DataFrame, snapshots: DataFrame,
                observations: str, listing: tuple) -> None:
        listed, misfits = bodies.agg(F.count(F.lit(1)), F.count_if("misfit")).first()
        paths, valid, size = catalog.agg(F.count(F.lit(1)), F.count_if(F.col("reason").isNull()),
                                         F.coalesce(F.sum("length"), F.lit(0))).first()
        slots, unnested = snapshots.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_aircraft"), F.lit(0))).first()
        stored = storage.read_observations(self.spark, observations).count()
        record = (label, listed, paths, valid, paths - valid, misfits, slots, unnested, stored, size,
                  storage.data_file_bytes(self.spark, observations), *listing)
        self._write(self.spark.createDataFrame([record], RECORD), "batches", batch)

    def knows(self, files: DataFrame) -> bool:
        """Whether the last batch saw the listing as it is now (rows, bytes and latest landing)."""
        last = self.batches().orderBy(F.desc("batch")).first()
        return last is not None and (last.listing_rows, last.listing_bytes, last.listing_latest) == listing_state(files)

    def contradicts(self, files: DataFrame) -> bool:
        """Whether a file taken in is now listed with another size or landing time: the listing is of other data."""
        now = files.select("path", F.col("length").alias("_length"), F.col("landed_at").alias("_landed_at"))
        return not (self.catalog().join(now, "path")
                    .filter("length != _length or landed_at != _landed_at").isEmpty())


def listing_state(files: DataFrame) -> tuple:
    """Rows, bytes and latest landing time of a listing."""
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)), F.max("landed_at")).first())


def landed_since(files: DataFrame, first: dt.datetime | None) -> DataFrame:
    """Files landed from ``first`` on, or at an unknown time.

    A condition on a column lets the reader pass over the bodies of earlier
    files; a join by path alone would read them all again for each batch.
    """
    if first is None:
        return files
    moment = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    return files.filter(F.col("landed_at").isNull() | (F.col("landed_at") >= moment))


def earliest_day(files: DataFrame) -> dt.date:
    """Day of the earliest slot time in ``files``."""
    row = files.agg(F.min("snapshot_ts")).first()
    if row is None or row[0] is None:
        raise landing.NoSnapshotFiles("no snapshot file found")
    return row[0].date()


def ensure_schema(spark: SparkSession, files: DataFrame, schema_path: str, staging_dir: str,
                  infer_day: dt.date | None = None, decoded: bool = False) -> StructType:
    """Load the saved schema, or infer it from one day's valid files and save it.

    The day defaults to the earliest day in the file names; only that day's
    bodies are decoded.  If it holds no valid file, the earliest day with one
    is used.  ``decoded`` says that ``files`` have been classified already.
    """
    if ingest.schema_exists(spark, schema_path):
        return ingest.load_schema(spark, schema_path)

    def valid(some: DataFrame) -> DataFrame:
        return landing.valid_files(some if decoded else landing.classify(some))

    def infer(day: dt.date, folder: str) -> StructType:
        return ingest.infer_schema(spark, valid(landing.of_days(files, [day])), folder)

    named = files.filter("length > 0").select(landing.slot_time().alias("snapshot_ts"))
    try:
        schema = infer(infer_day or earliest_day(named), staging_dir)
    except ingest.NothingToInfer:
        if infer_day is not None:
            raise
        day = earliest_day(valid(files))
        schema = infer(day, f"{staging_dir}_fallback")
    ingest.save_schema(spark, schema, schema_path)
    return schema
