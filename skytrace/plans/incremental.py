"""Jobs that change stored observations over time.

* ``daily_run``: ingest one day's files into that day's partition only.
* ``backfill_late_files``: add the files that landed after the first ingest.
* ``schema_evolution_merge``: widen the saved schema when new element fields
  appear and re-ingest only the days whose bodies carry them.
* ``BatchIngest``: the ingest in batches that may stop and start at any point.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace.operators import ingest, storage, traffic
from skytrace.plans.store import ObservationStore, ensure_schema
from skytrace.session import stage_table
from skytrace.sources import landing


def ntz(value: dt.datetime) -> Column:
    """A wall-clock literal as timestamp_ntz, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# ---------------------------------------------------------------- daily run

def replace_days(files: DataFrame, schema: StructType, table_path: str, quarantine_path: str,
                 extra: list[tuple[str, str, str]] | None = None, keys: bool = False) -> DataFrame:
    """Ingest ``files`` into a table partitioned by day, replacing only the days they fall on; return the parsed bodies."""
    bodies = stage_table(ingest.staged_bodies(landing.classify(landing.spread(files)), schema, keys), "day-bodies")
    landing.file_catalog(bodies).filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    chosen = ingest.choose_snapshots(landing.valid_files(bodies))
    storage.write_observations(ingest.observations_from_snapshots(chosen, schema, extra), table_path, dynamic_days=True)
    return bodies


def daily_run(spark: SparkSession, files: DataFrame, day: dt.date, table_path: str,
              schema_path: str, workdir: str, k: int = 10) -> DataFrame:
    """Ingest one day's files into its partition, then answer the flagship question.

    Takes the files whose name falls on ``day`` and reads no other body.
    Reuses the saved schema (inferring one from the day's files only if none
    is saved), sets invalid files aside under ``workdir``, and replaces only
    that day's partition.  Running it again gives the same table and rows.
    Fails when the day has no files.
    """
    day_files = landing.of_days(files, [day])
    landing.require_rows(day_files.select("path"), f"snapshot files for {day}")
    schema = ensure_schema(spark, day_files, schema_path, f"{workdir}/schema_staging", day)
    replace_days(day_files, schema, table_path, f"{workdir}/quarantine/{day}")
    stored = storage.read_observations(spark, table_path).filter(F.col("day") == F.lit(day))
    return traffic.highest_aircraft_per_day(stored, k).select("rank", "hex", "max_alt", "aircraft_type")


# ----------------------------------------------------------------- backfill

def backfill_late_files(spark: SparkSession, files: DataFrame, cutoff: dt.datetime,
                        workdir: str) -> ObservationStore:
    """Ingest the files landed before ``cutoff``, then add the later ones.

    A snapshot that is stored already is left unchanged; new ones are added as
    files of their own, so no stored file is rewritten.  Late files that are
    invalid are set aside like any other.
    """
    store = ObservationStore(spark, workdir)
    store.take_in(files.filter(F.col("landed_at") < ntz(cutoff)))
    store.take_in(files)
    return store


# --------------------------------------------------------- schema evolution

def new_element_fields(saved: StructType, observed: StructType) -> list[tuple[str, str, str]]:
    """(column, JSON name, type) of element fields in ``observed`` but not ``saved``."""
    have = set(ingest.element_field_names(saved))
    element = observed["aircraft"].dataType.elementType
    return [(f.name, f.name, f.dataType.simpleString()) for f in element.fields
            if f.name not in have]


def schema_evolution_merge(spark: SparkSession, files: DataFrame, workdir: str) -> DataFrame:
    """Stored observations widened with element fields that appear after the first day.

    The widened schema is saved beside the original; only days whose bodies
    carry a new field are ingested again with it.  Older days read the new
    columns as null.  New columns follow the order the fields have in the
    bodies: a field's place is the furthest back that it has in any element.
    """
    schema_path, table = f"{workdir}/schema.json", f"{workdir}/observations"
    saved = ensure_schema(spark, files, schema_path, f"{workdir}/schema_staging")
    valid = landing.valid_files(replace_days(files, saved, table, f"{workdir}/quarantine/first", keys=True))
    keys = valid.select(F.col("snapshot_ts").cast("date").alias("day"), F.explode("keys").alias("keys"))
    known = F.array(*(F.lit(n) for n in ingest.element_field_names(saved)))
    new = (keys.select("day", F.posexplode("keys").alias("place", "field")).filter(~F.array_contains(known, F.col("field")))
           .groupBy("day", "field").agg(F.max("place").alias("place")).collect())
    if not new:
        return storage.read_observations(spark, table)
    days = sorted({r.day for r in new})
    place = {f: max(r.place for r in new if r.field == f) for f in {r.field for r in new}}

    day_files = landing.of_days(files, days)
    observed = ingest.infer_schema(spark, landing.valid_files(landing.classify(day_files)), f"{workdir}/widened_staging")
    extra = sorted(new_element_fields(saved, observed), key=lambda e: (place.get(e[0], len(place)), e[0]))
    widened = ingest.widen_schema(saved, observed)
    ingest.save_schema(spark, widened, f"{workdir}/schema_widened.json")
    replace_days(day_files, widened, table, f"{workdir}/quarantine/widened", extra)
    return storage.read_observations(spark, table, extra)


# ------------------------------------------------------ restartable batches

@dataclass
class BatchIngest:
    """The ingest in batches, each of the files landed in ``batch_hours`` from the oldest unprocessed one.

    What is unprocessed is decided by path, so files that land while a batch
    runs, or carry an older landing time, are taken up by a later batch.  A
    stop at any point is followed by a restart from the last commit.
    """

    store: ObservationStore
    files: DataFrame
    batch_hours: int = 6

    def run(self, max_batches: int | None = None) -> int:
        """Process batches until no file is left; return how many were committed now."""
        count = 0
        while max_batches is None or count < max_batches:
            oldest = self.store.unseen(self.files).agg(F.min("landed_at")).first()[0]
            if oldest is None:
                break
            end = oldest + dt.timedelta(hours=self.batch_hours)
            self.store.take_in(self.files.filter(F.col("landed_at") < ntz(end)))
            count += 1
        return count
