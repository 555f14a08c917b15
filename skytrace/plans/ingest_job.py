"""The ingest of a data folder into its lasting store.

Every analysis asks for its folder's store.  The store lies at a fixed place in
the workspace, so a later application finds what an earlier one stored, reads
no body twice, and takes in only the files that have landed since.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from skytrace.plans.store import ObservationStore
from skytrace.session import lasting_root, new_workdir
from skytrace.sources import tables

LOG = logging.getLogger(__name__)


def run_ingest(spark: SparkSession, files: DataFrame, workdir: str | None = None,
               schema_path: str | None = None, infer_day: dt.date | None = None) -> ObservationStore:
    """Ingest the landed files ``files`` into the store at ``workdir`` (default: a new one).

    ``schema_path`` names the saved body schema; it is inferred from
    ``infer_day`` (default: the earliest day) and saved when absent.  Fails
    when a new store gets no valid snapshot file.
    """
    store = ObservationStore(spark, workdir or new_workdir(spark, "ingest"), schema_path or "")
    store.take_in(files, infer_day=infer_day)
    return store


def ingest_folder(spark: SparkSession, folder: str) -> ObservationStore:
    """The store of ``folder``'s landing table, up to date with what has landed.

    If the table's rows, bytes and latest landing are as the last batch saw
    them, nothing else is read.  If the folder now holds other data under the
    same paths, a new store is begun and the old one stays as it is.
    """
    files = tables.snapshot_files(spark, folder)
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    generation = 0
    while True:
        store = ObservationStore(spark, f"{lasting_root(spark)}/skytrace-store-4/{name}/{generation}")
        if store.knows(files):
            return store
        if not store.contradicts(files):
            store.take_in(files)
            LOG.info("%s: %s", folder, store.path)
            return store
        generation += 1
