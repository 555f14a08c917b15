"""Ingesting a real folder of downloaded files gives the same rows as the listing table."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from skytrace.plans.ingest_job import run_ingest
from skytrace.sources import landing, tables


def test_folder_ingest_equals_table_ingest(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    files = tables.snapshot_files(spark, folder).dropDuplicates(["path"])
    rows = files.collect()
    root = tmp_path / "landing"
    for r in rows:
        target = root / r.path
        os.makedirs(target.parent, exist_ok=True)
        target.write_bytes(bytes(r.content))
    feeds = tables.feeds(spark, folder)
    listed = landing.read_landing_folder(spark, str(root), feeds)
    assert listed.count() == sum(1 for r in rows if r.length > 0)
    assert listed.filter(F.col("feed_id").isNull()).count() == 0
    a = run_ingest(spark, listed).observations()
    b = run_ingest(spark, tables.snapshot_files(spark, folder)).observations()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folder_reads_gzip_under_both_names(spark, tmp_path):
    body = b'{"now": 1.0, "aircraft": [{"hex": "abc123", "alt_baro": 1000}]}'
    feed = tmp_path / "rx" / "f1"
    os.makedirs(feed)
    (feed / "20250101000000Z.json").write_bytes(body)
    (feed / "20250101000005Z.json").write_bytes(gzip.compress(body))
    (feed / "20250101000010Z.json.gz").write_bytes(gzip.compress(body))
    listed = landing.read_landing_folder(spark, str(tmp_path / "rx"))
    run = run_ingest(spark, listed)
    assert run.observations().count() == 3
    assert run.quarantine().count() == 0
