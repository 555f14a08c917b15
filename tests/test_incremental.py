"""Incremental jobs: daily runs, backfill, schema evolution, restartable batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute
from skytrace.operators import traffic
from skytrace.plans import incremental, jobs
from skytrace.plans.ingest_job import ingest_folder, run_ingest
from skytrace.plans.store import ObservationStore
from skytrace.sources import landing, tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _files_under(path: str) -> dict[str, float]:
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            full = os.path.join(root, n)
            out[full] = os.path.getmtime(full)
    return out


def test_backfill_equals_full_ingest_and_keeps_stored_files(spark, folder, tmp_path):
    files = tables.snapshot_files(spark, folder)
    cutoff = dt.datetime(2026, 2, 16)
    early = files.filter(F.col("landed_at") < F.lit(cutoff))
    run_ingest(spark, early, workdir=f"{tmp_path}/alone")
    store = incremental.backfill_late_files(spark, files, cutoff, f"{tmp_path}/both")
    assert _same_rows(store.observations(), jobs.ingest_observations(spark, folder))
    assert store.quarantine().count() == jobs.quarantine_bad_files(spark, folder).count()
    rows = [r.stored for r in store.batches().orderBy("batch").collect()]
    assert len(rows) == 2 and 0 < rows[1] < rows[0]


def test_daily_run_replaces_only_its_day_and_is_idempotent(spark, folder, tmp_path):
    files = tables.snapshot_files(spark, folder)
    schema_path = jobs.saved_schema(spark, folder)
    table = str(tmp_path / "table")
    first = incremental.daily_run(spark, files, dt.date(2026, 2, 14), table, schema_path,
                                  str(tmp_path / "w"))
    day1_files = {p: m for p, m in _files_under(table).items() if "day=2026-02-14" in p}
    once = incremental.daily_run(spark, files, dt.date(2026, 2, 15), table, schema_path,
                                 str(tmp_path / "w")).collect()
    twice = incremental.daily_run(spark, files, dt.date(2026, 2, 15), table, schema_path,
                                  str(tmp_path / "w")).collect()
    assert sorted(once) == sorted(twice) and len(once) == 10 and len(first.collect()) == 10
    after = _files_under(table)
    assert all(after.get(p) == m for p, m in day1_files.items())
    full = jobs.ingest_observations(spark, folder)
    want = traffic.highest_aircraft_per_day(full, 10).filter(F.col("day") == dt.date(2026, 2, 15))
    assert sorted(once) == sorted(want.select("rank", "hex", "max_alt", "aircraft_type").collect())
    with pytest.raises(landing.NoSnapshotFiles):
        incremental.daily_run(spark, files, dt.date(2027, 1, 1), table, schema_path,
                              str(tmp_path / "w"))


def test_schema_evolution_keeps_new_fields(spark, folder, tmp_path):
    files = tables.snapshot_files(spark, folder)
    result = incremental.schema_evolution_merge(spark, files, str(tmp_path))
    assert result.columns[-2:] == ["nav_qnh", "nav_altitude_mcp"]
    full = jobs.ingest_observations(spark, folder)
    assert _same_rows(result.drop("nav_qnh", "nav_altitude_mcp"), full)
    key = ["feed_id", "snapshot_ts", "hex"]
    bodies = brute.snapshots(brute.catalog(brute.read_rows(folder, "snapshot_files")))
    want = sorted((feed, ts, e.get("hex") or "", e.get("nav_qnh") or 0, e.get("nav_altitude_mcp") or 0)
                  for (feed, ts), c in bodies.items() for e in c["body"].get("aircraft") or [])
    got = sorted((r.feed_id, r.snapshot_ts, r.hex or "", r.nav_qnh or 0, r.nav_altitude_mcp or 0)
                 for r in result.select(*key, "nav_qnh", "nav_altitude_mcp").collect())
    assert got == want and any(w[3] for w in want)


def _batches(spark, files, path, schema_path):
    return incremental.BatchIngest(ObservationStore(spark, str(path), schema_path), files, batch_hours=12)


@pytest.mark.parametrize("stop_after", [1, 3])
def test_batches_survive_stops(spark, folder, tmp_path, stop_after):
    files, schema_path = tables.snapshot_files(spark, folder), jobs.saved_schema(spark, folder)
    _batches(spark, files, tmp_path, schema_path).run(stop_after)
    resumed = _batches(spark, files, tmp_path, schema_path)
    resumed.run()
    assert resumed.run() == 0
    assert _same_rows(resumed.store.observations(), jobs.ingest_observations(spark, folder))


def test_files_landing_between_runs_are_taken_in(spark, folder, tmp_path):
    """Half of each window lands after the window was processed, with its old landing time."""
    files, schema_path = tables.snapshot_files(spark, folder), jobs.saved_schema(spark, folder)
    half = files.filter(F.xxhash64("path") % 2 == 0)
    _batches(spark, half, tmp_path, schema_path).run()
    job = _batches(spark, files, tmp_path, schema_path)
    job.run()
    assert _same_rows(job.store.observations(), jobs.ingest_observations(spark, folder))


def test_uncommitted_batch_is_redone_without_doubling(spark, folder, tmp_path):
    files, schema_path = tables.snapshot_files(spark, folder), jobs.saved_schema(spark, folder)
    job = _batches(spark, files, tmp_path, schema_path)
    job.run(2)
    record = f"{tmp_path}/batches/batch=1"
    spark.read.parquet(record).limit(0).write.mode("overwrite").parquet(record)     # as if stopped before the commit
    assert job.store.last_batch() == 0
    job.run()
    assert _same_rows(job.store.observations(), jobs.ingest_observations(spark, folder))


def test_folder_store_is_found_again_and_notices_new_files(spark, folder, tmp_path):
    files, path = tables.snapshot_files(spark, folder), f"{tmp_path}/data"
    first = files.filter(F.col("landed_at") < F.lit(dt.datetime(2026, 2, 15, 12)))
    first.write.parquet(f"{path}/snapshot_files.parquet")
    before = ingest_folder(spark, path)
    assert ingest_folder(spark, path).last_batch() == 0
    files.join(first.select("path").distinct(), "path", "left_anti").select(*files.columns).write.mode("append").parquet(f"{path}/snapshot_files.parquet")
    after = ingest_folder(spark, path)
    assert after.path == before.path and after.last_batch() == 1
    assert _same_rows(after.observations(), jobs.ingest_observations(spark, folder))


def test_reports_of_runs_and_days(spark, folder):
    obs = jobs.ingest_observations(spark, folder)
    runs = jobs.ingest_run_report(spark, folder).orderBy("run_day").collect()
    total = 0
    for r in runs:
        total += r.n_observations
        assert r.n_stored == total and r.bytes_read > 0
    assert total == obs.count()
    assert sum(r.n_rejected for r in runs) == jobs.quarantine_bad_files(spark, folder).count()
    days = {r.day: r for r in jobs.report_stored_days(spark, folder).collect()}
    assert {d: r.n_aircraft for d, r in days.items()} == {r.day: r.n_aircraft for r in traffic.unique_aircraft_per_day(obs).collect()}
    for d, r in days.items():
        today = obs.filter(F.col("day") == d)
        assert {c.category: c.n for c in r.categories} == {c.category: c.n for c in traffic.category_distribution(today).collect()}
        assert [h.hex for h in r.highest] == [h.hex for h in traffic.highest_aircraft(today, 10).collect()]
    assert sum(r.n_snapshots_added for r in days.values()) > 0
