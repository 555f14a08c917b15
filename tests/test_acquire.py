"""Manifest, landing checks and downloader log against independent SQL and laws."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from skytrace.operators import acquire
from skytrace.plans import jobs, oracles
from skytrace.sources import landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _duck(folder: str):
    con = duckdb.connect()
    for t in ["snapshot_files", "feeds", "fetch_log", "registry", "type_designators"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


QUERIES = {
    "parse_fetch_log": jobs.parse_fetch_log,
    "fetch_outcomes": jobs.fetch_outcomes,
    "fetch_run_summary": jobs.fetch_run_summary,
    "fetch_error_summary": jobs.fetch_error_summary,
    "snapshot_manifest": jobs.snapshot_manifest,
    "pending_snapshots": jobs.pending_snapshots,
    "retry_backlog": jobs.retry_backlog,
    "list_snapshot_files": jobs.list_snapshot_files,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_independent_sql(spark, folder, name):
    want = sorted(tuple(r) for r in _duck(folder).execute(oracles.ORACLE_SQL[name]).fetchall())
    got = sorted(tuple(r) for r in QUERIES[name](spark, folder).collect())
    assert got == want


def _feeds(spark, step_s: int):
    return spark.createDataFrame(
        [(1, "https://rx.example.test/hist/", step_s)], "feed_id bigint, base_url string, step_s int")


def test_manifest_five_second_day(spark):
    m = acquire.snapshot_manifest(_feeds(spark, 5), dt.date(2025, 1, 1), 1)
    assert m.count() == 17280
    last = m.orderBy("snapshot_ts", ascending=False).first()
    assert last.file_name == "20250101235955Z.json"
    assert last.url == "https://rx.example.test/hist/2025/01/01/235955Z.json.gz"


def test_manifest_step_not_dividing_the_day(spark):
    m = acquire.snapshot_manifest(_feeds(spark, 7), dt.date(2025, 1, 1), 1)
    assert m.count() == 12343
    assert m.orderBy("snapshot_ts", ascending=False).first().file_name == "20250101235954Z.json"


def test_manifest_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        m = acquire.snapshot_manifest(_feeds(spark, 5), dt.date(2025, 3, 9), 1)
        assert m.select("file_name").distinct().count() == 17280
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_manifest_rejects_bad_step(spark):
    with pytest.raises(ValueError):
        acquire.snapshot_manifest(_feeds(spark, 0), dt.date(2025, 1, 1), 1)


def test_pending_is_empty_once_every_slot_landed(spark):
    feeds = _feeds(spark, 21600)
    manifest = acquire.snapshot_manifest(feeds, dt.date(2025, 1, 1), 1)
    stamp = dt.datetime(2025, 1, 2)
    landed = [(f"raw/x/{r.file_name}", 1, r.file_name, 10, stamp, b"{}")
              for r in manifest.collect()]
    landed[0] = (landed[0][0] + ".gz", 1, landed[0][2] + ".gz", 10, stamp, b"{}")
    files = spark.createDataFrame(landed, "path string, feed_id bigint, file_name string, "
                                          "length bigint, landed_at timestamp_ntz, content binary")
    assert acquire.pending_snapshots(manifest, files).count() == 0
    empty = files.limit(0).union(spark.createDataFrame(
        [("raw/x/20250101000000Z.json", 1, "20250101000000Z.json", 0, stamp, b"")], files.schema))
    assert acquire.pending_snapshots(manifest, empty).count() == 4


def test_gaps_and_coverage_are_consistent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    gaps = jobs.snapshot_gaps(spark, folder).collect()
    cov = jobs.hourly_coverage(spark, folder).collect()
    missing = sum(r.n_expected - r.n_present for r in cov)
    assert sum(g.n_slots for g in gaps) == missing
    audit = jobs.ingest_audit(spark, folder).collect()
    assert all(r.n_stored == r.n_observations and r.n_snapshots <= r.n_expected for r in audit)


def test_retry_backlog_is_pending_without_success(spark, data_root):
    folder = f"{data_root}/sf0.01"
    backlog = {(r.feed_id, r.snapshot_ts) for r in jobs.retry_backlog(spark, folder).collect()}
    pending = {(r.feed_id, r.snapshot_ts) for r in jobs.pending_snapshots(spark, folder).collect()}
    ok = {r.url for r in jobs.parse_fetch_log(spark, folder).collect() if r.status == "success"}
    urls = {(r.feed_id, r.snapshot_ts): r.url for r in jobs.pending_snapshots(spark, folder).collect()}
    assert backlog == {k for k in pending if urls[k] not in ok}


def test_read_compressed_equal_text(spark, data_root):
    rows = jobs.read_compressed_snapshots(spark, f"{data_root}/sf0.1").collect()
    assert any(r.is_gzip for r in rows) and any(not r.is_json for r in rows)
    assert landing.NOT_JSON == "not_json"
