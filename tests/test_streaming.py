"""Streaming jobs: many micro-batches and a restart give the batch answers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skytrace.plans import jobs
from skytrace.plans.store import ObservationStore
from skytrace.sources import tables
from skytrace.streaming import fetch_status, ingest_stream
from skytrace.streaming.sources import directory_stream


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _land_in_chunks(df, order_col: str, landing: str, chunks: int) -> list[str]:
    """Write ``df`` as ``chunks`` Parquet folders in ``order_col`` order; return them."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col, "_tie")))
    out = []
    for i in range(1, chunks + 1):
        path = f"{landing}/staged/chunk={i:03d}"
        ranked.filter(F.col("_chunk") == i).drop("_chunk", "_tie").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _release(spark, chunk_paths: list[str], target: str) -> None:
    for p in chunk_paths:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(target)


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_ingest_with_restart(spark, folder, tmp_path):
    files = tables.snapshot_files(spark, folder).withColumn("_tie", F.col("path"))
    chunks = _land_in_chunks(files, "landed_at", str(tmp_path), 4)
    landing = str(tmp_path / "landing")
    schema_path, workdir = jobs.saved_schema(spark, folder), str(tmp_path / "work")
    like = tables.snapshot_files(spark, folder)
    _release(spark, chunks[:2], landing)
    ingest_stream.stream_ingest(ObservationStore(spark, workdir, schema_path), directory_stream(spark, landing, like, 1))
    _release(spark, chunks[2:], landing)
    store = ObservationStore(spark, workdir, schema_path)
    ingest_stream.stream_ingest(store, directory_stream(spark, landing, like, 1))
    assert store.last_batch() == 3
    assert _same_rows(store.observations(), jobs.ingest_observations(spark, folder))


def test_stream_fetch_status_with_restart(spark, folder, tmp_path):
    log = tables.fetch_log(spark, folder).withColumn("_tie", F.col("line"))
    chunks = _land_in_chunks(log, "logged_at", str(tmp_path), 5)
    landing = str(tmp_path / "log")
    like = tables.fetch_log(spark, folder)
    feeds = tables.feeds(spark, folder)
    workdir = str(tmp_path / "work")
    _release(spark, chunks[:3], landing)
    fetch_status.stream_fetch_status(spark, directory_stream(spark, landing, like, 1), feeds,
                                     workdir)
    _release(spark, chunks[3:], landing)
    path = fetch_status.stream_fetch_status(spark, directory_stream(spark, landing, like, 1),
                                            feeds, workdir)
    got = fetch_status.read_status(spark, path)
    assert _same_rows(got, jobs.fetch_outcomes(spark, folder))


@pytest.mark.parametrize("files", [1, 3])
def test_fetch_status_of_a_table_of_several_files(spark, folder, tmp_path, files):
    tables.feeds(spark, folder).write.parquet(str(tmp_path / "feeds.parquet"))
    tables.fetch_log(spark, folder).repartition(files).write.parquet(str(tmp_path / "fetch_log.parquet"))
    assert _same_rows(jobs.stream_fetch_status(spark, str(tmp_path)), jobs.fetch_outcomes(spark, folder))


def test_fetch_status_without_a_usable_line(spark, folder, tmp_path):
    tables.feeds(spark, folder).write.parquet(str(tmp_path / "feeds.parquet"))
    tables.fetch_log(spark, folder).limit(1).withColumn("line", F.lit("")).write.parquet(str(tmp_path / "fetch_log.parquet"))
    got = jobs.stream_fetch_status(spark, str(tmp_path))
    assert got.count() == 0 and got.dtypes == jobs.fetch_outcomes(spark, folder).dtypes


def _expected_windows(folder: str, window_s: int, lateness_s: int, per_feed: bool) -> dict:
    import datetime as dt

    import brute
    cat = brute.catalog(brute.read_rows(folder, "snapshot_files"))
    groups: dict = {}
    for c in cat.values():
        if c["reason"] is not None:
            continue
        ts = c["snapshot_ts"]
        midnight = dt.datetime.combine(ts.date(), dt.time())
        start = midnight + dt.timedelta(
            seconds=((ts - midnight).total_seconds() // window_s) * window_s)
        end = start + dt.timedelta(seconds=window_s)
        if c["landed_at"] > end + dt.timedelta(seconds=lateness_s):
            continue
        key = (c["feed_id"], start) if per_feed else (start,)
        g = groups.setdefault(key, {"snaps": {}, "hex": set(), "end": end})
        elems = c["body"].get("aircraft") or []
        g["snaps"].setdefault(ts, len(elems))
        g["hex"].update(e["hex"] for e in elems if e.get("hex") is not None)
    return groups


@pytest.mark.parametrize("backwards", [False, True])
def test_stream_feed_health_windows(spark, folder, tmp_path, backwards):
    from skytrace.streaming import windows
    files = tables.snapshot_files(spark, folder).withColumn("_tie", F.col("path"))
    chunks = _land_in_chunks(files, "landed_at", str(tmp_path), 3)
    landing = str(tmp_path / "landing")
    if backwards:                       # files reach the stream against their order of landing
        chunks.reverse()
    like = tables.snapshot_files(spark, folder)
    workdir = str(tmp_path / "work")
    _release(spark, chunks[:1], landing)
    windows.feed_health_windows(spark, directory_stream(spark, landing, like, 1), workdir)
    _release(spark, chunks[1:], landing)
    got = windows.feed_health_windows(spark, directory_stream(spark, landing, like, 1), workdir)
    want = _expected_windows(folder, 600, 1800, per_feed=True)
    rows = {(r.feed_id, r.window_start): (r.n_snapshots, r.n_observations, r.n_aircraft)
            for r in got.collect()}
    assert rows == {k: (len(g["snaps"]), sum(g["snaps"].values()), len(g["hex"]))
                    for k, g in want.items()}


def test_stream_unique_aircraft_hourly(spark, folder, tmp_path):
    from skytrace.streaming import windows
    files = tables.snapshot_files(spark, folder).withColumn("_tie", F.col("path"))
    chunks = _land_in_chunks(files, "landed_at", str(tmp_path), 3)
    landing = str(tmp_path / "landing")
    like = tables.snapshot_files(spark, folder)
    _release(spark, chunks[::-1], landing)
    got = windows.unique_aircraft_windows(spark, directory_stream(spark, landing, like, 1),
                                          str(tmp_path / "work"))
    want = _expected_windows(folder, 3600, 3600, per_feed=False)
    rows = {(r.window_start,): r.n_aircraft for r in got.collect()}
    assert rows == {k: len(g["hex"]) for k, g in want.items()}
