"""Days and tracks that are large for one task."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace.functions import codec
from skytrace.operators import ingest, quality, routes, storage, tracks
from skytrace.plans.ingest_job import run_ingest
from skytrace.plans.store import landed_since
from skytrace.sources import landing


@pytest.fixture
def session_with(spark):
    """Set options of the session for one test."""
    before = {}

    def put(name: str, value: str) -> None:
        before.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield put
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def one_day(spark, rows: int):
    """Observations of one day, all made by one task."""
    known = {"feed_id": F.col("id") % 3, "snapshot_ts": F.expr("timestamp_ntz'2026-02-14 00:00:00' + make_dt_interval(0, 0, 0, id % 86400)"),
             "day": F.lit(dt.date(2026, 2, 14)), "hex": F.sha2(F.col("id").cast("string"), 256)}
    return spark.range(0, rows, 1, 1).select(*(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ingest.observation_schema()))


def test_a_day_made_by_one_task_is_written_by_several(spark, session_with, tmp_path):
    session_with("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    storage.write_observations(one_day(spark, 86_400), str(tmp_path / "stored"))
    assert len([*Path(tmp_path, "stored").glob("day=*/*.parquet")]) > 4
    assert storage.read_observations(spark, str(tmp_path / "stored")).count() == 86_400


def test_compaction_gathers_no_day_in_one_task(spark, session_with):
    session_with("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = spark.createDataFrame([(dt.date(2026, 2, 14), 4)], "day date, wanted long")
    dealt = storage.with_parts(one_day(spark, 1_000), days)
    assert {r.part for r in dealt.select("part").distinct().collect()} == {0, 1, 2, 3}
    assert "SortMergeJoin" not in dealt._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("step_us", [1_000_000, 3_700_001])
def test_shape_needs_few_points_of_a_long_track(spark, step_us):
    begin = dt.datetime(2026, 2, 14)
    points = [(begin + dt.timedelta(microseconds=i * step_us), 40 + i * 1e-3 + (i % 7) * 1e-4, 170 + i * 1e-3, 1000.0) for i in range(3_201)]
    schema = "points array<struct<ts: timestamp_ntz, lat: double, lon: double, altitude: double>>"
    for n in (1, 2, 3, 40, 3_201):
        track = spark.createDataFrame([(points[:n],)], schema)
        few = track.select(routes.points_of_shape(F.col("points")).alias("points"))
        shapes = [routes.batch_shapes(t.toArrow().column("points").combine_chunks())[0].as_py() for t in (track, few)]
        assert shapes[1] == pytest.approx(shapes[0], abs=1e-15)
        assert few.first().points[-1].ts == points[n - 1][0] and len(few.first().points) <= min(n, 5 * routes.SAMPLES)


def test_one_json_object_and_nothing_else(spark):
    # texts made up for the test, most of them damaged on purpose
    texts = {'{"a": [1]}': True, ' \n{"a": 1}\r\n ': True, "{}": True, '{"a": 1': False, '{"a": 1} {}': False, '{"a": 1}, 0': False, "[{}]": False,
             '{"a": 1}, 0] {}': False, '{"a": 1}, 0, 0] {}': False, '"{"': False, "1": False, "": False, "{": False}
    rows = spark.createDataFrame([*texts.items()], "text string, wanted boolean")
    assert [r.text for r in rows.filter(codec.is_json_object(F.col("text")) != F.col("wanted")).collect()] == []


def test_field_counts(spark):
    bodies = spark.createDataFrame([([["hex", "lat"], None, ["lat", "a"], []],), ([],), (None,)], "keys array<array<string>>")
    found = [r.fields and {f.field: f.n for f in r.fields} for r in quality.with_field_counts(bodies).collect()]
    assert found == [{"hex": 1, "lat": 2, "a": 1}, [], None]


def seen_often(spark, seconds: int):
    """Sightings of one aircraft by three feeds in turn, one each second, with a gap of 901 s in the middle."""
    at = F.expr(f"timestamp_ntz'2026-02-14 00:00:00' + make_dt_interval(0, 0, 0, id + if(id >= {seconds // 2}, 900, 0))")
    ground = F.col("id") < 10
    return spark.range(seconds).select(
        F.lit("abc123").alias("hex"), at.alias("snapshot_ts"), (F.col("id") % 3).alias("feed_id"), F.when(~ground, F.col("id").cast("double")).alias("altitude"),
        F.when(ground, "ground").otherwise(F.col("id").cast("string")).alias("alt_baro"), F.lit(50.0).alias("lat"), (F.col("id") / 1000).alias("lon"), F.lit("TEST1 ").alias("flight"))


def test_segments_put_few_rows_in_order(spark):
    segments = tracks.flight_segments(seen_often(spark, 8_000))
    start = dt.datetime(2026, 2, 14)
    assert sorted(map(tuple, segments.collect())) == [
        ("abc123", start, start + dt.timedelta(seconds=3_999), 4_000, 3, 3_999.0),
        ("abc123", start + dt.timedelta(seconds=4_900), start + dt.timedelta(seconds=8_899), 4_000, 3, 7_999.0)]
    plan = segments._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_set" not in plan and "slot" in plan


def test_key_names_are_read_only_when_asked_for(spark):
    text = '{"now": 1, "aircraft": [{"hex": "abc123", "new": 1}]}'
    files = spark.sql("select 'a' path, 1L feed_id, '20260214000000Z.json' file_name, 9L length, timestamp_ntz'2026-02-14 00:00:00' landed_at") \
        .withColumn("content", F.lit(text).cast("binary"))
    schema = StructType.fromDDL("now double, aircraft array<struct<hex: string>>")
    assert "keys" not in ingest.staged_bodies(landing.classify(files), schema).columns
    assert ingest.staged_bodies(landing.classify(files), schema, keys=True).first()["keys"] == [["hex", "new"]]


def test_shapes_are_worked_out_in_pieces_of_a_batch():
    begin, n = dt.datetime(2026, 2, 14), 2 * routes.BLOCK_TRACKS + 1
    tracks_of_batch = [[{"ts": begin + dt.timedelta(seconds=j), "lat": i / 100, "lon": float(j)} for j in range(1 + i % 3)] for i in range(n)]
    points = pa.array(tracks_of_batch, pa.list_(pa.struct({"ts": pa.timestamp("us"), "lat": pa.float64(), "lon": pa.float64()})))
    pieces = [*routes.blocks(iter([pa.RecordBatch.from_arrays([points], names=["points"])]))]
    assert [p.num_rows for p in pieces] == [routes.BLOCK_TRACKS, routes.BLOCK_TRACKS, 1]
    assert [s for p in pieces for s in routes.batch_shapes(p.column(0)).to_pylist()] == routes.batch_shapes(points).to_pylist()


def landed(spark, path: str):
    """A listing of two files, landed an hour apart, and one landed at an unknown time; the bodies are made up for the test."""
    rows = [(f"a/{i}", 1, f"2026021400000{i}Z.json", 9, at, bytearray(b'{"now": 1, "aircraft": [{"hex": "abc12%d"}]}' % i))
            for i, at in enumerate([dt.datetime(2026, 2, 14), dt.datetime(2026, 2, 14, 1), None])]
    spark.createDataFrame(rows, "path string, feed_id long, file_name string, length long, landed_at timestamp_ntz, content binary").write.parquet(path)
    return spark.read.parquet(path)


def test_bodies_are_decoded_once_for_schema_and_rows(spark, tmp_path, monkeypatch):
    calls, classify = [], landing.classify
    monkeypatch.setattr(landing, "classify", lambda files: calls.append(1) or classify(files))
    store = run_ingest(spark, landed(spark, str(tmp_path / "listing")), str(tmp_path / "store"))
    assert store.observations().count() == 3 and len(calls) == 1


def test_later_batches_pass_over_bodies_landed_before(spark, tmp_path):
    files = landed(spark, str(tmp_path / "listing"))
    later = landed_since(files, dt.datetime(2026, 2, 14, 0, 30))
    assert {r.path for r in later.select("path").collect()} == {"a/1", "a/2"}
    assert "GreaterThanOrEqual(landed_at" in later._jdf.queryExecution().executedPlan().toString()
