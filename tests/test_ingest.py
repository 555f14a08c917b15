"""Ingest: validation, schema inference and reuse, unnesting, storage."""

from __future__ import annotations

import datetime as dt
import gzip
import json

import pytest
from pyspark.sql import functions as F

import brute
from skytrace.functions import codec
from skytrace.operators import ingest, storage
from skytrace.operators.ingest import observation_columns
from skytrace.plans import jobs
from skytrace.plans.ingest_job import ingest_folder, run_ingest
from skytrace.sources import landing

FILE_SCHEMA = ("path string, feed_id bigint, file_name string, length bigint, "
               "landed_at timestamp_ntz, content binary")


def _key(row: dict, cols: list[str]) -> tuple:
    return tuple("" if row[c] is None else str(row[c]) for c in cols)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_observations_match_brute_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    cols = observation_columns()
    got = sorted(_key(r.asDict(), cols) for r in jobs.ingest_observations(spark, folder).collect())
    want = sorted(_key(r, cols) for r in brute.observations(folder))
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_reasons_match_brute_force(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    cat = brute.catalog(brute.read_rows(folder, "snapshot_files"))
    want = sorted((p, c["reason"]) for p, c in cat.items() if c["reason"])
    got = sorted((r.path, r.reason) for r in jobs.quarantine_bad_files(spark, folder).collect())
    assert got == want
    valid = {p for p, c in cat.items() if c["reason"] is None}
    assert not valid & {p for p, _ in got}
    assert len(valid) + len(got) == len(cat)


def test_inferred_schema_matches_type_rule(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cat = brute.catalog(brute.read_rows(folder, "snapshot_files"))
    first_day = min(c["snapshot_ts"].date() for c in cat.values() if c["reason"] is None)
    want = brute.schema_fields(cat, first_day)
    got = {r.field: r.data_type for r in jobs.infer_snapshot_schema(spark, folder).collect()}
    assert got == want


def test_saved_schema_round_trip(spark, data_root):
    run = ingest_folder(spark, f"{data_root}/sf0.01")
    schema = run.schema()
    assert ingest.load_schema(spark, run.schema_path) == schema
    assert "nav_qnh" not in ingest.element_field_names(schema)


def test_explode_rows_equal_array_sizes(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exploded = jobs.explode_aircraft(spark, folder)
    sizes = jobs.valid_snapshots(spark, folder).agg(F.sum("n_aircraft")).first()[0]
    assert exploded.count() == sizes == jobs.ingest_observations(spark, folder).count()
    per = exploded.groupBy("feed_id", "snapshot_ts").agg(
        F.max("pos").alias("mx"), F.count(F.lit(1)).alias("n"))
    assert per.filter(F.col("mx") + 1 != F.col("n")).count() == 0


# ------------------------------------------------ hand-written landing area

def _body(doc: dict) -> bytes:
    return json.dumps(doc, indent=2).encode()


def _files(spark, rows):
    stamp = dt.datetime(2025, 1, 1, 0, 1)
    data = [(f"raw/x/{name}", 1, name, len(content), stamp, content) for name, content in rows]
    return spark.createDataFrame(data, FILE_SCHEMA)


# Four made-up snapshots on a five-second grid; 20250101000015Z.json is absent.
EDGE_BODIES = [
    ("20250101000000Z.json", {"seq": 0, "aircraft": [
        {"hex": "a1", "alt_baro": 9000, "category": "A1", "t": "T1"},
        {"hex": "b2", "alt_baro": 41000, "category": "A3", "t": "T2"},
        {"hex": "c3", "alt_baro": "ground"}]}),
    ("20250101000005Z.json", {"seq": 1, "aircraft": [
        {"hex": "a1", "category": "A2"}, {"hex": "b2", "alt_baro": 43000},
        {"hex": "d4", "alt_baro": 43000, "category": "A3"},
        {"hex": "e5", "alt_baro": -100, "category": "A1"}, {"alt_baro": 50000}]}),
    ("20250101000010Z.json", {"seq": 2, "aircraft": []}),
    ("20250101000020Z.json", {"seq": 4}),
]


@pytest.fixture(scope="module")
def edge_run(spark):
    files = _files(spark, [(n, _body(d)) for n, d in EDGE_BODIES])
    run = run_ingest(spark, files)
    return run


def test_edge_counts(spark, edge_run):
    assert edge_run.snapshots().count() == 4
    obs = edge_run.observations()
    assert obs.count() == 8
    assert obs.filter(F.col("hex").isNotNull()).select("hex").distinct().count() == 5


def test_edge_highest(spark, edge_run):
    from skytrace.operators import traffic
    rows = traffic.highest_aircraft(edge_run.observations(), k=10).collect()
    assert [(r.hex, r.max_alt, r.aircraft_type) for r in rows] == [
        ("b2", 43000.0, "T2"), ("d4", 43000.0, None), ("a1", 9000.0, "T1"), ("e5", -100.0, None)]
    assert [r.rank for r in rows] == [1, 2, 3, 4]


def test_edge_categories(spark, edge_run):
    from skytrace.operators import traffic
    obs = edge_run.observations()
    by_aircraft = {r.category: r.n for r in traffic.category_distribution(obs).collect()}
    assert by_aircraft == {"A1": 1, "A2": 1, "A3": 2, "unknown": 1}
    by_row = {r.category: r.n for r in traffic.category_distribution(obs, "observation").collect()}
    assert by_row == {"A1": 2, "A2": 1, "A3": 2, "unknown": 3}


def test_gzip_under_any_name_reads_like_plain(spark):
    doc = {"now": 1.5, "messages": 3, "aircraft": [{"hex": "abc123", "alt_baro": 100}]}
    plain = _body(doc)
    files = _files(spark, [("20250101000000Z.json", plain),
                           ("20250101000005Z.json", gzip.compress(plain)),
                           ("20250101000010Z.json.gz", gzip.compress(plain))])
    rows = {r.path: r for r in landing.read_compressed(files).collect()}
    assert [rows[p].is_gzip for p in sorted(rows)] == [False, True, True]
    assert {r.text_bytes for r in rows.values()} == {len(plain)}
    assert all(r.is_json for r in rows.values())
    run = run_ingest(spark, files)
    assert run.observations().count() == 3


def test_json_and_gz_copy_are_one_snapshot(spark):
    doc = {"now": 1.5, "messages": 3, "aircraft": [{"hex": "abc123", "alt_baro": 100}]}
    files = _files(spark, [("20250101000000Z.json", _body(doc)),
                           ("20250101000000Z.json.gz", gzip.compress(_body(doc)))])
    run = run_ingest(spark, files)
    assert run.snapshots().count() == 1
    assert run.observations().count() == 1


def test_damaged_files_are_quarantined_with_first_reason(spark):
    # Made-up, deliberately damaged bodies for the test.
    good = _body({"now": 1.0, "aircraft": [{"hex": "abc123"}]})
    files = _files(spark, [
        ("20250101000030Z.json", b'{"aircraft": [{"hex": "\xff\xfe"}]}'),  # not UTF-8
        ("20250101000000Z.json", good),
        ("20250101000005Z.json", good[: len(good) // 2]),          # truncated body
        ("20250101000010Z.json", b""),                              # zero bytes
        ("20250101000015Z.json", gzip.compress(good)[:20]),         # truncated gzip
        ("20250101000020Z.json", b"[1, 2]"),                        # not an object
        ("20250101000025Z.json.part", good),
        ("aircraft.json", good),
        ("20251301000000Z.json", good),                             # month 13
    ])
    run = run_ingest(spark, files)
    got = {r.file_name: r.reason for r in run.quarantine().collect()}
    assert got == {
        "20250101000005Z.json": "not_json", "20250101000010Z.json": "empty",
        "20250101000015Z.json": "not_json", "20250101000020Z.json": "not_json",
        "20250101000025Z.json.part": "bad_name", "aircraft.json": "bad_name",
        "20250101000030Z.json": "not_json",
        "20251301000000Z.json": "bad_name"}
    assert run.observations().count() == 1


def test_only_empty_arrays_is_rejected(spark):
    files = _files(spark, [("20250101000000Z.json", _body({"aircraft": []}))])
    with pytest.raises(ingest.SchemaError):
        run_ingest(spark, files)


def test_no_valid_file_fails(spark):
    files = _files(spark, [("aircraft.json", b"{}")])
    with pytest.raises(landing.NoSnapshotFiles):
        run_ingest(spark, files)


def test_saved_schema_drops_new_fields(spark):
    day1 = _body({"aircraft": [{"hex": "abc123", "alt_baro": 100}]})
    day2 = _body({"aircraft": [{"hex": "abc124", "alt_baro": 200, "nav_qnh": 1013.2}]})
    files = _files(spark, [("20250101000000Z.json", day1), ("20250102000000Z.json", day2)])
    run = run_ingest(spark, files)
    assert "nav_qnh" not in run.observations().columns
    assert ingest.element_field_names(run.schema()) == ["alt_baro", "hex"]


def test_write_twice_equals_once_and_dynamic_days(spark, data_root, tmp_path):
    obs = jobs.ingest_observations(spark, f"{data_root}/sf0.01")
    target = str(tmp_path / "obs")
    storage.write_observations(obs, target)
    first = sorted(storage.stored_day_summary(storage.read_observations(spark, target)).collect())
    storage.write_observations(obs, target)
    again = storage.read_observations(spark, target)
    assert sorted(storage.stored_day_summary(again).collect()) == first
    assert again.exceptAll(obs).count() == 0 and obs.exceptAll(again).count() == 0
    days = sorted(r.day for r in first)
    storage.write_observations(obs.filter(F.col("day") == days[-1]), target, dynamic_days=True)
    assert sorted(storage.stored_day_summary(storage.read_observations(spark, target)).collect()) == first


def test_list_snapshot_files_fails_when_empty(spark):
    files = _files(spark, [("20250101000000Z.json.gz", b"x")])
    with pytest.raises(landing.NoSnapshotFiles):
        landing.list_snapshot_files(files)


def test_stage_counts_are_consistent(spark, data_root):
    c = ingest_folder(spark, f"{data_root}/sf0.01").batches().first()
    assert c.paths == c.valid_paths + c.quarantined
    assert c.unnested == c.stored == len(brute.observations(f"{data_root}/sf0.01"))
    assert c.snapshots <= c.valid_paths <= c.paths <= c.listed and c.misfits == 0


def test_later_values_keep_their_type(spark):
    """Made-up files: the first day holds whole numbers only, the next a fraction and a word."""
    day1 = _body({"now": 5, "aircraft": [{"hex": "abc123", "alt_baro": 100, "gs": 450, "alt_geom": 7}]})
    day2 = _body({"now": 6.5, "aircraft": [{"hex": "abc124", "alt_baro": "ground", "gs": 450.5, "alt_geom": 7.5}]})
    store = run_ingest(spark, _files(spark, [("20250101000000Z.json", day1), ("20250102000000Z.json", day2)]))
    got = {r.hex: (r.snapshot_now, r.alt_baro, r.altitude, r.gs, r.alt_geom) for r in store.observations().collect()}
    assert got == {"abc123": (5.0, "100", 100.0, 450.0, 7), "abc124": (6.5, "ground", None, 450.5, None)}
    assert store.batches().first().misfits == 1


@pytest.mark.parametrize("text, good", [
    ('{"a": 1}', True), (' {"a": {"b": [1, 2]}} \n', True), ('{}', True), ('{"a": "}{"}', True),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1} {"b": 2}', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1} junk }', False),
    ('{"a": 1', False), ('[{"a": 1}]', False), ('3', False), ('', False), ('{"a": 1}]', False), ('{"a": 1}, 0, 0]', False)])
def test_one_json_object_and_nothing_else(spark, text, good):
    assert spark.createDataFrame([(text,)], "t string").select(codec.is_json_object(F.col("t"))).first()[0] is good


def test_names_with_a_trailing_line_break_are_bad(spark):
    store = run_ingest(spark, _files(spark, [("20250101000000Z.json", _body({"aircraft": [{"hex": "a"}]})),
                                             ("20250101000005Z.json\n", b"{}")]))
    assert [r.reason for r in store.quarantine().collect()] == ["bad_name"]


def test_schema_falls_back_to_first_day_with_a_valid_body(spark):
    # Made-up files: the first day's only body is truncated, the second day's is whole.
    good = _body({"aircraft": [{"hex": "abc123", "alt_baro": 100}]})
    files = _files(spark, [("20250101000000Z.json", good[:10]), ("20250102000000Z.json", good)])
    run = run_ingest(spark, files)
    assert ingest.element_field_names(run.schema()) == ["alt_baro", "hex"]
    assert run.observations().count() == 1


def test_compaction_keeps_rows_and_merges_files(spark, data_root, tmp_path):
    obs, path = jobs.ingest_observations(spark, f"{data_root}/sf0.001"), f"{tmp_path}/table"
    for part in range(3):
        obs.filter(F.pmod("feed_id", F.lit(3)) == part).repartition(3, "snapshot_ts").write.mode("append").partitionBy("day").parquet(path)
    report = jobs.compact_table(spark, path).collect()
    assert all(r.n_files_after == 1 < r.n_files_before for r in report) and sum(r.n_rows for r in report) == obs.count()
    merged = storage.compact_observations(spark, path, f"{tmp_path}/merged")
    assert storage.read_observations(spark, merged).exceptAll(obs).count() == 0
    assert storage.compact_observations(spark, merged, f"{tmp_path}/again") == merged
    pieces = storage.compact_observations(spark, path, f"{tmp_path}/pieces", target_bytes=20_000)
    assert storage.read_observations(spark, pieces).count() == obs.count()


def test_bodies_of_one_large_listing_file_are_decoded_by_several_tasks(spark, tmp_path):
    """Bodies made up for the test; a task writes one file."""
    body = bytearray(b'{"now": 1.5, "messages": 1, "aircraft": [{"hex": "abc123"}]}')
    landed = dt.datetime(2026, 2, 14, 1)
    rows = [(f"raw/a/20260214{i:06d}Z.json", 1, f"20260214{i:06d}Z.json", len(body), landed, body) for i in range(60)]
    spark.createDataFrame(rows, FILE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "listing"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")       # so few bytes would be one task's work
    try:
        store = run_ingest(spark, spark.read.parquet(str(tmp_path / "listing")), str(tmp_path / "store"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(store.bodies().inputFiles()) > 4
    assert store.observations().count() == 60
