"""The landing folder as a data source: the same files in batches and streams."""

from __future__ import annotations

import gzip

from pyspark.sql import functions as F

from skytrace.sources import landing, snapshot_source


def test_batch_and_stream_equal_the_landing_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshot_source, "TASK_FILES", 2)
    folder = tmp_path / "raw"
    def land(feed, name, body):
        (folder / feed).mkdir(parents=True, exist_ok=True)
        (folder / feed / name).write_bytes(body)
    for i in range(5):
        land(f"rx{i % 2}", f"2025010100000{i}Z.json", b'{"aircraft": []}' * (i % 3))          # every third is empty
    land("rx0", "20250101000000Z.json.gz", gzip.compress(b"{}"))
    land("rx0", "notes.txt", b"not a snapshot")
    spark.dataSource.register(snapshot_source.SnapshotSource)
    columns = ["path", "file_name", "length", "landed_at", "content"]
    rows = lambda df: sorted(map(tuple, df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).select(*columns).collect()))
    wanted = lambda: rows(landing.read_landing_folder(spark, str(folder)))
    assert rows(spark.read.format("snapshots").load(str(folder))) == wanted() and len(wanted()) == 4

    def stream():
        (spark.readStream.format("snapshots").option("settle_s", 0).load(str(folder)).writeStream.format("parquet")
         .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
        return spark.read.parquet(str(tmp_path / "out"))

    assert rows(stream()) == wanted()
    land("rx1", "20250101000100Z.json", b"{}")
    found = stream()
    assert rows(found) == wanted() and {r[0] for r in found.select("feed_code").distinct().collect()} == {"rx0", "rx1"}
