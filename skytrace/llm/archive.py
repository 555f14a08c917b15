"""WARC archives of pages, and one ordered index over all of them.

Pages are written as WARC/1.1 records, a payload that occurs again as a
revisit of one response.  Each archive file is then read back into a run: its
captures, sorted by URL key and time.  The runs are merged like the runs of an
external sort.  Key ranges, chosen from a sample, cut every run into pieces;
the pieces of a range, one from each run, meet in one task, where a loser tree
merges them.  No capture is sorted twice, and the ranges in their order hold
the capture history of every URL.
"""

from __future__ import annotations

import gzip
import io
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.session import new_workdir, stage_table

REVISIT_BYTES = 1000         # shorter payloads are always stored
SAMPLED_KEYS = 20_000        # captures that set the ranges
RANGE_CAPTURES = 100_000     # captures in a key range, about
MIN_RANGES = 8               # so that small archives are merged in parallel, too
FILE_RECORDS = 10_000        # records in an archive file at most
BREAK = "\r\n"
TEXT_FIELDS = ("url_key", "captured_at", "id", "record_type", "refers_to", "payload_digest", "file")
NUMBER_FIELDS = ("payload_bytes", "offset")
CAPTURE = pa.struct([*((f, pa.string()) for f in TEXT_FIELDS), *((f, pa.int64()) for f in NUMBER_FIELDS)])
CAPTURE_DDL = ", ".join([*(f"{f}: string" for f in TEXT_FIELDS), *(f"{f}: long" for f in NUMBER_FIELDS)])


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top down, then path and query: ``org,example,www)/a?b``."""
    rest = url.partition("://")[2] or url
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = rest[:cut].rpartition("@")[2].partition(":")[0].lower()
    return ",".join(reversed(host.split("."))) + ")" + (rest[cut:].partition("#")[0] or "/")


def _uri(name: Column) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(name.cast("string"), F.lit("")), F.lit(">"))


def write_archives(pages: DataFrame, captured_at: Column, id_col: str, url_col: str, html_col: str) -> str:
    """Write one record for each page and return the folder.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` the one with
    the greatest id is the response, the others revisit it.  A record ends
    with two line breaks, which is how Spark's text writer ends a row.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), captured_at.alias("time"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary"))).withColumn("bytes", F.octet_length("payload"))
    copies = (rows.filter(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("response").isNotNull() & ~F.col("id").eqNullSafe(F.col("response"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.col("bytes"), F.lit(BREAK * 2), F.when(revisit, "").otherwise(F.col("payload")))
    header = F.concat(
        F.lit(f"WARC/1.1{BREAK}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{BREAK}WARC-Record-ID: "), _uri(F.col("id")),
        F.lit(f"{BREAK}WARC-Date: "), F.date_format("time", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{BREAK}WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(
            f"{BREAK}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{BREAK}WARC-Refers-To: "),
            _uri(F.col("response")))).otherwise(""),
        F.lit(f"{BREAK}Content-Type: application/http;msgtype=response{BREAK}Content-Length: "), F.octet_length("http"),
        F.lit(BREAK * 2), F.col("http"))
    path = new_workdir(pages.sparkSession, "archives")
    (rows.join(copies, "digest", "left").withColumn("http", http).select(header.alias("value"))
     .write.option("lineSep", BREAK * 2).option("compression", "gzip")
     .option("maxRecordsPerFile", FILE_RECORDS).text(path))
    return path


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset (in the unpacked file), header fields and block of each record of a gzip archive."""
    with gzip.open(io.BytesIO(content)) as file:
        while True:
            offset = file.tell()
            if not file.readline():
                return
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield offset, fields, file.read(int(fields["Content-Length"]))
            file.read(len(BREAK) * 2)


def capture(file: str, offset: int, fields: dict[str, str], block: bytes) -> dict:
    """Index entry of a record.  A response's payload is measured; a revisit's figures come from its headers."""
    http, _, payload = block.partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    return {"url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"],
            "id": _name(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
            "refers_to": None if response else _name(fields["WARC-Refers-To"]),
            "payload_digest": sha1(payload).hexdigest() if response else fields["WARC-Payload-Digest"].partition(":")[2],
            "payload_bytes": len(payload) if response else int(http.rpartition(b": ")[2]),
            "file": file, "offset": offset}


def _name(uri: str) -> str | None:
    return uri.removeprefix("<urn:capture:").removesuffix(">") or None


def order(entry: dict) -> tuple[str, str, str]:
    """Captures are ordered by URL key, then time, then id."""
    return entry["url_key"], entry["captured_at"], entry["id"] or ""


def merge(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a tree of losers.

    Each inner node remembers the run that lost there, so the next entry of
    the winning run only replays the matches on its own way to the top.
    """
    count = len(runs)
    places = [0] * count
    keys: list[tuple | None] = [order(r[0]) if r else None for r in runs]    # None: the run is used up

    def beats(a: int, b: int) -> bool:
        if keys[a] is None or keys[b] is None:
            return keys[b] is None and (keys[a] is not None or a < b)
        return (keys[a], a) < (keys[b], b)

    losers, winners = [0] * count, [0] * count + list(range(count))          # leaves stand at count and after
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and keys[best] is not None:
        yield runs[best][places[best]]
        places[best] += 1
        keys[best] = order(runs[best][places[best]]) if places[best] < len(runs[best]) else None
        node = (best + count) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def _ranges(pages: DataFrame, captured_at: Column, id_col: str, url_col: str, count: int) -> list[tuple[str, str, str]]:
    """Lower limits of all key ranges but the first, at even distances in a sample of at most ``SAMPLED_KEYS``."""
    rows = (pages.select(F.coalesce(F.regexp_replace(url_col, r"[\x00-\x20]", "%20"), F.lit("")).alias("url"),
                         F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"),
                         F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"))
            .orderBy(F.xxhash64("id", "url")).limit(SAMPLED_KEYS))
    # written first: collected at once, every task would send its own sample to the driver
    keys = sorted((url_key(r.url), r.time, r.id) for r in stage_table(rows, "sampled-keys").collect())
    return sorted({keys[len(keys) * i // count] for i in range(1, count)}) if keys else []


def merged_index(spark: SparkSession, archives: str, limits: list[tuple[str, str, str]]) -> DataFrame:
    """All captures of a folder of archives, with ``segment`` and ``place``: ordered by them, they are in key order."""
    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                name = path.rpartition("/")[2]
                run = sorted((capture(name, *record) for record in records(content.as_py())), key=order)
                cuts = [0, *(bisect_left(run, limit, key=order) for limit in limits), len(run)]
                pieces = [(i, run[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in pieces], pa.int32()), pa.array([name] * len(pieces), pa.string()),
                     pa.array([p for _, p in pieces], pa.list_(CAPTURE))], names=["segment", "run", "captures"])

    def merged(pieces: pa.Table) -> pa.Table:
        found = list(merge(pieces.column("captures").to_pylist()))
        columns = {f.name: pa.array([c[f.name] for c in found], f.type) for f in CAPTURE}
        segment = pieces.column("segment")[0].as_py()
        return pa.table({"segment": pa.array([segment] * len(found), pa.int32()),
                         "place": pa.array(range(len(found)), pa.int64()), **columns})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path", "content")
    pieces = files.mapInArrow(runs, f"segment int, run string, captures array<struct<{CAPTURE_DDL}>>")
    return pieces.groupBy("segment").applyInArrow(merged, f"segment int, place long, {CAPTURE_DDL}")


def capture_history(pages: DataFrame, captured_at: Column, id_col: str = "page_id", url_col: str = "url",
                    html_col: str = "html", segments: int | None = None) -> DataFrame:
    """Archive the pages and return the merged index of the archives.

    One row per input row: ``segment`` and ``place`` (the global order),
    ``url_key``, ``captured_at``, ``id_col``, ``record_type``, ``refers_to``,
    ``payload_digest`` (SHA-1), ``payload_bytes``, and ``file`` and ``offset``
    of the record.  Null pages are stored as empty ones; null URLs have the
    key of an empty URL.  ``segments``, the number of key ranges, follows
    from the number of pages unless given.  Rows that repeat an id are
    archived each for itself, so a payload may have several responses.
    """
    spark = pages.sparkSession
    count = segments or max(MIN_RANGES, -(-pages.count() // RANGE_CAPTURES))
    archives = write_archives(pages, captured_at, id_col, url_col, html_col)
    index = merged_index(spark, archives, _ranges(pages, captured_at, id_col, url_col, count))
    id_type = pages.schema[id_col].dataType
    return stage_table(index.select("segment", "place", "url_key", "captured_at", F.col("id").cast(id_type).alias(id_col),
                                    "record_type", F.col("refers_to").cast(id_type).alias("refers_to"),
                                    "payload_digest", "payload_bytes", "file", "offset"), "capture-index")
