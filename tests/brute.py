"""Brute-force, single-process versions of the ingest and some analyses.

They read the same Parquet tables with pyarrow and use only the standard
library, so tests can compare Spark's distributed plans against an
independent, obviously-correct computation on small data.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import math
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

NAME = re.compile(r"^[0-9]{14}Z\.json(\.gz)?$")
ELEMENT = [
    ("hex", "hex", str), ("type", "type", str), ("flight", "flight", str), ("r", "r", str),
    ("t", "t", str), ("category", "category", str), ("alt_baro", "alt_baro", str),
    ("alt_geom", "alt_geom", int), ("gs", "gs", float), ("track", "track", float),
    ("baro_rate", "baro_rate", int), ("squawk", "squawk", str), ("emergency", "emergency", str),
    ("lat", "lat", float), ("lon", "lon", float), ("nic", "nic", int),
    ("seen_pos", "seen_pos", float), ("seen", "seen", float), ("rssi", "rssi", float),
    ("messages", "messages", int), ("db_flags", "dbFlags", int), ("mlat", "mlat", list),
    ("tisb", "tisb", list),
]


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def name_time(file_name: str) -> dt.datetime | None:
    if not NAME.match(file_name):
        return None
    try:
        return dt.datetime.strptime(file_name[:14], "%Y%m%d%H%M%S")
    except ValueError:
        return None


def decode(content: bytes) -> str | None:
    data = content
    if data[:2] == b"\x1f\x8b":
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def classify(row: dict) -> tuple[str | None, dict | None]:
    """(reason, parsed body) of one landed file."""
    ts = name_time(row["file_name"])
    if ts is None:
        return "bad_name", None
    if row["length"] <= 0:
        return "empty", None
    text = decode(row["content"])
    if text is None:
        return "not_json", None
    try:
        body = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(body, dict):
        return "not_json", None
    return None, body


def catalog(files: list[dict]) -> dict[str, dict]:
    """Per distinct path: the row plus ts, reason and body."""
    out = {}
    for row in files:
        if row["path"] in out:
            continue
        reason, body = classify(row)
        out[row["path"]] = dict(row, snapshot_ts=name_time(row["file_name"]), reason=reason,
                                body=body)
    return out


def json_type(values: list) -> str:
    """Merged type name of the non-null values of one field, as the first read reports it."""
    vals = [v for v in values if v is not None]
    if not vals or any(isinstance(v, str) for v in vals):
        return "string"
    if all(isinstance(v, list) for v in vals):
        return "array<string>"
    if any(isinstance(v, float) for v in vals):
        return "double"
    return "bigint"


def schema_fields(cat: dict[str, dict], day: dt.date) -> dict[str, str]:
    tops: dict[str, list] = defaultdict(list)
    elems: dict[str, list] = defaultdict(list)
    for c in cat.values():
        if c["reason"] is None and c["snapshot_ts"].date() == day:
            for k, v in c["body"].items():
                if k != "aircraft":
                    tops[k].append(v)
            tops.setdefault("aircraft", [])
            for e in c["body"].get("aircraft") or []:
                for k, v in e.items():
                    elems[k].append(v)
    out = {k: json_type(v) for k, v in tops.items() if k != "aircraft"}
    out["aircraft"] = "array<struct>"
    out.update({f"aircraft.{k}": json_type(v) for k, v in elems.items()})
    return out


def snapshots(cat: dict[str, dict]) -> dict[tuple, dict]:
    """One valid file per (feed_id, snapshot_ts): earliest landed, then smallest path."""
    best: dict[tuple, dict] = {}
    for c in cat.values():
        if c["reason"] is not None:
            continue
        key = (c["feed_id"], c["snapshot_ts"])
        if key not in best or (c["landed_at"], c["path"]) < (best[key]["landed_at"], best[key]["path"]):
            best[key] = c
    return best


def _cast(value, kind):
    if value is None:
        return None
    if kind is str:
        return value if isinstance(value, str) else json.dumps(value)
    if kind is int:
        return int(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    if kind is float:
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return list(value)


def altitude(alt_baro):
    try:
        v = float(alt_baro)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(v) or math.isinf(v) else v


def observations(folder: str, keep: set[str] | None = None) -> list[dict]:
    """Observation rows of the whole landing table, element fields limited to ``keep``."""
    return observations_from_rows(read_rows(folder, "snapshot_files"), keep)


def observations_from_rows(files: list[dict], keep: set[str] | None = None) -> list[dict]:
    """Observation rows of landing listing rows given as dicts."""
    cat = catalog(files)
    days = sorted(c["snapshot_ts"].date() for c in cat.values() if c["reason"] is None)
    if keep is None:
        keep = {k.split(".", 1)[1] for k in schema_fields(cat, days[0]) if k.startswith("aircraft.")}
    rows = []
    for (feed, ts), c in snapshots(cat).items():
        body = c["body"]
        for e in body.get("aircraft") or []:
            row = {"feed_id": feed, "snapshot_ts": ts, "day": ts.date(),
                   "snapshot_now": _cast(body.get("now"), float),
                   "snapshot_messages": _cast(body.get("messages"), int)}
            for out, src, kind in ELEMENT:
                row[out] = _cast(e.get(src), kind) if src in keep else None
            row["altitude"] = altitude(row["alt_baro"])
            rows.append(row)
    return rows
