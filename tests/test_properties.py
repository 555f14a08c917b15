"""Property: on random landing listings, the Spark ingest equals the brute-force ingest."""

from __future__ import annotations

import datetime as dt
import gzip
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from skytrace.operators.ingest import observation_columns
from skytrace.plans.ingest_job import run_ingest

FILE_SCHEMA = ("path string, feed_id bigint, file_name string, length bigint, "
               "landed_at timestamp_ntz, content binary")

# Made-up aircraft elements: optional fields, nulls omitted, 'ground', negative altitudes.
element = st.fixed_dictionaries({}, optional={
    "hex": st.sampled_from(["a1b2c3", "A1B2C3", "~00ff00", "0000ff", "beef01"]),
    "alt_baro": st.one_of(st.integers(-1000, 45000).map(lambda v: v - v % 25),
                          st.just("ground")),
    "t": st.sampled_from(["A320", "B738", "C172"]),
    "category": st.sampled_from(["A1", "A3", "C1"]),
    "gs": st.floats(0, 600, allow_nan=False).map(lambda v: round(v, 1)),
    "lat": st.floats(-80, 80, allow_nan=False),
    "lon": st.floats(-179, 179, allow_nan=False),
    "flight": st.sampled_from(["DLH123  ", "  ", "N12345  "]),
    "mlat": st.lists(st.sampled_from(["lat", "lon"]), max_size=2),
})
body = st.fixed_dictionaries({"now": st.floats(1.7e9, 1.8e9, allow_nan=False)},
                             optional={"aircraft": st.lists(element, max_size=4),
                                       "messages": st.integers(0, 10**6)})
listing_row = st.tuples(
    st.integers(1, 2),                     # feed
    st.integers(0, 5),                     # slot index
    st.sampled_from(["plain", "gzip", "gz_name", "truncated", "empty"]),
    body,
    st.integers(0, 3),                     # landing delay in hours
)


def _rows(spec):
    out = []
    for feed, slot, kind, doc, delay in spec:
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=5 * slot)
        name = ts.strftime("%Y%m%d%H%M%S") + "Z.json" + (".gz" if kind == "gz_name" else "")
        text = json.dumps(doc, indent=1).encode()
        content = {"plain": text, "gzip": gzip.compress(text), "gz_name": gzip.compress(text),
                   "truncated": text[: len(text) // 2], "empty": b""}[kind]
        out.append({"path": f"raw/f{feed}/{name}", "feed_id": feed, "file_name": name,
                    "length": len(content), "landed_at": ts + dt.timedelta(hours=delay),
                    "content": content})
    # The same path always holds the same bytes, as in a real listing.
    first = {}
    return [first.setdefault(r["path"], r) for r in out]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(listing_row, min_size=1, max_size=12))
def test_random_listings_ingest_like_brute_force(spark, spec):
    rows = _rows(spec)
    want_rows = brute.observations_from_rows(rows) if _has_valid(rows) else None
    df = spark.createDataFrame([tuple(r[c] for c in ["path", "feed_id", "file_name", "length",
                                                      "landed_at", "content"]) for r in rows],
                               FILE_SCHEMA)
    if want_rows is None:
        return
    cols = observation_columns()
    got = sorted(tuple("" if v is None else str(v) for v in r)
                 for r in run_ingest(spark, df).observations().collect())
    want = sorted(tuple("" if r[c] is None else str(r[c]) for c in cols) for r in want_rows)
    assert got == want


def _has_valid(rows) -> bool:
    cat = brute.catalog(rows)
    valid = [c for c in cat.values() if c["reason"] is None]
    if not valid:
        return False
    first_day = min(c["snapshot_ts"].date() for c in valid)
    fields = brute.schema_fields(cat, first_day)
    return any(k.startswith("aircraft.") for k in fields)


# Made-up positions clustered around awkward places: the antimeridian, the poles, the equator.
centre = st.sampled_from([(0.0, 179.99), (0.0, -179.99), (89.95, 10.0), (-89.95, -120.0),
                          (45.0, 0.0), (0.0, 0.0)])
point = st.tuples(centre, st.floats(-0.08, 0.08), st.floats(-0.3, 0.3),
                  st.integers(0, 40).map(lambda v: 30000.0 + 50 * v))
