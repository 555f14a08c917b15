"""Named jobs over a data folder: each takes (spark, folder) and returns a DataFrame.

Analyses run on the tables the folder's ingest stored (see
:mod:`skytrace.plans.ingest_job`); the ingest runs once per folder and Spark
application and every later job reads its Parquet output.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytrace.operators import (acquire, airfields, behaviour, events, fetch, fleet, identity, ingest, logbook, places, quality, routes,
                                shapes, spans, storage, tracks, traffic)
from skytrace.plans import incremental
from skytrace.plans.ingest_job import ingest_folder
from skytrace.plans.store import ObservationStore, ensure_schema
from skytrace.session import lasting_root, new_workdir, stage_table
from skytrace.streaming import fetch_status, ingest_stream, live_flights, windows
from skytrace.streaming import sources as streaming_sources
from skytrace.sources import landing, tables


LOG = logging.getLogger(__name__)


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observation rows of the folder's landed snapshots."""
    return ingest_folder(spark, folder).observations()


def valid_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid snapshot (feed, slot time) of the folder."""
    return ingest_folder(spark, folder).snapshots()


# ------------------------------------------------------------------ ingest

def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ingest: validate, read with the saved schema, unnest, store by day; the stored rows."""
    return observations(spark, folder)


def list_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """The '*.json' listing of the landing area; fails when it is empty."""
    return landing.list_snapshot_files(tables.snapshot_files(spark, folder))


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that cannot become snapshots, with the first reason; stored as a table."""
    return ingest_folder(spark, folder).quarantine()


def read_compressed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Plain, gzip and misnamed-gzip bodies decoded in one pass: gzip flag, size, JSON check."""
    return landing.read_compressed(tables.snapshot_files(spark, folder))


def infer_snapshot_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of the schema the first read inferred and saved: field, data_type."""
    schema = ingest_folder(spark, folder).schema()
    return spark.createDataFrame(ingest.schema_fields(schema), "field string, data_type string")


def explode_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """One row per aircraft element of each valid snapshot: feed, time, position, hex."""
    valid = landing.valid_files(ingest_folder(spark, folder).bodies())
    picked = ingest.choose_snapshots(valid)
    return ingest.explode_aircraft(picked).select(
        "feed_id", "snapshot_ts", "pos", F.col("element.hex").alias("hex"))


def write_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the observations to a day-partitioned table, replacing it; per-day counts read back."""
    target = new_workdir(spark, "written-observations")
    storage.write_observations(observations(spark, folder), target)
    return storage.stored_day_summary(storage.read_observations(spark, target))


def compact_table(spark: SparkSession, path: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of an observation table; rows and files per day, before and after."""
    before = storage.files_per_day(spark, path).select("day", F.col("n_files").alias("n_files_before"))
    compacted = storage.compact_observations(spark, path, new_workdir(spark, "compacted"), target_bytes)
    rows = storage.read_observations(spark, compacted).groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    after = storage.files_per_day(spark, compacted).select("day", F.col("n_files").alias("n_files_after"))
    return rows.join(before, "day").join(after, "day").select("day", "n_rows", "n_files_before", "n_files_after")


def compression_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of the landed '*.json' files against bytes of the stored Parquet observations."""
    parquet_bytes = storage.data_file_bytes(spark, f"{ingest_folder(spark, folder).path}/observations")
    return storage.compression_ratio(tables.snapshot_files(spark, folder), parquet_bytes)


# ---------------------------------------------------------------- analyses

def highest_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """The ten aircraft that flew highest, with each one's reported type."""
    return traffic.highest_aircraft(observations(spark, folder), k=10, type_col="t")


def highest_aircraft_types(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the ten highest aircraft have each type."""
    return traffic.highest_aircraft_types(observations(spark, folder), k=10, type_col="t")


def highest_aircraft_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest aircraft of each day."""
    return traffic.highest_aircraft_per_day(observations(spark, folder), k=10)


def highest_aircraft_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest aircraft of each emitter category."""
    return traffic.highest_aircraft_per_category(observations(spark, folder), k=3)


def unique_aircraft_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft per day."""
    return traffic.unique_aircraft_per_day(observations(spark, folder))


def approx_unique_aircraft_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct aircraft per day in fixed memory."""
    return traffic.approx_unique_aircraft_per_day(observations(spark, folder))


def unique_aircraft_per_feed_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft and rows per feed and day."""
    return traffic.unique_aircraft_per_feed_day(observations(spark, folder))


def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft per emitter category."""
    return traffic.category_distribution(observations(spark, folder), unit="aircraft")


def category_distribution_by_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Observation rows per emitter category."""
    return traffic.category_distribution(observations(spark, folder), unit="observation")


def type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft per reported type designator."""
    return traffic.type_distribution(observations(spark, folder))


def heavy_hitter_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most observed aircraft."""
    return traffic.heavy_hitter_aircraft(observations(spark, folder), k=20)


def new_aircraft_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning aircraft per day."""
    return traffic.new_aircraft_per_day(observations(spark, folder))


def altitude_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and aircraft per 1,000 ft band per day."""
    return traffic.altitude_band_histogram(observations(spark, folder))


def ground_share_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Share of on-ground rows per hour."""
    return traffic.ground_share_per_hour(observations(spark, folder))


def grid_density_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and aircraft per one-degree cell per hour."""
    return traffic.grid_density_hourly(observations(spark, folder))


def hourly_traffic_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's busiest hour per day."""
    return traffic.hourly_traffic_peak(observations(spark, folder))


def traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, feed-day, day and total counts in one result."""
    return traffic.traffic_rollup(observations(spark, folder))


def aircraft_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft and day: when, how high, which feeds and callsigns."""
    return traffic.aircraft_daily_summary(observations(spark, folder))


def callsign_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft with two or more callsigns in a day."""
    return traffic.callsign_changes(observations(spark, folder))


def callsign_prefix_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic per airline callsign prefix per day."""
    return traffic.callsign_prefix_activity(observations(spark, folder))


def climb_descent_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Steepest climb and descent per day."""
    return traffic.climb_descent_extremes(observations(spark, folder))


def altitude_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Geometric against barometric altitude per feed."""
    return traffic.altitude_disagreement(observations(spark, folder))


def approx_altitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate altitude quantiles per feed."""
    return traffic.approx_altitude_quantiles(observations(spark, folder))


def hex_format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers that are not plain 24-bit addresses."""
    return traffic.hex_format_violations(observations(spark, folder))


def observations_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots, rows and aircraft per feed and hour."""
    return traffic.observations_per_hour(valid_snapshots(spark, folder), observations(spark, folder))


def snapshot_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft-per-snapshot distribution per feed and day."""
    return traffic.snapshot_size_stats(valid_snapshots(spark, folder))


def downsample_minutely(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of one snapshot per feed per minute."""
    return traffic.downsample_minutely(valid_snapshots(spark, folder), observations(spark, folder))


# ------------------------------------------------------- landing and feeds

# The days a data folder covers, unless a caller asks for others.
FIRST_DAY, N_DAYS = dt.date(2026, 2, 14), 2


def snapshot_manifest(spark: SparkSession, folder: str, first_day: dt.date = FIRST_DAY,
                      days: int = N_DAYS) -> DataFrame:
    """Every slot each feed should publish on the days asked, with remote URL and local file name."""
    return acquire.snapshot_manifest(tables.feeds(spark, folder), first_day, days)


def pending_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest slots with no usable landed file, for a resumed fetch."""
    return acquire.pending_snapshots(snapshot_manifest(spark, folder), tables.snapshot_files(spark, folder))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's outages as runs of consecutive missing slots."""
    grid = acquire.manifest_slots(tables.feeds(spark, folder), FIRST_DAY, N_DAYS)
    return acquire.snapshot_gaps(grid, valid_snapshots(spark, folder))


def feed_uptime_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the snapshot grid covered and the longest outage, per feed and day."""
    grid = acquire.manifest_slots(tables.feeds(spark, folder), FIRST_DAY, N_DAYS)
    return acquire.feed_uptime_daily(grid, valid_snapshots(spark, folder))


def fetched_but_unusable(spark: SparkSession, folder: str) -> DataFrame:
    """Slots reported as fetched whose files are missing, empty or damaged."""
    attempts = acquire.parse_fetch_log(tables.fetch_log(spark, folder), tables.feeds(spark, folder))
    return acquire.fetched_but_unusable(snapshot_manifest(spark, folder), attempts, tables.snapshot_files(spark, folder),
                                        valid_snapshots(spark, folder))


def hourly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of expected slots present per feed and hour."""
    return acquire.hourly_coverage(snapshot_manifest(spark, folder), valid_snapshots(spark, folder))


def ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ingest stage per feed and day beside the expected slot count."""
    run = ingest_folder(spark, folder)
    return acquire.ingest_audit(tables.feeds(spark, folder), FIRST_DAY, N_DAYS,
                                tables.snapshot_files(spark, folder).drop("content"),
                                run.snapshots(), run.observations())


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid files that landed more than a minute after their slot."""
    return quality.late_landings(ingest_folder(spark, folder).catalog())


def duplicate_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Slots landed more than once."""
    files = tables.snapshot_files(spark, folder).drop("content")
    return quality.duplicate_snapshot_files(files, ingest_folder(spark, folder).catalog())


def stale_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots repeating their feed's previous body time (frozen upstream)."""
    return quality.stale_snapshots(valid_snapshots(spark, folder))


def snapshot_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far body time trails slot time per feed."""
    return quality.snapshot_lag(valid_snapshots(spark, folder))


def bodies_with_keys(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The valid files of the landing area read with ``schema``, and the key names of their elements."""
    files = landing.spread(tables.snapshot_files(spark, folder))
    return landing.valid_files(ingest.staged_bodies(landing.classify(files), schema, keys=True))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Element fields present in raw bodies, when they appear, and whether the saved schema keeps them."""
    schema = ingest_folder(spark, folder).schema()
    return quality.schema_drift_fields(bodies_with_keys(spark, folder, schema), schema)


def read_snapshots_with_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid file read with the saved schema only, with the element fields it drops."""
    schema = ingest_folder(spark, folder).schema()
    return quality.read_with_schema(bodies_with_keys(spark, folder, schema), schema)


def feed_receiver_range(spark: SparkSession, folder: str) -> DataFrame:
    """How far from its receiver each feed hears aircraft."""
    return quality.feed_receiver_range(observations(spark, folder), tables.feeds(spark, folder))


def rssi_by_distance_band(spark: SparkSession, folder: str) -> DataFrame:
    """Signal strength per feed and 25 nm distance band."""
    return quality.rssi_by_distance_band(observations(spark, folder), tables.feeds(spark, folder))


# ------------------------------------------------------------ fetch log

def fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed downloader log lines."""
    return acquire.parse_fetch_log(tables.fetch_log(spark, folder), tables.feeds(spark, folder))


def parse_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Structured fetch attempts from the downloader's console lines."""
    return fetch_attempts(spark, folder)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL fetch history and final status."""
    return acquire.fetch_outcomes(fetch_attempts(spark, folder))


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per downloader run: lines, successes, errors, URLs and duration."""
    return acquire.fetch_run_summary(fetch_attempts(spark, folder))


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch errors per feed, day and message."""
    return acquire.fetch_error_summary(fetch_attempts(spark, folder))


def retry_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Slots never fetched and not landed, with their last error, for the next retry run."""
    return acquire.retry_backlog(snapshot_manifest(spark, folder), fetch_attempts(spark, folder),
                                 tables.snapshot_files(spark, folder).drop("content"))


# ------------------------------------------------------------- registry

def aircraft_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """One row per aircraft with registry-first type, registration and operator."""
    return fleet.aircraft_enriched(observations(spark, folder), tables.registry(spark, folder),
                                   tables.type_designators(spark, folder))


def unknown_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses the registry does not know."""
    return fleet.unknown_aircraft(observations(spark, folder), tables.registry(spark, folder))


def registry_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Reported registration or type that disagrees with the registry."""
    return fleet.registry_mismatch(observations(spark, folder), tables.registry(spark, folder))


def military_aircraft_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Military aircraft per day with when and where they were seen."""
    return fleet.military_aircraft_seen(observations(spark, folder), tables.registry(spark, folder))


def manufacturer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft and rows per manufacturer."""
    return fleet.manufacturer_activity(aircraft_enriched(spark, folder))


def operator_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft and airborne rows per operator per day."""
    return fleet.operator_activity(observations(spark, folder), tables.registry(spark, folder))


def wake_category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft per wake category per day."""
    return fleet.wake_category_distribution(observations(spark, folder),
                                            aircraft_enriched(spark, folder))


# ------------------------------------------------------------ movement

def flight_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous sighting segments per aircraft."""
    return tracks.flight_segments(observations(spark, folder))


def flight_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered positions per segment."""
    return tracks.flight_tracks(observations(spark, folder))


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Physically impossible moves between consecutive positions."""
    return tracks.position_jumps(observations(spark, folder))


def squawk_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Transponder code changes per aircraft and feed."""
    return tracks.squawk_changes(observations(spark, folder))


def emergency_events(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency squawk and declaration episodes."""
    return tracks.emergency_events(observations(spark, folder))


def proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Close pairs of airborne aircraft in one snapshot."""
    return tracks.proximity_pairs(observations(spark, folder))


def cross_feed_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft-minutes shared by each pair of feeds."""
    return tracks.cross_feed_overlap(observations(spark, folder))


def takeoffs_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Every take-off and landing seen, with time and place."""
    return tracks.takeoffs_landings(observations(spark, folder))


def event_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Where each aircraft was when it declared an emergency or changed its transponder code."""
    return events.event_positions(observations(spark, folder))


def flights_hidden_by_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that a feed lost from sight during its outages, and whether another feed covered them."""
    return events.hidden_flights(snapshot_gaps(spark, folder), observations(spark, folder))


def airfields_from_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Airfields, and how busy they are, from where aircraft take off and land."""
    return airfields.airfields(stage_table(takeoffs_landings(spark, folder), "movements"))


def flight_logbook(spark: SparkSession, folder: str) -> DataFrame:
    """One line per flight with callsign, aircraft, airfields, times and distance."""
    return logbook.flight_logbook(observations(spark, folder), aircraft_identity_history(spark, folder))


def aircraft_over_any_span(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aircraft over every span of days, from the summaries kept beside the stored table."""
    store = ingest_folder(spark, folder)
    path, last = f"{store.path}/day-summaries", store.last_batch()
    done = spans.read_summaries(spark, path).agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]
    if done < last:
        spans.add_summaries(store.observations(since=done + 1), path, last)
    return spans.aircraft_over_spans(spans.read_summaries(spark, path))


def area_traffic(spark: SparkSession, folder: str, files: int = 64) -> DataFrame:
    """Traffic around each feed's receiver, from a copy of the observations that is stored by place."""
    obs, path = observations(spark, folder), new_workdir(spark, "by-place")
    places.write_by_place(obs, path, files)
    directory = stage_table(places.file_directory(spark.read.parquet(path)), "file-directory")
    return places.area_traffic(spark, tables.feeds(spark, folder), path, directory, places.file_directory(obs))


def simplified_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Flight tracks stored with far fewer points, each dropped one within 0.1 nm of the rest; logs the bytes saved."""
    full, path = stage_table(flight_tracks(spark, folder), "tracks"), new_workdir(spark, "simplified-tracks")
    shapes.simplified_tracks(full).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes = [storage.data_file_bytes(spark, p) for p in (full.inputFiles()[0].rsplit("/", 1)[0], path)]
    LOG.info("simplified tracks take %d bytes, full ones %d", *reversed(sizes))
    return stored


def smoothed_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Flight tracks with false positions marked and the measuring error smoothed out of the others."""
    return shapes.smoothed_tracks(flight_tracks(spark, folder))


def similar_past_flights(spark: SparkSession, folder: str) -> DataFrame:
    """For each flight the five earlier flights whose paths were most like it."""
    return shapes.similar_past_flights(stage_table(flight_tracks(spark, folder), "tracks"))


def aircraft_last_position(spark: SparkSession, folder: str) -> DataFrame:
    """Latest position of every aircraft in each hour, for a map."""
    return events.last_positions(observations(spark, folder))


def aircraft_identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Registration and type of each aircraft over time, built by extending a stored history day by day."""
    obs = observations(spark, folder)
    history = identity.empty_history(obs)
    for row in obs.select("day").distinct().orderBy("day").collect():
        day = obs.filter(F.col("day") == F.lit(row.day))
        history = stage_table(identity.extend_history(history, day), "identity-history")
    return history


def cross_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One best observation per aircraft and time across feeds."""
    return tracks.cross_feed_dedup(observations(spark, folder))


def feed_connectivity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds grouped into networks linked by shared aircraft-minutes."""
    return tracks.feed_networks(tables.feeds(spark, folder).select("feed_id"), observations(spark, folder))


# ----------------------------------------------------------- incremental

LAST_DAY = FIRST_DAY + dt.timedelta(days=N_DAYS - 1)
SPAN_END = dt.datetime.combine(LAST_DAY + dt.timedelta(days=1), dt.time())


def saved_schema(spark: SparkSession, folder: str) -> str:
    """Path of a body schema inferred from the first day's files alone."""
    path = f"{new_workdir(spark, 'schema')}/schema.json"
    ensure_schema(spark, tables.snapshot_files(spark, folder), path, f"{path}.staging", FIRST_DAY)
    return path


def daily_run(spark: SparkSession, folder: str, day: dt.date = LAST_DAY) -> DataFrame:
    """Ingest one day's files into its partition of a stored table; the day's top ten."""
    workdir = new_workdir(spark, "daily")
    return incremental.daily_run(spark, tables.snapshot_files(spark, folder), day, f"{workdir}/observations",
                                 saved_schema(spark, folder), workdir)


def backfill_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest what landed by the end of the span, then add the files that landed later."""
    return incremental.backfill_late_files(spark, tables.snapshot_files(spark, folder), SPAN_END,
                                           new_workdir(spark, "backfill")).observations()


def schema_evolution_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations widened with element fields that appear later, new days re-ingested."""
    return incremental.schema_evolution_merge(spark, tables.snapshot_files(spark, folder),
                                              new_workdir(spark, "evolve"))


def resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest as batches in landing order, stopped after two batches and resumed."""
    workdir, schema = new_workdir(spark, "batches"), saved_schema(spark, folder)
    files = tables.snapshot_files(spark, folder)
    incremental.BatchIngest(ObservationStore(spark, workdir, schema), files, batch_hours=12).run(max_batches=2)
    resumed = ObservationStore(spark, workdir, schema)
    incremental.BatchIngest(resumed, files, batch_hours=12).run()
    return resumed.observations()


def report_stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis answers per day from a store that two ingests filled, and what the second one added.

    The first ingest takes what landed by the end of the span; the second
    finds its store and schema and reads only the files landed since.
    """
    files, path = tables.snapshot_files(spark, folder), new_workdir(spark, "report")
    ObservationStore(spark, path).take_in(files.filter(F.col("landed_at") < incremental.ntz(SPAN_END)))
    later = ObservationStore(spark, path)
    before = later.last_batch()
    later.take_in(files)
    return traffic.day_report(later.observations(), later.observations(since=before + 1))


def ingest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per daily ingest run: files, rows and bytes of each stage, and the size of the table after it."""
    files, store = tables.snapshot_files(spark, folder), ObservationStore(spark, new_workdir(spark, "runs"), saved_schema(spark, folder))
    days = files.select(F.col("landed_at").cast("date").alias("day")).distinct().orderBy("day").collect()
    for row in days:
        store.take_in(files.filter(F.col("landed_at").cast("date") == F.lit(row.day)), label=row.day.isoformat())
    return storage.run_report(store.batches())


# ------------------------------------------------------------- streaming

def stream_ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The landing listing as a stream, ingested batch by batch; the stored rows."""
    store = ObservationStore(spark, new_workdir(spark, "stream"), saved_schema(spark, folder))
    listing = streaming_sources.table_stream(spark, folder, "snapshot_files")
    return ingest_stream.stream_ingest(store, listing).observations()


def stream_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per-URL fetch status kept up to date from the streamed downloader log."""
    log = streaming_sources.table_stream(spark, folder, "fetch_log")
    path = fetch_status.stream_fetch_status(spark, log, tables.feeds(spark, folder),
                                            new_workdir(spark, "status"))
    return fetch_status.read_status(spark, path)


def stream_feed_health_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Live feed health per 10-minute window, files up to 30 minutes late counted."""
    listing = streaming_sources.table_stream(spark, folder, "snapshot_files")
    return windows.feed_health_windows(spark, listing, new_workdir(spark, "health"))


def stream_unique_aircraft_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Live distinct aircraft per hour over all feeds, one hour of lateness allowed."""
    listing = streaming_sources.table_stream(spark, folder, "snapshot_files")
    return windows.unique_aircraft_windows(spark, listing, new_workdir(spark, "hourly"))


def live_flights_of_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Flights followed while snapshots arrive, with their last position and whether they are still open."""
    listing = streaming_sources.table_stream(spark, folder, "snapshot_files")
    return live_flights.read_flights(spark, live_flights.follow_flights(spark, listing, new_workdir(spark, "live")))


def fetch_snapshots(spark: SparkSession, pending: DataFrame, feeds: DataFrame, landing_path: str,
                    headers: dict[str, str] | None = None) -> DataFrame:
    """Fetch the pending slots into the landing table at ``landing_path``; one status per URL."""
    return fetch.fetch_into_table(spark, pending, feeds, landing_path, new_workdir(spark, "fetch"), headers=headers)


def fetch_day(spark: SparkSession, folder: str, day: dt.date, headers: dict[str, str] | None = None) -> DataFrame:
    """Fetch a day's slots of the folder's feeds and store them; later runs fetch only what is still missing."""
    path = f"{lasting_root(spark)}/skytrace-fetched/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    return fetch_first_day(spark, tables.feeds(spark, folder), day, path, headers)


def fetch_first_day(spark: SparkSession, feeds: DataFrame, day: dt.date, path: str, headers: dict[str, str] | None = None) -> DataFrame:
    """Start from nothing: fetch a day's slots, ingest and store them under ``path``, and count every stage per feed."""
    manifest = acquire.snapshot_manifest(feeds, day)
    status = fetch_snapshots(spark, manifest, feeds, f"{path}/landing", headers)
    landed = landing.require_rows(spark.read.parquet(f"{path}/landing"), "fetched files")
    store = ObservationStore(spark, f"{path}/store")
    store.take_in(landed, infer_day=day)
    return fetch.fetch_report(feeds, status, store.snapshots(), store.observations())


# ------------------------------------------------------------- behaviour

def category_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted emitter category of aircraft that never report one."""
    return behaviour.category_imputation(observations(spark, folder))


def holding_pattern_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft-windows with repeated closed turns at steady altitude in a small area."""
    return behaviour.holding_patterns(observations(spark, folder))


def route_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Flight tracks grouped into common routes, with each track's distance and the route's size."""
    grouped = routes.group_routes(flight_tracks(spark, folder))
    sizes = grouped.groupBy("route_id").agg(F.count(F.lit(1)).alias("route_size"))
    return grouped.join(sizes, "route_id").select("hex", "segment_start", "route_id", "distance", "route_size")


def route_of_each_track(spark: SparkSession, folder: str) -> DataFrame:
    """The common route that each flight track belongs to."""
    return routes.group_routes(flight_tracks(spark, folder)).select("hex", "segment_start", "route_id")
