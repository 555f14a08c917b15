"""What should have landed, what did, and what the downloader reported.

The manifest is generated on the executors: each (feed, day, hour) row is
spread over the cluster first and only then expanded into its slots, so a
fine step or many feeds never build the grid in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytrace.functions import slots

SECONDS_PER_DAY = 86400


def span_days(start_day: dt.date, days: int) -> Column:
    """Array of ``days`` consecutive dates starting at ``start_day``."""
    first = F.lit(start_day)
    return F.sequence(first, F.date_add(first, days - 1))


def manifest_slots(feeds: DataFrame, start_day: dt.date, days: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Every expected slot: feed_id, base_url, snapshot_ts and its index in the feed's grid.

    The index counts slots from the first slot of ``start_day``, so
    consecutive slots of a feed (across midnight too) have consecutive indexes
    without any sort.  Feeds with a step that is not positive are rejected.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    bad = feeds.filter(F.col("step_s").isNull() | (F.col("step_s") <= 0))
    if not bad.isEmpty():
        raise ValueError("every feed needs a positive step_s")
    spark = feeds.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    hours = (feeds.select("feed_id", "base_url", "step_s",
                          F.explode(span_days(start_day, days)).alias("day"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .repartition(parts, "feed_id", "day", "hour"))
    # Offsets k * step_s that fall inside this hour of the day.
    lo = F.col("hour") * 3600
    first_k = F.ceil(lo / F.col("step_s")).cast("bigint")
    last_k = F.ceil(F.least(lo + 3600, F.lit(SECONDS_PER_DAY)) / F.col("step_s")).cast("bigint") - 1
    offsets = hours.filter(first_k <= last_k).select(
        "feed_id", "base_url", "step_s", "day",
        F.explode(F.sequence(first_k, last_k)).alias("k"))
    ts = F.timestamp_add("SECOND", F.col("k") * F.col("step_s"),
                         F.col("day").cast("timestamp_ntz"))
    per_day = F.ceil(F.lit(SECONDS_PER_DAY) / F.col("step_s")).cast("bigint")
    index = F.datediff(F.col("day"), F.lit(start_day)).cast("bigint") * per_day + F.col("k")
    return offsets.select("feed_id", "base_url", ts.alias("snapshot_ts"), index.alias("slot_idx"))


def snapshot_manifest(feeds: DataFrame, start_day: dt.date, days: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Every slot each feed should publish: feed_id, snapshot_ts, url, file_name.

    Slots are midnight + k * step_s for k * step_s < 86400; the grid restarts
    each midnight.  Feeds with a step that is not positive are rejected.
    """
    grid = manifest_slots(feeds, start_day, days, partitions)
    return grid.select("feed_id", "snapshot_ts",
                       slots.slot_url(F.col("base_url"), F.col("snapshot_ts")).alias("url"),
                       slots.slot_file_name(F.col("snapshot_ts")).alias("file_name"))


def landed_slots(files: DataFrame) -> DataFrame:
    """(feed_id, file_name) of slots with a non-empty landed file, '.gz' copies folded in."""
    return (files.filter((F.col("length") > 0) & slots.is_snapshot_name(F.col("file_name")))
            .select("feed_id", F.regexp_replace("file_name", r"\.gz$", "").alias("file_name"))
            .distinct())


def pending_snapshots(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest slots with no non-empty landed file (zero-byte files leave a slot pending)."""
    return manifest.join(landed_slots(files), ["feed_id", "file_name"], "left_anti").select(
        "feed_id", "snapshot_ts", "url", "file_name")


def slot_presence(manifest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Manifest slots with a ``present`` flag: a valid snapshot exists for the slot."""
    have = snapshots.select("feed_id", "snapshot_ts", F.lit(True).alias("present"))
    return (manifest.select("feed_id", "snapshot_ts")
            .join(have, ["feed_id", "snapshot_ts"], "left")
            .select("feed_id", "snapshot_ts",
                    F.coalesce("present", F.lit(False)).alias("present")))


def snapshot_gaps(grid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Maximal runs of consecutive slots without a valid snapshot, per feed.

    ``grid`` is :func:`manifest_slots` output, whose slot index is
    arithmetic.  Missing slots whose index minus their rank among the feed's
    missing slots is equal form one run, so only missing slots enter the
    window; a feed's missing slots are bounded by its grid over the span.
    """
    have = snapshots.select("feed_id", "snapshot_ts")
    missing = grid.select("feed_id", "snapshot_ts", "slot_idx").join(
        have, ["feed_id", "snapshot_ts"], "left_anti")
    islands = missing.withColumn(
        "run", F.col("slot_idx") - F.row_number().over(
            Window.partitionBy("feed_id").orderBy("slot_idx")))
    return (islands.groupBy("feed_id", "run")
            .agg(F.min("snapshot_ts").alias("gap_start"), F.max("snapshot_ts").alias("gap_end"),
                 F.count(F.lit(1)).alias("n_slots"))
            .select("feed_id", "gap_start", "gap_end", "n_slots"))


def feed_uptime_daily(grid: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per feed and day: slots expected and present, their share, and the longest run of missing slots.

    ``grid`` is :func:`manifest_slots` output.  A run that crosses midnight
    counts on each day with that day's slots; of equally long runs the first
    is reported.
    """
    day = F.col("snapshot_ts").cast("date").alias("day")
    have = snapshots.select("feed_id", "snapshot_ts")
    missing = grid.join(have, ["feed_id", "snapshot_ts"], "left_anti").select("feed_id", day, "snapshot_ts", "slot_idx")
    run = F.col("slot_idx") - F.row_number().over(Window.partitionBy("feed_id", "day").orderBy("slot_idx"))
    outages = (missing.withColumn("run", run).groupBy("feed_id", "day", "run")
               .agg(F.count(F.lit(1)).alias("n"), F.min("snapshot_ts").alias("start"))
               .groupBy("feed_id", "day")
               .agg(F.sum("n").alias("n_missing"), F.max("n").alias("longest_outage_slots"),
                    F.min_by("start", F.struct(-F.col("n"), "start")).alias("longest_outage_start")))
    expected = grid.groupBy("feed_id", day).agg(F.count(F.lit(1)).alias("n_expected"))
    present = F.col("n_expected") - F.coalesce("n_missing", F.lit(0))
    return expected.join(outages, ["feed_id", "day"], "left").select(
        "feed_id", "day", "n_expected", present.alias("n_present"), (present / F.col("n_expected")).alias("uptime"),
        F.coalesce("longest_outage_slots", F.lit(0)).alias("longest_outage_slots"), "longest_outage_start")


def fetched_but_unusable(manifest: DataFrame, attempts: DataFrame, files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Slots the downloader reported as fetched that have no valid snapshot, with what their files show."""
    success = attempts.filter("status = 'success'").groupBy("url").agg(F.max("logged_at").alias("last_success_at"))
    slot = F.regexp_replace("file_name", r"\.gz\z", "")
    landed = (files.select("path", "feed_id", slot.alias("file_name"), "length").dropDuplicates(["path"])
              .groupBy("feed_id", "file_name").agg(F.count(F.lit(1)).alias("n"), F.max("length").alias("largest")))
    finding = F.when(F.col("n").isNull(), "missing").when(F.col("largest") == 0, "empty").otherwise("damaged")
    return (manifest.join(success, "url").join(snapshots, ["feed_id", "snapshot_ts"], "left_anti")
            .join(landed, ["feed_id", "file_name"], "left")
            .select("feed_id", "snapshot_ts", "url", "last_success_at", F.coalesce("n", F.lit(0)).alias("n_files"),
                    finding.alias("finding")))


def hourly_coverage(manifest: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Share of expected slots with a valid snapshot, per feed and hour."""
    presence = slot_presence(manifest, snapshots)
    return (presence.withColumn("hour_start", slots.hour_start(F.col("snapshot_ts")))
            .groupBy("feed_id", "hour_start")
            .agg(F.count(F.lit(1)).alias("n_expected"), F.count_if("present").alias("n_present"))
            .withColumn("coverage", (F.col("n_present") / F.col("n_expected")).cast("double")))


def expected_per_day(feeds: DataFrame, start_day: dt.date, days: int) -> DataFrame:
    """(feed_id, day, n_expected) for every feed and day: ceil(86400 / step_s)."""
    return feeds.select(
        "feed_id", F.explode(span_days(start_day, days)).alias("day"),
        F.ceil(F.lit(SECONDS_PER_DAY) / F.col("step_s")).cast("bigint").alias("n_expected"))


def ingest_audit(feeds: DataFrame, start_day: dt.date, days: int, files: DataFrame,
                 snapshots: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows at each ingest stage per feed and day, beside the grid's expected count.

    ``n_observations`` sums the array sizes of the valid snapshots (the rows
    the unnesting produced); ``n_stored`` counts what the stored table holds.
    """
    named = (files.filter(slots.is_snapshot_name(F.col("file_name")))
             .select("feed_id", "path", slots.name_time(F.col("file_name")).cast("date").alias("day"))
             .groupBy("feed_id", "day").agg(F.count_distinct("path").alias("n_files")))
    snaps = snapshots.groupBy("feed_id", "day").agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.coalesce(F.sum("n_aircraft"), F.lit(0)).alias("n_observations"))
    kept = stored.groupBy("feed_id", "day").agg(F.count(F.lit(1)).alias("n_stored"))
    base = expected_per_day(feeds, start_day, days)
    out = (base.join(named, ["feed_id", "day"], "left")
           .join(snaps, ["feed_id", "day"], "left")
           .join(kept, ["feed_id", "day"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select("feed_id", "day", "n_expected",
                      *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                        for c in ["n_files", "n_snapshots", "n_observations", "n_stored"]])


# ------------------------------------------------------------- fetch log

def parse_fetch_log(log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Console lines to fetch attempts: run_id, logged_at, url, feed_id, snapshot_ts, status, message.

    A line is kept only when it is exactly ``<url> success`` or
    ``<url> error <message>``; blank lines and interleaved fragments drop out.
    The feed is found by its base URL (trailing '/' removed).
    """
    pattern = (r"^(https://[^\s:]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz)"
               r" (success|error (.*))\z")
    line = F.col("line")
    ok = line.rlike(r"(?s)" + pattern)

    def pick(group: int) -> Column:
        return F.regexp_extract(line, r"(?s)" + pattern, group)

    digits = F.concat(pick(2), pick(3), pick(4), pick(5))
    attempts = log.filter(ok).select(
        "run_id", "logged_at", pick(1).alias("url"),
        slots.digits_to_ts(digits).alias("snapshot_ts"),
        F.when(pick(6) == "success", "success").otherwise("error").alias("status"),
        F.when(pick(6) != "success", pick(7)).alias("message"))
    prefix = F.regexp_replace(F.col("base_url"), "/+$", "")
    by_prefix = (feeds.select(prefix.alias("prefix"), "feed_id")
                 .groupBy("prefix").agg(F.min("feed_id").alias("feed_id")))
    url_prefix = F.regexp_replace(F.col("url"), r"/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6}Z\.json\.gz$", "")
    joined = attempts.withColumn("prefix", url_prefix).join(by_prefix, "prefix", "left")
    return joined.select("run_id", "logged_at", "url", "feed_id", "snapshot_ts", "status", "message")


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Per URL: tries, errors, first and last time, final status (success wins ties), ever success."""
    success = F.col("status") == "success"
    return attempts.groupBy("url").agg(
        F.first("feed_id", ignorenulls=True).alias("feed_id"),
        F.first("snapshot_ts", ignorenulls=True).alias("snapshot_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~success).alias("n_errors"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
        F.max_by("status", F.struct("logged_at", success)).alias("final_status"),
        F.max(success).alias("ever_success"))


def fetch_run_summary(attempts: DataFrame) -> DataFrame:
    """Per downloader run: lines, successes, errors, distinct URLs, start and end."""
    return attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        F.count_distinct("url").alias("n_urls"),
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"))


def fetch_error_summary(attempts: DataFrame) -> DataFrame:
    """Error lines per feed, slot day and message."""
    errors = attempts.filter((F.col("status") == "error") & F.col("feed_id").isNotNull())
    return (errors.withColumn("day", F.col("snapshot_ts").cast("date"))
            .groupBy("feed_id", "day", "message")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("url").alias("n_urls")))


def retry_backlog(manifest: DataFrame, attempts: DataFrame, files: DataFrame) -> DataFrame:
    """Slots never fetched successfully and not landed, with error count and last message."""
    per_url = attempts.groupBy("url").agg(
        F.max(F.col("status") == "success").alias("ever_success"),
        F.count_if(F.col("status") == "error").alias("n_errors"),
        F.max_by(F.when(F.col("status") == "error", F.col("message")),
                 F.when(F.col("status") == "error",
                        F.struct("logged_at", "message"))).alias("last_message"))
    pending = pending_snapshots(manifest, files)
    joined = pending.join(per_url, "url", "left").filter(
        F.coalesce(F.col("ever_success"), F.lit(False)) == F.lit(False))
    return joined.select("feed_id", "snapshot_ts", "url",
                         F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"),
                         "last_message")


def span_of(catalog: DataFrame) -> tuple[dt.date, int]:
    """(first day, number of days) covered by the slot times in landed file names."""
    row = (catalog.filter(F.col("snapshot_ts").isNotNull())
           .agg(F.min("snapshot_ts"), F.max("snapshot_ts")).first())
    if row is None or row[0] is None:
        raise ValueError("no snapshot file name to take the day span from")
    first, last = row[0].date(), row[1].date()
    return first, (last - first).days + 1


# ------------------------------------------- independent SQL (DuckDB)
# Independent statements of some results above, in DuckDB SQL over the input
# tables registered as views under their own names.  Tests compare them with
# the Spark plans.

FETCH_ATTEMPTS_SQL_CTE = r"""
WITH lines AS (
  SELECT run_id, logged_at, line,
    regexp_extract(line, '(?s)^(https://[^\s:]+)/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz (success|error (.*))$', 1) AS prefix,
    regexp_extract(line, '(?s)^(https://[^\s:]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6}Z\.json\.gz) (success|error (.*))$', 1) AS url,
    regexp_extract(line, '(?s)^https://[^\s:]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz (success|error (.*))$', 1)
      || regexp_extract(line, '(?s)^https://[^\s:]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz (success|error (.*))$', 2)
      || regexp_extract(line, '(?s)^https://[^\s:]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz (success|error (.*))$', 3)
      || regexp_extract(line, '(?s)^https://[^\s:]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{6})Z\.json\.gz (success|error (.*))$', 4) AS digits,
    regexp_extract(line, '(?s)^https://[^\s:]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6}Z\.json\.gz (success|error (.*))$', 1) AS outcome,
    regexp_extract(line, '(?s)^https://[^\s:]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6}Z\.json\.gz (success|error (.*))$', 2) AS msg
  FROM fetch_log
  WHERE regexp_matches(line, '(?s)^https://[^\s:]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{6}Z\.json\.gz (success|error (.*))$')
), feed_prefix AS (
  SELECT regexp_replace(base_url, '/+$', '') AS prefix, min(feed_id) AS feed_id
  FROM feeds GROUP BY 1
), attempts AS (
  SELECT l.run_id, l.logged_at, l.url, p.feed_id,
    try_strptime(l.digits, '%Y%m%d%H%M%S') AS snapshot_ts,
    CASE WHEN l.outcome = 'success' THEN 'success' ELSE 'error' END AS status,
    CASE WHEN l.outcome = 'success' THEN NULL ELSE l.msg END AS message
  FROM lines l LEFT JOIN feed_prefix p ON l.prefix = p.prefix
)
"""

PARSE_FETCH_LOG_SQL = FETCH_ATTEMPTS_SQL_CTE + """
SELECT run_id, logged_at, url, feed_id, snapshot_ts, status, message FROM attempts
"""

FETCH_OUTCOMES_SQL = FETCH_ATTEMPTS_SQL_CTE + """
, last_time AS (SELECT url, max(logged_at) AS last_at FROM attempts GROUP BY url)
SELECT a.url, max(a.feed_id) AS feed_id, max(a.snapshot_ts) AS snapshot_ts,
  count(*) AS n_lines, count(*) FILTER (WHERE a.status = 'error') AS n_errors,
  min(a.logged_at) AS first_logged_at, max(a.logged_at) AS last_logged_at,
  CASE WHEN bool_or(a.status = 'success' AND a.logged_at = t.last_at) THEN 'success'
       ELSE 'error' END AS final_status,
  bool_or(a.status = 'success') AS ever_success
FROM attempts a JOIN last_time t USING (url)
GROUP BY a.url
"""

FETCH_RUN_SUMMARY_SQL = FETCH_ATTEMPTS_SQL_CTE + """
SELECT run_id, count(*) AS n_lines,
  count(*) FILTER (WHERE status = 'success') AS n_success,
  count(*) FILTER (WHERE status = 'error') AS n_error,
  count(DISTINCT url) AS n_urls, min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM attempts GROUP BY run_id
"""

FETCH_ERROR_SUMMARY_SQL = FETCH_ATTEMPTS_SQL_CTE + """
SELECT feed_id, CAST(snapshot_ts AS DATE) AS day, message,
  count(*) AS n_lines, count(DISTINCT url) AS n_urls
FROM attempts WHERE status = 'error' AND feed_id IS NOT NULL
GROUP BY 1, 2, 3
"""

SNAPSHOT_MANIFEST_SQL_CTE = r"""
WITH named AS (
  SELECT try_strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') AS ts
  FROM snapshot_files WHERE regexp_matches(file_name, '^[0-9]{14}Z\.json(\.gz)?$')
), span AS (
  SELECT CAST(min(ts) AS DATE) AS d0, CAST(max(ts) AS DATE) AS d1 FROM named WHERE ts IS NOT NULL
), days AS (
  SELECT CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS TIMESTAMP) AS midnight
  FROM span
), offsets AS (
  SELECT feed_id, base_url, step_s, unnest(generate_series(0, (86400 - 1) // step_s)) AS k
  FROM feeds WHERE step_s > 0
), manifest AS (
  SELECT o.feed_id, d.midnight + to_seconds(CAST(o.k * o.step_s AS BIGINT)) AS snapshot_ts, o.base_url
  FROM offsets o, days d
), slots AS (
  SELECT feed_id, snapshot_ts,
    regexp_replace(base_url, '/+$', '') || strftime(snapshot_ts, '/%Y/%m/%d/%H%M%S') || 'Z.json.gz' AS url,
    strftime(snapshot_ts, '%Y%m%d%H%M%S') || 'Z.json' AS file_name
  FROM manifest
)
"""

SNAPSHOT_MANIFEST_SQL = SNAPSHOT_MANIFEST_SQL_CTE + """
SELECT feed_id, snapshot_ts, url, file_name FROM slots
"""

PENDING_SNAPSHOTS_SQL = SNAPSHOT_MANIFEST_SQL_CTE + """
SELECT m.feed_id, m.snapshot_ts, m.url, m.file_name FROM slots m
WHERE NOT EXISTS (
  SELECT 1 FROM snapshot_files s
  WHERE s.feed_id = m.feed_id AND s.length > 0
    AND (s.file_name = m.file_name OR s.file_name = m.file_name || '.gz'))
"""

RETRY_BACKLOG_SQL = SNAPSHOT_MANIFEST_SQL_CTE + "," + FETCH_ATTEMPTS_SQL_CTE.replace(
    "WITH", "", 1) + """
, per_url AS (
  SELECT url, bool_or(status = 'success') AS ever_success,
    count(*) FILTER (WHERE status = 'error') AS n_errors
  FROM attempts GROUP BY url
), last_error AS (
  SELECT url, message AS last_message FROM (
    SELECT url, message,
      row_number() OVER (PARTITION BY url ORDER BY logged_at DESC, message DESC NULLS LAST) AS rn
    FROM attempts WHERE status = 'error') AS e
  WHERE rn = 1
), pending AS (
  SELECT m.feed_id, m.snapshot_ts, m.url FROM slots m
  WHERE NOT EXISTS (
    SELECT 1 FROM snapshot_files s
    WHERE s.feed_id = m.feed_id AND s.length > 0
      AND (s.file_name = m.file_name OR s.file_name = m.file_name || '.gz'))
)
SELECT p.feed_id, p.snapshot_ts, p.url, coalesce(u.n_errors, 0) AS n_errors, l.last_message
FROM pending p LEFT JOIN per_url u USING (url) LEFT JOIN last_error l USING (url)
WHERE NOT coalesce(u.ever_success, false)
"""
