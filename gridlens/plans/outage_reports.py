"""Named outage reports over the ``device_events`` extract.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; ``run_outage_report`` also writes the report and the
quarantine of unreadable rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators import outages as O
from gridlens.session import scratch_path
from gridlens.sources.delimited import read_csv
from gridlens.sources.sinks import write_report
from gridlens.sources.tables import DEVICE_EVENTS_SCHEMA, read_table

REPORT_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("start_ts", T.TimestampNTZType()), T.StructField("end_ts", T.TimestampNTZType()),
    T.StructField("duration_s", T.LongType())])


def typed_events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed device events and the quarantine of rows that did not parse."""
    return O.normalize_events(read_table(spark, data_dir, "device_events"))


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events, one per readable raw row, repeats kept."""
    return typed_events(spark, data_dir)[0]


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows whose code or time does not parse, with the failing field."""
    return typed_events(spark, data_dir)[1]


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events with exact repeats removed."""
    return O.distinct_events(normalize_events(spark, data_dir))


def boundary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outage start and end events, labelled by kind."""
    return O.boundary_events(distinct_events(spark, data_dir))


def pair_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every start paired with the device's earliest end not before it."""
    return O.pair_events(boundary_events(spark, data_dir))


def pair_events_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`pair_events`, keeping unmatched starts with a null end."""
    return O.pair_events(boundary_events(spark, data_dir), unmatched="null")


def _report(events: DataFrame) -> DataFrame:
    pairs = O.pair_events(O.boundary_events(events), start_between=O.REPORT_PERIOD)
    return O.report_rows(pairs)


def outage_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages starting in the report period, unordered."""
    return _report(distinct_events(spark, data_dir))


def outage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outage report ordered by device, then start."""
    return outage_report_rows(spark, data_dir).orderBy("device", "start_ts")


def run_outage_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the report by device, start and region, and the raw rows that did not parse.

    Both are headerless CSV and replace what the previous run wrote.
    """
    events, quarantine = typed_events(spark, data_dir)
    report = _report(O.distinct_events(events)).orderBy("device", "start_ts", F.col("region").asc_nulls_first())
    write_report(report, f"{out_dir}/outage_report")
    write_report(quarantine.select(*DEVICE_EVENTS_SCHEMA.names), f"{out_dir}/quarantine")


def read_written_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that :func:`run_outage_report` wrote, of kind 'report' with their place, or 'quarantine'."""
    report = read_csv(spark, f"{out_dir}/outage_report", REPORT_SCHEMA, record_no="record_no")
    quarantine = read_csv(spark, f"{out_dir}/quarantine", DEVICE_EVENTS_SCHEMA)
    return report.selectExpr("'report' AS kind", "record_no", *REPORT_SCHEMA.names,
                             "CAST(NULL AS STRING) AS event_id", "CAST(NULL AS STRING) AS event_time").unionByName(
        quarantine.selectExpr("'quarantine' AS kind", "src_name AS device", "region_code AS region", "event_id",
                              "event_time"), allowMissingColumns=True)


def outage_report_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and its quarantine to a folder of this run, and return both as read back."""
    out_dir = scratch_path(spark, "outage-report")
    run_outage_report(spark, data_dir, out_dir)
    return read_written_report(spark, out_dir)


def downtime_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage minutes per device in the report period, worst first."""
    return O.downtime_by_device(outage_report_rows(spark, data_dir))


def top_downtime_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten devices with the most outage minutes."""
    return O.top_devices(O.downtime_by_device(outage_report_rows(spark, data_dir)), 10)


def downtime_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outage seconds per start region over the longer regional period."""
    pairs = O.pair_events(boundary_events(spark, data_dir), start_between=O.REGION_PERIOD)
    return O.downtime_by_region(pairs)


def outage_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest start and latest end over all pairs."""
    return O.outage_extent(pair_events(spark, data_dir))


def daily_region_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages and total seconds per region and start day in the report period."""
    return O.daily_region_downtime(outage_report_rows(spark, data_dir))


def outage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty report rows in a repeatable order."""
    return O.ordered_preview(outage_report_rows(spark, data_dir), 20)


def peak_devices_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most devices out at once for each region and day of the report period."""
    lo, hi = O.REPORT_PERIOD
    return O.peak_devices(pair_events(spark, data_dir), lo.date(), hi.date() - dt.timedelta(days=1))


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interruptions per device and their length for each region, over the report period."""
    return O.reliability(distinct_events(spark, data_dir), pair_events(spark, data_dir))


def debounce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events less than an hour after their predecessor removed."""
    return O.debounce(distinct_events(spark, data_dir))


def outage_report_debounced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outage report over debounced events."""
    return _report(O.debounce(distinct_events(spark, data_dir))).orderBy("device", "start_ts")


def device_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's distinct events as one time-ordered list."""
    from gridlens.operators.sequences import ordered_lists
    events = distinct_events(spark, data_dir)
    return ordered_lists(events, "device",
                         ["event_ts", "event_code", "utility_id", "premise_id", "region"],
                         list_name="events", count_name="n_events")


# Reference SQL (DuckDB) stating what the reports return, over a view per raw table.
TYPED_EVENTS_SQL = r"""
WITH raw AS (
  SELECT src_name, src_util_id, utilpremiseid, region_code, event_id, event_time,
         trim(event_id) AS code_t, trim(event_time) AS time_t,
         regexp_extract(trim(event_time),
           '^([0-9]{2})-([A-Za-z]{3})-([0-9]{4}|[0-9]{2}) ([0-9]{2})\.([0-9]{2})\.([0-9]{2})\.([0-9]{1,9}) ([AaPp][Mm])$',
           ['d', 'mon', 'y', 'h', 'mi', 's', 'f', 'ap']) AS g
  FROM device_events),
fields AS (
  SELECT *,
    CASE WHEN regexp_full_match(code_t, '[0-9]+') THEN TRY_CAST(code_t AS INTEGER) END AS code,
    CASE WHEN g.d <> '' AND CAST(g.h AS INTEGER) BETWEEN 1 AND 12 AND CAST(g.s AS INTEGER) < 60 THEN
      try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
          CASE WHEN length(g.y) = 2 THEN 2000 + CAST(g.y AS INTEGER) ELSE CAST(g.y AS INTEGER) END,
          list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(g.mon)),
          CAST(g.d AS INTEGER),
          CAST(g.h AS INTEGER) % 12 + CASE WHEN upper(g.ap) = 'PM' THEN 12 ELSE 0 END,
          CAST(g.mi AS INTEGER), CAST(g.s AS INTEGER)), '%Y-%m-%d %H:%M:%S')
        + to_microseconds(CAST(rpad(substr(g.f, 1, 6), 6, '0') AS BIGINT))
    END AS ts
  FROM raw),
typed AS (
  SELECT src_name AS device, code AS event_code, ts AS event_ts, src_util_id AS utility_id,
         utilpremiseid AS premise_id, region_code AS region
  FROM fields WHERE code IS NOT NULL AND ts IS NOT NULL),
dist AS (SELECT DISTINCT * FROM typed),
"""

_PAIRS_FROM = r"""
bounds AS (SELECT *, date_trunc('second', event_ts) AS sec_ts FROM {source}
           WHERE event_code IN (12010, 12012)),
starts AS (SELECT * FROM bounds WHERE event_code = 12010),
ends AS (SELECT device, event_ts AS end_ts FROM bounds WHERE event_code = 12012),
pairs AS (
  SELECT s.device, s.utility_id, s.premise_id, s.region, s.event_ts AS start_ts, e.end_ts,
         CAST(epoch(date_trunc('second', e.end_ts)) - epoch(s.sec_ts) AS BIGINT) AS duration_s
  FROM starts s {join} ends e ON s.device = e.device AND e.end_ts >= s.sec_ts)
"""

DEBOUNCED_SQL = r"""
deb AS (
  SELECT device, event_code, event_ts, utility_id, premise_id, region FROM (
    SELECT *, lag(epoch(date_trunc('second', event_ts))) OVER (
        PARTITION BY device, event_code
        ORDER BY event_ts, utility_id NULLS FIRST, premise_id NULLS FIRST, region NULLS FIRST) AS prev
    FROM dist)
  WHERE prev IS NULL OR epoch(date_trunc('second', event_ts)) - prev >= 3600),
"""


def _pairs(source: str = "dist", join: str = "ASOF JOIN") -> str:
    return _PAIRS_FROM.format(source=source, join=join)


REPORT_WINDOW = ("date_trunc('second', start_ts) BETWEEN TIMESTAMP '2016-10-06 00:00:00' "
                 "AND TIMESTAMP '2016-10-14 00:00:00'")

NORMALIZE_EVENTS_SQL = TYPED_EVENTS_SQL.rstrip().rstrip(",").replace(
    "dist AS (SELECT DISTINCT * FROM typed)", "dist AS (SELECT 1)") + "\nSELECT * FROM typed"
DISTINCT_EVENTS_SQL = TYPED_EVENTS_SQL.rstrip().rstrip(",") + "\nSELECT * FROM dist"
BOUNDARY_EVENTS_SQL = TYPED_EVENTS_SQL.rstrip().rstrip(",") + """
SELECT *, CASE WHEN event_code = 12010 THEN 'start' ELSE 'end' END AS kind
FROM dist WHERE event_code IN (12010, 12012)"""
PAIR_EVENTS_SQL = TYPED_EVENTS_SQL + _pairs() + "SELECT * FROM pairs"
PAIR_EVENTS_UNMATCHED_SQL = TYPED_EVENTS_SQL + _pairs(join="ASOF LEFT JOIN") + """
SELECT device, utility_id, premise_id, region, start_ts, end_ts, duration_s FROM pairs"""
OUTAGE_REPORT_SQL = TYPED_EVENTS_SQL + _pairs() + f"""
SELECT device, region, start_ts, end_ts, duration_s FROM pairs WHERE {REPORT_WINDOW}
ORDER BY device, start_ts"""
DOWNTIME_BY_DEVICE_SQL = TYPED_EVENTS_SQL + _pairs() + f"""
SELECT device, sum(duration_s) / 60.0 AS downtime_min FROM pairs WHERE {REPORT_WINDOW}
GROUP BY device ORDER BY downtime_min DESC, device"""
TOP_DOWNTIME_DEVICES_SQL = TYPED_EVENTS_SQL + _pairs() + f"""
SELECT CAST(row_number() OVER (ORDER BY downtime_min DESC, device) AS INTEGER) AS rank,
       device, downtime_min
FROM (SELECT device, sum(duration_s) / 60.0 AS downtime_min FROM pairs WHERE {REPORT_WINDOW}
      GROUP BY device)
ORDER BY rank LIMIT 10"""
DOWNTIME_BY_REGION_SQL = TYPED_EVENTS_SQL + _pairs() + """
SELECT region, avg(duration_s) AS avg_duration_s FROM pairs
WHERE date_trunc('second', start_ts) BETWEEN TIMESTAMP '2016-10-06 00:00:00'
                                         AND TIMESTAMP '2016-10-29 01:22:14'
GROUP BY region ORDER BY avg_duration_s DESC"""
OUTAGE_EXTENT_SQL = TYPED_EVENTS_SQL + _pairs() + """
SELECT min(start_ts) AS earliest_start, max(end_ts) AS latest_end FROM pairs"""
OUTAGE_REPORT_WRITTEN_SQL = TYPED_EVENTS_SQL + _pairs() + f"""
SELECT 'report' AS kind, row_number() OVER (ORDER BY device, start_ts, region NULLS FIRST, end_ts) AS record_no,
       device, region, start_ts, end_ts, duration_s, NULL AS event_id, NULL AS event_time
FROM pairs WHERE {REPORT_WINDOW}
UNION ALL
SELECT 'quarantine', NULL, device, region, NULL, NULL, NULL, event_id, event_time FROM (
  SELECT src_name AS device, region_code AS region, event_id, event_time FROM fields
  WHERE code IS NULL OR ts IS NULL)"""
DAILY_REGION_DOWNTIME_SQL = TYPED_EVENTS_SQL + _pairs() + f"""
SELECT region, CAST(start_ts AS DATE) AS start_day, count(*) AS outages,
       CAST(sum(duration_s) AS BIGINT) AS total_s
FROM pairs WHERE {REPORT_WINDOW} GROUP BY ALL"""
OUTAGE_PREVIEW_SQL = TYPED_EVENTS_SQL + _pairs() + f"""
SELECT device, region, start_ts, end_ts, duration_s FROM pairs WHERE {REPORT_WINDOW}
ORDER BY device, start_ts, end_ts, region NULLS FIRST, duration_s LIMIT 20"""
PEAK_DEVICES_OUT_SQL = TYPED_EVENTS_SQL + _pairs() + """,
outs AS (SELECT region, device, date_trunc('second', start_ts) AS s, date_trunc('second', end_ts) AS e
         FROM pairs WHERE duration_s > 0),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-10-06', DATE '2016-10-14', INTERVAL 1 DAY) t(d)),
daily AS (SELECT DISTINCT region, day, device, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e
          FROM outs, days WHERE s < day + INTERVAL 1 DAY AND e > day),
counted AS (SELECT t.region, t.day, t.s AS moment, count(DISTINCT d.device) AS n
            FROM (SELECT DISTINCT region, day, s FROM daily) t
            JOIN daily d ON d.region IS NOT DISTINCT FROM t.region AND d.day = t.day AND d.s <= t.s AND d.e > t.s
            GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region, day ORDER BY n DESC, moment) AS place FROM counted)
SELECT r.region, r.day, (SELECT count(DISTINCT device) FROM daily d
                         WHERE d.day = r.day AND d.region IS NOT DISTINCT FROM r.region) AS devices_out,
       r.n AS peak_devices, r.moment AS peak_ts
FROM ranked r WHERE place = 1"""
DEBOUNCE_EVENTS_SQL = TYPED_EVENTS_SQL + DEBOUNCED_SQL.rstrip().rstrip(",") + "\nSELECT * FROM deb"
OUTAGE_REPORT_DEBOUNCED_SQL = TYPED_EVENTS_SQL + DEBOUNCED_SQL + _pairs("deb") + f"""
SELECT device, region, start_ts, end_ts, duration_s FROM pairs WHERE {REPORT_WINDOW}
ORDER BY device, start_ts"""
RELIABILITY_INDICES_SQL = TYPED_EVENTS_SQL + _pairs() + """,
homes AS (SELECT device, arg_min(region, (-n, region)) FILTER (WHERE region IS NOT NULL) AS region
          FROM (SELECT device, region, count(*) AS n FROM dist GROUP BY ALL) GROUP BY device),
outs AS (SELECT device, date_trunc('second', end_ts) AS e, min(date_trunc('second', start_ts)) AS s FROM pairs GROUP BY ALL),
per_device AS (SELECT device, count(*) AS times, sum(epoch(e) - epoch(s)) / 60.0 AS minutes FROM outs
               WHERE s BETWEEN TIMESTAMP '2016-10-06 00:00:00' AND TIMESTAMP '2016-10-14 00:00:00' GROUP BY device)
SELECT region, count(*) AS devices, CAST(coalesce(sum(times), 0) AS BIGINT) AS interruptions,
       coalesce(sum(times), 0) / count(*) AS saifi, coalesce(sum(minutes), 0) / count(*) AS saidi_min,
       sum(minutes) / nullif(sum(times), 0) AS caidi_min
FROM homes LEFT JOIN per_device USING (device) GROUP BY region"""
