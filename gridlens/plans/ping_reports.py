"""Named ping reports over the ``ping_log`` extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.times import duration
from gridlens.operators import pings as P
from gridlens.operators.sequences import ordered_lists
from gridlens.sources.sinks import write_quarantine, write_report
from gridlens.sources.tables import read_table


def typed_pings(spark: SparkSession, data_dir: str, suffix: str = "fraction") -> tuple[DataFrame, DataFrame]:
    """Typed pings and the quarantine of rows whose time does not parse."""
    return P.normalize_pings(read_table(spark, data_dir, "ping_log"), suffix=suffix)


def normalize_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings, flags kept as text, repeats kept."""
    return typed_pings(spark, data_dir)[0]


def ping_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ping rows whose time does not parse."""
    return typed_pings(spark, data_dir)[1]


def flagged_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pings with an exact 'f' on any flag."""
    return P.flagged_pings(normalize_pings(spark, data_dir))


def ping_gap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of an hour or more between flagged pings, unordered."""
    return P.ping_gaps(P.flagged_pings(normalize_pings(spark, data_dir)))


def ping_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap report ordered by device, then start."""
    return ping_gap_rows(spark, data_dir).orderBy("device", "start_ts")


def run_ping_gap_report(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the ordered gap report (headerless CSV) and the quarantine, replacing both."""
    pings, quarantine = typed_pings(spark, data_dir)
    report = P.ping_gaps(P.flagged_pings(pings)).orderBy("device", "start_ts")
    write_report(report, f"{out_dir}/ping_gap_report")
    write_quarantine(quarantine, f"{out_dir}/quarantine")


def ping_gaps_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap report reading the time suffix as a UTC offset in hours."""
    pings = typed_pings(spark, data_dir, suffix="offset")[0]
    return P.ping_gaps(P.flagged_pings(pings)).orderBy("device", "start_ts")


def gap_hours(gaps: DataFrame) -> DataFrame:
    """Total gap hours per device (whole seconds subtracted), worst first."""
    return (gaps.groupBy("device")
            .agg((F.sum(duration(F.col("start_ts"), F.col("end_ts"))) / F.lit(3600.0)).alias("gap_hours"))
            .orderBy(F.col("gap_hours").desc(), F.col("device").asc()))


def gap_hours_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total ping-gap hours per device, worst first."""
    return gap_hours(ping_gap_rows(spark, data_dir))


def ping_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's typed pings as one time-ordered list."""
    return ordered_lists(normalize_pings(spark, data_dir), "device",
                         ["ping_ts", "flag1", "flag2", "flag3"],
                         list_name="pings", count_name="n_pings")


# Reference SQL (DuckDB) for the ping reports, over a view per raw table.
TYPED_PINGS_SQL = r"""
WITH ping_raw AS (
  SELECT *, trim(srcfile_btch_tmstmp) AS t FROM ping_log),
ping_typed AS (
  SELECT ami_dvc_name AS device,
         try_strptime(substr(t, 1, 19), '%Y-%m-%d %H:%M:%S')
           + to_milliseconds(CAST(substr(t, 21, 2) AS BIGINT) * 10) AS ping_ts,
         packet_lost_flag_ping1 AS flag1, packet_lost_flag_ping2 AS flag2,
         packet_lost_flag_ping3 AS flag3
  FROM ping_raw
  WHERE regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}')
    AND CAST(substr(t, 18, 2) AS INTEGER) < 60),
good AS (SELECT * FROM ping_typed WHERE ping_ts IS NOT NULL),
flagged AS (SELECT * FROM good WHERE flag1 = 'f' OR flag2 = 'f' OR flag3 = 'f'),
"""

_GAPS_SQL = r"""
walk AS (
  SELECT device, ping_ts, lag(ping_ts) OVER w AS prev, row_number() OVER w AS rn
  FROM {source} WINDOW w AS (PARTITION BY device ORDER BY ping_ts)),
based AS (
  SELECT *, max(CASE WHEN prev IS NULL OR ping_ts - prev < INTERVAL 1 HOUR THEN rn END)
            OVER (PARTITION BY device ORDER BY rn ROWS UNBOUNDED PRECEDING) AS base
  FROM walk),
gaps AS (SELECT device, prev AS start_ts, ping_ts AS end_ts FROM based WHERE (rn - base) % 2 = 1)
"""

NORMALIZE_PINGS_SQL = TYPED_PINGS_SQL.rstrip().rstrip(",") + "\nSELECT * FROM good"
FLAGGED_PINGS_SQL = TYPED_PINGS_SQL.rstrip().rstrip(",") + "\nSELECT * FROM flagged"
PING_GAP_REPORT_SQL = TYPED_PINGS_SQL + _GAPS_SQL.format(source="flagged") + """
SELECT * FROM gaps ORDER BY device, start_ts"""
GAP_HOURS_BY_DEVICE_SQL = TYPED_PINGS_SQL + _GAPS_SQL.format(source="flagged") + """
SELECT device, sum(epoch(date_trunc('second', end_ts)) - epoch(date_trunc('second', start_ts))) / 3600.0
       AS gap_hours
FROM gaps GROUP BY device ORDER BY gap_hours DESC, device"""
PING_GAPS_OFFSET_SQL = TYPED_PINGS_SQL.replace(
    "to_milliseconds(CAST(substr(t, 21, 2) AS BIGINT) * 10)",
    "to_hours(CAST(substr(t, 21, 2) AS BIGINT))") + _GAPS_SQL.format(source="flagged") + """
SELECT device, start_ts AT TIME ZONE 'UTC' AS start_ts, end_ts AT TIME ZONE 'UTC' AS end_ts
FROM gaps ORDER BY device, start_ts"""
PING_SEQUENCES_SQL = TYPED_PINGS_SQL.rstrip().rstrip(",") + """
SELECT device, count(*) AS n_pings,
       list({'ping_ts': ping_ts, 'flag1': flag1, 'flag2': flag2, 'flag3': flag3}
            ORDER BY ping_ts, flag1 NULLS FIRST, flag2 NULLS FIRST, flag3 NULLS FIRST) AS pings
FROM good GROUP BY device"""
