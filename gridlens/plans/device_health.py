"""Device health: outage minutes next to ping-gap hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import outages as O
from gridlens.operators.intervals import covered_seconds
from gridlens.plans.outage_reports import REPORT_WINDOW, TYPED_EVENTS_SQL, _pairs, outage_report_rows
from gridlens.plans.ping_reports import _GAPS_SQL, TYPED_PINGS_SQL, gap_hours, ping_gap_rows


def device_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device in either report: downtime minutes and gap hours, 0.0 when absent.

    Both inputs are already one row per device, so the full outer join shuffles
    only two small aggregates.
    """
    downtime = O.downtime_by_device(outage_report_rows(spark, data_dir))
    gaps = gap_hours(ping_gap_rows(spark, data_dir))
    return (downtime.join(gaps, "device", "full_outer")
            .select("device",
                    F.coalesce(F.col("downtime_min"), F.lit(0.0)).alias("downtime_min"),
                    F.coalesce(F.col("gap_hours"), F.lit(0.0)).alias("gap_hours")))


def outage_silence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported outage with the seconds in which the device was silent, and the gaps they belong to."""
    return covered_seconds(outage_report_rows(spark, data_dir), ping_gap_rows(spark, data_dir), "device",
                           seconds="silent_s", count="n_gaps")


def _both_reports_sql() -> str:
    pings = TYPED_PINGS_SQL.replace("WITH ping_raw AS", "ping_raw AS")
    return TYPED_EVENTS_SQL + _pairs() + "," + pings + _GAPS_SQL.format(source="flagged")


def _device_health_sql() -> str:
    return (_both_reports_sql() + f"""
, dd AS (SELECT device, sum(duration_s) / 60.0 AS downtime_min FROM pairs WHERE {REPORT_WINDOW}
         GROUP BY device),
gh AS (SELECT device, sum(epoch(date_trunc('second', end_ts)) - epoch(date_trunc('second', start_ts)))
                      / 3600.0 AS gap_hours FROM gaps GROUP BY device)
SELECT coalesce(dd.device, gh.device) AS device, coalesce(downtime_min, 0.0) AS downtime_min,
       coalesce(gap_hours, 0.0) AS gap_hours
FROM dd FULL OUTER JOIN gh ON dd.device = gh.device""")


# Reference SQL (DuckDB) for the device health table.
DEVICE_HEALTH_SQL = _device_health_sql()
# Reference SQL (DuckDB) that sets every outage against every gap of its device.
OUTAGE_SILENCE_CHECK_SQL = _both_reports_sql() + f""",
o AS (SELECT row_number() OVER () AS id, device, region, start_ts, end_ts, duration_s,
             epoch(date_trunc('second', start_ts)) AS s, epoch(date_trunc('second', end_ts)) AS e
      FROM pairs WHERE {REPORT_WINDOW}),
g AS (SELECT device, epoch(date_trunc('second', start_ts)) AS s, epoch(date_trunc('second', end_ts)) AS e FROM gaps)
SELECT any_value(o.device) AS device, any_value(o.region) AS region, any_value(o.start_ts) AS start_ts,
       any_value(o.end_ts) AS end_ts, any_value(o.duration_s) AS duration_s,
       CAST(coalesce(sum(least(o.e, g.e) - greatest(o.s, g.s)) FILTER (WHERE g.e > g.s), 0) AS BIGINT) AS silent_s,
       count(g.device) AS n_gaps
FROM o LEFT JOIN g ON g.device = o.device AND least(o.e, g.e) > greatest(o.s, g.s)
GROUP BY o.id"""
