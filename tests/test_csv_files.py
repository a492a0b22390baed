"""CSV files bring every text back, find columns by header and number ordered rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from gridlens.plans import outage_reports as R

# Made-up texts that plain CSV settings would change.
TEXTS = ["NULL", "N/A", " a ", "\t", "a,b", 'say "q"', '"', '""', "a\\", '\\"x', "1\n2", "1\r\n2", "1\r2", "\n", "\r",
         "తెలుగు 🙂", "007", "#c", " x"]


def test_written_report_keeps_odd_values(spark, scratch_dir):
    start, end = "06-OCT-16 01.00.00.000001000 AM", "06-OCT-16 01.00.05.000000000 AM"
    events = [(d, code, at, "u", "p", region, "made up") for d, region in [("M2", None), ("M2", ""), ('M,"1\n', " N\\ ")]
              for code, at in (("12010", start), ("12012", end))]
    broken = [("M3", "", start, "u", "p", "", "a\nb"), ("M3", None, "NULL", None, None, None, None)]
    spark.createDataFrame(events + broken * 2, ", ".join(f"{n} string" for n in R.DEVICE_EVENTS_SCHEMA.names)) \
        .write.parquet(f"{scratch_dir}/device_events.parquet")
    got = R.outage_report_written(spark, scratch_dir).collect()
    assert [(r.device, r.region, r.duration_s, r.start_ts.microsecond)
            for r in sorted((r for r in got if r.kind == "report"), key=lambda r: r.record_no)] == [
        ('M,"1\n', " N\\ ", 5, 1), ("M2", None, 5, 1), ("M2", "", 5, 1)]
    assert sorted((r.event_time, r.event_id, r.region) for r in got if r.kind == "quarantine") == [
        (start, "", "")] * 2 + [("NULL", None, None)] * 2
