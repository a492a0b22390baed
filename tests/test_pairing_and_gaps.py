"""Outage pairing, debouncing and ping gaps on small hand-built rows, and against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from gridlens.operators import outages as O
from gridlens.operators import pings as P

RAW_EVENTS = "src_name string, event_id string, event_time string, src_util_id string, " \
             "utilpremiseid string, region_code string, event_desc string"


def _ev(device, code, time_text, region):
    return (device, code, time_text, "U1", "P1", region, "made-up description")


def test_fixture_outages(spark):
    rows = [
        _ev("A", "12010", "06-OCT-16 01.00.00.000000000 AM", "north"),
        _ev("A", "12010", "06-OCT-16 01.00.00.000000000 AM", "north"),
        _ev("A", "12010", "06-OCT-16 01.30.00.000000000 AM", "north"),
        _ev("A", "12012", "06-OCT-16 02.00.00.000000000 AM", "north"),
        _ev("B", "12010", "06-OCT-16 03.00.00.500000000 AM", "north"),
        _ev("B", "12012", "06-OCT-16 03.00.00.100000000 AM", "north"),
        _ev("C", "12012", "06-OCT-16 01.00.00.000000000 AM", "north"),
        _ev("C", "12010", "06-OCT-16 02.00.00.000000000 AM", "north"),
        _ev("D", "12010", "06-OCT-16 11.00.00.000000000 AM", "south"),
        _ev("D", "12011", "06-OCT-16 11.30.00.000000000 AM", "south"),
        _ev("D", "12012", "06-oct-2016 01.00.00.0 pm", "south"),
        _ev("E", "12010", "14-OCT-16 12.00.00.000000000 AM", "south"),
        _ev("E", "12010", "14-OCT-16 12.00.01.000000000 AM", "south"),
        _ev("E", "12012", "14-OCT-16 12.10.00.000000000 AM", "south"),
        _ev("F", "12O10", "06-OCT-16 01.00.00.000000000 AM", None),
        _ev("F", "12010", "06-OCT-16 25.00.00.000000000 AM", None),
        _ev("F", None, "NULL", None),
    ]
    events, quarantine = O.normalize_events(spark.createDataFrame(rows, RAW_EVENTS))
    assert quarantine.count() == 3
    assert sorted(r[0] for r in quarantine.select("failed_field").collect()) == \
        ["event_id", "event_id,event_time", "event_time"]
    pairs = O.pair_events(O.boundary_events(O.distinct_events(events)), start_between=O.REPORT_PERIOD)
    got = sorted((r.device, r.duration_s) for r in pairs.collect())
    assert got == [("A", 1800), ("A", 3600), ("B", 0), ("D", 7200), ("E", 600)]
    minutes = {r.device: r.downtime_min for r in O.downtime_by_device(pairs).collect()}
    assert minutes == {"D": 120.0, "A": 90.0, "E": 10.0, "B": 0.0}
    regions = {r.region: r.avg_duration_s for r in O.downtime_by_region(pairs).collect()}
    assert regions == {"south": 3900.0, "north": 1800.0}


def _pings_df(spark, device_minutes):
    base = dt.datetime(2016, 10, 6, 10, 0, 0)
    rows = [(d, base + dt.timedelta(minutes=m), "f" if flagged else "t", "t", None)
            for d, m, flagged in device_minutes]
    return spark.createDataFrame(rows, "device string, ping_ts timestamp_ntz, flag1 string, "
                                       "flag2 string, flag3 string")


def test_fixture_ping_gaps(spark):
    cases = {
        "a": ([0], []),
        "b": ([0, 40, 80], []),
        "c": ([0, 60], [(0, 60)]),
        "d": ([0, 30, 100], [(30, 100)]),
        "e": ([0, 60, 120, 180], [(0, 60), (120, 180)]),
        "f": ([0, 60, 60, 120], [(0, 60), (60, 120)]),
    }
    rows = [(d, m, True) for d, (ms, _) in cases.items() for m in ms] + \
        [("g", 0, True), ("g", 30, False), ("g", 90, True)]
    pings = _pings_df(spark, rows)
    gaps = P.ping_gaps(P.flagged_pings(pings), bucket_s=1800)
    base = dt.datetime(2016, 10, 6, 10, 0, 0)
    got = sorted((r.device, int((r.start_ts - base).total_seconds() // 60),
                  int((r.end_ts - base).total_seconds() // 60)) for r in gaps.collect())
    want = sorted([(d, a, b) for d, (_, gs) in cases.items() for a, b in gs] + [("g", 0, 90)])
    assert got == want


def _walk_gaps(times, threshold):
    out, anchor = [], None
    for t in sorted(times):
        if anchor is None or t - anchor < threshold:
            anchor = t
        else:
            out.append((anchor, t))
            anchor = None
    return out


def test_ping_gaps_match_sequential_walk(spark):
    rng = random.Random(7)
    base = dt.datetime(2016, 10, 6)
    rows, expected = [], []
    for d in range(6):
        steps = [rng.choice([0, 59, 60, 61, 120, 7]) for _ in range(rng.randint(1, 60))]
        minutes, t = [], 0
        for s in steps:
            t += s
            minutes.append(t)
        rows += [(f"dev{d}", base + dt.timedelta(minutes=m), "f", None, "") for m in minutes]
        expected += [(f"dev{d}", a, b) for a, b in _walk_gaps(minutes, 60)]
    df = spark.createDataFrame(rows, "device string, ping_ts timestamp_ntz, flag1 string, "
                                     "flag2 string, flag3 string")
    for bucket_s in (60, 3600, 86400):
        got = sorted((r.device, int((r.start_ts - base).total_seconds() // 60),
                      int((r.end_ts - base).total_seconds() // 60))
                     for r in P.ping_gaps(df, bucket_s=bucket_s).collect())
        assert got == sorted(expected), bucket_s


def _brute_pairs(events):
    out = []
    for dev, code, sec, ts in events:
        if code != O.START_CODE:
            continue
        ends = [t for d, c, s, t in events if d == dev and c == O.END_CODE and s >= sec]
        if ends:
            end = min(ends)
            out.append((dev, ts, end))
    return out


def test_pairing_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2016, 10, 6)
    events = []
    for d in range(5):
        for _ in range(rng.randint(0, 80)):
            ts = base + dt.timedelta(seconds=rng.randint(0, 20000), microseconds=rng.choice([0, 500000]))
            code = rng.choice([O.START_CODE, O.END_CODE, 12011])
            events.append((f"d{d}", code, int((ts - base).total_seconds()), ts))
    df = spark.createDataFrame([(d, c, ts, "u", "p", "r") for d, c, _, ts in events],
                               "device string, event_code int, event_ts timestamp_ntz, "
                               "utility_id string, premise_id string, region string")
    want = sorted(_brute_pairs(events))
    for bucket_s in (30, 3600):
        got = sorted((r.device, r.start_ts, r.end_ts)
                     for r in O.pair_events(O.boundary_events(df), bucket_s=bucket_s).collect())
        assert got == want, bucket_s


def test_debounce_keeps_first_of_each_burst(spark):
    base = dt.datetime(2016, 10, 6)
    secs = [0, 10, 3600, 3605, 7300, 7300, 20000]
    rows = [("d", 12010, base + dt.timedelta(seconds=s), "u", f"p{i}", "r") for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "device string, event_code int, event_ts timestamp_ntz, "
                                     "utility_id string, premise_id string, region string")
    for bucket_s in (100, 3600):
        kept = sorted(int((r.event_ts - base).total_seconds())
                      for r in O.debounce(df, bucket_s=bucket_s).collect())
        # 3600 is 3590 s after the (dropped) event at 10 s, so it is dropped too.
        assert kept == [0, 7300, 20000]
