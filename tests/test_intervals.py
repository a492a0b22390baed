"""Interval operators against comparing every pair, second by second, on random rows with many ties."""

from __future__ import annotations

import datetime as dt
import random

from gridlens.operators import intervals as I
from gridlens.operators import outages as O

START = dt.datetime(2016, 10, 6)


def _at(seconds: int, micros: int = 0) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds, microseconds=micros)


def test_covered_seconds_equal_all_pairs(spark):
    rng = random.Random(7)

    def some(n: int) -> list[tuple]:
        starts = [(rng.choice("abc"), rng.randrange(-40, 90)) for _ in range(n)]
        return [(d, _at(s, rng.randrange(999_999)), _at(s + rng.choice([0, 1, 7, 60]), 999_999)) for d, s in starts]

    outages, gaps = some(120), some(25)
    outages += outages[:9] + [("no pings", _at(0), _at(9))]
    schema = "device string, start_ts timestamp_ntz, end_ts timestamp_ntz"
    want = []
    for device, start, end in outages:
        s, e = start.replace(microsecond=0), end.replace(microsecond=0)
        shared = [(min(e, b.replace(microsecond=0)) - max(s, a.replace(microsecond=0))).total_seconds()
                  for d, a, b in gaps if d == device]
        want.append((device, start, end, int(sum(x for x in shared if x > 0)), sum(x > 0 for x in shared)))
    for bucket_s in (10, 86_400):
        got = I.covered_seconds(spark.createDataFrame(outages, schema), spark.createDataFrame(gaps, schema), "device",
                                "silent_s", "n_gaps", bucket_s)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert got.sparkSession.createDataFrame([], schema).transform(
        lambda none: I.covered_seconds(none, none, "device", "silent_s", "n_gaps")).collect() == []


def test_peak_counts_each_device_once(spark):
    day = 86_400
    # (device, region, start, end) in seconds from the first day; the first two share their end, as pairs do.
    rows = [("a", "N", 10, 50), ("a", "N", 30, 50), ("b", "N", 50, 60), ("c", "N", 49, 50), ("d", "N", 5, 5),
            ("a", None, -day, 2 * day), ("b", None, day, day + 5), ("e", "S", 3 * day, 3 * day + 1)]
    pairs = spark.createDataFrame([(d, r, _at(s, 7), _at(e, 3)) for d, r, s, e in rows],
                                  "device string, region string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = O.peak_devices(pairs.union(pairs), START.date(), START.date() + dt.timedelta(days=1)).collect()
    assert {(r.region, r.day.day): (r.devices_out, r.peak_devices, r.peak_ts) for r in got} == {
        ("N", 6): (3, 2, _at(49)), (None, 6): (1, 1, _at(0)), (None, 7): (2, 2, _at(day))}
