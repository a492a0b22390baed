"""Rows and quarantine together hold every input row."""

from __future__ import annotations

import datetime as dt
from gridlens.operators import lines as L


def test_libsvm_lines_of_any_length(spark):
    long = "1 " + " ".join(f"{i}:0.5" for i in range(1, 20_001))
    lines = [long, "0 3:1 2:1", "1 2:x", "", "x 1:1", "1", "0 1:2 4:.5 ", "1 0:1", "1 99999999999:1"]
    df = spark.createDataFrame([(i, "train", x) for i, x in enumerate(lines)], "line_id long, file string, line string")
    rows, quarantine = L.parse_libsvm(df)
    good = {r.line_id: r for r in rows.collect()}
    assert set(good) == {0, 5, 6} and len(good[0].values) == 20_000
    assert good[6].indices == [0, 3] and good[6].values == [2.0, 0.5]
    assert {r.line_id for r in quarantine.collect()} == set(range(len(lines))) - set(good)
