"""Win rates and feature drift on small hand-made bids."""

from __future__ import annotations

import datetime as dt
import math

from gridlens.operators import bid_review

BIDS = ("bids_id string, initiation_date string, geo string, sub_geo string, proposal_result string, "
        "overall_tcv double, duration_of_rfp_prep_in_days int")


def test_each_level_counts_every_bid_once(spark):
    rows = [("a", "1/5/2016", " EU", "x", "Win", 10.0, 4), ("a", "1/5/2016", " EU", "x", "Win", 10.0, 4),
            ("b", "03/31/2016", "EU ", " ", "Loss", 5.0, 7), ("c", "2/30/2016", None, None, "win", 1.0, 1),
            ("d", "4/1/2016", "", "x", "Win", 2.5, 2)]
    found = bid_review.win_rates(spark.createDataFrame(rows, BIDS)).collect()
    for level in bid_review.LEVELS:
        assert sum(r.n_bids for r in found if r.level == level) == 4
    total = next(r for r in found if r.level == "total")
    assert (total.n_won, total.win_rate, total.won_tcv, total.median_prep_days) == (2, 0.5, 12.5, 3.0)
    quarters = {r.quarter: r.n_bids for r in found if r.level == "quarter"}
    assert quarters == {dt.date(2016, 1, 1): 2, dt.date(2016, 4, 1): 1, None: 1}
    assert {(r.geo, r.n_bids) for r in found if r.level == "geo"} == {("EU", 2), (None, 1)}


def test_drift_is_the_same_both_ways(spark):
    schema = "bids_id string, p double, q double"
    nan = float("nan")
    a = spark.createDataFrame([(str(i), float(i), -0.0 if i % 2 else nan) for i in range(100)] * 2, schema)
    b = spark.createDataFrame([(str(i), float(i + 50), 0.0 if i % 2 else nan) for i in range(100)], schema)
    for one, other in ((a, b), (b, a)):
        found = {r.feature: r for r in bid_review.feature_drift(one, other, ["p", "q"]).collect()}
        assert math.isclose(found["p"].ks, 0.5) and found["p"].is_drifted
        assert found["q"].ks == 0 and not found["q"].is_drifted
