"""Model jobs: invariants that hold whatever the fitted values are."""

from __future__ import annotations

import numpy as np

from compare import data_dir
from gridlens.plans import bid_reports as B


def test_bid_split_is_repeatable_and_near_80_percent(spark):
    d = data_dir("sf0.01")
    a = {r.bids_id: r.split for r in B.bid_split(spark, d).collect()}
    b = {r.bids_id: r.split for r in B.bid_split(spark, d).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.8) <= 0.05
