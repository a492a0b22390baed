"""Feature sets that name unusable columns are reported, and the others still give vectors."""

from __future__ import annotations

from gridlens.plans import bid_reports


def test_unusable_feature_sets_are_logged(spark, tmp_path, caplog):
    spark.createDataFrame([("RFP1", 1, 2.5)], "bids_id string, no_comp int, aim_tcv double").write.parquet(
        str(tmp_path / "bids.parquet"))
    spark.createDataFrame([(1, ["no_comp", "aim_tcv"], 3, 10), (2, ["missing"], 3, 10)],
                          "spec_id int, feature_columns array<string>, max_k int, max_iter int").write.parquet(
        str(tmp_path / "cluster_specs.parquet"))
    rows = bid_reports.keyed_bid_vectors(spark, str(tmp_path)).collect()
    assert [(r.spec_id, r.bids_id, list(r.features)) for r in rows] == [(1, "RFP1", [1.0, 2.5])]
    assert "feature set 2" in caplog.text and "missing" in caplog.text
