"""Named bid reports: typed features, vectors, indexes and the 50% confidence rule.

The confidence rule predicts 'Win' when ``confidence_percent`` is at least 50;
its score is ``confidence_percent / 100``. Rows whose outcome is neither
'Win' nor 'Loss' are skipped by the rule's metrics.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import bid_review
from gridlens.operators import features as FE
from gridlens.operators import metrics as M
from gridlens.sources.tables import read_table

log = logging.getLogger(__name__)


def bids_table(spark: SparkSession, data_dir: str, name: str = "bids") -> DataFrame:
    return read_table(spark, data_dir, name)


def cluster_specs(spark: SparkSession, data_dir: str) -> list[tuple[int, list[str], int, int]]:
    """The clustering sweep manifest: (spec_id, feature columns, max k, iteration cap).

    The manifest is a handful of configuration rows, so it is read to the driver.
    """
    rows = read_table(spark, data_dir, "cluster_specs").orderBy("spec_id").collect()
    return [(r["spec_id"], list(r["feature_columns"]), r["max_k"], r["max_iter"]) for r in rows]


def confidence_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids with a Win/Loss outcome, the rule's score and its predicted result."""
    bids = bids_table(spark, data_dir)
    return (bids.where(F.col("proposal_result").isin(FE.POSITIVE_LABEL, FE.NEGATIVE_LABEL))
            .select("bids_id", "proposal_result", "confidence_percent",
                    (F.col("confidence_percent") / 100.0).alias("score"),
                    F.when(F.col("confidence_percent") >= 50, FE.POSITIVE_LABEL)
                    .otherwise(FE.NEGATIVE_LABEL).alias("predicted_result")))


def confidence_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the confidence score."""
    scored = confidence_scored(spark, data_dir)
    return M.exact_auc(scored, "score", F.col("proposal_result") == FE.POSITIVE_LABEL)


def confidence_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the thresholded ROC curve (at most 1000 bins) of the confidence score."""
    scored = confidence_scored(spark, data_dir).withColumn(
        "y", (F.col("proposal_result") == FE.POSITIVE_LABEL).cast("double"))
    counts = scored.agg(F.sum("y").cast("long").alias("n_win"),
                        F.sum(1.0 - F.col("y")).cast("long").alias("n_loss")).first()
    auc = None
    if counts["n_win"] and counts["n_loss"]:
        auc = M.binned_auc(scored, "score", "y")
    return scored.sparkSession.createDataFrame(
        [(auc, counts["n_win"] or 0, counts["n_loss"] or 0)], "auc double, n_win bigint, n_loss bigint")


def confidence_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, wrong predictions and the error rate of the confidence rule."""
    return M.error_rate(confidence_scored(spark, data_dir), "proposal_result", "predicted_result")


def confidence_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the confidence rule over Win and Loss."""
    return M.weighted_f1(confidence_scored(spark, data_dir), "proposal_result", "predicted_result",
                         [FE.POSITIVE_LABEL, FE.NEGATIVE_LABEL])


def misclassified_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids whose outcome the confidence rule got wrong."""
    return (confidence_scored(spark, data_dir)
            .where(F.col("proposal_result") != F.col("predicted_result"))
            .select("bids_id", "proposal_result", "confidence_percent", "predicted_result"))


def bid_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bid extract under the fixed schema (features as doubles)."""
    return FE.read_features(bids_table(spark, data_dir))[0]


def labeled_bid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer win/loss label plus the dense 52-feature vector."""
    return FE.labeled_vectors(bids_table(spark, data_dir))[0]


def keyed_bid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bid as its id and the vector of each clustering feature set; unusable sets are logged as errors."""
    specs = [(s, cols) for s, cols, _, _ in cluster_specs(spark, data_dir)]
    vectors, errors = FE.keyed_vectors(bids_table(spark, data_dir), specs)
    for spec_id, problem in errors.items():
        log.error("feature set %s gives no vectors: %s", spec_id, problem)
    return vectors


def bid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train/test assignment of bid ids."""
    return FE.split_ids(bids_table(spark, data_dir), seed=12345, train_share=0.8)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome labels numbered most frequent first."""
    return FE.frequency_index(bids_table(spark, data_dir), "proposal_result")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive column values numbered by frequency, per column."""
    return FE.category_index(bids_table(spark, data_dir))


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot number and column name of each entry of the classification vector."""
    cols = FE.feature_columns(bids_table(spark, data_dir))
    return spark.createDataFrame(list(enumerate(cols)), "slot int, feature string")


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every feature with winning, bucketed."""
    return FE.label_correlations(bids_table(spark, data_dir))


# Reference SQL (DuckDB) for the reports above, over a view per raw table.
def bid_win_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates, won value and preparation time per quarter and geography, with subtotals."""
    return bid_review.win_rates(bids_table(spark, data_dir))


def bid_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid features that are distributed differently in the validation file."""
    bids = bids_table(spark, data_dir)
    return bid_review.feature_drift(bids, bids_table(spark, data_dir, "bids_holdout"), FE.feature_columns(bids))


_SCORED_SQL = """
WITH scored AS (
  SELECT bids_id, proposal_result, confidence_percent, confidence_percent / 100.0 AS s,
         CASE WHEN confidence_percent >= 50 THEN 'Win' ELSE 'Loss' END AS predicted_result,
         proposal_result = 'Win' AS pos
  FROM bids WHERE proposal_result IN ('Win', 'Loss'))
"""

CONFIDENCE_AUC_SQL = _SCORED_SQL + """
, ranked AS (SELECT pos, avg(rn) OVER (PARTITION BY s) AS r
             FROM (SELECT *, row_number() OVER (ORDER BY s) AS rn FROM scored))
SELECT CASE WHEN count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0 THEN
         (sum(r) FILTER (WHERE pos) - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
         / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) END AS auc,
       count(*) FILTER (WHERE pos) AS n_win, count(*) FILTER (WHERE NOT pos) AS n_loss
FROM ranked"""

CONFIDENCE_ERROR_RATE_SQL = _SCORED_SQL + """
SELECT count(*) AS n, count(*) FILTER (WHERE predicted_result <> proposal_result) AS n_wrong,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_result <> proposal_result)
            / count(*) END AS error_rate
FROM scored"""

CONFIDENCE_WEIGHTED_F1_SQL = _SCORED_SQL + """
, per_class AS (
  SELECT c, count(*) FILTER (WHERE proposal_result = c) AS t,
         count(*) FILTER (WHERE predicted_result = c) AS p,
         count(*) FILTER (WHERE proposal_result = c AND predicted_result = c) AS tp,
         count(*) AS n
  FROM scored, (VALUES ('Win'), ('Loss')) v(c) GROUP BY c),
f AS (SELECT *, CASE WHEN p > 0 THEN tp / p ELSE 0 END AS pr,
             CASE WHEN t > 0 THEN tp / t ELSE 0 END AS re FROM per_class)
SELECT sum(t / n * CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END) AS weighted_f1,
       1 - sum(t / n * CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) ELSE 0 END) AS complement
FROM f"""

MISCLASSIFIED_BIDS_SQL = _SCORED_SQL + """
SELECT bids_id, proposal_result, confidence_percent, predicted_result FROM scored
WHERE predicted_result <> proposal_result"""

LABEL_INDEX_SQL = """
SELECT proposal_result AS label,
       CAST(row_number() OVER (ORDER BY count(*) DESC, proposal_result) - 1 AS INTEGER) AS label_index,
       count(*) AS n
FROM bids WHERE proposal_result IS NOT NULL GROUP BY proposal_result"""

CATEGORY_INDEX_SQL = """
WITH pairs AS (
  SELECT 'geo' AS column_name, geo AS value FROM bids
  UNION ALL SELECT 'sub_geo', sub_geo FROM bids
  UNION ALL SELECT 'solution_category', solution_category FROM bids)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS INTEGER)
         AS value_index,
       count(*) AS n
FROM pairs WHERE value IS NOT NULL GROUP BY column_name, value"""

BID_WIN_REPORT_SQL = """
WITH one AS (
  SELECT DISTINCT bids_id, CAST(date_trunc('quarter', try_strptime(initiation_date, '%m/%d/%Y')) AS DATE) AS quarter,
         nullif(trim(geo), '') AS geo, nullif(trim(sub_geo), '') AS sub_geo, proposal_result = 'Win' AS won,
         overall_tcv AS tcv, duration_of_rfp_prep_in_days AS days
  FROM bids)
SELECT CASE grouping(quarter, geo, sub_geo) WHEN 7 THEN 'total' WHEN 3 THEN 'quarter' WHEN 1 THEN 'geo' ELSE 'sub_geo' END AS level,
       quarter, geo, sub_geo, count(*) AS n_bids, count(*) FILTER (WHERE won) AS n_won,
       count(*) FILTER (WHERE won) / count(*) AS win_rate, coalesce(sum(tcv) FILTER (WHERE won), 0) AS won_tcv,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_prep_days
FROM one GROUP BY ROLLUP (quarter, geo, sub_geo)"""

_FEATURE_VALUES_SQL = """(
  UNPIVOT (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM (
    SELECT * EXCLUDE (bids_id, proposal_result, geo, sub_geo, solution_category, initiation_date, announced_date)
    FROM (SELECT DISTINCT * FROM {table}))) ON COLUMNS(*) INTO NAME feature VALUE v)"""

BID_FEATURE_DRIFT_SQL = f"""
WITH a AS {_FEATURE_VALUES_SQL.format(table="bids")},
b AS {_FEATURE_VALUES_SQL.format(table="bids_holdout")},
counts AS (SELECT feature, v, sum(x) AS x, sum(y) AS y FROM (
             SELECT feature, v, 1 AS x, 0 AS y FROM a UNION ALL SELECT feature, v, 0, 1 FROM b) GROUP BY ALL),
shares AS (SELECT feature, sum(x) OVER upto / sum(x) OVER whole AS p, sum(y) OVER upto / sum(y) OVER whole AS q,
                  sum(x) OVER whole AS n, sum(y) OVER whole AS m
           FROM counts WINDOW upto AS (PARTITION BY feature ORDER BY v), whole AS (PARTITION BY feature))
SELECT feature, (SELECT avg(v) FROM a WHERE a.feature = s.feature) AS training_mean,
       (SELECT avg(v) FROM b WHERE b.feature = s.feature) AS validation_mean,
       max(abs(p - q)) AS ks, max(abs(p - q)) > 1.358 * sqrt(1 / any_value(n) + 1 / any_value(m)) AS is_drifted
FROM shares s GROUP BY feature"""
