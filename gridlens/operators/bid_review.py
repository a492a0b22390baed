"""Reviews of bid extracts: win rates with subtotals, and features that differ between two extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.metrics import exclusive_prefix_sums

# Two-sample critical value at the 5% level, for large samples.
KS_CRITICAL = 1.358
LEVELS = ("total", "quarter", "geo", "sub_geo")


def month_first_date(text: Column) -> Column:
    """``M/d/yyyy`` text as a date, with or without leading zeros; null if there is no such day."""
    parts = F.split(F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), text), "/")
    month, day, year = (parts[i].cast("int") for i in range(3))
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(year, month, day, zero, zero, zero.cast("decimal(16,6)")).cast("date")


def win_rates(bids: DataFrame) -> DataFrame:
    """Bids, wins, won value and median preparation time per quarter, geography and part of it, with subtotals.

    Rows that share ``bids_id`` are one bid. Each bid is counted once at every level; blank and missing geographies are
    one group, and so are unreadable dates.
    """
    def name(column: str) -> Column:
        trimmed = F.trim(column)
        return F.when(trimmed != "", trimmed)

    won = F.col("proposal_result") == "Win"
    one = bids.dropDuplicates(["bids_id"]).select(
        F.trunc(month_first_date(F.col("initiation_date")), "quarter").alias("quarter"),
        name("geo").alias("geo"), name("sub_geo").alias("sub_geo"), F.coalesce(won, F.lit(False)).alias("won"),
        F.col("overall_tcv").cast("double").alias("tcv"), F.col("duration_of_rfp_prep_in_days").alias("days"))
    totals = one.rollup("quarter", "geo", "sub_geo").agg(
        F.grouping_id().alias("_open"), F.count("*").alias("n_bids"), F.count_if("won").alias("n_won"),
        F.coalesce(F.sum(F.when(F.col("won"), F.col("tcv"))), F.lit(0.0)).alias("won_tcv"),
        F.percentile("days", 0.5).alias("median_prep_days"))
    # The grouping id has one bit set for each column that a level leaves open: 7, 3, 1 and 0.
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(4) - F.bit_count("_open").cast("int"))
    return totals.where("n_bids > 0").select(
        level.alias("level"), "quarter", "geo", "sub_geo", "n_bids", "n_won",
        (F.col("n_won") / F.col("n_bids")).alias("win_rate"), "won_tcv", "median_prep_days")


def feature_drift(training: DataFrame, validation: DataFrame, features: list[str], key: str = "bids_id") -> DataFrame:
    """Means of each feature in both tables, their exact Kolmogorov-Smirnov distance, and whether it is significant.

    Rows that share ``key`` count once. Equal values are summed before anything is ordered, and running shares are
    taken in value ranges, so a feature with many values is spread over tasks. NaN is the greatest value.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        one = df.dropDuplicates([key]).select(*[F.col(c).cast("double").alias(c) for c in features])
        values = one.unpivot([], features, "feature", "value").where("value IS NOT NULL")
        return values.groupBy("feature", "value").agg(F.count("*").alias(side))

    counts = (long(training, "n").unionByName(long(validation, "m"), allowMissingColumns=True)
              .groupBy("feature", "value").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "m")]))

    def mean(side: str) -> Column:
        return F.try_divide(F.sum(F.when(F.col(side) > 0, F.col("value") * F.col(side))), F.sum(side))

    # One row per feature.
    totals = counts.groupBy("feature").agg(F.sum("n").alias("all_n"), F.sum("m").alias("all_m"),
                                           mean("n").alias("training_mean"), mean("m").alias("validation_mean"))
    shares = exclusive_prefix_sums(counts, "value", ["n", "m"], by=("feature",)).join(F.broadcast(totals), "feature")
    apart = F.abs(F.try_divide(F.col("n_before") + F.col("n"), F.col("all_n"))
                  - F.try_divide(F.col("m_before") + F.col("m"), F.col("all_m")))
    limit = KS_CRITICAL * F.sqrt(F.try_divide(F.lit(1.0), F.col("all_n")) + F.try_divide(F.lit(1.0), F.col("all_m")))
    return (shares.groupBy("feature", "training_mean", "validation_mean", limit.alias("_limit"))
            .agg(F.max(apart).alias("ks"))
            .select("feature", "training_mean", "validation_mean", "ks", (F.col("ks") > F.col("_limit")).alias("is_drifted")))
