"""Ping operators: typing the ping extract, flag filtering and gap detection.

A gap is reported between consecutive flagged pings of a device that are at
least an hour apart, unless the earlier ping itself closed a gap. Walking the
pings in time order with an anchor: an empty anchor, or a ping less than the
threshold after the anchor, makes the ping the new anchor; otherwise the pair
(anchor, ping) is emitted and the anchor is emptied. In a run of consecutive
long gaps only the 1st, 3rd, 5th ... are emitted.

Scale notes. The walk is sequential per device, yet one device may hold a large
share of the pings, so the work is split by (device, time bucket). Inside a
bucket, once a short gap is seen the rule restarts, so every row after it is
decided locally. Only the leading run of long gaps depends on whether the
previous bucket ended with an emission; that bit is computed on a small
per-bucket summary with running windows, then joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.times import epoch_micros, ping_time_from_parts, ping_time_parts

FLAG_COLUMNS = ["flag1", "flag2", "flag3"]
HOUR_US = 3_600_000_000
DEFAULT_BUCKET_S = 86_400


def normalize_pings(raw: DataFrame, suffix: str = "fraction") -> tuple[DataFrame, DataFrame]:
    """Type raw ping rows; return ``(pings, quarantine)``.

    ``suffix='fraction'`` reads ``-NN`` as hundredths of a second and gives a
    zone-less ``ping_ts``; ``suffix='offset'`` reads it as UTC minus NN hours
    and gives a UTC instant. Flags are kept exactly as given.
    """
    if suffix not in ("fraction", "offset"):
        raise ValueError("suffix must be 'fraction' or 'offset'")
    raw_cols = ["ami_dvc_name", "srcfile_btch_tmstmp",
                "packet_lost_flag_ping1", "packet_lost_flag_ping2", "packet_lost_flag_ping3"]
    ok, parts = ping_time_parts(F.col("srcfile_btch_tmstmp"))
    # Split once below a generator, parse inside it: the filters below are not
    # pushed beneath the generator, so the parse runs once per row.
    split = raw.select(*raw_cols, ok.alias("_ok"), parts.alias("_parts"))
    parsed = ping_time_from_parts(F.col("_ok"), F.col("_parts"), suffix)
    staged = split.select(*raw_cols, F.inline(F.array(F.struct(parsed.alias("_ts")))))
    pings = staged.where(F.col("_ts").isNotNull()).select(
        F.col("ami_dvc_name").alias("device"),
        F.col("_ts").alias("ping_ts"),
        F.col("packet_lost_flag_ping1").alias("flag1"),
        F.col("packet_lost_flag_ping2").alias("flag2"),
        F.col("packet_lost_flag_ping3").alias("flag3"))
    quarantine = staged.where(F.col("_ts").isNull()).select(
        *raw_cols, F.lit("srcfile_btch_tmstmp").alias("failed_field"))
    return pings, quarantine


def is_flagged(value: str = "f", flags: list[str] = FLAG_COLUMNS) -> Column:
    """True when any flag equals ``value`` exactly; null never matches."""
    cond = F.lit(False)
    for c in flags:
        cond = cond | F.coalesce(F.col(c) == value, F.lit(False))
    return cond


def flagged_pings(pings: DataFrame, value: str = "f") -> DataFrame:
    """Pings carrying ``value`` on any of their three flags (case-sensitive)."""
    return pings.where(is_flagged(value))


def _micros(df: DataFrame, ts: str) -> Column:
    if isinstance(df.schema[ts].dataType, T.TimestampNTZType):
        return epoch_micros(F.col(ts))
    return F.unix_micros(F.col(ts))


def ping_gaps(flagged: DataFrame, key: str = "device", ts: str = "ping_ts",
              min_gap_us: int = HOUR_US, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Alternating gaps of at least ``min_gap_us`` between consecutive pings.

    Returns ``key, start_ts, end_ts``; repeated pings are consecutive at equal
    times and are not removed.
    """
    # With the same filter on every later branch, Spark scans and shuffles the pings once.
    p = flagged.where(F.col(key).isNotNull()).select(key, ts).withColumn("_us", _micros(flagged, ts)) \
        .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_s * 1_000_000)).cast("long"))
    w = Window.partitionBy(key, "_bucket").orderBy("_us")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    staged = (p.withColumn("_rn", F.row_number().over(w))
              .withColumn("_lag_us", F.lag("_us").over(w))
              .withColumn("_lag_ts", F.lag(ts).over(w)))
    # Last row (2..r) whose in-bucket gap is short: the rule restarts there.
    short_here = (F.col("_rn") >= 2) & (F.col("_us") - F.col("_lag_us") < min_gap_us)
    staged = staged.withColumn("_base", F.max(F.when(short_here, F.col("_rn"))).over(running))

    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    summary = (staged.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_base").alias("_base_last"),
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"),
        F.max(ts).alias("_last_ts"))
        .withColumn("_prev_us", F.lag("_last_us").over(by_bucket))
        .withColumn("_prev_ts", F.lag("_last_ts").over(by_bucket)))
    long1 = F.col("_prev_us").isNotNull() & (F.col("_first_us") - F.col("_prev_us") >= min_gap_us)
    # Carry-out of a bucket is either a constant or the carry-in toggled by odd(n).
    summary = (summary.withColumn("_long1", long1)
               .withColumn("_const", F.col("_base_last").isNotNull() | ~F.col("_long1"))
               .withColumn("_k", F.when(F.col("_base_last").isNotNull(),
                                        (F.col("_n") - F.col("_base_last")) % 2 == 1)
                           .otherwise(F.col("_n") % 2 == 0))
               .withColumn("_toggle", F.when(~F.col("_const") & (F.col("_n") % 2 == 1), 1).otherwise(0))
               .withColumn("_seg", F.sum(F.col("_const").cast("int")).over(
                   by_bucket.rowsBetween(Window.unboundedPreceding, 0))))
    seg = Window.partitionBy(key, "_seg").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    summary = summary.withColumn(
        "_c_out", F.first("_k").over(seg) != (F.sum("_toggle").over(seg) % 2 == 1))
    summary = summary.withColumn("_c_in", F.coalesce(F.lag("_c_out").over(by_bucket), F.lit(False)))
    carry = summary.select(key, "_bucket", "_prev_us", "_prev_ts",
                           (F.col("_long1") & ~F.col("_c_in")).alias("_e1"))

    joined = staged.join(carry, [key, "_bucket"], "left")
    first_run = F.col("_e1") != (F.col("_rn") % 2 == 0)
    emit = F.when(F.col("_base").isNotNull(), (F.col("_rn") - F.col("_base")) % 2 == 1) \
        .otherwise(first_run)
    return joined.where(emit).select(
        key, F.coalesce(F.col("_lag_ts"), F.col("_prev_ts")).alias("start_ts"),
        F.col(ts).alias("end_ts"))
