"""Device outage operators: typing raw events, de-duplication, pairing and downtime.

An outage starts with event code 12010 and ends with 12012. Each start is paired
with the device's earliest end whose whole second is not before the start's
(a forward as-of join). Several starts may share one end.

Scale notes. Pairing and debouncing are ordered scans per device, and one device
may hold a large share of all rows. Both are therefore partitioned by device
*and* a time bucket, so a hot device is spread over many tasks; a small
per-bucket summary (one row per device and bucket) carries what crosses a
bucket boundary. The results are exact for any bucket size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.times import (duration, event_time_from_parts, event_time_parts,
                                      whole_seconds)
from gridlens.operators.intervals import DAY_S, peak_per_day

START_CODE = 12010
END_CODE = 12012

# The fixed outage report period, both ends inclusive.
REPORT_PERIOD = (dt.datetime(2016, 10, 6, 0, 0, 0), dt.datetime(2016, 10, 14, 0, 0, 0))
# The longer period used by the regional average.
REGION_PERIOD = (dt.datetime(2016, 10, 6, 0, 0, 0), dt.datetime(2016, 10, 29, 1, 22, 14))

DEFAULT_BUCKET_S = 86_400

EVENT_COLUMNS = ["device", "event_code", "event_ts", "utility_id", "premise_id", "region"]


def epoch_second(value: dt.datetime) -> int:
    """Whole epoch seconds of a zone-less datetime."""
    return int((value - dt.datetime(1970, 1, 1)).total_seconds() // 1)


def normalize_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type raw event rows; return ``(events, quarantine)``.

    ``event_id`` (trimmed) must be all ASCII digits and fit an int, and
    ``event_time`` must parse with :func:`event_time`. Text columns are kept as
    given. Each failing row goes to the quarantine once, with all its raw columns and
    ``failed_field`` naming the field(s) that did not parse.
    """
    code_text = F.trim(F.col("event_id"))
    code = F.when(code_text.rlike(r"^[0-9]+$"), code_text.try_cast("int"))
    raw_cols = raw.columns
    ok, parts = event_time_parts(F.col("event_time"))
    # The text is split once below the generator; the parsed fields come out of
    # the generator, so the filters below are not pushed beneath it and the
    # parse runs once per row.
    split = raw.select(*raw_cols, ok.alias("_ok"), parts.alias("_parts"))
    parsed = F.inline(F.array(F.struct(
        code.alias("_code"), event_time_from_parts(F.col("_ok"), F.col("_parts")).alias("_ts"))))
    staged = split.select(*raw_cols, parsed)
    events = staged.where(F.col("_code").isNotNull() & F.col("_ts").isNotNull()).select(
        F.col("src_name").alias("device"),
        F.col("_code").alias("event_code"),
        F.col("_ts").alias("event_ts"),
        F.col("src_util_id").alias("utility_id"),
        F.col("utilpremiseid").alias("premise_id"),
        F.col("region_code").alias("region"))
    failed = F.concat_ws(",", F.when(F.col("_code").isNull(), F.lit("event_id")),
                         F.when(F.col("_ts").isNull(), F.lit("event_time")))
    quarantine = staged.where(F.col("_code").isNull() | F.col("_ts").isNull()).select(
        *raw_cols, failed.alias("failed_field"))
    return events, quarantine


def distinct_events(events: DataFrame) -> DataFrame:
    """Drop rows equal in all six event columns (nulls equal each other)."""
    return events.dropDuplicates(EVENT_COLUMNS)


def boundary_events(events: DataFrame, start: int = START_CODE, end: int = END_CODE) -> DataFrame:
    """Keep outage starts and ends, labelled ``kind`` = 'start' or 'end'."""
    return events.where(F.col("event_code").isin(start, end)).withColumn(
        "kind", F.when(F.col("event_code") == start, "start").otherwise("end"))


def _bucket(sec: Column, bucket_s: int) -> Column:
    return F.floor(sec / F.lit(bucket_s)).cast("long")


def pair_events(boundary: DataFrame, unmatched: str = "drop",
                start_between: tuple[dt.datetime, dt.datetime] | None = None,
                bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Forward as-of join of each start with the device's earliest end not before it.

    Times are compared in whole seconds, so an end in the same second counts.
    ``unmatched='drop'`` drops starts with no such end; ``'null'`` keeps them
    with a null end and duration. ``start_between`` keeps only starts whose whole
    second lies in the inclusive range; ends before its lower bound can never be
    matched by such starts, so they are dropped before the shuffle.

    Events without a device pair with nothing and are left out.

    Plan: one exchange on (device, bucket) feeds a descending running ``min``
    of end times inside each bucket; starts with no end left in their bucket
    take the first end of the next bucket that has one, from a per-bucket table.
    """
    if unmatched not in ("drop", "null"):
        raise ValueError("unmatched must be 'drop' or 'null'")
    b = boundary.where(F.col("device").isNotNull()).withColumn("_sec", whole_seconds(F.col("event_ts")))
    is_start = F.col("kind") == "start"
    if start_between is not None:
        lo, hi = (epoch_second(v) for v in start_between)
        b = b.where(F.when(is_start, F.col("_sec").between(lo, hi)).otherwise(F.col("_sec") >= lo))
    b = b.withColumn("_bucket", _bucket(F.col("_sec"), bucket_s))
    end_ts = F.when(F.col("kind") == "end", F.col("event_ts"))

    in_bucket = (Window.partitionBy("device", "_bucket").orderBy(F.col("_sec").desc())
                 .rangeBetween(Window.unboundedPreceding, 0))
    staged = b.withColumn("_end_here", F.min(end_ts).over(in_bucket)).where(is_start)

    later = (Window.partitionBy("device").orderBy(F.col("_bucket").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    # Repeats do not matter to a minimum. The count keeps Spark from dropping the removal of repeats here, so that both
    # branches share one scan and one shuffle of the events.
    carry = (b.groupBy("device", "_bucket").agg(F.min(end_ts).alias("_first_end"), F.count("*").alias("_rows"))
             .where("_rows > 0").select("device", "_bucket", F.min("_first_end").over(later).alias("_end_later")))

    paired = staged.join(carry, ["device", "_bucket"], "left").withColumn(
        "end_ts", F.coalesce(F.col("_end_here"), F.col("_end_later")))
    if unmatched == "drop":
        paired = paired.where(F.col("end_ts").isNotNull())
    return paired.select(
        "device", "utility_id", "premise_id", "region",
        F.col("event_ts").alias("start_ts"), "end_ts",
        (whole_seconds(F.col("end_ts")) - F.col("_sec")).alias("duration_s"))


def debounce(events: DataFrame, within_s: int = 3600, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Drop an event less than ``within_s`` whole seconds after its predecessor.

    Predecessors are taken per (device, event_code) in the order event_ts,
    utility_id, premise_id, region (nulls first), whether or not they were kept.
    The previous event of a bucket's first row comes from a per-bucket table.
    Events without a device are left out.
    """
    keys = ["device", "event_code"]
    e = events.where(F.col("device").isNotNull()).withColumn("_sec", whole_seconds(F.col("event_ts"))) \
        .withColumn("_bucket", _bucket(F.col("_sec"), bucket_s))
    order = [F.col(c).asc_nulls_first() for c in ("event_ts", "utility_id", "premise_id", "region")]
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    staged = e.withColumn("_prev_sec", F.lag("_sec").over(w))
    prev_bucket = Window.partitionBy(*keys).orderBy("_bucket")
    # The count has the same purpose as in ``pair_events``.
    carry = (e.groupBy(*keys, "_bucket").agg(F.max("_sec").alias("_last_sec"), F.count("*").alias("_rows"))
             .where("_rows > 0").select(*keys, "_bucket", F.lag("_last_sec").over(prev_bucket).alias("_carry_sec")))
    prev = F.coalesce(F.col("_prev_sec"), F.col("_carry_sec"))
    return (staged.join(carry, keys + ["_bucket"], "left")
            .where(prev.isNull() | (F.col("_sec") - prev >= within_s))
            .select(*EVENT_COLUMNS))


def in_period(df: DataFrame, ts: str, period: tuple[dt.datetime, dt.datetime]) -> DataFrame:
    """Rows whose whole-second ``ts`` lies in the inclusive period."""
    lo, hi = (epoch_second(v) for v in period)
    return df.where(whole_seconds(F.col(ts)).between(lo, hi))


def report_rows(pairs: DataFrame) -> DataFrame:
    """The outage report columns: device, start region, start, end, seconds."""
    return pairs.select("device", "region", "start_ts", "end_ts", "duration_s")


def downtime_by_device(report: DataFrame) -> DataFrame:
    """Total outage minutes per device, worst first (overlaps all count)."""
    return (report.groupBy("device")
            .agg((F.sum("duration_s") / F.lit(60.0)).alias("downtime_min"))
            .orderBy(F.col("downtime_min").desc(), F.col("device").asc()))


def downtime_by_region(pairs: DataFrame) -> DataFrame:
    """Mean outage seconds per start region (exact text; null is a group)."""
    return (pairs.groupBy("region")
            .agg(F.avg("duration_s").cast("double").alias("avg_duration_s"))
            .orderBy(F.col("avg_duration_s").desc(), F.col("region").asc_nulls_first()))


def peak_devices(pairs: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per region and day: devices out at any time, and the most of them in the same second, with the first such second.

    Outages of one device that overlap share their end, since each start takes the earliest end after it. So the
    earliest start for each end gives a device's outages without overlaps.
    """
    first, last = ((d - dt.date(1970, 1, 1)).days for d in (first_day, last_day))
    out = pairs.groupBy("region", "device", whole_seconds(F.col("end_ts")).alias("end_s")).agg(
        F.min(whole_seconds(F.col("start_ts"))).alias("start_s"))
    day = F.explode(F.sequence(F.lit(first), F.lit(last)))
    touched = (F.col("start_s") < F.col("end_s")) & (F.col("start_s") < (F.col("day_no") + 1) * DAY_S) \
        & (F.col("end_s") > F.col("day_no") * DAY_S)
    devices = (out.withColumn("day_no", day).where(touched).groupBy(F.col("region").alias("of_region"), "day_no")
               .agg(F.count_distinct("device").alias("devices_out")))
    peaks = peak_per_day(out, "region", (first, last))
    return peaks.join(devices, F.col("region").eqNullSafe(F.col("of_region")) & (peaks.day_no == devices.day_no)).select(
        "region", F.date_from_unix_date(peaks.day_no.cast("int")).alias("day"), "devices_out",
        F.col("peak").alias("peak_devices"),
        F.timestamp_seconds("peak_s").cast("timestamp_ntz").alias("peak_ts"))


def reliability(events: DataFrame, pairs: DataFrame, period: tuple[dt.datetime, dt.datetime] = REPORT_PERIOD) -> DataFrame:
    """How often and how long the average device of each region was interrupted.

    ``events`` are the distinct events: they tell which devices there are, and each device's region is the one it
    reports most often (ties: the first by name). ``pairs`` are all its outages; those with the same end are one
    interruption, from the earliest start, and count in full if they start in ``period``.
    """
    reports = events.groupBy("device", "region").agg(F.count("*").alias("n"))
    usual = F.min(F.when(F.col("region").isNotNull(), F.struct((-F.col("n")).alias("n"), "region")))
    homes = reports.groupBy("device").agg(usual["region"].alias("region"))
    lo, hi = (epoch_second(v) for v in period)
    outs = (pairs.groupBy("device", whole_seconds(F.col("end_ts")).alias("end_s"))
            .agg(F.min(whole_seconds(F.col("start_ts"))).alias("start_s"))
            .where(F.col("start_s").between(lo, hi))
            .groupBy("device").agg(F.count("*").alias("times"), F.sum(F.col("end_s") - F.col("start_s")).alias("seconds")))
    sums = homes.join(outs, "device", "left").groupBy("region").agg(
        F.count("*").alias("devices"), F.coalesce(F.sum("times"), F.lit(0)).alias("interruptions"),
        (F.coalesce(F.sum("seconds"), F.lit(0)) / 60.0).alias("minutes"))
    return sums.select("region", "devices", "interruptions", (F.col("interruptions") / F.col("devices")).alias("saifi"),
                       (F.col("minutes") / F.col("devices")).alias("saidi_min"),
                       F.try_divide("minutes", "interruptions").alias("caidi_min"))


def outage_extent(pairs: DataFrame) -> DataFrame:
    """Earliest start and latest end over all pairs, as times."""
    return pairs.agg(F.min("start_ts").alias("earliest_start"), F.max("end_ts").alias("latest_end"))


def daily_region_downtime(report: DataFrame) -> DataFrame:
    """Outage count and total seconds per start region and start day."""
    return (report.groupBy("region", F.to_date("start_ts").alias("start_day"))
            .agg(F.count(F.lit(1)).alias("outages"), F.sum("duration_s").cast("long").alias("total_s"))
            .orderBy(F.col("region").asc_nulls_first(), "start_day"))


def top_devices(downtime: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with most downtime, ranked 1..n (ties by device name).

    A top-k: each task keeps its best ``n`` rows before one small final sort.
    """
    top = downtime.orderBy(F.col("downtime_min").desc(), F.col("device").asc()).limit(n)
    w = Window.orderBy(F.col("downtime_min").desc(), F.col("device").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device", "downtime_min")


def ordered_preview(report: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` report rows in a repeatable order (a top-k, not a sample)."""
    order = [F.col(c).asc_nulls_first() for c in ("device", "start_ts", "end_ts", "region")]
    return report.orderBy(*order, F.col("duration_s").asc_nulls_first()).limit(n)


def outage_minutes(start: Column, end: Column) -> Column:
    return duration(start, end, "min")
