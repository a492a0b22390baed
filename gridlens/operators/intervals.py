"""How much of each interval others cover, and how many intervals are open at once.

Neither pairs intervals with each other. What covers an interval is the difference of running totals at its two
ends, and the most that are open at once come from the running sum of one change per second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.times import whole_seconds

DAY_S = 86_400


def _running_totals(points: DataFrame, key: str, totals: list[str], bucket_s: int) -> DataFrame:
    """``points`` with each of ``totals`` summed up over the key's points up to and with the row.

    Points are in order of ``at`` and ``rank``. A key's points are dealt out by time, and one row per key and bucket
    carries the sum of all earlier buckets, so a key with many points is spread over many tasks.
    """
    points = points.withColumn("_bucket", F.floor(F.col("at") / bucket_s))
    here = Window.partitionBy(key, "_bucket").orderBy("at", "rank").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy(key, "_bucket").agg(*[F.sum(t).alias(t) for t in totals]).select(
        key, "_bucket", *[F.coalesce(F.sum(t).over(before), F.lit(0)).alias(f"_{t}") for t in totals])
    rest = [c for c in points.columns if c not in totals]
    return points.select(*rest, *[F.sum(t).over(here).alias(t) for t in totals]).join(carried, [key, "_bucket"]).select(
        *rest, *[(F.col(t) + F.col(f"_{t}")).alias(t) for t in totals])


def covered_seconds(intervals: DataFrame, covers: DataFrame, key: str, seconds: str, count: str,
                    bucket_s: int = DAY_S) -> DataFrame:
    """``intervals`` with the seconds that ``covers`` of the same key share with them, and the number of such covers.

    Both have ``start_ts`` and ``end_ts``, taken in whole seconds, the end excluded. Seconds that several covers
    share count for each. Repeated intervals each give a row.
    """
    names = intervals.columns
    cover = covers.select(key, whole_seconds(F.col("start_ts")).alias("s"), whole_seconds(F.col("end_ts")).alias("e")) \
        .where("s < e")
    # At time t, covers have taken t * open - shift seconds. At equal times ends come first, then the ends of
    # intervals, then starts: a cover that ends or starts at t shares no second with what starts or ends there.
    edges = cover.selectExpr(
        key, "stack(2, s, 2, 1, s, 1, 0, e, 0, -1, -e, 0, 1) AS (at, rank, open, shift, starts, ends)")
    probes = intervals.select(F.struct(*names).alias("_row"), key, whole_seconds(F.col("start_ts")).alias("s"),
                              whole_seconds(F.col("end_ts")).alias("e")).selectExpr(
        "_row", key, "stack(2, s, 1, -1, e, 1, 1) AS (at, rank, sign)")
    totals = ["open", "shift", "starts", "ends"]
    points = probes.unionByName(edges, allowMissingColumns=True).fillna(0, totals)
    taken = F.col("sign") * (F.col("at") * F.col("open") - F.col("shift"))
    met = F.when(F.col("sign") > 0, F.col("starts")).otherwise(-F.col("ends"))
    sums = (_running_totals(points, key, totals, bucket_s).where("sign IS NOT NULL").groupBy("_row")
            .agg(F.sum(taken).alias("taken"), F.sum(met).alias("met"), (F.count("*") / 2).cast("int").alias("copies")))
    empty = whole_seconds(F.col("_row.start_ts")) >= whole_seconds(F.col("_row.end_ts"))
    return sums.select("_row", F.when(empty, 0).otherwise(F.expr("taken DIV copies")).cast("bigint").alias(seconds),
                       F.when(empty, 0).otherwise(F.expr("met DIV copies")).cast("bigint").alias(count),
                       F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*", seconds, count)


def peak_per_day(intervals: DataFrame, group: str, days: tuple[int, int]) -> DataFrame:
    """The most intervals of a group that are open in the same second of each day, and the first such second.

    ``intervals`` has ``start_s`` and ``end_s`` in epoch seconds, the end excluded. ``days`` are the first and last
    day, counted from 1970-01-01. A group and day has one change per second at most, whatever the number of intervals.
    """
    first, last = days
    open_on = F.sequence(F.greatest(F.floor(F.col("start_s") / DAY_S), F.lit(first)),
                         F.least(F.floor((F.col("end_s") - 1) / DAY_S), F.lit(last)))
    daily = intervals.where((F.col("start_s") < F.col("end_s")) & (F.col("start_s") < (last + 1) * DAY_S)
                            & (F.col("end_s") > first * DAY_S)).withColumn("day_no", F.explode(open_on))
    changes = daily.selectExpr(
        group, "day_no", f"stack(2, greatest(start_s, day_no * {DAY_S}), 1, end_s, -1) AS (at, change)").where(
        F.col("at") < (F.col("day_no") + 1) * DAY_S)
    so_far = Window.partitionBy(group, "day_no").orderBy("at")
    return (changes.groupBy(group, "day_no", "at").agg(F.sum("change").alias("change"))
            .select(group, "day_no", "at", F.sum("change").over(so_far).alias("open"))
            .groupBy(group, "day_no").agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("top"))
            .select(group, "day_no", F.col("top.open").alias("peak"), (-F.col("top.before")).alias("peak_s")))
