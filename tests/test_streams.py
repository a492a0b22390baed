"""Streaming jobs: after a stop and restart the result equals the batch form."""

from __future__ import annotations

import os
import threading
import time

from pyspark.sql import functions as F

from compare import data_dir
from gridlens.plans import outage_reports as R
from gridlens.sources.tables import PING_LOG_SCHEMA, TOPIC_RECORD_SCHEMA
from gridlens.streaming import messages as SM
from gridlens.streaming import reports as SR


def _split_into_files(spark, table: str, folder: str, parts: int) -> None:
    """Write the table as ``parts`` Parquet files in row order, one file per part."""
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    df = df.withColumn("_part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_outage_stream_restart_equals_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "events")
    _split_into_files(spark, "device_events", os.path.join(scratch_dir, "staging"), 3)
    out = os.path.join(scratch_dir, "out")
    os.makedirs(src)
    staging = os.path.join(scratch_dir, "staging")
    os.rename(os.path.join(staging, "part0"), os.path.join(src, "part0"))
    SR.run_outage_report_stream(spark, src + "/*", out)
    for p in (1, 2):
        os.rename(os.path.join(staging, f"part{p}"), os.path.join(src, f"part{p}"))
    streamed = SR.run_outage_report_stream(spark, src + "/*", out)
    assert _rows(streamed) == _rows(R.outage_report(spark, data_dir("odd")))


def test_batch_counts_sum_to_rows(spark, scratch_dir):
    staging = os.path.join(scratch_dir, "staging")
    _split_into_files(spark, "topic_records", staging, 3)
    out = os.path.join(scratch_dir, "out")
    SM.run_message_ingest(spark, staging + "/*", out, max_files_per_trigger=1)
    counts = spark.read.parquet(f"{out}/batch_counts")
    records = spark.read.parquet(os.path.join(data_dir("odd"), "topic_records.parquet"))
    subscribed = records.where(F.col("topic").isin(SM.TOPICS)).count()
    assert counts.agg(F.sum("n_rows")).first()[0] == subscribed
    assert counts.count() == counts.select("batch").distinct().count()


def test_streams_read_tables_that_are_folders(spark, scratch_dir):
    for name in ("device_events", "topic_records", "outbox"):
        table = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for query in (SR.outage_report_stream, SM.outbox_stream_publish, SM.dedup_redelivered, SM.running_counts):
        assert _rows(query(spark, scratch_dir)) == _rows(query(spark, data_dir("odd")))


def test_late_ping_cancels_a_gap(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "pings"), os.path.join(scratch_dir, "out")

    def arrive(*clocks):
        rows = [("MTR1", f"2016-10-06 {c}:00-00", "f", None, None) for c in clocks]
        spark.createDataFrame(rows, PING_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        return SR.run_ping_gap_stream(spark, src, out)

    assert arrive("10:00", "11:10").count() == 1
    assert arrive("10:30").count() == 0


def test_interval_counts_survive_restarts_and_late_records(spark, scratch_dir):
    _split_into_files(spark, "topic_records", os.path.join(scratch_dir, "staging"), 3)
    src, out = os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "out")
    os.makedirs(src)
    for p in range(3):  # each part brings records of all intervals
        os.rename(os.path.join(scratch_dir, "staging", f"part{p}"), os.path.join(src, f"part{p}"))
        counts = SM.run_interval_counts(spark, src + "/*", out).collect()
    records = spark.read.parquet(src + "/*")
    seconds = sorted(r[0] // 15 for r in records.select(F.unix_seconds("timestamp")).collect())
    want = {}
    for s in seconds:
        want[s] = want.get(s, 0) + 1
    before = dict(zip(sorted(want)[1:], sorted(want)))
    assert sorted((r.interval_start.timestamp() // 15, r.n_records, r.idle_before) for r in counts) == [
        (s, n, s - before.get(s, s - 1) - 1) for s, n in sorted(want.items())]


def test_stream_runs_at_an_interval_and_reports_idle_ones(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "records"), os.path.join(scratch_dir, "out")
    records = spark.read.parquet(os.path.join(data_dir("odd"), "topic_records.parquet")).limit(50).coalesce(1)
    records.write.parquet(src)
    stream = spark.readStream.schema(TOPIC_RECORD_SCHEMA).parquet(src)
    idle = []
    job = threading.Thread(target=SM.run_interval_counts, args=(spark, stream, out), kwargs={
        "every": "1 second", "on_idle": lambda name, at: idle.append(name)})
    job.start()
    deadline = time.time() + 60
    while not idle and time.time() < deadline:
        time.sleep(0.5)
    records.write.mode("append").parquet(src)
    while SM.read_interval_counts(spark, out).agg(F.sum("n_records")).first()[0] != 100 and time.time() < deadline:
        time.sleep(0.5)
    for query in spark.streams.active:
        query.stop()
    job.join(30)
    assert not job.is_alive() and set(idle) == {"message_interval_counts"}
    assert SM.read_interval_counts(spark, out).agg(F.sum("n_records")).first()[0] == 100
