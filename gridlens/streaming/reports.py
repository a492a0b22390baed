"""The outage and ping gap reports kept current over streamed extracts.

Rows may arrive days late, so a new micro-batch can change earlier results: a
late end can pair with older starts, a late ping can cancel or move a gap.
Each micro-batch therefore

1. lands its typed rows (and its quarantine) under its own batch folder,
   partitioned by a hash bucket of the device;
2. recomputes the report for the device buckets it touched from all landed
   rows of those buckets (partition pruning keeps the read to those buckets);
3. replaces just those buckets of the report table.

Replaying a batch repeats the same writes, so the result is the same after a
stop and restart from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import outages as O
from gridlens.operators import pings as P
from gridlens.session import is_folder, scratch_path
from gridlens.sources.tables import DEVICE_EVENTS_SCHEMA, PING_LOG_SCHEMA
from gridlens.streaming.runner import (device_bucket, file_stream, log_batch, read_batches,
                                       replace_partitions, run_stream, table_source, write_batch)


def _maintain(spark: SparkSession, stream: DataFrame, out_dir: str, name: str,
              typed_of, report_of, every: str | None = None) -> None:
    landed, quarantine, report = f"{out_dir}/landed", f"{out_dir}/quarantine", f"{out_dir}/report"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows, bad = typed_of(batch)
        rows = rows.withColumn("dev_bucket", device_bucket()).persist()
        write_batch(rows, landed, batch_id, ["dev_bucket"])
        write_batch(bad, quarantine, batch_id)
        # At most DEVICE_BUCKETS values: the set of touched partitions.
        touched = [r[0] for r in rows.select("dev_bucket").distinct().collect()]
        log_batch(name, batch_id, rows.count())
        rows.unpersist()
        if not touched:
            return
        history = read_batches(batch.sparkSession, landed).where(F.col("dev_bucket").isin(touched))
        fresh = report_of(history.drop("dev_bucket")).withColumn("dev_bucket", device_bucket())
        # A row without a device in every touched bucket also replaces buckets whose last rows are gone.
        blank = batch.sparkSession.createDataFrame([(b,) for b in touched], "dev_bucket int")
        fresh = fresh.unionByName(blank, allowMissingColumns=True)
        replace_partitions(fresh, report, "dev_bucket")

    run_stream(spark, stream.writeStream, f"{out_dir}/_checkpoint", name, on_batch, every)


def _read_report(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    if is_folder(spark, f"{out_dir}/report") is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{out_dir}/report").where("device IS NOT NULL").drop("dev_bucket")


REPORT_SCHEMA = ("device string, region string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
                 "duration_s bigint")
GAP_SCHEMA = "device string, start_ts timestamp_ntz, end_ts timestamp_ntz"


def _outage_report_of(events: DataFrame) -> DataFrame:
    pairs = O.pair_events(O.boundary_events(O.distinct_events(events)), start_between=O.REPORT_PERIOD)
    return O.report_rows(pairs)


def run_outage_report_stream(spark: SparkSession, source: str | DataFrame, out_dir: str,
                             max_files_per_trigger: int | None = None,
                             glob: str | None = None,
                             every: str | None = None) -> DataFrame:
    """Run (or resume) the streamed outage report over Parquet files in ``source``."""
    stream = file_stream(spark, source, DEVICE_EVENTS_SCHEMA, max_files_per_trigger, glob)
    _maintain(spark, stream, out_dir, "outage_report_stream", O.normalize_events, _outage_report_of, every)
    return _read_report(spark, out_dir, REPORT_SCHEMA).select(
        "device", "region", "start_ts", "end_ts", "duration_s")


def outage_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed outage report after the whole ``device_events`` extract has arrived."""
    out = scratch_path(spark, "outage_report_stream")
    return run_outage_report_stream(spark, out_dir=out, **table_source(spark, data_dir, "device_events"))


def _flagged(batch: DataFrame):
    pings, bad = P.normalize_pings(batch)
    return P.flagged_pings(pings), bad


def run_ping_gap_stream(spark: SparkSession, source: str | DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        glob: str | None = None,
                        every: str | None = None) -> DataFrame:
    """Run (or resume) the streamed ping gap report over Parquet files in ``source``."""
    stream = file_stream(spark, source, PING_LOG_SCHEMA, max_files_per_trigger, glob)
    _maintain(spark, stream, out_dir, "ping_gap_stream", _flagged, P.ping_gaps, every)
    return _read_report(spark, out_dir, GAP_SCHEMA).select("device", "start_ts", "end_ts")


def ping_gap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed ping gap report after the whole ``ping_log`` extract has arrived."""
    out = scratch_path(spark, "ping_gap_stream")
    return run_ping_gap_stream(spark, out_dir=out, **table_source(spark, data_dir, "ping_log"))
