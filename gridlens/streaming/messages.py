"""Streaming message jobs over topic records and the outbox.

Topic records have the message-broker source shape (key, value, topic,
partition, offset, timestamp, timestampType). With a broker the stream comes
from :func:`gridlens.sources.kafka.read_topics`; here the same schema is read
from Parquet files, so every job runs unchanged on either.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators import messages as MS
from gridlens.session import is_folder, scratch_path
from gridlens.sources.tables import OUTBOX_SCHEMA, TOPIC_RECORD_SCHEMA
from gridlens.streaming.runner import (batch_folder, file_stream, log_batch, read_batches, run_stream, table_source,
                                       write_batch)

log = logging.getLogger(__name__)

TOPICS = [MS.MAIN_TOPIC, MS.SIDE_TOPIC]
LANDED_SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, value string"


RECORDS_TABLE = "topic_records"


def _records(spark: SparkSession, source: str | DataFrame, max_files: int | None, glob: str | None,
             topics: list[str] | None = None) -> DataFrame:
    """The record files in ``source``, or only their subscribed ``topics``."""
    records = file_stream(spark, source, TOPIC_RECORD_SCHEMA, max_files, glob)
    return records.where(F.col("topic").isin(topics)) if topics else records


def _landed_columns(df: DataFrame) -> DataFrame:
    return df.select("topic", "partition", "offset", "timestamp",
                     F.col("value").cast("string").alias("value"))


def run_message_ingest(spark: SparkSession, source: str | DataFrame, out_dir: str, preview_rows: int = 20,
                       max_files_per_trigger: int | None = None, glob: str | None = None,
                       topics: list[str] | None = None,
                       every: str | None = None) -> DataFrame:
    """Land every record's value as text, record each micro-batch's size and a preview.

    Writes ``landed``, ``batch_counts`` (batch_id, n_rows) and ``previews``
    (the first rows of each batch by partition and offset) under ``out_dir``.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = _landed_columns(batch).persist()
        n = rows.count()
        log_batch("message_stream_ingest", batch_id, n)
        write_batch(rows, f"{out_dir}/landed", batch_id)
        counts = batch.sparkSession.createDataFrame([(batch_id, n)], "batch_id bigint, n_rows bigint")
        write_batch(counts, f"{out_dir}/batch_counts", batch_id)
        preview = rows.orderBy("topic", "partition", "offset").limit(preview_rows) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_batch(preview, f"{out_dir}/previews", batch_id)
        rows.unpersist()

    run_stream(spark, _records(spark, source, max_files_per_trigger, glob, topics).writeStream,
                  f"{out_dir}/_checkpoint", "message_stream_ingest", on_batch, every)
    return read_batches(spark, f"{out_dir}/landed", spark.createDataFrame([], LANDED_SCHEMA).schema)


def _ingest(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> str:
    out = scratch_path(spark, "message_stream_ingest")
    run_message_ingest(spark, out_dir=out, topics=topics, **table_source(spark, data_dir, RECORDS_TABLE))
    return out


def message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed table once both message topics have streamed through."""
    out = _ingest(spark, data_dir, TOPICS)
    return read_batches(spark, f"{out}/landed").select(
        "topic", "partition", "offset", "timestamp", "value")


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch_id, n_rows) for every micro-batch that ran."""
    out = _ingest(spark, data_dir)
    return read_batches(spark, f"{out}/batch_counts").select("batch_id", "n_rows")


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty rows of each micro-batch, as shown on the console."""
    out = _ingest(spark, data_dir)
    previews = read_batches(spark, f"{out}/previews")
    for row in previews.select("batch_id").distinct().orderBy("batch_id").collect():
        log.info("micro-batch %d preview:\n%s", row[0],
                 previews.where(F.col("batch_id") == row[0]).drop("batch_id")._show_string(20, 60))
    return previews.select("batch_id", "topic", "partition", "offset", "timestamp", "value")


def run_running_counts(spark: SparkSession, source: str | DataFrame, out_dir: str,
                       max_files_per_trigger: int | None = None, glob: str | None = None,
                       every: str | None = None) -> DataFrame:
    """Running count of decodable messages per type, kept as stream state.

    Each micro-batch replaces the stored table with the full current counts
    (complete output), so replays are harmless.
    """
    stream = _records(spark, source, max_files_per_trigger, glob)
    decoded, _ = MS.decode_messages(stream)
    counts = decoded.groupBy("type").agg(F.count(F.lit(1)).alias("n"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts")

    run_stream(spark, counts.writeStream.outputMode("complete"), f"{out_dir}/_checkpoint", "running_counts", on_batch, every)
    return spark.read.parquet(f"{out_dir}/counts")


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "running_counts")
    return run_running_counts(spark, out_dir=out, **table_source(spark, data_dir, RECORDS_TABLE))


def run_interval_counts(spark: SparkSession, source: str | DataFrame, out_dir: str, interval: str = "15 seconds",
                        max_files_per_trigger: int | None = None, glob: str | None = None,
                        every: str | None = None, on_idle=None) -> DataFrame:
    """Count the records of each interval of their broker time, however late they arrive.

    ``source`` is a folder of record files or any stream with their columns. With ``every``, a batch runs at that
    interval until the stream is stopped, and each one without new records is reported. ``idle_before`` is the number
    of intervals without records between an interval and the one before it.
    """
    stream = _records(spark, source, max_files_per_trigger, glob)
    counts = stream.groupBy(F.window("timestamp", interval).alias("w")).agg(F.count("*").alias("n_records"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("w.start", "w.end", "n_records"), f"{out_dir}/changes", batch_id)

    run_stream(spark, counts.writeStream.outputMode("update"), f"{out_dir}/_checkpoint", "message_interval_counts",
               on_batch, every, on_idle)
    return read_interval_counts(spark, out_dir)


def read_interval_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as they stand, also while the stream runs. Counts only grow, so the largest is the latest."""
    changes = read_batches(spark, f"{out_dir}/changes", spark.createDataFrame(
        [], "start timestamp, end timestamp, n_records bigint").schema)
    latest = changes.groupBy("start", "end").agg(F.max("n_records").alias("n_records"))
    # One row per interval of time, whatever the number of messages.
    gap = F.unix_seconds("start") - F.unix_seconds(F.lag("end").over(Window.orderBy("start")))
    length = F.unix_seconds("end") - F.unix_seconds("start")
    return latest.select(F.col("start").alias("interval_start"), "n_records",
                         F.coalesce((gap / length).cast("bigint"), F.lit(0)).alias("idle_before"))


def message_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 15-second interval once all topic records have streamed through."""
    return run_interval_counts(spark, out_dir=scratch_path(spark, "message_interval_counts"),
                               **table_source(spark, data_dir, RECORDS_TABLE))


def run_dedup_redelivered(spark: SparkSession, source: str | DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None, glob: str | None = None,
                          every: str | None = None) -> DataFrame:
    """Land each (topic, partition, offset) once; seen ids are kept as stream state."""
    stream = _records(spark, source, max_files_per_trigger, glob)
    unique = _landed_columns(stream).dropDuplicates(MS.record_ids())

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/landed", batch_id)

    run_stream(spark, unique.writeStream.outputMode("append"), f"{out_dir}/_checkpoint", "dedup_redelivered", on_batch, every)
    return read_batches(spark, f"{out_dir}/landed", spark.createDataFrame([], LANDED_SCHEMA).schema)


def dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "dedup_redelivered")
    return run_dedup_redelivered(spark, out_dir=out, **table_source(spark, data_dir, RECORDS_TABLE)).select(
        "topic", "partition", "offset", "timestamp", "value")


def run_outbox_publish(spark: SparkSession, source: str | DataFrame, out_dir: str, servers: str | None = None,
                       max_files_per_trigger: int | None = None, glob: str | None = None,
                       every: str | None = None) -> DataFrame:
    """Publish outbox rows as they arrive, each (msg_id, topic) once.

    Message ids already seen are stream state, so a retried row arriving in a
    later micro-batch is skipped; each batch's routed rows are written to its
    own folder (and to the broker when ``servers`` is given). A batch that is replayed after a
    failure is sent again only if it had not been sent completely.
    """
    stream = file_stream(spark, source, OUTBOX_SCHEMA, max_files_per_trigger, glob)
    fresh = stream.dropDuplicates(["msg_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        routed = MS.route_messages(batch)
        write_batch(routed, f"{out_dir}/published", batch_id)
        if servers and is_folder(spark, batch_folder(f"{out_dir}/sent", batch_id)) is None:
            from gridlens.sources.kafka import write_topics
            write_topics(routed.select("topic", "value"), servers)
            write_batch(batch.select("msg_id"), f"{out_dir}/sent", batch_id)

    run_stream(spark, fresh.writeStream.outputMode("append"), f"{out_dir}/_checkpoint", "outbox_stream_publish", on_batch, every)
    return read_batches(spark, f"{out_dir}/published",
                        spark.createDataFrame([], "msg_id bigint, topic string, value string").schema)


def outbox_stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "outbox_stream_publish")
    return run_outbox_publish(spark, out_dir=out, **table_source(spark, data_dir, "outbox")).select("msg_id", "topic", "value")
