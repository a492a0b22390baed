"""Shared plumbing for the streaming jobs.

Sinks are written with ``foreachBatch`` into ``<folder>/batch=<id>``
subfolders in overwrite mode: if a micro-batch is replayed after a failure,
its output replaces the earlier attempt instead of doubling it, and the
checkpoint makes a restarted query continue after the last finished batch.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener

from gridlens.session import is_folder
from gridlens.sources.tables import table_path

log = logging.getLogger(__name__)

DEVICE_BUCKETS = 64


def file_stream(spark: SparkSession, folder: str | DataFrame, schema: T.StructType,
                max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Parquet files in ``folder`` (optionally only names matching ``glob``) as a stream.

    Any stream with the columns of ``schema`` can be given instead, such as a topic subscription.
    """
    if isinstance(folder, DataFrame):
        return folder.select(*schema.names)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str | None]:
    """Where a stream over a raw table reads: the table's folder, or its single file in ``data_dir``."""
    path = table_path(data_dir, name)
    return {"source": path, "glob": None} if is_folder(spark, path) else {
        "source": data_dir, "glob": f"{name}.parquet"}


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All landed micro-batches under ``root`` (the ``batch`` column is dropped)."""
    if schema is not None and is_folder(spark, root) is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).drop("batch")


def device_bucket(device: str = "device", buckets: int = DEVICE_BUCKETS):
    """A stable hash bucket of the device name, used to partition stored tables."""
    return F.pmod(F.xxhash64(F.col(device)), F.lit(buckets)).cast("int")


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


class IdleNotice(StreamingQueryListener):
    """Reports when a running stream has had no new input at one of its intervals."""

    def __init__(self, name: str, report: Callable[[str, str], None] | None = None) -> None:
        self.name = name
        self.query_id = None
        self.report = report or (lambda name, at: log.warning("%s: no new input at %s", name, at))

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.id) == self.query_id and event.progress.numInputRows == 0:
            self.report(self.name, event.progress.timestamp)

    def onQueryIdle(self, event) -> None:
        if str(event.id) == self.query_id:
            self.report(self.name, event.timestamp)

    def onQueryTerminated(self, event) -> None:
        pass


def start_stream(stream_writer, checkpoint: str, on_batch: Callable[[DataFrame, int], None] | None = None,
                 every: str | None = None):
    """Start a query over what is available now or, with ``every`` such as "15 seconds", at that interval for good."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    return (writer.foreachBatch(on_batch) if on_batch is not None else writer).start()


def run_stream(spark: SparkSession, stream_writer, checkpoint: str, name: str,
               on_batch: Callable[[DataFrame, int], None] | None = None, every: str | None = None,
               on_idle: Callable[[str, str], None] | None = None):
    """Run a query until its input is used up or, with ``every``, until it is stopped; then return it.

    Intervals without new input are reported to ``on_idle`` with the name and the time, or else logged.
    """
    notice = IdleNotice(name, on_idle)
    if every:
        spark.streams.addListener(notice)
    try:
        query = start_stream(stream_writer, checkpoint, on_batch, every)
        notice.query_id = query.id
        query.awaitTermination()
    finally:
        if every:
            spark.streams.removeListener(notice)
    return query


def log_batch(name: str, batch_id: int, n_rows: int) -> None:
    if n_rows == 0:
        log.info("%s: micro-batch %d was empty", name, batch_id)
    else:
        log.info("%s: micro-batch %d has %d rows", name, batch_id, n_rows)
