"""Access to the raw tables, one Parquet file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlens.sources.delimited import read_headed_csv


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


# Fixed schemas of the raw extracts, used where a stream must not infer one.
DEVICE_EVENTS_SCHEMA = T.StructType([
    T.StructField("src_name", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("src_util_id", T.StringType()),
    T.StructField("utilpremiseid", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("event_desc", T.StringType()),
])


def read_event_extract(spark: SparkSession, path: str) -> DataFrame:
    """Raw device events from the CSV files of an export, all as text, in the shape of the table."""
    return read_headed_csv(spark, path, DEVICE_EVENTS_SCHEMA.names)


PING_LOG_SCHEMA = T.StructType([
    T.StructField("ami_dvc_name", T.StringType()),
    T.StructField("srcfile_btch_tmstmp", T.StringType()),
    T.StructField("packet_lost_flag_ping1", T.StringType()),
    T.StructField("packet_lost_flag_ping2", T.StringType()),
    T.StructField("packet_lost_flag_ping3", T.StringType()),
])

# The shape of records coming from a message broker topic subscription.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

OUTBOX_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("t", T.DoubleType()),
])
