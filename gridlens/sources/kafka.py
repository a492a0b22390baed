"""Message broker source and sink (Structured Streaming's Kafka connector).

The connector is a separate Spark package; these functions are thin so the
rest of the pipeline can be run and tested on files with the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_topics(spark: SparkSession, servers: str, topics: list[str], **options) -> DataFrame:
    """Subscribe to ``topics`` as a stream, starting from the latest offsets by default."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", options.pop("startingOffsets", "latest")))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def write_topics(df: DataFrame, servers: str, **options) -> None:
    """Publish ``topic`` and ``value`` columns as unkeyed string messages (batch)."""
    writer = df.selectExpr("topic", "CAST(value AS STRING) AS value").write.format("kafka") \
        .option("kafka.bootstrap.servers", servers)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
