"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import scratch_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession, on: bool = True) -> Iterator[None]:
    """Within this block, Spark drops the shuffle files of each query as soon as it is done."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, str(on or before == "true").lower())
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def stored(df: DataFrame, name: str, free_shuffles: bool = False) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it from there.

    Lost executors do not lose it. Loops use it instead of ``checkpoint()``, which carries the
    constraints of all earlier rounds along until planning takes longer than the work.
    With ``free_shuffles``, Spark drops the shuffle files of this write as soon as it is done.
    """
    path = scratch_path(df.sparkSession, name)
    with freed_shuffles(df.sparkSession, free_shuffles):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
