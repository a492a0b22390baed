"""Per-key ordered lists of records.

A list per key is built in two steps so the sorting is spread out: records are
first sorted within (key, day) chunks in parallel, then each key's chunks are
concatenated in day order. The final list of a key is still one row, so this
suits keys whose whole history fits in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_lists(df: DataFrame, key: str, fields: list[str], list_name: str,
                  count_name: str) -> DataFrame:
    """One row per ``key``: its record count and records as structs sorted by ``fields``.

    The first field must be a timestamp; ties are broken by the later fields,
    nulls first.
    """
    chunk = F.to_date(F.col(fields[0])).alias("_chunk")
    chunks = df.groupBy(key, chunk).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_items"))
    ordered = F.sort_array(F.collect_list(F.struct("_chunk", "_items")))
    return chunks.groupBy(key).agg(
        F.sum("_n").cast("long").alias(count_name),
        F.flatten(F.transform(ordered, lambda c: c["_items"])).alias(list_name))
