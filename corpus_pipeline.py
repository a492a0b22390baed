"""Preparation of a text corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept. All
but the last return the columns of ``docs``. Between stages the documents are written as Parquet.
Rows without an id are judged like all others: within a stage, their text gives them one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from gridlens.llm.storage import stored
from gridlens.sources.tables import read_table


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a negative id, made from the text, where there is none."""
    made = -1 - F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    return docs.withColumn("_no_id", F.col("doc_id").isNull()).withColumn(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), made))


def _unnamed(docs: DataFrame, like: DataFrame) -> DataFrame:
    """Take the made ids out again and return the columns of ``like``."""
    own = F.when(~F.col("_no_id"), F.col("doc_id")).cast(like.schema["doc_id"].dataType)
    return docs.withColumn("doc_id", own).select(*like.columns)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``."""
    ids = rejected.select(F.col("doc_id").alias("_rejected_id")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_rejected_id"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Of rows that share an id, all go if one fails."""
    named = _named(docs)
    return _unnamed(_without(named, quality_rules.judge(named).where("NOT kept")), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; ``n_chars`` follows the text."""
    done = line_dedup.dedup_lines(_named(docs))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _unnamed(done, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    named = _named(docs)
    groups = jaccard_join.near_duplicate_groups(named)
    return _unnamed(_without(named, groups.where("doc_id != component_id")).dropDuplicates(["doc_id"]), docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    named = _named(docs)
    return _unnamed(_without(named, decontamination.find_items(named, read_table(spark, data_dir, "benchmark"))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token pieces with their ids and their place in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
