"""Corpus-wide removal of repeated lines.

Line keys are range-partitioned by (key, document), newest document first, and sorted within
each partition by key, document and position. Each partition is then read as a stream: the first
document of a key keeps its lines, all others lose them. A key that many documents hold spreads
over several partitions; what its runs there add up to is settled from one short summary per
partition before the stream. Only positions travel, packed into one compressed bitmap per
document, and texts are read again where the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.session import checkpoint_root
from gridlens.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Key, document and position of every line of at least ``min_chars`` characters.

    The key is a hash of the line without blanks at its ends and with A-Z in lower case.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in W.blocks(batch.column(1)):
                words = W.words_of(block)
                row, start, end = W.lines_of(block)
                a, b = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
                position = np.arange(len(row)) - np.searchsorted(row, row)
                filled = a < b
                row, position = row[filled], position[filled]
                start, end = words.start[a[filled]], words.end[b[filled] - 1]
                chars = W.running(W.IS_FIRST[block.data])
                long = chars[end] - chars[start] >= min_chars
                key = block.keys(start[long], end[long], lower=True).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key), pa.array(ids[block.first + row[long]]),
                    pa.array(position[long].astype(np.int32))], ["key", "doc_id", "position"])

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        run, "key bigint, doc_id bigint, position int")


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and last key of a sorted partition, with its documents there and the newest of them."""
    first = last = None
    for pdf in batches:
        heads = pdf[(pdf.key != pdf.key.shift()) | (pdf.doc_id != pdf.doc_id.shift())]
        for edge, key in (("first", pdf.key.iloc[0]), ("last", pdf.key.iloc[-1])):
            own = heads[heads.key == key]
            if edge == "first" and first is None:
                first = [key, 0, int(own.doc_id.iloc[0]), None]
            if edge == "first" and key == first[0]:
                again = own.doc_id.iloc[0] == first[3]
                first[1:] = [first[1] + len(own) - again, first[2], own.doc_id.iloc[-1]]
            if edge == "last" and key != first[0]:
                if last is None or last[0] != key:
                    last = [key, 0, int(own.doc_id.iloc[0]), None]
                again = own.doc_id.iloc[0] == last[3]
                last[1:] = [last[1] + len(own) - again, last[2], own.doc_id.iloc[-1]]
    found = [r[:3] for r in (first, last) if r]
    yield pd.DataFrame(found, columns=["key", "docs", "newest"])


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Document and position of every line to drop: those whose key at least ``min_documents``
    documents hold, except in the largest ``doc_id`` among them."""
    checkpoint_root(docs.sparkSession)
    lines = (line_keys(docs, min_chars)
             .withColumn("newest_first", -F.col("doc_id"))
             .repartitionByRange("key", "newest_first")
             .sortWithinPartitions("key", "newest_first", "position")
             .select("key", "doc_id", "position").checkpoint())
    # At most two rows per partition, whatever the number of lines.
    edges = lines.mapInPandas(_runs, "key bigint, docs bigint, newest bigint")
    split = edges.groupBy("key").agg(F.count("*").alias("parts"), F.sum("docs").alias("docs"),
                                     F.max("newest").alias("newest")).where("parts > 1").collect()
    across = {r.key: (r.docs, r.newest) for r in split}

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held = dict(across), None
        for pdf in batches:
            pdf = pdf if held is None else pd.concat([held, pdf])
            seen = pdf.groupby("key", sort=False).doc_id.agg(["nunique", "max"])
            for key in seen.index.intersection(list(known)):
                seen.loc[key] = known[key]
            key = pdf.key.iloc[-1]
            settled = seen.at[key, "nunique"] >= min_documents or key in across
            known = across | ({key: tuple(seen.loc[key])} if settled else {})
            held = None if settled else pdf[pdf.key == key]
            pdf = pdf if settled else pdf[pdf.key != key]
            counted = seen.loc[pdf.key]
            drop = (counted["nunique"].to_numpy() >= min_documents) & (counted["max"].to_numpy() != pdf.doc_id.to_numpy())
            yield pdf.loc[drop, ["doc_id", "position"]]

    return lines.mapInPandas(stream, "doc_id bigint, position int")


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document that loses lines: ``doc_id`` and ``keep``, a compressed bitmap in
    which bit i says whether line i stays. Lines after its end stay as well."""
    @F.pandas_udf("binary")
    def packed(positions: pd.Series) -> pd.Series:
        def pack(dropped: np.ndarray) -> bytes:
            keep = np.ones((int(max(dropped)) // 8 + 1) * 8, bool)
            keep[dropped] = False
            return zlib.compress(np.packbits(keep).tobytes())
        return positions.map(pack)

    return (repeated_lines(docs, min_documents, min_chars).groupBy("doc_id")
            .agg(F.collect_set("position").alias("positions"))
            .select("doc_id", packed("positions").alias("keep")))


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and with ``n_lines`` and ``n_dropped``.

    Lines are split at line feeds; a null or empty text is one empty line, and a null stays null
    unless it has an id that also names another row. Rows with the same id count as one document
    and repeated rows get the same text. Rows without an id keep all lines. Columns of ``docs`` stay as
    they are: where one is named ``n_lines`` or ``n_dropped``, the new one gets a leading underscore.
    """
    def apply(texts: pd.Series, keeps: pd.Series) -> pd.DataFrame:
        out = []
        for text, keep in zip(texts, keeps):
            lines = (text or "").split("\n")
            if keep is None:
                out.append((text, len(lines), 0))
                continue
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).astype(bool)
            stay = [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]]
            out.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    applied = F.pandas_udf(apply, "text string, n_lines bigint, n_dropped bigint")
    counts = {}
    for name in ("n_lines", "n_dropped"):
        counts[name] = name
        while counts[name] in docs.columns:
            counts[name] = "_" + counts[name]
    bits = keep_bitmaps(docs, min_documents, min_chars).select(
        F.col("doc_id").alias("_bitmap_of"), F.col("keep").alias("_keep_bits"))
    done = docs.join(bits, F.col("doc_id") == F.col("_bitmap_of"), "left").withColumn(
        "_lines", applied("text", "_keep_bits"))
    return done.select(*[F.col("_lines.text").alias("text") if c == "text" else F.col(c) for c in docs.columns],
                       *[F.col(f"_lines.{name}").alias(free) for name, free in counts.items()])


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the remaining text of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
