"""Quality rules judged with the help of the host that a document comes from.

Every text is measured once. Failures are summed per host, and each host's failure rate is
shrunk towards all hosts' by a beta prior fitted to them, so a host with two documents is not
condemned for one. Documents that break a firm rule go. The limits of the soft rules follow the
host: they are wider where its documents fail less often than the prior expects, and narrower
where they fail more often, so the host decides about documents near a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.llm.storage import stored
from gridlens.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.2
MAX_DUPLICATE_LINES = 0.3
MEAN_WORD_CHARS = (2.0, 30.0)
# How far a host can narrow or widen the soft limits.
HOST_ALLOWANCE = (0.67, 2.0)

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]


def _earlier_equal(row: np.ndarray, key: np.ndarray, n: int) -> np.ndarray:
    """How many entries of each row equal an earlier one of the same row."""
    own = W.mix(key + W.mix(row.astype(np.uint64)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    return np.bincount(row[order][1:][same], minlength=n)


def _measure_block(block: W.Block) -> list[np.ndarray]:
    n = block.rows
    words = W.words_of(block, lower=False)
    in_words = ~W.IS_SPACE[block.data] & W.IS_FIRST[block.data]
    row, start, end = W.lines_of(block)
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    row, start, end = row[filled], start[filled], end[filled]
    at, key = W.windows(words, 3)
    key = W.mix(key + W.mix(words.row[at].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    found = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    repeated = np.zeros(len(words.row), bool)
    for k in range(3):
        repeated[found + k] = True
    return [np.bincount(words.row, minlength=n), block.per_row(in_words), block.per_row(_IS_SYMBOL[block.data]),
            _earlier_equal(row, block.keys(start, end, lower=False), n), np.bincount(row, minlength=n),
            np.bincount(words.row[repeated], minlength=n)]


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "source")) -> DataFrame:
    """The ``keep`` columns of every row and the measures of its whole text (null: no words).

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in three-word windows that occur at least twice in the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measure_block(b) for b in W.blocks(batch.column(len(keep)))]
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts)] if parts else [[]] * len(MEASURES)
            yield pa.RecordBatch.from_arrays(
                batch.columns[:len(keep)] + [pa.array(c, pa.int64()) for c in columns], [*keep, *MEASURES])

    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep]
                       + [f"{m} bigint" for m in MEASURES])
    return docs.select(*keep, text).mapInArrow(run, schema)


def breaks_firm_rule() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def soft_excess() -> Column:
    """How near a text comes to the soft limits on symbols, repeated lines and odd word lengths; above 1 it breaks one."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    mean = F.greatest(F.col("word_chars"), F.lit(1)) / words
    return F.greatest(F.col("n_symbols") / words / MAX_SYMBOLS_PER_WORD, F.col("n_dup_lines") / lines / MAX_DUPLICATE_LINES,
                      MEAN_WORD_CHARS[0] / mean, mean / MEAN_WORD_CHARS[1])


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Documents, failures, shrunk failure rate and ``expected_rate`` of each host; documents without one share a host.

    The beta prior has the mean and variance of the hosts' own rates. Where the hosts do not
    differ more than chance (or there is one host), the prior weighs as much as 1,000 documents.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("docs"),
        F.sum((breaks_firm_rule() | (soft_excess() > 1)).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("docs")
    prior = hosts.agg(F.avg(rate).alias("m"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("v"),
                      F.avg(1 / F.col("docs")).alias("noise"))
    mean = F.greatest(F.least(F.col("m"), F.lit(0.999)), F.lit(0.001))
    spread = F.greatest(F.col("v") - mean * (1 - mean) * F.col("noise"), F.lit(1e-9))
    weight = F.greatest(F.least(mean * (1 - mean) / spread - 1, F.lit(1000.0)), F.lit(1.0))
    prior = prior.select(mean.alias("m"), weight.alias("w"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select(
        "host", "docs", "failures",
        ((F.col("failures") + F.col("m") * F.col("w")) / (F.col("docs") + F.col("w"))).alias("host_rate"),
        F.col("m").alias("expected_rate"))


def judge(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", host: str = "source") -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``host_rate`` and ``kept``.

    Null or empty texts have no words and fail; repeated rows are each judged; an empty table
    gives no rows. Other columns of ``docs`` are not read.
    """
    measured = stored(measure(docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("source"),
                                          F.col(text).alias("text"))), "text-measures")
    rates = host_rates(measured)
    low, high = map(F.lit, HOST_ALLOWANCE)
    allowance = F.greatest(low, F.least(high, F.col("expected_rate") / F.col("host_rate")))
    return (measured.join(rates, measured.source.eqNullSafe(rates.host), "left")
            .withColumn("base_failed", breaks_firm_rule())
            .withColumn("kept", ~F.col("base_failed") & (soft_excess() <= allowance))
            .drop("host", "docs", "failures", "expected_rate"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "source", "host_rate")
