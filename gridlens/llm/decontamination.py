"""Benchmark items that occur in documents, found by pigeonhole edit matching.

An item of n words may differ from its copy in a text by an error budget of e word edits. Cut into
e + 1 pieces, at least one piece is then unchanged. Documents are searched for the first words of
every piece, and each hit is verified by Myers' bit-parallel distance between the item and the
words around the hit. Words are compared without case, so line breaks and spacing do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.sources.tables import read_table

ERROR_RATE = 0.2
PROBE_WORDS = 4
ITEMS_PER_PASS = 20_000


@dataclass
class Item:
    """A benchmark text: its id, its words' keys and how many word edits a copy may have."""

    item_id: int
    keys: list[int]
    budget: int
    marks: dict[int, int] = field(default_factory=dict)

    def __post_init__(self):
        for i, key in enumerate(self.keys):
            self.marks[key] = self.marks.get(key, 0) | 1 << i


def best_match(item: Item, text: list[int]) -> tuple[int, int]:
    """Fewest word edits between the item and any part of ``text``, and where that part ends."""
    n = len(item.keys)
    full, top = (1 << n) - 1, 1 << (n - 1)
    plus, minus, score = full, 0, n
    best, end = n, 0
    for j, key in enumerate(text):
        same = item.marks.get(key, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full  # a match may start anywhere
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        if score < best:
            best, end = score, j + 1
    return best, end


def _items(rows: list, error_rate: float) -> tuple[list[Item], dict[int, np.ndarray], dict[int, list]]:
    """The items, and for each probe length the sorted probe keys and what they stand for."""
    items, probes = [], {}
    texts = pa.array([r.text for r in rows], pa.string())
    for block in W.blocks(pc.utf8_lower(texts)):
        words = W.words_of(block)
        cut = np.searchsorted(words.row, np.arange(block.rows + 1))
        for i in range(block.rows):
            n = int(cut[i + 1] - cut[i])
            if n < PROBE_WORDS:
                continue
            budget = min(int(n * error_rate), n // PROBE_WORDS - 1)
            own = slice(cut[i], cut[i + 1])
            items.append(Item(rows[block.first + i].item_id, words.key[own].tolist(), budget))
            at, key = W.windows(W.Words(words.row[own], None, None, words.key[own]), PROBE_WORDS)
            for piece in range(budget + 1):
                begin = piece * n // (budget + 1)
                probes.setdefault(int(key[begin]), []).append((len(items) - 1, begin))
    return items, np.array(sorted(probes), dtype=np.uint64), probes


def _matches(doc: list[int], hits: list[tuple[int, int]], items: list[Item], probes: dict) -> Iterator[tuple]:
    """Verified copies in one document; copies of an item that overlap count as one."""
    spans: dict[int, list] = {}
    for at, key in hits:
        for i, begin in probes[key]:
            spans.setdefault(i, []).append(at - begin)
    for i, starts in spans.items():
        item, reached = items[i], -1
        for start in sorted(starts):
            if start + len(item.keys) <= reached:
                continue
            a = max(start - item.budget, 0)
            edits, end = best_match(item, doc[a: start + len(item.keys) + item.budget])
            if edits <= item.budget and a + end > reached:
                yield item.item_id, edits, max(a + end - len(item.keys), 0), a + end
                reached = a + end


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per copy: ``doc_id``, ``item_id``, ``edits`` in words, ``first_word``, ``end_word``.

    Items are searched for in passes of at most ``ITEMS_PER_PASS``, which bounds what is sent to
    the tasks. Items of under eight words must occur unchanged. Those of under ``PROBE_WORDS`` words (or
    null) stand in many texts by chance and match nothing; null or empty texts hold no item; repeated rows
    are each reported.
    """
    spark, found = docs.sparkSession, None
    rows: list = []

    def search(rows: list) -> DataFrame:
        items, wanted, probes = _items(rows, error_rate)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for block in W.blocks(pc.utf8_lower(batch.column(1))):
                    words = W.words_of(block)
                    at, key = W.windows(words, PROBE_WORDS)
                    place = np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)
                    hit = wanted[place] == key
                    at, key = at[hit], key[hit]
                    cut = np.searchsorted(words.row, np.arange(block.rows + 1))
                    for i in np.unique(words.row[at]):
                        own = words.row[at] == i
                        doc = words.key[cut[i]: cut[i + 1]].tolist()
                        hits = zip((at[own] - cut[i]).tolist(), key[own].tolist())
                        doc_id = batch.column(0)[int(block.first + i)].as_py()
                        out += [(doc_id, *m) for m in _matches(doc, hits, items, probes)]
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns],
                    ["doc_id", "item_id", "edits", "first_word", "end_word"])

        schema = "doc_id bigint, item_id bigint, edits bigint, first_word bigint, end_word bigint"
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return texts.mapInArrow(run, schema) if items else spark.createDataFrame([], schema)

    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append(row)
        if len(rows) == ITEMS_PER_PASS:
            found, rows = (found.unionAll(search(rows)) if found else search(rows)), []
    return found.unionAll(search(rows)) if found else search(rows)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
