"""Packing of tokenised documents into training sequences of fixed length.

Only how many pieces have each length matters for a good packing, so the search runs on that
histogram, which has at most one entry per length however large the corpus is. A solution is a list
of patterns (the lengths in one sequence) with the number of sequences that use each. A grouping
genetic algorithm improves it on several islands, each a Spark task: crossover injects one
parent's well-filled sequences whole, drops from the other parent what is then used twice, and
best-fits the displaced pieces; after each epoch the islands' elites migrate. Pieces then look up
their place by their length and their rank among the pieces of that length.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.llm.storage import stored
from gridlens.sources.tables import read_table

CAPACITY = 2048
SEPARATOR_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
ISLANDS = 6
EPOCHS = 3
GENERATIONS = 12
POPULATION = 6
RANK_GROUPS = 64
MAX_CACHED_CHUNKS = 4_000_000
ENCODE_BYTES = 1 << 20

# A byte-level tokenizer never joins text across a space that a visible character follows. Bytes
# that may begin a white-space character of several bytes do not count as visible.
_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
# Chunks begin with a space and one of these; special tokens such as <|endoftext|> stay with the blanks before them.
_OPENING = _VISIBLE & (np.arange(256) != ord("<"))

Packing = list[tuple[tuple[int, ...], int]]


class ChunkEncoder:
    """Token ids of texts. Chunks between spaces are encoded once and then found by their hash."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # In a byte-level vocabulary each character of a token stands for one byte.
        self.bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)
        self._clear()

    def _clear(self) -> None:
        self.keys, self.code = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: np.ndarray, chunks: list[bytes], joined: int) -> None:
        """Encode new chunks and cut the ids where the chunks end.

        The first ``joined`` chunks begin with a space, so they can be encoded as one text.
        """
        size = np.fromiter(map(len, chunks), np.int64, len(chunks))
        texts = [b"".join(chunks[:joined]), *chunks[joined:]]
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        ids = np.array([i for f in found for i in f.ids], np.uint32)
        cut = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(size)) + 1
        base = self.ends[-1]
        while base + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[base: base + len(ids)] = ids
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.code = np.insert(self.code, at, len(self.ends) - 1 + order)
        self.ends = np.append(self.ends, base + cut)

    def encode(self, block: W.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of a block, and where each row's ids begin and end."""
        data, n = block.data, len(block.data)
        starts = np.zeros(n + 1, bool)
        starts[:-2] = (data[:-1] == 0x20) & _OPENING[data[1:]] if n > 1 else False
        starts[block.ends] = True
        starts = np.flatnonzero(starts)
        start, end = starts[:-1], starts[1:]
        keys, first, code = np.unique(block.keys(start, end, lower=False), return_index=True, return_inverse=True)
        # Chunks at a row's start may lack the space that keeps them apart from the chunk before.
        if len(self.keys) + len(keys) > MAX_CACHED_CHUNKS:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.append(self.keys, np.uint64(0))[at] != keys
        new = np.flatnonzero(new)
        if len(new):
            begin = start[first[new]]
            spaced = (data[begin] == 0x20) & (end[first[new]] > begin + 1) & _OPENING[data[np.minimum(begin + 1, n - 1)]]
            new = np.concatenate([new[spaced], new[~spaced]])
            self._learn(keys[new], [data[start[i]: end[i]].tobytes() for i in first[new]], int(spaced.sum()))
        code = self.code[np.searchsorted(self.keys, keys)][code]
        begin, size = self.ends[code], self.ends[code + 1] - self.ends[code]
        total = np.append(0, np.cumsum(size))
        ids = self.ids[np.arange(total[-1]) + np.repeat(begin - total[:-1], size)]
        return ids, total[np.searchsorted(start, block.ends)]


@lru_cache(maxsize=1)
def encoder_for(tokenizer_file: str) -> ChunkEncoder:
    """One encoder per Python worker, which its tasks share."""
    return ChunkEncoder(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and a separator, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers) and ``ids``. Only the first piece of a document may be shorter than
    ``capacity``. A null or empty text has the separator alone; repeated rows give repeated pieces.
    """
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for block in W.blocks(batch.column(1), ENCODE_BYTES):
                found, ends = encoder.encode(block)
                out = []
                for i in range(block.rows):
                    ids = np.append(found[ends[i]: ends[i + 1]], np.uint32(SEPARATOR_ID)).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    out += [(doc_ids[block.first + i], k, a, b - a, zlib.crc32(ids[a:b].tobytes()),
                             ids[a:b].view(np.int32)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*out), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>")


def best_fit(packing: Packing, loose: Counter, capacity: int, rng: random.Random, shuffle: float) -> Packing:
    """Fill gaps and new sequences with ``loose`` pieces, each time the largest that fits.

    Equal sequences are filled together. With chance ``shuffle`` the next smaller length is taken
    instead, which gives the search something to choose from.
    """
    left = {n: c for n, c in loose.items() if c > 0}
    sizes, done = sorted(left), []
    work = sorted(packing, key=lambda x: sum(x[0]))

    def take(n: int, count: int) -> None:
        left[n] -= count
        if not left[n]:
            del left[n]
            sizes.pop(bisect_right(sizes, n) - 1)

    while work or sizes:
        if work:
            pattern, times = work.pop()
        else:
            pattern, times = (sizes[-1],), left[sizes[-1]]
            take(sizes[-1], times)
        gap = capacity - sum(pattern)
        at = bisect_right(sizes, gap) - 1
        if at < 0:
            done.append((tuple(sorted(pattern, reverse=True)), times))
            continue
        if at and rng.random() < shuffle:
            at -= 1
        size = sizes[at]
        # An exact pair closes the gap where one piece would not.
        if size != gap:
            for other in sizes[max(0, at - 24): at + 1]:
                rest = gap - other
                if left.get(rest, 0) > (rest == other):
                    size = other
                    break
        fill = min(times, left[size])
        per = min(gap // size, left[size] // fill)
        take(size, fill * per)
        work.append((pattern + (size,) * per, fill))
        if fill < times:
            work.append((pattern, times - fill))
    merged = Counter()
    for pattern, times in done:
        merged[pattern] += times
    return list(merged.items())


def crossover(a: Packing, b: Packing, histogram: dict[int, int], capacity: int, rng: random.Random) -> Packing:
    """A child with well-filled sequences of ``b``, what of ``a`` still fits, and the rest best-fitted."""
    left, child = Counter(histogram), []
    least = capacity * (1 - rng.choice((0, 0.0005, 0.002, 0.01)))
    injected = [(p, c) for p, c in b if sum(p) >= least and rng.random() < 0.7]
    kept = [(p, c) for p, c in a if sum(p) >= least or rng.random() < 0.3]
    for pattern, count in injected + kept:
        need = Counter(pattern)
        count = min(count, min(left[n] // k for n, k in need.items()))
        if count > 0:
            child.append((pattern, count))
            for n, k in need.items():
                left[n] -= k * count
    return best_fit(child, left, capacity, rng, 0.1)


def cost(packing: Packing) -> tuple[int, int]:
    """Sequences used; among equals, better filled ones with emptier others are ahead."""
    return sum(c for _, c in packing), -sum(c * sum(p) ** 2 for p, c in packing)


def evolve(histogram: dict[int, int], elites: list[Packing], capacity: int, seed: int) -> list[Packing]:
    """One epoch on one island: the best packings found, best first."""
    rng = random.Random(seed)
    people = elites + [best_fit([], Counter(histogram), capacity, rng, 0.0 if not elites and not i else 0.15)
                       for i in range(POPULATION - len(elites))]
    least = -(-sum(n * c for n, c in histogram.items()) // capacity)
    for _ in range(GENERATIONS):
        people.sort(key=cost)
        if cost(people[0])[0] == least:
            break
        a, b = sorted(rng.sample(range(len(people)), 2))
        people[-1] = min(people[-1], crossover(people[a], people[b], histogram, capacity, rng), key=cost)
    return sorted(people, key=cost)[:2]


def plan_sequences(spark: SparkSession, histogram: dict[int, int], capacity: int = CAPACITY) -> Packing:
    """The best packing that the islands find; it has at most a few patterns per length."""
    least = -(-sum(n * c for n, c in histogram.items()) // capacity)
    elites: list[list[Packing]] = [[] for _ in range(ISLANDS)]
    for epoch in range(EPOCHS):
        rows = [(i, elites[i] + elites[i - 1][:1]) for i in range(ISLANDS)]

        def island(row: tuple[int, list[Packing]], epoch: int = epoch) -> list[Packing]:
            return evolve(histogram, row[1], capacity, epoch * ISLANDS + row[0])

        elites = spark.sparkContext.parallelize(rows, ISLANDS).map(island).collect()
        if min(cost(e[0])[0] for e in elites) == least:
            break
    return min((e[0] for e in elites), key=cost)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and their ``offset`` in it; sequences have no gaps.

    ``pieces`` must be a stored table, since it is read more than once: a ``length`` from 1 to
    ``capacity`` and any other columns. An empty table stays empty.
    """
    spark = pieces.sparkSession
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int"))
    # At most capacity x RANK_GROUPS counts, whatever the number of pieces.
    counts = grouped.groupBy("length", "_group").count().toPandas().sort_values(["length", "_group"])
    histogram = {int(n): int(c) for n, c in counts.groupby("length")["count"].sum().items()}
    counts["before"] = counts.groupby("length")["count"].cumsum() - counts["count"]
    before = {(int(n), int(g)): int(b) for n, g, b in zip(counts.length, counts["_group"], counts.before)}
    packing = plan_sequences(spark, histogram, capacity) if histogram else []

    # For each length: from which rank on a pattern takes its pieces, and where it puts them.
    taken: Counter = Counter()
    table: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for pattern, times in packing:
        offset = 0
        for size, per in Counter(pattern).items():
            table.setdefault(size, []).append((taken[size], sequence, per, offset))
            taken[size] += times * per
            offset += size * per
        sequence += times
    lookup = {n: np.array(rows, dtype=np.int64).T for n, rows in table.items()}

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, group: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        rank = rank.to_numpy() + np.array([before[x] for x in zip(length, group)], np.int64)
        for size in length.unique():
            own = np.flatnonzero(length.to_numpy() == size)
            first, start, per, offset = lookup[size]
            k = np.searchsorted(first, rank[own], side="right") - 1
            inside = rank[own] - first[k]
            out[:, own] = start[k] + inside // per[k], offset[k] + inside % per[k] * size
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    from pyspark.sql import Window
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_rank", F.row_number().over(order).cast("long") - 1)
    return ranked.withColumn("_place", place("length", "_group", "_rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents with their place in as few sequences as the search finds.

    With ``with_ids`` each piece carries its token ids, and ordering by ``sequence_id`` and
    ``offset`` gives the training sequences.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity)
    return place_pieces(stored(pieces if with_ids else pieces.drop("ids"), "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences.

    The tokenizer file is read from the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer, with_ids=False)
