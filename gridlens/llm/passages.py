"""Passages that documents repeat from one another, exactly or with small changes.

Runs of words serve as seeds, in several lengths. Of neighbouring seeds of one length the one with
the smallest key is kept, so documents that share a longer run keep the same seed in it. Short seeds
find passages with many changes. Long ones find a passage whose parts also stand in other documents.
Each seed points to the first document that holds it and to the last one before its own. The matches
of a document with a source are chained in the order that both have in common, a Fenwick tree giving
each match its best predecessor under gap costs, and the chains are aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.llm.storage import stored
from gridlens.sources.tables import read_table

SEED_WORDS = 4
#: words of a seed, and of how many neighbouring ones one is kept; 50 equal words hold a seed of each length
SEEDS = [(SEED_WORDS, 4), (16, 12), (46, 5)]
MIN_WORDS = 50
MIN_IDENTITY = 0.8
MAX_GAP = 64
GAP_COST = 0.05
#: enough to reach from one end of a long seed to the other
MATCH_GAIN = 8.0
#: matches of a pair that lie closer together are a common phrase
MIN_SPREAD = 16
#: words skipped at once where a passage goes on behind a change without a seed
MAX_SKIP = 3
BLOCK_BYTES = 1 << 22
RANGE_CHARS = 1 << 23


def _kept(row: np.ndarray, key: np.ndarray, window: int) -> np.ndarray:
    """Marks the smallest of every ``window`` neighbouring keys of a row; of a row with fewer, the smallest of all."""
    kept = np.zeros(len(key), bool)
    if len(key) >= window:
        least = np.arange(len(key) - window + 1)
        for k in range(1, window):
            other = np.arange(k, len(least) + k)
            least = np.where(key[other] < key[least], other, least)
        kept[least[row[:len(least)] == row[window - 1:]]] = True
    begins = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, np.int64)
    for a, b in zip(begins, np.append(begins[1:], len(row))):
        if b - a < window:
            kept[a + key[a:b].argmin()] = True
    # A word repeated over and over has the same seed everywhere; the first one stands for all.
    kept[1:] &= (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    return kept


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _links(pieces: pa.Table) -> pa.Table:
    """Matches of one range's seeds with the first document that holds them and the last one before."""
    seed, doc, at, words = (pieces[c].combine_chunks().flatten().to_numpy() for c in ("seeds", "docs", "at", "words"))
    order = np.lexsort((at, doc, seed))
    seed, doc, at, words = seed[order], doc[order], at[order], words[order]
    new_seed = np.append(True, seed[1:] != seed[:-1])
    new_doc = new_seed | np.append(True, doc[1:] != doc[:-1])
    first = np.flatnonzero(new_seed)[np.cumsum(new_seed) - 1]
    before = np.flatnonzero(new_doc)[np.maximum(np.cumsum(new_doc) - 2, 0)]
    later = np.flatnonzero(doc != doc[first])
    again = later[doc[before[later]] != doc[first[later]]]
    i, j = np.append(later, again), np.append(first[later], before[again])
    # A long seed is a match at both of its ends.
    long = words[i] > SEED_WORDS
    i, j, shift = np.append(i, i[long]), np.append(j, j[long]), np.append(np.zeros(len(i), np.int32), words[i[long]] - SEED_WORDS)
    return pa.table({"doc_id": doc[i], "source_id": doc[j], "at": (at[i] + shift).astype(np.int32),
                     "source_at": (at[j] + shift).astype(np.int32)})


def _matches(docs: DataFrame) -> DataFrame:
    """Places of equal seeds in a document and a source. Seeds meet in ranges of their keys, which are even shares."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shift = np.uint64(64 - max(1, (size // RANGE_CHARS).bit_length()))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in W.blocks(batch.column(1), BLOCK_BYTES):
                words = W.words_of(block)
                first_word = np.searchsorted(words.row, np.arange(block.rows))
                found = []
                for size, window in SEEDS:
                    at, key = W.windows(words, size)
                    kept = _kept(words.row[at], key, window)
                    at, key = at[kept], key[kept]
                    row = words.row[at]
                    found.append((key, ids[block.first + row], (at - first_word[row]).astype(np.int32), np.full(len(at), size, np.int32)))
                key, doc, at, length = map(np.concatenate, zip(*found))
                if not len(key):
                    continue
                part = (key >> shift).astype(np.int64)
                order = np.argsort(part, kind="stable")
                part = part[order]
                begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                offsets = np.append(begins, len(part))
                # Half a key is enough within a range: matches are compared word by word later.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[begins]), *[_lists(offsets, c[order]) for c in (key.astype(np.uint32).view(np.int32), doc, at, length)]],
                    ["part", "seeds", "docs", "at", "words"])

    return (docs.mapInArrow(seeds, "part bigint, seeds array<int>, docs array<bigint>, at array<int>, words array<int>")
            .groupBy("part").applyInArrow(_links, "doc_id bigint, source_id bigint, at int, source_at int"))


def chain(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Cut (document, source) word positions into chains that rise in both, best ones first.

    A match gains ``MATCH_GAIN`` and pays ``GAP_COST`` per word skipped on either side. That cost is a
    difference of position sums, so the best predecessor is a prefix maximum over source positions.
    """
    matches = sorted(set(matches))
    places = {s: k + 1 for k, s in enumerate(sorted({s for _, s in matches}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(places) + 1)
    score, before = [], []
    pending: list[int] = []
    for i, (d, s) in enumerate(matches):
        if pending and matches[pending[-1]][0] < d:
            for j in pending:  # matches at the same word do not follow each other
                entry, k = (score[j] + GAP_COST * sum(matches[j]), j), places[matches[j][1]]
                while k < len(tree):
                    tree[k] = max(tree[k], entry)
                    k += k & -k
            pending = []
        best, k = (-np.inf, -1), places[s] - 1
        while k:
            best, k = max(best, tree[k]), k - (k & -k)
        gain = best[0] - GAP_COST * (d + s)
        near = best[1] >= 0 and gain > 0 and max(d - matches[best[1]][0], s - matches[best[1]][1]) <= MAX_GAP + MIN_WORDS
        score.append(MATCH_GAIN + gain if near else MATCH_GAIN)
        before.append(best[1] if near else -1)
        pending.append(i)
    used, chains = set(), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        own = []
        while i >= 0 and i not in used:
            used.add(i)
            own.append(matches[i])
            i = before[i]
        if own:
            chains.append(own[::-1])
    return chains


def _edits(a: np.ndarray, b: np.ndarray) -> int:
    """Word edits between two short stretches."""
    if len(a) == len(b):
        changed = int((a != b).sum())
        if changed <= 1:
            return changed
    row = np.arange(len(b) + 1)
    for i, x in enumerate(a, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (b != x))
        row = np.minimum.accumulate(np.append(i, new) - np.arange(len(b) + 1)) + np.arange(len(b) + 1)
    return int(row[-1])


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading words agree."""
    n, done, step = min(len(a), len(b)), 0, 32
    while done < n:
        differ = a[done: min(n, done + step)] != b[done: min(n, done + step)]
        if (at := int(differ.argmax())) or differ[0]:
            return done + at
        done, step = done + step, 4 * step
    return n


def _beyond(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Equal runs that follow the start of both texts behind small changes: begin and end in each."""
    runs, i, j, lost = [], 0, 0, 0
    while lost <= MIN_WORDS * (1 - MIN_IDENTITY):
        for cost, x, y in _SKIPS:
            if i + x >= len(a) or j + y >= len(b) or a[i + x] != b[j + y]:
                continue
            n = _same(a[i + x: i + x + MIN_WORDS], b[j + y: j + y + MIN_WORDS])
            if n >= 2 or n and x == y == 1:
                break
        else:
            break
        runs.append((i + x, i + x + n, j + y, j + y + n))
        i, j, lost = i + x + n, j + y + n, max(0, lost + cost - n * (1 - MIN_IDENTITY))
    return runs


_SKIPS = sorted((max(x, y), x, y) for x in range(MAX_SKIP + 1) for y in range(MAX_SKIP + 1))


def align(doc: np.ndarray, source: np.ndarray, matches: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages along one chain: first and end word in both texts, and the share of equal words.

    Matches grow to both sides as far as words agree, and at the ends of the chain also behind small
    changes. Of the equal runs in a row, the longest stretch with ``MIN_IDENTITY`` is a passage,
    and so on to its left and right.
    """
    runs: list[tuple[int, int, int, int]] = []
    for d, s in matches:
        end_d, end_s = runs[-1][1::2] if runs else (0, 0)
        if d < end_d or s < end_s or d >= len(doc) or s >= len(source) or doc[d] != source[s]:
            continue
        back = _same(doc[end_d:d][::-1], source[end_s:s][::-1])
        ahead = _same(doc[d:], source[s:])
        runs.append((d - back, d + ahead, s - back, s + ahead))
    if not runs:
        return
    d, s = runs[0][0], runs[0][2]
    left = [(d - b, d - a, s - y, s - x) for a, b, x, y in _beyond(doc[:d][::-1], source[:s][::-1])]
    d, s = runs[-1][1], runs[-1][3]
    right = [(d + a, d + b, s + x, s + y) for a, b, x, y in _beyond(doc[d:], source[s:])]
    runs = left[::-1] + runs + right
    edits = [0]
    for (_, d, _, s), (next_d, _, next_s, _) in zip(runs, runs[1:]):
        far = max(next_d - d, next_s - s) > MAX_GAP
        edits.append(edits[-1] + (len(doc) + len(source) if far else _edits(doc[d:next_d], source[s:next_s])))
    begins, ends, edits = np.array([r[0] for r in runs]), np.array([r[1] for r in runs]), np.array(edits)
    # A stretch from run i to run j has the identity if low[i] <= high[j].
    low, high = begins - edits / (1 - MIN_IDENTITY), ends - edits / (1 - MIN_IDENTITY)
    open_parts = [(0, len(runs))]
    while open_parts:
        a, b = open_parts.pop()
        if a == b or ends[b - 1] - begins[a] < MIN_WORDS:
            continue
        best_after = np.maximum.accumulate(high[a:b][::-1])
        last = b - 1 - np.searchsorted(best_after, low[a:b] - 1e-6)
        i = int((ends[last] - begins[a:b]).argmax())
        i, j = a + i, int(last[i])
        n = int(ends[j] - begins[i])
        yield int(begins[i]), int(ends[j]), runs[i][2], runs[j][3], 1 - int(edits[j] - edits[i]) / n
        open_parts += [(a, i), (j + 1, b)]


def _thinned(matches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Matches at least ``MIN_SPREAD`` words apart where they have the same offset; runs grow over the others."""
    last: dict[int, int] = {}
    kept = []
    for d, s in sorted(matches):
        if d - last.get(d - s, -MIN_SPREAD) >= MIN_SPREAD:
            last[d - s] = d
            kept.append((d, s))
    return kept


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs with two matches at about the same offset that are more than a common phrase; only their texts are read."""
    def aligned(found: list[dict]) -> bool:
        last, least, most = None, 0, 0
        for offset, at in sorted((m["at"] - m["source_at"], m["at"]) for m in found):
            near = last is not None and offset - last <= MAX_GAP
            least, most = (min(least, at), max(most, at)) if near else (at, at)
            if most - least >= MIN_SPREAD:
                return True
            last = offset
        return False

    for batch in batches:
        yield batch.filter(pa.array([aligned(found) for found in batch.column(2).to_pylist()], pa.bool_()))


def _keys(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in W.blocks(texts):
        words = W.words_of(block)
        cut = np.searchsorted(words.row, np.arange(block.rows + 1))
        yield from (words.key[a:b] for a, b in zip(cut, cut[1:]))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "source_id", "first_word", "end_word", "source_first_word", "source_end_word", "identity"]
    for batch in batches:
        doc_id, source_id, matches, text, source_text = batch.columns
        out = []
        for d, s, found, a, b in zip(doc_id.to_pylist(), source_id.to_pylist(), matches.to_pylist(), _keys(text), _keys(source_text)):
            reached = -1
            spans = [p for c in chain(_thinned([(m["at"], m["source_at"]) for m in found])) for p in align(a, b, c)]
            for p in sorted(spans):
                if p[1] > reached and p[1] - p[0] >= MIN_WORDS and p[4] >= MIN_IDENTITY - 1e-9:
                    out.append((d, s, *p))
                    reached = p[1]
        columns = list(zip(*out)) or [[]] * 7
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.float64() if k == 6 else pa.int64()) for k, c in enumerate(columns)], names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least ``MIN_WORDS`` words that a document shares with an earlier one.

    One row per passage: ``doc_id``, ``source_id`` (a smaller id), word positions in both and the
    ``identity``. Of passages that lie in another one of their document, only that one is given. Null
    or empty texts and rows without an id have none. Rows that repeat an id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    pairs = stored(_matches(docs).groupBy("doc_id", "source_id").agg(
        F.collect_set(F.struct("at", "source_at")).alias("matches"), (F.max("at") - F.min("at")).alias("spread"))
        .where(F.col("spread") >= MIN_SPREAD).drop("spread")
        .mapInArrow(_promising, "doc_id bigint, source_id bigint, matches array<struct<at:int,source_at:int>>"),
        "passage-pairs", free_shuffles=True)
    texts = docs.dropDuplicates(["doc_id"])
    found = (pairs.join(texts, "doc_id")
             .join(texts.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source_text")), "source_id")
             .select("doc_id", "source_id", "matches", "text", "source_text")
             .mapInArrow(_passages, "doc_id bigint, source_id bigint, first_word bigint, end_word bigint, "
                                    "source_first_word bigint, source_end_word bigint, identity double"))
    earlier = Window.partitionBy("doc_id").orderBy("first_word", F.desc("end_word"), "source_id", "source_first_word").rowsBetween(
        Window.unboundedPreceding, -1)
    return (found.withColumn("reached", F.max("end_word").over(earlier))
            .where("reached IS NULL OR end_word > reached").drop("reached"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
