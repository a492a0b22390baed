"""Runs of periodically repeated words in texts, and texts with the repeats taken out.

A run is a stretch of words with smallest period q that no neighbouring word extends. Every run holds
copies of one Lyndon word side by side: the longest Lyndon word that starts there, under the order of
words or under its reverse. Both arrays of longest Lyndon words come from the first phase of grouping
suffixes: groups are taken from the largest down, and each of their factors joins the smaller factor to
its left. Suffixes that end in one group start with the same Lyndon word, so neighbouring factors of one
group are the roots of a run, which is then extended word by word to both sides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import words as W

MIN_LENGTH = 6
MIN_EXPONENT = 4
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length of the longest Lyndon word at each place, and a number for each such word.

    ``symbols`` are numbers from 0, with -1 between sequences and at the end. Those places get length 0
    and group -1.
    """
    order = np.argsort(symbols, kind="stable")
    cuts = np.searchsorted(symbols[order], np.arange(symbols.max(initial=-1) + 2))
    members = [order[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
    group = symbols.tolist()
    width = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    # The start of the factor before each factor; there is none after a gap.
    left = np.where(np.append(-1, symbols[:-1]) < 0, -1, np.arange(len(symbols)) - 1).tolist()
    now = len(members) - 1
    while now >= 0:
        size = width[now]
        joined: dict[int, int] = {}
        for i in members[now]:
            if group[i] == now:
                before = left[i]
                left[i + size] = before
                if before >= 0:
                    joined[before] = joined.get(before, 0) + 1
        grown = defaultdict(list)
        for start, copies in joined.items():
            grown[group[start], copies].append(start)
        # Right above the factor's old group, fewer copies below more: all that grew before are larger.
        for (old, copies), starts in sorted(grown.items(), reverse=True) if len(grown) > 1 else grown.items():
            new, upper = len(members), above[old]
            members.append(starts)
            width.append(width[old] + copies * size)
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for i in starts:
                group[i] = new
        now = below[now]
    group = np.array(group, dtype=np.int64)
    return np.append(np.array(width, dtype=np.int64), 0)[group], group


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """How many first elements ``x`` and ``y`` share; the step grows, so short answers are cheap."""
    done, step, n = 0, 16, min(len(x), len(y))
    while done < n:
        other = x[done: min(done + step, n)] != y[done: min(done + step, n)]
        at = int(other.argmax())
        if other[at]:
            return done + at
        done, step = done + step, step * 2
    return n


def runs_of(symbols: np.ndarray, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> list[tuple]:
    """Sorted (start, length, period) of the runs in ``symbols``, laid out as for :func:`lyndon_groups`."""
    found = set()
    for ranks in (symbols, np.where(symbols < 0, -1, symbols.max(initial=0) - symbols)):
        size, group = lyndon_groups(ranks)
        at = np.flatnonzero(size)
        again = at[group[at + size[at]] == group[at]]
        before = again - size[again]
        first = again[(before < 0) | (group[before] != group[again])]
        for i, q in zip(first.tolist(), size[first].tolist()):
            back = _common(symbols[:i][::-1], symbols[:i + q][::-1])
            length = back + q + _common(symbols[i:], symbols[i + q:])
            if length >= max(min_length, min_exponent * q):
                found.add((i - back, length, q))
    return sorted(found)


def _dense(words: W.Words, times: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may lie in runs, and their symbols in the layout of :func:`lyndon_groups`.

    A run holds each of its words at least ``times`` times, so rarer words cut a text into sequences of
    their own, in which the same holds again.
    """
    place = np.arange(len(words.key))
    part = words.row
    while len(place):
        _, symbol, count = np.unique(
            W.mix(part.astype(np.uint64) + np.uint64(1)) ^ words.key[place], return_inverse=True, return_counts=True)
        keep = count[symbol] >= times
        if keep.all():
            break
        place, part = place[keep], part[keep]
        part = np.cumsum(np.append(True, (np.diff(place) != 1) | (np.diff(part) != 0)))[:len(place)]
    if not len(place):
        return place, np.zeros(0, np.int64)
    ends = np.flatnonzero(np.append(np.diff(part) != 0, True)) + 1
    return np.insert(place, ends, -1), np.insert(np.unique(words.key[place], return_inverse=True)[1], ends, -1)


def _block_runs(words: W.Words, min_length: int, min_exponent: int) -> np.ndarray:
    """First word in the block, length and period of all runs of a block, a row each."""
    place, symbols = _dense(words, min_exponent)
    runs = np.array(runs_of(symbols, min_length, min_exponent), dtype=np.int64).reshape(-1, 3)
    runs[:, 0] = place[runs[:, 0]]
    return runs


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``runs`` and ``collapsed`` text.

    ``runs`` lists start (word number from 0), length and period of the runs of at least ``min_length``
    words and ``min_exponent`` periods (3 or more), by start and period. ``collapsed`` joins by one space
    the words that no run holds after its first period. A null text has no words, as has an empty one.
    Repeated rows and rows without an id each get their own result; other columns are not read.
    """
    if min_exponent < 3:
        raise ValueError("a run is only sure to hold two whole roots from three periods on")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                words = W.words_of(block, lower=False)
                first = np.searchsorted(words.row, np.arange(block.rows + 1))
                runs = _block_runs(words, min_length, min_exponent)
                start, length, period = runs.T
                row = words.row[start]
                # Of the words, those that a run covers after its first period.
                cover = np.zeros(len(words.row) + 1, dtype=np.int64)
                np.add.at(cover, start + period, 1)
                np.add.at(cover, start + length, -1)
                stay = np.flatnonzero(np.cumsum(cover)[:-1] == 0)
                text, ends = _joined(block, words, stay)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32)),
                        pa.StructArray.from_arrays([pa.array(start - first[row]), pa.array(length), pa.array(period)],
                                                   fields=list(_RUNS.value_type))),
                    pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(ends), pa.py_buffer(text)).cast(pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_words bigint, "
             "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def _joined(block: W.Block, words: W.Words, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the words ``stay`` of each row, joined by one space, and where each row's bytes end."""
    row = words.row[stay]
    # The byte after a word that another one follows is a blank, which becomes the space between them.
    blank = words.end[stay[:-1]][row[1:] == row[:-1]]
    step = np.zeros(len(block.data) + 1, dtype=np.int8)
    step[words.start[stay]] += 1
    step[words.end[stay]] -= 1
    keep = np.cumsum(step[:-1], dtype=np.int8).astype(bool)
    keep[blank] = True
    data = block.data.copy()
    data[blank] = 0x20
    return data[keep], W.running(keep)[block.ends]


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run of most periods, and digests of all runs and of the rest.

    Of runs with equally many periods, the first is reported, and of those the one with the smallest period.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("exponent"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
