"""Log-probabilities of texts under a weighted backoff automaton learned from the corpus.

States are the start of a text and every word that begins a two-word sequence. An arc for such
a sequence has its discounted probability; a failure arc leads to the root, where each word has an
add-one probability, and costs the weight that the discounts left over. A text is read once from
left to right, carrying the state and adding up log-probabilities.

Counts of words and word pairs are exact over all training texts and never gathered in one place:
texts are stored as blocks with a dictionary of their own, and only the counts of a block's own words
and pairs travel to it. Pairs are summed in ranges of their keys. Keys are hashes, so each range has
an even share of the pairs however common some are, and the number of ranges follows the corpus.
Token codes and counts are compressed in their rows, so tasks that gather, sort or join the rows of many
blocks hold the compressed bytes, and only one block at a time is unpacked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.llm.storage import stored
from gridlens.sources.tables import read_table

DISCOUNT = 0.75
BLOCK_BYTES = 1 << 22
RANGE_TOKENS = 1 << 20
_START, _END = np.uint64(1), np.uint64(2)
_PAIR = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_SCHEMA = ("block bigint, doc_id array<bigint>, held_out array<boolean>, ends array<int>, codes binary, "
                 "words array<bigint>, counts array<bigint>")


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all lowest bytes first, then all next ones."""
    planes = np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").reshape(n)


def _row(values: list) -> pa.RecordBatch:
    """A batch of one row from its arrays and packed numbers."""
    names = [c.split()[0] for c in _BLOCK_SCHEMA.split(", ")]
    columns = [pa.array([values[0]], pa.int64())]
    for v in values[1:]:
        packs = isinstance(v, bytes)
        v = pa.array([v] if packs else v)
        columns.append(v if packs else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v))
    return pa.RecordBatch.from_arrays(columns, names)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes in their block's dictionary, with the block's training counts."""
    for batch in batches:
        held_all = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for block in W.blocks(batch.column(1), BLOCK_BYTES):
            found = W.words_of(block)
            n = np.bincount(found.row, minlength=block.rows) + 1
            ends = np.cumsum(n)
            tokens = np.full(ends[-1], _END)
            is_word = np.ones(len(tokens), bool)
            is_word[ends - 1] = False
            tokens[is_word] = found.key
            own = slice(block.first, block.first + block.rows)
            train = np.repeat(~held_all[own], n)
            words, codes = np.unique(tokens, return_inverse=True)
            counts = np.bincount(codes[train], minlength=len(words))
            yield _row([uuid.uuid4().int >> 65, batch.column(0).slice(own.start, block.rows), held_all[own],
                        ends.astype(np.int32), packed(codes), words.view(np.int64), counts])


def _pairs(ends: np.ndarray, codes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a block's distinct word pairs in order, the state that each begins with, and every token's pair."""
    state = np.append(_START, words[codes[:-1]])
    state[ends[:-1]] = _START
    pair, at, of_token = np.unique(W.mix(state * _PAIR + words[codes]), return_index=True, return_inverse=True)
    return pair, state[at], of_token


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.astype(np.int64, copy=False)))


def _add_up(pieces: pa.Table) -> pa.Table:
    """Corpus-wide counts of one range's pairs for every block; negative in one of the blocks that hold the pair."""
    lists = pieces["pairs"].combine_chunks()
    pairs, times = (pieces[c].combine_chunks().flatten().to_numpy() for c in ("pairs", "times"))
    _, at, of = np.unique(pairs, return_index=True, return_inverse=True)
    total = np.bincount(of, times).astype(np.int64)[of]
    total[at] *= -1
    ends = np.cumsum(lists.value_lengths().to_numpy())
    return pa.table({"block": pieces["block"], "part": pieces["part"],
                     "times": pa.array([packed(t) for t in np.split(total, ends[:-1])], pa.binary())})


def _pair_counts(blocks: DataFrame, n_tokens: int) -> DataFrame:
    """The result of ``_add_up`` for all blocks, cut into ranges of about ``RANGE_TOKENS`` tokens' pairs."""
    shift = np.uint64(64 - max(1, (n_tokens // RANGE_TOKENS).bit_length()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                held, ends, words = (batch.column(k)[i].values.to_numpy(zero_copy_only=False) for k in range(1, 4))
                codes = unpacked(batch.column(4)[i].as_py())
                pair, _, of_token = _pairs(ends, codes, words.view(np.uint64))
                train = np.repeat(~held.astype(bool), np.diff(np.append(0, ends)))
                times = np.bincount(of_token[train], minlength=len(pair))
                part = (pair >> shift).astype(np.int64)
                begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                offsets = np.append(begins, len(pair))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(begins), batch.column(0)[i].as_py())), pa.array(part[begins]),
                     _lists(offsets, pair.view(np.int64)), _lists(offsets, times)], ["block", "part", "pairs", "times"])

    return (blocks.select("block", "held_out", "ends", "words", "codes")
            .mapInArrow(cut, "block bigint, part bigint, pairs array<bigint>, times array<bigint>")
            .groupBy("part").applyInArrow(_add_up, "block bigint, part bigint, times binary"))


def _times(pieces: pa.ListScalar) -> np.ndarray:
    """The counts of all of a block's pairs, from those of each range."""
    return np.concatenate([unpacked(p) for p in pieces.as_py()])


def _known_words(rows: pa.Table) -> pa.Table:
    """One row with the places and counts of a block's words that the training texts hold."""
    return pa.table({"block": rows["block"][:1], **{
        c: pa.array([packed(rows[c].to_numpy())], pa.binary()) for c in ("at", "c", "n")}})


def _followers(blocks: DataFrame) -> DataFrame:
    """How many different words follow each ``word`` in the training texts.

    Each pair counts in the one block where its count is negative, so states need not travel with the pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ends, words = (batch.column(k)[i].values.to_numpy() for k in range(2))
                times = _times(batch.column(3)[i])
                _, state, _ = _pairs(ends, unpacked(batch.column(2)[i].as_py()), words.view(np.uint64))
                word, n = np.unique(state[times < 0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "followers"])

    return blocks.select("ends", "words", "codes", "times").mapInArrow(run, "word bigint, followers bigint").groupBy(
        "word").agg(F.sum("followers").alias("followers"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``); texts where ``held_out`` is true teach nothing.

    ``base_score`` is the add-one word model alone and ``score`` the automaton. Words are compared
    without A-Z's case and every text ends in one more token, so a null or empty text has that token
    only. Repeated rows are each counted and scored.
    """
    blocks = stored(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
                    .mapInArrow(_blocks, _BLOCK_SCHEMA), "token-blocks")
    counts = stored(blocks.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).where("w.counts > 0")
                    .groupBy(F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("c")), "word-counts", free_shuffles=True)
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    n_tokens, n_words = int(total[0]), int(total[1])
    size = blocks.agg(F.sum(F.size(F.filter("held_out", lambda held: ~held))), F.sum(F.element_at("ends", -1))).first()
    starts = int(size[0] or 0)
    pairs = stored(_pair_counts(blocks, int(size[1] or 0)), "pair-counts", free_shuffles=True)
    own_pairs = pairs.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "times"))).alias("parts")).select(
        "block", F.col("parts.times").alias("times"))
    followers = stored(_followers(blocks.join(own_pairs, "block")), "followers", free_shuffles=True)
    first_words = followers.where(F.col("word") == int(_START)).first()
    begin = DISCOUNT * first_words["followers"] / starts if first_words else 1.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                doc_id, held, ends, words = (batch.column(k)[i].values for k in range(4))
                codes, at, found, next_words = (batch.column(k)[i].as_py() for k in range(4, 8))
                ends, codes = ends.to_numpy(), unpacked(codes)
                words = words.to_numpy().view(np.uint64)
                c, n_next = np.zeros(len(words)), np.zeros(len(words))
                if at is not None:
                    at = unpacked(at)
                    c[at], n_next[at] = unpacked(found), unpacked(next_words)
                root = (c + 1) / (n_tokens + n_words + 1)
                # Of what a state saw, the discounted arcs have their share and the failure arc the rest.
                left = np.where(c > 0, DISCOUNT * n_next / np.maximum(c, 1), 1.0)
                first = np.append(0, ends[:-1])
                seen, fail = np.append(1.0, c[codes[:-1]]), np.append(1.0, left[codes[:-1]])
                seen[first], fail[first] = starts, begin
                arc = np.maximum(np.abs(_times(batch.column(8)[i]))[_pairs(ends, codes, words)[2]] - DISCOUNT, 0) / np.maximum(seen, 1)
                steps = [np.log10(root[codes]), np.log10(arc + fail * root[codes])]
                yield pa.RecordBatch.from_arrays(
                    [doc_id, held, pa.array(np.diff(np.append(0, ends)).astype(np.int64)),
                     pa.array(np.add.reduceat((c > 0)[codes].astype(np.int64), first)),
                     pa.array(np.full(len(ends), n_tokens)), *[pa.array(np.add.reduceat(s, first)) for s in steps]],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # At most one row per block and word, and each block gets back no more than its dictionary and its pairs.
    wanted = blocks.select("block", F.posexplode("words").alias("at", "word"))
    states = counts.join(followers, "word", "left").select("word", "c", F.coalesce("followers", F.lit(0)).alias("n"))
    known = stored(wanted.join(states, "word").select("block", "at", "c", "n").groupBy("block").applyInArrow(
        _known_words, "block bigint, at binary, c binary, n binary"), "known-words", free_shuffles=True)
    return blocks.join(known, "block", "left").join(own_pairs, "block").select(
        "doc_id", "held_out", "ends", "words", "codes", "at", "c", "n", "times").mapInArrow(
        run, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; one in seven, chosen by its id's checksum, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
