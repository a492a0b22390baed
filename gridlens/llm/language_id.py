"""Language of texts by averaged subword embeddings and a linear softmax.

Every word and every run of three or four bytes inside the text is hashed to one of a fixed number of
embeddings. A text is the average of its embeddings, and a linear layer turns that into a probability for
each language. Both layers are learned by stochastic gradient descent on a bounded sample of labelled
texts. A part of the sample is held back to calibrate: it sets the temperature that makes probabilities
agree with how often they are right, and the probability below which a prediction is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import words as W
from gridlens.sources.tables import read_table

SAMPLE_ROWS = 4000
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 5
LEARNING_RATE = 0.5
TARGET_ACCURACY = 0.99
UNKNOWN = "und"
_SIZES = (3, 4)


@dataclass
class LanguageModel:
    """Embeddings per bucket, the linear layer, and what calibration found."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def average(self, bucket: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The average embedding of a text that has each bucket so often."""
        return count.astype(np.float32) @ self.embeddings[bucket] / max(count.sum(), 1)

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        return _softmax(hidden @ self.weights / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(block: W.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of the words of a block, and then of its byte runs of each size, in row order.

    A-Z count as a-z and every white space as one space, so that a run may show where a word ends.
    """
    words = W.words_of(block)
    yield words.row, (words.key % np.uint64(BUCKETS)).astype(np.int64)
    row = np.repeat(np.arange(block.rows, dtype=np.int32), np.diff(block.ends))
    data = np.where(W.IS_SPACE, 0x20, W.LOWER)[block.data].astype(np.uint32)
    for size in _SIZES:
        n = max(len(data) - size + 1, 0)
        key = np.full(n, size, dtype=np.uint32)
        for k in range(size):
            key = key * np.uint32(0x01000193) + data[k: k + n]
        key ^= key >> np.uint32(15)
        key *= np.uint32(0x2C1B3C6D)
        inside = row[:n] == row[size - 1: size - 1 + n]
        yield row[:n][inside], (key >> np.uint32(12)).astype(np.int64)[inside] % BUCKETS


def _averages(block: W.Block, embeddings: np.ndarray) -> np.ndarray:
    """The average embedding of each row of a block; zeros for a row without any."""
    total, count = np.zeros((block.rows, embeddings.shape[1])), np.zeros(block.rows)
    for row, bucket in _features(block):
        if len(row):
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            total[row[first]] += np.add.reduceat(embeddings[bucket], first, axis=0)
            count += np.bincount(row, minlength=block.rows)
    return total / np.maximum(count, 1)[:, None]


def labelled_features(docs: DataFrame, label: str) -> DataFrame:
    """The label of each text, its buckets and how often it has each, both as the bytes of 32-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                row, bucket = (np.concatenate(x) for x in zip(*_features(block)))
                key, count = np.unique(row * np.int64(BUCKETS) + bucket, return_counts=True)
                cut = np.searchsorted(key, np.arange(block.rows + 1, dtype=np.int64) * BUCKETS)
                ends = pa.py_buffer((cut * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows),
                    *(pa.BinaryArray.from_buffers(pa.binary(), block.rows, [None, ends, pa.py_buffer(x.astype(np.int32))])
                      for x in (key % BUCKETS, count))], ["label", "buckets", "counts"])

    return docs.select(label, "text").mapInArrow(run, "label string, buckets binary, counts binary")


def train(docs: DataFrame, label: str = "lang", sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``sample_rows`` rows of ``docs`` that have a text and a label.

    They are chosen by a hash of id and text, whatever the order of the rows, and never more than twice as
    many. Only their feature counts reach the place of training. Without labelled rows no language is learned.
    """
    known = docs.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    share = sample_rows / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
    sample = sorted(map(tuple, labelled_features(chosen, label).limit(2 * sample_rows).collect()))
    return fit([(name, *(np.frombuffer(x, np.int32) for x in found)) for name, *found in sample])


def fit(sample: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 1) -> LanguageModel:
    """Fit a model to (label, buckets, counts) of texts, and calibrate it on a fifth of them."""
    languages = sorted({x[0] for x in sample})
    rng = np.random.default_rng(seed)
    model = LanguageModel(
        languages, rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32),
        np.zeros((DIMENSIONS, len(languages)), np.float32))
    order = rng.permutation(len(sample))
    held, used = order[: len(sample) // 5], order[len(sample) // 5:]
    steps, step = EPOCHS * len(used), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(used):
            name, bucket, count = sample[i]
            rate = LEARNING_RATE * (1 - step / steps)
            hidden = model.average(bucket, count)
            error = _softmax(hidden @ model.weights)
            error[languages.index(name)] -= 1
            back = model.weights @ error
            model.weights -= rate * np.outer(hidden, error)
            # Each embedding takes the whole step: scaled by its small count, rare ones would never move.
            model.embeddings[bucket] -= rate * back
            step += 1
    return _calibrate(model, [sample[i] for i in held])


def _calibrate(model: LanguageModel, held: list[tuple[str, np.ndarray, np.ndarray]]) -> LanguageModel:
    """Set temperature and rejection threshold by texts that the model has not learned from."""
    if not held:
        return model
    hidden = np.array([model.average(bucket, count) for _, bucket, count in held])
    truth = np.array([model.languages.index(name) for name, _, _ in held])

    def loss(temperature: float) -> float:
        p = _softmax(hidden @ model.weights / temperature)[np.arange(len(truth)), truth]
        return -np.log(np.maximum(p, 1e-12)).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    p = model.probabilities(hidden)
    best, right = p.max(axis=1), p.argmax(axis=1) == truth
    order = np.argsort(-best, kind="stable")
    good = np.flatnonzero(np.cumsum(right[order]) >= TARGET_ACCURACY * np.arange(1, len(order) + 1))
    model.least = float(best[order[good[-1]]]) if len(good) else 1.0
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` narrowed to ``doc_id``, with ``language``, ``probability`` and ``rejected``.

    Only the text decides. A null text, or one without a letter, is ``und`` with probability 0 and is
    rejected; so is every text if the model has learned no language. Other texts get their most probable
    language, and ``rejected`` if its probability lies below the calibrated threshold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is set by BUCKETS and DIMENSIONS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages + [UNKNOWN], dtype=object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for block in W.blocks(batch.column(1)):
                known = letters[block.first: block.first + block.rows] & bool(model.languages)
                best, top = np.full(block.rows, -1), np.zeros(block.rows)
                if model.languages:
                    p = model.probabilities(_averages(block, model.embeddings))
                    best, top = np.where(known, p.argmax(axis=1), -1), np.where(known, p.max(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array(names[best], pa.string()),
                    pa.array(top), pa.array(~known | (top < model.least))],
                    ["doc_id", "language", "probability", "rejected"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", has_letter).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, language string, probability double, "
             "rejected boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("probability").alias("score"), "rejected")
