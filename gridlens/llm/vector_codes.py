"""Compressed vector codes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are fitted in whole numbers, so that every sum, mean and distance is exact and results do not
depend on how rows are spread. Each round assigns all parts and then moves the entries. With every part the
rounds keep its closest entries, a lower bound of the distance to each of them in order, and one bound for
all other entries. When entries move, the bounds give way by as much. An assignment that they prove costs one
distance; otherwise only the kept entries are measured, or all entries where even the outer bound has given
way. Distances that decide are whole numbers, so ties always go to the lower index. How many entries are kept
adapts to how many the rounds needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.storage import stored
from gridlens.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 26  # whole components beyond this are held there, so that squares fit 64 bits
_CHUNK = 4096
_SLACK = 2.0 ** -9  # relative error that bounds allow for, above that of 16-bit floats
_SETTLED = 0.95  # share of assignments that the kept entries should settle


@dataclass
class Codebooks:
    """``entries`` by part, entry and place, and how many closest entries are kept for each part."""

    entries: np.ndarray
    keep: int
    moved: np.ndarray | None = None


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``: each component times ``scale``, rounded down.

    Rows whose vector is null or holds a null, an infinity or no number are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.where(F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", "label", held.alias("whole"))


def _parts(column: pa.Array, parts: int, size: int) -> np.ndarray:
    """Components as rows x parts x size; missing ones at the end are 0."""
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), parts * size), dtype=np.int64)
    out[np.arange(parts * size) < length[:, None]] = column.flatten().to_numpy()
    return out.reshape(len(column), parts, size)


def _squared(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    d = x - entries
    return np.einsum("...i,...i->...", d, d)


def _lower(squared: np.ndarray) -> np.ndarray:
    """Distances, a little too small, so that they stay lower bounds in 16 bits."""
    return np.sqrt(squared) * (1 - _SLACK)


def measure(x: np.ndarray, book: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` closest entries of each row, and lower bounds for them and for all others."""
    d = _squared(x[:, None, :], book[None])
    order = np.argsort(d, axis=1, kind="stable")
    near = np.zeros((len(x), keep), dtype=np.int64)
    bounds = np.full((len(x), keep + 1), np.inf)
    near[:, : order.shape[1]] = order[:, :keep]
    bounds[:, : order.shape[1]] = _lower(np.take_along_axis(d, order[:, : keep + 1], axis=1))
    return near, bounds


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray,
             bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Closest entries and bounds after the entries moved by ``moved``, and how many places each row needed.

    The first of ``near`` is the row's nearest entry, before and after. A row needs the places up to the last
    one whose bound does not exceed the distance to its old entry.
    """
    keep = near.shape[1]
    bounds = bounds - np.append(moved[near], np.full((len(x), 1), moved.max()), axis=1)
    own = np.sqrt(_squared(x, book[near[:, 0]]))
    unsure = bounds <= own[:, None]
    unsure[:, 0] = True
    needed = keep + 1 - np.argmax(unsure[:, ::-1], axis=1)
    # One of the kept entries may be nearer now, but none of the others.
    some = np.flatnonzero((needed > 1) & (needed <= keep))
    d = _squared(x[some, None, :], book[near[some]])
    order = np.lexsort((near[some], d), axis=1)
    near[some] = np.take_along_axis(near[some], order, axis=1)
    bounds[some, :keep] = _lower(np.take_along_axis(d, order, axis=1))
    every = np.flatnonzero(needed > keep)
    near[every], bounds[every] = measure(x[every], book, keep)
    return near, bounds, needed


def _narrowed(near: np.ndarray, bounds: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Keep fewer entries; the bound of the others then covers those that are dropped."""
    return near[:, :keep], np.append(bounds[:, :keep], bounds[:, keep:].min(axis=1, keepdims=True), axis=1)


def _binary(values: np.ndarray) -> pa.Array:
    """A binary column of each row's bytes."""
    data = np.ascontiguousarray(values).reshape(len(values), -1).view(np.uint8)
    ends = np.arange(len(data) + 1, dtype=np.int32) * data.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _array(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    """The rows x parts x places that :func:`_binary` wrote."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), parts, -1)


def assign(rows: DataFrame, books: Codebooks) -> DataFrame:
    """``rows`` with the closest entries of each part, their bounds, and the squared distance ``error``.

    Rows that bring entries and bounds from the round before only measure what those leave open.
    """
    parts, _, size = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, _CHUNK) for i in range(0, len(whole), _CHUNK)):
                x = _parts(batch.column(2), parts, size)
                near, bounds, needed, error = [], [], [], np.zeros(len(x), np.int64)
                if books.moved is not None:
                    old_near, old_bounds = _array(batch.column(3), np.uint8, parts), _array(batch.column(4), np.float16, parts)
                for p, book in enumerate(books.entries):
                    if books.moved is None:
                        n, b, need = *measure(x[:, p], book, books.keep), np.full(len(x), books.keep)
                    else:
                        n, b = _narrowed(old_near[:, p].astype(np.int64), old_bounds[:, p].astype(float), books.keep)
                        n, b, need = reassign(x[:, p], book, books.moved[p], n, b)
                    near.append(n), bounds.append(b), needed.append(need)
                    error += _squared(x[:, p], book[n[:, 0]])
                yield pa.RecordBatch.from_arrays([
                    *batch.columns[:3], _binary(np.stack(near, 1).astype(np.uint8)),
                    _binary(np.clip(np.stack(bounds, 1), -1, 65000).astype(np.float16)),
                    _binary(np.stack(needed, 1).astype(np.uint8)), pa.array(error)],
                    ["vec_id", "label", "whole", "near", "bounds", "needed", "error"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:3])
    return rows.select(*[c for c in ("vec_id", "label", "whole", "near", "bounds") if c in rows.columns]).mapInArrow(
        run, f"{kinds}, near binary, bounds binary, needed binary, error bigint")


def move(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry becomes the mean, rounded down, of the parts assigned to it; entries without any stay.

    Every task sends one sum per entry and place, so what comes together has the size of the codebooks.
    """
    parts, entries, size = books.entries.shape
    keep = books.keep

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A part's last column counts its rows; the last part counts how many places assignments needed.
        total = np.zeros((parts + 1, max(entries, keep + 2), size + 1), np.int64)
        for batch in batches:
            x = _parts(batch.column(0), parts, size)
            code = _array(batch.column(1), np.uint8, parts)[:, :, 0]
            np.add.at(total, (np.arange(parts), code, size), 1)
            for i in range(size):
                np.add.at(total, (np.arange(parts), code, i), x[:, :, i])
            needed = np.bincount(np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8), minlength=keep + 2)
            total[parts, :keep + 2, size] += needed
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "total"])

    total = np.zeros((parts + 1, max(entries, keep + 2), size + 1), np.int64)
    for r in (assigned.select("whole", "near", "needed").mapInArrow(run, "place bigint, total bigint")
              .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        total.ravel()[r.place] = r.total
    count = total[:parts, :entries, size:]
    moved = np.where(count > 0, total[:parts, :entries, :size] // np.maximum(count, 1), books.entries)
    needed = np.cumsum(total[parts, :keep + 2, size])
    enough = int(np.searchsorted(needed, _SETTLED * needed[-1]))
    return Codebooks(moved, min(max(enough, 2), keep), np.sqrt(_squared(moved, books.entries)) * (1 + _SLACK))


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks by part, entry and place.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are not read. The result has
    ``vec_id``, ``label``, ``code`` (a byte for each part) and ``error``, the squared distance of the vector
    in whole numbers to what its code stands for. Repeated rows each get their code. The first entries are the
    parts of the vectors with the smallest ids; with fewer vectors there are fewer entries, and without any
    there are no codes. Vectors whose length is no multiple of ``parts``, or shorter than the longest, count
    as filled up with zeros.
    """
    rows = whole_vectors(vectors)
    size = -(-(rows.agg(F.max(F.size("whole"))).first()[0] or 1) // parts)
    first = rows.orderBy("vec_id", "whole").limit(entries).select("whole").collect()
    start = np.zeros((len(first), parts * size), np.int64)
    for i, r in enumerate(first):
        start[i, : len(r.whole)] = r.whole
    books = Codebooks(start.reshape(len(first), parts, size).transpose(1, 0, 2), max(entries // 8, 2))
    if first:
        for _ in range(rounds):
            rows = stored(assign(rows, books), "vector-codes")
            books = move(rows, books)
        rows = assign(rows, books)
    else:
        rows = rows.select("vec_id", "label", F.lit(b"").alias("near"), F.lit(0).cast("bigint").alias("error"))
    code = F.concat(*[F.substring("near", 1 + p * books.keep, 1) for p in range(parts)])
    return stored(rows.select("vec_id", "label", code.alias("code"), "error"), "vector-codes"), books.entries


def code_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code as hexadecimal text, its error, the error of its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
