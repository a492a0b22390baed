"""Vector codes against assigning every part to all entries in each round."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.llm import vector_codes as V


def _codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    rows = sorted((i, np.floor(np.array(v, float) * 256).astype(int)) for i, _, v in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    x = np.array([v for _, v in rows]).reshape(len(rows), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for r in range(rounds + 1):
        distance = ((x[:, :, None] - book[None]) ** 2).sum(-1)
        code = distance.argmin(2)
        for p, e in np.ndindex(book.shape[:2]) if r < rounds else ():
            if (code[:, p] == e).any():
                book[p, e] = x[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    error = np.take_along_axis(distance, code[:, :, None], 2).sum((1, 2))
    return {i: (bytes(c), int(e)) for (i, _), c, e in zip(rows, code.astype(np.uint8), error)}, book


@pytest.mark.parametrize("entries,rounds,n", [(64, 2, 700), (16, 5, 400), (64, 2, 10)])
def test_codes_equal_a_full_search(spark, entries, rounds, n):
    rng = np.random.default_rng(n)
    centres = rng.normal(size=(20, 32))
    # Coarse steps make many ties.
    vectors = np.round(centres[rng.integers(0, 20, n)] + rng.normal(size=(n, 32)) / 4, 1)
    rows = [(i * 3, i % 4 or None, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1, 1, None), (2, 1, [None] * 32), (4, 2, [float("nan")] * 32), (5, 2, [float("-inf")] * 32)]
    want, book = _codes(rows, 16, entries, rounds)
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5)
    got, entries_ = V.compress(df, entries=entries, rounds=rounds)
    assert {r.vec_id: (bytes(r.code), r.error) for r in got.collect()} == want
    assert entries_.tolist() == book.tolist()


def test_odd_vectors(spark):
    schema = "vec_id long, label int, embedding array<float>, code string, whole int"
    short = [(1, None, [0.5] * 5, "x", 1), (1, None, [0.5] * 5, "x", 1), (None, 2, [1e30] + [0.0] * 19, "x", 1), (3, 3, [], None, None)]
    codes, books = V.compress(spark.createDataFrame(short, schema))
    assert codes.count() == 4 and books.shape == (16, 4, 2)
    assert all(r.error == 0 for r in codes.collect())
    codes, books = V.compress(spark.createDataFrame([(1, 1, None, "x", 1)], schema))
    assert codes.collect() == [] and books.size == 0
