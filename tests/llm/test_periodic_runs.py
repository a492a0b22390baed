"""Runs of repeated words against a search of every period, over random and odd texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridlens.llm import periodic_runs as P


def _runs(words: list, min_length: int = 6, min_exponent: int = 4) -> list[tuple[int, int, int]]:
    """Every run, found by comparing all words at each distance."""
    found = []
    number = {w: i for i, w in enumerate(words)}
    x = np.array([number[w] for w in words])
    for q in range(1, len(words) // min_exponent + 1):
        # Stretches in which each word equals the one q before it.
        edge = np.flatnonzero(np.diff(np.concatenate([[0], x[q:] == x[:-q], [0]])))
        for start, end in zip(edge[::2].tolist(), edge[1::2].tolist()):
            run = words[start:end + q]
            if len(run) >= max(min_length, min_exponent * q) and not any(run[d:] == run[:-d] for d in range(1, q)):
                found.append((start, len(run), q))
    return sorted(found)


def _longest_lyndon(s: list[int]) -> list[int]:
    return [max(j - i for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j)))
            for i in range(len(s))]


def test_lyndon_arrays_and_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(400):
        texts = [[rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(14))] for _ in range(3)]
        texts = [t + (t[:rng.randint(1, 5)] * 9)[:rng.randrange(30)] for t in texts]
        symbols = np.array([x for t in texts for x in [*t, -1]])
        size, _ = P.lyndon_groups(symbols)
        assert size.tolist() == [x for t in texts for x in [*_longest_lyndon(t), 0]]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        assert P.runs_of(symbols) == [(b + i, n, q) for b, t in zip(begins, texts) for i, n, q in _runs(t)]


def test_texts_lose_the_repeats_of_their_runs(spark, odd_texts):
    rng = random.Random(5)
    made = [" ".join(rng.choice("ab") for _ in range(60)), "x " * 5, "x " * 6, "\tla  la\nla la la la end ",
            " ".join(f"w{i % 700}" for i in range(4000)), "é è " * 9 + "É"]
    texts = [*odd_texts, *made, made[0]]
    docs = spark.createDataFrame([(None if i == 3 else i % 17, t, [i]) for i, t in enumerate(texts)],
                                 "doc_id int, text string, runs array<int>")
    got = sorted((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                 for r in P.periodic_runs(docs).collect())
    want = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        gone = {k for start, n, q in runs for k in range(start + q, start + n)}
        want.append(((None if i == 3 else i % 17) or -1, len(words), runs,
                     " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(want)


def test_digest_names_the_run_of_most_periods(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c b c b"), (2, None)], "doc_id long, text string")
    one, none = P.run_digest(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 6, 13, 2, 6500)
    assert none[1:6] == (0, None, None, None, None) and none.runs_sha256 == none.collapsed_sha256
    assert P.run_digest(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        P.periodic_runs(docs, min_exponent=2)
