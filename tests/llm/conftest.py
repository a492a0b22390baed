"""A local session for the corpus operators, and rows made up for their tests."""

from __future__ import annotations

import tempfile

import pytest

from gridlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("corpus-tests", master="local[8]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="gridlens-corpus-"),
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture()
def odd_texts() -> list[str | None]:
    """Nulls, empty and blank texts, repeated rows, one word, accents, and a long text."""
    line = "The same long line stands in five documents or more, it seems."
    return [None, "", " \n\t", "word", "word", "é ÉÉ Ñ x", *[f"own {i}\n{line}\n{line.upper()} " for i in range(6)],
            " ".join(f"w{i % 997}" for i in range(30_000)), "a\n\na\nb #*$ | <x>\na"]
