"""Each stage of the corpus pipeline keeps what it should, with and without document ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as C


def words(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture()
def data_dir(spark, tmp_path):
    spark.createDataFrame([(1, words("item", 20))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def docs_of(spark, texts, ids):
    rows = [(i if ids else None, text, "kept as it is", "h") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string, source string")


@pytest.mark.parametrize("ids", [True, False])
def test_stages_drop_the_same_texts_without_ids(spark, data_dir, ids):
    line = "This made-up line of over forty characters stands in all documents."
    good, copied = words(1), words(2)
    stages = dict(C.STAGES)

    def left(name, texts):
        docs = docs_of(spark, texts, ids)
        done = stages[name](spark, docs, data_dir)
        assert done.columns == docs.columns
        rows = done.collect()
        assert {r.n_lines for r in rows} == {"kept as it is"} and all((r.doc_id is not None) == ids for r in rows)
        return sorted(r.text for r in rows)

    assert left("quality rules", [good, "short", "", None]) == [good]
    assert left("near duplicates", [good, good, copied, copied + " more"]) in (
        sorted([good, copied]), sorted([good, copied + " more"]))
    assert left("benchmark decontamination", [good, copied + " " + words("item", 20)]) == [good]
    texts = left("line dedup", [f"{words(i)}\n{line}" for i in range(6)])
    assert sum(line in text for text in texts) == 1
