"""Languages of made-up texts that the model has not seen, and texts that have none."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridlens.llm import language_id as L

# Syllables of three invented languages.
SYLLABLES = {"aa": "ka lo mi tu re", "bb": "schn orf gli urt", "cc": "éa ñu çi ôr té"}


def _texts(n: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(lang, " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
                            for _ in range(rng.randint(3, 60)))) for lang in rng.choices(list(SYLLABLES), k=n)]


def test_unseen_texts_get_their_language(spark):
    seen = spark.createDataFrame([(i, *x) for i, x in enumerate(_texts(400, 1))], "doc_id long, lang string, text string")
    model = L.train(seen)
    assert model.languages == sorted(SYLLABLES)
    new = _texts(200, 2)
    docs = spark.createDataFrame([(i, t, "aa", 0.5) for i, (_, t) in enumerate(new)],
                                 "doc_id long, text string, language string, probability double")
    got = L.predict(docs, model).collect()
    assert sum(r.language == new[r.doc_id][0] for r in got) >= 195
    assert all(0 <= r.probability <= 1 for r in got)
    # The result does not depend on how rows are spread.
    assert L.train(seen.repartition(7)).weights.tolist() == model.weights.tolist()


def test_odd_texts(spark, odd_texts):
    seen = spark.createDataFrame([(i, *x) for i, x in enumerate(_texts(60, 4))] + [(None, None, "ka"), (9, "aa", None)],
                                 "doc_id long, lang string, text string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*odd_texts, "12 + 3 = 15!", "б"])], "doc_id int, text string")
    letters = {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).collect()}
    got = L.predict(docs, L.train(seen)).collect()
    assert len(got) == docs.count()
    assert {r.doc_id for r in got if r.language != "und"} == letters
    assert all(r.rejected and r.probability == 0 for r in got if r.language == "und")
    # Without labelled texts, or without texts, nothing fails.
    assert {r.language for r in L.predict(docs, L.train(seen.limit(0))).collect()} == {"und"}
    assert L.predict(docs.limit(0), L.train(seen)).collect() == []


def test_sample_is_bounded(spark):
    seen = spark.createDataFrame([(i, *x) for i, x in enumerate(_texts(500, 6))], "doc_id long, lang string, text string")
    kept = []
    original, L.fit = L.fit, lambda sample: kept.append(len(sample))
    try:
        L.train(seen, sample_rows=50)
    finally:
        L.fit = original
    assert 20 <= kept[0] <= 100
