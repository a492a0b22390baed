"""Corpus operators against plain brute-force versions, on small rows with odd cases."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import (decontamination, jaccard_join, language_model, license_scan, line_dedup, packing, passages,
                          personal_data, quality_rules, warc)
from gridlens.llm.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, source string, kept string"


def docs_of(spark, texts):
    """Documents with a column that operators also use as a name."""
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else f"h{i % 2}", "x") for i, t in enumerate(texts)], DOCS)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_quality_measures(spark, odd_texts):
    found = {r.doc_id: r for r in quality_rules.judge(docs_of(spark, odd_texts)).collect()}
    for i, text in enumerate(odd_texts):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert found[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_lines_of_five_documents_stay_in_the_newest(spark, odd_texts):
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs_of(spark, odd_texts)).collect()}
    for i in range(6, 11):
        assert found[i].text == f"own {i - 6}" and found[i].n_dropped == 2
    assert found[11].text == odd_texts[11] and found[0].text is None and found[0].n_lines == 1


@pytest.mark.parametrize("leaf, pivots", [(jaccard_join.LEAF_POINTS, jaccard_join.FIRST_PIVOTS), (1, 1)])
def test_near_duplicate_groups_equal_brute_force(spark, odd_texts, monkeypatch, leaf, pivots):
    monkeypatch.setattr(jaccard_join, "LEAF_POINTS", leaf)
    monkeypatch.setattr(jaccard_join, "FIRST_PIVOTS", pivots)
    rng = random.Random(5)
    texts = list(odd_texts)
    for _ in range(12):
        base = [f"t{rng.randrange(400)}" for _ in range(rng.randint(20, 90))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            texts.append(" ".join(copy))
    passage = [f"p{k}" for k in range(60)]
    for i in range(24):  # a common passage and some words of their own: only the shortest ones link
        texts.append(" ".join(passage + [f"own{i}-{k}" for k in range(i)]))
    sets = []
    for text in texts:
        w = WORD.findall(lower(text))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in jaccard_join.near_duplicate_groups(docs_of(spark, texts)).collect()}
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [
        (len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_read_only_the_texts_of_compared_sets(spark, monkeypatch):
    kept = []

    def stored(df, name):
        table = keep(df, name)
        kept.append(table.count() if "text" in table.columns else 0)
        return table

    keep = jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", stored)
    monkeypatch.setattr(jaccard_join, "SCREEN_BITS", 6)  # as full as with a very large corpus
    texts = [" ".join(f"w{i}-{k}" for k in range(40)) for i in range(200)]
    groups = jaccard_join.near_duplicate_groups(docs_of(spark, [*texts, texts[7] + " more"]))
    assert [tuple(r) for r in groups.where("doc_id != component_id").select("doc_id", "component_id").collect()] == [(200, 7)]
    assert max(kept) == 2


def test_near_duplicates_compare_few_texts_and_regions(spark, monkeypatch):
    rows = {}

    def stored(df, name):
        table = keep(df, name)
        rows.setdefault(name, []).append(table.count())
        return table

    keep = jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", stored)
    # Neighbours share a passage but far too little to link; the last text is a near copy of the first.
    texts = [" ".join([f"p{i // 2}-{k}" for k in range(40)] + [f"w{i}-{k}" for k in range(60)]) for i in range(40)]
    groups = jaccard_join.near_duplicate_groups(docs_of(spark, [*texts, texts[0] + " more"]))
    assert [tuple(r) for r in groups.where("doc_id != component_id").select("doc_id", "component_id").collect()] == [(40, 0)]
    assert sum(rows["pairs"]) > 2 and max(rows["pair-texts"]) == 2
    assert max(rows["mixed-regions"]) <= 2 * 21 + 3


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(3)
    for n, m, common in [(0, 5, 0), (1, 1, 1), (40, 300, 30), (300, 310, 280), (5000, 5000, 100)]:
        keys = rng.integers(0, 1 << 63, n + m - common).astype(np.uint64)
        least = jaccard_join._least_difference(*map(jaccard_join._sketch, (keys[:n], keys[n - common:])))
        assert 0.3 * (n + m - 2 * common) - 2 <= least <= n + m - 2 * common if n > 40 else least <= n + m - 2 * common


def test_word_model_scores(spark, odd_texts):
    found = {r.doc_id: r for r in language_model.score_texts(docs_of(spark, odd_texts), F.col("doc_id") % 3 == 0).collect()}
    tokens = [WORD.findall(lower(t)) + [None] for t in odd_texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].score <= 0


def backoff_scores(tokens, held_out):
    """Scores with exact counts of all word pairs; a text's start is a state too."""
    train = [t for t, held in zip(tokens, held_out) if not held]
    counts = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<start>", *t], t))
    seen = counts + Counter({"<start>": len(train)})
    followers = Counter(state for state, _ in pairs)
    total = sum(counts.values()) + len(counts) + 1

    def step(state, word):
        root = (counts[word] + 1) / total
        if not seen[state]:
            return root
        return (max(pairs[state, word] - 0.75, 0) + 0.75 * followers[state] * root) / seen[state]

    return [sum(math.log10(step(*p)) for p in zip(["<start>", *t], t)) for t in tokens]


@pytest.mark.parametrize("parts", [1, 9])
def test_pair_scores_do_not_depend_on_partitions(spark, odd_texts, parts):
    texts = odd_texts + [f"one pair in each text {i}" for i in range(9)]
    docs = docs_of(spark, texts).repartition(parts, "doc_id")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    tokens = [WORD.findall(lower(t)) + [None] for t in texts]
    for i, score in enumerate(backoff_scores(tokens, [i % 3 == 0 for i in range(len(texts))])):
        assert math.isclose(found[i], score, rel_tol=1e-9)


def test_every_pair_of_a_large_corpus_counts(spark):
    rng = random.Random(11)
    texts = [" ".join(f"w{rng.randrange(4000)}" for _ in range(20_000)) for _ in range(70)]
    found = {r.doc_id: r.score for r in language_model.score_texts(docs_of(spark, texts), F.lit(False)).collect()}
    scores = backoff_scores([t.split(" ") + [None] for t in texts], [False] * len(texts))
    assert all(math.isclose(found[i], score, rel_tol=1e-9) for i, score in enumerate(scores))


def test_word_model_keeps_blocks_compressed(spark, monkeypatch):
    tables = {}
    monkeypatch.setattr(language_model, "stored", lambda df, name, **how: tables.setdefault(name, stored(df, name, **how)))
    texts = [" ".join(f"w{i % 50}" for i in range(200_000))] * 3
    assert language_model.score_texts(docs_of(spark, texts), F.lit(False)).count() == 3
    # In memory, 600,003 tokens would take over 2 MB as plain numbers, and their pairs' counts 8 bytes each.
    assert tables["token-blocks"].agg(F.sum(F.length("codes"))).first()[0] < 100_000
    assert dict(tables["pair-counts"].dtypes)["times"] == dict(tables["known-words"].dtypes)["c"] == "binary"
    for values in [[], [0], [-1, 1 << 40, 7]]:
        assert language_model.unpacked(language_model.packed(np.array(values, np.int64))).tolist() == values


def test_archives_round_trip(spark, tmp_path):
    # Payloads that look like records, made up for the test.
    pages = [None, "", "a", "a", "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n", "WARC/1.1\r\n" * 30, "é"]
    rows = [(i, f"http://x/{i}", p) for i, p in enumerate(pages)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2), path)
    found = {}
    for r in warc.read_archives(spark, path).collect():
        found[int(re.search(r"urn:page:(\d+)", r.header)[1])] = ("revisit" if "Type: revisit" in r.header else "response", bytes(r.payload).decode())
    assert found == {0: ("revisit", ""), 2: ("revisit", ""), **{i: ("response", p) for i, p in enumerate(pages) if i in (1, 3, 4, 5, 6)}}


def test_packing_places_every_token_once(spark, odd_texts):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    odd_texts = [*odd_texts, "ends in blanks  ", " \u00a0x", " ", "a  <|endoftext|> b <|endoftext|>", " <|endoftext|>", "x \n <b> < c"]
    found = packing.pack_documents(docs_of(spark, odd_texts), tokenizer).toPandas().sort_values(["sequence_id", "offset"])
    for _, sequence in found.groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= packing.CAPACITY
    for doc_id, pieces in found.sort_values("piece").groupby("doc_id"):
        ids = [i for piece in pieces.ids for i in piece]
        assert ids == plain.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids + [0]


def test_benchmark_copies_with_edits(spark):
    item = " ".join(f"item{i}" for i in range(30))
    changed = item.replace("item9", "other").upper().replace(" ", "\n")
    texts = [f"before {item} after", f"x {changed}", item[:60], None, ""]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    found = decontamination.find_items(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(0, 7, 0), (1, 7, 1)}


def test_short_benchmark_items_must_occur_unchanged(spark):
    items = spark.createDataFrame([(1, "Which river is the longest?"), (2, "one two three four"), (3, "is the")], "item_id long, text string")
    docs = docs_of(spark, ["asked: which  river\nis the longest? ok", "which river was the longest?", "one two three four", None, ""])
    assert sorted((r.doc_id, r.item_id, r.edits) for r in decontamination.find_items(docs, items).collect()) == [(0, 1, 0), (2, 2, 0)]


def test_passages_with_a_changed_word(spark):
    rng = random.Random(3)
    own = [[f"d{d}w{rng.randrange(10**6)}" for _ in range(200)] for d in range(3)]
    passage = [f"p{i}" for i in range(80)]
    changed = passage[:40] + ["new"] + passage[41:]
    texts = [" ".join(own[0] + passage), " ".join(own[1][:50] + changed + own[1][50:]), " ".join(own[2]), None]
    found = passages.repeated_passages(docs_of(spark, texts)).collect()
    assert [(r.doc_id, r.source_id, r.first_word, r.end_word) for r in found] == [(1, 0, 50, 130)]


@pytest.mark.parametrize("size, edits", [(60, 1), (60, 2), (60, 6), (100, 8), (100, 16)])
def test_passages_with_spread_out_changes(spark, size, edits):
    rng = random.Random(size + edits)
    texts = []
    for k in range(100):
        passage = [f"p{k}-{i}" for i in range(size)]
        changed = list(passage)
        for i in rng.sample(range(2, size - 2), edits):
            changed[i] = "new"
        for words in (passage, changed):
            own = [f"d{len(texts)}w{i}" for i in range(60)]
            texts.append(" ".join(own[:30] + words + own[30:]))
    found = {(r.doc_id, r.source_id) for r in passages.repeated_passages(docs_of(spark, texts)).collect()}
    assert found <= {(i + 1, i) for i in range(0, 200, 2)} and len(found) >= 98


def test_passages_whose_parts_stand_in_earlier_documents(spark):
    passage = [f"p{i}" for i in range(60)]
    texts = [" ".join([f"a{k}-{i}" for i in range(40)] + passage[k: k + 20] + [f"b{k}-{i}" for i in range(40)]) for k in range(0, 41, 5)]
    n = len(texts)
    texts += [" ".join([f"c{k}-{i}" for i in range(40)] + passage) for k in range(2)]
    found = passages.repeated_passages(docs_of(spark, texts)).collect()
    assert [(r.doc_id, r.source_id, r.first_word, r.end_word) for r in found] == [(n + 1, n, 40, 100)]


def test_personal_data_and_its_repeats():
    # Made-up numbers and addresses.
    text = "Call +1 (555) 123-4567. Later (555) 123-4567, or a.b@mail.example.com from 10.0.0.255, version 2.0"
    strict = personal_data.strict_spans(text)
    assert [k for _, _, k in strict] == ["phone", "email", "ip"]
    model = personal_data.fit_weights([text] * 50)
    assert [text[a:b] for a, b, _ in personal_data.added_spans(text, strict, model)] == ["(555) 123-4567"]


def test_secrets_have_no_pattern_of_their_own():
    # Made-up tokens and numbers.
    model = personal_data.fit_weights([])
    token, other = "04dbebab91ab85687d33eeaaf9ac699e1188f962", "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    text = f'set token = "{token}" here. Fixed in commit {other}. After many other words {token} stands alone. Phone 555-010-7788'
    found = [(text[a:b], kind) for a, b, kind in personal_data.added_spans(text, [], model)]
    assert found == [(token, "secret"), (token, "secret"), ("555-010-7788", "phone")]
    for clean in (f"see {token} there", "In 2016 there were 123456789 of 12.5, 1 2 3", "room 555-010-7788"):
        assert personal_data.added_spans(clean, [], model) == []


def test_hosts_decide_about_documents_near_a_limit(spark):
    clean = " ".join(f"word{i}" for i in range(100))
    litter = {n: clean + " #" * n for n in (18, 50)}  # just below and clearly above a fifth of the words
    rows = [(f"good{i}", clean, "good") for i in range(300)] + [(f"bad{i}", "too short", "bad") for i in range(300)]
    rows += [(f"plain{h}.{i}", clean if i % 4 else "too short", f"plain{h}") for i in range(100) for h in range(6)]
    rows += [(f"{host}-{n}", text, host) for host in ("good", "bad", "plain0") for n, text in litter.items()]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, name string, text string, source string")
    kept = {rows[r.doc_id][0] for r in quality_rules.judge(docs).where("kept").collect()}
    assert kept & {name for name, _, _ in rows[-6:]} == {"good-18", "good-50", "plain0-18"}
    assert all(name in kept for name, text, _ in rows if text == clean)


def test_line_counts_leave_columns_of_that_name_alone(spark, odd_texts):
    docs = docs_of(spark, odd_texts).withColumn("n_lines", F.lit("own"))
    done = line_dedup.dedup_lines(docs)
    assert done.columns == [*docs.columns, "_n_lines", "n_dropped"]
    assert {r.n_lines for r in done.collect()} == {"own"}


def test_license_statements(spark):
    texts = ["Under the GNU Lesser General Public License", "MIT\nLicense, mit-license", "Licensed under CC BY-NC 4.0.", None, "mitlicense"]
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs_of(spark, texts)).collect()}
    assert [found[i].labels for i in range(5)] == ["gpl,lgpl", "mit", "cc-by-nc", "", ""]
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 0, 2)


def test_license_with_a_long_row_of_numbers(spark):
    long = docs_of(spark, ["MIT License version" + " 1" * 50_000])
    assert [r.labels for r in license_scan.scan_licenses(long).collect()] == ["mit"]


def test_every_license_name_is_found(spark):
    names = {
        "0bsd": "0BSD|Zero-Clause BSD|BSD Zero Clause", "afl": "Academic Free License", "agpl": "Affero General Public License",
        "apache": "Apache Software License", "apsl": "Apple Public Source License", "artistic": "Artistic License",
        "beerware": "Beerware License|Beer-ware License", "blueoak": "Blue Oak Model License", "bsd": "BSD 3-clause License",
        "bsl": "Boost Software License", "busl": "Business Source License", "cc0": "CC0|Creative Commons Zero",
        "cc-by": "CC-BY|CC  BY 4.0|Creative Commons Attribution 4.0", "cc-by-nc": "CC-BY-NC", "cc-by-nc-nd": "CC BY-NC-ND",
        "cc-by-nc-sa": "CC BY-NC-SA", "cc-by-nd": "CC BY-ND", "cc-by-sa": "CC BY-SA",
        "cddl": "Common Development and Distribution License", "cecill": "CeCILL", "cpl": "Common Public License",
        "ecl": "Educational Community License", "epl": "Eclipse Public License", "eupl": "European Union Public Licence",
        "fdl": "GNU Free Documentation License", "gpl": "GNU General Public License", "isc": "ISC License",
        "lgpl": "Lesser General Public License|Library General Public License", "lppl": "LaTeX Project Public License",
        "mit": "MIT License|Expat License|MIT X11 License", "mpl": "Mozilla Public License", "ms-pl": "Microsoft Public License",
        "ms-rl": "Microsoft Reciprocal License", "ncsa": "NCSA Open Source License", "odbl": "Open Database License",
        "ofl": "SIL Open Font License", "openssl": "OpenSSL License", "osl": "Open Software License", "php": "PHP License",
        "postgresql": "PostgreSQL Licence", "psf": "Python Software Foundation License", "unlicense": "The Unlicense",
        "upl": "Universal Permissive License", "wtfpl": "WTFPL", "zlib": "zlib/libpng License", "zpl": "Zope Public License"}
    assert set(names) == {label for label, _, _ in license_scan.LICENSES}
    cases = [(label, name) for label, all_names in names.items() for name in all_names.split("|")] + [
        ("mit", "Permission is hereby\ngranted, free of charge, to any person obtaining a copy"),
        ("isc", "Permission  to use, copy, modify, and/or distribute this software for any purpose"),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification"),
        ("zlib", "This software is provided 'as-is', without any express or implied warranty."),
        ("unlicense", "free and unencumbered software released into the public\ndomain")]
    cases += [(label, text.replace(" ", "\n")) for label, text in cases]
    found = {r.doc_id: r.labels.split(",") for r in license_scan.scan_licenses(docs_of(spark, [t for _, t in cases])).collect()}
    assert [case for i, case in enumerate(cases) if case[0] not in found[i]] == []


def test_empty_tables(spark):
    none = docs_of(spark, ["x"]).where("false")
    for operator in (quality_rules.judge, line_dedup.dedup_lines, jaccard_join.near_duplicate_groups, passages.repeated_passages,
                     personal_data.find_personal_data, license_scan.scan_licenses):
        assert operator(none).count() == 0
