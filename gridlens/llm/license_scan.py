"""License detection by ordered signature rules, in DataFrame expressions only.

A text is reduced to its lower-case words. Signatures are regular expressions over those words, one
for each way of stating each license; a signature is only tried where its license's keyword
occurs. Where detections overlap, one that lies inside another of at least its priority is
suppressed, so "GNU Lesser General Public License" is not also reported as a mention of the GPL.
"""

from __future__ import annotations

import json
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.sources.tables import read_table

#: label, keyword, and the license's names as a pattern over lower-case words; each of the names holds the keyword
LICENSES = [
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("afl", "academic", r"academic free license"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("apsl", "apple", r"apple public source license"),
    ("artistic", "artistic", r"(?:perl )?artistic license"),
    ("beerware", "beer", r"beer ?ware license"),
    ("blueoak", "oak", r"blue oak model license"),
    ("bsd", "bsd", r"(?:(?:new|simplified|modified|revised|original|2 clause|3 clause|4 clause) )?bsd(?: 2 clause| 3 clause)?(?: style)? license"),
    ("bsl", "boost", r"boost software license"),
    ("busl", "business", r"business source license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0", "commons zero", r"creative commons zero(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?! (?:nc|sa|nd|non|share|no))"),
    ("cc-by", "commons attribution", r"creative commons attribution(?! (?:nc|sa|nd|non|share|no))"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?! (?:sa|nd))"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa"),
    ("cc-by-nd", "cc by nd", r"cc by nd"),
    ("cc-by-sa", "cc by sa", r"cc by sa"),
    ("cddl", "common development", r"common development and distribution license"),
    ("cecill", "cecill", r"cecill(?: [abc])?(?: free software)?(?: license)?"),
    ("cpl", "common public", r"common public license"),
    ("ecl", "educational", r"educational community license"),
    ("epl", "eclipse", r"eclipse public license"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("fdl", "documentation", r"(?:gnu )?free documentation license"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("isc", "isc", r"isc license"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public license"),
    ("lppl", "latex", r"latex project public license"),
    ("mit", "mit", r"(?:mit|mit x11)(?: style)? license"),
    ("mit", "expat", r"expat(?: style)? license"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl", "open database", r"open database license"),
    ("ofl", "open font", r"(?:sil )?open font license"),
    ("openssl", "openssl", r"openssl license"),
    ("osl", "open software", r"open software license"),
    ("php", "php", r"php license"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("psf", "python", r"python software foundation license"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl", "universal permissive", r"universal permissive license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("zpl", "zope", r"zope public license"),
]
#: priority, and a way of stating a license; {} stands for its name
STATEMENTS = [
    (3, r"(?:is|are|was|were)? ?(?:re)?licen[cs]ed under (?:the )?(?:terms of )?(?:the )?{}"),
    (3, r"(?:released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{}"),
    (3, r"spdx license identifier {}"),
    (3, r"subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{}"),
    (2, r"under (?:the )?{}"),
    (2, r"{} version(?: [0-9]++)++"),  # possessive, or long rows of numbers exhaust the stack
    (1, r"{}"),
]
#: whole sentences of license texts, over lower-case words
SENTENCES = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("zlib", "as is without", r"this software is provided as is without any express or implied warranty"),
    ("unlicense", "public domain", r"free and unencumbered software released into the public domain"),
]
#: phrases whose plain occurrence is always reported, with their labels
PHRASES = {"apache license": "apache", "general public license": "gpl", "mit license": "mit"}
#: a text without any of these holds no signature; single words, as any space or sign may part two
HINTS = ["licen", "cc0", "cecill", "wtfpl", "0bsd", "clause", "commons", "hereby", "permission", "redistribution", "warranty", "unencumbered"]

# All ASCII but digits and letters parts words. Listed one by one, the characters become a bit set in
# Java's patterns, which is several times faster than ranges.
_PARTING = "".join(f"\\x{c:02x}" for c in range(128) if not chr(c).isalnum())
WORD = f"[^{_PARTING}]++"
NOT_WORD = f"[{_PARTING}]++"
#: "cc by" in the text as it is; "cc" alone is part of many words
CC_BY = f"cc{NOT_WORD}by"


def signatures() -> list[tuple[str, str, int, str]]:
    """Label, keyword, priority and pattern of every signature; whole words only."""
    stated = [(label, key, priority, form.replace("{}", name))
              for label, key, name in LICENSES for priority, form in STATEMENTS]
    return [(label, key, priority, f"(?<= )(?:{pattern.lstrip()})(?= )")
            for label, key, priority, pattern in stated + [(a, b, 3, c) for a, b, c in SENTENCES]]


def _detections(words: Column) -> Column:
    """Start, end, priority and label of every signature match in a space-separated word text."""
    rules = F.from_json(F.lit(json.dumps([dict(zip(("label", "key", "priority", "pattern"), s)) for s in signatures()])),
                        "array<struct<label:string,key:string,priority:int,pattern:string>>")

    def places(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule.pattern, F.lit(0))
        between = F.split(words, rule.pattern, -1)

        def place(k: Column) -> Column:
            start = (F.length(F.array_join(F.slice(between, 1, k), ""))
                     + F.length(F.array_join(F.slice(found, 1, k - 1), "")))
            return F.struct(start.alias("start"), (-start - F.length(F.get(found, k - 1))).alias("minus_end"),
                            (-rule.priority).alias("minus_priority"), rule.label.alias("label"))

        return F.transform(F.sequence(F.lit(1), F.size(found)), place)

    tried = F.filter(rules, lambda r: F.contains(words, r.key) & F.regexp_like(words, r.pattern))
    return F.array_sort(F.flatten(F.transform(tried, places)))


def _resolved(detections: Column) -> Column:
    """Labels and best priority of the detections that lie in no other of at least their priority.

    In order of start, longer ones first, a detection lies in an earlier one if it ends no later
    than the furthest end so far; that end is kept for each priority.
    """
    start = F.struct(*[F.lit(0).alias(f"end{p}") for p in (1, 2, 3)], F.lit(0).alias("best"),
                     F.array().cast("array<string>").alias("labels"))

    def step(state: Column, d: Column) -> Column:
        priority, end = -d.minus_priority, -d.minus_end
        reach = F.when(priority == 3, state.end3).when(priority == 2, F.greatest(state.end3, state.end2)).otherwise(
            F.greatest(state.end3, state.end2, state.end1))
        stays = end > reach
        return F.struct(
            *[F.when(priority == p, F.greatest(state[f"end{p}"], end)).otherwise(state[f"end{p}"]).alias(f"end{p}")
              for p in (1, 2, 3)],
            F.when(stays, F.greatest(state.best, priority)).otherwise(state.best).alias("best"),
            F.when(stays, F.array_union(state.labels, F.array(d.label))).otherwise(state.labels).alias("labels"))

    return F.aggregate(detections, start, step)


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row with what its whole text says about licenses.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the plain phrases,
    ``labels`` adds the signatures' findings, and ``score`` is the strongest statement's priority as
    a share of the highest. Null or empty texts have no words and no labels; each repeated row is
    scanned; other columns of ``docs`` are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # As an array's element the lower-case text is computed once for all hints.
    hinted = F.exists(F.array(F.lower(whole)), lambda t: reduce(
        lambda a, b: a | b, [*(F.contains(t, F.lit(h)) for h in HINTS), F.contains(t, F.lit("cc")) & F.regexp_like(t, F.lit(CC_BY))]))
    only_words = F.concat(F.lit(" "), F.regexp_replace(
        F.translate(whole, string.ascii_uppercase, string.ascii_lowercase), NOT_WORD, " "), F.lit(" "))
    any_phrase = "(?<= )(?:" + "|".join(PHRASES) + ")(?= )"
    # Texts without a hint keep a null here, and null is what every later step gives for them.
    words = F.regexp_replace(F.when(hinted, only_words), "  +", " ")

    def word_at(pattern: str) -> Column:
        before = F.regexp_extract("_words", f"(?s)^({pattern}){any_phrase}", 1)
        spaces = F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))
        return F.when(F.col("n_base") > 0, (spaces - 1).cast("long"))

    base = F.array_compact(F.array(*[F.when(F.contains("_words", F.lit(f" {phrase} ")), F.lit(label))
                                     for phrase, label in sorted(PHRASES.items(), key=lambda x: x[1])]))
    # Generators of one row keep the words and the detections from being computed again for each use.
    return (docs.select(*keep, F.regexp_count(whole, F.lit(WORD)).cast("long").alias("n_words"),
                        F.explode(F.array(words)).alias("_words"))
            .withColumn("n_base", F.coalesce(F.regexp_count("_words", F.lit(any_phrase)), F.lit(0)).cast("long"))
            .withColumn("_found", F.explode(F.array(
                F.when(F.col("_words").isNotNull(), _resolved(_detections(F.col("_words")))))))
            .withColumn("_base", F.coalesce(base, F.array().cast("array<string>")))
            .select(*keep, "n_words", "n_base", word_at(".*?").alias("first_word"), word_at(".*").alias("last_word"),
                    F.array_join("_base", ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("_base", F.coalesce(
                        F.col("_found.labels"), F.array().cast("array<string>")))), ",").alias("labels"),
                    F.coalesce(F.col("_found.best") / 3, F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses stated in every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
