"""Parsers for line-oriented extracts: positional CSV, LIBSVM, text and pipe files.

Each parser validates with regular expressions evaluated in the JVM and returns
``(rows, quarantine)`` so unreadable lines are kept aside, never silently lost.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Which of the twelve regression features are decimals (1-based); the rest are integers.
REGRESSION_DECIMAL_FEATURES = (1, 10, 12)


def parse_positional(lines: DataFrame, n_features: int = 12,
                     decimal_features=REGRESSION_DECIMAL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Split headerless comma lines into ``label`` and ``features`` (doubles).

    Field 0 is the label (decimal); fields 1..n are features, decimal or
    integer by position; extra fields are ignored. Blank, short or unreadable
    lines go to the quarantine with a reason.
    """
    fields = F.split(F.col("line"), ",", -1)
    staged = lines.withColumn("_f", F.transform(fields, lambda x: F.trim(x)))
    checks = [F.get(F.col("_f"), 0).rlike(DECIMAL_PATTERN)]
    for i in range(1, n_features + 1):
        pattern = DECIMAL_PATTERN if i in decimal_features else INTEGER_PATTERN
        checks.append(F.coalesce(F.get(F.col("_f"), i).rlike(pattern), F.lit(False)))
    readable = F.lit(True)
    for c in checks:
        readable = readable & F.coalesce(c, F.lit(False))
    long_enough = F.size("_f") >= n_features + 1
    reason = (F.when(F.trim(F.col("line")) == "", "blank")
              .when(~long_enough, "short").otherwise("unreadable"))
    staged = staged.withColumn("_ok", long_enough & readable)
    rows = staged.where("_ok").select(
        "line_id", F.get(F.col("_f"), 0).cast("double").alias("label"),
        F.array(*[F.get(F.col("_f"), i).cast("double") for i in range(1, n_features + 1)]).alias("features"))
    quarantine = staged.where(~F.col("_ok")).select("line_id", "line", reason.alias("reason"))
    return rows, quarantine


# One index:value pair. Lines are split first, so a line may hold any number of pairs.
PAIR_PATTERN = r"^[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_libsvm(lines: DataFrame, width_from: str = "train") -> tuple[DataFrame, DataFrame]:
    """Parse LIBSVM lines into label, size, 0-based indices and values.

    Indices must be positive and strictly ascending. ``size`` is the largest
    index among readable ``width_from`` lines; other lines using a larger index
    are quarantined. The width is one number aggregated over the training lines
    and read back as a parameter of the second pass.
    """
    t = F.trim(F.col("line"))
    tokens = F.split(t, " +")
    staged = lines.withColumn("_t", t).withColumn("_tokens", F.explode(F.array(tokens))) \
        .withColumn("_pairs", F.slice("_tokens", F.lit(2), F.size("_tokens"))) \
        .withColumn("_ok", F.coalesce(F.get("_tokens", F.lit(0)).rlike(DECIMAL_PATTERN)
                                      & F.forall("_pairs", lambda p: p.rlike(PAIR_PATTERN)), F.lit(False))) \
        .withColumn("_idx", F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("int"))) \
        .withColumn("_val", F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double")))
    ascending = F.coalesce(F.array_sort(F.array_distinct("_idx")) == F.col("_idx"), F.lit(False))
    positive = F.forall("_idx", lambda i: i.isNotNull() & (i >= 1))
    staged = staged.withColumn("_ok", F.col("_ok") & positive & (ascending | (F.size("_idx") == 0)))
    staged = staged.withColumn("_max", F.coalesce(F.array_max("_idx"), F.lit(0)))
    width = staged.where(F.col("_ok") & (F.col("file") == width_from)) \
        .agg(F.max("_max").alias("size")).first()["size"] or 0
    sized = staged.withColumn("size", F.lit(int(width)))
    fits = F.col("_ok") & ((F.col("file") == width_from) | (F.col("_max") <= F.col("size")))
    rows = sized.where(fits).select(
        "line_id", "file", F.split(F.col("_t"), " +")[0].cast("double").alias("label"), "size",
        F.transform("_idx", lambda i: i - 1).alias("indices"), F.col("_val").alias("values"))
    quarantine = sized.where(~fits).select(
        "line_id", "file", "line",
        F.when(F.col("_ok"), "index beyond training width").otherwise("unreadable").alias("reason"))
    return rows, quarantine


def dense_features(indices: str = "indices", values: str = "values", size: str = "size"):
    """A dense ``array<double>`` from 0-based sparse indices and values."""
    lookup = F.map_from_arrays(F.col(indices), F.col(values))
    return F.transform(F.sequence(F.lit(0), F.col(size) - 1),
                       lambda i: F.coalesce(F.element_at(lookup, i), F.lit(0.0)))


def unicode_lines(lines: DataFrame) -> DataFrame:
    """Lines exactly as stored, with code point and UTF-8 byte counts."""
    return lines.select("file_name", "line_no", "line",
                        F.char_length("line").cast("int").alias("n_chars"),
                        F.octet_length("line").cast("int").alias("n_bytes"))


def parse_delimited(lines: DataFrame, columns: list[str], sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """Fields of delimited files as text columns, found by the header on line 1 of each file.

    Returns ``file_name``, ``line_no``, ``line`` and ``columns``, and the quarantine: blank lines, lines with more or
    fewer fields than their header, and all lines of a file without a line 1 or whose header lacks one of ``columns``.
    Spaces, tabs and carriage returns around fields are dropped. ``reason`` says what is wrong with a line.
    """
    fields = F.transform(F.split("line", re.escape(sep), -1), lambda x: F.btrim(x, F.lit(" \t\r")))
    split = lines.select("file_name", "line_no", "line", fields.alias("_fields"))
    headers = split.where(F.col("line_no") == 1).groupBy("file_name").agg(F.min("_fields").alias("_header"))
    # One header row per file, so a large file adds no rows to that side.
    known = split.join(headers, "file_name", "left")
    whole = F.forall(F.array(*map(F.lit, columns)), lambda c: F.array_contains("_header", c))
    checked = known.withColumn("reason", F.when(~F.coalesce(whole, F.lit(False)), "no usable header")
                               .when(F.btrim("line", F.lit(" \t\r")) == "", "blank line")
                               .when(F.size("_fields") != F.size("_header"), "wrong number of fields"))
    field = lambda c: F.get("_fields", F.array_position("_header", F.lit(c)).cast("int") - 1).alias(c)
    rows = checked.where("reason IS NULL AND line_no != 1").select("file_name", "line_no", "line", *map(field, columns))
    return rows, checked.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")


def type_bids(rows: DataFrame, numbers: list[str], label: str = "result") -> tuple[DataFrame, DataFrame]:
    """Rows of :func:`parse_delimited` with ``numbers`` as doubles and ``label`` as 'Win' or 'Loss'.

    Empty fields are null, but for the label. Lines with another label or a number that is no finite decimal number go
    to the quarantine.
    """
    label_ = F.initcap(label)
    value = lambda c: F.when(F.col(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), F.col(c).try_cast("double"))
    bad = reduce(lambda x, c: x | ((F.col(c) != "") & ~F.coalesce(F.abs(value(c)) < float("inf"), F.lit(False))),
                 numbers, F.lit(False))
    checked = rows.withColumn("reason", F.when(~label_.isin("Win", "Loss"), f"unknown {label}")
                              .when(bad, "unreadable number"))
    typed = {c: value(c) for c in numbers} | {label: label_}
    text = lambda c: typed.get(c, F.when(F.col(c) != "", F.col(c)) if c not in ("file_name", "line_no") else F.col(c))
    return (checked.where("reason IS NULL").select(*[text(c).alias(c) for c in rows.columns if c != "line"]),
            checked.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason"))
