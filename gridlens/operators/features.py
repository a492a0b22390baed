"""Bid feature preparation: typed loading, vectors, splits and indexes.

The bid extract holds an id, the outcome label, 52 numeric features (from
``proposal_category`` to ``no_comp`` in file order) and descriptive text
columns. Feature lists are taken from the schema, so a wider or narrower
extract works the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIRST_FEATURE = "proposal_category"
LAST_FEATURE = "no_comp"
ID_COLUMN = "bids_id"
LABEL_COLUMN = "proposal_result"
TEXT_COLUMNS = ["geo", "sub_geo", "solution_category", "initiation_date", "announced_date"]
CATEGORY_COLUMNS = ["geo", "sub_geo", "solution_category"]
POSITIVE_LABEL = "Win"
NEGATIVE_LABEL = "Loss"


def feature_columns(df: DataFrame, first: str = FIRST_FEATURE, last: str = LAST_FEATURE) -> list[str]:
    """The numeric feature columns of a bid table, in file order."""
    cols = df.columns
    return cols[cols.index(first): cols.index(last) + 1]


def as_double(df: DataFrame, name: str) -> Column:
    """A column as double: numbers are cast, text must read as a number."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.trim(F.col(name)).try_cast("double")
    return F.col(name).cast("double")


def read_features(bids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the fixed schema: features as doubles, other columns as text.

    Returns ``(features, quarantine)``; a row whose feature is missing or not
    numeric goes to the quarantine with its raw values.
    """
    feats = feature_columns(bids)
    typed = bids.select(
        F.col(ID_COLUMN).cast("string").alias(ID_COLUMN),
        F.col(LABEL_COLUMN).cast("string").alias(LABEL_COLUMN),
        *[as_double(bids, c).alias(c) for c in feats],
        *[F.col(c).cast("string").alias(c) for c in TEXT_COLUMNS],
        *[F.col(c).alias(f"_raw_{c}") for c in feats])
    bad = F.lit(False)
    for c in feats:
        bad = bad | F.col(c).isNull()
    good = typed.where(~bad).select(ID_COLUMN, LABEL_COLUMN, *feats, *TEXT_COLUMNS)
    quarantine = typed.where(bad).select(
        ID_COLUMN, LABEL_COLUMN, *[F.col(f"_raw_{c}").cast("string").alias(c) for c in feats],
        *TEXT_COLUMNS)
    return good, quarantine


def binary_label(result: Column) -> Column:
    """1 for 'Win', 0 for 'Loss' (trimmed, any case), otherwise null."""
    norm = F.lower(F.trim(result))
    return F.when(norm == "win", 1).when(norm == "loss", 0)


def labeled_vectors(bids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bids_id, label int, features array<double>)`` and the quarantine of other labels."""
    feats = feature_columns(bids)
    staged = bids.withColumn("_label", binary_label(F.col(LABEL_COLUMN)))
    good = staged.where(F.col("_label").isNotNull()).select(
        ID_COLUMN, F.col("_label").cast("int").alias("label"),
        F.array(*[as_double(bids, c) for c in feats]).alias("features"))
    quarantine = staged.where(F.col("_label").isNull()).drop("_label")
    return good, quarantine


def check_feature_set(bids: DataFrame, columns: list[str]) -> str | None:
    """Why a feature set cannot be used on ``bids``, or None when it can."""
    fields = {f.name: f.dataType for f in bids.schema.fields}
    missing = [c for c in columns if c not in fields]
    if missing:
        return f"unknown columns: {', '.join(missing)}"
    text = [c for c in columns if not isinstance(fields[c], T.NumericType)]
    if text:
        return f"non-numeric columns: {', '.join(text)}"
    if not columns:
        return "empty feature set"
    return None


def keyed_vectors(bids: DataFrame, specs: list[tuple[int, list[str]]]) -> tuple[DataFrame, dict[int, str]]:
    """Each bid as ``(spec_id, bids_id, features)`` for every usable feature set.

    One scan of ``bids`` serves all sets: each row carries one struct per set
    and is exploded. Sets naming unknown or non-numeric columns are rejected
    and returned in the error map instead of producing rows.
    """
    errors: dict[int, str] = {}
    entries = []
    for spec_id, cols in specs:
        problem = check_feature_set(bids, cols)
        if problem:
            errors[spec_id] = problem
            continue
        entries.append(F.struct(F.lit(spec_id).cast("int").alias("spec_id"),
                                F.array(*[F.col(c).cast("double") for c in cols]).alias("features")))
    if not entries:
        empty = bids.sparkSession.createDataFrame(
            [], "spec_id int, bids_id string, features array<double>")
        return empty, errors
    out = bids.select(ID_COLUMN, F.explode(F.array(*entries)).alias("_s")).select(
        "_s.spec_id", ID_COLUMN, "_s.features")
    return out, errors


def hash_split(key: Column, seed: int = 12345, train_share: float = 0.8) -> Column:
    """'train' or 'test' from a hash of the key and a seed.

    The side of a key depends only on the key and the seed, so copies of a row
    land together and adding or removing other rows moves nothing.
    """
    slot = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(10_000))
    return F.when(slot < int(round(train_share * 10_000)), "train").otherwise("test")


def split_ids(bids: DataFrame, seed: int = 12345, train_share: float = 0.8) -> DataFrame:
    """One row per distinct id with its split."""
    return bids.select(ID_COLUMN).distinct().withColumn(
        "split", hash_split(F.col(ID_COLUMN), seed, train_share))


def frequency_index(df: DataFrame, column: str, name: str = "label",
                    index_name: str = "label_index") -> DataFrame:
    """Number the non-null values of ``column`` by count, most frequent first.

    Equal counts are ordered by value (code-point order). The counts are
    aggregated before the small ranking window, so only distinct values move.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias(name)) \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col(name).asc())
    return counts.select(name, (F.row_number().over(w) - 1).cast("int").alias(index_name), "n")


def category_index(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Per column, number each non-null value by count, most frequent first."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_p")).select("_p.column_name", "_p.value")
    counts = pairs.where(F.col("value").isNotNull()).groupBy("column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("value_index"), "n")


def label_correlations(bids: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Pearson correlation of each feature with winning, bucketed by sign and size.

    One aggregation computes every correlation; the wide row is then unpivoted.
    """
    feats = feature_columns(bids)
    y = F.when(F.col(LABEL_COLUMN) == POSITIVE_LABEL, 1.0).when(F.col(LABEL_COLUMN) == NEGATIVE_LABEL, 0.0)
    scoped = bids.where(y.isNotNull()).select(y.alias("_y"), *[F.col(c).cast("double") for c in feats])
    wide = scoped.agg(*[F.corr(F.col(c), F.col("_y")).alias(c) for c in feats])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("feature"), F.col(c).alias("r"))
        for i, c in enumerate(feats)])).alias("_s")).select("_s.*")
    r = F.when(F.isnan("r"), None).otherwise(F.col("r"))
    return long.withColumn("r", r).withColumn(
        "bucket", F.when(F.col("r") >= threshold, "positive")
        .when(F.col("r") <= -threshold, "negative").otherwise("minimal")) \
        .orderBy("_pos").drop("_pos")
