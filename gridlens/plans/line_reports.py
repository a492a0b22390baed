"""Named reports over line-oriented extracts: regression lines, LIBSVM lines, text files."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import lines as L
from gridlens.session import scratch_path
from gridlens.sources.tables import read_table

PIPE_BID_COLUMNS = ["bid_ref", "result", "category", "confidence", "tcv", "profit_pct", "geo", "prep_days"]
PIPE_BID_NUMBERS = ["category", "confidence", "tcv", "profit_pct", "prep_days"]


def regression_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable regression lines as a label and twelve numeric features."""
    return L.parse_positional(read_table(spark, data_dir, "regression_lines"))[0]


def libsvm_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable LIBSVM lines as label, training width, 0-based indices and values."""
    return L.parse_libsvm(read_table(spark, data_dir, "svm_lines"))[0]


def unicode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text file lines exactly as stored, with code point and byte counts."""
    return L.unicode_lines(read_table(spark, data_dir, "text_lines"))


def pipe_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipe-delimited bid extract lines split into their header's columns, as text."""
    return L.parse_delimited(read_table(spark, data_dir, "pipe_lines"), PIPE_BID_COLUMNS)[0].drop("line")


def convert_pipe_bids(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write typed bids as JSON, those with all numbers as labelled feature records, and the lines that are neither.

    Feature records are LIBSVM files: 1 for a win or 0 for a loss, then the numbers in the order of
    ``PIPE_BID_NUMBERS``. All three replace the output of the previous run. Returns the bids.
    """
    split, unsplit = L.parse_delimited(read_table(spark, data_dir, "pipe_lines"), PIPE_BID_COLUMNS)
    bids, untyped = L.type_bids(split, PIPE_BID_NUMBERS)
    bids.write.mode("overwrite").json(f"{out_dir}/bids")
    records = bids.dropna(subset=PIPE_BID_NUMBERS).select(
        (F.col("result") == "Win").cast("double").alias("label"), array_to_vector(F.array(*PIPE_BID_NUMBERS)).alias("features"))
    records.write.mode("overwrite").format("libsvm").save(f"{out_dir}/feature_records")
    unsplit.unionByName(untyped).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return bids


def pipe_bid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bids of the pipe-delimited files, converted into a folder of this run."""
    return convert_pipe_bids(spark, data_dir, scratch_path(spark, "pipe-bids"))



# Reference SQL (DuckDB) for the reports above, over a view per raw table.
UNICODE_LINES_SQL = """
SELECT file_name, line_no, line, CAST(length(line) AS INTEGER) AS n_chars,
       CAST(octet_length(encode(line)) AS INTEGER) AS n_bytes
FROM text_lines"""

REGRESSION_LINES_PARSE_SQL = r"""
WITH f AS (SELECT line_id, [trim(x) FOR x IN string_split(line, ',')] AS p
           FROM regression_lines)
SELECT line_id, CAST(p[1] AS DOUBLE) AS label,
       [CAST(p[i + 1] AS DOUBLE) FOR i IN range(1, 13)] AS features
FROM f
WHERE len(p) >= 13
  AND regexp_full_match(p[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND list_bool_and([regexp_full_match(p[i + 1],
        CASE WHEN i IN (1, 10, 12) THEN '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)' ELSE '[+-]?[0-9]+' END)
        FOR i IN range(1, 13)])"""

# For files whose headers name the eight columns in this order.
PIPE_BID_CONVERSION_SQL = r"""
WITH f AS (SELECT file_name, line_no, list_transform(string_split(line, '|'), lambda x: trim(x, e' \t\r')) AS p FROM pipe_lines
           WHERE line_no > 1),
t AS (SELECT file_name, line_no, nullif(p[1], '') AS bid_ref, lower(p[2]) AS result, nullif(p[3], '') AS category,
             nullif(p[4], '') AS confidence, nullif(p[5], '') AS tcv, nullif(p[6], '') AS profit_pct, nullif(p[7], '') AS geo,
             nullif(p[8], '') AS prep_days
      FROM f WHERE len(p) = 8)
SELECT file_name, line_no, bid_ref, upper(result[1]) || result[2:] AS result, CAST(category AS DOUBLE) AS category,
       CAST(confidence AS DOUBLE) AS confidence, CAST(tcv AS DOUBLE) AS tcv, CAST(profit_pct AS DOUBLE) AS profit_pct, geo,
       CAST(prep_days AS DOUBLE) AS prep_days
FROM t WHERE result IN ('win', 'loss')"""
