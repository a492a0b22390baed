"""Web archives (WARC files) of page payloads: writing, and reading by boundary-chain verification.

Only a record's Content-Length says where it ends, and a payload may itself hold the words that
begin a record. Tasks therefore split archives at every possible beginning and emit, for each,
where its successor would have to begin. Pointer jumping from the start of each file then keeps
the candidates that the chain of true records reaches; all others are parts of payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.storage import stored
from gridlens.session import scratch_path
from gridlens.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
RECORDS_PER_FILE = 10_000
DATE = "2024-01-01T00:00:00Z"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 characters: ten hex digits hold eight of them."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives at ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` the one with the largest
    ``page_id`` is the response and the others revisit it. A null payload is empty. Rows that repeat
    that largest id are responses too; rows without an id never are referred to. Archives are
    compressed as whole files of at most ``RECORDS_PER_FILE`` records.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("html"),
                        sha1_base32(payload).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    # Few rows per payload leave each task, however many copies a page has.
    newest = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest", "bytes")
              .agg(F.max("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1")
              .select(F.col("digest").alias("_digest"), F.col("bytes").alias("_bytes"), "response"))
    rows = rows.join(newest, (F.col("digest") == F.col("_digest")) & (F.col("bytes") == F.col("_bytes")), "left")
    revisit = F.coalesce(F.col("response") != F.coalesce("page_id", F.col("response") - 1), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(DATE)), line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Payload-Length", F.col("bytes")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response"), F.lit(">")))).otherwise(""),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("bytes"))),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("html")))
    (rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def reachable(candidates: DataFrame) -> DataFrame:
    """The ``file`` and ``at`` of candidates that the chain from each file's first record reaches.

    ``candidates`` has ``file``, ``at`` and ``next``. Each round lets every candidate point twice as
    far and marks what the marked ones point to, so n records take about log2(n) rounds.
    """
    first = Window.partitionBy("file")
    chain = stored(candidates.withColumn("reached", F.col("at") == F.min("at").over(first)), "record-chain")
    longest = chain.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    for _ in range(longest.bit_length()):
        onward = chain.select("file", F.col("at").alias("next"), F.col("next").alias("further"))
        marked = chain.where("reached").select("file", F.col("next").alias("at"), F.lit(True).alias("_marked"))
        chain = stored(chain.join(onward, ["file", "next"], "left").join(marked, ["file", "at"], "left").select(
            "file", "at", F.col("further").alias("next"),
            (F.col("reached") | F.col("_marked").isNotNull()).alias("reached")), "record-chain")
    return chain.where("reached").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``file``, ``at``, ``header``, ``digest`` of the payload, and ``payload``.

    Archives are text or gzip files that Spark reads whole or in splits of its own. Records that a
    file's end cuts off are left out, and so is all that no chain of records reaches.
    """
    found = (spark.read.option("lineSep", MAGIC).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("nth"), F.col("value").cast("binary").alias("bytes"),
                     F.substring_index("value", "\r\n\r\n", 1).alias("header")))
    length = F.regexp_extract("header", r"(?im)^Content-Length: *(\d{1,9})\r?$", 1).try_cast("int")
    found = (found.withColumn("length", length).withColumn("begin", F.octet_length("header") + 4)
             .withColumn("digest", sha1_base32(F.expr("substring(bytes, begin + 1, length)")))
             .withColumn("size", F.octet_length("bytes").cast("long")))
    # The parts are read several times below and must keep their numbers.
    parts = stored(found, "warc-parts")

    order = Window.partitionBy("file").orderBy("block", "nth")
    light = (parts.select("file", "block", "nth", "size", "begin", "length")
             .withColumn("end", F.sum(F.col("size") + len(MAGIC)).over(order) - len(MAGIC))
             .withColumn("at", F.col("end") - F.col("size") - len(MAGIC))
             .withColumn("next", F.col("at") + len(MAGIC) + F.col("begin") + F.col("length") + 4))
    # What stands before a file's first beginning has no place of its own.
    reached = reachable(light.where("at >= 0 AND length IS NOT NULL").select("file", "at", "next"))
    owned = (light.join(reached.withColumn("record", F.col("at")), ["file", "at"], "left")
             .withColumn("record", F.last("record", ignorenulls=True).over(order)).where("record IS NOT NULL"))
    records = owned.groupBy("file", "record").agg(
        F.count("*").alias("parts"), F.max("end").alias("end"),
        F.min_by(F.struct("block", "nth", "begin", "length", "next"), "at").alias("head")).where("head.next <= end")
    records = stored(records.select("file", F.col("record").alias("at"), "parts", "head.*"), "warc-records")

    whole = records.where("parts = 1").join(
        parts.drop("begin", "length", "size"), ["file", "block", "nth"]).select(
        "file", "at", "header", "digest", F.expr("substring(bytes, begin + 1, length)").alias("payload"))
    if records.where("parts > 1").isEmpty():
        return whole
    # Payloads that hold the magic words are put together again.
    pieces = (owned.select("file", "block", "nth", F.col("record").alias("at"))
              .join(records.where("parts > 1").select("file", "at", "begin", "length"), ["file", "at"])
              .join(parts.select("file", "block", "nth", "bytes", "header"), ["file", "block", "nth"]))
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("block", "nth", "bytes"))), F.lit(b""),
                         lambda done, p: F.concat(done, F.lit(MAGIC.encode()), p.bytes))
    payload = F.expr(f"substring(joined, {len(MAGIC)} + begin + 1, length)")
    split = (pieces.groupBy("file", "at", "begin", "length")
             .agg(joined.alias("joined"), F.min_by("header", F.struct("block", "nth")).alias("header"))
             .select("file", "at", "header", sha1_base32(payload).alias("digest"), payload.alias("payload")))
    return whole.unionByName(split)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list what reading them back gives for each page.

    ``intact`` says whether a response's payload has the digest that its header states.
    """
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)

    def stated(name: str, value: str) -> Column:
        return F.regexp_extract("header", f"(?m)^{name}: {value}\r?$", 1)

    kind = stated("WARC-Type", "(\\w+)")
    return read_archives(spark, path).select(
        stated("WARC-Record-ID", "<urn:page:(-?\\d+)>").try_cast("long").alias("page_id"),
        stated("WARC-Payload-Length", "(\\d+)").cast("long").alias("payload_bytes"),
        F.when(kind == "revisit", stated("WARC-Payload-Digest", "sha1:(\\w+)")).otherwise(F.col("digest")).alias("payload_digest"),
        kind.alias("record_type"),
        stated("WARC-Refers-To", "<urn:page:(-?\\d+)>").try_cast("long").alias("refers_to"),
        ((kind == "revisit") | (stated("WARC-Payload-Digest", "sha1:(\\w+)") == F.col("digest"))).alias("intact"))
