"""Pipe-delimited files with headers of their own: every line is a header, a row or in quarantine."""

from __future__ import annotations

from gridlens.plans import line_reports as LR

HEAD = "bid_ref|result|category|confidence|tcv|profit_pct|geo|prep_days"
# Made-up files; the last two have no usable header.
FILES = {
    "a": [HEAD, "R1| wIn\t|1|50|1e2|.5| EU \r|", "", " \t", "R2|Loss||||||", "R3|Lost|1|1|1|1|x|1", "R4|Win|1|1|1|1|x",
          "R5|Win|1|1|1|1|x|1|", "R6|Win|NaN|1|1|1|x|1", "R7|Win|1|1e999|1|1|x|1", "R8|loss|1|2|3|4|x|5"],
    "b": ["more|" + "|".join(reversed(HEAD.split("|"))) + " \r", "?|7|UK|6|5|4|3|WIN|R9"],
    "c": [HEAD.replace("geo", "Geo"), "R1|Win|1|1|1|1|x|1"],
    "d": [None, "R1|Win|1|1|1|1|x|1"],
}
ROWS = [("a", 2, "R1", "Win", 1.0, 50.0, 100.0, 0.5, "EU", None), ("a", 5, "R2", "Loss", *[None] * 6),
        ("a", 11, "R8", "Loss", 1.0, 2.0, 3.0, 4.0, "x", 5.0), ("b", 2, "R9", "Win", 3.0, 4.0, 5.0, 6.0, "UK", 7.0)]


def test_every_line_is_used_once(spark, scratch_dir):
    lines = [(f, i, t) for f, texts in FILES.items() for i, t in enumerate(texts, 1) if t is not None]
    spark.createDataFrame(lines[::-1], "file_name string, line_no long, line string").write.parquet(
        f"{scratch_dir}/pipe_lines.parquet")
    for _ in range(2):  # the second run replaces the first
        got = LR.convert_pipe_bids(spark, scratch_dir, f"{scratch_dir}/out")
    assert sorted(map(tuple, got.collect())) == ROWS
    back = spark.read.schema(got.schema).json(f"{scratch_dir}/out/bids")
    assert sorted(map(tuple, back.collect())) == ROWS
    records = spark.read.format("libsvm").load(f"{scratch_dir}/out/feature_records").collect()
    assert sorted((r.label, r.features.toArray().tolist()) for r in records) == [
        (0.0, [1.0, 2.0, 3.0, 4.0, 5.0]), (1.0, [3.0, 4.0, 5.0, 6.0, 7.0])]
    bad = spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()
    used = {(r[0], r[1]) for r in ROWS} | {("a", 1), ("b", 1)}
    assert sorted((r.file_name, r.line_no, r.line) for r in bad) == sorted(x for x in lines if x[:2] not in used)
