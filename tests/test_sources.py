"""Sources: raw text files numbered by line, even when one file spans many tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickline.sources.text import read_lines, read_raw_lines


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up file contents: numbered filler lines of varying length, plus a second small file.
    big = tmp_path / "feeds" / "big.txt"
    big.parent.mkdir()
    lines = [f"line {i} " + "x" * (i % 37) for i in range(1, 20001)]
    big.write_text("\n".join(lines) + "\n")
    (tmp_path / "feeds" / "small.txt").write_text("a\nb\nc\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(64 * 1024))
    try:
        df = read_lines(spark, str(tmp_path / "feeds"))
        splits = read_raw_lines(spark, str(big)).select("split_start").distinct().count()
        assert splits > 1
        got = {r.line: r.line_no for r in df.where(F.col("file_name").endswith("big.txt")).collect()}
        small = sorted((r.line_no, r.line) for r in df.where(F.col("file_name").endswith("small.txt")).collect())
    finally:
        spark.conf.set(key, before)
    assert got == {line: i for i, line in enumerate(lines, start=1)}
    assert small == [(1, "a"), (2, "b"), (3, "c")]
