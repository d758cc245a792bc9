"""Positional CSV scan: binding by position, file tags and line numbers, odd lines."""

import os

from pyspark.sql import functions as F

from fieldobs.sources.files import scan_csv_positional, with_source_file


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_positional_scan_numbers_lines_per_file(spark, scratch):
    # Made-up agency exports: headers spelled differently, a quoted comma, a short line, an extra
    # field, a blank line, and a file that does not match the name pattern.
    _write(scratch, "a.csv", "Date,Station,FC\n2020-01-01,S1,12\n2020-01-02,\"S,2\",\n\n2020-01-03,S3\n")
    _write(os.path.join(scratch, "sub"), "b.csv", "DATE,STA,Fecal\n2021-05-05,S9,1,extra\n")
    _write(scratch, "notes.txt", "not,a,csv\n")
    rows = scan_csv_positional(spark, scratch, ["date", "station", "fc"]).collect()
    got = sorted((r.file_name, r.line_no, r.date, r.station, r.fc) for r in rows)
    assert got == [("a.csv", 2, "2020-01-01", "S1", "12"), ("a.csv", 3, "2020-01-02", "S,2", None),
                   ("a.csv", 4, "2020-01-03", "S3", None), ("b.csv", 2, "2021-05-05", "S9", "1")]


def test_more_header_lines_and_many_splits(spark, scratch):
    lines = ["title line", "Date,Value"] + [f"d{i},{i}" for i in range(5000)]
    _write(scratch, "big.csv", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_csv_positional(spark, scratch, ["date", "value"], header_lines=2)
        got = {r.line_no: r.value for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 3: str(i) for i in range(5000)}


def test_source_file_tag(spark, scratch):
    _write(scratch, "x.csv", "a\n1\n")
    df = with_source_file(spark.read.option("header", True).csv(scratch))
    assert df.select("a", F.col("source_file")).collect()[0] == ("1", "x.csv")
