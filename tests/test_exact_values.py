"""Numbers and text leave and enter the library unchanged, and no odd code ends a job.

All values are made up for the tests.
"""

import pytest

from fieldobs.functions import codes, numbers
from fieldobs.sinks import files


def test_special_numbers_are_quoted_in_sql(spark):
    rows = spark.createDataFrame([(float("nan"),), (float("-inf"),), (1.5,), (None,)], "v double")
    got = [r[0] for r in rows.select(files.insert_statements(rows, "t", ["v"])).collect()]
    assert got == [f"INSERT INTO t (v) VALUES ({v});" for v in ("'NaN'", "'-Infinity'", "1.5", "NULL")]


@pytest.mark.parametrize("written, count, whole, tide", [
    ("55.9999999", 55, None, None), ("-1.5", -1, None, None), ("99999999999", 99999999999, None, None),
    ("4000", 4000, 4000, 1), ("TNTC", None, None, None)])
def test_counts_and_codes(spark, written, count, whole, tide):
    row = spark.createDataFrame([(written,)], "v string").select(
        numbers.truncate_count("v"), numbers.cast_lenient("v", "int"), codes.decode_tide_stage("v")).first()
    assert tuple(row) == (count, whole, tide)


def test_csv_text_comes_back_unchanged(spark, scratch):
    rows = list(enumerate([" A ", "", None, "a,b", 'q"q', "one\ntwo", "x\r\ny", "\ttab"]))
    df = spark.createDataFrame(rows, "id long, name string")
    files.write_ordered_csv(df, f"{scratch}/csv", ["id"])
    assert sorted(map(tuple, files.read_csv_lines(spark, f"{scratch}/csv", df.schema).collect())) == rows
