"""Sonde exports: sentinel tokens, lenient channel parsing, timestamps and rejected lines.

Sonde lines built here are made up for the tests, some deliberately corrupted.
"""

import datetime as dt

import pytest

from fieldobs.plans import sonde
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows

COLS = ["file_name", "line_no", "reading_date", "reading_time"] + sonde.CHANNELS


def _raw(spark, rows):
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'int' if c == 'line_no' else 'string'}" for c in COLS))


def test_sentinels_become_null_per_column(spark):
    raw = _raw(spark, [("f", 1, "1/2/2003", "10:00:00", ".", "..", " . ", "x", ".", "..", "7.1",
                        "..")])
    r = sonde.null_sentinels(raw).first()
    # '..' is a sentinel only for depth and turbidity; elsewhere it stays as text.
    assert (r.temp, r.spcond, r.sal, r.do_pct, r.do_mgl, r.depth, r.ph, r.turb) == (
        None, "..", None, "x", None, None, "7.1", None)


def test_clean_sonde_parses_and_reports(spark):
    raw = _raw(spark, [
        ("f", 1, "Date", "Time", "Temp", "SpCond", "Sal", "DO%", "DO", "Depth", "pH", "Turb"),
        ("f", 2, "1/2/2003", "10:00:00", "20.5", "45.1", "30.2", "95.0", "7.9", "1.2", "7.9", ".."),
        ("f", 3, "2003-01-02", "10:15", ".", "1/2/2003", "NaN", "-99", ".", "..", "8", "4.5"),
        ("f", 4, "2/30/2003", "10:30:00", "20.0", ".", ".", ".", ".", ".", ".", "."),
        ("f", 5, "1/2/2003", "25:00:00", "20.0", ".", ".", ".", ".", ".", ".", "."),
        ("f", 6, None, None, "20.0", ".", ".", ".", ".", ".", ".", "."),
    ])
    cleaned, rejects = sonde.clean_sonde(raw)
    got = {r.line_no: r for r in cleaned.collect()}
    assert sorted(got) == [2, 3]
    assert got[2].measured_at == dt.datetime(2003, 1, 2, 10, 0)
    assert (got[2].temp, got[2].depth, got[2].turb) == (20.5, 1.2, None)
    assert got[3].measured_at == dt.datetime(2003, 1, 2, 10, 15)
    assert (got[3].temp, got[3].spcond, got[3].sal, got[3].do_pct, got[3].ph, got[3].turb) == (
        None, None, None, -99.0, 8.0, 4.5)
    rej = sorted((r.line_no, r.column_name or "", r.reject_reason) for r in rejects.collect())
    assert rej == [(1, "", "bad_datetime"), (3, "sal", "not_a_number"),
                   (3, "spcond", "not_a_number"), (4, "", "bad_datetime"),
                   (5, "", "bad_datetime"), (6, "", "bad_datetime")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_summary_matches_sql(spark, scale):
    rows = sonde.sonde_daily_summary_job(spark, sf_dir(scale)).collect()
    assert_same_rows(rows, duck_rows(sf_dir(scale), sonde.SONDE_DAILY_SUMMARY_SQL))
    assert len(rows) % 8 == 0


def test_summary_counts_what_is_missing(spark):
    raw = _raw(spark, [
        ("f", 1, "2003-01-02", "10:00:00", " 0 ", "-1.5", ".", "n/a", "1e3", "5.", "+2.25", None),
        ("f", 1, "2003-01-02", "10:00:00", " 0 ", "-1.5", ".", "n/a", "1e3", "5.", "+2.25", None),
        ("f", 2, "2003-01-02", "23:59:59", "4", ".", ".", ".", ".", ".", ".", "."),
        ("f", 3, "2003-02-30", "10:00:00", "9", ".", ".", ".", ".", ".", ".", "."),
        ("f", 4, "2003-01-02", "24:00:00", "9", ".", ".", ".", ".", ".", ".", ".")])
    got = {r.channel: tuple(r)[3:] for r in sonde.daily_summary(raw).collect()}
    assert got["temp"] == (2, 0, 0.0, 2.0, 4.0) and got["spcond"] == (1, 1, -1.5, -1.5, -1.5)
    assert got["ph"] == (1, 1, 2.25, 2.25, 2.25)
    assert {got[c] for c in ("sal", "do_pct", "do_mgl", "depth", "turb")} == {(0, 2, None, None, None)}


def test_clean_sonde_job_reads_the_exports(spark):
    rows = sonde.clean_sonde_job(spark, sf_dir("sf0.001")).collect()
    assert rows and len({(r.file_name, r.line_no) for r in rows}) == len(rows)
    assert all(r.measured_at for r in rows)
