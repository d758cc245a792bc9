"""SC feed steps against a plain-Python reading of the landed responses and DuckDB statements.

Responses built inside tests are made up for them, some deliberately broken.
"""

import datetime as dt
import json
import re

import pytest
from tests.helpers import duck_rows

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
ATTRS = ["id", "Station", "ProjectYear", "SF_Date", "SF_Time", "Tide", "Type", "FCMPN", "Water",
         "Air", "Salinity", "Wind"]


def python_features(data):
    rows = duck_rows(data, "SELECT request_key, page, fetched_at, status, body FROM feed_records")
    out = []
    for key, page, fetched, _status, body in rows:
        if body is None:
            continue
        try:
            doc = json.loads(body, parse_float=str, parse_int=str)
        except json.JSONDecodeError:
            continue
        feats = doc.get("features") if isinstance(doc, dict) else None
        if not isinstance(feats, list):
            continue
        for pos, f in enumerate(feats):
            attrs = (f or {}).get("attributes") or {}
            out.append((key, page, fetched, pos, *[None if attrs.get(a) is None else str(attrs.get(a)) for a in ATTRS]))
    return out


def _whole(text):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0+)?", text)
    return int(m.group(1)) if m else None


def test_epoch_reference_values(spark):
    from fieldobs.functions.datetimes import combine_epoch_millis
    df = spark.createDataFrame([("1577854800000", "-2209127400000"), ("1577836800000", "34200999"),
                                (None, "1"), ("12.5", "1")], "d string, t string")
    got = [r[0] for r in df.select(combine_epoch_millis("d", "t")).collect()]
    assert got == [dt.datetime(2020, 1, 1, 9, 30), dt.datetime(2020, 1, 1, 9, 30), None, None]


def test_tide_stage_and_reason_codes(spark):
    from pyspark.sql import functions as F
    from fieldobs.functions.codes import decode_reason, decode_tide_stage
    df = spark.createDataFrame([("4100",), ("9999",), (None,), ("2300",), ("S",), ("s",)], "c string")
    got = df.select(decode_tide_stage("c").alias("t"), decode_reason("c").alias("r")).collect()
    assert [r.t for r in got] == [6, None, None, 8, None, None]
    assert [r.r for r in got] == [3, 3, 3, 3, 1, 3]
