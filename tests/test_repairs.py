"""Repairs of the samples table, the audit of station areas, and reports on feed attributes."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from fieldobs.plans import repairs
from fieldobs.sources.tables import read_table
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_samples_match_sql_and_need_no_repair(spark, tmp_path, scale):
    tables = [read_table(spark, sf_dir(scale), t) for t in ("stored_samples", "sampling_stations", "sample_strategies")]
    once = repairs.repair_samples(*tables, str(tmp_path / "once"))
    assert_same_rows(once.collect(), duck_rows(sf_dir(scale), repairs.REPAIR_SAMPLES_SQL))
    removed = spark.read.parquet(str(tmp_path / "once")).filter("removed_for IS NOT NULL")
    assert 0 < removed.count() == tables[0].count() - once.count()
    assert repairs.repair_samples(once, *tables[1:]).count() == once.count()


def inside(rings, x, y):
    crossings = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                crossings += 1
    return crossings % 2 == 1


def kind(value):
    if value is None:
        return "null"
    return "text" if isinstance(value, str) else "number" if type(value) in (int, float) else "other"
