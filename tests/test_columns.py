"""Column steps, appends that conform to a table, code-table additions and outlines from vertex rows.

Rows, tables and outlines built here are made up for the tests.
"""

import datetime as dt
import math

from pyspark.sql import types as T

from fieldobs.operators.columns import (add_constants, drop_columns, drop_missing, project_fields,
                                        union_sources)
from fieldobs.schemas import AREAS
from fieldobs.sinks.files import append_table
from fieldobs.sources.tables import read_table


def test_project_drop_add_and_union(spark):
    df = spark.createDataFrame([("a", "1", "x", "y", "z")], "k string, v string, c1 string, c2 string, c3 string")
    picked = project_fields(df, {"key": "k", "value": "v", "tide": "Tide"}, {"value": T.DoubleType()})
    assert picked.collect()[0] == ("a", 1.0, None)
    assert picked.schema["tide"].dataType == T.StringType()
    assert drop_columns(df, ["k", "absent"], between=("c3", "c1")).columns == ["v"]
    added = add_constants(df, {"state": ("NC", "string"), "depth": (None, T.DoubleType())})
    assert added.select("state", "depth").collect()[0] == ("NC", None)
    assert added.schema["depth"].dataType == T.DoubleType()
    other = spark.createDataFrame([("b", 2.5)], "k string, extra double")
    stacked = union_sources(df.select("k"), other)
    assert sorted(stacked.collect(), key=lambda r: r.k) == [("a", None), ("b", 2.5)]


def test_drop_missing_keeps_zero(spark):
    df = spark.createDataFrame([(1, 0.0), (2, None), (3, math.nan), (4, -1.0)], "id int, v double")
    assert sorted(r.id for r in drop_missing(df, "v").collect()) == [1, 4]


def test_append_conforms_to_the_table(spark, scratch):
    path = f"{scratch}/areas"
    loaded = dt.datetime(2025, 3, 1)
    first = spark.createDataFrame([(1, "Bay", "SC")], "id long, name string, state string")
    second = spark.createDataFrame([("Cove", 2, 4, "GA", "dropped")],
                                   "name string, id int, classification_id long, state string, x string")
    append_table(first, path, AREAS, loaded)
    append_table(second, path, AREAS, loaded)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert rows == [(1, loaded, "Bay", "SC", None), (2, loaded, "Cove", "GA", 4)]
    assert spark.read.parquet(path).schema == AREAS
