"""Sample-table loads: insert-ignore, update and upsert against DuckDB statements of the same rules,
plus the properties a load must keep (ids, idempotence).

Samples built inside tests are made up for them.
"""

import datetime as dt

import pytest

from fieldobs.operators import merge
from fieldobs.operators.ids import with_sequence_ids
from fieldobs.plans import loads
from fieldobs.schemas import INCOMING_SAMPLES, SAMPLES
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (loads.insert_ignore_samples_job, loads.INSERT_IGNORE_SAMPLES_SQL),
    (loads.update_samples_job, loads.UPDATE_SAMPLES_SQL),
    (loads.upsert_samples_job, loads.UPSERT_SAMPLES_SQL),
], ids=["insert_ignore", "update", "upsert"])
def test_load_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    out = job(spark, data).collect()
    assert_same_rows(out, duck_rows(data, sql))
    ids = [r.id for r in out]
    assert len(set(ids)) == len(ids)


def _batch(spark, rows):
    return spark.createDataFrame(rows, INCOMING_SAMPLES)


def _stored(spark, rows):
    return spark.createDataFrame(rows, SAMPLES)


T0 = dt.datetime(2020, 1, 1, 9, 30)
LOAD = dt.datetime(2025, 2, 1)


def _sample(id_, value, tide=None, depth=None, station=7, t=T0):
    return (id_, LOAD, t, False, station, tide, None, 3, 2, 1, 1, value, "", depth, None)


def _incoming(seq, value, tide=None, depth=None, station=7, t=T0):
    return (seq, LOAD, t, False, station, tide, None, 3, 2, 1, 1, value, "", depth, None)


def test_stored_row_wins_null_depth_conflict(spark):
    stored = _stored(spark, [_sample(1, 10.0, tide=1)])
    batch = _batch(spark, [_incoming(1, 20.0)])
    out = merge.insert_ignore(stored, batch).collect()
    assert [(r.id, r.value) for r in out] == [(1, 10.0)]


def test_upsert_last_record_wins_with_null_tide(spark):
    stored = _stored(spark, [_sample(1, 10.0, tide=1)])
    batch = _batch(spark, [_incoming(1, 20.0), _incoming(2, 30.0)])
    out = merge.upsert_samples(stored, batch).collect()
    assert [(r.id, r.value, r.tide) for r in out] == [(1, 30.0, None)]


def test_reloading_adds_nothing(spark):
    stored = _stored(spark, [_sample(1, 10.0), _sample(2, 5.0, station=None)])
    batch = _batch(spark, [_incoming(5, 1.0, station=8), _incoming(6, 2.0, station=None),
                           _incoming(7, 3.0, station=8, depth="B"), _incoming(7, 3.0, station=8, depth="B")])
    once = merge.insert_ignore(stored, batch)
    once_rows = sorted(tuple(r) for r in once.collect())
    twice = sorted(tuple(r) for r in merge.insert_ignore(once, batch).collect())
    assert once_rows == twice
    assert len(once_rows) == 4
    assert sorted(r[0] for r in once_rows) == [1, 2, 3, 4]


def test_kml_copies_spread_over_shards(spark, tmp_path):
    import glob

    from pyspark.sql import functions as F

    from fieldobs.sinks.files import write_kml_documents
    # One made-up placemark repeated many times: copies must not fill a single document.
    marks = spark.range(3000).select(
        F.lit("<Placemark><name>S1</name></Placemark>").alias("placemark"))
    shards = write_kml_documents(marks, str(tmp_path / "kml"), rows_per_document=500)
    assert shards == 6
    sizes = []
    for folder in glob.glob(str(tmp_path / "kml" / "shard=*")):
        text = "".join(open(p).read() for p in sorted(glob.glob(folder + "/part-*")))
        sizes.append(text.count("<Placemark>"))
    assert sum(sizes) == 3000 and max(sizes) < 1000


def test_ordered_csv_spreads_a_repeated_key(spark, tmp_path):
    import glob

    from fieldobs.sinks.files import write_ordered_csv
    # Made-up rows: one date holds most of them.
    df = spark.range(4000).selectExpr("CASE WHEN id % 10 = 0 THEN id ELSE 5 END AS day", "id")
    # Small data would be merged into one task by adaptive execution; keep the sorted ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_ordered_csv(df, str(tmp_path / "csv"), ["day"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(glob.glob(path + "/part-*"))
    lines = [line for p in parts for line in open(p).read().splitlines()]
    assert lines[0] == "day,id" and len(lines) == 4001
    days = [int(line.split(",")[0]) for line in lines[1:]]
    assert days == sorted(days)
    # The repeated day is written by more than one task.
    with_day = [p for p in parts if any(line.startswith("5,") for line in open(p))]
    assert len(with_day) > 1


def test_numbering_computes_its_rows_once(spark):
    """A load's joins must not run a second time for the ranges; rows that the caller keeps stay kept."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(1000, numPartitions=4).mapInPandas(counted, "id long").withColumnRenamed("id", "k")
    numbered = with_sequence_ids(rows, ["k"], 10)
    assert sorted((r.k, r.id) for r in numbered.collect()) == [(k, k + 11) for k in range(1000)]
    assert seen.value == 1000
    assert not rows.storageLevel.useMemory
    kept = rows.filter("k < 10").persist()
    with_sequence_ids(kept, ["k"], 0)
    assert kept.storageLevel.useMemory
    kept.unpersist()
