"""Samples tables made of several folders: what loads write and read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldobs.plans import loads, named_batches
from fieldobs.schemas import SAMPLES, STATIONS
from fieldobs.sinks.versions import open_version, version_of
from fieldobs.sources.tables import read_table, table_path
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows


def tables(spark, scale="sf0.001"):
    return (version_of(spark, table_path(sf_dir(scale), "stored_samples")),
            read_table(spark, sf_dir(scale), "incoming_samples"))


def test_insert_writes_only_added_rows_and_nothing_twice(spark):
    stored, batch = tables(spark)
    once = loads.load_batch(stored, batch, "insert_ignore")
    assert once.parts[0] == stored.parts[0] and len(once.parts) == 2
    added = spark.read.parquet(once.parts[1].path)
    assert 0 < added.count() == once.rows().count() - stored.rows().count()
    twice = loads.load_batch(once, batch, "insert_ignore")
    assert twice.rows().count() == once.rows().count()


def test_update_writes_only_touched_years(spark):
    stored, batch = tables(spark)
    batch = batch.filter(F.year("sample_datetime") == 2015)
    once = loads.load_batch(stored, batch, "upsert")
    assert once.parts[0].replaced == (2015,)
    assert {r[0] for r in spark.read.parquet(once.parts[1].path).select("sample_year").distinct().collect()} == {2015}
    others = F.year("sample_datetime") != 2015
    assert once.rows().filter(others).exceptAll(stored.rows().filter(others)).isEmpty()
    # The folder is partitioned by year, so another load of that year opens no other files.
    plan = once.rows([2015])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(sample_year" in plan


def test_saved_version_is_found_again(spark, tmp_path):
    stored, batch = tables(spark)
    version = loads.load_batch(stored, batch, "upsert")
    assert open_version(spark, version.save(str(tmp_path / "version"))) == version


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_weekly_loads_match_sql(spark, scale):
    stored, batch = tables(spark, scale)
    version, account = loads.append_weekly_loads(stored, batch)
    assert_same_rows(account.collect(), duck_rows(sf_dir(scale), loads.APPEND_WEEKLY_LOADS_SQL))
    assert version.rows().count() == account.agg(F.max("total_after")).first()[0]
    again, account = loads.append_weekly_loads(version, batch)
    assert account.agg(F.sum("n_added"), F.sum("n_repeated")).first() == (0, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_named_batch_review_matches_sql(spark, scale):
    got = named_batches.review_named_batch_job(spark, sf_dir(scale)).collect()
    assert_same_rows(got, duck_rows(sf_dir(scale), named_batches.REVIEW_NAMED_BATCH_SQL))


def test_named_batch_adds_its_new_records_once(spark):
    stored, _ = tables(spark)
    batch = [read_table(spark, sf_dir("sf0.001"), t) for t in ("named_samples", "sampling_stations", "sample_strategies")]
    version, review = named_batches.insert_batch(stored, *batch)
    new = review.filter("outcome = 'new'")
    added = spark.read.parquet(version.parts[1].path)
    columns = ["sample_datetime", "station_id", "type", "units", "tide", "strategy", "reason", "value", "flag"]
    assert new.count() > 0
    assert_same_rows(added.select(columns).collect(), new.select(columns).collect())
    _, review = named_batches.insert_batch(version, *batch)
    assert review.filter("outcome = 'new'").isEmpty()


def test_each_named_record_has_one_outcome(spark):
    # Stations, samples and names are made up, some misspelt on purpose.
    t0 = dt.datetime(2024, 5, 1, 9, 30)
    stations = spark.createDataFrame([(i, None, name, "SC", 1, 32.1, -80.1, True)
                                      for i, name in ((7, "S7"), (8, "S8"), (9, "S8"))], STATIONS)
    stored = spark.createDataFrame([
        (i, t0, t0, False, 7, 1, 1, 3, 2, 1, 1, float(i), "", depth, None)
        for i, depth in ((101, None), (100, None), (99, "B"))], SAMPLES)
    strategies = spark.createDataFrame([(4, "random", ""), (3, "random", None), (1, "Random", "")],
                                       "id long, name string, description string")
    usual = ("random", "routine", "5-tube")
    rows = [(1, "S7", "fc", "C", "HIGH", *usual), (2, "S7", "ph", "furlongs", None, *usual),
            (3, "S7", "ph", "C", "LOW", *usual), (4, "S8", "ph", "C", "LOW", *usual),
            (5, "S7", "Ph", "C", "LOW", *usual), (0, "S7", "ph", "C", "LOW", None, "routine", "5-tube")]
    named = spark.createDataFrame([(*r[:2], t0, "SC", *r[2:], 5.0) for r in [*rows, rows[1]]], (
        "record_seq long, station_name string, sample_datetime timestamp_ntz, station_state string, type_name string, "
        "unit_name string, tide_name string, strategy_name string, reason_name string, method_name string, value double"))
    got = named_batches.review_batch(named, stored, stations, strategies).collect()
    assert sorted((r.record_seq, r.outcome, r.unresolved, r.strategy, r.stored_id) for r in got) == [
        (0, "rejected", ["strategy_name"], None, None), (1, "stored", [], 3, 100),
        (2, "new", ["tide_name", "unit_name"], 3, None), (3, "repeated", [], 3, None),
        (4, "rejected", ["station_name"], 3, None), (5, "rejected", ["type_name"], 3, None)]
