"""Episodes above the limit and trends, against plain SQL."""

import datetime as dt

import pytest

from fieldobs.plans import trends
from fieldobs.schemas import AREAS, SAMPLES, STATIONS
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_episodes_match_sql(spark, scale):
    got = trends.exceedance_episodes_job(spark, sf_dir(scale)).collect()
    assert_same_rows(got, duck_rows(sf_dir(scale), trends.EXCEEDANCE_EPISODES_SQL))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trend_matches_sql_over_all_pairs(spark, scale):
    got = trends.station_fc_trend_job(spark, sf_dir(scale)).collect()
    assert_same_rows(got, duck_rows(sf_dir(scale), trends.STATION_FC_TREND_SQL))


def results(spark, rows):
    """Made-up coliform results as ``(month, value)`` of station 7."""
    when = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([
        (i, when, None if m is None else dt.datetime(2020 + m // 12, m % 12 + 1, 5, 9, 30), False, 7, None, None, None,
         None, 1, 1, v, None, None, None) for i, (m, v) in enumerate(rows)], SAMPLES)


def test_episode_over_several_months_is_one(spark):
    samples = results(spark, [(0, 5.0), (1, 200.0), (1, 90.0), (4, 101.0), (9, 300.0), (13, 100.0), (14, 150.0),
                              (15, None), (15, float("nan")), (None, 900.0)])
    none = spark.createDataFrame([], STATIONS), spark.createDataFrame([], AREAS)
    got = sorted((r.first_over.month, r.last_over.month, r.ended and r.ended.month, r.n_visits, r.max_fc)
                 for r in trends.exceedance_episodes(samples, *none).collect())
    assert got == [(2, 10, 2, 3, 300.0), (3, 3, None, 1, 150.0)]


def test_trend_of_few_results(spark):
    none = spark.createDataFrame([], STATIONS)

    def trend(*rows):
        return [tuple(r)[3:] for r in trends.station_fc_trend(results(spark, rows), none).collect()]

    assert trend((0, 1.0), (1, 2.0), (5, 4.0)) == [(3, 3, 0, 1.0)]
    assert trend((0, 1.0), (0, 2.0)) == [(2, 0, 0, None)] == trend((0, 1.0), (3, 1.0))
    assert trend((0, 1.0)) == trend() == []
