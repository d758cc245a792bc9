"""Fecal coliform summaries against SQL, and against results that the test makes up."""

import datetime as dt
import math

import pytest

from fieldobs.plans import standards
from fieldobs.schemas import AREAS, CLASS_HISTORY, SAMPLES, STATIONS
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("job, sql", [
    (standards.station_fc_by_year_job, standards.STATION_FC_BY_YEAR_SQL),
    (standards.fc_by_area_class_job, standards.FC_BY_AREA_CLASS_SQL)])
def test_summaries_equal_sql(spark, job, sql):
    assert_same_rows(job(spark, sf_dir("sf0.01")).collect(), duck_rows(sf_dir("sf0.01"), sql))


def rows(spark, schema, *given):
    return spark.createDataFrame([tuple(g.get(f.name) for f in schema.fields) for g in given], schema)


def test_classes_means_and_missing_values(spark):
    day = dt.datetime(2020, 6, 1)
    samples = rows(spark, SAMPLES, *[
        {"id": i, "type": 1, "station_id": s, "sample_datetime": t, "value": v} for i, (s, t, v) in enumerate([
            (1, day, 10.0), (1, day, 1000.0), (1, day, 1000.0), (1, day, 0.0), (1, day, math.nan),
            (1, day, None), (1, None, 5.0), (None, day, 7.0), (9, day, 1e200), (9, day, 1e300)])])
    stations = rows(spark, STATIONS, {"id": 1, "name": "A-1", "state": "SC", "area_id": 3})
    areas = rows(spark, AREAS, {"id": 4, "name": "elsewhere"})
    year = dt.timedelta(days=365)
    history = rows(spark, CLASS_HISTORY,
                   {"id": 1, "area_id": 3, "classification": 5, "start_date": day - 2 * year},
                   {"id": 2, "area_id": 3, "classification": 6, "start_date": day - year, "end_date": day},
                   {"id": 3, "area_id": 3, "classification": 7, "start_date": day + year},
                   {"id": 4, "area_id": 3, "classification": 8})
    found = {r.station_id: r for r in standards.station_fc_by_year(samples, stations, areas).collect()}
    assert set(found) == {1, 9}
    assert (found[1].n, found[1].station_name, found[1].area_name, found[1].max_fc) == (3, "A-1", None, 1000.0)
    assert found[1].geometric_mean == pytest.approx(10 ** (7 / 3))
    assert found[9].geometric_mean == pytest.approx(1e250)
    classes = {(r.state, r.classification): r for r in standards.fc_by_area_class(
        samples, stations, history).collect()}
    assert set(classes) == {("SC", 5), (None, None)}
    assert tuple(classes["SC", 5])[3:] == (4, 2, 505.0)
    assert classes[None, None].n == 3
    nothing = samples.filter("false")
    assert standards.fc_by_area_class(nothing, stations, history).count() == 0
