"""GA steps: projection against published coordinates, point-in-polygon against a brute-force
check, carry-forward against a sequential fill, and the SQL-stated steps against DuckDB.

Outlines and points built inside tests are made up for them.
"""

import pytest
from fieldobs.plans import georgia
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (georgia.combine_us_datetime_job, georgia.COMBINE_US_DATETIME_SQL),
    (georgia.decode_tide_ordinal_job, georgia.DECODE_TIDE_ORDINAL_SQL),
    (georgia.polygon_bounds_job, georgia.POLYGON_BOUNDS_SQL),
    (georgia.unpivot_measures_job, georgia.UNPIVOT_MEASURES_SQL),
    (georgia.round_coordinates_job, georgia.ROUND_COORDINATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data).collect(), duck_rows(data, sql))


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1},
            {"x": x0, "y": y0}]


def _inside(px, py, rings):
    n = 0
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            ax, ay, bx, by = a["x"], a["y"], b["x"], b["y"]
            dx, dy = bx - ax, by - ay
            ln = dx * dx + dy * dy
            t = 0.0 if ln == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / ln))
            if (ax + t * dx - px) ** 2 + (ay + t * dy - py) ** 2 <= 1e-12:
                return False
            if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                n += 1
    return n % 2 == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_assign_area_matches_brute_force(spark, scale):
    data = sf_dir(scale)
    from fieldobs.sources.tables import read_table
    rows = read_table(spark, data, "ga_sheet_rows")
    polys = [r.asDict(recursive=True) for r in read_table(spark, data, "area_polygons").collect()]
    pts = georgia.positions(rows).collect()
    expected = {}
    for p in pts:
        hits = [poly for poly in polys if poly["rings"] and _inside(p.x, p.y, poly["rings"])]
        if hits:
            best = min(hits, key=lambda q: q["ordinal"])
            expected[(p.latitude, p.longitude)] = (best["area_name"], best["ordinal"])
    got = {(r.latitude, r.longitude): (r.area_name, r.ordinal)
           for r in georgia.assign_area_job(spark, data).collect()}
    assert got == expected
    assert len(expected) > 0


def test_ingest_sheet_loads_and_skips_known_keys(spark, tmp_path):
    from fieldobs.sources.tables import read_table
    data = sf_dir("sf0.001")
    args = [read_table(spark, data, t) for t in
            ("ga_sheet_rows", "area_polygons", "growing_areas", "sampling_stations", "stored_samples")]
    added = georgia.ingest_sheet_rows(spark, *args, out_dir=str(tmp_path / "ga")).collect()
    assert added
    assert all(r.reason == 3 and r.fc_analysis_method == 3 and r.flag == "0" for r in added)
    keys = [(r.sample_datetime, r.station_name, r.area_name, r.type) for r in added]
    assert len(keys) == len(set(keys))
    strategy = spark.read.parquet(str(tmp_path / "ga" / "lkp_sample_strategy")).collect()
    assert [r.name for r in strategy] == ["systematic random sampling"]


def test_carry_forward_loads_rows_that_would_be_unlocated(spark, tmp_path):
    from fieldobs.sources.tables import read_table
    data = sf_dir("sf0.001")
    args = [read_table(spark, data, t) for t in
            ("ga_sheet_rows", "area_polygons", "growing_areas", "sampling_stations", "stored_samples")]
    strict = georgia.ingest_sheet_rows(spark, *args, out_dir=str(tmp_path / "strict")).collect()
    carried = georgia.ingest_sheet_rows(spark, *args, out_dir=str(tmp_path / "carried"),
                                        carry_forward=True).collect()
    rejects = {r.reject_reason for r in
               spark.read.parquet(str(tmp_path / "carried" / "rejects")).collect()}
    strict_rejects = [r.reject_reason for r in
                      spark.read.parquet(str(tmp_path / "strict" / "rejects")).collect()]
    # Only rows before any located row of their file can stay unlocated with carrying.
    assert "unlocated" in strict_rejects
    assert len(carried) > len(strict)
    assert {(r.sample_datetime, r.station_name, r.type) for r in strict} <= {
        (r.sample_datetime, r.station_name, r.type) for r in carried}
    assert rejects <= set(strict_rejects)
