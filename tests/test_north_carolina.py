"""NC workbook cleaning against a plain-Python reading of the cell table.

Cells built inside tests are made up for them.
"""

import datetime as dt
import re
from collections import defaultdict

import pytest

from fieldobs.plans import north_carolina as nc
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
WHOLE = re.compile(r"^([+-]?[0-9]+)(\.0+)?$")
EPOCH = dt.date(1899, 12, 30)
ALIASES = ["2018 Sta. #", "New Station", "NEW STATION"]


def num(t):
    return float(t) if t is not None and DECIMAL.match(t) else None


def serial(t):
    m = WHOLE.match(t) if t is not None else None
    return EPOCH + dt.timedelta(days=int(m.group(1))) if m else None


def sheets(data):
    cells = duck_rows(data, "SELECT DISTINCT file, sheet, row, col, value FROM nc_cells")
    out = defaultdict(lambda: defaultdict(dict))
    for f, s, r, c, v in cells:
        out[(f, s)][r][c] = v
    return out


def python_routine(data):
    rows = []
    for (f, s), grid in sheets(data).items():
        if not f.startswith("routine_extract_"):
            continue
        head = grid.get(1, {})
        by_name = {v: c for c, v in head.items()}
        for r, cells in grid.items():
            if r == 1:
                continue
            get = lambda h: cells.get(by_name[h]) if h in by_name else None
            rows.append(("routine", get("Grow Area"), None, get("Station"), get("Sub Station"),
                          serial(get("Samp Date")), get("Tide"), num(get("Salinity")), num(get("Temp")),
                          num(get("FC")), f.rsplit(".", 1)[0]))
    return rows


def python_conditional(data, floor=dt.date(1993, 1, 7)):
    rows, rejects = [], []
    for (f, s), grid in sheets(data).items():
        if not f.startswith("COND_"):
            continue
        head = grid.get(1, {})
        alias = next((min(c for c, v in head.items() if v == a) for a in ALIASES if a in head.values()), None)
        st = next((c for c, v in head.items() if v == "STATION"), None)
        no = next((c for c, v in head.items() if v == "NO."), None)
        for r, cells in grid.items():
            if r == 1:
                continue
            for c, v in cells.items():
                h = head.get(c)
                if h is None or h in ["STATION", "NO."] + ALIASES or not v.strip():
                    continue
                d = serial(h)
                if d is None or d < floor:
                    continue
                row = ("conditional", f[5:7].upper(), cells.get(alias) if alias else None,
                       cells.get(st) if st else None, cells.get(no) if no else None, d, None, None,
                       None, num(v), f.rsplit(".", 1)[0])
                rows.append(row)
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_routine(spark, scale):
    data = sf_dir(scale)
    expected = [r for r in python_routine(data) if r[9] is not None]
    got = nc.clean_routine(nc.read_table(spark, data, "nc_cells")).collect()
    assert_same_rows(got, expected, ordered_by=5)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_conditional(spark, scale):
    data = sf_dir(scale)
    expected = [r for r in python_conditional(data) if r[9] is not None]
    assert_same_rows(nc.clean_conditional_job(spark, data).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_missing(spark, scale):
    data = sf_dir(scale)
    rows = python_routine(data) + python_conditional(data)
    expected = []
    for r in rows:
        missing = [n for n, v in (("station", r[3]), ("date", r[5]), ("fib_conc", r[9])) if v is None]
        if missing:
            expected.append((r[10], r[3], r[5], r[9], tuple(missing)))
    assert_same_rows(nc.audit_missing_job(spark, data).collect(), expected)


def test_merge_programs_round_trip(spark):
    data = sf_dir("sf0.001")
    expected = [r for r in python_routine(data) + python_conditional(data) if r[9] is not None]
    got = nc.merge_programs_job(spark, data).collect()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sql_stated_steps(spark, scale):
    data = sf_dir(scale)
    assert_same_rows(nc.parse_file_name_job(spark, data).collect(), duck_rows(data, nc.PARSE_FILE_NAME_SQL))
    assert_same_rows(nc.resolve_column_alias_job(spark, data).collect(),
                     duck_rows(data, nc.RESOLVE_COLUMN_ALIAS_SQL))
    assert_same_rows(nc.serial_to_date_job(spark, data).collect(), duck_rows(data, nc.SERIAL_TO_DATE_SQL))


def test_headers_and_sheet_table(spark):
    data = sf_dir("sf0.001")
    heads = {(r.file, r.col): r.name for r in nc.normalize_headers_job(spark, data).collect()}
    assert all(re.fullmatch(r"[a-z0-9_]+", n) and not n.startswith("_") for n in heads.values())
    per_file = defaultdict(list)
    for (f, _), n in heads.items():
        per_file[f].append(n)
    assert all(len(v) == len(set(v)) for v in per_file.values())
    table = nc.sheet_to_table_job(spark, data).collect()
    routine = [r for r in python_routine(data)]
    assert len(table) == len(routine)


def test_snake_case_repeats(spark):
    cells = spark.createDataFrame([("routine_extract_x.xlsx", 1, 1, 1, "Samp Date"),
                                   ("routine_extract_x.xlsx", 1, 1, 2, "samp-date"),
                                   ("routine_extract_x.xlsx", 1, 1, 3, " Sta. #"),
                                   ("routine_extract_x.xlsx", 1, 1, 4, "Samp  Date!")],
                                  "file string, sheet int, row int, col int, value string")
    got = {r.col: r.name for r in nc.normalize_headers(cells).collect()}
    assert got == {1: "samp_date", 2: "samp_date_2", 3: "sta", 4: "samp_date_3"}
