"""North Carolina workbook cleaning.

Workbooks arrive as a cell table ``(file, sheet, row, col, value)`` (1-based, header in row 1, blank
cells absent). Two programmes use different shapes:

* routine extracts (``routine_extract_*``): one record per row, fields named by the header row, in
  a different column order per file;
* conditional cross-tabs (``COND_XX_*``, ``XX`` the area code): stations down, one column per
  sampling date headed by its spreadsheet serial, one to four sheets per file.

Both become the shared cleaned layout. Headers are joined to cells on ``(file, sheet, col)`` and
identifier cells on ``(file, sheet, row)``; records are assembled with one conditional aggregation
per row, so no sheet is ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldobs.functions.codes import REASON_CONDITIONAL, REASON_ROUTINE
from fieldobs.functions.datetimes import serial_to_date
from fieldobs.functions.numbers import parse_decimal, parse_whole
from fieldobs.functions.text import area_code_from_file, dataset_name, snake_case
from fieldobs.operators import dimensions, merge
from fieldobs.operators.columns import drop_missing, is_present, union_sources
from fieldobs.operators.dimensions import non_empty
from fieldobs.operators.sheets import headers, records_by_header
from fieldobs.operators.wide import sort_rows
from fieldobs.plans.loads import write_loaded_samples
from fieldobs.schemas import NC_CLEAN
from fieldobs.session import new_output_path
from fieldobs.sinks.files import read_csv_lines, write_ordered_csv, write_table
from fieldobs.sources.tables import read_table
from fieldobs.sources.workbooks import scan_workbooks

STATE = "NC"
# Value column, sample type and unit. Temperatures stay in Fahrenheit.
NC_MEASURES = [("fib_conc", 1, 1), ("salinity", 3, 3), ("temp", 2, 6)]
ROUTINE_PREFIX = "routine_extract_"
CONDITIONAL_PREFIX = "COND_"
# Identifier headers of the conditional sheets; the alias headers in order of preference.
STATION_HEADER, NUMBER_HEADER = "STATION", "NO."
ALIAS_HEADERS = ["2018 Sta. #", "New Station", "NEW STATION"]
IDENTIFIER_HEADERS = [STATION_HEADER, NUMBER_HEADER, *ALIAS_HEADERS]
# Conditional readings dated before this day are not used.
DEFAULT_FLOOR = dt.date(1993, 1, 7)
# Routine extract headers and the cleaned fields they fill.
ROUTINE_FIELDS = {"grow_area": "Grow Area", "station": "Station", "sub_station": "Sub Station",
                  "tide": "Tide", "samp_date": "Samp Date", "salinity": "Salinity",
                  "temp": "Temp", "fc": "FC"}
CELL_KEY = ["file", "sheet", "row", "col"]
CLEAN_COLUMNS = [f.name for f in NC_CLEAN.fields]


def unique_cells(cells: DataFrame) -> DataFrame:
    """Repeated cells (same file, sheet, row and column) are copies; keep one."""
    return cells.dropDuplicates(CELL_KEY)


def files_with_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    return cells.filter(F.col("file").startswith(prefix))


def parse_file_names(cells: DataFrame) -> DataFrame:
    """Per distinct file: the area code (characters 6-7, upper-cased) and the dataset name."""
    files = cells.select("file").distinct()
    return files.select("file", area_code_from_file("file").alias("area_code"),
                        dataset_name("file").alias("dataset"))


def normalize_headers(cells: DataFrame) -> DataFrame:
    """Each routine header as unique snake_case per file; repeats get ``_2``, ``_3`` by column."""
    heads = headers(files_with_prefix(unique_cells(cells), ROUTINE_PREFIX)).filter(F.col("sheet") == 1)
    base = heads.withColumn("_base", snake_case("header"))
    nth = F.row_number().over(Window.partitionBy("file", "_base").orderBy("col"))
    return base.select("file", "col", "header",
                       F.when(nth > 1, F.concat("_base", F.lit("_"), nth.cast("string")))
                       .otherwise(F.col("_base")).alias("name"))


def sheet_to_table(cells: DataFrame) -> DataFrame:
    """The first sheet of each routine extract as rows named by its header cells."""
    first = files_with_prefix(unique_cells(cells), ROUTINE_PREFIX).filter(F.col("sheet") == 1)
    wanted = {k: ROUTINE_FIELDS[k] for k in ("grow_area", "station", "samp_date", "fc")}
    return records_by_header(first, wanted).select("file", "row", *wanted)


def routine_rows(cells: DataFrame) -> DataFrame:
    """Routine records in the cleaned layout and their source rows, before dropping rows without a
    coliform value."""
    recs = records_by_header(files_with_prefix(unique_cells(cells), ROUTINE_PREFIX), ROUTINE_FIELDS)
    return recs.select(
        F.lit("routine").alias("monitoring_type"), "grow_area",
        F.lit(None).cast("string").alias("alternative_station_name"), "station", "sub_station",
        serial_to_date("samp_date").alias("date"), "tide",
        parse_decimal("salinity").alias("salinity"), parse_decimal("temp").alias("temp"),
        parse_decimal("fc").alias("fib_conc"), dataset_name("file").alias("file_name"),
        "file", "sheet", "row")


def resolve_column_alias(cells: DataFrame) -> DataFrame:
    """Per conditional sheet, the first alias header present (in order of preference) and its
    column; NULL for sheets without one."""
    cond = files_with_prefix(unique_cells(cells), CONDITIONAL_PREFIX)
    sheets = cond.select("file", "sheet").distinct()
    rank = F.array_position(F.array(*[F.lit(h) for h in ALIAS_HEADERS]), F.col("header"))
    present = headers(cond).withColumn("_rank", rank).filter(F.col("_rank") > 0)
    best = present.groupBy("file", "sheet").agg(
        F.min_by(F.struct(F.col("header").alias("alias_header"), F.col("col").alias("alias_col")),
                 F.struct("_rank", "col")).alias("_a"))
    return sheets.join(best, ["file", "sheet"], "left").select(
        "file", "sheet", F.col("_a.alias_header").alias("alias_header"),
        F.col("_a.alias_col").cast("int").alias("alias_col"))


def unpivot_date_columns(cells: DataFrame) -> DataFrame:
    """Every value cell under a date-serial header of a conditional sheet as one row, with its
    row's STATION text, NO. text and alias text."""
    cond = files_with_prefix(unique_cells(cells), CONDITIONAL_PREFIX)
    heads = headers(cond)
    date_cols = heads.filter(~F.col("header").isin(IDENTIFIER_HEADERS)).select(
        "file", "sheet", "col", serial_to_date("header").alias("date"))
    alias = resolve_column_alias(cells).select("file", "sheet", "alias_col")
    id_heads = heads.filter(F.col("header").isin(STATION_HEADER, NUMBER_HEADER)).unionByName(
        alias.filter(F.col("alias_col").isNotNull()).select(
            "file", "sheet", F.col("alias_col").alias("col"), F.lit("_alias").alias("header")))
    body = cond.filter(F.col("row") > 1)
    ids = (body.join(id_heads, ["file", "sheet", "col"])
           .groupBy("file", "sheet", "row")
           .agg(F.max(F.when(F.col("header") == STATION_HEADER, F.col("value"))).alias("station"),
                F.max(F.when(F.col("header") == NUMBER_HEADER, F.col("value"))).alias("sub_station"),
                F.max(F.when(F.col("header") == "_alias", F.col("value")))
                .alias("alternative_station_name")))
    values = body.join(date_cols, ["file", "sheet", "col"])
    return values.join(ids, ["file", "sheet", "row"], "left")


def cast_and_drop_missing(long_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a numeric ``fib_conc``, zero kept; rejected rows with their text)."""
    parsed = long_rows.withColumn("fib_conc", parse_decimal("value"))
    kept = drop_missing(parsed, "fib_conc")
    rejected = parsed.filter(F.col("fib_conc").isNull() & non_empty(F.trim(F.col("value"))))
    return kept, rejected.select(*CELL_KEY, "value")


def conditional_rows(cells: DataFrame, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Conditional cells on or after ``floor`` in the cleaned layout, before the coliform filter."""
    long_rows = unpivot_date_columns(cells).filter(non_empty(F.trim(F.col("value"))))
    dated = long_rows.filter(F.col("date") >= F.lit(floor))
    return dated.select(
        F.lit("conditional").alias("monitoring_type"), area_code_from_file("file").alias("grow_area"),
        "alternative_station_name", "station", "sub_station", "date",
        F.lit(None).cast("string").alias("tide"), F.lit(None).cast("double").alias("salinity"),
        F.lit(None).cast("double").alias("temp"), parse_decimal("value").alias("fib_conc"),
        dataset_name("file").alias("file_name"), *CELL_KEY, "value")


def has_fc() -> Column:
    return is_present("fib_conc")


def clean_routine(cells: DataFrame) -> DataFrame:
    return sort_rows(routine_rows(cells).filter(has_fc()).select(*CLEAN_COLUMNS), "date")


def clean_conditional(cells: DataFrame, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    return conditional_rows(cells, floor).filter(has_fc()).select(*CLEAN_COLUMNS)


def audit_missing(cells: DataFrame, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Cleaned rows of both programmes (before the coliform filter) lacking a station, date or
    coliform value, with the names of what is missing."""
    rows = union_sources(routine_rows(cells).select(*CLEAN_COLUMNS),
                         conditional_rows(cells, floor).select(*CLEAN_COLUMNS))
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in
                                 ("station", "date", "fib_conc")]), lambda x: x.isNotNull())
    return (rows.select("file_name", "station", "date", "fib_conc", missing.alias("missing"))
            .filter(F.size("missing") > 0))


MERGED_RENAMES = {"date": "sample_date", "fib_conc": "fc"}


def merge_programs(routine: DataFrame, conditional: DataFrame) -> DataFrame:
    """Bag union by column name, ordered by date (NULLs last), renamed for upload."""
    stacked = union_sources(routine.select(*CLEAN_COLUMNS), conditional.select(*CLEAN_COLUMNS))
    return sort_rows(stacked.withColumnsRenamed(MERGED_RENAMES), "sample_date")


def merge_workbook_folder(spark: SparkSession, folder: str, out_path: str | None = None,
                          floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Clean and merge both programmes straight from a folder of ``.xlsx`` workbooks: the
    workbooks are unpacked once into the cell table (kept for the two programmes), cleaned, stacked
    by date and written as one CSV; returns the rows read back."""
    cells = scan_workbooks(spark, folder).persist()
    merged = merge_programs(clean_routine(cells), clean_conditional(cells, floor))
    path = write_ordered_csv(merged, out_path or new_output_path(spark, "nc-merged-csv"),
                             ["sample_date"])
    cells.unpersist()
    return read_csv_lines(spark, path, merged.schema)


LOADED_COLUMNS = ["sample_datetime", "date_only", "station_name", "area_name", "reason", "type", "units",
                  "value"]


def programme_measures(cells: DataFrame, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """One row for each value of the merged programmes, with its place in ``_order`` and a
    ``reject_reason`` for rows without a date or station."""
    routine = routine_rows(cells).filter(has_fc()).withColumn("col", F.lit(0))
    rows = routine.unionByName(conditional_rows(cells, floor).filter(has_fc()).drop("value"))
    is_routine = F.col("monitoring_type") == "routine"
    values = F.array(*[F.struct(F.lit(t).alias("type"), F.lit(u).alias("units"), F.col(c).alias("value"))
                       for c, t, u in NC_MEASURES])
    return rows.select(
        F.col("date").cast("timestamp_ntz").alias("sample_datetime"), F.lit(True).alias("date_only"),
        F.col("station").alias("station_name"), F.col("grow_area").alias("area_name"),
        F.when(is_routine, REASON_ROUTINE).otherwise(REASON_CONDITIONAL).alias("reason"),
        F.struct((~is_routine).alias("programme"), *CELL_KEY).alias("_order"),
        F.when(F.col("date").isNull(), "no_date").when(F.col("station").isNull(), "no_station")
        .alias("reject_reason"), F.inline(values)).filter(F.col("value").isNotNull())


def load_programmes(spark: SparkSession, cells: DataFrame, areas: DataFrame, stations: DataFrame,
                    samples: DataFrame, load_time: dt.datetime = dimensions.DEFAULT_LOAD_TIME,
                    out_dir: str | None = None) -> DataFrame:
    """Load both programmes' coliform counts, salinities and temperatures; returns the added samples.

    Stations are known by their exact name. A value is skipped when its day, station and type have a
    stored surface sample or an earlier value. Writes next areas, stations and samples, and the rejected
    and skipped values with a reason, under ``out_dir``.
    """
    out_dir = out_dir or new_output_path(spark, "nc-load")
    measures = programme_measures(cells).persist()
    good = measures.filter(F.col("reject_reason").isNull())

    write_table(dimensions.ensure_areas(areas, dimensions.area_candidates(good, "area_name", STATE), load_time),
                f"{out_dir}/areas")
    nc_areas = (spark.read.parquet(f"{out_dir}/areas").filter(F.col("state") == STATE)
                .groupBy(F.col("name").alias("area_name")).agg(F.min("id").alias("area_id")))
    unseen = good.withColumnRenamed("station_name", "name").join(
        stations.filter(F.col("state") == STATE).select("name"), "name", "left_anti")
    firsts = unseen.groupBy("name").agg(F.min_by("area_name", "_order").alias("area_name"))
    none = F.lit(None)
    candidates = firsts.join(nc_areas, "area_name", "left").select(
        "name", F.lit(STATE).alias("state"), "area_id", none.alias("lat"), none.alias("long"),
        none.alias("active"))
    write_table(stations.select(*dimensions.STATION_COLUMNS).unionByName(
        dimensions.new_station_rows(stations, candidates, load_time, ["name"])), f"{out_dir}/stations")

    key = ["sample_datetime", "station_name", "type"]
    firsts = merge.batch_winners(good, key, order="_order")
    stored = merge.stored_keys_by_name(
        samples, stations.filter(F.col("state") == STATE).select("id", "name"),
        firsts.withColumnRenamed("station_name", "name"), ["name"], ["sample_datetime", "type"],
        where=F.col("sample_depth_type").isNull()).withColumnRenamed("name", "station_name")
    ids = (spark.read.parquet(f"{out_dir}/stations").filter(F.col("state") == STATE)
           .groupBy(F.col("name").alias("station_name")).agg(F.min("id").alias("station_id")))
    write_table(merge.new_keys_only(firsts, stored, key).join(ids, "station_name"), f"{out_dir}/samples_added")
    added = spark.read.parquet(f"{out_dir}/samples_added")

    taken = added.select(*key, F.col("_order").alias("_taken"))
    skipped = good.drop("reject_reason").join(taken, key, "left").filter(
        F.col("_taken").isNull() | (F.col("_taken") != F.col("_order"))).withColumn(
        "reject_reason", F.when(F.col("_taken").isNull(), "stored").otherwise("repeated"))
    write_table(measures.filter(F.col("reject_reason").isNotNull()).unionByName(skipped.drop("_taken"))
                .select("_order.*", *LOADED_COLUMNS, "reject_reason"), f"{out_dir}/rejects")
    measures.unpersist()
    write_loaded_samples(samples, added, load_time, f"{out_dir}/samples")
    return added.select(*LOADED_COLUMNS)


# Jobs over a data folder.

def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nc_cells")


def parse_file_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_file_names(_cells(spark, data_dir))


def normalize_headers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_headers(_cells(spark, data_dir))


def sheet_to_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_to_table(_cells(spark, data_dir))


def resolve_column_alias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_column_alias(_cells(spark, data_dir))


def unpivot_date_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_date_columns(_cells(spark, data_dir)).select(*CELL_KEY, "station", "date", "value")


def serial_to_date_job(spark: SparkSession, data_dir: str, floor: dt.date = DEFAULT_FLOOR) -> DataFrame:
    """Distinct conditional header texts that are whole serials of at least 61, as dates."""
    heads = headers(files_with_prefix(_cells(spark, data_dir), CONDITIONAL_PREFIX))
    texts = heads.select("header").distinct().filter(parse_whole("header") >= 61)
    return texts.select("header", serial_to_date("header").alias("date")).select(
        "header", "date", (F.col("date") >= F.lit(floor)).alias("kept"))


def cast_and_drop_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric conditional values; the rejected text is written as a table."""
    kept, rejected = cast_and_drop_missing(unpivot_date_columns(_cells(spark, data_dir)))
    write_table(rejected, new_output_path(spark, "nc-rejected-values"))
    return kept.select(*CELL_KEY, "fib_conc")


def clean_routine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routine extracts cleaned; rows lacking a coliform value are written as a list."""
    cells = _cells(spark, data_dir)
    write_table(routine_rows(cells).filter(~has_fc()), new_output_path(spark, "nc-routine-no-fc"))
    return clean_routine(cells)


def clean_conditional_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional cross-tabs cleaned; non-numeric readings are written with their text."""
    cells = _cells(spark, data_dir)
    rows = conditional_rows(cells)
    write_table(rows.filter(~has_fc()).select(*CELL_KEY, "value"),
                new_output_path(spark, "nc-conditional-rejects"))
    return rows.filter(has_fc()).select(*CLEAN_COLUMNS)


def audit_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_missing(_cells(spark, data_dir))


def load_programmes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the merged programmes into the samples table; returns the added samples."""
    return load_programmes(spark, _cells(spark, data_dir), *[read_table(spark, data_dir, t) for t in (
        "growing_areas", "sampling_stations", "stored_samples")])


def merge_programs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both programmes stacked by date and written as one CSV; returns the rows read back."""
    cells = _cells(spark, data_dir)
    merged = merge_programs(clean_routine(cells), clean_conditional(cells))
    path = write_ordered_csv(merged, new_output_path(spark, "nc-merged-csv"), ["sample_date"])
    return read_csv_lines(spark, path, merged.schema)


PARSE_FILE_NAME_SQL = """
SELECT DISTINCT file, upper(substr(file, 6, 2)) AS area_code,
       regexp_replace(file, '\\.[^.]*$', '') AS dataset
FROM nc_cells
"""

RESOLVE_COLUMN_ALIAS_SQL = """
WITH cells AS (SELECT DISTINCT file, sheet, row, col, value FROM nc_cells WHERE file LIKE 'COND\\_%' ESCAPE '\\'),
sheets AS (SELECT DISTINCT file, sheet FROM cells),
aliases AS (
  SELECT file, sheet, value AS alias_header, col AS alias_col,
         row_number() OVER (PARTITION BY file, sheet ORDER BY
           CASE value WHEN '2018 Sta. #' THEN 1 WHEN 'New Station' THEN 2 ELSE 3 END, col) AS rn
  FROM cells WHERE row = 1 AND value IN ('2018 Sta. #', 'New Station', 'NEW STATION')
)
SELECT s.file, s.sheet, a.alias_header, a.alias_col
FROM sheets s LEFT JOIN aliases a ON a.file = s.file AND a.sheet = s.sheet AND a.rn = 1
"""

SERIAL_TO_DATE_SQL = """
SELECT header,
       DATE '1899-12-30' + TRY_CAST(regexp_extract(header, '^([+-]?[0-9]+)', 1) AS INT) AS date,
       DATE '1899-12-30' + TRY_CAST(regexp_extract(header, '^([+-]?[0-9]+)', 1) AS INT)
         >= DATE '1993-01-07' AS kept
FROM (SELECT DISTINCT value AS header FROM nc_cells WHERE row = 1 AND file LIKE 'COND\\_%' ESCAPE '\\')
WHERE regexp_matches(header, '^[+-]?[0-9]+(\\.0+)?$')
  AND TRY_CAST(regexp_extract(header, '^([+-]?[0-9]+)', 1) AS BIGINT) >= 61
"""
