"""Georgia sheet loader and its steps.

The GA sheet has one row per visit: station number, unpadded ``M/d/yyyy`` date, a time in several
spellings, position, tube and tide codes and six measures. Stations are placed in growing areas by
locating their projected position in the county outlines (UTM zone 17N).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.functions.codes import (CLASS_APPROVED, DEFAULT_STRATEGY, DEFAULT_STRATEGY_ID, METHOD_3_TUBE,
                                      REASON_ROUTINE, TIDE_STAGES, decode_tide_ordinal,
                                      seed_lookups, tide_ordinal_is_bad)
from fieldobs.functions.datetimes import combine_us_datetime
from fieldobs.functions.numbers import (is_decimal_text, parse_decimal, round_half_away,
                                       round_half_even)
from fieldobs.functions.projection import with_projected_points
from fieldobs.operators import dimensions, merge, spatial
from fieldobs.operators.lookups import ensure_lookup_values
from fieldobs.operators.reshape import GA_MEASURES, unpivot_measures
from fieldobs.plans.loads import write_loaded_samples
from fieldobs.session import new_output_path
from fieldobs.sinks.files import write_table
from fieldobs.operators.sheets import records_by_header
from fieldobs.schemas import GA_SHEET_ROWS
from fieldobs.sources.tables import read_table
from fieldobs.sources.workbooks import scan_workbooks

STATE = "GA"
ROW_ORDER = ["file_name", "row_no"]
GA_FLAG = "0"


def sample_datetime() -> Column:
    return combine_us_datetime("DateCollected", "Time")


def positions(rows: DataFrame) -> DataFrame:
    """Distinct numeric (latitude, longitude) text pairs, parsed and projected to ``x``, ``y``."""
    pairs = (rows.select("Latitude", "Longitude").distinct()
             .select(parse_decimal("Latitude").alias("latitude"),
                     parse_decimal("Longitude").alias("longitude"))
             .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return with_projected_points(pairs, "longitude", "latitude")


def locate_positions(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """``(latitude, longitude, area_name, ordinal)`` for each distinct position inside an outline."""
    located = spatial.assign_area(positions(rows), polygons)
    return located.select("latitude", "longitude", "area_name", "ordinal").distinct()


def with_area(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Rows with the ``area_name`` their position falls in (NULL when unlocated)."""
    located = locate_positions(rows, polygons).select(
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "area_name")
    parsed = (rows.withColumn("_plat", parse_decimal("Latitude"))
              .withColumn("_plon", parse_decimal("Longitude")))
    cond = (parsed["_plat"] == located["_lat"]) & (parsed["_plon"] == located["_lon"])
    return parsed.join(located, cond, "left").drop("_lat", "_lon", "_plat", "_plon")


def carry_forward_area(rows: DataFrame, polygons: DataFrame) -> DataFrame:
    """Each row's area, or the area of the nearest earlier located row of its file."""
    own = with_area(rows, polygons).select("file_name", "row_no", "area_name")
    return spatial.carry_forward(own, "file_name", "row_no", "area_name")


def reject_reason(stamp: Column, area: Column) -> Column:
    return (F.when(stamp.isNull(), F.lit("bad_datetime"))
            .when(F.trim(F.coalesce(F.col("StationID"), F.lit(""))) == "", F.lit("no_station"))
            .when(tide_ordinal_is_bad("TideCode"), F.lit("bad_tide"))
            .when(area.isNull(), F.lit("unlocated")))


def tide_decoding(rows: DataFrame) -> DataFrame:
    """One row per distinct TideCode text: tide id and name, and whether the code is bad."""
    names = F.create_map(*[F.lit(v) for pair in TIDE_STAGES for v in pair])
    codes = rows.select("TideCode").distinct()
    tide = decode_tide_ordinal("TideCode")
    return codes.select("TideCode", tide.alias("tide_id"),
                        F.try_element_at(names, tide).alias("tide_name"),
                        tide_ordinal_is_bad("TideCode").alias("bad"))


SAMPLE_OUTPUT = ["sample_datetime", "station_name", "area_name", "tide", "reason",
                 "fc_analysis_method", "flag", "type", "units", "value", "sample_depth_type",
                 "sample_depth"]


def ingest_sheet_rows(spark: SparkSession, rows: DataFrame, polygons: DataFrame,
                      areas: DataFrame, stations: DataFrame, samples: DataFrame,
                      load_time: dt.datetime = dimensions.DEFAULT_LOAD_TIME,
                      out_dir: str | None = None, carry_forward: bool = False,
                      strategy_id: int = DEFAULT_STRATEGY_ID, store: bool = True) -> DataFrame:
    """Load GA sheet rows: counties become approved areas, unseen stations are added in the area
    that contains them, the sampling strategy is ensured, and six measures per row are loaded as
    routine 3-tube samples with flag ``'0'``. Keys already stored or seen earlier in the sheet are
    skipped. Writes next tables and rejects under ``out_dir``; returns the added samples. Without
    ``store``, the next samples table is left to the caller.

    A row whose position lies in no outline is rejected as ``unlocated``, unless
    ``carry_forward`` is set: then it takes the area of the last located row of its file, as the
    agency's own loader did.
    """
    out_dir = out_dir or new_output_path(spark, "ga-load")
    located = with_area(rows, polygons)
    if carry_forward:
        located = spatial.carry_forward(located, "file_name", "row_no", "area_name").drop("carried")
    located = located.withColumn("sample_datetime", sample_datetime()).persist()
    marked = located.withColumn("reject_reason", reject_reason(F.col("sample_datetime"),
                                                                F.col("area_name")))
    write_table(marked.filter(F.col("reject_reason").isNotNull())
                .select(*ROW_ORDER, "StationID", "reject_reason"), f"{out_dir}/rejects")
    good = marked.filter(F.col("reject_reason").isNull()).withColumn(
        "station_name", F.trim("StationID"))

    counties = dimensions.area_candidates(polygons.filter(F.col("area_name").isNotNull()),
                                          "area_name", STATE, CLASS_APPROVED)
    write_table(dimensions.ensure_areas(areas, counties, load_time), f"{out_dir}/areas")
    next_areas = spark.read.parquet(f"{out_dir}/areas")
    ga_areas = next_areas.filter(F.col("state") == STATE).groupBy("name").agg(
        F.min("id").alias("area_id"))

    placed = good.join(ga_areas, good["area_name"] == ga_areas["name"], "left").drop("name")
    firsts = merge.batch_winners(
        placed.select("station_name", "area_id", F.struct(*ROW_ORDER).alias("_order"),
                      "Latitude", "Longitude"), ["station_name", "area_id"], order="_order")
    candidates = firsts.select(
        F.col("station_name").alias("name"), F.lit(STATE).alias("state"), "area_id",
        round_half_even(parse_decimal("Latitude"), 6).alias("lat"),
        round_half_even(parse_decimal("Longitude"), 6).alias("long"),
        F.lit(True).alias("active"), F.col("_order.file_name").alias("file_name"),
        F.col("_order.row_no").alias("row_no"))
    new_stations = dimensions.new_station_rows(stations, candidates, load_time,
                                               ROW_ORDER + ["name"])
    write_table(stations.select(*dimensions.STATION_COLUMNS).unionByName(new_stations),
                f"{out_dir}/stations")
    next_stations = spark.read.parquet(f"{out_dir}/stations")

    default = spark.createDataFrame([DEFAULT_STRATEGY], "name string, description string")
    write_table(ensure_lookup_values(seed_lookups(spark)["lkp_sample_strategy"], default),
                f"{out_dir}/lkp_sample_strategy")

    measures = unpivot_measures(placed, ROW_ORDER + ["sample_datetime", "station_name",
                                                     "area_name", "area_id", "TideCode"],
                                GA_MEASURES)
    keyed = measures.select(
        "sample_datetime", "station_name", "area_name", "area_id",
        decode_tide_ordinal("TideCode").alias("tide"), F.lit(REASON_ROUTINE).alias("reason"),
        F.lit(METHOD_3_TUBE).alias("fc_analysis_method"), F.lit(GA_FLAG).alias("flag"),
        "type", "units", "value", F.lit(None).cast("string").alias("sample_depth_type"),
        F.lit(None).cast("double").alias("sample_depth"), F.struct(*ROW_ORDER).alias("_order"))
    key = ["sample_datetime", "station_name", "area_id", "type", "sample_depth_type"]
    # The winners are read twice (to narrow the store and to keep new keys): compute them once.
    first = merge.batch_winners(keyed, key, order="_order").drop("_order").persist()

    st = next_stations.filter(F.col("state") == STATE).select("id", "name", "area_id")
    stored_keys = merge.stored_keys_by_name(
        samples, st, first.withColumnRenamed("station_name", "name"), ["name", "area_id"],
        ["sample_datetime", "type", "sample_depth_type"]).withColumnRenamed("name", "station_name")
    added = merge.new_keys_only(first, stored_keys, key)
    ids = st.groupBy(F.col("name").alias("_name"), F.col("area_id").alias("_area")).agg(
        F.min("id").alias("station_id"))
    write_table(added.join(ids, (F.col("station_name") == F.col("_name"))
                           & F.col("area_id").eqNullSafe(F.col("_area")), "left")
                .select("station_id", F.lit(False).alias("date_only"),
                        F.lit(strategy_id).alias("strategy"), *SAMPLE_OUTPUT),
                f"{out_dir}/samples_added")
    first.unpersist()
    located.unpersist()
    loaded = spark.read.parquet(f"{out_dir}/samples_added")
    if store:
        write_loaded_samples(samples, loaded, load_time, f"{out_dir}/samples")
    return loaded.select(*SAMPLE_OUTPUT)


# Sheet columns as the GA workbooks head them, in the row-table layout.
SHEET_FIELDS = [f.name for f in GA_SHEET_ROWS.fields if f.name not in ROW_ORDER]


def sheet_rows_from_cells(cells: DataFrame) -> DataFrame:
    """GA sheet rows from a workbook cell table: the first sheet of each file, fields found by
    their header text wherever the column sits; ``row_no`` is the sheet row."""
    records = records_by_header(cells.filter(F.col("sheet") == 1), {f: f for f in SHEET_FIELDS})
    return records.select(F.col("file").alias("file_name"), F.col("row").cast("int").alias("row_no"),
                          *SHEET_FIELDS)


def ingest_workbook_folder(spark: SparkSession, folder: str, polygons: DataFrame,
                           areas: DataFrame, stations: DataFrame, samples: DataFrame,
                           load_time: dt.datetime = dimensions.DEFAULT_LOAD_TIME,
                           out_dir: str | None = None, carry_forward: bool = False) -> DataFrame:
    """:func:`ingest_sheet_rows` straight from a folder of GA ``.xlsx`` workbooks."""
    rows = sheet_rows_from_cells(scan_workbooks(spark, folder)).persist()
    added = ingest_sheet_rows(spark, rows, polygons, areas, stations, samples, load_time, out_dir,
                              carry_forward)
    rows.unpersist()
    return added


# Jobs over a data folder.

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ga_sheet_rows")


def combine_us_datetime_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).select(*ROW_ORDER, sample_datetime().alias("sample_datetime"))


def decode_tide_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tide_decoding(_rows(spark, data_dir))


def unpivot_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_measures(_rows(spark, data_dir), ROW_ORDER, GA_MEASURES).select(
        *ROW_ORDER, "type", "units", "value")


def project_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = read_table(spark, data_dir, "sampling_stations").filter(
        F.col("lat").isNotNull() & F.col("long").isNotNull())
    return with_projected_points(stations, "long", "lat", "easting", "northing").select(
        "id", "easting", "northing")


def polygon_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.polygon_bounds(read_table(spark, data_dir, "area_polygons"))


def polygons_from_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area outlines from the vertex rows of a GIS export."""
    return spatial.polygons_from_vertices(read_table(spark, data_dir, "area_vertices"))


def assign_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_positions(_rows(spark, data_dir), read_table(spark, data_dir, "area_polygons"))


def carry_forward_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carry_forward_area(_rows(spark, data_dir), read_table(spark, data_dir, "area_polygons"))


def ensure_classified_areas_job(spark: SparkSession, data_dir: str,
                                load_time: dt.datetime = dimensions.DEFAULT_LOAD_TIME) -> DataFrame:
    counties = dimensions.area_candidates(read_table(spark, data_dir, "area_polygons"), "area_name",
                                          STATE, CLASS_APPROVED, keep_empty=True)
    return dimensions.ensure_areas(read_table(spark, data_dir, "growing_areas"), counties, load_time)


def ingest_geolocated_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GA sheet rows of a data folder; returns the samples the load adds."""
    return ingest_sheet_rows(spark, _rows(spark, data_dir),
                             read_table(spark, data_dir, "area_polygons"),
                             read_table(spark, data_dir, "growing_areas"),
                             read_table(spark, data_dir, "sampling_stations"),
                             read_table(spark, data_dir, "stored_samples"))


def round_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of FL and GA rows rounded to the state's stored precision (4 and 6 places)."""
    fl = read_table(spark, data_dir, "fl_depth_rows")
    ga = _rows(spark, data_dir)
    fl_out = fl.filter(is_decimal_text("latitude") & is_decimal_text("longitude")).select(
        F.lit("FL").alias("source"), "file_name", F.col("line_no").alias("row_no"),
        round_half_away("latitude", 4).alias("lat"), round_half_away("longitude", 4).alias("long"))
    ga_out = ga.filter(is_decimal_text("Latitude") & is_decimal_text("Longitude")).select(
        F.lit("GA").alias("source"), "file_name", "row_no",
        round_half_away("Latitude", 6).alias("lat"), round_half_away("Longitude", 6).alias("long"))
    return fl_out.unionByName(ga_out)


COMBINE_US_DATETIME_SQL = """
WITH p AS (
  SELECT file_name, row_no, trim(DateCollected) AS d, trim("Time") AS t FROM ga_sheet_rows
), parts AS (
  SELECT file_name, row_no,
         CASE WHEN regexp_matches(d, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN try_strptime(d, '%m/%d/%Y') END AS day,
         CASE
           WHEN regexp_matches(t, '^[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$') THEN
             CASE WHEN split_part(t, ':', 1)::INT < 24 AND split_part(t, ':', 2)::INT < 60
                       AND coalesce(nullif(split_part(t, ':', 3), '')::INT, 0) < 60
                  THEN split_part(t, ':', 1)::INT * 3600 + split_part(t, ':', 2)::INT * 60
                       + coalesce(nullif(split_part(t, ':', 3), '')::INT, 0) END
           WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$') THEN
             CASE WHEN split_part(split_part(t, ' ', 2), ':', 1)::INT < 24 THEN
               split_part(split_part(t, ' ', 2), ':', 1)::INT * 3600
               + split_part(split_part(t, ' ', 2), ':', 2)::INT * 60
               + coalesce(nullif(split_part(split_part(t, ' ', 2), ':', 3), '')::INT, 0) END
           WHEN regexp_matches(t, '^(0?\\.[0-9]+|0(\\.[0-9]*)?)$') THEN round(t::DOUBLE * 86400)::INT
         END AS secs
  FROM p
)
SELECT file_name, row_no, day + to_seconds(secs) AS sample_datetime FROM parts
"""

DECODE_TIDE_ORDINAL_SQL = """
SELECT TideCode,
       CASE WHEN regexp_matches(trim(TideCode), '^[0-9]+$') AND TRY_CAST(trim(TideCode) AS INT) BETWEEN 1 AND 8
            THEN TRY_CAST(trim(TideCode) AS INT) END AS tide_id,
       CASE WHEN regexp_matches(trim(TideCode), '^[0-9]+$') AND TRY_CAST(trim(TideCode) AS INT) BETWEEN 1 AND 8
            THEN ['HIGH', '3/4 FLD', '1/4 EBB', '1/2 FLD', '1/2 EBB', '1/4 FLD', 'LOW', '3/4 EBB'][TRY_CAST(trim(TideCode) AS INT)] END AS tide_name,
       coalesce(trim(TideCode) <> ''
                AND NOT (regexp_matches(trim(TideCode), '^[0-9]+$') AND TRY_CAST(trim(TideCode) AS INT) BETWEEN 1 AND 8),
                false) AS bad
FROM (SELECT DISTINCT TideCode FROM ga_sheet_rows)
"""

POLYGON_BOUNDS_SQL = """
SELECT ordinal, area_name, len(rings)::INT AS n_rings,
       list_sum([len(r) for r in rings])::INT AS n_vertices,
       list_min([p.x for p in flatten(rings)]) AS min_x, list_min([p.y for p in flatten(rings)]) AS min_y,
       list_max([p.x for p in flatten(rings)]) AS max_x, list_max([p.y for p in flatten(rings)]) AS max_y
FROM area_polygons
"""

_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"

UNPIVOT_MEASURES_SQL = f"""
SELECT file_name, row_no, m.type, m.units, m.txt::DOUBLE AS value
FROM ga_sheet_rows,
     LATERAL (VALUES (1, 1, FecalColiform), (2, 2, Temp), (3, 3, Salinity), (4, 4, Conductivity),
                     (5, 5, "DO"), (6, NULL, pH)) AS m(type, units, txt)
WHERE regexp_matches(m.txt, {_NUMBER})
"""

ROUND_COORDINATES_SQL = f"""
SELECT 'FL' AS source, file_name, line_no AS row_no,
       round(latitude::DECIMAL(38,18), 4)::DOUBLE AS lat,
       round(longitude::DECIMAL(38,18), 4)::DOUBLE AS long
FROM fl_depth_rows
WHERE regexp_matches(latitude, {_NUMBER}) AND regexp_matches(longitude, {_NUMBER})
UNION ALL
SELECT 'GA', file_name, row_no, round(Latitude::DECIMAL(38,18), 6)::DOUBLE,
       round(Longitude::DECIMAL(38,18), 6)::DOUBLE
FROM ga_sheet_rows
WHERE regexp_matches(Latitude, {_NUMBER}) AND regexp_matches(Longitude, {_NUMBER})
"""
