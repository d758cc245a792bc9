"""Declared schemas of the stored tables and the raw feeds.

Tables are read with these schemas instead of inferred ones, so a loader never depends on what a file
happens to contain. Timestamps are ``timestamp_ntz`` holding Eastern Standard wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _B = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AREAS = _struct(("id", _L), ("row_update_date", _TS), ("name", _S), ("state", _S),
                ("classification_id", _I))

STATIONS = _struct(("id", _L), ("row_update_date", _TS), ("name", _S), ("state", _S),
                   ("area_id", _L), ("lat", _D), ("long", _D), ("active", _B))

# Columns a sample carries besides its id and load time.
SAMPLE_BODY = [("sample_datetime", _TS), ("date_only", _B), ("station_id", _L), ("tide", _I),
               ("strategy", _I), ("reason", _I), ("fc_analysis_method", _I), ("type", _I),
               ("units", _I), ("value", _D), ("flag", _S), ("sample_depth_type", _S),
               ("sample_depth", _D)]

SAMPLES = _struct(("id", _L), ("row_update_date", _TS), *SAMPLE_BODY)

# A load batch: samples in the stored layout, with the source order and load time instead of id.
INCOMING_SAMPLES = _struct(("record_seq", _L), ("loaded_at", _TS), *SAMPLE_BODY)

CLASS_HISTORY = _struct(("id", _L), ("area_id", _L), ("classification", _I), ("current", _B),
                        ("start_date", _TS), ("end_date", _TS), ("comments", _S))

CLOSURE_HISTORY = _struct(("id", _L), ("area_id", _L), ("current", _B), ("start_date", _TS),
                          ("end_date", _TS), ("comments", _S))

POINT = T.StructType([T.StructField("x", _D), T.StructField("y", _D)])
POLYGONS = _struct(("ordinal", _L), ("area_name", _S),
                   ("rings", T.ArrayType(T.ArrayType(POINT))))

# A GIS export of outlines, one row for each vertex in no particular order.
AREA_VERTICES = _struct(("ordinal", _L), ("area_name", _S), ("ring_no", _I), ("vertex_no", _I),
                        ("x", _D), ("y", _D))

FL_DEPTH_ROWS = _struct(("file_name", _S), ("line_no", _I), ("record_id", _S), ("sample_date", _S),
                        ("sample_time", _S), ("area_name", _S), ("lease_note", _S),
                        ("bottom_depth", _S), ("fecal_coliform", _S), ("surface_salinity", _S),
                        ("surface_temperature", _S), ("surface_do", _S), ("bottom_salinity", _S),
                        ("bottom_temperature", _S), ("bottom_do", _S), ("ph", _S),
                        ("station_name", _S), ("latitude", _S), ("longitude", _S))

# The FL depth CSV binds columns by position; these are the names given to positions 0..16.
FL_DEPTH_CSV_LAYOUT = [field.name for field in FL_DEPTH_ROWS.fields[2:]]

GA_SHEET_ROWS = _struct(("file_name", _S), ("row_no", _I), ("StationID", _S),
                        ("DateCollected", _S), ("Time", _S), ("Latitude", _S), ("Longitude", _S),
                        ("TubeCode", _S), ("TideCode", _S), ("FecalColiform", _S), ("Temp", _S),
                        ("Salinity", _S), ("Conductivity", _S), ("DO", _S), ("pH", _S))

FEED_SITES = _struct(("OBJECTID", _L), ("STAT", _S), ("SF_AREA", _S), ("LONGITUDE", _D),
                     ("LATITUDE", _D))

FEED_RECORDS = _struct(("request_key", _S), ("page", _I), ("fetched_at", _TS), ("status", _I),
                       ("body", _S))

# Attributes of one feature of a record response, all kept as text.
FEED_ATTRIBUTES = ["id", "Station", "ProjectYear", "SF_Date", "SF_Time", "Tide", "Type", "FCMPN",
                   "Water", "Air", "Salinity", "Wind"]

NC_CELLS = _struct(("file", _S), ("sheet", _I), ("row", _I), ("col", _I), ("value", _S))

# The cleaned layout shared by the NC routine and conditional programmes.
NC_CLEAN = _struct(("monitoring_type", _S), ("grow_area", _S), ("alternative_station_name", _S),
                   ("station", _S), ("sub_station", _S), ("date", T.DateType()), ("tide", _S),
                   ("salinity", _D), ("temp", _D), ("fib_conc", _D), ("file_name", _S))

TABLE_SCHEMAS = {
    "growing_areas": AREAS,
    "sampling_stations": STATIONS,
    "stored_samples": SAMPLES,
    "incoming_samples": INCOMING_SAMPLES,
    "area_class_history": CLASS_HISTORY,
    "area_polygons": POLYGONS,
    "area_vertices": AREA_VERTICES,
    "fl_depth_rows": FL_DEPTH_ROWS,
    "ga_sheet_rows": GA_SHEET_ROWS,
    "feed_sites": FEED_SITES,
    "feed_records": FEED_RECORDS,
    "feed_revisions": FEED_RECORDS,
    "nc_cells": NC_CELLS,
}

# Text-length limits of the stored tables' columns.
TEXT_LIMITS = {"state": 2, "sample_depth_type": 2, "name": 50, "flag": 50, "long_name": 100,
               "comments": 400, "description": 400}
