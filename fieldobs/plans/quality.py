"""Quality jobs over the stored tables: constraint checks and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fieldobs.operators import quality
from fieldobs.operators.merge import SAMPLE_KEY
from fieldobs.schemas import SAMPLES
from fieldobs.sources.tables import read_table


def check_unique_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample keys held by more than one stored row (NULLs equal), with the rows' sorted ids."""
    samples = read_table(spark, data_dir, "stored_samples")
    return quality.check_unique(samples, SAMPLE_KEY).select(*SAMPLE_KEY, "n_rows", "ids")


def duplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored sample whose key is shared with another row."""
    samples = read_table(spark, data_dir, "stored_samples")
    return quality.duplicate_rows(samples, SAMPLE_KEY).select(
        "id", "sample_datetime", "station_id", "type", "sample_depth_type", "value",
        "row_update_date")


def check_foreign_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL references without a parent: samples to stations, stations and class history to
    areas."""
    samples = read_table(spark, data_dir, "stored_samples")
    stations = read_table(spark, data_dir, "sampling_stations")
    areas = read_table(spark, data_dir, "growing_areas")
    history = read_table(spark, data_dir, "area_class_history")
    return (quality.check_foreign_keys(samples, "stored_samples", "station_id", stations)
            .unionByName(quality.check_foreign_keys(stations, "sampling_stations", "area_id", areas))
            .unionByName(quality.check_foreign_keys(history, "area_class_history", "area_id", areas)))


def check_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and text-length violations of the stored tables' constrained columns."""
    areas = read_table(spark, data_dir, "growing_areas")
    stations = read_table(spark, data_dir, "sampling_stations")
    samples = read_table(spark, data_dir, "stored_samples")
    return (quality.check_columns(areas, "growing_areas", {"id": None, "name": 50, "state": 2})
            .unionByName(quality.check_columns(stations, "sampling_stations",
                                               {"id": None, "name": 50, "state": 2}))
            .unionByName(quality.check_columns(samples, "stored_samples",
                                               {"id": None, "flag": 50, "sample_depth_type": 2})))


def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the stored samples with exact quartiles."""
    return quality.profile_columns(read_table(spark, data_dir, "stored_samples"), exact=True)


def profile_columns_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the stored samples with sketch quartiles (rank error 0.01%)."""
    return quality.profile_columns(read_table(spark, data_dir, "stored_samples"), exact=False)


CHECK_UNIQUE_SAMPLES_SQL = """
SELECT sample_datetime, station_id, type, sample_depth_type, count(*) AS n_rows,
       list_sort(list(id)) AS ids
FROM stored_samples
GROUP BY sample_datetime, station_id, type, sample_depth_type
HAVING count(*) > 1
"""

DUPLICATE_ROWS_SQL = """
SELECT id, sample_datetime, station_id, type, sample_depth_type, value, row_update_date
FROM (SELECT *, count(*) OVER (PARTITION BY sample_datetime, station_id, type, sample_depth_type) AS c
      FROM stored_samples)
WHERE c > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'stored_samples' AS child_table, 'station_id' AS child_column, s.id AS child_id,
       s.station_id AS missing_id
FROM stored_samples s
WHERE s.station_id IS NOT NULL AND s.station_id NOT IN (SELECT id FROM sampling_stations WHERE id IS NOT NULL)
UNION ALL
SELECT 'sampling_stations', 'area_id', st.id, st.area_id
FROM sampling_stations st
WHERE st.area_id IS NOT NULL AND st.area_id NOT IN (SELECT id FROM growing_areas WHERE id IS NOT NULL)
UNION ALL
SELECT 'area_class_history', 'area_id', h.id, h.area_id
FROM area_class_history h
WHERE h.area_id IS NOT NULL AND h.area_id NOT IN (SELECT id FROM growing_areas WHERE id IS NOT NULL)
"""

CHECK_COLUMNS_SQL = """
SELECT 'growing_areas' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, 0 AS too_long FROM growing_areas
UNION ALL SELECT 'growing_areas', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE length(name) > 50) FROM growing_areas
UNION ALL SELECT 'growing_areas', 'state', count(*) FILTER (WHERE state IS NULL), count(*) FILTER (WHERE length(state) > 2) FROM growing_areas
UNION ALL SELECT 'sampling_stations', 'id', count(*) FILTER (WHERE id IS NULL), 0 FROM sampling_stations
UNION ALL SELECT 'sampling_stations', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FILTER (WHERE length(name) > 50) FROM sampling_stations
UNION ALL SELECT 'sampling_stations', 'state', count(*) FILTER (WHERE state IS NULL), count(*) FILTER (WHERE length(state) > 2) FROM sampling_stations
UNION ALL SELECT 'stored_samples', 'id', count(*) FILTER (WHERE id IS NULL), 0 FROM stored_samples
UNION ALL SELECT 'stored_samples', 'flag', count(*) FILTER (WHERE flag IS NULL), count(*) FILTER (WHERE length(flag) > 50) FROM stored_samples
UNION ALL SELECT 'stored_samples', 'sample_depth_type', count(*) FILTER (WHERE sample_depth_type IS NULL), count(*) FILTER (WHERE length(sample_depth_type) > 2) FROM stored_samples
"""


def _profile_sql(schema: T.StructType, table: str) -> str:
    """One SELECT per column of ``schema``: counts, and for numbers and times (epoch seconds) the
    extremes, quartiles (linear between order statistics) and mean of non-missing values."""
    parts = []
    for f in schema.fields:
        name, dtype = f.name, f.dataType
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            v = f"epoch_us({name}) / 1e6"
            miss = f"{name} IS NULL"
        elif isinstance(dtype, T.NumericType):
            v = f"CASE WHEN isnan({name}::DOUBLE) THEN NULL ELSE {name}::DOUBLE END"
            miss = f"{name} IS NULL OR isnan({name}::DOUBLE)"
        else:
            v, miss = None, f"{name} IS NULL"
        head = (f"SELECT '{name}' AS column_name, '{dtype.simpleString()}' AS data_type, "
                f"count(*) AS n, count(*) FILTER (WHERE {miss}) AS n_missing")
        if v is None:
            stats = ", ".join(f"NULL::DOUBLE AS {c}" for c in ("min", "q1", "median", "mean", "q3", "max"))
        else:
            stats = (f"min({v}) AS min, quantile_cont({v}, 0.25) AS q1, "
                     f"quantile_cont({v}, 0.5) AS median, avg({v}) AS mean, "
                     f"quantile_cont({v}, 0.75) AS q3, max({v}) AS max")
        parts.append(f"{head}, {stats} FROM {table}")
    return "\nUNION ALL\n".join(parts)


# The exact profile of the stored samples stated in SQL (DuckDB dialect).
PROFILE_COLUMNS_SQL = _profile_sql(SAMPLES, "stored_samples")
