"""Finding and mending what the stored tables' schema would have refused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.functions.codes import (METHODS, REASONS, SAMPLE_TYPES, TIDE_RANGES, TIDE_STAGES, UNITS)
from fieldobs.functions.projection import with_projected_points
from fieldobs.operators import spatial
from fieldobs.operators.merge import SAMPLE_KEY, null_safe_match
from fieldobs.operators.quality import repeated_keys
from fieldobs.schemas import SAMPLES, TEXT_LIMITS
from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table

#: Sample columns that refer to a code table, with its rows.
CODES = {"tide": TIDE_STAGES + TIDE_RANGES, "reason": REASONS, "fc_analysis_method": METHODS, "type": SAMPLE_TYPES,
         "units": UNITS}


def judged_samples(samples: DataFrame, stations: DataFrame, strategies: DataFrame) -> DataFrame:
    """Samples with ``removed_for``, why the schema refuses them, or NULL.

    That is the first of: a reference without a parent (``unknown_<column>``), an overlong text
    (``long_<column>``), and ``repeated_key`` if another sample that may stay has the key and a smaller id.
    """
    rows = samples
    for column, parents in (("station_id", stations), ("strategy", strategies)):
        ids = parents.select(F.col("id").alias(f"_{column}")).distinct()
        rows = rows.join(ids, rows[column] == ids[f"_{column}"], "left")
    reason: Column = F.when(F.lit(False), F.lit(""))
    for column in ("station_id", "strategy"):
        reason = reason.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), F.lit(f"unknown_{column}"))
    for column, table in CODES.items():
        reason = reason.when(~F.col(column).isin([row[0] for row in table]), F.lit(f"unknown_{column}"))
    for column in ("flag", "sample_depth_type"):
        reason = reason.when(F.char_length(column) > TEXT_LIMITS[column], F.lit(f"long_{column}"))
    rows = rows.select(*SAMPLES.names, reason.alias("removed_for"))
    # Only keys that several samples hold are looked at row by row.
    sound = rows.filter("removed_for IS NULL")
    again = repeated_keys(sound, SAMPLE_KEY, F.min("id").alias("_least")).select(
        *[F.col(k).alias("_r_" + k) for k in SAMPLE_KEY], "_least")
    late = F.when(F.col("id") > F.col("_least"), F.lit("repeated_key"))
    return rows.join(again, null_safe_match(rows, again, SAMPLE_KEY, "_r_"), "left").select(
        *SAMPLES.names, F.coalesce("removed_for", late).alias("removed_for"))


def repair_samples(samples: DataFrame, stations: DataFrame, strategies: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """The samples that the schema allows, unchanged. Kept and removed rows are written together under
    ``out_dir``, parted by the reason ``removed_for``; repairing the result again removes nothing."""
    spark = samples.sparkSession
    path = out_dir or new_output_path(spark, "repaired-samples")
    judged_samples(samples, stations, strategies).write.partitionBy("removed_for").parquet(path)
    return spark.read.parquet(path).filter("removed_for IS NULL").select(SAMPLES.names)


def audit_station_areas(stations: DataFrame, areas: DataFrame, outlines: DataFrame) -> DataFrame:
    """Each station's stored area beside the names of all outlines that contain its position.

    ``outlines`` has ``area_name`` and ``rings`` in metres; equal ordinals are no matter. ``verdict`` is ``no position``,
    ``outside`` (of all outlines), ``agrees`` if the outlines' only name is the stored one, else ``differs``.
    """
    outlines = outlines.select(F.xxhash64("ordinal", "rings").alias("ordinal"), "area_name", "rings")
    real = F.col("lat").between(-90, 90) & F.col("long").between(-180, 180)
    points = with_projected_points(stations.filter(real), "long", "lat").select("id", "x", "y")
    found = spatial.containing_outlines(points, outlines).groupBy("id").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_set("area_name")).alias("names"))
    stored = areas.select(F.col("id").alias("area_id"), F.col("name").alias("stored_area"))
    names = F.coalesce("names", F.array().cast("array<string>"))
    verdict = (F.when(~F.coalesce(real, F.lit(False)), "no position").when(F.col("n").isNull(), "outside")
               .when(names == F.array("stored_area"), "agrees").otherwise("differs"))
    return stations.join(stored, "area_id", "left").join(found, "id", "left").select(
        "id", "name", "state", "stored_area", F.coalesce("n", F.lit(0)).alias("n_outlines"),
        names.alias("found_areas"), verdict.alias("verdict"))


# Jobs over a data folder.

def repair_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_samples(*[read_table(spark, data_dir, t) for t in (
        "stored_samples", "sampling_stations", "sample_strategies")])


def audit_station_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stations against the county outlines and those of the GIS export."""
    columns = ["ordinal", "area_name", "rings"]
    exported = spatial.polygons_from_vertices(read_table(spark, data_dir, "area_vertices")).select(
        (-F.col("ordinal") - 1).alias("ordinal"), "area_name", "rings")
    outlines = read_table(spark, data_dir, "area_polygons").select(columns).unionByName(exported)
    return audit_station_areas(read_table(spark, data_dir, "sampling_stations"),
                               read_table(spark, data_dir, "growing_areas"), outlines)


REPAIR_SAMPLES_SQL = """
WITH sound AS (
  SELECT * FROM stored_samples
  WHERE (station_id IS NULL OR station_id IN (SELECT id FROM sampling_stations))
    AND (strategy IS NULL OR strategy IN (SELECT id FROM sample_strategies))
    AND (tide IS NULL OR tide = -1 OR tide BETWEEN 1 AND 70) AND (reason IS NULL OR reason BETWEEN 1 AND 3)
    AND (fc_analysis_method IS NULL OR fc_analysis_method BETWEEN 1 AND 3) AND (type IS NULL OR type BETWEEN 1 AND 8)
    AND (units IS NULL OR units BETWEEN 1 AND 7)
    AND coalesce(length(flag), 0) <= 50 AND coalesce(length(sample_depth_type), 0) <= 2)
SELECT * FROM sound
QUALIFY row_number() OVER (PARTITION BY sample_datetime, station_id, type, sample_depth_type ORDER BY id) = 1
"""
