"""Fecal coliform results against the standards that waters are judged by.

A group's results are first counted by value. The exact percentile then comes from running counts, which a
task streams in value order, so no group is ever held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldobs.functions.codes import TYPE_FC
from fieldobs.sources.tables import read_table


def coliform_results(samples: DataFrame) -> DataFrame:
    """Fecal coliform samples that have a time and a number as value."""
    return samples.filter((F.col("type") == TYPE_FC) & F.col("sample_datetime").isNotNull()
                          & F.col("value").isNotNull() & ~F.isnan("value"))


def summarise(results: DataFrame, keys: list[str], percentile: float, name: str,
              **measures: Column) -> DataFrame:
    """One row for each group of ``keys`` (NULLs are equal): ``n``, the given measures, and the exact
    ``percentile`` of ``value`` as ``name``.

    The percentile is the value at position ``percentile * (n - 1)``, counted from 0, interpolated between
    neighbours. Measures are aggregates over rows of ``value`` and ``times``, how often it occurs.
    """
    counts = results.groupBy(*keys, "value").agg(F.count("*").alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*keys).orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    groups = counts.groupBy(*keys).agg(F.sum("times").alias("n"),
                                       *[m.alias(k) for k, m in measures.items()])
    place = F.lit(percentile) * (F.col("n") - 1)
    named = groups.select(*[F.col(k).alias("_" + k) for k in keys], "n", *measures)
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_" + k))
    ranked = counts.withColumn("upto", upto).join(named, same)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("upto")) & (rank >= F.col("upto") - F.col("times")), F.col("value")))

    found = ranked.groupBy(*keys, "n", *measures).agg(
        value_at(F.floor(place)).alias("_low"), value_at(F.ceil(place)).alias("_high"))
    between = F.col("_low") + (F.col("_high") - F.col("_low")) * (place - F.floor(place))
    return found.select(*keys, "n", *measures, F.when(F.col("_low") == F.col("_high"), F.col("_low"))
                        .otherwise(between).alias(name))


def station_fc_by_year(samples: DataFrame, stations: DataFrame, areas: DataFrame) -> DataFrame:
    """For each station and year: the results above zero, their geometric mean, 90th percentile and
    largest, with the station's name, state and area."""
    results = coliform_results(samples).filter("value > 0 AND station_id IS NOT NULL").select(
        "station_id", F.year("sample_datetime").alias("year"), "value")
    n, value = F.col("times"), F.col("value")
    found = summarise(results, ["station_id", "year"], 0.9, "p90",
                      geometric_mean=F.exp(F.sum(n * F.ln(value)) / F.sum(n)), max_fc=F.max(value))
    named = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"),
                            "state", "area_id")
    placed = areas.select(F.col("id").alias("area_id"), F.col("name").alias("area_name"))
    return found.join(named, "station_id", "left").join(placed, "area_id", "left").select(
        "station_id", "year", "station_name", "state", "area_name", "n", "geometric_mean", "p90", "max_fc")


def classification_at(visits: DataFrame, history: DataFrame) -> DataFrame:
    """``area_id``, ``sample_datetime`` and the ``classification`` in force then, for visits whose area had
    one. Of several periods in force, the one that began last counts, then the one with the largest id."""
    periods = history.select(F.col("area_id").alias("_area"), "id", "classification", "start_date", "end_date")
    then = F.col("sample_datetime")
    in_force = ((F.col("area_id") == F.col("_area")) & (F.col("start_date") <= then)
                & (F.col("end_date").isNull() | (then < F.col("end_date"))))
    return visits.select("area_id", "sample_datetime").distinct().join(periods, in_force).groupBy(
        "area_id", "sample_datetime").agg(
        F.max_by("classification", F.struct("start_date", "id")).alias("classification"))


def fc_by_area_class(samples: DataFrame, stations: DataFrame, history: DataFrame,
                     limit: float = 100.0) -> DataFrame:
    """For each state, year and classification in force: the results, those above ``limit``, and their
    median. Results of unknown stations, areas or classes have groups of their own."""
    placed = stations.select(F.col("id").alias("station_id"), "state", "area_id")
    results = coliform_results(samples).select("station_id", "sample_datetime", "value").join(
        placed, "station_id", "left")
    classes = classification_at(results, history)
    results = results.join(classes, ["area_id", "sample_datetime"], "left").select(
        "state", F.year("sample_datetime").alias("year"), "classification", "value")
    over = F.sum(F.when(F.col("value") > limit, F.col("times")).otherwise(0))
    return summarise(results, ["state", "year", "classification"], 0.5, "median_fc", n_over=over).select(
        "state", "year", "classification", "n", "n_over", "median_fc")


# Jobs over a data folder.

def station_fc_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_fc_by_year(*[read_table(spark, data_dir, t) for t in (
        "stored_samples", "sampling_stations", "growing_areas")])


def fc_by_area_class_job(spark: SparkSession, data_dir: str, limit: float = 100.0) -> DataFrame:
    return fc_by_area_class(*[read_table(spark, data_dir, t) for t in (
        "stored_samples", "sampling_stations", "area_class_history")], limit)


# The same results stated in SQL over views named after the tables (DuckDB dialect).

STATION_FC_BY_YEAR_SQL = """
SELECT r.station_id, year(r.sample_datetime) AS year, any_value(s.name) AS station_name,
       any_value(s.state) AS state, any_value(a.name) AS area_name, count(*) AS n,
       exp(avg(ln(r.value))) AS geometric_mean, quantile_cont(r.value, 0.9) AS p90, max(r.value) AS max_fc
FROM stored_samples r LEFT JOIN sampling_stations s ON s.id = r.station_id
LEFT JOIN growing_areas a ON a.id = s.area_id
WHERE r.type = 1 AND r.station_id IS NOT NULL AND r.sample_datetime IS NOT NULL
  AND r.value > 0 AND NOT isnan(r.value)
GROUP BY ALL
"""

FC_BY_AREA_CLASS_SQL = """
SELECT s.state, year(r.sample_datetime) AS year,
       (SELECT h.classification FROM area_class_history h
        WHERE h.area_id = s.area_id AND h.start_date <= r.sample_datetime
          AND (h.end_date IS NULL OR r.sample_datetime < h.end_date)
        ORDER BY h.start_date DESC, h.id DESC LIMIT 1) AS classification,
       count(*) AS n, count(*) FILTER (r.value > 100) AS n_over, median(r.value) AS median_fc
FROM stored_samples r LEFT JOIN sampling_stations s ON s.id = r.station_id
WHERE r.type = 1 AND r.sample_datetime IS NOT NULL AND r.value IS NOT NULL AND NOT isnan(r.value)
GROUP BY ALL
"""
