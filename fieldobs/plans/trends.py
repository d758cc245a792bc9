"""How fecal coliform develops at each station: times above the limit, and the trend over the years.

One station can hold a large share of all samples, so no step orders a station's visits in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldobs.plans.standards import coliform_results
from fieldobs.sources.tables import read_store, read_table


def exceedance_episodes(samples: DataFrame, stations: DataFrame, areas: DataFrame, limit: float = 100.0) -> DataFrame:
    """Every longest run of a station's visits with a result above ``limit``, and the visit that ended it.

    Visits are compared with their neighbours month by month; one row for each month carries what the next
    and the previous months have to know.
    """
    visits = coliform_results(samples).filter("station_id IS NOT NULL").groupBy(
        "station_id", F.col("sample_datetime").alias("at")).agg(F.max("value").alias("fc")).select(
        "*", (F.col("fc") > limit).alias("over"), F.date_trunc("month", "at").alias("month"))
    in_month = Window.partitionBy("station_id", "month").orderBy("at")
    near = visits.select("*", F.lag("over").over(in_month).alias("before"), F.lead("at").over(in_month).alias("next"))
    months = visits.groupBy("station_id", "month").agg(F.min("at").alias("first"), F.max_by("over", "at").alias("last"))
    by_month = Window.partitionBy("station_id").orderBy("month")
    borders = months.select("station_id", "month", F.lag("last").over(by_month).alias("last_before"),
                            F.lead("first").over(by_month).alias("first_after"))
    over = near.filter("over").join(borders, ["station_id", "month"])
    starts = ~F.coalesce("before", "last_before", F.lit(False))
    over = over.select("station_id", "month", "at", "fc", F.coalesce("next", "first_after").alias("next"),
                       F.when(starts, F.col("at")).alias("start"))
    # A run that goes on from an earlier month has its start there.
    latest = over.groupBy("station_id", "month").agg(F.max("start").alias("start"))
    carried = latest.select("station_id", "month", F.max("start").over(
        by_month.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    own = F.max("start").over(in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = over.withColumn("own", own).join(carried, ["station_id", "month"]).groupBy(
        "station_id", F.coalesce("own", "carried").alias("first_over")).agg(
        F.max("at").alias("last_over"), F.max_by("next", "at").alias("ended"), F.count("*").alias("n_visits"),
        F.max("fc").alias("max_fc"))
    named = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"), "state", "area_id")
    placed = areas.select(F.col("id").alias("area_id"), F.col("name").alias("area_name"))
    return runs.join(named, "station_id", "left").join(placed, "area_id", "left").select(
        "station_id", "first_over", "last_over", "ended", "n_visits", "max_fc", "station_name", "state", "area_name")


def pairs(n: Column) -> Column:
    return F.floor(n * (n - 1) / 2).cast("long")


def whole_ticks(results: DataFrame) -> tuple[int, int]:
    """The longest of a minute, a second and a microsecond that all times are multiples of, in microseconds,
    and how many bits it takes to count from the first time to the last."""
    at = F.unix_micros(F.col("sample_datetime").cast("timestamp"))
    first, last, minutes, seconds = results.agg(
        F.min(at), F.max(at), F.bool_and(at % 60_000_000 == 0), F.bool_and(at % 1_000_000 == 0)).first()
    tick = 60_000_000 if minutes else 1_000_000 if seconds else 1
    return tick, ((first or 0) // tick ^ (last or 0) // tick).bit_length()


def station_fc_trend(samples: DataFrame, stations: DataFrame) -> DataFrame:
    """Kendall's tau-b of results and time for every station with two results or more.

    Two times part ways at exactly one bit of their number, the highest that differs. So each result is
    counted once for every bit, in the group of times that agree above it, and pairs are those of the two
    halves of a group. Running counts in the order of values then tell how many of them rise and fall, and
    no pair is ever formed.
    """
    results = coliform_results(samples).filter("station_id IS NOT NULL")
    tick, bits = whole_ticks(results)
    at = F.floor(F.unix_micros(F.col("sample_datetime").cast("timestamp")) / tick).cast("long")
    counts = results.groupBy("station_id", at.alias("at"), "value").agg(F.count("*").alias("n"))

    split = counts.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(max(bits, 1) - 1))))
    late = F.expr("shiftright(at, bit) & 1") == 1
    halves = split.groupBy("station_id", "bit", F.expr("shiftright(at, bit + 1)").alias("group"), "value").agg(
        F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("early"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late"))
    below = Window.partitionBy("station_id", "bit", "group").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    moves = halves.select("station_id", (F.col("late") * F.sum("early").over(below)).alias("up"),
                          (F.col("early") * F.sum("late").over(below)).alias("down")).groupBy("station_id").agg(
        F.coalesce(F.sum("up"), F.lit(0)).alias("rising"), F.coalesce(F.sum("down"), F.lit(0)).alias("falling"))

    def tied(column: str) -> DataFrame:
        same = counts.groupBy("station_id", column).agg(F.sum("n").alias("n"))
        return same.groupBy("station_id").agg(F.sum("n").alias("n"), F.sum(pairs(F.col("n"))).alias(f"same_{column}"))

    found = moves.join(tied("at"), "station_id").join(tied("value").drop("n"), "station_id").filter("n > 1")
    every = pairs(F.col("n"))
    root = F.sqrt((every - F.col("same_at")).cast("double") * (every - F.col("same_value")))
    named = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"), "state")
    return found.join(named, "station_id", "left").select(
        "station_id", "station_name", "state", "n", "rising", "falling",
        F.when(root > 0, (F.col("rising") - F.col("falling")) / root).alias("tau"))


# Jobs over a data folder.

def exceedance_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = read_store(spark, data_dir)
    return exceedance_episodes(store.samples, store.stations, store.areas)


def station_fc_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_fc_trend(read_table(spark, data_dir, "stored_samples"), read_table(spark, data_dir, "sampling_stations"))


# The same in SQL over views named after the tables (DuckDB dialect). The trend compares all pairs.

_RESULTS = """type = 1 AND station_id IS NOT NULL AND sample_datetime IS NOT NULL AND value IS NOT NULL
    AND NOT isnan(value)"""
EXCEEDANCE_EPISODES_SQL = f"""
WITH visits AS (
  SELECT station_id, sample_datetime AS seen, max(value) AS fc FROM stored_samples WHERE {_RESULTS} GROUP BY ALL),
numbered AS (
  SELECT *, fc > 100 AS above, lead(seen) OVER w AS next,
         count(*) FILTER (fc <= 100) OVER w AS run
  FROM visits WINDOW w AS (PARTITION BY station_id ORDER BY seen)),
runs AS (
  SELECT station_id, min(seen) AS first_over, max(seen) AS last_over, arg_max(struct_pack(v := next), seen).v AS ended,
         count(*) AS n_visits, max(fc) AS max_fc
  FROM numbered WHERE above GROUP BY station_id, run)
SELECT r.*, s.name AS station_name, s.state, a.name AS area_name
FROM runs r LEFT JOIN sampling_stations s ON s.id = r.station_id LEFT JOIN growing_areas a ON a.id = s.area_id
"""
STATION_FC_TREND_SQL = f"""
WITH r AS (SELECT station_id, sample_datetime AS t, value AS v, row_number() OVER () AS k
           FROM stored_samples WHERE {_RESULTS}),
p AS (
  SELECT a.station_id, count(*) AS every, count(*) FILTER (a.t = b.t) AS same_t, count(*) FILTER (a.v = b.v) AS same_v,
         count(*) FILTER ((a.t < b.t AND a.v < b.v) OR (a.t > b.t AND a.v > b.v)) AS rising,
         count(*) FILTER ((a.t < b.t AND a.v > b.v) OR (a.t > b.t AND a.v < b.v)) AS falling
  FROM r a JOIN r b ON a.station_id = b.station_id AND a.k < b.k GROUP BY a.station_id),
n AS (SELECT station_id, count(*) AS n FROM r GROUP BY station_id)
SELECT p.station_id, s.name AS station_name, s.state, n.n, rising, falling,
       (rising - falling) / nullif(sqrt((every - same_t)::DOUBLE * (every - same_v)), 0) AS tau
FROM p JOIN n USING (station_id) LEFT JOIN sampling_stations s ON s.id = p.station_id
"""
