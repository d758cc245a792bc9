"""Batches that give stations and codes by name: what a load would do with them, and the load itself.

Names match exactly, case and white space included. A record without a station, type, strategy, reason or
method that the tables know is rejected; an unknown unit or tide is stored as NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.functions.codes import seed_lookups
from fieldobs.operators.dimensions import DEFAULT_LOAD_TIME
from fieldobs.operators.ids import with_sequence_ids
from fieldobs.operators.lookups import resolve_lookup_ids, resolve_station_names
from fieldobs.operators.merge import null_safe_match
from fieldobs.schemas import SAMPLES
from fieldobs.session import new_output_path
from fieldobs.sinks.files import conform
from fieldobs.sinks.versions import SamplesVersion, version_of, years_of
from fieldobs.sources.tables import read_table, table_path

#: Column with a name, the sample column that gets its id, and the code table that knows it.
NAMED_CODES = {"type_name": ("type", "lkp_sample_type"), "unit_name": ("units", "lkp_sample_units"),
               "tide_name": ("tide", "lkp_tide"), "strategy_name": ("strategy", "lkp_sample_strategy"),
               "reason_name": ("reason", "lkp_sample_reason"),
               "method_name": ("fc_analysis_method", "lkp_fc_analysis_method")}
#: Names that may stay without an id.
OPTIONAL = ["tide_name", "unit_name"]
#: A named record is always a surface sample, so its key has no depth type.
KEY = ["sample_datetime", "station_id", "type"]
REVIEW = ["record_seq", "outcome", "unresolved", "station_id", *[c for c, _ in NAMED_CODES.values()], "value",
          "stored_id", "stored_value"]


def resolve_names(named: DataFrame, strategies: DataFrame) -> DataFrame:
    """The batch with an id beside each code name (``type`` for ``type_name`` and so on), NULL if unknown.
    Of several strategies with one name, the smallest id counts."""
    lookups = seed_lookups(named.sparkSession) | {"lkp_sample_strategy": strategies}
    found = resolve_lookup_ids(named, lookups, {name: table for name, (_, table) in NAMED_CODES.items()})
    return found.withColumnsRenamed({f"{name}_id": column for name, (column, _) in NAMED_CODES.items()})


def review_batch(named: DataFrame, samples: DataFrame, stations: DataFrame, strategies: DataFrame) -> DataFrame:
    """Each record, repeated rows once, with its ids and what a load would do with it.

    ``unresolved`` lists the names without an id. ``outcome`` is ``rejected``, ``stored`` if a stored sample has
    the record's key (``stored_id`` and ``stored_value`` tell which), ``repeated`` if an earlier record has it,
    or ``new``.
    """
    found = resolve_station_names(resolve_names(named.distinct(), strategies), stations, state_col="station_state")
    ids = {"station_name": "station_id"} | {name: column for name, (column, _) in NAMED_CODES.items()}
    unresolved = F.array_compact(F.array(*[F.when(F.col(ids[n]).isNull(), F.lit(n)) for n in sorted(ids)]))
    found = found.withColumn("unresolved", unresolved).withColumn(
        "_ok", F.size(F.array_except("unresolved", F.array(*map(F.lit, OPTIONAL)))) == 0)

    first = found.filter("_ok").groupBy(*[F.col(k).alias("_k_" + k) for k in KEY]).agg(
        F.min("record_seq").alias("_first"))
    surface = samples.filter("sample_depth_type IS NULL")
    held = surface.join(first, null_safe_match(surface, first, KEY, "_k_"), "left_semi").groupBy(
        *[F.col(k).alias("_s_" + k) for k in KEY]).agg(F.min_by(F.struct("id", "value"), "id").alias("_stored"))
    joined = found.join(first, null_safe_match(found, first, KEY, "_k_") & found["_ok"], "left")
    joined = joined.join(held, null_safe_match(found, held, KEY, "_s_") & found["_ok"], "left")
    outcome = (F.when(~F.col("_ok"), "rejected").when(F.col("_stored").isNotNull(), "stored")
               .when(F.col("_first") < F.col("record_seq"), "repeated").otherwise("new"))
    return joined.select(*found.drop("_ok").columns, outcome.alias("outcome"), F.col("_stored.id").alias("stored_id"),
                         F.col("_stored.value").alias("stored_value"))


def insert_batch(version: SamplesVersion, named: DataFrame, stations: DataFrame, strategies: DataFrame,
                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> tuple[SamplesVersion, DataFrame]:
    """Add the batch's new records to the samples table; returns the next version and the review, whose
    rejected records are those that the load leaves out."""
    path = new_output_path(version.spark, "named-batch")
    review_batch(named, version.rows(years_of(named)), stations, strategies).write.partitionBy("outcome").parquet(path)
    reviewed = version.spark.read.parquet(path)
    new = with_sequence_ids(reviewed.filter("outcome = 'new'"), ["record_seq"], version.last_id())
    return version.with_added(conform(new, SAMPLES, load_time)), reviewed


# Jobs over a data folder.

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def resolve_lookup_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code names of a batch with the ids that they stand for."""
    resolved = resolve_names(*_tables(spark, data_dir, "named_samples", "sample_strategies"))
    return resolved.select("record_seq", *[x for name, (column, _) in NAMED_CODES.items() for x in (name, column)])


def review_named_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a load would do with each record of the batch given by name."""
    return review_batch(*_tables(spark, data_dir, "named_samples", "stored_samples", "sampling_stations",
                                 "sample_strategies")).select(*REVIEW)


def insert_samples_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The samples table after loading the batch given by name."""
    version, _ = insert_batch(version_of(spark, table_path(data_dir, "stored_samples")),
                              *_tables(spark, data_dir, "named_samples", "sampling_stations", "sample_strategies"))
    return version.rows()


# The review in SQL over views named after the tables (DuckDB dialect), with the code tables as lists of names.

_TYPES = "['fc', 'water temperature', 'salinity', 'conductivity', 'dissolved oxygen', 'ph', 'wind direction', 'air temperature']"
_UNITS = "['cfu/100 mL', 'C', 'ppt', 'mS/cm', 'mg/L', 'F', 'degrees']"
_REASONS, _METHODS = "['emergency', 'conditional', 'routine']", "['direct plating', '5-tube', '3-tube']"
_TIDES = "(-1, 'UNKNOWN'), (1, 'HIGH'), (2, '3/4 FLD'), (3, '1/4 EBB'), (4, '1/2 FLD'), (5, '1/2 EBB'), (6, '1/4 FLD'), (7, 'LOW'), (8, '3/4 EBB')"
REVIEW_NAMED_BATCH_SQL = f"""
WITH tides(id, name) AS (VALUES {_TIDES}),
found AS (
  SELECT n.*, s.id AS station_id, nullif(list_position({_TYPES}, type_name), 0) AS type,
         nullif(list_position({_UNITS}, unit_name), 0) AS units, t.id AS tide, g.id AS strategy,
         nullif(list_position({_REASONS}, reason_name), 0) AS reason,
         nullif(list_position({_METHODS}, method_name), 0) AS fc_analysis_method
  FROM (SELECT DISTINCT * FROM named_samples) n
  LEFT JOIN (SELECT name, state, min(id) AS id FROM sampling_stations GROUP BY ALL HAVING count(*) = 1) s
    ON s.name = n.station_name AND s.state = n.station_state
  LEFT JOIN tides t ON t.name = n.tide_name
  LEFT JOIN (SELECT name, min(id) AS id FROM sample_strategies GROUP BY name) g ON g.name = n.strategy_name),
judged AS (
  SELECT *, station_id IS NULL OR type IS NULL OR strategy IS NULL OR reason IS NULL OR fc_analysis_method IS NULL AS bad,
         list_filter([CASE WHEN fc_analysis_method IS NULL THEN 'method_name' END, CASE WHEN reason IS NULL THEN 'reason_name' END,
          CASE WHEN station_id IS NULL THEN 'station_name' END, CASE WHEN strategy IS NULL THEN 'strategy_name' END,
          CASE WHEN tide IS NULL THEN 'tide_name' END, CASE WHEN type IS NULL THEN 'type_name' END,
          CASE WHEN units IS NULL THEN 'unit_name' END], lambda x: x IS NOT NULL) AS unresolved
  FROM found),
placed AS (SELECT *, min(record_seq) FILTER (NOT bad) OVER (PARTITION BY sample_datetime, station_id, type) AS first_seq FROM judged),
held AS (SELECT sample_datetime, station_id, type, min(id) AS id, arg_min(struct_pack(v := value), id).v AS value
         FROM stored_samples WHERE sample_depth_type IS NULL GROUP BY ALL)
SELECT record_seq, CASE WHEN bad THEN 'rejected' WHEN h.id IS NOT NULL THEN 'stored' WHEN first_seq < record_seq THEN 'repeated'
       ELSE 'new' END AS outcome, unresolved, p.station_id, p.type, units, tide, strategy, reason, fc_analysis_method, p.value,
       h.id AS stored_id, h.value AS stored_value
FROM placed p LEFT JOIN held h ON NOT bad AND h.sample_datetime IS NOT DISTINCT FROM p.sample_datetime
 AND h.station_id = p.station_id AND h.type = p.type
"""
