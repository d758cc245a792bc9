"""Loading a batch of incoming samples into the stored samples table, and reporting on the result.

Each job writes what it adds or changes to a fresh folder under the shared folder (never over the table
that it reads) and returns the next version of the table, made of the stored folders and the new one.
Ids of new rows are numbered above every stored id in ``record_seq`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldobs.operators import merge, wide
from fieldobs.operators.ids import stored_max_id, with_sequence_ids
from fieldobs.schemas import INCOMING_SAMPLES, SAMPLES
from fieldobs.session import new_output_path
from fieldobs.sinks.files import conform, write_ordered_csv, write_samples_version
from fieldobs.sinks.versions import SamplesVersion, version_of, years_of
from fieldobs.sources.tables import read_table, table_path


def load_batch(version: SamplesVersion, batch: DataFrame, mode: str) -> SamplesVersion:
    """The next version of the samples table after loading a batch.

    ``mode`` is ``insert_ignore`` (stored rows win, only the added rows are written), ``update`` (matching
    stored rows take the batch's attributes, nothing is added) or ``upsert`` (both). Only the years that
    the batch has samples for are read for its keys, and only these are written anew by an update.
    """
    years = years_of(batch)
    near = version.rows(years)
    if mode == "insert_ignore":
        return version.with_added(merge.samples_to_insert(near, batch, start_id=version.last_id()))
    if mode == "update":
        return version.with_years(years, merge.update_samples(near, batch))
    if mode == "upsert":
        return version.with_years(years, merge.upsert_samples(near, batch, version.last_id()))
    raise ValueError(f"unknown load mode {mode!r}")


def write_loaded_samples(stored: DataFrame, loaded: DataFrame, load_time: dt.datetime, path: str,
                         update: bool = False) -> str:
    """Write the samples table that follows from a loader's rows to ``path``.

    ``loaded`` has one row per sample key, with ``station_id``; columns of the samples table that it
    lacks are NULL; it is read from files. Its keys are new and get ids above the stored ones. With ``update`` some may be
    stored: those rows keep their ids and take the loaded attributes.
    """
    new = merge.new_keys_only(loaded, stored, merge.SAMPLE_KEY) if update else loaded
    key = [c for c in merge.SAMPLE_KEY if c in new.columns]
    numbered = with_sequence_ids(new, key, stored_max_id(stored), keep=update)
    if update:
        batch = loaded.withColumn("record_seq", F.lit(0))
        stored = merge.update_samples(stored, conform(batch, INCOMING_SAMPLES))
    # Numbering leaves the new rows in order of time, so only the stored ones have to be gathered by year.
    return write_samples_version(stored.select(*merge.SAMPLE_COLUMNS), path, conform(numbered, SAMPLES, load_time))


def _load(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    stored = version_of(spark, table_path(data_dir, "stored_samples"))
    return load_batch(stored, read_table(spark, data_dir, "incoming_samples"), mode).rows()


def insert_ignore_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next samples table after a load where a stored row always wins a key conflict."""
    return _load(spark, data_dir, "insert_ignore")


def update_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored samples with attributes overwritten from the batch's last record per key."""
    return _load(spark, data_dir, "update")


def upsert_samples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored samples with new keys inserted and existing ones updated from the batch."""
    return _load(spark, data_dir, "upsert")


REPORT_ORDER = ["sample_datetime"]


def load_then_report_job(spark: SparkSession, data_dir: str, limit: float = 100.0) -> DataFrame:
    """Upsert the incoming batch, then report exceedances over the new samples table; the report
    is also written as CSV next to the new version."""
    samples = upsert_samples_job(spark, data_dir)
    tables = (samples, read_table(spark, data_dir, "sampling_stations"),
              read_table(spark, data_dir, "growing_areas"))
    write_ordered_csv(wide.exceedance_report(*tables, limit, ordered=False),
                      new_output_path(spark, "exceedance-report-csv"), REPORT_ORDER)
    return wide.exceedance_report(*tables, limit)


def weekly_records(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every record of the batches, repeated rows once, with its ``load_date`` and what becomes of it.

    ``outcome`` is ``known`` if a stored sample has the record's key, ``repeated`` if an earlier record has
    it, by date and then ``record_seq``, else ``added``. ``changed`` tells whether a known record's value is
    another than that of the stored sample with the smallest id.
    """
    records = incoming.distinct().withColumn("load_date", F.to_date("loaded_at"))
    order = F.struct("load_date", "record_seq")
    first = records.groupBy(*merge.SAMPLE_KEY).agg(F.min(order).alias("_first"))
    keys = first.select(*[F.col(k).alias("_k_" + k) for k in merge.SAMPLE_KEY])
    held = stored.join(keys, merge.null_safe_match(stored, keys, merge.SAMPLE_KEY, "_k_"), "left_semi")
    known = held.groupBy(*[F.col(k).alias("_s_" + k) for k in merge.SAMPLE_KEY]).agg(
        F.min_by(F.struct("value"), "id").alias("_stored"))
    first = first.join(known, merge.null_safe_match(first, known, merge.SAMPLE_KEY, "_s_"), "left").select(
        *[F.col(k).alias("_f_" + k) for k in merge.SAMPLE_KEY], "_first", "_stored")
    found = records.join(first, merge.null_safe_match(records, first, merge.SAMPLE_KEY, "_f_"))
    is_known = F.col("_stored").isNotNull()
    return found.select(
        "load_date", *records.drop("load_date").columns,
        F.when(is_known, "known").when(order == F.col("_first"), "added").otherwise("repeated").alias("outcome"),
        (is_known & ~F.col("value").eqNullSafe(F.col("_stored.value"))).alias("changed"))


def append_weekly_loads(version: SamplesVersion, incoming: DataFrame) -> tuple[SamplesVersion, DataFrame]:
    """Load batches one after the other; returns the next version and an account of each load.

    All loads go through one pass, as a record's fate follows from the records before it. Only added
    samples are written. The account has for each ``load_date`` its records, how many were known, repeated,
    added and changed, and the size of the table afterwards.
    """
    stored, path = version.rows(years_of(incoming)), new_output_path(version.spark, "load-records")
    weekly_records(stored, incoming).write.partitionBy("outcome").parquet(path)
    records = version.spark.read.parquet(path)
    added = with_sequence_ids(records.filter("outcome = 'added'"), ["load_date", "record_seq"], version.last_id())
    before = version.rows().count()
    version = version.with_added(merge.as_stored(added))
    loads = records.groupBy("load_date").agg(
        F.count("*").alias("n_records"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in ("known", "repeated", "added")],
        F.count_if("changed").alias("n_changed"))
    # One row for each date, so a single task can add them up.
    so_far = F.sum("n_added").over(Window.orderBy("load_date"))
    return version, loads.withColumn("total_after", so_far + F.lit(before))


def append_weekly_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An account of the weekly batches, which are appended to the stored samples."""
    stored = version_of(spark, table_path(data_dir, "stored_samples"))
    return append_weekly_loads(stored, read_table(spark, data_dir, "incoming_samples"))[1]


# The loads stated in SQL over views named after the tables (DuckDB dialect). Keys compare
# null-safe; a window partition groups NULL keys together, as the loads do.

_BODY = ("sample_datetime, date_only, station_id, tide, strategy, reason, fc_analysis_method, type, "
         "units, value, flag, sample_depth_type, sample_depth")
_SAME_KEY = """s.sample_datetime IS NOT DISTINCT FROM w.sample_datetime
    AND s.station_id IS NOT DISTINCT FROM w.station_id
    AND s.type IS NOT DISTINCT FROM w.type
    AND s.sample_depth_type IS NOT DISTINCT FROM w.sample_depth_type"""


def _winners_sql(direction: str) -> str:
    return f"""w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sample_datetime, station_id, type, sample_depth_type
      ORDER BY record_seq {direction}) AS rn
    FROM incoming_samples) WHERE rn = 1
)"""


def _new_rows_sql(direction: str) -> str:
    return f"""SELECT (SELECT coalesce(max(id), 0) FROM stored_samples)
         + row_number() OVER (ORDER BY record_seq) AS id, loaded_at AS row_update_date, {_BODY}
FROM w WHERE NOT EXISTS (SELECT 1 FROM stored_samples s WHERE {_SAME_KEY})"""


_UPDATED_SQL = f"""SELECT s.id, s.row_update_date, s.sample_datetime, s.date_only, s.station_id,
       CASE WHEN w.rn IS NULL THEN s.tide ELSE w.tide END AS tide,
       CASE WHEN w.rn IS NULL THEN s.strategy ELSE w.strategy END AS strategy,
       CASE WHEN w.rn IS NULL THEN s.reason ELSE w.reason END AS reason,
       CASE WHEN w.rn IS NULL THEN s.fc_analysis_method ELSE w.fc_analysis_method END
         AS fc_analysis_method,
       s.type,
       CASE WHEN w.rn IS NULL THEN s.units ELSE w.units END AS units,
       CASE WHEN w.rn IS NULL THEN s.value ELSE w.value END AS value,
       CASE WHEN w.rn IS NULL THEN s.flag ELSE w.flag END AS flag,
       s.sample_depth_type, s.sample_depth
FROM stored_samples s LEFT JOIN w ON {_SAME_KEY}"""

INSERT_IGNORE_SAMPLES_SQL = f"""
WITH {_winners_sql("ASC")}
SELECT id, row_update_date, {_BODY} FROM stored_samples
UNION ALL
{_new_rows_sql("ASC")}
"""

UPDATE_SAMPLES_SQL = f"""
WITH {_winners_sql("DESC")}
{_UPDATED_SQL}
"""

UPSERT_SAMPLES_SQL = f"""
WITH {_winners_sql("DESC")}
{_UPDATED_SQL}
UNION ALL
{_new_rows_sql("DESC")}
"""

APPEND_WEEKLY_LOADS_SQL = """
WITH records AS (SELECT DISTINCT *, CAST(loaded_at AS DATE) AS load_date FROM incoming_samples),
stored AS (
  SELECT sample_datetime, station_id, type, sample_depth_type, arg_min(struct_pack(v := value), id).v AS value
  FROM stored_samples GROUP BY ALL),
judged AS (
  SELECT r.load_date, s.known, s.known AND r.value IS DISTINCT FROM s.value AS changed,
         row_number() OVER (PARTITION BY r.sample_datetime, r.station_id, r.type, r.sample_depth_type
                            ORDER BY r.load_date, r.record_seq) AS nth
  FROM records r LEFT JOIN (SELECT *, true AS known FROM stored) s
    ON s.sample_datetime IS NOT DISTINCT FROM r.sample_datetime AND s.station_id IS NOT DISTINCT FROM r.station_id
   AND s.type IS NOT DISTINCT FROM r.type AND s.sample_depth_type IS NOT DISTINCT FROM r.sample_depth_type),
loads AS (
  SELECT load_date, count(*) AS n_records, count(*) FILTER (known) AS n_known,
         count(*) FILTER (known IS NULL AND nth > 1) AS n_repeated,
         count(*) FILTER (known IS NULL AND nth = 1) AS n_added, count(*) FILTER (changed) AS n_changed
  FROM judged GROUP BY load_date)
SELECT *, (SELECT count(*) FROM stored_samples) + sum(n_added) OVER (ORDER BY load_date) AS total_after
FROM loads
"""
