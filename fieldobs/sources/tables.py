"""Reading stored tables and landed feeds from a data folder of ``<name>.parquet`` files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fieldobs.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema when the library knows it.

    Filters and column selections applied later reach the Parquet scan (pushdown and pruning).
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` redistributed round-robin over at least ``min_partitions`` tasks (default: the
    cluster's core count) when its scan yields fewer, so that heavy per-row work such as JSON
    parsing runs in parallel. A frame already split that finely is returned unchanged, so large
    inputs are never shuffled by this."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD interface (Spark Connect): keep the input as is
        return df
    if current >= target:
        return df
    return df.repartition(target)


def scan_table(spark: SparkSession, name_or_query: str, data_dir: str | None = None) -> DataFrame:
    """A stored table by name from ``data_dir``, or the result of a SQL query over registered views."""
    if data_dir is not None and name_or_query.isidentifier():
        return read_table(spark, data_dir, name_or_query)
    return spark.sql(name_or_query)


@dataclass(frozen=True)
class Store:
    """The three stored tables a report reads."""

    samples: DataFrame
    stations: DataFrame
    areas: DataFrame


def read_store(spark: SparkSession, data_dir: str) -> Store:
    return Store(samples=read_table(spark, data_dir, "stored_samples"),
                 stations=read_table(spark, data_dir, "sampling_stations"),
                 areas=read_table(spark, data_dir, "growing_areas"))
