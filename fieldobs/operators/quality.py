"""Data-quality checks: key uniqueness, duplicates, foreign keys, column limits and profiles.

Parquet enforces no keys, so the stored tables' constraints are checked by these queries after a
load. Every check aggregates with partial (map-side) aggregation first and touches row detail only
for the offending keys.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldobs.operators.merge import null_safe_match


def repeated_keys(df: DataFrame, keys: list[str], *measures: Column) -> DataFrame:
    """Key values (NULLs equal) held by two or more rows, with their row count ``n_rows`` and other measures."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), *measures)
            .filter(F.col("n_rows") > 1))


def check_unique(df: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """One row per repeated key: the key, ``n_rows`` and the sorted ids of its rows."""
    dup = repeated_keys(df, keys)
    d = dup.select(*[F.col(k).alias("_d_" + k) for k in keys], "n_rows")
    rows = df.join(d, null_safe_match(df, d, keys, "_d_"), "inner")
    return (rows.groupBy(*keys)
            .agg(F.first("n_rows").alias("n_rows"),
                 F.array_sort(F.collect_list(F.col(id_col))).alias("ids")))


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row of a key group (NULLs equal) with two or more rows, each row once."""
    dup = repeated_keys(df, keys).select(*[F.col(k).alias("_d_" + k) for k in keys])
    return df.join(dup, null_safe_match(df, dup, keys, "_d_"), "left_semi")


def check_foreign_keys(child: DataFrame, child_table: str, child_column: str,
                       parent: DataFrame, parent_column: str = "id",
                       child_id: str = "id") -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key."""
    refs = child.filter(F.col(child_column).isNotNull())
    parents = parent.select(F.col(parent_column).alias("_p_key"))
    orphans = refs.join(parents, refs[child_column] == parents["_p_key"], "left_anti")
    return orphans.select(F.lit(child_table).alias("child_table"),
                          F.lit(child_column).alias("child_column"),
                          F.col(child_id).cast("long").alias("child_id"),
                          F.col(child_column).cast("long").alias("missing_id"))


def check_columns(df: DataFrame, table: str, limits: dict[str, int | None]) -> DataFrame:
    """Per column: NULL count and the number of values longer than its limit (Unicode characters).

    One aggregate over the table, turned into one row per column.
    """
    aggs = []
    for c, limit in limits.items():
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        too_long = (F.count_if(F.length(F.col(c)) > F.lit(limit)) if limit is not None
                    else F.lit(0).cast("long"))
        aggs.append(too_long.alias(f"{c}__long"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                              F.col(f"{c}__null").cast("long").alias("null_count"),
                              F.col(f"{c}__long").cast("long").alias("too_long"))
                     for c in limits])
    return counts.select(F.inline(rows))


_EPOCH = dt.datetime(1970, 1, 1)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)
_TIMES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _is_profiled(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC + _TIMES)


def _as_number(c: str, dtype: T.DataType) -> Column:
    """Numbers as doubles; times as epoch seconds (microsecond precision, no zone)."""
    if isinstance(dtype, T.DateType):
        return F.date_diff(F.col(c), F.lit(_EPOCH.date())).cast("double") * 86400.0
    if isinstance(dtype, _TIMES):
        micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                                  F.col(c).cast("timestamp_ntz"))
        return micros.cast("double") / 1e6
    return F.col(c).cast("double")


def _missing(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def _summary(df: DataFrame) -> DataFrame:
    """n, n_missing, min, max and mean per column, from one aggregate over the table."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in df.schema.fields:
        aggs.append(F.count_if(_missing(f.name, f.dataType)).alias(f"{f.name}__miss"))
        if _is_profiled(f.dataType):
            v = F.when(~_missing(f.name, f.dataType), _as_number(f.name, f.dataType))
            aggs += [F.min(v).alias(f"{f.name}__min"), F.max(v).alias(f"{f.name}__max"),
                     F.avg(v).alias(f"{f.name}__mean")]
    counts = df.agg(*aggs)
    none = F.lit(None).cast("double")
    rows = F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
        F.col("__n").cast("long").alias("n"), F.col(f"{f.name}__miss").cast("long").alias("n_missing"),
        (F.col(f"{f.name}__min") if _is_profiled(f.dataType) else none).alias("min"),
        (F.col(f"{f.name}__max") if _is_profiled(f.dataType) else none).alias("max"),
        (F.col(f"{f.name}__mean") if _is_profiled(f.dataType) else none).alias("mean"))
        for f in df.schema.fields])
    return counts.select(F.inline(rows))


QUARTILES = [("q1", 0.25), ("median", 0.5), ("q3", 0.75)]
PROFILE_COLUMNS = ["column_name", "data_type", "n", "n_missing", "min", "q1", "median", "mean",
                   "q3", "max"]


#: Accuracy of the sketches that place the quartiles, and the size up to which a column is counted without one.
PLACING, SMALL_COLUMN = 10_000, 100_000
_EVERYTHING = [-math.inf, math.inf] * len(QUARTILES)


def _numbers(df: DataFrame) -> DataFrame:
    """One row ``(column_name, v)`` for each non-missing value of the profiled columns."""
    profiled = [f for f in df.schema.fields if _is_profiled(f.dataType)]
    numbers = df.select(*[F.when(~_missing(f.name, f.dataType), _as_number(f.name, f.dataType)).alias(f.name)
                          for f in profiled])
    return numbers.unpivot([], [numbers[f"`{f.name}`"] for f in profiled], "column_name", "v").filter("v IS NOT NULL")


def quartile_ranges(values: DataFrame) -> dict[str, list[float]]:
    """Per column the ends of a small range around each quartile, twice as wide as a sketch can be off.

    The ranges hold about a thousandth of the values. Only the sketches' quantiles come to the driver.
    """
    ends = [p + side * 2 / PLACING for _, p in QUARTILES for side in (-1, 1)]
    found = values.groupBy("column_name").agg(F.count("*").alias("n"), F.percentile_approx("v", ends, PLACING).alias("at"))
    return {r.column_name: _EVERYTHING if r.n <= SMALL_COLUMN else r.at for r in found.collect()}


def quartiles_within(values: DataFrame, ranges: dict[str, list[float]]) -> DataFrame:
    """``(column_name, q1, median, q3)`` of the columns with ranges; a quartile outside them is NULL.

    Values outside the ranges are only counted, by the nearest range end below them, so few are put in order.
    """
    ends = [f"end{i}" for i in range(2 * len(QUARTILES))]
    known = values.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.lit(float(x)).alias(e) for e, x in zip(ends, at)])
        for c, at in ranges.items()])))
    v, inside = F.col("v"), F.lit(False)
    for low, high in zip(ends[::2], ends[1::2]):
        inside = inside | v.between(F.col(low), F.col(high))
    below = F.greatest(*[F.when(v > F.col(high), F.col(high)) for high in ends[1::2]])
    counts = values.join(F.broadcast(known), "column_name").groupBy(
        "column_name", F.when(inside, v).otherwise(below).alias("at"), (~inside).alias("outside")).agg(
        F.count("*").alias("times"))
    column = Window.partitionBy("column_name")
    counts = counts.withColumn("upto", F.sum("times").over(column.orderBy(F.asc_nulls_first("at"), "outside"))).withColumn(
        "n", F.sum("times").over(column))

    def value_at(rank: Column) -> Column:
        here = (rank < F.col("upto")) & (rank >= F.col("upto") - F.col("times"))
        return F.max(F.when(here & ~F.col("outside"), F.col("at")))

    quartiles = []
    for q, p in QUARTILES:
        rank = F.lit(p) * (F.col("n") - 1)
        low, high = value_at(F.floor(rank)), value_at(F.ceil(rank))
        quartiles.append((low + (high - low) * (rank - F.floor(rank))).alias(q))
    return counts.groupBy("column_name", "n").agg(*quartiles).drop("n")


def exact_quartiles(df: DataFrame) -> DataFrame:
    """``(column_name, q1, median, q3)`` with linear interpolation between order statistics at
    0-based position p*(n-1), as R's default quantile.

    Two passes over the table: one finds a small range around each quartile, the other counts all values and
    puts those in the ranges in order. A column whose ranges miss a quartile is counted once more as a whole.
    """
    found = []
    if any(_is_profiled(f.dataType) for f in df.schema.fields):
        values = _numbers(df)
        ranges = quartile_ranges(values)
        while ranges:
            rows = quartiles_within(values, ranges).collect()
            found += [tuple(r) for r in rows if None not in r]
            ranges = {r.column_name: _EVERYTHING for r in rows if None in r}
    return df.sparkSession.createDataFrame(found, "column_name string, q1 double, median double, q3 double")


def approx_quartiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(column_name, q1, median, q3)`` from mergeable sketches; rank error at most 1/accuracy of
    the row count."""
    exprs = [F.percentile_approx(F.when(~_missing(f.name, f.dataType),
                                        _as_number(f.name, f.dataType)),
                                 [p for _, p in QUARTILES], accuracy).alias(f.name)
             for f in df.schema.fields if _is_profiled(f.dataType)]
    sketches = df.agg(*exprs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"),
                              *[F.col(name)[i].alias(q) for i, (q, _) in enumerate(QUARTILES)])
                     for name in sketches.columns])
    return sketches.select(F.inline(rows))


def profile_columns(df: DataFrame, exact: bool = True) -> DataFrame:
    """Per column: Spark type name, row count, missing count (NULL, and NaN for doubles), and for
    numbers and times (as epoch seconds) min, quartiles, mean and max of non-missing values."""
    quart = exact_quartiles(df) if exact else approx_quartiles(df)
    return _summary(df).join(quart, "column_name", "left").select(*PROFILE_COLUMNS)
