"""Early sonde CSV exports: a date, a time and eight sensor channels per line.

The sonde writes ``.`` for a channel it did not record, and ``..`` for depth and turbidity when the
probe was out of range. Cleaning turns those sentinels into NULL, reads the channels as numbers
(anything that is not a plain decimal number becomes NULL, with the raw text kept in the rejects),
and builds the measurement timestamp from the date and time columns. A line whose date or time
cannot be read (a header, a note, an impossible date) is rejected rather than loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.functions.datetimes import combine_us_datetime, make_day, time_of_day_seconds
from fieldobs.functions.numbers import cast_lenient, is_decimal_text, parse_decimal
from fieldobs.sources.tables import read_table

# Sensor channels in file order: water temperature, specific conductance, salinity, dissolved
# oxygen (percent saturation and mg/L), depth, pH and turbidity.
CHANNELS = ["temp", "spcond", "sal", "do_pct", "do_mgl", "depth", "ph", "turb"]

# Tokens that stand for "no reading" in each channel.
SENTINELS = {c: ["."] for c in CHANNELS}
SENTINELS.update({"depth": [".", ".."], "turb": [".", ".."]})

ROW_ORDER = ["file_name", "line_no"]


def null_sentinels(df: DataFrame, tokens_by_col: dict[str, list[str]] = SENTINELS) -> DataFrame:
    """Each listed column with its sentinel tokens (compared after trimming blanks) replaced by
    NULL; other values, and other columns, are unchanged."""
    def cleaned(c: str) -> Column:
        tokens = tokens_by_col.get(c)
        if not tokens:
            return F.col(c)
        return F.when(~F.trim(F.col(c)).isin(*tokens), F.col(c)).alias(c)
    return df.select(*[cleaned(c) for c in df.columns])


def sonde_datetime(date_col: str = "reading_date", time_col: str = "reading_time") -> Column:
    """``M/d/yyyy`` or ``yyyy-MM-dd`` plus ``H:mm[:ss]``; NULL when either cannot be read."""
    d = F.trim(F.col(date_col))
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    day = make_day(*[F.regexp_extract(d, iso, i).try_cast("int") for i in (1, 2, 3)])
    iso_stamp = F.when(d.rlike(iso),
                       F.timestamp_add("SECOND", time_of_day_seconds(time_col), day))
    return F.coalesce(combine_us_datetime(date_col, time_col), iso_stamp)


def clean_sonde(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned lines, rejects).

    Cleaned lines carry ``file_name``, ``line_no``, ``measured_at`` and the eight channels as
    doubles. Rejects carry ``file_name``, ``line_no``, ``column_name``, ``raw_value`` and
    ``reject_reason``: ``bad_datetime`` for a line that was not loaded, ``not_a_number`` for a
    channel value that was loaded as NULL.
    """
    cleared = null_sentinels(raw.select(*ROW_ORDER, "reading_date", "reading_time", *CHANNELS))
    stamped = cleared.withColumn("measured_at", sonde_datetime())
    good = stamped.filter(F.col("measured_at").isNotNull())
    cleaned = good.select(*ROW_ORDER, "measured_at",
                          *[cast_lenient(F.trim(F.col(c)), "double").alias(c) for c in CHANNELS])
    bad_lines = stamped.filter(F.col("measured_at").isNull()).select(
        *ROW_ORDER, F.lit(None).cast("string").alias("column_name"),
        F.concat_ws(" ", F.coalesce("reading_date", F.lit("")), F.coalesce("reading_time", F.lit("")))
        .alias("raw_value"), F.lit("bad_datetime").alias("reject_reason"))
    cells = good.select(*ROW_ORDER, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in CHANNELS])))
    bad_cells = cells.filter(F.col("raw_value").isNotNull()
                             & ~is_decimal_text(F.trim(F.col("raw_value")))).withColumn(
        "reject_reason", F.lit("not_a_number"))
    return cleaned, bad_lines.unionByName(bad_cells)


def daily_summary(raw: DataFrame) -> DataFrame:
    """For each file, day and channel: the readings, how many are missing, and the smallest, mean and largest.

    Repeated rows count once. Lines without a real date (``yyyy-MM-dd``) and time of day (``HH:mm:ss``) are
    left out. A reading is a plain decimal number; anything else is missing.
    """
    date, time = r"^(\d{4})-(\d{2})-(\d{2})\z", r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    day = make_day(*[F.regexp_extract("reading_date", date, i).try_cast("int") for i in (1, 2, 3)])
    lines = raw.distinct().filter(F.col("reading_date").rlike(date) & F.col("reading_time").rlike(time)).select(
        "file_name", day.cast("date").alias("day"),
        *[parse_decimal(F.regexp_replace(F.col(c), r"^\s+|\s+\z", "")).alias(c) for c in CHANNELS])
    found = lines.filter("day IS NOT NULL").groupBy("file_name", "day").agg(F.count("*").alias("lines"), *[
        F.struct(F.count(c).alias("n"), F.min(c).alias("min_value"), F.avg(c).alias("mean_value"),
                 F.max(c).alias("max_value")).alias(c) for c in CHANNELS])
    rows = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("s")) for c in CHANNELS])
    return found.select("file_name", "day", "lines", F.inline(rows)).select(
        "file_name", "day", "channel", "s.n", (F.col("lines") - F.col("s.n")).alias("n_missing"),
        "s.min_value", "s.mean_value", "s.max_value")


# Jobs over a data folder.

def null_sentinels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_sentinels(read_table(spark, data_dir, "sonde_rows"))


def clean_sonde_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable lines of all sonde exports, repeated rows once."""
    return clean_sonde(read_table(spark, data_dir, "sonde_rows").distinct())[0]


def sonde_daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(read_table(spark, data_dir, "sonde_rows"))


_NUMBER = r"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*') THEN TRY_CAST(trim({c}, E' \t\n\r\x0b\x0c') AS DOUBLE) END"
_CHANNEL = "SELECT file_name, day, '{c}' AS channel, " + _NUMBER + " AS v FROM lines"
SONDE_DAILY_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT *, TRY_CAST(reading_date AS DATE) AS day FROM (SELECT DISTINCT * FROM sonde_rows)
  WHERE regexp_full_match(reading_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND regexp_full_match(reading_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
readings AS ({" UNION ALL ".join(_CHANNEL.format(c=c) for c in CHANNELS)})
SELECT file_name, day, channel, count(v) AS n, count(*) - count(v) AS n_missing, min(v), avg(v), max(v)
FROM readings WHERE day IS NOT NULL GROUP BY ALL
"""
