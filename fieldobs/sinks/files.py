"""Writers. Each writes into a location given by the caller and never deletes anything.

Large outputs are written by many tasks at once; none gathers a whole result in one task:

* CSV: rows are rendered as CSV lines, a single header line is placed first, and the lines are
  range-sorted so that the part files, taken in name order, form one ordered CSV text.
* KML: rows are hash-assigned to a number of shards sized from the row count; each shard is one
  complete document (header line, placemarks, footer line) written by one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldobs.functions.datetimes import SQL_STYLE
from fieldobs.functions.text import shortest_decimal
from fieldobs.schemas import SAMPLES

CSV_OPTIONS = {"nullValue": "", "emptyValue": "\"\"", "timestampNTZFormat": SQL_STYLE,
               "timestampFormat": SQL_STYLE, "dateFormat": "yyyy-MM-dd", "quoteAll": "false",
               "escape": "\"", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}
# An empty field is NULL and a quoted empty one is empty text. No field equals this null value.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": "", "multiLine": "true"}


def csv_lines(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Each row as one CSV line: NULL as an empty field, text quoted when it needs to be."""
    return F.to_csv(F.struct(*[F.col(f"`{c}`") for c in (columns or df.columns)]), CSV_OPTIONS)


def write_ordered_csv(df: DataFrame, path: str, order: list[Column | str] | None = None,
                      columns: list[str] | None = None) -> str:
    """Write ``df`` (or only ``columns`` of it) as CSV text with one header line and rows sorted by
    ``order`` (ascending, NULLs last). Part files taken in name order concatenate to one CSV
    document."""
    columns = columns or df.columns
    header = ",".join(_quote_header(c) for c in columns)
    order = [F.col(o) if isinstance(o, str) else o for o in (order or [])]
    # The row position breaks ties last: rows sharing an order value (one date may hold a large
    # share of all rows) are then spread over several sorted ranges instead of one task.
    body = df.select(F.lit(1).alias("_part_rank"), *[o.alias(f"_o{i}") for i, o in enumerate(order)],
                     F.monotonically_increasing_id().alias("_tb"),
                     csv_lines(df, columns).alias("value"))
    head = df.sparkSession.createDataFrame([(0, 0, header)], "_part_rank int, _tb long, value string")
    for i in range(len(order)):
        head = head.withColumn(f"_o{i}", F.lit(None).cast(body.schema[f"_o{i}"].dataType))
    lines = body.unionByName(head)
    sort_cols = ([F.asc("_part_rank")] + [F.asc_nulls_last(f"_o{i}") for i in range(len(order))]
                 + [F.asc("_tb")])
    lines.orderBy(*sort_cols).select("value").write.mode("errorifexists").text(path)
    return path


def _quote_header(name: str) -> str:
    if any(ch in name for ch in ",\"\n\r"):
        return "\"" + name.replace("\"", "\"\"") + "\""
    return name


def read_csv_lines(spark, path: str, schema: T.StructType) -> DataFrame:
    """Parse CSV text written by :func:`write_ordered_csv` back into typed rows."""
    names = [f.name for f in schema.fields]
    text = spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names])).options(
        **CSV_READ_OPTIONS).csv(path)
    # The header is a row of one part file, the only one that holds the columns' names.
    row = F.array(*[F.col(f"`{n}`") for n in names])
    rows = text.where(~row.eqNullSafe(F.array(*[F.lit(n) for n in names])))
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


KML_HEADER = ('<?xml version="1.0" encoding="UTF-8"?>'
              '<kml xmlns="http://www.opengis.net/kml/2.2"><Document>'
              '<Style id="exceedance"><IconStyle><color>ff0000ff</color></IconStyle></Style>')
KML_FOOTER = "</Document></kml>"


def xml_text(c: Column) -> Column:
    """Escape text for XML element content and attribute values."""
    out = F.regexp_replace(c, "&", "&amp;")
    out = F.regexp_replace(out, "<", "&lt;")
    out = F.regexp_replace(out, ">", "&gt;")
    out = F.regexp_replace(out, "\"", "&quot;")
    return F.regexp_replace(out, "'", "&apos;")


def placemark_xml(name: Column, description: Column, when: Column, coordinates: Column,
                  style: str = "#exceedance") -> Column:
    """One ``<Placemark>`` element on one line, every text escaped."""
    return F.concat(
        F.lit("<Placemark><name>"), xml_text(F.coalesce(name, F.lit(""))),
        F.lit("</name><description>"), xml_text(F.coalesce(description, F.lit(""))),
        F.lit("</description><TimeStamp><when>"), xml_text(F.coalesce(when, F.lit(""))),
        F.lit(f"</when></TimeStamp><styleUrl>{style}</styleUrl><Point><coordinates>"),
        xml_text(F.coalesce(coordinates, F.lit(""))),
        F.lit("</coordinates></Point></Placemark>"))


def write_kml_documents(placemarks: DataFrame, path: str, rows_per_document: int = 50_000) -> int:
    """Write a ``placemark`` text column as KML documents, one per shard directory.

    The number of shards follows from the row count, so no document grows with the data.
    Returns the number of shards.
    """
    n = placemarks.count()
    shards = max(1, math.ceil(n / rows_per_document))
    # The row's position salts the hash, so repeated identical placemarks spread over the
    # shards instead of filling one document.
    marks = placemarks.select(
        F.pmod(F.xxhash64("placemark", F.monotonically_increasing_id()), F.lit(shards))
        .cast("int").alias("shard"),
        F.lit(1).alias("_seq"), F.col("placemark").alias("value"))
    spark = placemarks.sparkSession
    ends = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    heads = ends.select("shard", F.lit(0).alias("_seq"), F.lit(KML_HEADER).alias("value"))
    tails = ends.select("shard", F.lit(2).alias("_seq"), F.lit(KML_FOOTER).alias("value"))
    docs = marks.unionByName(heads).unionByName(tails)
    # Sorted by (shard, _seq) within each task; the projection keeps the shard order, so the writer
    # adds no sort of its own and each document's lines stay header, placemarks, footer.
    (docs.repartition(shards, "shard").sortWithinPartitions("shard", "_seq").drop("_seq")
     .write.mode("errorifexists").partitionBy("shard").text(path))
    return shards


def sql_literal(c: Column, dtype: T.DataType) -> Column:
    """A value as a SQL literal: NULL, quoted text and timestamps, TRUE/FALSE, plain numbers."""
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit("'"), F.regexp_replace(c, "'", "''"), F.lit("'"))
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.concat(F.lit("'"), F.date_format(c, SQL_STYLE), F.lit("'"))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("TRUE")).otherwise(F.lit("FALSE"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Databases read NaN and the infinities from text only.
        special = F.isnan(c) | (F.abs(c) == float("inf"))
        text = F.when(special, F.concat(F.lit("'"), c.cast("string"), F.lit("'"))).otherwise(
            shortest_decimal(c))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def insert_statements(df: DataFrame, table: str, columns: list[str]) -> Column:
    """One ``INSERT INTO table (...) VALUES (...);`` line per row."""
    values = [sql_literal(F.col(c), df.schema[c].dataType) for c in columns]
    return F.concat(F.lit(f"INSERT INTO {table} ({','.join(columns)}) VALUES ("),
                    F.concat_ws(",", *values), F.lit(");"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def conform(df: DataFrame, schema: T.StructType, loaded_at=None) -> DataFrame:
    """Rows in a table's declared column order and types: columns the frame lacks are NULL,
    extra columns are dropped, and ``row_update_date`` (when the table has it) is ``loaded_at``."""
    present = set(df.columns)
    out = []
    for f in schema.fields:
        if f.name == "row_update_date" and loaded_at is not None:
            value = F.lit(loaded_at)
        else:
            value = F.col(f.name) if f.name in present else F.lit(None)
        out.append(value.cast(f.dataType).alias(f.name))
    return df.select(*out)


def append_table(df: DataFrame, path: str, schema: T.StructType, loaded_at=None,
                 partition_by: list[str] | None = None) -> str:
    """Append rows to the Parquet table at ``path`` after conforming them to ``schema``."""
    writer = conform(df, schema, loaded_at).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_samples_version(df: DataFrame, path: str, in_order: DataFrame | None = None) -> str:
    """A samples table as Parquet partitioned by sample year.

    Rows are gathered by year first, and large years spread over several tasks, so the number of files
    follows from the size of the data and not from the number of tasks. Rows of ``in_order`` are already
    split by ranges of time and are written as they are."""
    year = F.year("sample_datetime")
    by_year = df.withColumn("sample_year", year).hint("rebalance", F.col("sample_year"))
    if in_order is not None:
        by_year = by_year.unionByName(in_order.withColumn("sample_year", year))
    return write_table(by_year, path, ["sample_year"])


def read_samples_version(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in SAMPLES.fields])
