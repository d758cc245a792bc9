"""Reading agency files: CSV exports whose columns are bound by position.

Agency exports carry a header line whose spellings vary between files, so columns are bound by
their position to the caller's layout names and every value is kept as text (casting is a later,
lenient step). Each row is tagged with its file and its line number, because loaders that keep
the first of several rows need the order of the source.

Line numbers come from the scan itself: within a file split Spark reads rows in file order, so
(file, split start, position in the split) orders the rows of a file. The rows are numbered with
the distributed id operator, and each file's numbers are shifted to start after its header lines.
No file is read whole by one task, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldobs.operators.ids import with_sequence_ids


def scan_csv_positional(spark: SparkSession, path: str, layout: list[str],
                        glob: str = "*.csv", header_lines: int = 1) -> DataFrame:
    """Every CSV file under ``path`` (recursively, names matching ``glob``) as rows of text bound
    by position to ``layout``, plus ``file_path``, ``file_name`` and ``line_no`` (1-based line
    of the record in its file, counting ``header_lines`` header lines; blank lines are skipped and
    not counted). Missing trailing fields are NULL; extra fields are ignored."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in layout])
    reader = (spark.read.schema(schema)
              .option("header", header_lines > 0)
              .option("pathGlobFilter", glob)
              .option("recursiveFileLookup", True)
              .option("mode", "PERMISSIVE"))
    raw = reader.csv(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), *layout)
    # The reader skips one header line per file; any further header lines are numbered and dropped.
    skipped = 1 if header_lines > 0 else 0
    numbered = with_sequence_ids(raw, ["file_path", "_block", "_pos"], 0, id_col="_seq")
    firsts = numbered.groupBy("file_path").agg(F.min("_seq").alias("_first"))
    lines = numbered.join(firsts, "file_path").withColumn(
        "line_no", (F.col("_seq") - F.col("_first") + F.lit(1 + skipped)).cast("int"))
    lines = lines.filter(F.col("line_no") > F.lit(header_lines))
    return lines.select("file_path", "file_name", "line_no", *layout)


def with_source_file(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Tag each row of a file scan with the name of the file it came from."""
    return df.withColumn(column, F.col("_metadata.file_name"))
