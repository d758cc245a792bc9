"""Removal of lines that many sites repeat, such as licence notes, menus and footers.

Each line's sites are counted by a HyperLogLog sketch, which merges while lines are aggregated. Only where an
estimate is too near the limit to decide, the line's sites are told apart and counted exactly. Everything here is
DataFrame operations; lines travel as hashes, and only documents as texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table

#: A line on this many sites or more is boilerplate.
MIN_SITES = 10
#: Sketches of 2**12 registers are off by 1.6 %; estimates this near the limit are counted again.
SKETCH_BITS, NEAR = 12, 0.2


def lines_of(text: Column | str) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def hashed_lines(docs: DataFrame, *columns: str) -> DataFrame:
    """A row for each line that is not blank: its hash as ``line``, and the given columns."""
    return docs.select(*columns, F.explode(lines_of("text")).alias("said")).where(
        F.trim("said") != "").select(*columns, F.xxhash64("said").alias("line"))


def boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes (``line``) of the lines that documents of ``min_sites`` different sources contain.

    A null source is no site. The same line may occur any number of times on one site.
    """
    spark = docs.sparkSession
    lines = hashed_lines(docs.where(F.col("source").isNotNull()), "source")
    margin = max(2, NEAR * min_sites)
    path = new_output_path(spark, "line-spread")
    lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(SKETCH_BITS))).alias("n")
    ).where(F.col("n") >= min_sites - margin).write.parquet(path)
    spread = spark.read.parquet(path)
    clear = spread.where(F.col("n") > min_sites + margin).select("line")
    near = spread.where(F.col("n") <= min_sites + margin).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("n"))
             .where(F.col("n") >= min_sites).select("line"))
    return clear.unionByName(exact)


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_lines_removed``.

    All rows stay, even if no line is left. Null and empty texts, blank lines and other columns are
    unchanged.
    """
    path = new_output_path(docs.sparkSession, "boilerplate")
    boilerplate(docs, min_sites).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    found = (hashed_lines(docs, "doc_id").join(known, "line", "left_semi")
             .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone")))
    # Columns are named by their table, as ``docs`` may have any others.
    said, gone = lines_of(docs["text"]), found["_gone"]
    kept = F.filter(said, lambda x: ~F.array_contains(gone, F.xxhash64(x)))
    removed = F.when(gone.isNotNull(), F.size(said) - F.size(kept)).otherwise(0)
    columns = [F.when(gone.isNotNull(), F.array_join(kept, "\n")).otherwise(docs["text"]).alias("text")
               if c == "text" else docs[c] for c in docs.columns if c != "n_lines_removed"]
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left").select(
        *columns, removed.alias("n_lines_removed"))


def remove_boilerplate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without the lines that ten or more sources repeat."""
    return remove_boilerplate(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without boilerplate lines; ``n_chars`` follows the text."""
    cleaned = remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars"))).select(docs.columns)
