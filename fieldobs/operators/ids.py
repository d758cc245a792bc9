"""Surrogate ids for new rows: increasing, above every stored id, stored ids never change.

Ids follow a caller-given total order and are consecutive. They are computed without moving rows
to one task: rows are range-partitioned on the order, numbered within each sorted partition,
and shifted by the row counts of the partitions before them (one number per partition). The
numbered rows are checkpointed to the shared folder first, so a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldobs.session import shared_dir


def max_id(df: DataFrame, col: str = "id") -> Column:
    """The largest id of a table as a one-row DataFrame column expression source (0 when empty)."""
    return F.coalesce(F.max(col), F.lit(0)).cast("long")


def stored_max_id(df: DataFrame, col: str = "id") -> int:
    """The largest stored id (0 for an empty table), a single aggregate over one column."""
    return int(df.agg(max_id(df, col).alias("m")).first()["m"])


def with_sequence_ids(df: DataFrame, order: list[str], start: int, id_col: str = "id",
                      keep: bool = True) -> DataFrame:
    """Add ``id_col`` = ``start + 1, start + 2, ...`` following ``order`` (ascending, NULLs first).

    ``order`` must be a total order over the rows (unique), so the numbering is reproducible. Without ``keep``
    the rows are read twice instead of being kept, which costs less when they come straight from files.
    """
    shared_dir(df.sparkSession)
    keys = [F.asc_nulls_first(c) for c in order]
    # Range partitioning reads the rows twice, first to find the ranges: keep them, so that joins run once.
    level = df.storageLevel
    keep = keep and not (level.useMemory or level.useDisk)
    kept = df.persist() if keep else df
    # Without a partition count, adaptive execution makes as many tasks as the rows need.
    ranged = (kept.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    if keep:
        kept.unpersist()
    counts = ranged.groupBy("_seq_part").agg(F.count("*").alias("_n"))
    # One row per partition, bounded by the partition count, not by the data.
    before = counts.select("_seq_part", (F.sum("_n").over(Window.orderBy("_seq_part"))
                                         - F.col("_n")).alias("_seq_off"))
    local = F.col("_seq_pos") - F.shiftleft(F.col("_seq_part").cast("long"), 33)
    return (ranged.join(F.broadcast(before), "_seq_part")
            .withColumn(id_col, F.lit(start) + F.col("_seq_off") + local + F.lit(1))
            .drop("_seq_part", "_seq_pos", "_seq_off"))
