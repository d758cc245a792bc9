"""Sheets as cell tables: header cells name the columns of the rows below them.

A workbook sheet arrives as cells ``(file, sheet, row, col, value)`` with the header in row 1.
Records are assembled by joining body cells to their header cell on ``(file, sheet, col)`` and
aggregating each ``(file, sheet, row)`` once with conditional aggregates, so a column's position
may differ from file to file and no sheet is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def headers(cells: DataFrame) -> DataFrame:
    """``(file, sheet, col, header)`` from row 1."""
    return cells.filter(F.col("row") == 1).select("file", "sheet", "col",
                                                  F.col("value").alias("header"))


def records_by_header(cells: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per ``(file, sheet, row)`` below the header holding any cell, with the text of the
    cell under each named header (NULL when absent)."""
    heads = headers(cells)
    body = cells.filter(F.col("row") > 1)
    named = body.join(heads, ["file", "sheet", "col"], "left")
    return named.groupBy("file", "sheet", "row").agg(
        *[F.max(F.when(F.col("header") == F.lit(h), F.col("value"))).alias(name)
          for name, h in fields.items()])
