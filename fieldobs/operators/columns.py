"""Column-level steps shared by the agency cleaners: picking, dropping, adding constant columns,
dropping missing measurements and stacking sources with different columns.

Agency layouts differ from file to file, so each step tolerates absent columns: a field that a
source lacks is a typed NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_fields(df: DataFrame, mapping: dict[str, str],
                   types: dict[str, T.DataType | str] | None = None) -> DataFrame:
    """``target <- source`` for each entry, in mapping order; a source the frame lacks gives a
    NULL of the target's type (text unless ``types`` says otherwise)."""
    types = types or {}
    present = set(df.columns)
    out = []
    for target, source in mapping.items():
        dtype = types.get(target, T.StringType())
        value = F.col(f"`{source}`") if source in present else F.lit(None)
        out.append(value.cast(dtype).alias(target))
    return df.select(*out)


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...] = (),
                 between: tuple[str, str] | None = None) -> DataFrame:
    """Drop the named columns and, with ``between=(first, last)``, the inclusive run of columns
    from ``first`` to ``last`` in the frame's order. Names the frame lacks are ignored."""
    drop = set(names)
    if between is not None:
        cols = df.columns
        if between[0] in cols and between[1] in cols:
            i, j = cols.index(between[0]), cols.index(between[1])
            drop.update(cols[min(i, j):max(i, j) + 1])
    return df.drop(*[c for c in df.columns if c in drop])


def add_constants(df: DataFrame, values: dict[str, tuple[object, T.DataType | str]]) -> DataFrame:
    """Add (or replace) columns holding one typed value each; ``None`` gives a typed NULL column."""
    return df.withColumns({name: F.lit(value).cast(dtype) for name, (value, dtype) in values.items()})


def is_present(c: Column | str) -> Column:
    """True for a measurement that is neither NULL nor NaN (zero is a reading)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` holds a reading: NULL and NaN are dropped, zero is kept."""
    return df.filter(is_present(column))


def union_sources(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; a column some sources lack is NULL in their rows."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
