"""Lenient number parsing and rounding as column expressions.

Agency feeds spell missing values many ways (blank, ``NaN``, ``.``, ``n/a``) and carry censored
readings such as ``<2`` or ``TNTC``. Every parser here returns NULL for such text instead of raising,
which matters because plain casts fail under ANSI mode and ``try_cast`` alone accepts spellings such
as ``5d`` or ``NaN``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A whole number, optionally written with a zero fraction (``43831`` or ``43831.0``).
WHOLE_PATTERN = r"^([+-]?[0-9]+)(\.0+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Text spelling a plain decimal number as a double, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_exact_decimal(c: Column | str, scale: int = 18) -> Column:
    """Text spelling a plain decimal number as an exact decimal, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal(38,{scale})"))


def parse_whole(c: Column | str) -> Column:
    """Text spelling a whole number as a long, else NULL."""
    c = _col(c)
    digits = F.regexp_extract(c, WHOLE_PATTERN, 1)
    return F.when(c.rlike(WHOLE_PATTERN), digits.try_cast("long"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons such as ``value > 100`` never pass it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def cast_lenient(c: Column | str, dtype: str) -> Column:
    """Coerce to text or number; text that is not a plain number becomes NULL."""
    c = _col(c)
    if dtype in ("string", "str"):
        return c.cast("string")
    if dtype in ("int", "integer", "long", "bigint"):
        return parse_whole(c).try_cast(dtype)
    return parse_decimal(c).cast(dtype)


def truncate_count(c: Column | str) -> Column:
    """A decimal count cut toward zero to a whole number (55.9 gives 55, -1.5 gives -1)."""
    return F.regexp_extract(_col(c), r"^([+-]?[0-9]+)(\.[0-9]+)?$", 1).try_cast("long")


def round_half_away(c: Column | str, places: int) -> Column:
    """Round decimal text to ``places``, halves away from zero, on the digits as written."""
    return F.round(parse_exact_decimal(c), places).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` with ties to even."""
    return F.bround(_col(c), places)
