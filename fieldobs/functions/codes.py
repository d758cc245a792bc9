"""Code tables of the monitoring schema and the decoders that map agency codes onto them.

The lookup values below are the shared vocabulary every loader resolves against; they must stay
exactly as written, since stored samples carry their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldobs.functions.numbers import parse_whole

# Growing-area classifications (id, name).
CLASSIFICATIONS = [(1, "approved"), (2, "conditionally approved"), (3, "restricted"),
                   (4, "prohibited"), (5, "unknown"), (6, "conditionally restricted")]

# Tide stages (id, name): -1 is unknown, 1..8 the stages agencies report.
TIDE_STAGES = [(-1, "UNKNOWN"), (1, "HIGH"), (2, "3/4 FLD"), (3, "1/4 EBB"), (4, "1/2 FLD"),
               (5, "1/2 EBB"), (6, "1/4 FLD"), (7, "LOW"), (8, "3/4 EBB")]

# Tide ranges and wind states (ids 9..70) that complete the tide lookup.
TIDE_RANGES = [
    (9, "1/2 - 3/4 FLD"), (10, "1/2 EBB - 2/3 EBB"), (11, "1/2 EBB - 3/4 EBB"),
    (12, "1/2 FLD - 2/3 FLD"), (13, "1/2 FLD - 3/4 FLD"), (14, "1/3 EBB"),
    (15, "1/3 EBB - 1/2 EBB"), (16, "1/3 EBB - 2/3 EBB"), (17, "1/3 FLD"),
    (18, "1/3 FLD - 1/2 FLD"), (19, "1/3 FLD - 2/3 FLD"), (20, "1/3 FLD - 3/4 FLD"),
    (21, "1/4 - 1/2 EBB"), (22, "1/4 - 1/3 FLD"), (23, "1/4 EBB - 1/2 EBB"),
    (24, "1/4 EBB - 1/3 EBB"), (25, "1/4 EBB - WIND"), (26, "1/4 FLD - 1/2 FLD"),
    (27, "1/4 FLD - 1/3 FLD"), (28, "1ST EBB"), (29, "1ST EBB - 1/3 EBB"),
    (30, "1ST EBB - 1/4 EBB"), (31, "1ST FLD"), (32, "1ST FLD - 1/4 FLD"), (33, "2/3 EBB"),
    (34, "2/3 EBB - 3/4 EBB"), (35, "2/3 FLD"), (36, "2/3 FLD - 1/3 EBB"),
    (37, "2/3 FLD - 3/4 FLD"), (38, "2/3 FLD - LAST FLD"), (39, "3/4 - LAST EBB"),
    (40, "3/4 - LAST FLD"), (41, "3/4 EBB - LAST EBB"), (42, "3/4 FLD - 1ST EBB"),
    (43, "3/4 FLD - LAST FLD"), (44, "AVG"), (45, "EBB"), (46, "EBB - 1ST FLD"),
    (47, "FALLING"), (48, "FLD"), (49, "HIGH SLACK"), (50, "LAST EBB"),
    (51, "LAST EBB - 1ST FLD"), (52, "LAST EBB - 3/4 EBB"), (53, "LAST EBB - LOW"),
    (54, "LAST FLD"), (55, "LAST FLD - 1ST EBB"), (56, "LOW SLACK"), (57, "MID"),
    (58, "MID EBB"), (59, "MID FLD"), (60, "N/R"), (61, "SLACK"), (62, "SLACK EBB"),
    (63, "SLACK FLD"), (64, "VERY LOW"), (65, "WIND"), (66, "WIND ABOVE AVG"), (67, "WIND AVG"),
    (68, "WIND BELOW AVG"), (69, "WIND HIGH"), (70, "WIND LOW"),
]

# Sampling reasons (id, name).
REASONS = [(1, "emergency"), (2, "conditional"), (3, "routine")]

# Fecal-coliform analysis methods (id, name).
METHODS = [(1, "direct plating"), (2, "5-tube"), (3, "3-tube")]

# Measurement types (id, name).
SAMPLE_TYPES = [(1, "fc"), (2, "water temperature"), (3, "salinity"), (4, "conductivity"),
                (5, "dissolved oxygen"), (6, "ph"), (7, "wind direction"), (8, "air temperature")]

# Units (id, name, long name).
UNITS = [(1, "cfu/100 mL", "colony forming units / 100 milliliters"), (2, "C", "celsius"),
         (3, "ppt", "parts per thousand"), (4, "mS/cm", "microsiemens per centimeter"),
         (5, "mg/L", "milligrams / liter"), (6, "F", "fahrenheit"),
         (7, "degrees", "degrees from north")]

# The sampling strategy loaders add when missing (name, description).
DEFAULT_STRATEGY = ("systematic random sampling", "")
#: Its id in a code table that had no strategy before.
DEFAULT_STRATEGY_ID = 1

# SC four-digit tide-stage codes and the tide id each stands for.
SC_TIDE_STAGE_CODES = {4000: 1, 4300: 2, 4200: 4, 4100: 6, 2000: 7, 2100: 3, 2200: 5, 2300: 8}

# SC one-letter area classes and the classification id each stands for.
SC_CLASS_CODES = {"A": 1, "P": 4, "R": 3}

TYPE_FC, TYPE_WATER_TEMP, TYPE_SALINITY, TYPE_CONDUCTIVITY, TYPE_DO, TYPE_PH = 1, 2, 3, 4, 5, 6
TYPE_WIND, TYPE_AIR_TEMP = 7, 8
REASON_EMERGENCY, REASON_CONDITIONAL, REASON_ROUTINE = 1, 2, 3
METHOD_5_TUBE, METHOD_3_TUBE = 2, 3
CLASS_APPROVED = 1

_ID_NAME = T.StructType([T.StructField("id", T.IntegerType(), False),
                         T.StructField("name", T.StringType(), True)])


def seed_lookups(spark: SparkSession) -> dict[str, DataFrame]:
    """The seven code tables as small DataFrames keyed by table name."""
    units_schema = T.StructType(_ID_NAME.fields + [T.StructField("long_name", T.StringType())])
    strategy_schema = T.StructType(_ID_NAME.fields + [T.StructField("description", T.StringType())])
    return {
        "lkp_area_classification": spark.createDataFrame(CLASSIFICATIONS, _ID_NAME),
        "lkp_tide": spark.createDataFrame(TIDE_STAGES + TIDE_RANGES, _ID_NAME),
        "lkp_sample_strategy": spark.createDataFrame([], strategy_schema),
        "lkp_sample_reason": spark.createDataFrame(REASONS, _ID_NAME),
        "lkp_fc_analysis_method": spark.createDataFrame(METHODS, _ID_NAME),
        "lkp_sample_type": spark.createDataFrame(SAMPLE_TYPES, _ID_NAME),
        "lkp_sample_units": spark.createDataFrame(UNITS, units_schema),
    }


def _map_literal(pairs) -> Column:
    return F.create_map(*[F.lit(v) for pair in pairs for v in pair])


def tide_name(tide_id: Column | str) -> Column:
    """Name of a tide id from the full tide lookup, NULL for unknown ids."""
    c = F.col(tide_id) if isinstance(tide_id, str) else tide_id
    return F.try_element_at(_map_literal(TIDE_STAGES + TIDE_RANGES), c.cast("int"))


def decode_tide_ordinal(code: Column | str) -> Column:
    """GA tide codes: trimmed whole-number text 1..8 is that tide id; anything else is NULL."""
    c = F.trim(F.col(code) if isinstance(code, str) else code)
    n = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))
    return F.when(n.between(1, 8), n)


def tide_ordinal_is_bad(code: Column | str) -> Column:
    """True for a GA tide code that is neither blank nor a valid stage."""
    c = F.trim(F.col(code) if isinstance(code, str) else code)
    return F.coalesce((c != "") & decode_tide_ordinal(code).isNull(), F.lit(False))


def decode_tide_stage(code: Column | str) -> Column:
    """SC tide-stage codes (text or number) to tide ids; unknown codes and NULL give NULL."""
    c = F.col(code) if isinstance(code, str) else code
    n = parse_whole(c.cast("string"))
    return F.try_element_at(_map_literal(SC_TIDE_STAGE_CODES.items()), n.try_cast("int"))


def decode_reason(code: Column | str) -> Column:
    """SC sample Type: exactly ``S`` is an emergency sample; everything else, NULL included, routine."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c == "S", F.lit(REASON_EMERGENCY)).otherwise(F.lit(REASON_ROUTINE))


def reason_name(reason_id: Column | str) -> Column:
    c = F.col(reason_id) if isinstance(reason_id, str) else reason_id
    return F.try_element_at(_map_literal(REASONS), c.cast("int"))


def decode_classification(code: Column | str) -> Column:
    """SC class letters A, P, R to classification ids; other text, empty text and NULL give NULL."""
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(_map_literal(SC_CLASS_CODES.items()), c)


def classification_name(class_id: Column | str) -> Column:
    c = F.col(class_id) if isinstance(class_id, str) else class_id
    return F.try_element_at(_map_literal(CLASSIFICATIONS), c.cast("int"))
