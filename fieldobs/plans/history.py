"""Growing-area classification history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fieldobs.operators import dimensions
from fieldobs.sources.tables import read_table


def append_classification_history_job(spark: SparkSession, data_dir: str,
                                      start: dt.datetime = dimensions.DEFAULT_LOAD_TIME) -> DataFrame:
    """The classification history with one new current, open period per classified area; earlier
    periods are not closed."""
    return dimensions.append_classification_history(read_table(spark, data_dir, "area_class_history"),
                                                    read_table(spark, data_dir, "growing_areas"), start)
