"""Growing areas, stations, lookups and classification history: adding what a feed names and the
store lacks. Stored rows never change; new rows get ids above every stored id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldobs.operators.ids import stored_max_id, with_sequence_ids
from fieldobs.schemas import AREAS, CLASS_HISTORY, STATIONS

DEFAULT_LOAD_TIME = dt.datetime(2025, 3, 1)

AREA_COLUMNS = [f.name for f in AREAS.fields]
STATION_COLUMNS = [f.name for f in STATIONS.fields]
HISTORY_COLUMNS = [f.name for f in CLASS_HISTORY.fields]


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def distinct_areas(*named: tuple[DataFrame, str, str]) -> DataFrame:
    """Distinct ``(name, state)`` pairs from several feeds, each given as (frame, name column,
    state); NULL and empty names are left out, names compared exactly."""
    parts = [df.select(F.col(col).alias("name"), F.lit(state).alias("state"))
             .filter(non_empty(F.col("name"))) for df, col, state in named]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def new_area_rows(areas: DataFrame, candidates: DataFrame, load_time: dt.datetime,
                  start_id: int | None = None) -> DataFrame:
    """Areas for candidate ``(name, state, classification_id)`` rows not yet stored under that
    exact name and state, one per pair, numbered in (state, name) order."""
    fresh = (candidates.join(areas.select("name", "state"), ["name", "state"], "left_anti")
             .groupBy("name", "state").agg(F.min("classification_id").alias("classification_id")))
    start = stored_max_id(areas) if start_id is None else start_id
    rows = with_sequence_ids(fresh, ["state", "name"], start)
    return rows.select("id", F.lit(load_time).cast("timestamp_ntz").alias("row_update_date"),
                       "name", "state", F.col("classification_id").cast("int"))


def ensure_areas(areas: DataFrame, candidates: DataFrame,
                 load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The stored areas plus one new row per unseen ``(name, state)``."""
    return areas.select(*AREA_COLUMNS).unionByName(new_area_rows(areas, candidates, load_time))


def area_candidates(names: DataFrame, name_col: str, state: str,
                    classification_id: int | None = None, keep_empty: bool = False) -> DataFrame:
    """An area for each row that names one; an empty name counts only with ``keep_empty``."""
    named = F.col("name").isNotNull() if keep_empty else non_empty(F.col("name"))
    return (names.select(F.col(name_col).alias("name")).filter(named)
            .select("name", F.lit(state).alias("state"),
                    F.lit(classification_id).cast("int").alias("classification_id")))


def new_station_rows(stations: DataFrame, candidates: DataFrame, load_time: dt.datetime,
                     order: list[str], start_id: int | None = None) -> DataFrame:
    """Stations for candidate rows (``name, state, area_id, lat, long, active`` plus the order
    columns) that no stored station holds under the same state, area and name."""
    stored_keys = stations.select("state", "area_id", "name")
    cond = ((candidates["state"] == stored_keys["state"]) & (candidates["name"] == stored_keys["name"])
            & candidates["area_id"].eqNullSafe(stored_keys["area_id"]))
    fresh = candidates.join(stored_keys, cond, "left_anti")
    start = stored_max_id(stations) if start_id is None else start_id
    rows = with_sequence_ids(fresh, order, start)
    return rows.select("id", F.lit(load_time).cast("timestamp_ntz").alias("row_update_date"),
                       "name", "state", F.col("area_id").cast("long"), F.col("lat").cast("double"),
                       F.col("long").cast("double"), F.col("active").cast("boolean"))


def resolve_names(names: DataFrame, name_col: str, dim: DataFrame, state: str,
                  id_alias: str = "resolved_id") -> DataFrame:
    """Each distinct name with the id of the one stored row of that name and state; ``status`` is
    ``ok``, ``unknown`` (no such row) or ``ambiguous`` (several)."""
    matches = (dim.filter(F.col("state") == F.lit(state))
               .groupBy("name").agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("_id")))
    distinct = names.select(F.col(name_col).alias("name")).filter(non_empty(F.col("name"))).distinct()
    joined = distinct.join(matches, "name", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return joined.select(
        "name", F.when(n == 1, F.col("_id")).cast("long").alias(id_alias),
        F.when(n == 1, "ok").when(n == 0, "unknown").otherwise("ambiguous").alias("status"))


def append_classification_history(history: DataFrame, areas: DataFrame,
                                  start: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """History plus one open, current period per classified area; earlier periods stay as they
    are (nothing is closed)."""
    classified = areas.filter(F.col("classification_id").isNotNull()).select(
        F.col("id").alias("area_id"), F.col("classification_id").alias("classification"))
    rows = with_sequence_ids(classified, ["area_id"], stored_max_id(history))
    new = rows.select("id", F.col("area_id").cast("long"), F.col("classification").cast("int"),
                      F.lit(True).alias("current"),
                      F.lit(start).cast("timestamp_ntz").alias("start_date"),
                      F.lit(None).cast("timestamp_ntz").alias("end_date"),
                      F.lit(None).cast("string").alias("comments"))
    return history.select(*HISTORY_COLUMNS).unionByName(new)
