"""Incremental maintenance of the stored tables: each function takes a stored table and a batch and
returns the next version (or the rows a load adds).

Samples are matched on the four-column key ``(sample_datetime, station_id, type,
sample_depth_type)`` compared null-safe, so two surface rows (NULL depth) of one visit and type
conflict. Batch rows are reduced to one per key with ``min_by``/``max_by`` on ``record_seq``; these
aggregate map-side, so a key repeated by a large share of the batch never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldobs.operators.ids import stored_max_id, with_sequence_ids
from fieldobs.schemas import SAMPLES

SAMPLE_KEY = ["sample_datetime", "station_id", "type", "sample_depth_type"]
# Attributes a batch may overwrite on a stored sample.
UPDATABLE = ["tide", "strategy", "reason", "fc_analysis_method", "units", "value", "flag"]
SAMPLE_COLUMNS = [f.name for f in SAMPLES.fields]


def null_safe_match(left: DataFrame, right: DataFrame, keys: list[str],
                    right_prefix: str) -> Column:
    """Join condition: every key equal, NULL matching NULL; right keys carry ``right_prefix``."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[right_prefix + k])
        cond = term if cond is None else cond & term
    return cond


def _prefixed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def batch_winners(batch: DataFrame, keys: list[str] = SAMPLE_KEY, last: bool = False,
                  order: str = "record_seq") -> DataFrame:
    """One batch row per key (NULLs equal): the smallest ``order`` value, or the largest."""
    others = [c for c in batch.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    chosen = pick(F.struct(*others), F.col(order)).alias("_w")
    return batch.groupBy(*keys).agg(chosen).select(*keys, "_w.*")


def new_keys_only(incoming: DataFrame, existing: DataFrame, keys: list[str],
                  existing_keys: list[str] | None = None) -> DataFrame:
    """Rows of ``incoming`` whose key (NULLs equal) no ``existing`` row holds.

    The stored keys are first reduced to those the batch holds, with the store on the left of a
    semi-join: a batch is usually far smaller than the store, so Spark can broadcast the batch's
    keys (when their measured size allows) and stream the store without shuffling it. The anti-join
    then runs against that small set of hits.
    """
    existing_keys = existing_keys or keys
    ex = existing.select(*[F.col(e).alias("_ex_" + k) for k, e in zip(keys, existing_keys)])
    wanted = incoming.select(*[F.col(k).alias("_in_" + k) for k in keys])
    hit_cond = None
    for k in keys:
        term = ex["_ex_" + k].eqNullSafe(wanted["_in_" + k])
        hit_cond = term if hit_cond is None else hit_cond & term
    hits = ex.join(wanted, hit_cond, "left_semi")
    return incoming.join(hits, null_safe_match(incoming, hits, keys, "_ex_"), "left_anti")


def contested_visits(batch: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """``(station_id, sample_datetime)`` of the visits that several batch rows have, or that ``existing`` holds too.

    A batch row of any other visit competes with no row for its samples. Visits are only counted, so neither
    table is sorted. Rows without a station or time are left out.
    """
    visit = ["station_id", "sample_datetime"]
    seen = batch.select(*visit, F.lit(1).alias("_n"), F.lit(0).alias("_held"))
    if existing is not None:
        seen = seen.unionByName(existing.select(*visit, F.lit(0).alias("_n"), F.lit(1).alias("_held")))
    counted = seen.dropna(subset=visit).groupBy(*visit).agg(F.sum("_n").alias("_n"), F.max("_held").alias("_held"))
    return counted.filter((F.col("_n") > 0) & (F.col("_n") + F.col("_held") > 1)).select(*visit)


def stored_keys_by_name(samples: DataFrame, stations: DataFrame, batch: DataFrame,
                        name_cols: list[str], keys: list[str],
                        where: Column | None = None) -> DataFrame:
    """Stored sample keys that a batch keyed by station *name* also holds, with the station id
    replaced by the name columns.

    ``stations`` has ``id`` and ``name_cols`` (for example ``name``, or ``name`` and
    ``area_id``); ``batch`` has ``name_cols`` and ``keys`` (sample columns such as
    ``sample_datetime`` and ``type``); ``where`` optionally restricts the stored rows. The batch's
    keys are turned into station ids first, and the store is narrowed to them with the store on
    the left of a semi-join, so a batch far smaller than the store is broadcast and the store is
    streamed once without a shuffle. Only the matching keys are labelled with names.
    """
    st = stations.select(F.col("id").alias("_kn_id"), *[F.col(c).alias("_kn_" + c) for c in name_cols])
    named = batch.select(*name_cols, *keys)
    on_names = None
    for c in name_cols:
        term = named[c].eqNullSafe(st["_kn_" + c])
        on_names = term if on_names is None else on_names & term
    wanted = named.join(st, on_names).select(F.col("_kn_id").alias("_w_station_id"),
                                             *[F.col(k).alias("_w_" + k) for k in keys])
    rows = samples if where is None else samples.filter(where)
    stored = rows.select("station_id", *keys)
    hit_cond = stored["station_id"] == wanted["_w_station_id"]
    for k in keys:
        hit_cond = hit_cond & stored[k].eqNullSafe(wanted["_w_" + k])
    hits = stored.join(wanted, hit_cond, "left_semi")
    return (hits.join(st, hits["station_id"] == st["_kn_id"])
            .select(*[F.col("_kn_" + c).alias(c) for c in name_cols], *keys))


def as_stored(rows: DataFrame) -> DataFrame:
    """Numbered batch rows in the layout of the samples table."""
    return rows.select(F.col("id"), F.col("loaded_at").alias("row_update_date"),
                       *[c for c in SAMPLE_COLUMNS if c not in ("id", "row_update_date")])


def samples_to_insert(stored: DataFrame, batch: DataFrame, last: bool = False,
                      start_id: int | None = None) -> DataFrame:
    """Batch samples whose key is not stored, one per key, with new ids above ``start_id``
    (default: the largest stored id) in ``record_seq`` order and ``row_update_date = loaded_at``."""
    candidates = new_keys_only(batch_winners(batch, last=last), stored, SAMPLE_KEY)
    start = stored_max_id(stored) if start_id is None else start_id
    return as_stored(with_sequence_ids(candidates, ["record_seq"], start))


def insert_ignore(stored: DataFrame, batch: DataFrame, start_id: int | None = None) -> DataFrame:
    """Next samples table where a stored row always wins a key conflict; for a new key the batch
    row with the smallest ``record_seq`` is added. Loading the same batch again adds nothing."""
    return stored.select(*SAMPLE_COLUMNS).unionByName(samples_to_insert(stored, batch, False, start_id))


def update_samples(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Overwrite the updatable attributes (NULL included) of stored rows whose key the batch holds,
    from the batch row with the largest ``record_seq``; all other columns keep stored values."""
    winners = batch_winners(batch, last=True).select(*SAMPLE_KEY, *UPDATABLE)
    w = _prefixed(winners, SAMPLE_KEY + UPDATABLE, "_b_").withColumn("_b_hit", F.lit(True))
    joined = stored.join(w, null_safe_match(stored, w, SAMPLE_KEY, "_b_"), "left")
    hit = F.col("_b_hit").isNotNull()
    return joined.select(*[F.when(hit, F.col("_b_" + c)).otherwise(F.col(c)).alias(c)
                           if c in UPDATABLE else F.col(c) for c in SAMPLE_COLUMNS])


def upsert_samples(stored: DataFrame, batch: DataFrame, start_id: int | None = None) -> DataFrame:
    """Insert new keys and update stored ones; the batch row with the largest ``record_seq`` per
    key wins in both cases."""
    start = stored_max_id(stored) if start_id is None else start_id
    return update_samples(stored, batch).unionByName(
        samples_to_insert(stored, batch, last=True, start_id=start))
