"""Fetching record pages from a remote feature service, one request key (station) at a time.

The service answers ``(key, page)`` with an HTTP status and a JSON body
``{"features": [...], "exceededTransferLimit": bool}``. Keys are spread evenly over tasks, so many
stations are fetched at once while each station's pages are fetched in order, page 0 first, until
a page comes back short (fewer features than the page size and no transfer-limit flag) or the
service reports the page does not exist.

A failed request (exception, status other than 200, a body that is not a feature set) is retried
up to ``attempts`` times. A page that still fails gives one row with the error, and the next page is
requested; it never reuses another key's response. As a service that is down never says where a key's
pages end, ``FAILED_PAGES`` failed pages in a row end the key, with a row that says so. The result is the landing table the SC loader reads:
``request_key, page, fetched_at, status, body`` plus ``error`` and ``attempts``.

The transport is injected: ``transport_factory()`` runs once per task on the executor and returns
an object with ``get(key, page) -> (status, body)``. Only this step runs Python per request,
because network I/O cannot be expressed as a Spark expression.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SIZE = 100
DEFAULT_ATTEMPTS = 5
FAILED_PAGES = 20

LANDED_PAGES = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])


def _feature_count(body: str | None) -> tuple[int | None, bool, str | None]:
    """(number of features, transfer-limit flag, problem) of a response body."""
    if body is None:
        return None, False, "no body"
    try:
        doc = json.loads(body)
    except ValueError:
        return None, False, "body is not JSON"
    if not isinstance(doc, dict) or not isinstance(doc.get("features"), list):
        detail = doc.get("error") if isinstance(doc, dict) else None
        return None, False, f"no feature list: {detail}" if detail else "no feature list"
    return len(doc["features"]), bool(doc.get("exceededTransferLimit", False)), None


def fetch_key(transport, key: str, attempts: int = DEFAULT_ATTEMPTS, page_size: int = PAGE_SIZE,
              max_pages: int | None = None, clock: Callable[[], dt.datetime] = dt.datetime.now
              ) -> Iterator[tuple]:
    """Rows of :data:`LANDED_PAGES` for one key, fetching pages in order until a short page.

    Paging has no limit by default. With ``max_pages`` set, a key whose pages do not end within
    that many gets an error row for the first page not fetched, so nothing is left out silently.
    """
    page, failed = -1, 0
    while True:
        page += 1
        if failed == FAILED_PAGES:
            yield (key, page, clock().replace(tzinfo=None), None, None,
                   f"not requested, nor any later page: {failed} pages in a row failed", 0)
            return
        if max_pages is not None and page >= max_pages:
            yield key, page, clock().replace(tzinfo=None), None, None, "page limit reached", 0
            return
        status, body, problem, tries = None, None, None, 0
        for tries in range(1, attempts + 1):
            try:
                status, body = transport.get(key, page)
            except Exception as exc:  # any transport failure is retried, then reported
                status, body, problem = None, None, f"{type(exc).__name__}: {exc}"
                continue
            if status == 404 and page > 0:
                return
            if status != 200:
                problem = f"status {status}"
                continue
            count, more, problem = _feature_count(body)
            if problem is None:
                break
        fetched_at = clock().replace(tzinfo=None)
        if problem is not None:
            yield key, page, fetched_at, status, body, problem, tries
            if status == 404:
                return
            failed += 1
            continue
        failed = 0
        yield key, page, fetched_at, status, body, None, tries
        if count < page_size and not more:
            return


# Landed rows are handed to Spark in chunks of at most this many pages, so a task never holds
# more than a bounded number of response bodies however many keys or pages it fetches.
CHUNK_PAGES = 200


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=LANDED_PAGES.fieldNames())
    out["page"] = out["page"].astype("int32")
    out["status"] = out["status"].astype("Int32")
    out["attempts"] = out["attempts"].astype("int32")
    return out


def fetch_pages(keys: DataFrame, transport_factory: Callable[[], object], key_col: str = "key",
                attempts: int = DEFAULT_ATTEMPTS, page_size: int = PAGE_SIZE,
                parallel_requests: int | None = None, max_pages: int | None = None) -> DataFrame:
    """Fetch every page of every distinct non-NULL key in ``keys[key_col]``.

    ``parallel_requests`` bounds how many keys are fetched at once (the number of tasks), to
    respect the service's limits; by default it is the shuffle partition count. ``max_pages``
    (none by default) turns a key with more pages into an error row at the limit.
    """
    spark = keys.sparkSession
    n = parallel_requests or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Dealt out in turn: Spark drops a second shuffle by key after distinct(), and may then merge all its tasks.
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).filter(
        F.col("key").isNotNull()).distinct().repartition(n)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        rows: list[tuple] = []
        for batch in batches:
            for key in batch["key"]:
                for row in fetch_key(transport, key, attempts, page_size, max_pages):
                    rows.append(row)
                    if len(rows) >= CHUNK_PAGES:
                        yield _frame(rows)
                        rows = []
        if rows:
            yield _frame(rows)

    return distinct.mapInPandas(fetch_partition, LANDED_PAGES)
