"""Page fetcher: retries, paging until a short page, one error row per failed key, and the
landing layout. The service is a made-up in-memory stand-in built inside each test."""

import json

from pyspark.sql import functions as F
from fieldobs.sources import feature_service


def _body(n, more=False):
    return json.dumps({"features": [{"attributes": {"id": str(i), "Station": "k"}}
                                    for i in range(n)], "exceededTransferLimit": more})


def _factory(script):
    """A transport answering each (key, page) from a list of replies used in turn; an entry that
    is an exception is raised."""
    def make():
        served = {}

        class Scripted:
            def get(self, key, page):
                replies = script.get((key, page))
                if replies is None:
                    return 404, None
                i = served.get((key, page), 0)
                served[(key, page)] = i + 1
                reply = replies[min(i, len(replies) - 1)]
                if isinstance(reply, Exception):
                    raise reply
                return reply
        return Scripted()
    return make


def test_pages_retries_and_errors(spark):
    script = {
        ("full", 0): [(200, _body(3))], ("full", 1): [(200, _body(3))], ("full", 2): [(200, _body(1))],
        ("flaky", 0): [(500, None), ConnectionError("reset"), (200, '{"features": [{"attr'),
                       (200, _body(2))],
        ("limit", 0): [(200, _body(1, more=True))], ("limit", 1): [(200, _body(0))],
        ("broken", 0): [(200, '{"error": {"code": 400}}')],
        ("down", 0): [(503, None)],
        ("exact", 0): [(200, _body(3))],
    }
    keys = spark.createDataFrame([("full",), ("flaky",), ("limit",), ("broken",), ("down",),
                                  ("exact",), ("absent",), (None,), ("full",)], "key string")
    out = feature_service.fetch_pages(keys, _factory(script), page_size=3, attempts=5)
    got = sorted((r.request_key, r.page, r.status, r.error, r.attempts) for r in out.collect())
    assert got == sorted([
        ("full", 0, 200, None, 1), ("full", 1, 200, None, 1), ("full", 2, 200, None, 1),
        ("flaky", 0, 200, None, 4),
        ("limit", 0, 200, None, 1), ("limit", 1, 200, None, 1),
        ("broken", 0, 200, "no feature list: {'code': 400}", 5),
        ("down", 0, 503, "status 503", 5),
        ("exact", 0, 200, None, 1),
        ("absent", 0, 404, "status 404", 5),
    ])


def test_pages_after_a_failed_one_are_fetched(spark):
    script = {("cut", p): [(200, _body(3))] for p in range(4)} | {
        ("cut", 1): [(200, '{"features": [{"attr')], ("cut", 4): [(200, _body(1))]}
    script |= {("down", p): [(503, None)] for p in range(50)}
    keys = spark.createDataFrame([("cut",), ("down",)], "key string")
    got = feature_service.fetch_pages(keys, _factory(script), page_size=3, attempts=2).collect()
    assert sorted((r.page, r.error) for r in got if r.request_key == "cut") == [
        (0, None), (1, "body is not JSON"), (2, None), (3, None), (4, None)]
    down = sorted((r.page, r.error) for r in got if r.request_key == "down")
    assert [p for p, _ in down] == list(range(feature_service.FAILED_PAGES + 1))
    assert "nor any later page" in down[-1][1]


def test_page_limit_gives_an_error_row_not_a_silent_stop(spark):
    script = {("long", p): [(200, _body(2, more=True))] for p in range(5)}
    keys = spark.createDataFrame([("long",)], "key string")
    capped = feature_service.fetch_pages(keys, _factory(script), page_size=2, max_pages=3).collect()
    assert [(r.page, r.error) for r in sorted(capped, key=lambda r: r.page)] == [
        (0, None), (1, None), (2, None), (3, "page limit reached")]
    # Without a limit every page is fetched until the service has no more.
    whole = feature_service.fetch_pages(keys, _factory(script), page_size=2).collect()
    assert sorted(r.page for r in whole) == [0, 1, 2, 3, 4]


def test_keys_are_fetched_by_as_many_tasks_as_requested(spark):
    """Also when that number is the shuffle partition count, the default."""
    script = {(str(k), 0): [(200, _body(1))] for k in range(64)}
    keys = spark.range(64).select(F.col("id").cast("string").alias("key"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for requests in (None, 3):
        pages = feature_service.fetch_pages(keys, _factory(script), parallel_requests=requests)
        tasks = pages.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks == (requests or n)
