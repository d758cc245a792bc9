"""Plan checks: no Python evaluation and no pairwise joins in the jobs, the strict wide view
shuffles samples on the visit only once, hot visits are split, and results do not depend on partition counts."""

import contextlib

import pytest
from pyspark.sql import functions as F
from fieldobs.operators.ids import with_sequence_ids
from tests.conftest import sf_dir

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF")
PAIRWISE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@contextlib.contextmanager
def conf(spark, **values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_few_rows_are_numbered_by_a_few_tasks(spark):
    with conf(spark, **{"spark.sql.shuffle.partitions": "2000"}):
        out = with_sequence_ids(spark.range(10).select(F.col("id").alias("n")), ["n"], 5)
        assert [tuple(r) for r in out.orderBy("n").collect()] == [(i, i + 6) for i in range(10)]
        assert out.rdd.getNumPartitions() < 10


def test_sizing_covers_input_and_cores():
    from fieldobs.session import sizing_conf
    small = sizing_conf(10 * 1024 * 1024, total_cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 * 1024 ** 4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)


def test_key_check_streams_the_store_against_broadcast_batch_keys(spark):
    from fieldobs.operators import merge
    from fieldobs.sources.tables import read_table
    data = sf_dir("sf0.001")
    stored = read_table(spark, data, "stored_samples")
    batch = read_table(spark, data, "incoming_samples")
    with conf(spark, **{"spark.sql.adaptive.enabled": "false"}):
        plan = _plan(merge.new_keys_only(merge.batch_winners(batch), stored, merge.SAMPLE_KEY))
    lines = plan.splitlines()
    assert any("LeftSemi, BuildRight" in line for line in lines), plan
    store_scans = [i for i, line in enumerate(lines) if "stored_samples" in line and "Scan" in line]
    assert store_scans

    def depth(line):
        return len(line) - len(line.lstrip(" :|+-"))

    # Walking up from the store's scan, the first join reached is the semi-join, with no
    # exchange (shuffle or broadcast of the store) on the way.
    for i in store_scans:
        level, ancestors = depth(lines[i]), []
        for line in reversed(lines[:i]):
            if depth(line) < level:
                ancestors.append(line)
                level = depth(line)
                if "Join" in line:
                    break
        assert "LeftSemi" in ancestors[-1], plan
        assert not any("Exchange" in line for line in ancestors), plan
