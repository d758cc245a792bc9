"""Quality checks against DuckDB statements of the same constraints, and the profile against
DuckDB's own aggregates."""

import pytest
from pyspark.sql import functions as F

from fieldobs.operators import quality as operators
from fieldobs.plans import quality
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (quality.check_unique_samples_job, quality.CHECK_UNIQUE_SAMPLES_SQL),
    (quality.duplicate_rows_job, quality.DUPLICATE_ROWS_SQL),
    (quality.check_foreign_keys_job, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_columns_job, quality.CHECK_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, scale, job, sql):
    data = sf_dir(scale)
    assert_same_rows(job(spark, data).collect(), duck_rows(data, sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profile_exact(spark, scale):
    data = sf_dir(scale)
    got = quality.profile_columns_job(spark, data).collect()
    assert [r.data_type for r in got if r.column_name == "value"] == ["double"]
    assert_same_rows(got, duck_rows(data, quality.PROFILE_COLUMNS_SQL))


def test_profile_approx_within_rank_error(spark):
    data = sf_dir("sf0.01")
    exact = {r.column_name: r for r in quality.profile_columns_job(spark, data).collect()}
    approx = {r.column_name: r for r in quality.profile_columns_approx_job(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.n, a.n_missing, a.min, a.max) == (e.n, e.n_missing, e.min, e.max)
        if e.mean is not None:
            assert abs(a.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
        if name in ("value", "id", "station_id"):
            values = sorted(v for (v,) in duck_rows(
                data, f"SELECT {name}::DOUBLE FROM stored_samples WHERE {name} IS NOT NULL AND NOT isnan({name}::DOUBLE)"))
            n = len(values)
            for q, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                got = getattr(a, q)
                lo = sum(1 for v in values if v < got)
                hi = sum(1 for v in values if v <= got)
                target = p * (n - 1)
                assert lo - 0.01 * e.n <= target <= hi + 0.01 * e.n


def test_quartiles_of_large_columns_are_exact_in_two_passes(spark):
    """Also of skewed, repeated and missing values; only values near the quartiles are put in order."""
    n = 150_001
    df = spark.range(n).select(
        ((F.col("id") * 7919) % n).alias("spread"), F.exp((F.col("id") % 700).cast("double")).alias("skewed"),
        F.when(F.col("id") % 10 < 8, 1).otherwise(F.col("id")).cast("int").alias("repeated"),
        F.lit(None).cast("double").alias("missing"), F.lit("a").alias("text"))
    got = {r.column_name: (r.q1, r.median, r.q3) for r in operators.exact_quartiles(df).collect()}
    expected = df.select(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(c) for c in ("spread", "skewed", "repeated")]).first()
    assert got == {c: tuple(expected[c]) for c in ("spread", "skewed", "repeated")}
    ranges = operators.quartile_ranges(operators._numbers(df))["spread"]
    assert all(0 < high - low < n / 1000 for low, high in zip(ranges[::2], ranges[1::2]))


def test_quartile_missed_by_its_range_is_null(spark):
    values = operators._numbers(spark.range(101).toDF("v1"))
    missed = operators.quartiles_within(values, {"v1": [20.0, 24.0, 49.0, 51.0, 75.0, 75.0]}).first()
    assert (missed.q1, missed.median, missed.q3) == (None, 50.0, 75.0)
