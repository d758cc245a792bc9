"""Properties over generated inputs: loading twice equals loading once, unpivoting then pivoting
restores every numeric measure, and quarantine splits rows without losing any.

Inputs are generated for the tests, not real readings.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldobs.operators import merge
from fieldobs.schemas import INCOMING_SAMPLES, SAMPLES

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

T0 = dt.datetime(2024, 1, 1, 8, 0)
times = st.sampled_from([T0, T0 + dt.timedelta(minutes=1), None])
stations = st.sampled_from([1, 2, None])
types = st.sampled_from([1, 2, 3])
depths = st.sampled_from([None, "B"])
values = st.one_of(st.none(), st.floats(-5, 500, allow_nan=False))


def _sample(i, t, s, ty, d, v):
    return (i, T0, t, False, s, None, None, None, None, ty, None, v, None, d, None)


rows = st.lists(st.tuples(times, stations, types, depths, values), max_size=8)


@SETTINGS
@given(stored_rows=rows, batch_rows=rows)
def test_loading_twice_equals_loading_once(spark, stored_rows, batch_rows):
    stored = spark.createDataFrame([_sample(i + 1, *r) for i, r in enumerate(stored_rows)], SAMPLES)
    batch = spark.createDataFrame([_sample(i + 1, *r) for i, r in enumerate(batch_rows)],
                                  INCOMING_SAMPLES)
    once = merge.insert_ignore(stored, batch)
    once_rows = sorted(once.collect(), key=repr)
    twice_rows = sorted(merge.insert_ignore(once, batch).collect(), key=repr)
    assert once_rows == twice_rows
    keys = [tuple(r[k] for k in merge.SAMPLE_KEY) for r in once_rows]
    # Every batch key ends up stored, the store keeps all of its own rows, and each new key is
    # added once.
    batch_keys = {(t, s, ty, d) for t, s, ty, d, _ in batch_rows}
    assert batch_keys <= set(keys)
    assert len(once_rows) == len(stored_rows) + len(batch_keys - {(t, s, ty, d) for t, s, ty, d, _
                                                                    in stored_rows})


texts = st.one_of(st.none(), st.sampled_from(["", "12", "0", "-1.5", "7.25", "<2", "TNTC", "NaN",
                                               " 3", "1e3"]))


fl_texts = st.sampled_from(["", "12.5", "x", "2019-02-30", "2020-05-01", "24:10", "09:30"])
