"""Appending classification periods keeps every stored period and adds one per classified area."""

from fieldobs.plans import history
from tests.conftest import sf_dir
from tests.helpers import assert_same_rows, duck_rows


def test_append_classification_history(spark):
    data = sf_dir("odd")
    out = history.append_classification_history_job(spark, data).collect()
    stored = duck_rows(data, "SELECT * FROM area_class_history")
    top = max(r[0] for r in stored)
    assert_same_rows([r for r in out if r.id <= top], stored)
    new = [r for r in out if r.id > top]
    assert len({r.id for r in new}) == len(new)
    expected = duck_rows(data, "SELECT id, classification_id FROM growing_areas WHERE classification_id IS NOT NULL")
    assert sorted((r.area_id, r.classification) for r in new) == sorted(expected)
    assert all(r.current and r.end_date is None and r.comments is None for r in new)
