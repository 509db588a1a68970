"""Dependence of event fields, against SQL that sums over all combinations, and on rows with a known answer."""

import pytest

from clickforge.plans import dependence
from tests.conftest import sf_dir
from tests.helpers import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_field_dependence(spark, sf):
    assert_same(dependence.field_dependence(spark, sf_dir(sf)), dependence.FIELD_DEPENDENCE_SQL, sf_dir(sf))


def test_known_dependence(spark, tmp_path):
    """Made-up events: the category follows from the format, the language is independent of both."""
    values = {f: "'x'" for f in dependence.FIELDS} | {
        "format": "id % 3", "category": "concat('c', id % 3)", "language": "id div 3 % 2"}
    spark.range(60).selectExpr("1L AS run_id", "id AS user_id", "1L AS session_no", "0L AS nav_id",
                               *[f"string({v}) AS {f}" for f, v in values.items()]) \
        .write.parquet(str(tmp_path / "nav_events.parquet"))
    got = {(r.field_a, r.field_b): r.cramers_v for r in dependence.field_dependence(spark, str(tmp_path)).collect()}
    assert len(got) == 55 and got["category", "format"] == 1 and got["format", "language"] == 0
    assert got["nav_type", "format"] is None


def test_parts_of_a_run_add_up(spark, monkeypatch):
    """Counted in parts of a few events, copies included, the result is the same."""
    monkeypatch.setattr(dependence, "PART", 7)
    assert_same(dependence.field_dependence(spark, sf_dir("odd")), dependence.FIELD_DEPENDENCE_SQL, sf_dir("odd"))
