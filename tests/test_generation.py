"""Generation: exact values against SQL, invariants apart from the formulas."""

import json

import pytest
from clickforge.plans import generation as G
from tests.conftest import sf_dir
from tests.helpers import assert_same


@pytest.mark.parametrize("name", [
    "clickstream_entry", "user_source_from_table", "user_source_from_count",
    "expand_sessions", "expand_navigations", "with_app_info", "with_device_info",
    "with_navigation", "with_event_info", "with_time_intervals", "with_content",
    "with_content_metadata",
])
def test_against_sql(spark, name):
    d = sf_dir("sf0.01")
    df = getattr(G, name)(spark, d)
    assert_same(df, getattr(G, name.upper() + "_SQL"), d)
