"""Stored-table jobs: export round trip, outbox, determinism, merges, id repair."""

import json

import pytest

from clickforge.plans import generation as G
from tests.conftest import sf_dir
from tests.helpers import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_encode_events(spark, sf):
    d = sf_dir(sf)
    got = G.encode_events(spark, d)
    assert_same(got, G.ENCODE_EVENTS_SQL, d, json_cols=("body",))
    body = got.where("body IS NOT NULL").first().body
    assert list(json.loads(body)) == ["appInfo", "deviceInformation", "navigation", "eventInformation",
                                      "payload", "user"]
