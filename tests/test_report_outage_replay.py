"""Report pages, outages and replayed events."""

import json

import pytest

from clickforge.plans import outages, receipts, replay, report_pages
from clickforge.session import stored
from tests.conftest import sf_dir
from tests.helpers import assert_same


def check_pages(pages, limit):
    """Pages are numbered without gaps, keep the size limit and are not too many."""
    runs = {}
    for p in sorted(pages, key=lambda p: (p.run_id, p.page_no)):
        runs.setdefault(p.run_id, []).append(p)
    for of_run in runs.values():
        assert [p.page_no for p in of_run] == list(range(1, len(of_run) + 1))
        assert all(p.n_receipts == 1 or len(p.report.encode()) <= limit for p in of_run)
        assert len(of_run) <= 1 + sum(len(p.report.encode()) for p in of_run) / (limit / 4)
    return {run: [item for p in of_run for item in json.loads(p.report)["results"]] for run, of_run in runs.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_pages_join_to_the_whole_report(spark, sf):
    d = sf_dir(sf)
    got = check_pages(report_pages.delivery_report_pages(spark, d).collect(), 10_000)
    assert got == {r.run_id: json.loads(r.report)["results"] for r in receipts.delivery_report(spark, d).collect()}


@pytest.mark.parametrize("sizes", [[1] * 300, [5990, 1, 1] * 20, [6100, 3, 3900, 1] * 15, [20_000] * 3, [3899, 3901] * 9])
def test_page_limits_hold_for_any_mix_of_sizes(spark, sizes):
    """Made-up receipts whose messages have the given lengths."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i, 1, "e", 200, "é" * (n // 2)) for i, n in enumerate(sizes)]
    data = spark.createDataFrame(rows, "receipt_id long, run_id long, event_id string, status int, message string") \
        .selectExpr("*", "timestamp_seconds(receipt_id div 10) AS sent_at")
    got = check_pages(report_pages.report_pages(data).collect(), 10_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [item["message"] for item in got[1]] == [r[4] for r in rows]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_collector_outages(spark, sf):
    assert_same(outages.collector_outages(spark, sf_dir(sf)), outages.COLLECTOR_OUTAGES_SQL, sf_dir(sf))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replayed_events(spark, sf):
    d = sf_dir(sf)
    assert_same(replay.replay_nav_events(spark, d), replay.REPLAY_NAV_EVENTS_SQL, d, json_cols=("body",))


def test_replay_stores_each_body_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(replay, "stored", lambda df, *a, **k: written.append(df.columns) or stored(df, *a, **k))
    assert replay.replay_nav_events(spark, sf_dir("sf0.001")).where("body IS NULL").count() == 0
    assert sum("body" in columns for columns in written) == len(written) == 1
