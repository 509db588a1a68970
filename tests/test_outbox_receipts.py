"""Outbox and receipt jobs against SQL, plus checks where results are estimates."""

import json

import pytest
from pyspark.sql import functions as F

from clickforge.plans import outbox as O
from clickforge.plans import receipts as R
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

SQL_CHECKED = [
    (O, "outbox_rejects", ()), (O, "flatten_envelopes", ()), (O, "outbox_body_sizes", ()),
    (O, "idempotency_keys", ()), (O, "plan_delivery", ()), (O, "missing_receipts", ()),
    (R, "latest_receipt_per_event", ()), (R, "failed_deliveries_to_retry", ()), (R, "duplicate_sends", ()),
    (R, "delivery_run_summary", ()), (R, "receipt_status_summary", ()), (R, "collector_hourly_health", ()),
    (R, "rolling_error_rate", ()), (R, "send_order_violations", ()), (R, "pacing_violations", ()),
    (R, "error_message_classes", ()), (R, "delivery_report", ("report",)),
    (R, "delivery_report_by_user", ("report",)),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,json_cols", SQL_CHECKED)
def test_against_sql(spark, mod, name, json_cols, sf):
    d = sf_dir(sf)
    assert_same(getattr(mod, name)(spark, d), getattr(mod, name.upper() + "_SQL"), d, json_cols=json_cols)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_latency_percentiles_rank_error(spark, sf):
    d = sf_dir(sf)
    got = {r.collector_id: r for r in R.delivery_latency_percentiles(spark, d).collect()}
    con = duck(d)
    rows = con.execute("""SELECT DISTINCT d.receipt_id, r.collector_id, d.latency_ms FROM delivery_receipts d
                          JOIN delivery_runs r ON r.run_id = d.run_id WHERE d.latency_ms IS NOT NULL""").fetchall()
    by = {}
    for _, c, lat in rows:
        by.setdefault(c, []).append(lat)
    assert set(got) == set(by)
    for c, lats in by.items():
        n = len(lats)
        assert got[c].n == n
        for q, v in ((0.5, got[c].p50), (0.95, got[c].p95), (0.99, got[c].p99)):
            at_most = sum(1 for x in lats if x <= v)
            assert abs(at_most - q * n) <= 0.01 * n + 1


def test_reasons_on_made_up_bodies(spark):
    good = json.dumps({"appInfo": {"projectId": "proj-1", "appInstalledTime": 5}, "deviceInformation": {},
                       "navigation": {}, "eventInformation": {}, "payload": {"tags": ["a"]}, "user": "u",
                       "extra": {"x": 1}})
    rows = [
        (None, None), ("{\"appInfo\": {", "not_json"), ("null", "not_object"), ("[1]", "not_object"),
        ("{}", "missing_section"), ("<html>oops</html>", "not_json"),
        (good.replace('"user": "u"', '"user": 3'), "missing_section"),
        (good.replace('"appInstalledTime": 5', '"appInstalledTime": "5"'), "wrong_type"),
        (good.replace('["a"]', '[1]'), "wrong_type"),
        (good, "ok"), (json.dumps(json.loads(good), indent=2), "ok"),
    ]
    # made-up outbox bodies for the test: valid, cut off, not JSON, mistyped
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(rows)], "i int, body string")
    got = dict(O.with_body_reason(df).select("i", F.coalesce("reason", F.lit("ok"))).collect())
    want = {i: (r if b is not None else "null_body") for i, (b, r) in enumerate(rows)}
    assert got == want


def test_merge_latest_is_idempotent(spark):
    d = sf_dir("odd")
    rec = spark.read.parquet(f"{d}/delivery_receipts.parquet")
    once = R.merge_latest(None, rec)
    twice = R.merge_latest(once, rec)
    cols = ["run_id", "user_id", "session_no", "nav_id", "receipt_id", "n_receipts"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())
    early = rec.where("attempt = 1")
    late = rec.where("attempt > 1")
    staged = R.merge_latest(R.merge_latest(None, late), early)
    assert sorted(staged.select(cols).collect()) == sorted(once.select(cols).collect())


def test_latest_receipt_state_merges_in_place(spark):
    from clickforge.session import work_path

    d = sf_dir("odd")
    state = work_path(spark, "state-test")
    first = R.latest_receipt_per_event(spark, d, state=state)
    assert_same(first, R.LATEST_RECEIPT_PER_EVENT_SQL, d)
    assert len(first.inputFiles()) <= 2  # as much data needs, whatever the number of runs and tasks
    again = R.latest_receipt_per_event(spark, d, state=state)
    assert_same(again, R.LATEST_RECEIPT_PER_EVENT_SQL, d)


def test_preceding_key_by_blocks_matches_one_window(spark):
    from pyspark.sql import Window

    d = sf_dir("sf0.1")
    rec = spark.read.parquet(f"{d}/delivery_receipts.parquet").where("attempt = 1")
    first = rec.groupBy("run_id", "user_id", "session_no", "nav_id").agg(F.min("sent_at").alias("sent_at"))
    # made-up gaps for the test: drop whole sessions and single steps
    first = first.where("NOT (session_no % 3 = 2) AND NOT (nav_id = 1 AND session_no % 2 = 0)")
    w = Window.partitionBy("run_id", "user_id").orderBy("session_no", "nav_id")
    brute = first.select("run_id", "user_id", "session_no", "nav_id", "sent_at",
                         F.lag("session_no").over(w).alias("prev_session_no"),
                         F.lag("nav_id").over(w).alias("prev_nav_id"),
                         F.lag("sent_at").over(w).alias("prev_sent_at")).where("prev_session_no IS NOT NULL")
    want = sorted(brute.collect())
    for block in (1, 2, 1024):
        assert sorted(R.with_preceding(first, block).collect()) == want
    assert len(want) > 1000


def test_send_order_against_sql(spark):
    d = sf_dir("sf0.01")
    assert_same(R.send_order_violations(spark, d, block=2), R.SEND_ORDER_VIOLATIONS_SQL, d)


def test_repeated_field_names_are_json(spark):
    from clickforge.plans.outbox import with_body_reason

    # made-up bodies
    rows = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": 1} {"a": 2}',)], "body string")
    assert [r.reason for r in with_body_reason(rows).collect()] == ["missing_section", "not_json"]


def test_repeated_field_names_are_read_in_any_session(spark, tmp_path):
    """A made-up body that names ``user`` twice; it lacks the other sections."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    spark.sql("""SELECT 1L AS outbox_id, 1L AS run_id, 1L AS user_id, 1L AS session_no, 0L AS nav_id,
                        '{"user": "a", "user": "b"}' AS body""").write.parquet(str(tmp_path / "outbox.parquet"))
    assert O.outbox_rejects(spark, str(tmp_path)).first().reason == "missing_section"
