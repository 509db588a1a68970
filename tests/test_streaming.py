"""Streaming jobs: final results equal the batch answer, restarts neither lose nor repeat."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from clickforge.sources.tables import RUN_KEYS
from clickforge.streaming import dedupe, jobs as S
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck


def _split_copy(spark, src_dir, name, parts):
    """A data folder whose table ``name`` is a folder of ``parts`` files, plus the
    other tables as they are; returns (folder, list of part frames)."""
    root = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for other in ("delivery_runs", "run_presets", "collectors"):
        spark.read.parquet(f"{src_dir}/{other}.parquet").write.parquet(f"{root}/{other}.parquet")
    return root, pieces


def _add(pieces, root, name, idx):
    pieces[idx].coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_event_counts_match_batch(spark, sf):
    d = sf_dir(sf)
    assert_same(S.stream_event_counts_per_minute(spark, d), S.STREAM_EVENT_COUNTS_PER_MINUTE_SQL, d)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_receipt_counts_match_batch(spark, sf):
    d = sf_dir(sf)
    assert_same(S.stream_receipt_counts(spark, d), S.STREAM_RECEIPT_COUNTS_SQL, d)


def test_counts_restart_without_double_counting(spark):
    d = sf_dir("odd")
    root, pieces = _split_copy(spark, d, "delivery_receipts", 4)
    out, ck = f"{root}/out", f"{root}/ck"
    _add(pieces, root, "delivery_receipts", 0)
    _add(pieces, root, "delivery_receipts", 1)
    S.run_until_caught_up(S.receipt_counts_query(spark, root, out, ck, max_files=1))
    _add(pieces, root, "delivery_receipts", 2)
    _add(pieces, root, "delivery_receipts", 3)
    S.run_until_caught_up(S.receipt_counts_query(spark, root, out, ck, max_files=1))
    got = S.latest_groups(spark, out, ["run_id", "status"], ["n_receipts", "n_transport_errors"])
    assert_same(got, S.STREAM_RECEIPT_COUNTS_SQL, d)


def test_deliver_stream_restart_resends_nothing(spark):
    d = sf_dir("odd")
    root, pieces = _split_copy(spark, d, "outbox", 3)
    out, ck = f"{root}/receipts", f"{root}/ck"
    _add(pieces, root, "outbox", 0)
    S.run_until_caught_up(S.deliver_stream_query(spark, root, out, ck, clock="virtual"))
    first = spark.read.parquet(out).count()
    S.run_until_caught_up(S.deliver_stream_query(spark, root, out, ck, clock="virtual"))
    assert spark.read.parquet(out).count() == first
    _add(pieces, root, "outbox", 1)
    _add(pieces, root, "outbox", 2)
    # the first piece again: copies that arrive later are not sent twice
    _add(pieces, root, "outbox", 0)
    S.run_until_caught_up(S.deliver_stream_query(spark, root, out, ck, clock="virtual", max_files=1))
    stored = spark.read.parquet(out)
    assert stored.count() == stored.select("outbox_id").distinct().count()
    got = stored.select("outbox_id", "run_id", "user_id", "session_no", "nav_id", "eventId", "status",
                        "message", "transport_error")
    assert_same(got, S.DELIVER_STREAM_SQL, d)
    # each lane's numbers and pauses go on through all batches and restarts
    runs = {r.run_id: r.delay_ms * max(r.lanes, 1) for r in spark.read.parquet(f"{d}/delivery_runs.parquet").collect()}
    lanes = {}
    for r in stored.collect():
        lanes.setdefault((r.run_id, r.lane), []).append((r.send_seq, r.sent_at))
    for (run, _), sent in lanes.items():
        sent.sort()
        assert [n for n, _ in sent] == list(range(1, len(sent) + 1))
        assert all((b - a).total_seconds() * 1000 >= runs.get(run, 0) for (_, a), (_, b) in zip(sent, sent[1:]))


def test_deliver_stream_matches_batch(spark):
    d = sf_dir("sf0.01")
    assert_same(S.deliver_stream(spark, d, clock="virtual"), S.DELIVER_STREAM_SQL, d)


def test_stream_dedup(spark):
    d = sf_dir("odd")
    got = S.stream_dedup_nav_events(spark, d)
    keys = ["run_id", "user_id", "session_no", "nav_id"]
    assert got.count() == got.select(*keys).distinct().count()
    n_keys = duck(d).execute(
        "SELECT count(*) FROM (SELECT DISTINCT run_id, user_id, session_no, nav_id FROM nav_events)").fetchone()[0]
    assert got.count() == n_keys


def test_start_delivery_with_fixed_lanes(spark):
    d = sf_dir("odd")
    root, pieces = _split_copy(spark, d, "outbox", 2)
    _add(pieces, root, "outbox", 0)
    _add(pieces, root, "outbox", 1)
    src = S.read_stream(spark, root, "outbox")
    out, ck = f"{root}/r", f"{root}/ck"
    q = S.start_delivery(src, out, ck, lanes=3, clock="virtual", available_now=True)
    S.run_until_caught_up(q)
    got = spark.read.parquet(out)
    assert got.count() == got.select("outbox_id").distinct().count() == \
        spark.read.parquet(f"{d}/outbox.parquet").select("outbox_id").distinct().count()
    lanes_per_user = got.groupBy("run_id", "user_id").agg(F.countDistinct("lane").alias("k"))
    assert lanes_per_user.where("k != 1").count() == 0
    assert {r.lane for r in got.select("lane").distinct().collect()} <= {0, 1, 2}


@pytest.mark.parametrize("keys_per_day", [10_000_000, 100])
def test_dedupe_over_many_batches(spark, keys_per_day, monkeypatch):
    """Every piece comes twice, far apart; small filters are full and must only cost lookups."""
    monkeypatch.setattr(dedupe, "MERGE_EVERY", 3)
    d = sf_dir("odd")
    root, pieces = _split_copy(spark, d, "nav_events", 4)
    out, ck = f"{root}/out", f"{root}/ck"
    for idx in (0, 1, 2, 0, 3, 1, 2, 3):
        _add(pieces, root, "nav_events", idx)
        got = S.stream_dedup_nav_events(spark, root, out, ck, keys_per_day)
    want = spark.read.parquet(f"{d}/nav_events.parquet").dropDuplicates(RUN_KEYS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert spark.read.parquet(out).select("batch").distinct().count() == 4  # the others brought nothing new


def test_dedupe_takes_the_stream_in_batches_of_limited_size(spark):
    d = sf_dir("odd")
    root, pieces = _split_copy(spark, d, "nav_events", 3)
    for idx in range(3):
        _add(pieces, root, "nav_events", idx)
    got = S.stream_dedup_nav_events(spark, root, f"{root}/out", f"{root}/ck", max_bytes=1)
    want = spark.read.parquet(f"{d}/nav_events.parquet").dropDuplicates(RUN_KEYS)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    assert spark.read.parquet(f"{root}/out").select("batch").distinct().count() == 3


def test_a_replayed_batch_is_stored_once(spark, tmp_path):
    rows = spark.read.parquet(f"{sf_dir('sf0.001')}/nav_events.parquet")
    store = dedupe.store_new_events(str(tmp_path), 1000)
    half = rows.where("nav_id < 3")
    store(half, 0)
    store(rows, 1)
    store(rows, 1)
    assert spark.read.parquet(str(tmp_path)).count() == rows.select(*RUN_KEYS).distinct().count()
