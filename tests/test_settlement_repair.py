"""Settling the outbox and repairing events: against SQL, after a stop on the way, and a second time."""

import pytest
from pyspark.sql import functions as F

from clickforge.plans import repair, settlement, validation
from clickforge.sources.tables import RUN_KEYS
from tests.conftest import sf_dir
from tests.helpers import assert_same


def places(spark, d, out):
    """Which table holds each event, with its body."""
    found = {}
    for table in settlement.TABLES:
        for r in settlement.settled(spark, d, table, out).collect():
            found.setdefault(r.outbox_id, []).append((table, r.body))
    return found


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_each_event_ends_in_one_place(spark, sf, tmp_path):
    d, out = sf_dir(sf), str(tmp_path)
    states = settlement.settle_outbox(spark, d, out)
    assert_same(states, settlement.SETTLE_OUTBOX_SQL, d)
    found = places(spark, d, out)
    bodies = {r.outbox_id: r.body for r in spark.read.parquet(f"{d}/outbox.parquet").collect()}
    table_of = {state: table for table, of in settlement.TABLES.items() for state in of}
    assert found == {r.outbox_id: [(table_of[r.state], bodies[r.outbox_id])] for r in states.collect()}
    assert_same(settlement.settle_outbox(spark, d, out), settlement.SETTLE_OUTBOX_SQL, d)
    assert places(spark, d, out) == found


def test_a_stop_between_the_writes_moves_nothing(spark, tmp_path, monkeypatch):
    """Made-up outbox and receipts: event 1 is delivered first, events 2 and 3 after the stop."""
    d, out = tmp_path / "data", str(tmp_path / "settled")
    key = ["1L AS run_id", "id AS user_id", "1L AS session_no", "0L AS nav_id"]
    spark.range(1, 6).selectExpr("id AS outbox_id", *key, "'e' AS event_id", "current_timestamp() AS written_at",
                                 "concat('body ', id) AS body").write.parquet(str(d / "outbox.parquet"))

    def receipts(upto):
        spark.range(1, upto + 1).selectExpr(
            "id AS receipt_id", *key, "1 AS attempt", "current_timestamp() AS sent_at",
            "IF(id = 3, 401, 200) AS status", "false AS transport_error").write.mode("overwrite").parquet(str(d / "delivery_receipts.parquet"))

    receipts(1)
    settlement.settle_outbox(spark, str(d), out)
    before = places(spark, str(d), out)
    assert {i: [t for t, _ in found] for i, found in before.items()} == {
        1: ["archive"], **{i: ["outbox"] for i in (2, 3, 4, 5)}}
    receipts(3)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(settlement, "publish", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            settlement.settle_outbox(spark, str(d), out)
    assert places(spark, str(d), out) == before
    (tmp_path / "settled" / "records" / "000000000002").mkdir()  # a record that was begun and not completed
    assert places(spark, str(d), out) == before
    settlement.settle_outbox(spark, str(d), out)
    assert {i: [t for t, _ in found] for i, found in places(spark, str(d), out).items()} == {
        1: ["archive"], 2: ["archive"], 3: ["dead_letters"], 4: ["outbox"], 5: ["outbox"]}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_repaired_events(spark, sf, tmp_path):
    d, out = sf_dir(sf), str(tmp_path / "out")
    clean = repair.repair_nav_events(spark, d, out)
    assert_same(clean, repair.REPAIR_NAV_EVENTS_SQL, d)
    keys = spark.read.parquet(f"{d}/nav_events.parquet").select(*RUN_KEYS).distinct()
    aside = repair.quarantined_events(spark, d, out)
    assert clean.count() + aside.count() == clean.select(*RUN_KEYS).union(aside.select(*RUN_KEYS)).distinct().count() \
        == keys.count() and aside.count() > 0
    # the clean table passes the check, but for nulls, and a second repair keeps it as it is
    again = str(tmp_path / "again")
    clean.write.parquet(f"{again}/nav_events.parquet")
    for table in ("delivery_runs", "run_presets"):
        spark.read.parquet(f"{d}/{table}.parquet").write.parquet(f"{again}/{table}.parquet")
    assert validation.validate_event_domains(spark, again).where("value is not null").count() == 0
    twice = repair.repair_nav_events(spark, again)
    assert twice.exceptAll(clean).count() == clean.exceptAll(twice).count() == 0


def test_only_case_and_spaces_are_repaired(spark, tmp_path):
    """Made-up values of one clean event; None stands for quarantine."""
    d = sf_dir("sf0.01")
    first = repair.repair_nav_events(spark, d).limit(1)
    tried = [("current_screen", " pAGE_1 ", "Page_1"), ("system_name", "IOS", "iOS"), ("tags", ["TAG1 "], ["tag1"]),
             ("description", "x", None), ("manufacturer", "Applé", None), ("manufacturer", "\tApple", None),
             ("nav_type", "MENU", "menu"), ("rating", 5.5, None), ("country", None, None), ("title", "Title_5\n", None),
             ("gh_type", None, None), ("user_name", "USER", None)]
    tried = [t for t in tried if t[0] in first.columns]
    stored = first.drop("session_no").crossJoin(spark.range(len(tried)).withColumnRenamed("id", "session_no"))
    for i, (column, value, _) in enumerate(tried):
        given = F.array(*map(F.lit, value)) if isinstance(value, list) else F.lit(value)
        stored = stored.withColumn(column, F.when(F.col("session_no") == i, given).otherwise(F.col(column)))
    stored.select(*first.columns).write.parquet(str(tmp_path / "nav_events.parquet"))
    for table in ("delivery_runs", "run_presets"):
        spark.read.parquet(f"{d}/{table}.parquet").write.parquet(str(tmp_path / f"{table}.parquet"))
    got = {r.session_no: r for r in repair.repair_nav_events(spark, str(tmp_path)).collect()}
    for i, (column, value, want) in enumerate(tried):
        if want is None and value is not None:
            assert i not in got, column
        else:
            assert got[i][column] == want
