"""Numbering, running sums, as-of joins and backlogs against plain Python and SQL. Small rows are made up."""

import random

import pytest
from pyspark.sql import functions as F
from clickforge.operators.ordered import as_of_join, in_order
from clickforge.plans import backlog, outbox, versions
from tests.conftest import sf_dir
from tests.helpers import assert_same


@pytest.fixture
def many_tasks(spark):
    """Keep small partitions apart, so that one group really spreads over several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_positions_and_sums_run_through_all_parts(many_tasks):
    draw = random.Random(3)
    rows = [(draw.choice(["hot", "hot", "hot", "b", None]), i, draw.randint(0, 9)) for i in range(500)]
    data = many_tasks.createDataFrame(rows, "name string, at long, amount long")
    got = in_order(data, ["name"], ["at"], {"total": F.col("amount")}).withColumn("task", F.spark_partition_id())
    want, seen = set(), {}
    for name, at, amount in rows:
        number, total = seen.get(name, (0, 0))
        seen[name] = number + 1, total + amount
        want.add((name, at, amount, number + 1, total + amount))
    assert {(r.name, r.at, r.amount, r.position, r.total) for r in got.collect()} == want
    assert got.where("name = 'hot'").select("task").distinct().count() > 1
    assert in_order(data.limit(0), ["name"], ["at"]).count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_a_lane_is_numbered_by_many_tasks(many_tasks, sf):
    assert_same(outbox.plan_delivery(many_tasks, sf_dir(sf)), outbox.PLAN_DELIVERY_SQL, sf_dir(sf))


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_as_of_join(spark, block):
    draw = random.Random(block)
    asked = [(i, draw.choice([1, 1, 1, 2, 3, None]), draw.choice([None, *range(-20, 40)])) for i in range(400)]
    log = [(draw.choice([1, 2, 4, None]), draw.choice([None, *range(-10, 60)]), draw.choice("abc")) for _ in range(40)]
    log += log[:5]
    got = as_of_join(spark.createDataFrame(asked, "id long, user long, at long"),
                     spark.createDataFrame(log, "user long, since long, name string"),
                     "user", "at", "since", "name", block).collect()

    def in_force(user, at):
        known = [(s, n) for u, s, n in log if None not in (u, s, at) and u == user and s <= at]
        return max(known)[1] if known else None

    assert sorted((r.id, r.name) for r in got) == [(i, in_force(user, at)) for i, user, at in asked]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_events_with_user_version(spark, sf):
    assert_same(versions.events_with_user_version(spark, sf_dir(sf)), versions.EVENTS_WITH_USER_VERSION_SQL, sf_dir(sf))


def test_versions_hold_from_their_own_second(spark, tmp_path):
    """Made-up events on, just before and just after a version, two versions of one time, an unknown user."""
    spark.sql("""SELECT 1L AS run_id, user_id, 1L AS session_no, nav_id, 100 + nav_id AS start_time
                 FROM VALUES (1L), (2L) AS u(user_id), VALUES (0L), (1L), (2L), (3L) AS n(nav_id)""") \
        .write.parquet(str(tmp_path / "nav_events.parquet"))
    spark.sql("""SELECT 1L AS user_id, name AS display_name, string(null) AS platform, 'FR' AS country, false AS is_test,
                        timestamp_micros(at) AS updated_at
                 FROM VALUES ('a', 101000000L), ('é', 101000000L), ('late', 102000001L), (null, 101000000L) AS v(name, at)""") \
        .write.parquet(str(tmp_path / "app_users.parquet"))
    got = versions.events_with_user_version(spark, str(tmp_path)).orderBy("user_id", "nav_id").collect()
    assert [r.display_name for r in got] == [None, "é", "é", "late", None, None, None, None]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_delivery_backlog(spark, sf):
    assert_same(backlog.delivery_backlog(spark, sf_dir(sf)), backlog.DELIVERY_BACKLOG_SQL, sf_dir(sf))


def test_backlog_over_several_days_has_every_minute(spark):
    marks = [(1, 5, 1, 0), (1, 5, 1, 0), (1, 4000, 0, 1), (1, 1439, 1, 0), (2, -3, 0, 1)]
    got = backlog.backlog_by_minute(spark.createDataFrame(marks, "run_id long, minute long, written long, sent long"))
    rows = {(r.run_id, r.minute): (r.n_written, r.n_sent, r.backlog)
            for r in got.withColumn("minute", F.unix_seconds("minute") / 60).collect()}
    want = {(1, m): (2 + (m >= 1439), int(m == 4000), 2 + (m >= 1439) - (m == 4000)) for m in range(5, 4001)}
    assert rows == want | {(2, -3): (0, 1, -1)}
