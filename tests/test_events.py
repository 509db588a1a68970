"""Jobs over stored navigation events, against SQL and brute-force checks."""

import pytest
from pyspark.sql import functions as F

from clickforge.plans import events as E
from clickforge.plans import validation as V
from tests.conftest import sf_dir
from tests.helpers import assert_same, duck

SQL_CHECKED = [
    (E, "late_arrivals"), (E, "session_summary"), (E, "user_activity_summary"),
    (E, "top_users_by_events"), (E, "screen_transition_counts"), (E, "top_screens"),
    (E, "platform_event_mix"), (E, "orphan_event_users"), (E, "dedup_nav_events"),
    (E, "event_id_collisions"), (E, "session_id_collisions"), (E, "field_value_distribution"),
    (E, "rating_value_counts"), (E, "tag_usage"), (E, "session_count_distribution"),
    (E, "range_ends_check"), (V, "validate_event_domains"), (V, "validate_session_invariants"),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", SQL_CHECKED)
def test_against_sql(spark, mod, name, sf):
    d = sf_dir(sf)
    assert_same(getattr(mod, name)(spark, d), getattr(mod, name.upper() + "_SQL"), d)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_users_per_day(spark, sf):
    d = sf_dir(sf)
    got = {r.day: (r.n_rows, r.approx_users) for r in E.approx_distinct_users_per_day(spark, d).collect()}
    want = duck(d).execute(
        "SELECT CAST(received_at AS DATE), count(*), count(DISTINCT user_id) FROM nav_events GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for day, n, users in want:
        assert got[day][0] == n
        assert abs(got[day][1] - users) <= 0.05 * users


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_event_ids(spark, sf):
    d = sf_dir(sf)
    got = {r.run_id: (r.n_keys, r.approx_event_ids) for r in E.approx_distinct_event_ids(spark, d).collect()}
    want = duck(d).execute(
        "SELECT run_id, count(DISTINCT (user_id, session_no, nav_id)), count(DISTINCT event_id) "
        "FROM nav_events GROUP BY 1").fetchall()
    assert len(got) == len(want)
    for run, keys, ids in want:
        assert got[run][0] == keys
        assert abs(got[run][1] - ids) <= 0.05 * ids


def test_sample_events(spark):
    d = sf_dir("sf0.01")
    nav = spark.read.parquet(f"{d}/nav_events.parquet")

    def rows(df):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}

    distinct = rows(nav)
    n = len(distinct)
    s1 = rows(E.sample_events(spark, d))
    f = 0.01
    assert abs(len(s1) - n * f) <= 4 * (n * f * (1 - f)) ** 0.5 + 1
    assert s1 <= distinct
    assert len({r[:4] for r in s1}) == len(s1)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows(E.sample_events(spark, d)) == s1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows(E.sample_events(spark, d, seed=7)) != s1


def test_latest_users_tie_rule(spark):
    # made-up user change log for the test
    rows = [
        (1, "b", "iOS", "US", "2026-01-01", "2026-02-01", False),
        (1, "a", "iOS", "US", "2026-01-01", "2026-02-01", False),
        (1, None, "web", "US", "2026-01-01", "2026-02-01", False),
        (1, "z", "iOS", "US", "2026-01-01", "2026-01-15", False),
        (2, "x", None, None, "2026-01-01", "2026-01-02", True),
        (2, "x", None, None, "2026-01-01", "2026-01-02", True),
        (None, "n", "iOS", "US", "2026-01-01", "2026-03-01", False),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, display_name string, platform string, country string, "
                                     "signup_at string, updated_at string, is_test boolean") \
        .withColumn("signup_at", F.to_timestamp("signup_at")).withColumn("updated_at", F.to_timestamp("updated_at"))
    got = {r.user_id: r for r in E.latest_users(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].display_name == "b" and got[1].n_versions == 4
    assert got[2].n_versions == 1
