"""Time buckets are UTC whatever the session time zone."""

from clickforge.plans import events, receipts
from tests.conftest import sf_dir
from tests.helpers import assert_same


def test_buckets_ignore_session_time_zone(spark):
    d = sf_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hourly = receipts.collector_hourly_health(spark, d)
        rolling = receipts.rolling_error_rate(spark, d)
        days = {r.day for r in events.approx_distinct_users_per_day(spark, d).collect()}
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert_same(hourly, receipts.COLLECTOR_HOURLY_HEALTH_SQL, d)
        assert_same(rolling, receipts.ROLLING_ERROR_RATE_SQL, d)
        assert days == {r.day for r in events.approx_distinct_users_per_day(spark, d).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
