"""Events beside the user details of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.ordered import as_of_join
from clickforge.sources import tables
from clickforge.sources.tables import RUN_KEYS, distinct_events

DETAILS = ["display_name", "platform", "country", "is_test"]


def events_with_user_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event once, with its user's details as they were when it began.

    A version of a user holds from its ``updated_at`` until the next one; of versions
    with the same time, the greatest details count. Events before the first version, or of unknown
    users, keep null details.
    """
    events = distinct_events(tables.read(spark, data_dir, "nav_events"), ["start_time"])
    log = tables.read(spark, data_dir, "app_users")
    # events begin on whole seconds: a version holds from the first second that is not before it
    versions = log.select(
        "user_id", F.ceil(F.unix_micros("updated_at") / F.lit(1_000_000)).alias("since"),
        F.struct(F.col("updated_at").alias("version_at"), *DETAILS).alias("version"))
    found = as_of_join(events, versions, "user_id", "start_time", "since", "version")
    return found.select(*RUN_KEYS, "start_time", *[F.col("version")[c].alias(c) for c in [*DETAILS, "version_at"]])


EVENTS_WITH_USER_VERSION_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, start_time FROM nav_events),
v AS (SELECT user_id, display_name, platform, country, is_test, updated_at,
             lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) AS next_at
      FROM (SELECT *, row_number() OVER (PARTITION BY user_id, updated_at
                ORDER BY display_name DESC NULLS LAST, platform DESC NULLS LAST, country DESC NULLS LAST,
                         is_test DESC NULLS LAST) AS rank
            FROM app_users WHERE user_id IS NOT NULL) WHERE rank = 1)
SELECT e.*, v.display_name, v.platform, v.country, v.is_test, v.updated_at AS version_at
FROM e LEFT JOIN v ON v.user_id = e.user_id AND v.updated_at <= make_timestamp(e.start_time * 1000000)
                  AND (v.next_at IS NULL OR v.next_at > make_timestamp(e.start_time * 1000000))
"""
