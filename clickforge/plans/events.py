"""Jobs over the stored navigation events (nav_events).

nav_events holds one row per navigation step of export runs, with re-sent
copies: rows that share ``(run_id, user_id, session_no, nav_id)`` are
copies. Every job here counts a copy once by first reducing to one row per
key, carrying only the columns it needs through that shuffle; the key
includes the step, so a user holding a large share of all rows is still
spread over many tasks, and later groupings run on pre-aggregated rows.

Event and session ids are short and collide across unrelated events, so
they are never used as keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions import utc_date
from clickforge.session import work_path
from clickforge.sources import tables
from clickforge.sources.tables import RUN_KEYS, distinct_events


def _nav(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "nav_events")


def _with_total(df: DataFrame, count_col: str, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row (a broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


# ------------------------------------------------------------- arrivals

LATENESS_S = 3600


def late_arrivals(spark: SparkSession, data_dir: str, lateness_s: int = LATENESS_S) -> DataFrame:
    """Per run: events, late events (delay over ``lateness_s``), their share and the worst delay.

    An event's delay is its arrival time minus the end of its screen.
    """
    ev = distinct_events(_nav(spark, data_dir), ["stop_time", "received_at"])
    delay = F.unix_micros("received_at") / F.lit(1e6) - F.col("stop_time")
    out = ev.withColumn("delay", delay).groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.sum((F.col("delay") > lateness_s).cast("long")).alias("n_late"),
        F.max("delay").cast("double").alias("max_delay_s"),
    )
    return out.select("run_id", "n_rows", "n_late",
                      (F.col("n_late") / F.col("n_rows")).alias("share_late"), "max_delay_s")


LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, stop_time, received_at FROM nav_events),
d AS (SELECT run_id, epoch_us(received_at) / 1e6 - stop_time AS delay FROM e)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS n_late,
       (count(*) FILTER (WHERE delay > 3600)) / count(*) AS share_late,
       CAST(max(delay) AS DOUBLE) AS max_delay_s
FROM d GROUP BY run_id
"""


# ------------------------------------------------------------- sessions

def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: label, steps, time span, distinct screens and interaction mix."""
    ev = distinct_events(_nav(spark, data_dir),
                         ["session_id", "start_time", "stop_time", "current_screen", "event_type"])
    out = ev.groupBy("run_id", "user_id", "session_no").agg(
        F.min("session_id").alias("session_id"),
        F.count("*").alias("n_events"),
        F.min("start_time").alias("first_start"),
        F.max("stop_time").alias("last_stop"),
        # screens come from a small domain, so a set per session stays small and
        # merges map-side, sparing the extra shuffle of a distinct count
        F.size(F.collect_set("current_screen")).cast("bigint").alias("n_screens"),
        *[F.sum((F.col("event_type") == t).cast("long")).alias(f"n_{t}") for t in ("click", "view", "scroll")],
    )
    return out.select("run_id", "user_id", "session_no", "session_id", "n_events", "first_start",
                      "last_stop", (F.col("last_stop") - F.col("first_start")).alias("duration_s"),
                      "n_screens", "n_click", "n_view", "n_scroll")


SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, session_id, start_time, stop_time,
                  current_screen, event_type FROM nav_events)
SELECT run_id, user_id, session_no, min(session_id) AS session_id, count(*) AS n_events,
       min(start_time) AS first_start, max(stop_time) AS last_stop,
       max(stop_time) - min(start_time) AS duration_s, count(DISTINCT current_screen) AS n_screens,
       count(*) FILTER (WHERE event_type = 'click') AS n_click,
       count(*) FILTER (WHERE event_type = 'view') AS n_view,
       count(*) FILTER (WHERE event_type = 'scroll') AS n_scroll
FROM e GROUP BY run_id, user_id, session_no
"""


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user across runs: runs, sessions, events, first and last arrival.

    Rolled up key -> session -> run -> user; each step shrinks the rows, so
    the final per-user shuffle moves one row per (user, run) however many
    events a user has.
    """
    ev = _nav(spark, data_dir).groupBy(*RUN_KEYS).agg(
        F.min("received_at").alias("f"), F.max("received_at").alias("l"))
    s = ev.groupBy("run_id", "user_id", "session_no").agg(
        F.count("*").alias("e"), F.min("f").alias("f"), F.max("l").alias("l"))
    r = s.groupBy("run_id", "user_id").agg(
        F.count("*").alias("s"), F.sum("e").alias("e"), F.min("f").alias("f"), F.max("l").alias("l"))
    return r.groupBy("user_id").agg(
        F.count("*").alias("n_runs"), F.sum("s").alias("n_sessions"), F.sum("e").alias("n_events"),
        F.min("f").alias("first_received_at"), F.max("l").alias("last_received_at"))


USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(DISTINCT run_id) AS n_runs,
       count(DISTINCT (run_id, session_no)) AS n_sessions,
       count(DISTINCT (run_id, session_no, nav_id)) AS n_events,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM nav_events GROUP BY user_id
"""


def top_users_by_events(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most events, with their share of all events."""
    per_user = distinct_events(_nav(spark, data_dir)).groupBy("user_id").agg(F.count("*").alias("n_events"))
    total = per_user.agg(F.sum("n_events").alias("_total"))
    top = per_user.orderBy(F.desc("n_events"), F.asc("user_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("n_events"), F.asc("user_id"))).cast("int"))
    out = _with_total(ranked, "n_events", total)
    return out.select("rank", "user_id", "n_events", (F.col("n_events") / F.col("_total")).alias("share"))


TOP_USERS_BY_EVENTS_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT (run_id, session_no, nav_id)) AS n_events FROM nav_events GROUP BY user_id),
t AS (SELECT sum(n_events) AS total FROM u)
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, user_id) AS INTEGER) AS rank, user_id, n_events,
       n_events / total AS share
FROM u, t ORDER BY n_events DESC, user_id LIMIT 20
"""


# --------------------------------------------------------------- screens

def screen_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (previous screen, current screen) pair, as stored."""
    ev = distinct_events(_nav(spark, data_dir), ["previous_screen", "current_screen"])
    return ev.groupBy("previous_screen", "current_screen").agg(F.count("*").alias("n_rows"))


SCREEN_TRANSITION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, previous_screen, current_screen FROM nav_events)
SELECT previous_screen, current_screen, count(*) AS n_rows FROM e GROUP BY ALL
"""


def top_screens(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each run's ``k`` most visited current screens (ties by screen, binary order)."""
    ev = distinct_events(_nav(spark, data_dir), ["current_screen"], where=F.col("current_screen").isNotNull())
    counts = ev.groupBy("run_id", "current_screen").agg(F.count("*").alias("n_rows"))
    w = Window.partitionBy("run_id").orderBy(F.desc("n_rows"), F.asc("current_screen"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("run_id", "rank", "current_screen", "n_rows")


TOP_SCREENS_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, current_screen FROM nav_events
           WHERE current_screen IS NOT NULL),
c AS (SELECT run_id, current_screen, count(*) AS n_rows FROM e GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY n_rows DESC, current_screen) AS INTEGER) AS rank FROM c)
SELECT run_id, rank, current_screen, n_rows FROM r WHERE rank <= 3
"""


# ------------------------------------------------------------ estimates

def approx_distinct_users_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct users per arrival day (UTC).

    HyperLogLog++ sketches merge map-side, so each task ships one small
    sketch per day rather than its user ids.
    """
    nav = _nav(spark, data_dir).select(utc_date(F.col("received_at")).alias("day"), "user_id")
    return nav.groupBy("day").agg(F.count("*").alias("n_rows"),
                                  F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_distinct_event_ids(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per run: exact distinct event keys and an estimate of distinct event ids.

    One pass: copies are dropped on the key (which keeps every id), then
    each run's keys are counted and its ids sketched together.
    """
    ev = distinct_events(_nav(spark, data_dir), ["event_id"])
    return ev.groupBy("run_id").agg(F.count("*").alias("n_keys"),
                                    F.approx_count_distinct("event_id", rsd).alias("approx_event_ids"))


SAMPLE_FRACTION = 0.01


def sample_events(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                  seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct events.

    Each distinct event is kept when a keyed hash of (seed, key) falls under
    ``fraction``: independent per event, the same under any partitioning,
    and with no shuffle beyond the deduplication.
    """
    nav = _nav(spark, data_dir)
    m = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit("sample"), *[F.col(k).cast("string") for k in RUN_KEYS]))
    u = F.conv(F.substring(m, 1, 8), 16, 10).cast("bigint")
    kept = nav.where(u < F.lit(int(fraction * 2 ** 32)))
    return kept.dropDuplicates(RUN_KEYS).select(*nav.columns)


# ----------------------------------------------------------- users mix

def latest_users(app_users: DataFrame) -> DataFrame:
    """One row per non-null user_id: its latest version, plus ``n_versions``.

    The latest version has the greatest ``updated_at``; ties go to the
    greatest (display_name, platform, country) in binary order, nulls
    lowest. A max over a struct does this in one map-side-combined
    aggregation.
    """
    cols = ["display_name", "platform", "country", "signup_at", "updated_at", "is_test"]
    rows = app_users.where(F.col("user_id").isNotNull()).select("user_id", *cols).dropDuplicates()
    order = F.struct("updated_at", "display_name", "platform", "country", "signup_at", "is_test")
    agg = rows.groupBy("user_id").agg(F.max(order).alias("v"), F.count("*").alias("n_versions"))
    return agg.select("user_id", *[F.col(f"v.{c}").alias(c) for c in cols], "n_versions")


def platform_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events by the user's current platform and the event's reported system.

    Events are first counted per (user, system), so the join to the users'
    latest versions moves one row per user and system, not one per event.
    """
    ev = distinct_events(_nav(spark, data_dir), ["system_name"])
    per_user = ev.groupBy("user_id", "system_name").agg(F.count("*").alias("n"))
    users = latest_users(tables.read(spark, data_dir, "app_users")).select("user_id", "platform")
    joined = per_user.join(users, "user_id", "left")
    return joined.groupBy("platform", "system_name").agg(F.sum("n").alias("n_events"))


_LATEST_USERS_SQL = """
l AS (SELECT user_id, display_name, platform, country, signup_at, updated_at, is_test,
             count(*) OVER (PARTITION BY user_id) AS n_versions,
             row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
                 display_name DESC NULLS LAST, platform DESC NULLS LAST, country DESC NULLS LAST,
                 signup_at DESC NULLS LAST, is_test DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM app_users WHERE user_id IS NOT NULL))
"""

PLATFORM_EVENT_MIX_SQL = f"""
WITH {_LATEST_USERS_SQL},
e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, system_name FROM nav_events)
SELECT l.platform, e.system_name, count(*) AS n_events
FROM e LEFT JOIN (SELECT * FROM l WHERE rn = 1) l ON l.user_id = e.user_id
GROUP BY ALL
"""


def orphan_event_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with events but no row (of any version) in app_users."""
    ev = distinct_events(_nav(spark, data_dir))
    per_run = ev.groupBy("user_id", "run_id").agg(F.count("*").alias("n"))
    per_user = per_run.groupBy("user_id").agg(F.sum("n").alias("n_events"), F.count("*").alias("n_runs"))
    known = tables.read(spark, data_dir, "app_users").select("user_id").where(F.col("user_id").isNotNull())
    return per_user.join(known, "user_id", "left_anti").select("user_id", "n_events", "n_runs")


ORPHAN_EVENT_USERS_SQL = """
SELECT user_id, count(DISTINCT (run_id, session_no, nav_id)) AS n_events, count(DISTINCT run_id) AS n_runs
FROM nav_events WHERE user_id NOT IN (SELECT user_id FROM app_users WHERE user_id IS NOT NULL)
GROUP BY user_id
"""


# ----------------------------------------------------------- dedupe

def dedup_nav_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per event key, written as a table; returns the stored table.

    Copies are identical; should rows of one key ever differ, the one with
    the earliest ``received_at``, then the smallest ``event_id``, wins.
    """
    nav = _nav(spark, data_dir)
    rest = [c for c in nav.columns if c not in RUN_KEYS]
    order = ["received_at", "event_id"] + [c for c in rest if c not in ("received_at", "event_id")]
    best = nav.groupBy(*RUN_KEYS).agg(F.min(F.struct(*order)).alias("v"))
    result = best.select(*RUN_KEYS, *[F.col(f"v.{c}").alias(c) for c in rest])
    path = out or work_path(spark, "nav_events_dedup")
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*nav.columns)


DEDUP_NAV_EVENTS_SQL = "SELECT DISTINCT * FROM nav_events"


# --------------------------------------------------------- collisions

def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids that two or more distinct events share."""
    ev = distinct_events(_nav(spark, data_dir), ["event_id"], where=F.col("event_id").isNotNull())
    out = ev.groupBy("event_id").agg(F.count("*").alias("n_events"), F.countDistinct("run_id").alias("n_runs"))
    return out.where(F.col("n_events") >= 2)


EVENT_ID_COLLISIONS_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, event_id FROM nav_events WHERE event_id IS NOT NULL)
SELECT event_id, count(*) AS n_events, count(DISTINCT run_id) AS n_runs FROM e
GROUP BY event_id HAVING count(*) >= 2
"""


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session labels that two or more distinct sessions carry."""
    s = (_nav(spark, data_dir).select("run_id", "user_id", "session_no", "session_id")
         .where(F.col("session_id").isNotNull()).dropDuplicates())
    out = s.groupBy("session_id").agg(F.count("*").alias("n_sessions"), F.countDistinct("user_id").alias("n_users"))
    return out.where(F.col("n_sessions") >= 2)


SESSION_ID_COLLISIONS_SQL = """
WITH s AS (SELECT DISTINCT run_id, user_id, session_no, session_id FROM nav_events WHERE session_id IS NOT NULL)
SELECT session_id, count(*) AS n_sessions, count(DISTINCT user_id) AS n_users FROM s
GROUP BY session_id HAVING count(*) >= 2
"""


# ------------------------------------------------------- distributions

CATEGORICAL = ("manufacturer", "system_name", "nav_type", "event_type", "gh_sub_type",
               "content_type", "category", "format", "language")


def field_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each value of every categorical field."""
    ev = distinct_events(_nav(spark, data_dir), list(CATEGORICAL))
    pairs = ", ".join(f"'{c}', {c}" for c in CATEGORICAL)
    long = ev.selectExpr(f"stack({len(CATEGORICAL)}, {pairs}) AS (column_name, value)")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    total = ev.agg(F.count("*").alias("_total"))
    out = _with_total(counts, "n_rows", total)
    return out.select("column_name", "value", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share"))


FIELD_VALUE_DISTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, """ + ", ".join(CATEGORICAL) + """ FROM nav_events),
t AS (SELECT count(*) AS total FROM e),
l AS (""" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM e" for c in CATEGORICAL) + """)
SELECT column_name, value, count(*) AS n_rows, count(*) / max(total) AS share FROM l, t GROUP BY column_name, value
"""


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per stored rating value, null included."""
    ev = distinct_events(_nav(spark, data_dir), ["rating"])
    return ev.groupBy("rating").agg(F.count("*").alias("n_rows"))


RATING_VALUE_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, rating FROM nav_events)
SELECT rating, count(*) AS n_rows FROM e GROUP BY rating
"""


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag: events holding it, all its items, and events holding it twice or more."""
    ev = distinct_events(_nav(spark, data_dir), ["tags"], where=F.col("tags").isNotNull())
    items = ev.select(*RUN_KEYS, F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    per_row = items.groupBy(*RUN_KEYS, "tag").agg(F.count("*").alias("k"))
    return per_row.groupBy("tag").agg(
        F.count("*").alias("n_rows"), F.sum("k").alias("n_occurrences"),
        F.sum((F.col("k") >= 2).cast("long")).alias("n_rows_repeated"))


TAG_USAGE_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, tags FROM nav_events WHERE tags IS NOT NULL),
i AS (SELECT run_id, user_id, session_no, nav_id, unnest(tags) AS tag FROM e),
k AS (SELECT run_id, user_id, session_no, nav_id, tag, count(*) AS k FROM i WHERE tag IS NOT NULL GROUP BY ALL)
SELECT tag, count(*) AS n_rows, sum(k) AS n_occurrences, count(*) FILTER (WHERE k >= 2) AS n_rows_repeated
FROM k GROUP BY tag
"""


def session_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per (run, number of sessions), beside the preset's session range."""
    s = _nav(spark, data_dir).select("run_id", "user_id", "session_no").dropDuplicates()
    per_user = s.groupBy("run_id", "user_id").agg(F.count("*").alias("n_sessions"))
    dist = per_user.groupBy("run_id", "n_sessions").agg(F.count("*").alias("n_users"))
    runs = tables.runs_with_presets(spark, data_dir).select("run_id", "min_sessions", "max_sessions")
    return dist.join(runs, "run_id", "left").select("run_id", "n_sessions", "n_users",
                                                    "min_sessions", "max_sessions")


SESSION_COUNT_DISTRIBUTION_SQL = """
WITH u AS (SELECT run_id, user_id, count(DISTINCT session_no) AS n_sessions FROM nav_events GROUP BY ALL),
d AS (SELECT run_id, n_sessions, count(*) AS n_users FROM u GROUP BY ALL)
SELECT d.run_id, d.n_sessions, d.n_users, p.min_sessions, p.max_sessions
FROM d LEFT JOIN delivery_runs r ON r.run_id = d.run_id LEFT JOIN run_presets p ON p.preset = r.preset
"""


# Integer draws whose two ends must both occur: measure -> (low, high).
RANGE_MEASURES = {"size": (500, 5000), "install_offset": (10000, 50000),
                  "update_offset": (1000, 5000), "tag_count": (1, 3)}


def range_ends_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and integer draw: observed ends, values outside the range, nulls."""
    ev = distinct_events(_nav(spark, data_dir), ["size", "app_installed_time", "last_update_time", "tags"])
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", F.col("base_time").alias("T"))
    x = ev.join(runs, "run_id", "inner")
    tag_count = F.when(F.col("tags").isNull(), F.lit(None)).otherwise(F.size("tags")).cast("bigint")
    x = x.select("run_id",
                 F.col("size").cast("bigint").alias("size"),
                 (F.col("T") - F.col("app_installed_time")).alias("install_offset"),
                 (F.col("T") - F.col("last_update_time")).alias("update_offset"),
                 tag_count.alias("tag_count"))
    pairs = ", ".join(f"'{m}', {m}" for m in RANGE_MEASURES)
    long = x.selectExpr("run_id", f"stack({len(RANGE_MEASURES)}, {pairs}) AS (measure, v)")
    lo = F.create_map(*[F.lit(v) for m, (a, b) in RANGE_MEASURES.items() for v in (m, a)])
    hi = F.create_map(*[F.lit(v) for m, (a, b) in RANGE_MEASURES.items() for v in (m, b)])
    outside = (F.col("v") < lo[F.col("measure")]) | (F.col("v") > hi[F.col("measure")])
    return long.groupBy("run_id", "measure").agg(
        F.min("v").alias("min_value"), F.max("v").alias("max_value"),
        F.sum(F.coalesce(outside, F.lit(False)).cast("long")).alias("n_outside"),
        F.sum(F.col("v").isNull().cast("long")).alias("n_null"))


RANGE_ENDS_CHECK_SQL = """
WITH e AS (SELECT DISTINCT n.run_id, n.user_id, n.session_no, n.nav_id, n.size, n.app_installed_time,
                  n.last_update_time, n.tags, r.base_time AS T
           FROM nav_events n JOIN delivery_runs r ON r.run_id = n.run_id),
l AS (SELECT run_id, 'size' AS measure, CAST(size AS BIGINT) AS v, 500 AS lo, 5000 AS hi FROM e
      UNION ALL SELECT run_id, 'install_offset', T - app_installed_time, 10000, 50000 FROM e
      UNION ALL SELECT run_id, 'update_offset', T - last_update_time, 1000, 5000 FROM e
      UNION ALL SELECT run_id, 'tag_count', CAST(len(tags) AS BIGINT), 1, 3 FROM e)
SELECT run_id, measure, min(v) AS min_value, max(v) AS max_value,
       count(*) FILTER (WHERE v < lo OR v > hi) AS n_outside, count(*) FILTER (WHERE v IS NULL) AS n_null
FROM l GROUP BY run_id, measure
"""
