"""Each run's backlog over time: events written to the outbox and not yet sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.sources import tables
from clickforge.sources.tables import KEYS, RUN_KEYS, distinct_by

#: Minutes that one task follows at a time.
MINUTES = 1440


def backlog_by_minute(marks: DataFrame) -> DataFrame:
    """``run_id, minute, n_written, n_sent, backlog`` for every minute of each run.

    ``marks`` has ``run_id, minute`` (a number since the epoch), ``written`` and ``sent``: what that minute
    adds. Sums run on two levels, over each run's days and over each day's minutes, so that
    no task follows a whole run.
    """
    day = F.floor(F.col("minute") / MINUTES)
    counts = marks.groupBy("run_id", "minute").agg(F.sum("written").alias("written"), F.sum("sent").alias("sent"))
    spans = counts.groupBy("run_id").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    days = spans.select("*", F.explode(F.sequence(F.floor(F.col("first") / MINUTES), F.floor(F.col("last") / MINUTES)))
                        .alias("day"))
    of_day = counts.groupBy("run_id", day.alias("day")).agg(
        F.sum("written").alias("written"), F.sum("sent").alias("sent"))
    earlier = Window.partitionBy("run_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(of_day, ["run_id", "day"], "left").select(
        "run_id", "first", "last", "day",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("written", "sent")])
    minutes = days.withColumn("minute", F.explode(F.sequence(
        F.greatest("first", F.col("day") * MINUTES), F.least("last", F.col("day") * MINUTES + MINUTES - 1))))
    so_far = Window.partitionBy("run_id", "day").orderBy("minute")
    total = {c: F.col(f"{c}_before") + F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("written", "sent")}
    return minutes.join(counts, ["run_id", "minute"], "left").select(
        "run_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute"),
        total["written"].alias("n_written"), total["sent"].alias("n_sent"),
        (total["written"] - total["sent"]).alias("backlog"))


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute by minute, how many of each run's events were written, sent and still waiting.

    An event counts as sent from its first receipt on, whatever the answer was. Every minute
    between a run's first and last written or sent time has a row.
    """
    events = distinct_by(tables.read(spark, data_dir, "outbox"), "outbox_id", [*RUN_KEYS, "written_at"])
    first_sent = tables.read(spark, data_dir, "delivery_receipts").groupBy(*RUN_KEYS).agg(
        F.min("sent_at").alias("sent_at"))
    both = events.join(first_sent, RUN_KEYS, "left")

    def mark(at: str, written: int):
        return F.struct(F.floor(F.unix_seconds(at) / F.lit(60)).alias("minute"), F.lit(written).alias("written"),
                        F.lit(1 - written).alias("sent"))

    marks = both.select("run_id", F.inline(F.array(mark("written_at", 1), mark("sent_at", 0))))
    return backlog_by_minute(marks.where("minute is not null"))


DELIVERY_BACKLOG_SQL = """
WITH o AS (SELECT DISTINCT outbox_id, run_id, user_id, session_no, nav_id, written_at FROM outbox),
s AS (SELECT run_id, user_id, session_no, nav_id, min(sent_at) AS sent_at FROM delivery_receipts GROUP BY ALL),
x AS (SELECT o.run_id, o.written_at, s.sent_at FROM o LEFT JOIN s USING (run_id, user_id, session_no, nav_id)),
g AS (SELECT run_id, unnest(generate_series(date_trunc('minute', least(min(written_at), min(sent_at))),
                                            date_trunc('minute', greatest(max(written_at), max(sent_at))),
                                            INTERVAL 1 MINUTE)) AS minute FROM x GROUP BY run_id),
w AS (SELECT run_id, date_trunc('minute', written_at) AS minute, count(*) AS n FROM x GROUP BY ALL),
t AS (SELECT run_id, date_trunc('minute', sent_at) AS minute, count(*) AS n FROM x WHERE sent_at IS NOT NULL GROUP BY ALL),
r AS (SELECT g.run_id, g.minute,
             CAST(sum(coalesce(w.n, 0)) OVER (PARTITION BY g.run_id ORDER BY g.minute) AS BIGINT) AS n_written,
             CAST(sum(coalesce(t.n, 0)) OVER (PARTITION BY g.run_id ORDER BY g.minute) AS BIGINT) AS n_sent
      FROM g LEFT JOIN w ON w.run_id = g.run_id AND w.minute = g.minute
      LEFT JOIN t ON t.run_id = g.run_id AND t.minute = g.minute)
SELECT *, n_written - n_sent AS backlog FROM r
"""
