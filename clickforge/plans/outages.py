"""When each collector stopped answering, and when it was back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.ordered import in_order
from clickforge.plans.receipts import receipts, with_collector
from clickforge.sources.tables import RUN_KEYS


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stretch of failed sends of a collector, over all its runs.

    A send fails without an answer or with status 500 and above; any other answer
    shows that the collector works. ``recovered_at`` is the time of the first such answer after the outage, null
    if there was none yet. Failures are grouped by the number of answers before
    them, which many tasks count together, however many sends a collector has.
    """
    sends = with_collector(spark, data_dir, receipts(
        spark, data_dir, [*RUN_KEYS, "sent_at", "status", "transport_error"])).where("collector_id is not null")
    failed = F.col("transport_error") | (F.col("status") >= 500)
    rows = in_order(sends.withColumn("failed", failed), ["collector_id"], ["sent_at", "receipt_id"],
                    {"answers": F.when(F.col("failed"), 0).otherwise(1)})
    per_event = rows.where("failed").groupBy("collector_id", "answers", *RUN_KEYS).agg(
        F.min("sent_at").alias("from"), F.max("sent_at").alias("to"), F.count("*").alias("n"))
    outages = per_event.groupBy("collector_id", "answers").agg(
        F.min("from").alias("started_at"), F.max("to").alias("last_failed_at"), F.sum("n").alias("n_failed"),
        F.count("*").alias("n_events"))
    back = rows.where("not failed").select("collector_id", (F.col("answers") - 1).alias("answers"),
                                           F.col("sent_at").alias("recovered_at"))
    numbered = in_order(outages.join(back, ["collector_id", "answers"], "left"), ["collector_id"], ["answers"])
    return numbered.select("collector_id", F.col("position").alias("outage_no"), "started_at", "last_failed_at",
                           "recovered_at", "n_failed", "n_events")


COLLECTOR_OUTAGES_SQL = """
WITH d AS (SELECT DISTINCT ON (d.receipt_id) d.*, r.collector_id, transport_error OR status >= 500 AS failed
           FROM delivery_receipts d JOIN delivery_runs r ON r.run_id = d.run_id WHERE r.collector_id IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER w AS answers,
             lead(sent_at) OVER w AS next_at, lead(failed) OVER w AS next_failed
      FROM d WINDOW w AS (PARTITION BY collector_id ORDER BY sent_at, receipt_id)),
o AS (SELECT collector_id, answers, min(sent_at) AS started_at, max(sent_at) AS last_failed_at,
             max(next_at) FILTER (WHERE NOT next_failed) AS recovered_at, count(*) AS n_failed,
             count(DISTINCT (run_id, user_id, session_no, nav_id)) AS n_events
      FROM n WHERE failed GROUP BY ALL)
SELECT collector_id, row_number() OVER (PARTITION BY collector_id ORDER BY answers) AS outage_no, started_at,
       last_failed_at, recovered_at, n_failed, n_events FROM o
"""
