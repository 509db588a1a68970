"""Closing the books on the outbox: what was delivered, what never will be, and what is still to send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.plans.published import listed_parts, new_part, publish, read_table
from clickforge.plans.receipts import delivery_state, may_retry
from clickforge.session import lasting_path, stored
from clickforge.sources import tables
from clickforge.sources.tables import RUN_KEYS, distinct_by

#: The published tables and the states of the events they hold.
TABLES = {"archive": ["delivered"], "dead_letters": ["dead"], "outbox": ["pending", "retry"]}


def outbox_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outbox event's state by its receipts: pending, delivered, retry or dead."""
    events = distinct_by(tables.read(spark, data_dir, "outbox"), "outbox_id", RUN_KEYS)
    both = events.join(delivery_state(tables.read(spark, data_dir, "delivery_receipts")), RUN_KEYS, "left")
    state = (F.when(F.col("last").isNull(), "pending").when(F.col("delivered"), "delivered")
             .when(may_retry(F.col("last")), "retry").otherwise("dead"))
    return both.select("outbox_id", *RUN_KEYS, state.alias("state"), F.col("last.attempt").alias("last_attempt"),
                       F.col("last.status").alias("last_status"))


def settled(spark: SparkSession, data_dir: str, table: str, out: str | None = None) -> DataFrame:
    """The rows of ``archive``, ``dead_letters`` or ``outbox`` after the last settlement."""
    schema = tables.read(spark, data_dir, "outbox").schema
    return read_table(spark, out or lasting_path(spark, data_dir, "settled"), table, schema)


def settle_outbox(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Move each outbox event to the archive, to the dead letters or to what is left to send.

    Returns one row per event with its state and latest receipt. The three tables lie under
    ``out`` (by default in a place that later runs find again) and are published together: a job that stops on
    the way leaves every event where it was. Delivered events stay delivered, so the
    archive only grows; the other two, which are small beside it, are written anew. Settling
    again with the same receipts moves nothing.
    """
    root = out or lasting_path(spark, data_dir, "settled")
    states = stored(outbox_states(spark, data_dir), "outbox-states")
    before = listed_parts(spark, root)
    archived = settled(spark, data_dir, "archive", root).select("outbox_id")
    moving = states.join(archived, "outbox_id", "left_anti").select("outbox_id", "state")
    places = F.create_map(*[F.lit(x) for table, of in TABLES.items() for state in of for x in (state, table)])
    bodies = tables.read(spark, data_dir, "outbox").dropDuplicates(["outbox_id"])
    part = new_part(root)
    bodies.join(moving, "outbox_id").withColumn("table", places[F.col("state")]).drop("state") \
        .write.partitionBy("table").parquet(part)
    written = {r.table for r in moving.select(places[F.col("state")].alias("table")).distinct().collect()}
    now = {table: [f"{part}/table={table}"] if table in written else [] for table in TABLES}
    publish(spark, root, now | {"archive": before.get("archive", []) + now["archive"]})
    return states


SETTLE_OUTBOX_SQL = """
WITH o AS (SELECT DISTINCT outbox_id, run_id, user_id, session_no, nav_id FROM outbox),
d AS (SELECT run_id, user_id, session_no, nav_id, attempt, status, transport_error,
             bool_or(status BETWEEN 200 AND 299) OVER (PARTITION BY run_id, user_id, session_no, nav_id) AS delivered,
             row_number() OVER (PARTITION BY run_id, user_id, session_no, nav_id
                                ORDER BY attempt DESC, sent_at DESC, receipt_id DESC) AS rn FROM delivery_receipts)
SELECT o.*, CASE WHEN d.rn IS NULL THEN 'pending' WHEN delivered THEN 'delivered'
                 WHEN attempt < 3 AND (transport_error OR status IN (429, 500, 502, 503, 504)) THEN 'retry'
                 ELSE 'dead' END AS state, attempt AS last_attempt, status AS last_status
FROM o LEFT JOIN d ON d.run_id = o.run_id AND d.user_id = o.user_id AND d.session_no = o.session_no
                  AND d.nav_id = o.nav_id AND d.rn = 1
"""
