"""Stored events sent once more, as a load test with real content."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.config import DEFAULT_BASE_TIME
from clickforge.operators import delivery as DL
from clickforge.operators.envelope import FLAT_COLUMNS, encode_events, nest_events
from clickforge.plans.generation import envelope_sql
from clickforge.session import stored
from clickforge.sources import tables
from clickforge.sources.tables import RUN_KEYS

TIMES = ("app_installed_time", "last_update_time", "start_time", "stop_time")


def moved_events(spark: SparkSession, data_dir: str, base_time: int) -> DataFrame:
    """The stored events of known runs, copies included, with its times moved from the run's clock to ``base_time``."""
    events = tables.read(spark, data_dir, "nav_events").select(*RUN_KEYS, *FLAT_COLUMNS)
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", (F.lit(base_time) - F.col("base_time")).alias("by"))
    return events.join(runs, "run_id").withColumns({c: F.col(c) + F.col("by") for c in TIMES}).drop("by")


def replay_nav_events(spark: SparkSession, data_dir: str, base_time: int = DEFAULT_BASE_TIME, preset: str = "soak",
                      transport: Callable = DL.FakeTransportFactory(), clock: str = "real",
                      headers: DL.Headers = DL.Headers()) -> DataFrame:
    """Send every stored event once with the lanes and the pause of ``preset``, and return body and receipt.

    Only the four times change; odd values and nulls are sent as they are stored. The receipts are stored
    once, each with the body that was sent, so reading the result sends nothing.
    """
    setting = tables.read(spark, data_dir, "run_presets").where(F.col("preset") == preset).first()
    encoded = encode_events(nest_events(moved_events(spark, data_dir, base_time), RUN_KEYS), RUN_KEYS)
    planned = DL.assign_lanes(encoded.withColumnRenamed("eventId", "event_id").withColumn(
        "outbox_id", F.lit(None).cast("long")), setting.lanes)
    receipts = stored(DL.deliver(planned, transport, setting.pause_ms, setting.lanes, headers=headers, clock=clock,
                                 with_body=True, distinct=True), "replay-receipts", compression="zstd")
    return receipts.select(*RUN_KEYS, "eventId", "body", "status", "message", "transport_error")


REPLAY_NAV_EVENTS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (n.run_id, n.user_id, n.session_no, n.nav_id)
                  n.* REPLACE ({", ".join(f"n.{c} + {DEFAULT_BASE_TIME} - r.base_time AS {c}" for c in TIMES)})
           FROM nav_events n JOIN delivery_runs r ON r.run_id = n.run_id)
SELECT run_id, user_id, session_no, nav_id, event_id AS eventId, to_json({envelope_sql()}) AS body,
       {DL.FAKE_STATUS_SQL} AS status, {DL.FAKE_MESSAGE_SQL} AS message, {DL.FAKE_ERROR_SQL} AS transport_error
FROM e
"""
