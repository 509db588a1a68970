"""Jobs over delivery receipts: outcomes, state, health, order and pacing.

A receipt is one POST of one outbox event. Rows with the same
``receipt_id`` are one receipt stored twice and count once; a resend is a
new ``receipt_id``. A key is ``(run_id, user_id, session_no, nav_id)``; its
latest receipt is the one with the highest attempt, then latest
``sent_at``, then highest ``receipt_id``, found with a max over a struct in
one map-side-combined aggregation rather than a sort per key.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.functions import utc_floor
from clickforge.operators.delivery import RETRYABLE_STATUSES, delivery_report as fold_report
from clickforge.plans.buckets import bucket_count, overwrite_buckets
from clickforge.session import cut_lineage, path_exists, work_path
from clickforge.sources import tables
from clickforge.sources.tables import KEYS, RUN_KEYS, distinct_by

#: Receipts per bucket of the state table when it is created.
RECEIPTS_PER_BUCKET = 1_000_000
RECEIPT_FIELDS = ["event_id", "attempt", "sent_at", "status", "message", "transport_error"]


def receipts(spark: SparkSession, data_dir: str, columns=None, where=None) -> DataFrame:
    """One row per receipt_id; ``where`` is applied before deduplicating."""
    return distinct_by(tables.read(spark, data_dir, "delivery_receipts"), "receipt_id", columns, where=where)


def is_ok(status: Column) -> Column:
    return status.between(200, 299)


def is_retryable(status: Column, transport_error: Column) -> Column:
    return transport_error | status.isin(*RETRYABLE_STATUSES)


def with_collector(spark: SparkSession, data_dir: str, r: DataFrame) -> DataFrame:
    """Receipts of known runs with the run's collector (unknown runs left out)."""
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", "collector_id")
    return r.join(runs, "run_id", "inner")


# ------------------------------------------------------------ current state

def latest_per_key(r: DataFrame) -> DataFrame:
    """One row per key: the latest receipt's fields, ``n_receipts`` and the receipt ids."""
    order = F.struct("attempt", "sent_at", "receipt_id", "event_id", "status", "message", "transport_error")
    agg = r.groupBy(*RUN_KEYS).agg(F.max(order).alias("v"), F.collect_set("receipt_id").alias("receipt_ids"))
    return agg.select(*RUN_KEYS, *[F.col(f"v.{c}").alias(c) for c in ["receipt_id"] + RECEIPT_FIELDS],
                      "receipt_ids")


def delivery_state(r: DataFrame) -> DataFrame:
    """One row per key: ``last``, its latest receipt, and ``delivered``, whether any was answered with success."""
    latest = F.max(F.struct("attempt", "sent_at", "receipt_id", "status", "transport_error"))
    return r.groupBy(*RUN_KEYS).agg(latest.alias("last"), F.max(is_ok(F.col("status"))).alias("delivered"))


def may_retry(last: Column, max_attempts: int = 3) -> Column:
    """Whether a key's latest receipt is a failure worth another attempt."""
    return is_retryable(last["status"], last["transport_error"]) & (last["attempt"] < max_attempts)


def merge_latest(current: DataFrame | None, new_receipts: DataFrame) -> DataFrame:
    """Merge receipts into a current-state table (one row per key).

    The state keeps each key's latest receipt and the set of its receipt
    ids, so merging the same receipts again changes nothing, and a newer
    receipt replaces the row only when it is later by the receipt order.
    """
    incoming = latest_per_key(new_receipts)
    if current is None:
        merged = incoming
    else:
        cols = ["receipt_id"] + RECEIPT_FIELDS
        a, b = current.alias("a"), incoming.alias("b")
        j = a.join(b, RUN_KEYS, "full")
        sa = F.struct(*[F.col(f"a.{c}") for c in ["attempt", "sent_at", "receipt_id"]])
        sb = F.struct(*[F.col(f"b.{c}") for c in ["attempt", "sent_at", "receipt_id"]])
        take_b = F.col("a.receipt_id").isNull() | (F.col("b.receipt_id").isNotNull() & (sb > sa))
        merged = j.select(
            *RUN_KEYS,
            *[F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in cols],
            F.array_union(F.coalesce(F.col("a.receipt_ids"), F.array().cast("array<bigint>")),
                          F.coalesce(F.col("b.receipt_ids"), F.array().cast("array<bigint>"))).alias("receipt_ids"))
    return merged.withColumn("n_receipts", F.size("receipt_ids").cast("bigint"))


def latest_receipt_per_event(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Merge the receipts into a current-state table bucketed by run; returns it.

    Only the buckets of runs that the incoming receipts touch are read back
    and rewritten (dynamic partition overwrite), so a feed of recent receipts
    leaves most of the history alone. Replaying the same receipts changes
    nothing.
    """
    target = state or work_path(spark, "delivery_state")
    path = os.path.join(target, "rows")
    incoming = tables.read(spark, data_dir, "delivery_receipts")
    buckets = bucket_count(spark, target, incoming, RECEIPTS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64("run_id"), F.lit(buckets)).cast("int").alias("bucket")
    current = None
    if path_exists(spark, path):
        hit = incoming.select(bucket).distinct()
        current = spark.read.parquet(path).join(hit, "bucket", "left_semi").drop("bucket")
    merged = merge_latest(current, incoming).select("*", bucket)
    overwrite_buckets(merged if current is None else cut_lineage(merged), path)
    return spark.read.parquet(path).select(*RUN_KEYS, *RECEIPT_FIELDS, "n_receipts")


_LATEST_SQL = """
d AS (SELECT DISTINCT * FROM delivery_receipts),
lt AS (SELECT *, count(*) OVER (PARTITION BY run_id, user_id, session_no, nav_id) AS n_receipts,
              row_number() OVER (PARTITION BY run_id, user_id, session_no, nav_id
                                 ORDER BY attempt DESC, sent_at DESC, receipt_id DESC) AS rn FROM d)
"""

LATEST_RECEIPT_PER_EVENT_SQL = f"""
WITH {_LATEST_SQL}
SELECT run_id, user_id, session_no, nav_id, event_id, attempt, sent_at, status, message, transport_error, n_receipts
FROM lt WHERE rn = 1
"""


def failed_deliveries_to_retry(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """Keys whose latest attempt failed retryably and that have attempts left."""
    latest = latest_per_key(receipts(spark, data_dir))
    todo = latest.where(is_retryable(F.col("status"), F.col("transport_error"))
                        & (F.col("attempt") < max_attempts))
    return todo.select(*RUN_KEYS, "event_id", F.col("attempt").alias("last_attempt"),
                       F.col("status").alias("last_status"))


FAILED_DELIVERIES_TO_RETRY_SQL = f"""
WITH {_LATEST_SQL}
SELECT run_id, user_id, session_no, nav_id, event_id, attempt AS last_attempt, status AS last_status
FROM lt WHERE rn = 1 AND (transport_error OR status IN (429, 500, 502, 503, 504)) AND attempt < 3
"""


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sent more than once for the same attempt (task retries resending rows)."""
    r = receipts(spark, data_dir, [*RUN_KEYS, "attempt", "sent_at"])
    g = r.groupBy(*RUN_KEYS, "attempt").agg(F.count("*").alias("n_sends"), F.min("sent_at").alias("first_sent_at"),
                                            F.max("sent_at").alias("last_sent_at"))
    return g.where(F.col("n_sends") >= 2)


DUPLICATE_SENDS_SQL = """
WITH d AS (SELECT DISTINCT receipt_id, run_id, user_id, session_no, nav_id, attempt, sent_at FROM delivery_receipts)
SELECT run_id, user_id, session_no, nav_id, attempt, count(*) AS n_sends, min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM d GROUP BY ALL HAVING count(*) >= 2
"""


# --------------------------------------------------------------- summaries

def delivery_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch or stream run: planned, sent, succeeded, failed, missing, receipts, span."""
    runs = tables.read(spark, data_dir, "delivery_runs").where(F.col("mode").isin("batch", "stream")) \
        .select("run_id", "state", "collector_id")
    outbox = distinct_by(tables.read(spark, data_dir, "outbox"), "outbox_id", ["run_id"]) \
        .groupBy("run_id").agg(F.count("*").alias("n_outbox"))
    r = receipts(spark, data_dir)
    per_run = r.groupBy("run_id").agg(F.count("*").alias("n_receipts"), F.min("sent_at").alias("first_sent_at"),
                                      F.max("sent_at").alias("last_sent_at"))
    keys = latest_per_key(r).groupBy("run_id").agg(
        F.count("*").alias("n_sent"), F.sum(is_ok(F.col("status")).cast("long")).alias("n_ok"))
    x = runs.join(outbox, "run_id", "left").join(keys, "run_id", "left").join(per_run, "run_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return x.select(
        "run_id", "state", "collector_id", z("n_outbox").alias("n_outbox"), z("n_sent").alias("n_sent"),
        z("n_ok").alias("n_ok"), (z("n_sent") - z("n_ok")).alias("n_failed"),
        (z("n_outbox") - z("n_sent")).alias("n_missing"), z("n_receipts").alias("n_receipts"),
        "first_sent_at", "last_sent_at")


DELIVERY_RUN_SUMMARY_SQL = f"""
WITH {_LATEST_SQL},
o AS (SELECT run_id, count(DISTINCT outbox_id) AS n_outbox FROM outbox GROUP BY run_id),
k AS (SELECT run_id, count(*) AS n_sent, count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_ok
      FROM lt WHERE rn = 1 GROUP BY run_id),
p AS (SELECT run_id, count(*) AS n_receipts, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
      FROM d GROUP BY run_id)
SELECT r.run_id, r.state, r.collector_id, coalesce(n_outbox, 0) AS n_outbox, coalesce(n_sent, 0) AS n_sent,
       coalesce(n_ok, 0) AS n_ok, coalesce(n_sent, 0) - coalesce(n_ok, 0) AS n_failed,
       coalesce(n_outbox, 0) - coalesce(n_sent, 0) AS n_missing, coalesce(n_receipts, 0) AS n_receipts,
       first_sent_at, last_sent_at
FROM delivery_runs r LEFT JOIN o ON o.run_id = r.run_id LEFT JOIN k ON k.run_id = r.run_id
LEFT JOIN p ON p.run_id = r.run_id WHERE r.mode IN ('batch', 'stream')
"""


def receipt_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and events per (run, status, transport error)."""
    r = receipts(spark, data_dir, [*RUN_KEYS, "status", "transport_error"])
    per_key = r.groupBy("run_id", "status", "transport_error", *KEYS).agg(F.count("*").alias("n"))
    return per_key.groupBy("run_id", "status", "transport_error").agg(
        F.sum("n").alias("n_receipts"), F.count("*").alias("n_events"))


RECEIPT_STATUS_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_receipts)
SELECT run_id, status, transport_error, count(*) AS n_receipts,
       count(DISTINCT (user_id, session_no, nav_id)) AS n_events
FROM d GROUP BY ALL
"""


def collector_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per collector and UTC hour: sends, successes, error kinds, error rate, mean latency."""
    r = with_collector(spark, data_dir, receipts(spark, data_dir, ["run_id", "sent_at", "status",
                                                                   "transport_error", "latency_ms"]))
    s, te = F.col("status"), F.col("transport_error")
    g = r.groupBy("collector_id", utc_floor(F.col("sent_at"), 3600).alias("hour")).agg(
        F.count("*").alias("n_sends"), F.sum(is_ok(s).cast("long")).alias("n_ok"),
        F.sum(te.cast("long")).alias("n_transport_errors"),
        F.sum((~te & s.between(400, 499)).cast("long")).alias("n_4xx"),
        F.sum((~te & s.between(500, 599)).cast("long")).alias("n_5xx"),
        F.avg("latency_ms").alias("avg_latency_ms"))
    return g.select("collector_id", "hour", "n_sends", "n_ok", "n_transport_errors", "n_4xx", "n_5xx",
                    (1 - F.col("n_ok") / F.col("n_sends")).alias("error_rate"), "avg_latency_ms")


COLLECTOR_HOURLY_HEALTH_SQL = """
WITH d AS (SELECT DISTINCT d.*, r.collector_id FROM delivery_receipts d JOIN delivery_runs r ON r.run_id = d.run_id)
SELECT collector_id, date_trunc('hour', sent_at) AS hour, count(*) AS n_sends,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_ok,
       count(*) FILTER (WHERE transport_error) AS n_transport_errors,
       count(*) FILTER (WHERE NOT transport_error AND status BETWEEN 400 AND 499) AS n_4xx,
       count(*) FILTER (WHERE NOT transport_error AND status BETWEEN 500 AND 599) AS n_5xx,
       1 - (count(*) FILTER (WHERE status BETWEEN 200 AND 299)) / count(*) AS error_rate,
       avg(latency_ms) AS avg_latency_ms
FROM d GROUP BY ALL
"""


def rolling_error_rate(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Per collector and minute with sends: sends, errors and error rate over the trailing window.

    Receipts are first counted per (collector, minute); the window then runs
    over one row per minute, which is small however many receipts there are.
    """
    r = with_collector(spark, data_dir, receipts(spark, data_dir, ["run_id", "sent_at", "status", "transport_error"]))
    err = F.col("transport_error") | ~is_ok(F.col("status"))
    per_min = r.groupBy("collector_id", utc_floor(F.col("sent_at"), 60).alias("minute")).agg(
        F.count("*").alias("n"), F.sum(err.cast("long")).alias("e"))
    w = Window.partitionBy("collector_id").orderBy(F.unix_seconds("minute")).rangeBetween(-60 * (minutes - 1), 0)
    out = per_min.select("collector_id", "minute", F.sum("n").over(w).alias("n_sends_5m"),
                         F.sum("e").over(w).alias("n_errors_5m"))
    return out.withColumn("error_rate_5m", F.col("n_errors_5m") / F.col("n_sends_5m"))


ROLLING_ERROR_RATE_SQL = """
WITH d AS (SELECT DISTINCT d.*, r.collector_id FROM delivery_receipts d JOIN delivery_runs r ON r.run_id = d.run_id),
m AS (SELECT collector_id, date_trunc('minute', sent_at) AS minute, count(*) AS n,
             count(*) FILTER (WHERE transport_error OR NOT (status BETWEEN 200 AND 299)) AS e FROM d GROUP BY ALL),
w AS (SELECT collector_id, minute,
             sum(n) OVER (PARTITION BY collector_id ORDER BY minute RANGE BETWEEN INTERVAL 4 MINUTE PRECEDING AND CURRENT ROW) AS n5,
             sum(e) OVER (PARTITION BY collector_id ORDER BY minute RANGE BETWEEN INTERVAL 4 MINUTE PRECEDING AND CURRENT ROW) AS e5
      FROM m)
SELECT collector_id, minute, CAST(n5 AS BIGINT) AS n_sends_5m, CAST(e5 AS BIGINT) AS n_errors_5m, e5 / n5 AS error_rate_5m FROM w
"""


SESSION_BLOCK = 1024


def send_order_violations(spark: SparkSession, data_dir: str, block: int = SESSION_BLOCK) -> DataFrame:
    """Keys first sent before the user's preceding key (order by session, step).

    The preceding key is found without one window over all of a user's
    keys, which for a heavy user would be one huge sorted partition:

    1. within a session, a window over at most that session's steps;
    2. for a session's first key, the last key of the previous session,
       found by a window over the sessions of one block of ``block``
       consecutive session numbers;
    3. for a block's first session, the last key of the nearest earlier
       non-empty block, by a window over one row per block.
    """
    r = receipts(spark, data_dir, [*RUN_KEYS, "attempt", "sent_at"], where=F.col("attempt") == 1)
    first = r.groupBy(*RUN_KEYS).agg(F.min("sent_at").alias("sent_at"))
    out = with_preceding(first, block)
    return out.where(F.col("sent_at") < F.col("prev_sent_at"))


def with_preceding(first: DataFrame, block: int = SESSION_BLOCK) -> DataFrame:
    """Each key of ``first`` (keys, ``sent_at``) with the user's preceding key
    in (session_no, nav_id) order and its ``sent_at``; the first key of a
    user in a run has none and is left out."""
    ws = Window.partitionBy("run_id", "user_id", "session_no").orderBy("nav_id")
    steps = first.select(*RUN_KEYS, "sent_at", F.lag(F.struct(F.col("session_no").alias("s"), F.col("nav_id").alias("n"),
                                                                F.col("sent_at").alias("t"))).over(ws).alias("prev"))
    last = F.max(F.struct(F.col("nav_id").alias("n"), F.col("sent_at").alias("t")))
    sessions = first.groupBy("run_id", "user_id", "session_no").agg(last.alias("last")) \
        .withColumn("blk", F.floor(F.col("session_no") / F.lit(block)))
    wb = Window.partitionBy("run_id", "user_id", "blk").orderBy("session_no")
    sessions = sessions.withColumn("prev_in_blk", F.lag(F.struct(
        F.col("session_no").alias("s"), F.col("last.n").alias("n"), F.col("last.t").alias("t"))).over(wb))
    blocks = sessions.groupBy("run_id", "user_id", "blk").agg(
        F.max(F.struct(F.col("session_no").alias("s"), F.col("last.n").alias("n"), F.col("last.t").alias("t")))
        .alias("tail"))
    wk = Window.partitionBy("run_id", "user_id").orderBy("blk")
    blocks = blocks.select("run_id", "user_id", "blk", F.lag("tail").over(wk).alias("prev_blk"))
    s_prev = sessions.join(blocks, ["run_id", "user_id", "blk"], "left").select(
        "run_id", "user_id", "session_no", F.coalesce("prev_in_blk", "prev_blk").alias("prev_session"))
    x = steps.join(s_prev, ["run_id", "user_id", "session_no"], "left")
    prev = F.coalesce("prev", "prev_session")
    out = x.select(*RUN_KEYS, "sent_at", prev.alias("p")).where(F.col("p").isNotNull())
    return out.select(*RUN_KEYS, "sent_at", F.col("p.s").alias("prev_session_no"), F.col("p.n").alias("prev_nav_id"),
                      F.col("p.t").alias("prev_sent_at"))


SEND_ORDER_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM delivery_receipts WHERE attempt = 1),
f AS (SELECT run_id, user_id, session_no, nav_id, min(sent_at) AS sent_at FROM d GROUP BY ALL),
l AS (SELECT *, lag(session_no) OVER w AS prev_session_no, lag(nav_id) OVER w AS prev_nav_id,
             lag(sent_at) OVER w AS prev_sent_at
      FROM f WINDOW w AS (PARTITION BY run_id, user_id ORDER BY session_no, nav_id))
SELECT * FROM l WHERE sent_at < prev_sent_at
"""


def pacing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paced run: whether its sends came faster than one per ``delay_ms`` overall."""
    r = receipts(spark, data_dir, ["run_id", "sent_at"])
    runs = tables.read(spark, data_dir, "delivery_runs").where(F.col("delay_ms") > 0) \
        .select("run_id", "lanes", "delay_ms")
    g = r.groupBy("run_id").agg(F.count("*").alias("n_sends"),
                                ((F.unix_micros(F.max("sent_at")) - F.unix_micros(F.min("sent_at"))) / 1000)
                                .alias("span"))
    x = g.join(runs, "run_id", "inner")
    span = F.floor("span").cast("bigint")
    min_span = F.greatest(F.lit(0), (F.col("n_sends") - F.col("lanes")) * F.col("delay_ms")).cast("bigint")
    return x.select("run_id", "n_sends", span.alias("span_ms"), min_span.alias("min_span_ms"),
                    (span < min_span).alias("violates"))


PACING_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT receipt_id, run_id, sent_at FROM delivery_receipts),
g AS (SELECT run_id, count(*) AS n_sends, (epoch_us(max(sent_at)) - epoch_us(min(sent_at))) // 1000 AS span_ms
      FROM d GROUP BY run_id),
x AS (SELECT g.*, greatest(0, (n_sends - r.lanes) * r.delay_ms) AS min_span_ms
      FROM g JOIN delivery_runs r ON r.run_id = g.run_id WHERE r.delay_ms > 0)
SELECT run_id, n_sends, CAST(span_ms AS BIGINT) AS span_ms, CAST(min_span_ms AS BIGINT) AS min_span_ms,
       span_ms < min_span_ms AS violates FROM x
"""


def message_class(message: Column) -> Column:
    """Trimmed, white space runs made one space, lowercased, first 100 characters."""
    squeezed = F.regexp_replace(F.regexp_replace(message, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.coalesce(F.substring(F.lower(squeezed), 1, 100), F.lit("(null)"))


def error_message_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure replies grouped into message classes, with receipt and run counts."""
    failed = receipts(spark, data_dir, ["run_id", "status", "transport_error", "message"],
                      where=~is_ok(F.col("status")) | F.col("transport_error"))
    return failed.groupBy("status", "transport_error", message_class(F.col("message")).alias("message_class")) \
        .agg(F.count("*").alias("n_receipts"), F.countDistinct("run_id").alias("n_runs"))


ERROR_MESSAGE_CLASSES_SQL = """
WITH d AS (SELECT DISTINCT receipt_id, run_id, status, transport_error, message FROM delivery_receipts
           WHERE NOT (status BETWEEN 200 AND 299) OR transport_error)
SELECT status, transport_error,
       coalesce(substr(lower(regexp_replace(regexp_replace(message, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')), 1, 100),
                '(null)') AS message_class,
       count(*) AS n_receipts, count(DISTINCT run_id) AS n_runs
FROM d GROUP BY ALL
"""


def delivery_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per collector: reply count and 50th, 95th and 99th percentile latency.

    Pass one takes ``percentile_approx`` (a mergeable sketch per task): the
    smallest latency ``v`` with at least ``q*n`` latencies at most ``v``.
    With many equal latencies that value can overshoot ``q*n`` by the size
    of the tie, so pass two counts, exactly and in one scan, the latencies
    at most ``v`` and below ``v`` and keeps whichever of ``v`` and the next
    smaller latency is closer in rank to ``q*n``. The candidates are one
    row per collector, so joining them back is a small broadcast.
    """
    lat = with_collector(spark, data_dir, receipts(spark, data_dir, ["run_id", "latency_ms"],
                                                   where=F.col("latency_ms").isNotNull())) \
        .select("collector_id", "latency_ms")
    qs = (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))
    q = F.percentile_approx("latency_ms", [v for _, v in qs], accuracy)
    first = lat.groupBy("collector_id").agg(F.count("*").alias("n"), q.alias("q")) \
        .select("collector_id", "n", *[F.col("q")[i].alias(f"v_{name}") for i, (name, _) in enumerate(qs)])
    x = lat.join(F.broadcast(first), "collector_id")
    aggs = []
    for name, _ in qs:
        v = F.col(f"v_{name}")
        aggs += [F.sum((F.col("latency_ms") <= v).cast("long")).alias(f"at_{name}"),
                 F.sum((F.col("latency_ms") < v).cast("long")).alias(f"below_{name}"),
                 F.max(F.when(F.col("latency_ms") < v, F.col("latency_ms"))).alias(f"lo_{name}")]
    second = x.groupBy("collector_id", "n", *[f"v_{name}" for name, _ in qs]).agg(*aggs)
    out = []
    for name, qv in qs:
        target = F.col("n") * F.lit(qv)
        use_lo = F.col(f"lo_{name}").isNotNull() & (
            F.abs(F.col(f"below_{name}") - target) < F.abs(F.col(f"at_{name}") - target))
        out.append(F.when(use_lo, F.col(f"lo_{name}")).otherwise(F.col(f"v_{name}")).cast("double").alias(name))
    return second.select("collector_id", "n", *out)


# ------------------------------------------------------------------ reports

def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One receipts document per run, in send order."""
    r = receipts(spark, data_dir, ["run_id", "user_id", "event_id", "sent_at", "status", "message"])
    return fold_report(r.withColumnRenamed("event_id", "eventId"), ["run_id"])


def delivery_report_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """One receipts document per run and user, each small enough for one request."""
    r = receipts(spark, data_dir, ["run_id", "user_id", "event_id", "sent_at", "status", "message"])
    return fold_report(r.withColumnRenamed("event_id", "eventId"), ["run_id", "user_id"])


def _report_sql(by: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT * FROM delivery_receipts)
SELECT {by}, count(*) AS n_receipts,
       '{{"results":' || to_json(list({{'eventId': event_id, 'status': status, 'message': message}}
                                       ORDER BY sent_at, receipt_id)) || '}}' AS report
FROM d GROUP BY {by}
"""


DELIVERY_REPORT_SQL = _report_sql("run_id")
DELIVERY_REPORT_BY_USER_SQL = _report_sql("run_id, user_id")
