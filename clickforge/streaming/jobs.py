"""Structured Streaming jobs over the arriving events, outbox, users and receipts.

Each job reads a table folder as a file stream with an explicit schema,
keeps its progress in a checkpoint folder and writes a stored result; a
stopped query restarted on the same checkpoint resumes where it stopped.
``run_until_caught_up`` drives a query with the available-now trigger (every
file present at start, then stop), which is how the jobs return a final
result; on a live feed the same queries run with a processing-time trigger.

Counting jobs deduplicate with streaming state (no watermark: a late row
counts however late it comes) and aggregate in update mode; every
micro-batch's changed groups are written to their own ``batch=<id>``
folder, rewritten whole if the batch is replayed, and the final result is
each group's row from its latest batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickforge.config import DEFAULT_BASE_TIME, preset_config
from clickforge.operators import delivery as DL
from clickforge.operators.envelope import encode_events, generate_events
from clickforge.session import folder_names, path_exists, work_path
from clickforge.sources import tables
from clickforge.sources.tables import KEYS, RUN_KEYS
from clickforge.sources.users import user_label
from clickforge.streaming.dedupe import store_new_events


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None,
                max_bytes: int | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir`` as a file stream, with its stored schema.

    The schema is taken once from the table's own footer, never inferred
    from the stream. A micro-batch takes at most ``max_files`` files, or about ``max_bytes`` of them.
    """
    path = tables.path_of(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # a table stored as one file: stream the folder, keeping only that file
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _upserts(out: str) -> Callable:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))
    return write


def latest_groups(spark: SparkSession, out: str, group: list[str], values: list[str]) -> DataFrame:
    """Each group's values from the latest batch that changed it."""
    rows = spark.read.parquet(out)
    best = rows.groupBy(*group).agg(F.max(F.struct("batch", *values)).alias("v"))
    return best.select(*group, *[F.col(f"v.{c}").alias(c) for c in values])


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = work_path(spark, name)
    return out or os.path.join(base, "result"), checkpoint or os.path.join(base, "checkpoint")


# ------------------------------------------------------------- counting

def event_counts_query(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> StreamingQuery:
    src = read_stream(spark, data_dir, "nav_events", max_files)
    minute = F.timestamp_seconds(F.col("start_time") - F.pmod(F.col("start_time"), F.lit(60))).alias("window_start")
    counts = (src.select(*RUN_KEYS, "start_time", "event_type").dropDuplicates(RUN_KEYS)
              .groupBy(minute, "event_type").agg(F.count("*").alias("n_events")))
    return (counts.writeStream.outputMode("update").foreachBatch(_upserts(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_event_counts_per_minute(spark: SparkSession, data_dir: str, out: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Distinct events per minute of event time and event type, from the event stream."""
    out, checkpoint = _paths(spark, "event_counts", out, checkpoint)
    run_until_caught_up(event_counts_query(spark, data_dir, out, checkpoint))
    return latest_groups(spark, out, ["window_start", "event_type"], ["n_events"])


STREAM_EVENT_COUNTS_PER_MINUTE_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, start_time, event_type FROM nav_events)
SELECT make_timestamp((start_time - start_time % 60) * 1000000) AS window_start, event_type, count(*) AS n_events
FROM e GROUP BY ALL
"""


def receipt_counts_query(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                         max_files: int | None = None) -> StreamingQuery:
    src = read_stream(spark, data_dir, "delivery_receipts", max_files)
    counts = (src.select("receipt_id", "run_id", "status", "transport_error").dropDuplicates(["receipt_id"])
              .groupBy("run_id", "status")
              .agg(F.count("*").alias("n_receipts"),
                   F.sum(F.col("transport_error").cast("long")).alias("n_transport_errors")))
    return (counts.writeStream.outputMode("update").foreachBatch(_upserts(out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def stream_receipt_counts(spark: SparkSession, data_dir: str, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Running receipt counts per run and status from the receipt stream."""
    out, checkpoint = _paths(spark, "receipt_counts", out, checkpoint)
    run_until_caught_up(receipt_counts_query(spark, data_dir, out, checkpoint))
    return latest_groups(spark, out, ["run_id", "status"], ["n_receipts", "n_transport_errors"])


STREAM_RECEIPT_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT receipt_id, run_id, status, transport_error FROM delivery_receipts)
SELECT run_id, status, count(*) AS n_receipts, count(*) FILTER (WHERE transport_error) AS n_transport_errors
FROM d GROUP BY ALL
"""


# ---------------------------------------------------------------- dedupe

def stream_dedup_nav_events(spark: SparkSession, data_dir: str, out: str | None = None,
                            checkpoint: str | None = None, keys_per_day: int = 10_000_000,
                            max_files: int | None = None, max_bytes: int = 512 * 2**20) -> DataFrame:
    """Store each navigation event of the event stream once, however late it or its copies arrive.

    ``keys_per_day`` sizes the filters that tell new events from possible copies; more events
    than that are still right, but more of them are looked up. Batches of about ``max_bytes`` (or
    ``max_files`` files) keep the memory of a task the same however much has arrived.
    """
    out, checkpoint = _paths(spark, "nav_events_stream_dedup", out, checkpoint)
    stream = read_stream(spark, data_dir, "nav_events", max_files, max_bytes)
    run_until_caught_up(stream.writeStream.foreachBatch(store_new_events(out, keys_per_day))
                        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return spark.read.schema(stream.schema).parquet(out).select(*stream.columns)


# --------------------------------------------------------------- delivery

#: Beside the receipts, what each batch leaves for the next: one row per lane. Readers skip the folder.
PROGRESS = "_lanes"


def _last_progress(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """Where the batches before this one left each lane."""
    folder = os.path.join(out, PROGRESS)
    done = [int(name) for name in folder_names(spark, folder) if int(name) < batch_id]
    return spark.read.parquet(os.path.join(folder, str(max(done)))) if done else None


def _deliver_batch(out: str, transport: Callable, clock: str, headers: DL.Headers,
                   runs: DataFrame | None, delay_ms: int, lanes: int) -> Callable:
    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder, progress = os.path.join(out, f"batch={batch_id}"), os.path.join(out, PROGRESS, str(batch_id))
        before = _last_progress(spark, out, batch_id)
        if not path_exists(spark, os.path.join(folder, "_SUCCESS")):  # else replayed after it was sent
            if runs is not None:
                rows = batch.join(runs, "run_id", "left")
                rows = rows.withColumn("lanes", F.coalesce("lanes", F.lit(lanes))) \
                    .withColumn("delay_ms", F.coalesce("delay_ms", F.lit(delay_ms)))
            else:
                rows = batch.withColumn("lanes", F.lit(lanes)).withColumn("delay_ms", F.lit(delay_ms))
            planned = DL.assign_lanes(rows, F.col("lanes"))
            DL.deliver(planned, transport, F.col("delay_ms"), F.col("lanes"), headers=headers, clock=clock,
                       so_far=before).write.mode("overwrite").parquet(folder)
        if not path_exists(spark, os.path.join(progress, "_SUCCESS")):
            DL.lane_progress(spark.read.parquet(folder), before).write.mode("overwrite").parquet(progress)

    return deliver


def start_delivery(stream: DataFrame, out: str, checkpoint: str,
                   transport: Callable = DL.FakeTransportFactory(), headers: DL.Headers = DL.Headers(),
                   runs: DataFrame | None = None, delay_ms: int = 0, lanes: int = 1, clock: str = "real",
                   available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Deliver an outbox-shaped stream; returns the running query at once.

    ``stream`` needs ``outbox_id, run_id, user_id, session_no, nav_id,
    event_id, body``. Each run's ``lanes`` and ``delay_ms`` come from
    ``runs`` when given, else the ``lanes`` / ``delay_ms`` arguments. Outbox
    ids are deduplicated with streaming state (kept in the checkpoint), so
    a copy arriving in a later batch, or after a restart, is never sent
    again; each lookup costs the same however many receipts are stored.
    Each micro-batch plans lanes in key order within the batch, sends with
    its run's pacing and stores its receipts in its own folder. Each lane's numbers and
    its pause go on from batch to batch, restarts included. A batch that
    is replayed after its receipts were stored sends nothing.
    """
    deduped = stream.dropDuplicates(["outbox_id"])
    writer = (deduped.writeStream.foreachBatch(_deliver_batch(out, transport, clock, headers, runs, delay_ms, lanes))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def deliver_stream_query(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                         transport: Callable = DL.FakeTransportFactory(), clock: str = "real",
                         max_files: int | None = None, headers: DL.Headers = DL.Headers()) -> StreamingQuery:
    """Start delivering the stored outbox as a stream, each run with its own pacing."""
    src = read_stream(spark, data_dir, "outbox", max_files)
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", "lanes", "delay_ms")
    return start_delivery(src, out, checkpoint, transport, headers, runs=runs, clock=clock, available_now=True)


def deliver_stream(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None,
                   transport: Callable = DL.FakeTransportFactory(), clock: str = "real",
                   headers: DL.Headers = DL.Headers()) -> DataFrame:
    """Send every distinct outbox event once from the outbox stream; returns stored receipts."""
    out, checkpoint = _paths(spark, "stream_receipts", out, checkpoint)
    run_until_caught_up(deliver_stream_query(spark, data_dir, out, checkpoint, transport, clock,
                                              headers=headers))
    stored = spark.read.parquet(out)
    return stored.select("outbox_id", "run_id", *KEYS, "eventId", "status", "message", "transport_error")


DELIVER_STREAM_SQL = f"""
SELECT DISTINCT outbox_id, run_id, user_id, session_no, nav_id, event_id AS eventId,
       {DL.FAKE_STATUS_SQL} AS status, {DL.FAKE_MESSAGE_SQL} AS message, {DL.FAKE_ERROR_SQL} AS transport_error
FROM outbox
"""


# ------------------------------------------------------------- generation

def generate_for_new_users_query(spark: SparkSession, data_dir: str, out: str, checkpoint: str,
                                 preset: str = "large", seed: int = 42, base_time: int = DEFAULT_BASE_TIME,
                                 max_files: int | None = None) -> StreamingQuery:
    """Start feeding the outbox folder with events of users seen for the first time.

    A user id is generated once: streaming deduplication keeps every id
    seen (in the checkpoint), so later versions and repeats, even after a
    restart, generate nothing. The file sink appends each batch once.
    """
    cfg = preset_config(tables.read(spark, data_dir, "run_presets"), preset, seed, base_time)
    src = read_stream(spark, data_dir, "app_users", max_files)
    users = (src.select(F.col("user_id").cast("bigint").alias("user_id")).where(F.col("user_id").isNotNull())
             .dropDuplicates(["user_id"]).select("user_id", user_label(F.col("user_id")).alias("user_name")))
    encoded = encode_events(generate_events(users, cfg))
    return (encoded.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def stream_generate_for_new_users(spark: SparkSession, data_dir: str, out: str | None = None,
                                  checkpoint: str | None = None) -> DataFrame:
    """Events for every new user of the user stream, appended to an outbox folder."""
    out, checkpoint = _paths(spark, "stream_outbox", out, checkpoint)
    run_until_caught_up(generate_for_new_users_query(spark, data_dir, out, checkpoint))
    return spark.read.parquet(out).select(*KEYS, "eventId", "body")
