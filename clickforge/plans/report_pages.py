"""Delivery reports of any length, cut into pages that can be stored and sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.operators.ordered import in_order
from clickforge.plans.receipts import receipts

PAGE_BYTES = 10_000


def report_pages(r: DataFrame, page_bytes: int = PAGE_BYTES) -> DataFrame:
    """``run_id, page_no, n_receipts, report``: each run's receipts in send order, in pages of limited size.

    ``r`` has one row per receipt. A page is a ``{"results": [...]}`` document of at most ``page_bytes``
    bytes, unless it holds a single receipt. Receipts above 60 % of a page stand alone. Between
    them, a page takes the receipts that begin within the next 39 %, so pages are well filled without
    following the receipts one by one: where each begins comes from running sums, which
    many tasks compute together.
    """
    large, begins = page_bytes * 6 // 10, page_bytes * 39 // 100
    item = F.to_json(F.struct(F.col("event_id").alias("eventId"), "status", "message"), {"ignoreNullFields": "false"})
    items = r.select("run_id", "sent_at", "receipt_id", item.alias("item")).withColumn(
        "size", F.octet_length("item") + 1)
    alone = F.col("size") > large
    rows = in_order(items, ["run_id"], ["sent_at", "receipt_id"], {
        "stretch": F.when(alone, 1).otherwise(0), "bytes": F.when(alone, 0).otherwise(F.col("size"))})
    stretches = rows.where(alone).select("run_id", "stretch", F.col("bytes").alias("before"))
    first_byte = F.col("bytes") - F.col("size") - F.coalesce("before", F.lit(0))
    rows = rows.join(stretches, ["run_id", "stretch"], "left").withColumn(
        "cell", F.when(alone, -1).otherwise(F.floor(first_byte / F.lit(begins))))
    pages = rows.groupBy("run_id", "stretch", "cell").agg(
        F.min("position").alias("first"), F.count("*").alias("n_receipts"),
        F.sort_array(F.collect_list(F.struct("position", "item"))).alias("items"))
    text = F.concat(F.lit('{"results":['), F.array_join(F.transform("items", lambda i: i["item"]), ","), F.lit("]}"))
    return in_order(pages.select("run_id", "first", "n_receipts", text.alias("report")), ["run_id"], ["first"]).select(
        "run_id", F.col("position").alias("page_no"), "n_receipts", "report")


def delivery_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's delivery report in numbered pages of up to 10,000 bytes."""
    return report_pages(receipts(spark, data_dir, ["run_id", "sent_at", "event_id", "status", "message"]))
