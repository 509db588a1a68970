"""Loading stored events into a clean table: case and padding are repaired, the rest is quarantined.

Repair and check use one set of domains, that of ``validate_event_domains``. Every
text is first brought to the spelling its domain would have; the value counts
only if the domain then holds it.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from clickforge.functions import domains as D
from clickforge.plans.validation import DOMAIN_RULES, SQL_WORDS, in_domain
from clickforge.session import work_path
from clickforge.sources import tables
from clickforge.sources.tables import RUN_KEYS

# Domains with capital letters: their values, or the start that all of them share.
VALUES = {
    "manufacturer": D.MANUFACTURERS, "system_name": D.SYSTEM_NAMES, "gh_type": (D.GH_TYPE,),
}
STARTS = {
    "project_name": D.PROJECT_NAME_PREFIX, "device_model": D.DEVICE_PREFIX, "previous_screen": D.PAGE_PREFIX,
    "current_screen": D.PAGE_PREFIX, "title": D.TITLE_PREFIX, "description": D.DESCRIPTION_PREFIX,
}
NUMBERS = ("app_installed_time", "last_update_time", "start_time", "stop_time", "size", "rating", "latitude", "longitude")


def respelled(column: str, engine: str) -> str:
    """SQL for a column's value without outer spaces and in the case of its domain."""
    def lowered(text: str) -> str:
        return f"translate(trim({text}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

    if column in NUMBERS:
        return column
    if column == "tags":
        return SQL_WORDS[engine]["each_tag"].format(lowered("x"))
    if column in VALUES:
        cases = " ".join(f"WHEN '{value.lower()}' THEN '{value}'" for value in VALUES[column])
        return f"CASE {lowered(column)} {cases} ELSE {column} END"
    if column in STARTS:
        start = STARTS[column]
        return (f"CASE WHEN {lowered(column)} LIKE '{start.lower().replace('_', '!_')}%' ESCAPE '!' "
                f"THEN concat('{start}', substr(trim({column}), {len(start) + 1})) ELSE {column} END")
    return lowered(column)


def all_in_domain(engine: str) -> str:
    """SQL that is true if the run is known and every value is null or in its domain."""
    checks = [f"({column} IS NULL OR {in_domain(rule, engine)})" for column, rule, _ in DOMAIN_RULES]
    return " AND ".join(["T IS NOT NULL", "n_pages IS NOT NULL", *checks])


def repaired_events(events: DataFrame, runs: DataFrame) -> DataFrame:
    """``clean`` and the event's columns: repaired where that makes the row clean, else as stored.

    ``runs`` has ``run_id, T, n_pages, id_width``. Rows of other runs, or without a preset, are not clean.
    """
    columns = events.columns
    checked = [column for column, _, _ in DOMAIN_RULES]
    rows = events.join(runs, "run_id", "left").select(
        F.struct(*columns).alias("stored"), "T", "n_pages", "id_width",
        *[F.expr(respelled(c, "spark")).alias(c) if c in checked else F.col(c) for c in columns])
    rows = rows.select("stored", F.struct(*columns).alias("repaired"), F.expr(all_in_domain("spark")).alias("clean"))
    return rows.select("clean", F.when(F.col("clean"), F.col("repaired")).otherwise(F.col("stored")).alias("row")) \
        .select("clean", "row.*")


def repair_nav_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store each event once, in the clean table or in quarantine, and return the clean ones.

    Both lie under ``out`` (``clean=true`` and ``clean=false``) and come from one write, so every event
    is in exactly one of them. Only outer spaces and the case of A-Z are repaired; a
    quarantined row stays as it was stored. Nulls are allowed. Repairing clean events changes nothing.
    """
    events = tables.read(spark, data_dir, "nav_events").dropDuplicates(RUN_KEYS)
    runs = tables.runs_with_presets(spark, data_dir).select(
        "run_id", F.col("base_time").alias("T"), "n_pages", F.col("preset_id_width").alias("id_width"))
    path = os.path.join(out or work_path(spark, "repaired_events"), "events")
    repaired_events(events, runs).write.partitionBy("clean").parquet(path)
    return _read(spark, path, events.schema).where("clean").drop("clean")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField("clean", BooleanType())])).parquet(path)


def quarantined_events(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """The events of ``data_dir`` that ``repair_nav_events`` kept out of the clean table under ``out``."""
    schema = tables.read(spark, data_dir, "nav_events").schema
    return _read(spark, os.path.join(out, "events"), schema).where("not clean").drop("clean")


_COLUMNS = [*RUN_KEYS, *[column for column, _, _ in DOMAIN_RULES], "received_at"]
REPAIR_NAV_EVENTS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_id, user_id, session_no, nav_id) * FROM nav_events),
x AS (SELECT {", ".join(f"{respelled(c, 'duckdb')} AS {c}" if c in dict(map(lambda r: r[:2], DOMAIN_RULES))
                        else f"e.{c}" for c in _COLUMNS)},
             r.base_time AS T, p.n_pages, p.id_width
      FROM e LEFT JOIN delivery_runs r ON r.run_id = e.run_id LEFT JOIN run_presets p ON p.preset = r.preset)
SELECT * EXCLUDE (T, n_pages, id_width) FROM x WHERE {all_in_domain("duckdb")}
"""
