"""Stored tables that change together or not at all.

Spark commits one write at a time, so a job that moves rows between tables can
stop with a row in both or in neither. Here a job first writes new parts that
nobody reads yet, and then one small record that lists the parts of every table. The
record counts from the moment Spark marks its folder complete. A job that stops
earlier leaves the tables as they were, and its parts are never listed.

Parts are never changed and never removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from clickforge.session import folder_names, path_exists


def _records(root: str) -> str:
    return os.path.join(root, "records")


def new_part(root: str) -> str:
    """A path for the part that a job is about to write."""
    return os.path.join(root, "parts", uuid.uuid4().hex)


def listed_parts(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The parts of each table by the last complete record; nothing before the first one."""
    for number in sorted(folder_names(spark, _records(root)), reverse=True):
        record = os.path.join(_records(root), number)
        if path_exists(spark, os.path.join(record, "_SUCCESS")):
            parts: dict[str, list[str]] = {}
            for row in spark.read.schema("table string, part string").parquet(record).collect():
                parts.setdefault(row.table, []).append(row.part)
            return parts
    return {}


def publish(spark: SparkSession, root: str, parts: dict[str, list[str]]) -> None:
    """Make ``parts`` the tables' contents, all at once. A record that another job has begun stops this one."""
    number = max((int(name) for name in folder_names(spark, _records(root))), default=0) + 1
    rows = [(table, part) for table, of_table in parts.items() for part in of_table]
    spark.createDataFrame(rows, "table string, part string").coalesce(1).write.parquet(
        os.path.join(_records(root), f"{number:012d}"))


def read_table(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """The rows of one published table."""
    parts = listed_parts(spark, root).get(table)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
