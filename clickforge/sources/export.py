"""JSON Lines export of nested events, and reading an export back.

One event per line, the six sections in envelope order, null leaves
written as null. Reading always uses the explicit envelope schema:
inferring one would sort fields and guess types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickforge.operators.envelope import EVENT_SCHEMA, SECTIONS


def export_events(events: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write the envelope columns of ``events`` as JSON Lines under ``path``, with ``gzip`` in a fraction of the space."""
    events.select(*SECTIONS).write.mode(mode).option("ignoreNullFields", "false").json(path, compression=compression)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).option("mode", "FAILFAST").json(path)
