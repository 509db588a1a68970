"""Jobs over the outbox: encoded events waiting to be sent.

The outbox holds one row per encoded event (``outbox_id``), with stored
copies. Bodies are JSON text of varying quality: pretty-printed, cut off,
not JSON at all, missing sections or with mistyped leaves. They are read
with ``try_parse_json`` into a VARIANT, whose ``schema_of_variant`` gives
the exact JSON type of any path; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.operators import delivery as DL
from clickforge.operators.envelope import EVENT_SCHEMA, FLAT_COLUMNS, FLAT_SOURCE
from clickforge.sources import tables
from clickforge.sources.tables import KEYS, distinct_by

ROW_COLUMNS = ["outbox_id", "run_id", *KEYS]


def _outbox(spark: SparkSession, data_dir: str, columns=None, spread: bool = False) -> DataFrame:
    """One row per outbox_id (stored copies count once)."""
    return distinct_by(tables.read(spark, data_dir, "outbox"), "outbox_id", columns, spread)


# -------------------------------------------------------------- parsing

def _leaves(schema: T.StructType, prefix: str = "$"):
    """(path, kind) of every leaf and (path, 'object') of every inner object."""
    for f in schema.fields:
        path = f"{prefix}.{f.name}"
        if isinstance(f.dataType, T.StructType):
            yield path, "object"
            yield from _leaves(f.dataType, path)
        elif isinstance(f.dataType, T.ArrayType):
            yield path, "strings"
        elif isinstance(f.dataType, T.LongType):
            yield path, "integer"
        elif isinstance(f.dataType, T.DoubleType):
            yield path, "number"
        else:
            yield path, "string"


SECTION_PATHS = [f"$.{f.name}" for f in EVENT_SCHEMA.fields]
INNER_CHECKS = [(p, k) for sec in EVENT_SCHEMA.fields if isinstance(sec.dataType, T.StructType)
                for p, k in _leaves(sec.dataType, f"$.{sec.name}")]

def _type_at(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


ALL_PATHS = SECTION_PATHS + [p for p, _ in INNER_CHECKS]
_KINDS = ["section_string" if p == "$.user" else "section" for p in SECTION_PATHS] + [k for _, k in INNER_CHECKS]

# Kinds of path: a section (must be an object), the user section (must be
# a string), then each leaf's or inner object's expected JSON type.
def with_body_reason(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason``: why a body cannot be read as an event, or null when it can.

    The first that applies of: ``null_body``, ``not_json`` (not parseable,
    cut-off text included), ``not_object``, ``missing_section`` (a section
    absent or not an object, ``user`` not a string), ``wrong_type`` (a
    present leaf or inner object of the wrong JSON type). Unknown extra
    fields are fine.

    Each body is parsed once into a VARIANT; the JSON type of every path
    goes into one array, and one higher-order function scores it, so no
    type is computed twice and the generated code stays small.
    """
    # the parser stops after the first value; inside brackets, text after it is an error
    alone = [F.try_parse_json(F.concat(F.lit(a), F.col(body), F.lit(b))).isNotNull()
             for a, b in (("[", "]"), ('{"b":', "}"))]
    parsed = df.withColumn("_v", F.when(alone[0] & alone[1], F.try_parse_json(F.col(body))))
    types = F.array(*[_type_at(F.col("_v"), p) for p in ALL_PATHS])
    kinds = F.array(*[F.lit(k) for k in _KINDS])
    pairs = F.arrays_zip(types.alias("t"), kinds.alias("k"))
    worst = F.array_max(F.transform(pairs, _score))
    reason = (F.when(F.col(body).isNull(), F.lit("null_body"))
              .when(F.col("_v").isNull(), F.lit("not_json"))
              .when(~F.schema_of_variant("_v").startswith("OBJECT"), F.lit("not_object"))
              .when(worst == 2, F.lit("missing_section"))
              .when(worst == 1, F.lit("wrong_type")))
    # emitting the row through a generator keeps later filters on ``reason``
    # above it, so they never copy (and re-run) the whole check
    row = F.struct(*[F.col(c) for c in df.columns], reason.alias("reason"))
    return parsed.select(F.inline(F.array(row)))


def _score(x: Column) -> Column:
    """2: a section is missing or not an object (user: not a string); 1: a
    present leaf or inner object has the wrong JSON type; 0: fine. A JSON
    null or an absent leaf is fine."""
    t, k = x["t"], x["k"]
    like_obj = F.coalesce(t.startswith("OBJECT"), F.lit(False))
    score = (F.when(k == "section", F.when(like_obj, 0).otherwise(2))
             .when(k == "section_string", F.when(F.coalesce(t == "STRING", F.lit(False)), 0).otherwise(2))
             .when(t.isNull() | (t == "VOID"), 0))
    accepted = {
        "string": t == "STRING",
        "integer": t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        "number": t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
        "strings": t.isin("ARRAY<STRING>", "ARRAY<VOID>"),
        "object": t.startswith("OBJECT"),
    }
    for kind, ok in accepted.items():
        score = score.when(k == kind, F.when(ok, 0).otherwise(1))
    return score


def classified_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct outbox rows with the reason their body is unreadable (null if readable).

    An object with a repeated field name is still an object, whatever the session was set to.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_body_reason(_outbox(spark, data_dir, spread=True))


def outbox_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox rows whose body cannot be read as an event, with the reason."""
    rows = classified_outbox(spark, data_dir).where(F.col("reason").isNotNull())
    return rows.select("outbox_id", "run_id", "body", "reason")


def parse_outbox_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable outbox rows with their body parsed into the envelope schema."""
    ok = classified_outbox(spark, data_dir).where(F.col("reason").isNull())
    return ok.select(*ROW_COLUMNS, F.from_json("body", EVENT_SCHEMA).alias("e"))


def flatten_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable outbox events back into the flat event columns."""
    parsed = parse_outbox_bodies(spark, data_dir)
    return parsed.select(*ROW_COLUMNS, *[F.col("e." + FLAT_SOURCE[c]).alias(c) for c in FLAT_COLUMNS])


def _duck_kind_ok(path: str, kind: str) -> str:
    t = f"json_type(body, '{path}')"
    ok = {"string": f"{t} = 'VARCHAR'",
          "integer": f"{t} IN ('BIGINT', 'UBIGINT')",
          "number": f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
          "strings": f"({t} = 'ARRAY' AND coalesce(list_bool_and(list_transform("
                     f"json_extract(body, '{path}[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true))",
          "object": f"{t} = 'OBJECT'"}[kind]
    return f"({t} IS NULL OR {t} = 'NULL' OR {ok})"


_SECTIONS_OK = " AND ".join(
    f"coalesce(json_type(body, '{p}') = '{'VARCHAR' if p == '$.user' else 'OBJECT'}', false)"
    for p in SECTION_PATHS)
_LEAVES_OK = " AND ".join(_duck_kind_ok(p, k) for p, k in INNER_CHECKS)

_REASON_SQL = f"""
CASE WHEN body IS NULL THEN 'null_body'
     WHEN NOT json_valid(body) THEN 'not_json'
     WHEN json_type(body) != 'OBJECT' THEN 'not_object'
     WHEN NOT ({_SECTIONS_OK}) THEN 'missing_section'
     WHEN NOT ({_LEAVES_OK}) THEN 'wrong_type' END"""

OUTBOX_REJECTS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM outbox),
c AS (SELECT outbox_id, run_id, body, {_REASON_SQL} AS reason FROM o)
SELECT outbox_id, run_id, body, reason FROM c WHERE reason IS NOT NULL
"""


def _duck_leaf(col: str) -> str:
    path = "$." + FLAT_SOURCE[col]
    if col == "tags":
        return f"CAST(json_extract(body, '{path}') AS VARCHAR[]) AS tags"
    field = EVENT_SCHEMA
    for part in FLAT_SOURCE[col].split("."):
        field = field[part].dataType if isinstance(field, T.StructType) else field
    cast = {T.LongType: "BIGINT", T.DoubleType: "DOUBLE"}.get(type(field), "VARCHAR")
    if cast == "VARCHAR":
        return f"json_extract_string(body, '{path}') AS {col}"
    return f"CAST(json_extract(body, '{path}') AS {cast}) AS {col}"


FLATTEN_ENVELOPES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM outbox),
c AS (SELECT *, {_REASON_SQL} AS reason FROM o)
SELECT outbox_id, run_id, user_id, session_no, nav_id, {', '.join(_duck_leaf(c) for c in FLAT_COLUMNS)}
FROM c WHERE reason IS NULL
"""


# ----------------------------------------------------------------- sizes

def outbox_body_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, null bodies, and min/max/mean body size in UTF-8 bytes."""
    o = _outbox(spark, data_dir, ["run_id", "body"]).withColumn("b", F.octet_length("body").cast("bigint"))
    return o.groupBy("run_id").agg(
        F.count("*").alias("n_rows"), F.sum(F.col("body").isNull().cast("long")).alias("n_null_body"),
        F.min("b").alias("min_bytes"), F.max("b").alias("max_bytes"), F.avg("b").alias("avg_bytes"))


OUTBOX_BODY_SIZES_SQL = """
WITH o AS (SELECT DISTINCT outbox_id, run_id, body FROM outbox)
SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE body IS NULL) AS n_null_body,
       min(octet_length(encode(body))) AS min_bytes, max(octet_length(encode(body))) AS max_bytes,
       avg(octet_length(encode(body))) AS avg_bytes
FROM o GROUP BY run_id
"""


# --------------------------------------------------------------- planning

def idempotency_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable request key per outbox event, from its run and row keys."""
    o = _outbox(spark, data_dir, ["run_id", *KEYS])
    return o.select(*ROW_COLUMNS, DL.idempotency_key().alias("idempotency_key"))


IDEMPOTENCY_KEYS_SQL = """
SELECT DISTINCT outbox_id, run_id, user_id, session_no, nav_id,
       sha256(concat_ws('|', run_id, user_id, session_no, nav_id)) AS idempotency_key
FROM outbox
"""


def laned_outbox(spark: SparkSession, data_dir: str, columns=("event_id", "body")) -> DataFrame:
    """Distinct outbox rows of known runs with the run's lanes, pause and each row's lane."""
    o = _outbox(spark, data_dir, ["run_id", *KEYS, *columns])
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", "lanes", "delay_ms", "collector_id")
    return DL.assign_lanes(o.join(runs, "run_id", "inner"), F.col("lanes"))


def plan_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outbox event's lane and its position in the lane's send order."""
    o = _outbox(spark, data_dir, ["run_id", *KEYS])
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", "lanes")
    planned = DL.plan_delivery(o.join(runs, "run_id", "inner"), F.col("lanes"))
    return planned.select(*ROW_COLUMNS, "lane", "send_seq")


PLAN_DELIVERY_SQL = """
WITH o AS (SELECT DISTINCT o.outbox_id, o.run_id, o.user_id, o.session_no, o.nav_id, r.lanes
           FROM outbox o JOIN delivery_runs r ON r.run_id = o.run_id),
l AS (SELECT *, CAST(((user_id % lanes) + lanes) % lanes AS INTEGER) AS lane FROM o)
SELECT outbox_id, run_id, user_id, session_no, nav_id, lane,
       CAST(row_number() OVER (PARTITION BY run_id, lane ORDER BY user_id, session_no, nav_id) AS INTEGER) AS send_seq
FROM l
"""


def missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outbox events with no receipt of any attempt, with their run's state."""
    o = _outbox(spark, data_dir, ["run_id", *KEYS])
    sent = tables.read(spark, data_dir, "delivery_receipts").select("run_id", *KEYS)
    runs = tables.read(spark, data_dir, "delivery_runs").select("run_id", F.col("state").alias("run_state"))
    pending = o.join(sent, ["run_id", *KEYS], "left_anti")
    return pending.join(runs, "run_id", "left").select(*ROW_COLUMNS, "run_state")


MISSING_RECEIPTS_SQL = """
WITH o AS (SELECT DISTINCT outbox_id, run_id, user_id, session_no, nav_id FROM outbox)
SELECT o.outbox_id, o.run_id, o.user_id, o.session_no, o.nav_id, r.state AS run_state
FROM o LEFT JOIN delivery_runs r ON r.run_id = o.run_id
WHERE NOT EXISTS (SELECT 1 FROM delivery_receipts d WHERE d.run_id = o.run_id AND d.user_id = o.user_id
                  AND d.session_no = o.session_no AND d.nav_id = o.nav_id)
"""
