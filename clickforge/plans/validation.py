"""Checks of stored events against the rules the generator promises.

``validate_event_domains`` reports every stored value outside its field's
domain; ``validate_session_invariants`` reports sessions that break the
session rules. Both read each run's clock and preset, so one pass checks
every run. The domain rules are written once as SQL predicates and used
both by the Spark job and by its DuckDB statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickforge.functions import domains as D
from clickforge.sources import tables
from clickforge.sources.tables import RUN_KEYS, distinct_events


def _in(options) -> str:
    return "(" + ", ".join(f"'{o}'" for o in options) + ")"


_SMALL_1_100 = "([1-9][0-9]?|100)"
_HEX6 = "[0-9a-f]{{6}}"

# (column, predicate that holds for a value inside the domain, value as text).
# Placeholders: {re} regex full-match function, {size} list length,
# {tags_ok} every tag item valid, {tags_text} items joined by ','.
DOMAIN_RULES = [
    ("user_name", "user_name = concat('user', CAST(user_id AS STRING))", None),
    ("session_id", "length(session_id) = 8 + id_width AND {re}(session_id, '^session-[0-9a-f]+$')", None),
    ("event_id", "length(event_id) = 6 + id_width AND {re}(event_id, '^event-[0-9a-f]+$')", None),
    ("project_id", f"{{re}}(project_id, '^proj-{_HEX6}$')", None),
    ("project_name", f"{{re}}(project_name, '^Project_{_SMALL_1_100}$')", None),
    ("app_version", "{re}(app_version, '^[1-5][.][0-9][.][0-9]$')", None),
    ("api_version", "{re}(api_version, '^[1-5][.][0-9]$')", None),
    ("app_installed_time", "app_installed_time BETWEEN T - 50000 AND T - 10000", None),
    ("mac_address", "{re}(mac_address, '^[0-9a-f]{{2}}(:[0-9a-f]{{2}}){{5}}$')", None),
    ("device_model", "{re}(device_model, '^Device_[1-9][0-9][0-9]$')", None),
    ("last_update_time", "last_update_time BETWEEN T - 5000 AND T - 1000", None),
    ("manufacturer", f"manufacturer IN {_in(D.MANUFACTURERS)}", None),
    ("system_name", f"system_name IN {_in(D.SYSTEM_NAMES)}", None),
    ("system_version", "{re}(system_version, '^(9|1[0-6])[.][0-9]$')", None),
    ("previous_screen", "{re}(previous_screen, '^Page_[1-9][0-9]*$') AND "
                        "try_cast(substr(previous_screen, 6) AS BIGINT) <= n_pages", None),
    ("current_screen", "{re}(current_screen, '^Page_[1-9][0-9]*$') AND "
                       "try_cast(substr(current_screen, 6) AS BIGINT) <= n_pages", None),
    ("nav_ref", f"{{re}}(nav_ref, '^nav-{_HEX6}$')", None),
    ("nav_type", f"nav_type IN {_in(D.NAV_TYPES)}", None),
    ("event_type", f"event_type IN {_in(D.EVENT_TYPES)}", None),
    ("test_id", f"{{re}}(test_id, '^test-{_HEX6}$')", None),
    ("gh_type", f"gh_type = '{D.GH_TYPE}'", None),
    ("gh_sub_type", f"gh_sub_type IN {_in(D.GH_SUB_TYPES)}", None),
    ("start_time", "start_time = T + 10 * nav_id", None),
    ("stop_time", "stop_time = start_time + 5", None),
    ("content_type", f"content_type IN {_in(D.CONTENT_TYPES)}", None),
    ("category", f"category IN {_in(D.CATEGORIES)}", None),
    ("title", f"{{re}}(title, '^Title_{_SMALL_1_100}$')", None),
    ("description", "description = concat('Description for event ', CAST(nav_id + 1 AS STRING))", None),
    ("tags", "{size} BETWEEN 1 AND 3 AND {tags_ok}", "{tags_text}"),
    ("url", f"{{re}}(url, '^https://example[.]com/resource/{_HEX6}$')", None),
    ("format", f"format IN {_in(D.FORMATS)}", None),
    ("language", f"language IN {_in(D.LANGUAGES)}", None),
    ("size", "size BETWEEN 500 AND 5000", None),
    ("rating", "rating BETWEEN 1.0 AND 5.0 AND abs(rating * 10 - round(rating * 10)) < 1e-6", None),
    ("latitude", "latitude BETWEEN -90.0 AND 90.0", None),
    ("longitude", "longitude BETWEEN -180.0 AND 180.0", None),
]

SQL_WORDS = {
    "spark": {"re": "regexp_like", "size": "size(tags)", "each_tag": "transform(tags, x -> {})",
              "tags_ok": "forall(tags, x -> x IN ('tag1', 'tag2', 'tag3', 'tag4', 'tag5'))",
              "tags_text": "array_join(tags, ',')"},
    "duckdb": {"re": "regexp_matches", "size": "len(tags)", "each_tag": "list_transform(tags, lambda x: {})",
               "tags_ok": "list_bool_and(list_transform(tags, lambda x: x IN ('tag1', 'tag2', 'tag3', 'tag4', 'tag5')))",
               "tags_text": "array_to_string(tags, ',')"},
}


def in_domain(rule: str, engine: str = "spark") -> str:
    """A domain rule as SQL: true if the value is in the domain, false if not, null included."""
    text = rule.format(**SQL_WORDS[engine])
    if engine == "spark":  # there $ also matches before a last line feed, \\z only at the very end
        text = text.replace("$'", r"\\z'")
    return f"coalesce({text}, false)"


_CHECKED = [c for c, _, _ in DOMAIN_RULES]


def validate_event_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (event key, column) whose stored value breaks its domain.

    A null always breaks. Keys of runs not found report only ``run_id``.
    Each event is checked in one projection: the failing checks are kept in
    an array and exploded, so passing values never become rows.
    """
    ev = distinct_events(tables.read(spark, data_dir, "nav_events"), _CHECKED)
    runs = tables.runs_with_presets(spark, data_dir).select(
        "run_id", F.col("base_time").alias("T"), "n_pages", F.col("preset_id_width").alias("id_width"),
        F.lit(True).alias("_known"))
    x = ev.join(runs, "run_id", "left")
    checks = []
    for col, ok, text in DOMAIN_RULES:
        value = F.expr(text.format(**SQL_WORDS["spark"])) if text else F.col(col).cast("string")
        checks.append(F.struct(F.lit(col).alias("column_name"), value.alias("value"), F.expr(in_domain(ok)).alias("ok")))
    unknown = F.array(F.struct(F.lit("run_id").alias("column_name"),
                               F.col("run_id").cast("string").alias("value"), F.lit(False).alias("ok")))
    failing = F.when(F.col("_known").isNull(), unknown).otherwise(
        F.filter(F.array(*checks), lambda c: ~c["ok"]))
    out = x.select(*RUN_KEYS, F.inline(failing))
    return out.select(*RUN_KEYS, "column_name", "value")


def _domains_sql() -> str:
    parts = []
    for col, ok, text in DOMAIN_RULES:
        value = text.format(**SQL_WORDS["duckdb"]) if text else f"CAST({col} AS VARCHAR)"
        parts.append(f"SELECT run_id, user_id, session_no, nav_id, '{col}' AS column_name, {value} AS value "
                     f"FROM x WHERE known AND NOT {in_domain(ok, 'duckdb')}")
    parts.append("SELECT run_id, user_id, session_no, nav_id, 'run_id', CAST(run_id AS VARCHAR) FROM x WHERE NOT known")
    return f"""
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, {', '.join(_CHECKED)} FROM nav_events),
x AS (SELECT e.*, r.base_time AS T, p.n_pages, p.id_width, r.run_id IS NOT NULL AS known
      FROM e LEFT JOIN delivery_runs r ON r.run_id = e.run_id LEFT JOIN run_presets p ON p.preset = r.preset)
""" + "\nUNION ALL\n".join(parts)


VALIDATE_EVENT_DOMAINS_SQL = _domains_sql()


def validate_session_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (session, broken rule).

    Rules: ``steps_gap`` (steps are not exactly 0..m-1), ``step_count`` (m
    outside the preset's step range), ``session_id_varies`` (not exactly one
    label; a null counts as a label), ``session_no_range`` (outside
    1..max_sessions). Sessions are bounded by the step range, so grouping
    by session spreads a heavy user's sessions over many tasks.
    """
    ev = distinct_events(tables.read(spark, data_dir, "nav_events"), ["session_id"])
    s = ev.groupBy("run_id", "user_id", "session_no").agg(
        F.count("*").alias("n_steps"), F.min("nav_id").alias("lo"), F.max("nav_id").alias("hi"),
        F.size(F.collect_set("session_id")).cast("bigint").alias("n_ids"),
        F.max(F.col("session_id").isNull().cast("int")).alias("has_null"))
    runs = tables.runs_with_presets(spark, data_dir).select("run_id", "min_steps", "max_steps", "max_sessions")
    x = s.join(runs, "run_id", "left")
    rules = {
        "steps_gap": ~((F.col("lo") == 0) & (F.col("hi") == F.col("n_steps") - 1)),
        "step_count": (F.col("n_steps") < F.col("min_steps")) | (F.col("n_steps") > F.col("max_steps")),
        "session_id_varies": (F.col("n_ids") + F.col("has_null")) != 1,
        "session_no_range": (F.col("session_no") < 1) | (F.col("session_no") > F.col("max_sessions")),
    }
    broken = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in rules.items()]),
                      lambda r: r.isNotNull())
    out = x.select("run_id", "user_id", "session_no", "n_steps", F.explode(broken).alias("rule"))
    return out.select("run_id", "user_id", "session_no", "rule", "n_steps")


VALIDATE_SESSION_INVARIANTS_SQL = """
WITH e AS (SELECT DISTINCT run_id, user_id, session_no, nav_id, session_id FROM nav_events),
s AS (SELECT run_id, user_id, session_no, count(*) AS n_steps, min(nav_id) AS lo, max(nav_id) AS hi,
             count(DISTINCT session_id) + max(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END) AS n_ids
      FROM e GROUP BY ALL),
x AS (SELECT s.*, p.min_steps, p.max_steps, p.max_sessions FROM s
      LEFT JOIN delivery_runs r ON r.run_id = s.run_id LEFT JOIN run_presets p ON p.preset = r.preset)
SELECT run_id, user_id, session_no, 'steps_gap' AS rule, n_steps FROM x WHERE NOT (lo = 0 AND hi = n_steps - 1)
UNION ALL SELECT run_id, user_id, session_no, 'step_count', n_steps FROM x WHERE n_steps < min_steps OR n_steps > max_steps
UNION ALL SELECT run_id, user_id, session_no, 'session_id_varies', n_steps FROM x WHERE n_ids != 1
UNION ALL SELECT run_id, user_id, session_no, 'session_no_range', n_steps FROM x WHERE session_no < 1 OR session_no > max_sessions
"""
