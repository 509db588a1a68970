"""Generation jobs: users -> sessions -> steps -> attributes -> envelope.

Each job reads the stored tables of one data folder and returns a lazy
DataFrame. Jobs keyed on the events of stored runs (``with_*``) take the
distinct ``(run_id, user_id, session_no, nav_id)`` of nav_events and each
run's clock and preset, and draw on ``run_id`` too, so different runs draw
different values.

The ``*_SQL`` constants state in DuckDB SQL what several of these jobs
return; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickforge.config import DEFAULT_BASE_TIME, LARGE, GenConfig, per_run_config, preset_config
from clickforge.functions import domains as D
from clickforge.functions import sqlgen as Q
from clickforge.operators import attributes as A
from clickforge.operators.envelope import encode_events as encode
from clickforge.operators.envelope import EVENT_SCHEMA, LEAF_TO_FLAT, generate_events, generate_flat, nest_events
from clickforge.operators.expand import expand_navigations as expand_steps
from clickforge.operators.expand import expand_sessions as expand_users
from clickforge.sources import tables
from clickforge.sources.users import users_from_presets, users_from_table


# ---------------------------------------------------------------- users

def user_source_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator's users from the keys of app_users (null keys rejected)."""
    return users_from_table(tables.read(spark, data_dir, "app_users"), "user_id")


USER_SOURCE_FROM_TABLE_SQL = """
SELECT DISTINCT user_id, concat('user', CAST(user_id AS VARCHAR)) AS user_name
FROM app_users WHERE user_id IS NOT NULL
"""


def user_source_from_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each preset's numbered users ``user1..userN``."""
    return users_from_presets(tables.read(spark, data_dir, "run_presets"))


USER_SOURCE_FROM_COUNT_SQL = """
SELECT preset, CAST(i AS BIGINT) AS user_id, concat('user', CAST(i AS VARCHAR)) AS user_name
FROM run_presets, range(1, n_users + 1) t(i)
"""


def _users_and_preset(spark, data_dir, preset: str, seed: int = 42,
                      base_time: int = DEFAULT_BASE_TIME) -> tuple[DataFrame, GenConfig]:
    cfg = preset_config(tables.read(spark, data_dir, "run_presets"), preset, seed, base_time)
    return user_source_from_table(spark, data_dir), cfg


def expand_sessions(spark: SparkSession, data_dir: str, preset: str = "large",
                    seed: int = 42) -> DataFrame:
    """app_users' users expanded into sessions under a preset."""
    users, cfg = _users_and_preset(spark, data_dir, preset, seed)
    return expand_users(users, cfg).select("user_id", "user_name", "session_no", "session_id")


def expand_navigations(spark: SparkSession, data_dir: str, preset: str = "large",
                       seed: int = 42) -> DataFrame:
    """app_users' sessions expanded into numbered navigation steps."""
    users, cfg = _users_and_preset(spark, data_dir, preset, seed)
    steps = expand_steps(expand_users(users, cfg), cfg)
    return steps.select("user_id", "session_no", "nav_id", "session_id")


# ------------------------------------------------------------ clickstream

# The settings of the customer clickstream: the 'large' preset.
CLICKSTREAM_CONFIG = LARGE


def clickstream_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the customer table into a clickstream of navigation steps.

    Each customer is a user; each step carries its session, screens and
    screen interval. The plan is scan -> shuffle of the keys -> two narrow
    explodes -> projection; only the draws the selected columns need are
    computed.
    """
    users = users_from_table(tables.read(spark, data_dir, "customer"), "c_custkey")
    flat = generate_flat(users, CLICKSTREAM_CONFIG)
    return flat.select("user_id", "user_name", "session_no", "session_id", "nav_id",
                       "previous_screen", "current_screen", "start_time", "stop_time")


def sessions_sql(users_sql: str, seed: int, min_s, max_s, min_m, max_m, id_width) -> str:
    n_s = Q.uniform_int(Q.digest(seed, "n_sessions", ["user_id"]), min_s, max_s)
    n_m = Q.uniform_int(Q.digest(seed, "n_navigations", ["user_id", "session_no"]), min_m, max_m)
    sid = Q.hex_id(Q.digest(seed, "session_id", ["user_id", "session_no"]), D.SESSION_PREFIX, id_width)
    return f"""
WITH u AS ({users_sql}),
s AS (SELECT user_id, user_name, CAST(unnest(generate_series(1, {n_s})) AS BIGINT) AS session_no FROM u),
n AS (SELECT user_id, user_name, session_no, {sid} AS session_id,
             CAST(unnest(generate_series(0, {n_m} - 1)) AS BIGINT) AS nav_id FROM s)
"""


CLICKSTREAM_ENTRY_SQL = sessions_sql(
    "SELECT DISTINCT CAST(c_custkey AS BIGINT) AS user_id, concat('user', CAST(c_custkey AS VARCHAR)) AS user_name "
    "FROM customer WHERE c_custkey IS NOT NULL", 42, 5, 10, 3, 8, 6) + f"""
SELECT user_id, user_name, session_no, session_id, nav_id,
       {Q.numbered(Q.digest(42, 'previous_screen', ['user_id', 'session_no', 'nav_id']), 'Page_', 1, 50)} AS previous_screen,
       {Q.numbered(Q.digest(42, 'current_screen', ['user_id', 'session_no', 'nav_id']), 'Page_', 1, 50)} AS current_screen,
       {DEFAULT_BASE_TIME} + 10 * nav_id AS start_time,
       {DEFAULT_BASE_TIME} + 10 * nav_id + 5 AS stop_time
FROM n
"""

_USERS_LARGE = ("SELECT DISTINCT user_id, concat('user', CAST(user_id AS VARCHAR)) AS user_name "
                "FROM app_users WHERE user_id IS NOT NULL")
_LARGE_PRESET_SQL = "(SELECT {c} FROM run_presets WHERE preset = 'large')"

EXPAND_SESSIONS_SQL = sessions_sql(
    _USERS_LARGE, 42, *[_LARGE_PRESET_SQL.format(c=c) for c in
                        ("min_sessions", "max_sessions", "min_steps", "max_steps", "id_width")]
) + "SELECT DISTINCT user_id, user_name, session_no, session_id FROM n"

EXPAND_NAVIGATIONS_SQL = sessions_sql(
    _USERS_LARGE, 42, *[_LARGE_PRESET_SQL.format(c=c) for c in
                        ("min_sessions", "max_sessions", "min_steps", "max_steps", "id_width")]
) + "SELECT user_id, session_no, nav_id, session_id FROM n"


# -------------------------------------------- attributes of stored events

def _run_keys(spark: SparkSession, data_dir: str, need_preset: bool = True) -> DataFrame:
    """Distinct event keys of nav_events with their run's clock and preset.

    Keys of runs (or presets) that are not found give no row.
    """
    keys = tables.read(spark, data_dir, "nav_events").select(*tables.RUN_KEYS).dropDuplicates()
    runs = tables.runs_with_presets(spark, data_dir).select(
        "run_id", "base_time", "n_pages", F.col("preset_id_width").alias("id_width"),
        "min_sessions", "max_sessions", "min_steps", "max_steps")
    if need_preset:
        runs = runs.where(F.col("n_pages").isNotNull())
    return keys.join(runs, "run_id", "inner")


def _with(spark, data_dir, make, names, need_preset=True, seed: int = 42) -> DataFrame:
    df = _run_keys(spark, data_dir, need_preset)
    cols = make(per_run_config(seed))
    return df.select(*tables.RUN_KEYS, *[cols[n].alias(n) for n in names])


def with_app_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.app_info_columns,
                 ["project_id", "project_name", "app_version", "api_version", "app_installed_time"])


def with_device_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.device_info_columns,
                 ["mac_address", "device_model", "last_update_time", "manufacturer",
                  "system_name", "system_version"])


def with_navigation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.navigation_columns,
                 ["previous_screen", "current_screen", "nav_ref", "nav_type"])


def with_event_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.event_info_columns,
                 ["event_id", "event_type", "test_id", "gh_type", "gh_sub_type"])


def with_time_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.time_columns, ["start_time", "stop_time"], need_preset=False)


def with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.content_columns,
                 ["content_type", "category", "title", "description", "tags"])


def with_content_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with(spark, data_dir, A.content_metadata_columns,
                 ["url", "format", "language", "size", "rating", "latitude", "longitude"])


_RK = ["run_id", "user_id", "session_no", "nav_id"]


def _m(salt: str) -> str:
    return Q.digest(42, salt, _RK)


def _keyed_sql(select: str, need_preset: bool = True) -> str:
    join = "JOIN run_presets p ON p.preset = r.preset" if need_preset else ""
    return f"""
WITH k AS (SELECT DISTINCT run_id, user_id, session_no, nav_id FROM nav_events),
x AS (SELECT k.*, r.base_time{', p.n_pages, p.id_width' if need_preset else ''}
      FROM k JOIN delivery_runs r ON r.run_id = k.run_id {join})
SELECT run_id, user_id, session_no, nav_id, {select} FROM x
"""


WITH_APP_INFO_SQL = _keyed_sql(f"""
  {Q.hex_id(_m('project_id'), 'proj-', 6)} AS project_id,
  {Q.numbered(_m('project_name'), 'Project_', 1, 100)} AS project_name,
  {Q.version(42, 'app_version', _RK, D.APP_VERSION_RANGES)} AS app_version,
  {Q.version(42, 'api_version', _RK, D.API_VERSION_RANGES)} AS api_version,
  base_time - {Q.uniform_int(_m('app_installed_time'), 10000, 50000)} AS app_installed_time""")

WITH_DEVICE_INFO_SQL = _keyed_sql(f"""
  {Q.mac(_m('mac_address'))} AS mac_address,
  {Q.numbered(_m('device_model'), 'Device_', 100, 999)} AS device_model,
  base_time - {Q.uniform_int(_m('last_update_time'), 1000, 5000)} AS last_update_time,
  {Q.pick(_m('manufacturer'), D.MANUFACTURERS)} AS manufacturer,
  {Q.pick(_m('system_name'), D.SYSTEM_NAMES)} AS system_name,
  {Q.version(42, 'system_version', _RK, D.SYSTEM_VERSION_RANGES)} AS system_version""")

WITH_NAVIGATION_SQL = _keyed_sql(f"""
  {Q.numbered(_m('previous_screen'), 'Page_', 1, 'n_pages')} AS previous_screen,
  {Q.numbered(_m('current_screen'), 'Page_', 1, 'n_pages')} AS current_screen,
  {Q.hex_id(_m('nav_ref'), 'nav-', 6)} AS nav_ref,
  {Q.pick(_m('nav_type'), D.NAV_TYPES)} AS nav_type""")

WITH_EVENT_INFO_SQL = _keyed_sql(f"""
  {Q.hex_id(_m('event_id'), 'event-', 'id_width')} AS event_id,
  {Q.pick(_m('event_type'), D.EVENT_TYPES)} AS event_type,
  {Q.hex_id(_m('test_id'), 'test-', 6)} AS test_id,
  'userInteraction' AS gh_type,
  {Q.pick(_m('gh_sub_type'), D.GH_SUB_TYPES)} AS gh_sub_type""")

WITH_TIME_INTERVALS_SQL = _keyed_sql(
    "base_time + 10 * nav_id AS start_time, base_time + 10 * nav_id + 5 AS stop_time",
    need_preset=False)

_TAG = Q.draw(Q.digest(42, "tags", _RK + ["i"]))
WITH_CONTENT_SQL = _keyed_sql(f"""
  {Q.pick(_m('content_type'), D.CONTENT_TYPES)} AS content_type,
  {Q.pick(_m('category'), D.CATEGORIES)} AS category,
  {Q.numbered(_m('title'), 'Title_', 1, 100)} AS title,
  concat('Description for event ', CAST(nav_id + 1 AS VARCHAR)) AS description,
  list_transform(generate_series(1, {Q.uniform_int(_m('n_tags'), 1, 3)}),
                 lambda i: concat('tag', CAST(1 + {_TAG} % 5 AS VARCHAR))) AS tags""")

WITH_CONTENT_METADATA_SQL = _keyed_sql(f"""
  {Q.hex_id(_m('url'), 'https://example.com/resource/', 6)} AS url,
  {Q.pick(_m('format'), D.FORMATS)} AS format,
  {Q.pick(_m('language'), D.LANGUAGES)} AS language,
  {Q.uniform_int(_m('size'), 500, 5000)} AS size,
  {Q.rounded_real(_m('rating'), 1, 5, 1)} AS rating,
  {Q.rounded_real(_m('latitude'), -90, 90, 6)} AS latitude,
  {Q.rounded_real(_m('longitude'), -180, 180, 6)} AS longitude""")


# ------------------------------------------------------- stored envelopes

def nested_nav_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """nav_events, every row kept, nested into the envelope beside its run and keys."""
    nav = tables.read(spark, data_dir, "nav_events")
    return nest_events(nav, tables.RUN_KEYS)


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event as one compact JSON body beside its keys and event id."""
    return encode(nested_nav_events(spark, data_dir), tables.RUN_KEYS)


def generate_large_events(spark: SparkSession, data_dir: str, preset: str = "large",
                          seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Nested events for app_users' users under a preset (keys beside the envelope)."""
    cfg = preset_config(tables.read(spark, data_dir, "run_presets"), preset, seed)
    users = users_from_table(tables.read(spark, data_dir, "app_users"), "user_id", partitions)
    return generate_events(users, cfg)


def flat_event_sql(keys: list[str], base_time, n_pages, id_width, seed: int = 42) -> list[str]:
    """DuckDB expressions (``expr AS column``) of every generated flat column.

    ``keys`` are the draw keys; the settings are SQL expressions or numbers.
    """
    def m(salt):
        return Q.digest(seed, salt, keys)

    tag = Q.draw(Q.digest(seed, "tags", keys + ["i"]))
    return [
        f"concat('user', CAST(user_id AS VARCHAR)) AS user_name",
        f"{Q.hex_id(Q.digest(seed, 'session_id', keys[:-1]), 'session-', id_width)} AS session_id",
        f"{Q.hex_id(m('event_id'), 'event-', id_width)} AS event_id",
        f"{Q.hex_id(m('project_id'), 'proj-', 6)} AS project_id",
        f"{Q.numbered(m('project_name'), 'Project_', 1, 100)} AS project_name",
        f"{Q.version(seed, 'app_version', keys, D.APP_VERSION_RANGES)} AS app_version",
        f"{Q.version(seed, 'api_version', keys, D.API_VERSION_RANGES)} AS api_version",
        f"{base_time} - {Q.uniform_int(m('app_installed_time'), 10000, 50000)} AS app_installed_time",
        f"{Q.mac(m('mac_address'))} AS mac_address",
        f"{Q.numbered(m('device_model'), 'Device_', 100, 999)} AS device_model",
        f"{base_time} - {Q.uniform_int(m('last_update_time'), 1000, 5000)} AS last_update_time",
        f"{Q.pick(m('manufacturer'), D.MANUFACTURERS)} AS manufacturer",
        f"{Q.pick(m('system_name'), D.SYSTEM_NAMES)} AS system_name",
        f"{Q.version(seed, 'system_version', keys, D.SYSTEM_VERSION_RANGES)} AS system_version",
        f"{Q.numbered(m('previous_screen'), 'Page_', 1, n_pages)} AS previous_screen",
        f"{Q.numbered(m('current_screen'), 'Page_', 1, n_pages)} AS current_screen",
        f"{Q.hex_id(m('nav_ref'), 'nav-', 6)} AS nav_ref",
        f"{Q.pick(m('nav_type'), D.NAV_TYPES)} AS nav_type",
        f"{Q.pick(m('event_type'), D.EVENT_TYPES)} AS event_type",
        f"{Q.hex_id(m('test_id'), 'test-', 6)} AS test_id",
        "'userInteraction' AS gh_type",
        f"{Q.pick(m('gh_sub_type'), D.GH_SUB_TYPES)} AS gh_sub_type",
        f"{base_time} + 10 * nav_id AS start_time",
        f"{base_time} + 10 * nav_id + 5 AS stop_time",
        f"{Q.pick(m('content_type'), D.CONTENT_TYPES)} AS content_type",
        f"{Q.pick(m('category'), D.CATEGORIES)} AS category",
        f"{Q.numbered(m('title'), 'Title_', 1, 100)} AS title",
        "concat('Description for event ', CAST(nav_id + 1 AS VARCHAR)) AS description",
        f"list_transform(generate_series(1, {Q.uniform_int(m('n_tags'), 1, 3)}), "
        f"lambda i: concat('tag', CAST(1 + {tag} % 5 AS VARCHAR))) AS tags",
        f"{Q.hex_id(m('url'), 'https://example.com/resource/', 6)} AS url",
        f"{Q.pick(m('format'), D.FORMATS)} AS format",
        f"{Q.pick(m('language'), D.LANGUAGES)} AS language",
        f"{Q.uniform_int(m('size'), 500, 5000)} AS size",
        f"{Q.rounded_real(m('rating'), 1, 5, 1)} AS rating",
        f"{Q.rounded_real(m('latitude'), -90, 90, 6)} AS latitude",
        f"{Q.rounded_real(m('longitude'), -180, 180, 6)} AS longitude",
    ]


def envelope_sql() -> str:
    """A DuckDB struct literal of the envelope built from the flat columns."""
    leaf = dict(LEAF_TO_FLAT)

    def build(schema, prefix):
        parts = []
        for f in schema.fields:
            path = prefix + f.name
            if isinstance(f.dataType, T.StructType):
                parts.append(f"'{f.name}': {build(f.dataType, path + '.')}")
            else:
                parts.append(f"'{f.name}': {leaf[path]}")
        return "{" + ", ".join(parts) + "}"

    return build(EVENT_SCHEMA, "")


ENCODE_EVENTS_SQL = f"""
SELECT run_id, user_id, session_no, nav_id, event_id AS eventId, to_json({envelope_sql()}) AS body
FROM nav_events
"""
