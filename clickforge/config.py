"""Generation settings.

A ``GenConfig`` holds everything a generated event depends on: the seed,
the run clock, the ranges of the drawn counts, the page domain and the ID
width. Each numeric field may be a Python int (one setting for the whole
table) or a Column (a per-row setting, for example joined in from a table
of runs), so one plan can generate or check many runs at once.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IntOrCol = Union[int, Column]

# Run clock used when none is given: 2024-01-01 00:00:00 UTC in epoch seconds.
DEFAULT_BASE_TIME = 1704067200
DEFAULT_SEED = 42
KEYS = ("user_id", "session_no", "nav_id")


@dataclass(frozen=True)
class GenConfig:
    """Settings of one generation run.

    ``scope`` lists extra key columns (such as ``run_id``) that lead every
    draw's key, so rows of different runs draw different values.
    """

    min_sessions: IntOrCol = 5
    max_sessions: IntOrCol = 10
    min_steps: IntOrCol = 3
    max_steps: IntOrCol = 8
    n_pages: IntOrCol = 50
    id_width: IntOrCol = 6
    base_time: IntOrCol = DEFAULT_BASE_TIME
    seed: int = DEFAULT_SEED
    pause_ms: int = 10
    lanes: int = 1
    scope: tuple[str, ...] = ()

    def with_(self, **changes) -> "GenConfig":
        return replace(self, **changes)


# The two standard run settings: 'large' (50 users, 5..10 sessions, 50
# pages, 10 ms pause) and 'small' (6 users, 6..10 sessions, 8 pages, 100 ms
# pause); both use 3..8 steps per session.
LARGE = GenConfig(min_sessions=5, max_sessions=10, min_steps=3, max_steps=8,
                  n_pages=50, pause_ms=10)
SMALL = GenConfig(min_sessions=6, max_sessions=10, min_steps=3, max_steps=8,
                  n_pages=8, pause_ms=100)


def lit_or_col(value: IntOrCol) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def preset_config(
    presets: DataFrame,
    name: str,
    seed: int = DEFAULT_SEED,
    base_time: int = DEFAULT_BASE_TIME,
) -> GenConfig:
    """Read one named preset row of a ``run_presets`` table into a config.

    Only the single matching settings row reaches the driver.
    """
    rows = presets.filter(F.col("preset") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"preset {name!r} must match exactly one row, got {len(rows)}")
    r = rows[0]
    return GenConfig(
        min_sessions=int(r["min_sessions"]), max_sessions=int(r["max_sessions"]),
        min_steps=int(r["min_steps"]), max_steps=int(r["max_steps"]),
        n_pages=int(r["n_pages"]), id_width=int(r["id_width"]),
        base_time=base_time, seed=seed, pause_ms=int(r["pause_ms"]),
        lanes=int(r["lanes"]),
    )


def per_run_config(seed: int = DEFAULT_SEED) -> GenConfig:
    """A config whose settings are columns of a row joined to its run and preset.

    Expects ``base_time``, ``n_pages``, ``id_width``, ``min_sessions``,
    ``max_sessions``, ``min_steps`` and ``max_steps`` columns, and keys every
    draw on ``run_id`` first.
    """
    return GenConfig(
        min_sessions=F.col("min_sessions"), max_sessions=F.col("max_sessions"),
        min_steps=F.col("min_steps"), max_steps=F.col("max_steps"),
        n_pages=F.col("n_pages"), id_width=F.col("id_width"),
        base_time=F.col("base_time"), seed=seed, scope=("run_id",),
    )
