"""How strongly the fields of stored events depend on each other."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickforge.sources import tables
from clickforge.sources.tables import KEYS, RUN_KEYS

FIELDS = ("previous_screen", "current_screen", "nav_type", "manufacturer", "system_name", "event_type", "gh_sub_type",
          "content_type", "category", "format", "language")
#: Events of one run that are counted by one task.
PART = 100_000


def field_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V of every pair of fields in each run: 0 for independent fields, 1 if one determines the other.

    The events of a run are counted together, in parts of about ``PART`` events, so what a task holds and
    what is shuffled depend on the fields' domains and not on the number of events. Combinations that never occur add
    their expected count to chi-square, which the sum over the others already holds. Null if a
    field has a single value.
    """
    nav = tables.read(spark, data_dir, "nav_events")
    parts = nav.groupBy(F.col("run_id").alias("_run")).agg(F.ceil(F.count("*") / PART).alias("_parts"))
    part = F.pmod(F.xxhash64(*KEYS), F.coalesce("_parts", F.lit(1))).alias("_part")
    events = nav.join(parts, F.col("run_id") == F.col("_run"), "left").select(*RUN_KEYS, part, *FIELDS).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "run_id", "_part").dropDuplicates([*RUN_KEYS, "_part"])
    pairs = F.array(*[F.struct(F.lit(a).alias("field_a"), F.lit(b).alias("field_b"), F.col(a).alias("a"), F.col(b).alias("b"))
                      for a, b in combinations(FIELDS, 2)])
    pair = ["run_id", "field_a", "field_b"]
    seen = events.select("run_id", F.inline(pairs)).groupBy(*pair, "a", "b").agg(F.count("*").alias("n"))
    counted = seen.select(*pair, "a", "b", "n", F.sum("n").over(Window.partitionBy(*pair, "a")).alias("of_a"),
                          F.sum("n").over(Window.partitionBy(*pair, "b")).alias("of_b"))
    total = counted.groupBy(*pair).agg(
        F.sum("n").alias("n"), F.size(F.collect_set("a")).cast("long").alias("n_a"),
        F.size(F.collect_set("b")).cast("long").alias("n_b"),
        F.sum(F.col("n") * F.col("n") / F.col("of_a") / F.col("of_b")).alias("share"))
    v = F.sqrt(F.greatest(F.col("share") - 1, F.lit(0.0)) / (F.least("n_a", "n_b") - 1))
    return total.select(*pair, "n", "n_a", "n_b", F.when(F.least("n_a", "n_b") > 1, F.round(v, 6)).alias("cramers_v"))


_PAIRS = " UNION ALL ".join(
    f"SELECT run_id, '{a}' AS field_a, '{b}' AS field_b, {a} AS a, {b} AS b FROM e" for a, b in combinations(FIELDS, 2))
FIELD_DEPENDENCE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_id, user_id, session_no, nav_id) * FROM nav_events),
o AS (SELECT run_id, field_a, field_b, a, b, count(*) AS seen FROM ({_PAIRS}) GROUP BY ALL),
ra AS (SELECT run_id, field_a, field_b, a, sum(seen) AS of_a FROM o GROUP BY ALL),
rb AS (SELECT run_id, field_a, field_b, b, sum(seen) AS of_b FROM o GROUP BY ALL),
t AS (SELECT run_id, field_a, field_b, CAST(sum(seen) AS BIGINT) AS n, count(DISTINCT a) AS n_a, count(DISTINCT b) AS n_b
      FROM o GROUP BY ALL),
x AS (SELECT run_id, field_a, field_b, sum((coalesce(seen, 0) - of_a * of_b / n) ** 2 / (of_a * of_b / n)) AS x
      FROM t JOIN ra USING (run_id, field_a, field_b) JOIN rb USING (run_id, field_a, field_b)
      LEFT JOIN o USING (run_id, field_a, field_b, a, b) GROUP BY ALL)
SELECT run_id, field_a, field_b, n, n_a, n_b,
       CASE WHEN least(n_a, n_b) > 1 THEN round(sqrt(x / (n * (least(n_a, n_b) - 1))), 6) END AS cramers_v
FROM t JOIN x USING (run_id, field_a, field_b)
"""
