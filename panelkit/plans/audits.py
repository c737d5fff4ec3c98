"""Data-quality audits of the feeds and the joins between them.

Each audit is a small aggregate or an anti-join over the same plans the
dataset uses, so what they report is exactly what the dataset saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.collapse import group_share, group_size
from panelkit.operators.profiling import null_counts, value_counts
from panelkit.operators.versions import COMBINED_TEAM, current_rows, current_stints
from panelkit.plans.dataset import salary_keys
from panelkit.plans.stats import FIRST_SEASON, LAST_SEASON
from panelkit.sources.schemas import BASIC_COUNT_COLUMNS

TOTAL_CHECK_COLUMNS = ["games_played", "games_started", "minutes_played", *BASIC_COUNT_COLUMNS]


def joined_rows_per_season(paid: DataFrame) -> DataFrame:
    """Rows of the statistics-to-salary join per season, largest first."""
    return value_counts(paid, "year", "n", "rank").select("year", "n", F.col("rank").cast("int"))


def season_stats_null_counts(stats: DataFrame) -> DataFrame:
    return null_counts(stats)


def cap_lookup_misses(paid: DataFrame) -> DataFrame:
    """Joined rows per season whose season has no cap."""
    return paid.where(F.col("cap").isNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))


def unmatched_salary_rows(salaries: DataFrame, stats: DataFrame,
                          first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Salary rows of the statistics seasons whose (key, year) matches no
    statistics row. An anti-join: one shuffle of each side on (key, year)."""
    pay = salary_keys(salaries.where(F.col("year").between(first, last)))
    keys = stats.select(normalize_name("name").alias("key"), "year")
    return pay.join(keys, ["key", "year"], "left_anti").select("year", "page_no", "row_no", "name", "key", "salary")


def unpaid_player_seasons(stats: DataFrame, salaries: DataFrame) -> DataFrame:
    """Statistics rows whose (key, year) matches no salary row."""
    s = stats.select("name", "year", normalize_name("name").alias("key"), "minutes_played")
    keys = salary_keys(salaries).select("key", "year")
    return s.join(keys, ["key", "year"], "left_anti").select("name", "year", "key", "minutes_played")


def duplicate_salary_keys(salaries: DataFrame) -> DataFrame:
    """(key, year) pairs listed more than once: each multiplies the join."""
    pay = salary_keys(salaries)
    return (
        pay.groupBy("key", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("name").alias("n_names"))
        .where(F.col("n") >= 2)
    )


def namesake_audit(basic_stints: DataFrame) -> DataFrame:
    """(key, year) pairs shared by several players (distinct slugs)."""
    cur = current_stints(basic_stints).withColumn("key", normalize_name("name"))
    return (
        cur.groupBy("key", "year")
        .agg(F.count_distinct("slug").alias("n_slugs"), F.count_distinct("name").alias("n_names"))
        .where(F.col("n_slugs") >= 2)
    )


def combined_totals_mismatch(basic_stints: DataFrame, cols=TOTAL_CHECK_COLUMNS) -> DataFrame:
    """Each current combined-totals row against the sum of the same player's
    current team stints, per column; rows where they differ or either is null."""
    cur = current_rows(basic_stints)
    tot = cur.where(F.col("team") == COMBINED_TEAM).select("slug", "year", *cols)
    teams = cur.where(F.col("team") != COMBINED_TEAM).groupBy("slug", "year").agg(
        *[F.sum(c).alias(f"_s_{c}") for c in cols]
    )
    both = tot.join(teams, ["slug", "year"], "left")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("tot_value"), F.col(f"_s_{c}").alias("team_sum"))
        for c in cols
    ])
    long = both.select("slug", "year", F.explode(pairs).alias("_p")).select("slug", "year", "_p.*")
    return long.where(~F.col("tot_value").eqNullSafe(F.col("team_sum")) | F.col("tot_value").isNull()
                      | F.col("team_sum").isNull())


def stint_version_changes(basic_stints: DataFrame) -> DataFrame:
    """Stints delivered in two or more versions, with first and last load and
    whether the minutes changed between versions."""
    versions = basic_stints.select("slug", "year", "team", "loaded_at", "minutes_played").dropDuplicates(
        ["slug", "year", "team", "loaded_at"]
    )
    return (
        versions.groupBy("slug", "year", "team")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            (F.min("minutes_played") != F.max("minutes_played")).alias("minutes_changed"),
        )
        .where(F.col("n_versions") >= 2)
    )


def traded_player_seasons(basic_stints: DataFrame) -> DataFrame:
    """Player-seasons (raw name) made of two or more team stints."""
    return group_size(current_stints(basic_stints), ["name", "year"], min_count=2, alias="n_stints")


def unparsed_salary_amounts(salaries: DataFrame) -> DataFrame:
    return salaries.where(F.col("salary").isNull()).select("year", "page_no", "row_no", "name", "salary_raw")


def ragged_salary_rows(rows: DataFrame) -> DataFrame:
    """Listing rows (header rows dropped) whose cell count differs from the header's."""
    kept = rows.where(~F.col("rk").eqNullSafe("RK"))
    return kept.where(F.col("n_cells") != F.col("n_header")).select("year", "page_no", "row_no", "n_cells", "n_header")


def stint_minute_shares(advanced_stints: DataFrame) -> DataFrame:
    """Each current stint's minutes, its (raw name, year) total and its share."""
    
    cur = current_stints(advanced_stints).select("slug", "name", "year", "team", "minutes_played")
    out = group_share(cur, ["name", "year"], "minutes_played", "minutes_played_total", "proportion")
    return out.select("slug", "name", "year", "team", "minutes_played", "minutes_played_total", "proportion")


def name_keys(*names: DataFrame) -> DataFrame:
    """Every distinct spelling of a name across the inputs (one ``name`` column
    each) with its join key."""
    from functools import reduce

    allnames = reduce(lambda a, b: a.union(b), [n.select("name") for n in names])
    return allnames.where(F.col("name").isNotNull()).distinct().select("name", normalize_name("name").alias("name_key"))


# --- integrity rules for delivered box-score stints ---------------------------

MADE_ATTEMPTED = [
    ("made_field_goals", "attempted_field_goals"),
    ("made_three_point_field_goals", "attempted_three_point_field_goals"),
    ("made_free_throws", "attempted_free_throws"),
]
NON_NEGATIVE = ["games_played", "games_started", "minutes_played", *BASIC_COUNT_COLUMNS]


def _any(conds):
    out = None
    for c in conds:
        out = c if out is None else out | c
    return out


def stint_rule_checks(df: DataFrame) -> DataFrame:
    """``df`` with ``_broken``: the names of the rules each row breaks. A null in
    a compared column does not break that comparison."""
    rules = [
        ("null_name", F.col("name").isNull()),
        ("null_age", F.col("age").isNull()),
        ("made_gt_attempted", _any([F.col(m) > F.col(a) for m, a in MADE_ATTEMPTED])),
        ("started_gt_played", F.col("games_started") > F.col("games_played")),
        ("negative", _any([F.col(c) < 0 for c in NON_NEGATIVE])),
    ]
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.withColumn("_broken", F.filter(broken, lambda r: r.isNotNull()))


def validate_stints(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passed, broken)``: rows breaking no rule, unchanged, and each distinct
    broken row, whole, once per ``rule`` that it breaks."""
    checked = stint_rule_checks(df)
    passed = checked.where(F.size("_broken") == 0).drop("_broken")
    broken = checked.where(F.size("_broken") > 0).withColumn("rule", F.explode("_broken")).drop("_broken").distinct()
    return passed, broken


# --- reference SQL (DuckDB) ---------------------------------------------------

def _audit_sql():
    from panelkit.plans.dataset import PAID_PLAYER_SEASONS_SQL, name_key_sql
    from panelkit.plans.salaries import SALARY_TABLE_SQL
    from panelkit.plans.stats import SEASON_STATS_SQL, _current_sql

    cur_basic = _current_sql("basic_stints", 0, 9999)
    out = {}
    out["joined_rows_per_season"] = f"""SELECT year, n, CAST(row_number() OVER (ORDER BY n DESC, year) AS INTEGER) AS rank
FROM (SELECT year, count(*) AS n FROM ({PAID_PLAYER_SEASONS_SQL}) WHERE year IS NOT NULL GROUP BY year)"""
    out["cap_lookup_misses"] = f"SELECT year, count(*) AS n FROM ({PAID_PLAYER_SEASONS_SQL}) WHERE cap IS NULL GROUP BY year"
    pay = f"SELECT *, {name_key_sql('name')} AS key FROM ({SALARY_TABLE_SQL}) WHERE name IS NOT NULL"
    stats_keys = f"SELECT DISTINCT {name_key_sql('name')} AS key, year FROM ({SEASON_STATS_SQL})"
    out["unmatched_salary_rows"] = f"""SELECT p.year, p.page_no, p.row_no, p.name, p.key, p.salary FROM ({pay}) p
WHERE p.year BETWEEN {FIRST_SEASON} AND {LAST_SEASON}
  AND NOT EXISTS (SELECT 1 FROM ({stats_keys}) s WHERE s.key = p.key AND s.year = p.year)"""
    out["unpaid_player_seasons"] = f"""SELECT s.name, s.year, {name_key_sql('s.name')} AS key, s.minutes_played
FROM ({SEASON_STATS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({pay}) p WHERE p.key = {name_key_sql('s.name')} AND p.year = s.year)"""
    out["duplicate_salary_keys"] = f"""SELECT key, year, count(*) AS n, count(DISTINCT name) AS n_names
FROM ({pay}) GROUP BY key, year HAVING count(*) >= 2"""
    out["namesake_audit"] = f"""SELECT {name_key_sql('name')} AS key, year, count(DISTINCT slug) AS n_slugs,
  count(DISTINCT name) AS n_names FROM ({cur_basic}) GROUP BY 1, year HAVING count(DISTINCT slug) >= 2"""
    latest = """SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY slug, year, team
  ORDER BY loaded_at DESC) AS _rn FROM basic_stints) WHERE _rn = 1"""
    cols = TOTAL_CHECK_COLUMNS
    sums = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in cols)
    pairs = ", ".join(f"('{c}', t.{c}, s.{c})" for c in cols)
    out["combined_totals_mismatch"] = f"""WITH cur AS ({latest}),
t AS (SELECT * FROM cur WHERE team = 'TOT'),
s AS (SELECT slug, year, {sums} FROM cur WHERE team <> 'TOT' GROUP BY slug, year),
long AS (
  SELECT t.slug, t.year, v.column_name, v.tot_value, v.team_sum
  FROM t LEFT JOIN s ON t.slug = s.slug AND t.year = s.year,
  LATERAL (VALUES {pairs}) v(column_name, tot_value, team_sum)
)
SELECT * FROM long WHERE tot_value IS DISTINCT FROM team_sum OR tot_value IS NULL OR team_sum IS NULL"""
    out["stint_version_changes"] = """WITH v AS (
  SELECT DISTINCT ON (slug, year, team, loaded_at) slug, year, team, loaded_at, minutes_played FROM basic_stints
)
SELECT slug, year, team, count(*) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  min(minutes_played) <> max(minutes_played) AS minutes_changed
FROM v GROUP BY slug, year, team HAVING count(*) >= 2"""
    made = " OR ".join(f"{m} > {a}" for m, a in MADE_ATTEMPTED)
    neg = " OR ".join(f"{c} < 0" for c in NON_NEGATIVE)
    out["validate_basic_stints"] = f"""SELECT DISTINCT slug, year, team, loaded_at, rule FROM (
  SELECT slug, year, team, loaded_at, 'null_name' AS rule FROM basic_stints WHERE name IS NULL
  UNION ALL SELECT slug, year, team, loaded_at, 'null_age' FROM basic_stints WHERE age IS NULL
  UNION ALL SELECT slug, year, team, loaded_at, 'made_gt_attempted' FROM basic_stints WHERE {made}
  UNION ALL SELECT slug, year, team, loaded_at, 'started_gt_played' FROM basic_stints WHERE games_started > games_played
  UNION ALL SELECT slug, year, team, loaded_at, 'negative' FROM basic_stints WHERE {neg}
)"""
    out["name_keys"] = f"""SELECT name, {name_key_sql('name')} AS name_key FROM (
  SELECT name FROM basic_stints UNION SELECT name FROM advanced_stints UNION SELECT name FROM ({SALARY_TABLE_SQL})
) WHERE name IS NOT NULL"""
    return out


AUDIT_SQL = _audit_sql()
JOINED_ROWS_PER_SEASON_SQL = AUDIT_SQL["joined_rows_per_season"]
CAP_LOOKUP_MISSES_SQL = AUDIT_SQL["cap_lookup_misses"]
UNMATCHED_SALARY_ROWS_SQL = AUDIT_SQL["unmatched_salary_rows"]
UNPAID_PLAYER_SEASONS_SQL = AUDIT_SQL["unpaid_player_seasons"]
DUPLICATE_SALARY_KEYS_SQL = AUDIT_SQL["duplicate_salary_keys"]
NAMESAKE_AUDIT_SQL = AUDIT_SQL["namesake_audit"]
COMBINED_TOTALS_MISMATCH_SQL = AUDIT_SQL["combined_totals_mismatch"]
STINT_VERSION_CHANGES_SQL = AUDIT_SQL["stint_version_changes"]
VALIDATE_BASIC_STINTS_SQL = AUDIT_SQL["validate_basic_stints"]
NAME_KEYS_SQL = AUDIT_SQL["name_keys"]
CURRENT_BASIC_STINTS_SQL = """SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY slug, year, team
  ORDER BY loaded_at DESC) AS _rn FROM basic_stints) WHERE _rn = 1"""
