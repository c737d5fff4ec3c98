"""Questions about pay: do stars take a growing part of it, are traded players
paid less, and whom does the salary listing name differently from the feeds?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.positions import materialize, row_ordinal
from panelkit.operators.quantiles import group_median
from panelkit.operators.shaping import filter_min_exposure, update_where
from panelkit.operators.versions import current_stints
from panelkit.plans.dataset import MIN_MINUTES, name_key_sql, paid_player_seasons
from panelkit.plans.salaries import CAP_TABLE_SQL, SALARY_TABLE_SQL
from panelkit.plans.stats import SEASON_STATS_SQL, _current_sql

#: One in so many of a team's players is a star, rounded up.
PLAYERS_PER_STAR = 10
#: Name endings that are no surname.
NAME_SUFFIXES = ["", "jr", "sr", "ii", "iii", "iv"]
LISTING_ROW = ["year", "page_no", "row_no"]


def star_pay_by_season(salaries: DataFrame) -> DataFrame:
    """Per season, the teams and the median over them of the part of a team's
    payroll that its best-paid tenth gets. Teams that pay nothing are left out."""
    paid = salaries.where("team is not null and salary is not null").select("team", "year", "salary")
    ranked = row_ordinal(paid, ["team", "year"], [F.col("salary").desc()], "place")
    sizes = paid.groupBy("team", "year").agg(F.count(F.lit(1)).alias("n"))
    star = F.col("place") < F.ceil(F.col("n") / PLAYERS_PER_STAR)
    shares = ranked.join(sizes, ["team", "year"]).groupBy("team", "year").agg(
        F.sum(F.when(star, F.col("salary"))).alias("stars"), F.sum("salary").alias("payroll"))
    shares = materialize(shares.where("payroll <> 0").select("year", (F.col("stars") / F.col("payroll")).alias("share")))
    teams = shares.groupBy("year").agg(F.count(F.lit(1)).alias("n_teams"))
    return teams.join(group_median(shares, ["year"], "share", "median_star_share"), "year")


def traded_player_share_gap(stats: DataFrame, basic_stints: DataFrame, salaries: DataFrame, caps: DataFrame) -> DataFrame:
    """Per season, the median share of the cap of players with stints at several
    teams and of the others. Namesakes with a team each are no trade."""
    traded = current_stints(basic_stints).groupBy("slug", "name", "year").agg(
        F.min("team").alias("one"), F.max("team").alias("other")).where("one <> other")
    traded = traded.select("name", "year", F.lit(True).alias("traded")).distinct()
    paid = paid_player_seasons(stats.join(traded, ["name", "year"], "left"), salaries, caps)
    paid = filter_min_exposure(paid, threshold=MIN_MINUTES).where("salary_prop is not null")
    share = F.col("salary_prop")
    shares = materialize(paid.select(
        "year", F.when(F.col("traded"), share).alias("traded"), F.when(F.col("traded").isNull(), share).alias("single")))
    out = shares.groupBy("year").agg(F.count("traded").alias("n_traded"), F.count("single").alias("n_single"))
    for kind in ("traded", "single"):
        out = out.join(group_median(shares, ["year"], kind, f"median_share_{kind}"), "year", "left")
    return out.withColumn("share_gap", F.col("median_share_traded") - F.col("median_share_single"))


def _surname(key: str) -> Column:
    parts = F.filter(F.split(key, "_"), lambda part: ~part.isin(NAME_SUFFIXES))
    return F.get(parts, F.size(parts) - 1)


def name_corrections(salaries: DataFrame, feed_names: DataFrame) -> DataFrame:
    """(name_key, correct_key) for listed players whom the feeds know by another
    first name.

    A key that no feed has is matched with a feed key that is never listed: same
    surname, and statistics in every season of the listing, two at least. Only
    matches that are the one choice for both sides count. The join is between
    distinct unmatched names of one surname in one season, not between their rows."""
    def seasons(rows: DataFrame, key: str) -> DataFrame:
        return rows.where("name is not null").groupBy(normalize_name("name").alias(key)).agg(
            F.collect_set("year").alias(f"{key}_years"))

    listed, known = materialize(seasons(salaries, "name_key")), materialize(seasons(feed_names, "correct_key"))
    same = F.col("name_key") == F.col("correct_key")
    lost = listed.join(known, same, "left_anti").where(F.size("name_key_years") >= 2)
    free = known.join(listed, same, "left_anti")
    fits = materialize(
        lost.select("*", _surname("name_key").alias("surname"), F.array_min("name_key_years").alias("season"))
        .join(free.select("*", _surname("correct_key").alias("surname"), F.explode("correct_key_years").alias("season")), ["surname", "season"])
        .where(F.size(F.array_except("name_key_years", "correct_key_years")) == 0).select("name_key", "correct_key"))
    once = [fits.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where("n = 1") for side in ("name_key", "correct_key")]
    return fits.join(once[0], "name_key", "left_semi").join(once[1], "correct_key", "left_semi").select("name_key", "correct_key")


def correct_salary_names(salaries: DataFrame, feed_names: DataFrame) -> DataFrame:
    """The salary listing with the key that finds each player's statistics, and
    whether :func:`name_corrections` had to replace the listed name's own."""
    keyed = salaries.select(*LISTING_ROW, "name", normalize_name("name").alias("name_key"), "salary")
    out = keyed.join(name_corrections(salaries, feed_names), "name_key", "left")
    out = out.withColumn("corrected", F.col("correct_key").isNotNull())
    return update_where(out, F.col("corrected"), "name_key", F.col("correct_key")).select(
        *LISTING_ROW, "name", "name_key", "salary", "corrected")


def apply_name_fix(salaries: DataFrame, fixes: DataFrame) -> DataFrame:
    """The salary table with the names that ``fixes`` (season, page, row and
    ``fixed_name``, one row each) gives for some of its rows."""
    fixed = salaries.join(fixes.select(*LISTING_ROW, "fixed_name"), LISTING_ROW, "left")
    return update_where(fixed, F.col("fixed_name").isNotNull(), "name", F.col("fixed_name")).select(*salaries.columns)


# --- the same results as DuckDB SQL over the landed tables ---------------------

STAR_PAY_BY_SEASON_SQL = f"""WITH ranked AS (
  SELECT team, year, salary, row_number() OVER (PARTITION BY team, year ORDER BY salary DESC) AS place,
    count(*) OVER (PARTITION BY team, year) AS n
  FROM ({SALARY_TABLE_SQL}) WHERE team IS NOT NULL AND salary IS NOT NULL
),
shares AS (
  SELECT team, year, CAST(sum(salary) FILTER (WHERE place <= (n + 9) // 10) AS DOUBLE) / CAST(sum(salary) AS DOUBLE) AS share
  FROM ranked GROUP BY team, year HAVING sum(salary) <> 0
)
SELECT year, count(*) AS n_teams, median(share) AS median_star_share FROM shares GROUP BY year"""

TRADED_PLAYER_SHARE_GAP_SQL = f"""WITH stats AS ({SEASON_STATS_SQL}),
pay AS (SELECT {name_key_sql('name')} AS key, year, salary FROM ({SALARY_TABLE_SQL}) WHERE name IS NOT NULL),
caps AS ({CAP_TABLE_SQL}),
trades AS (
  SELECT DISTINCT name, year FROM (
    SELECT slug, name, year FROM ({_current_sql('basic_stints', 0, 9999)}) GROUP BY slug, name, year
    HAVING count(DISTINCT team) >= 2)
),
shares AS (
  SELECT s.year, t.name IS NOT NULL AS traded, CAST(p.salary AS DOUBLE) / nullif(CAST(c.cap AS DOUBLE), 0) AS share
  FROM stats s JOIN pay p ON {name_key_sql('s.name')} = p.key AND s.year = p.year
  LEFT JOIN caps c ON s.year = c.year LEFT JOIN trades t ON s.name = t.name AND s.year = t.year
  WHERE s.minutes_played > {MIN_MINUTES}
)
SELECT year, count(*) FILTER (WHERE traded) AS n_traded, count(*) FILTER (WHERE NOT traded) AS n_single,
  median(share) FILTER (WHERE traded) AS median_share_traded, median(share) FILTER (WHERE NOT traded) AS median_share_single,
  median(share) FILTER (WHERE traded) - median(share) FILTER (WHERE NOT traded) AS share_gap
FROM shares WHERE share IS NOT NULL GROUP BY year"""

_SURNAME_SQL = "list_filter(string_split({0}, '_'), lambda x: x NOT IN ('', 'jr', 'sr', 'ii', 'iii', 'iv'))[-1]"
CORRECT_SALARY_NAMES_SQL = f"""WITH pay AS (
  SELECT year, page_no, row_no, name, {name_key_sql('name')} AS key, salary FROM ({SALARY_TABLE_SQL})
),
feed AS (
  SELECT DISTINCT {name_key_sql('name')} AS key, year
  FROM (SELECT name, year FROM basic_stints UNION SELECT name, year FROM advanced_stints) WHERE name IS NOT NULL
),
lost AS (
  SELECT key, count(DISTINCT year) AS n FROM pay
  WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM feed) GROUP BY key HAVING count(DISTINCT year) >= 2
),
fits AS (
  SELECT l.key AS old, f.key AS new FROM lost l JOIN (SELECT DISTINCT key, year FROM pay) p ON p.key = l.key
  JOIN feed f ON f.year = p.year AND {_SURNAME_SQL.format('f.key')} = {_SURNAME_SQL.format('l.key')}
  WHERE f.key NOT IN (SELECT key FROM pay WHERE key IS NOT NULL)
  GROUP BY l.key, f.key, l.n HAVING count(*) = l.n
),
sure AS (
  SELECT old, new FROM (SELECT *, count(*) OVER (PARTITION BY old) AS a, count(*) OVER (PARTITION BY new) AS b FROM fits)
  WHERE a = 1 AND b = 1
)
SELECT p.year, p.page_no, p.row_no, p.name, coalesce(s.new, p.key) AS name_key, p.salary, s.new IS NOT NULL AS corrected
FROM pay p LEFT JOIN sure s ON p.key = s.old"""
