"""Team views of the flagship dataset: how much of the cap each team's
qualifying players take, season by season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.quantiles import exact_quantiles
from panelkit.plans.dataset import SALARY_SHARE_DATASET_SQL

TEAM_SEASON = ["team", "year"]


def team_share_by_season(dataset: DataFrame) -> DataFrame:
    """Per (team, year) of the dataset: ``players``, their summed ``payroll``,
    ``payroll_share`` (payroll over the season's cap, null without a cap) and
    the exact ``median_salary_prop``. Rows without a team form their own
    group. The totals are one partial aggregate; the median comes from the
    skew-safe exact quantile operator, so a team-season of any size is spread
    over many tasks."""
    totals = dataset.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("salary").alias("payroll"),
        F.max("cap").alias("_cap"),
    )
    med = exact_quantiles(dataset, TEAM_SEASON, "salary_prop", [0.5], out_col="median_salary_prop")
    t, m = totals.alias("t"), med.alias("m")
    cond = F.col("t.team").eqNullSafe(F.col("m.team")) & (F.col("t.year") == F.col("m.year"))
    return t.join(m, cond, "left").select(
        F.col("t.team").alias("team"),
        F.col("t.year").alias("year"),
        F.col("t.players").cast("long").alias("players"),
        F.col("t.payroll").cast("long").alias("payroll"),
        F.try_divide(F.col("t.payroll").cast("double"), F.col("t._cap").cast("double")).alias("payroll_share"),
        F.col("m.median_salary_prop").alias("median_salary_prop"),
    )


# DuckDB statement of the same result over views named after the landed tables.
TEAM_SHARE_BY_SEASON_SQL = f"""WITH d AS ({SALARY_SHARE_DATASET_SQL}),
t AS (
  SELECT team, year, count(*) AS players, CAST(sum(salary) AS BIGINT) AS payroll, max(cap) AS cap
  FROM d GROUP BY team, year
),
m AS (
  SELECT team, year, quantile_cont(salary_prop, 0.5) AS median_salary_prop FROM d
  WHERE salary_prop IS NOT NULL AND NOT isnan(salary_prop) GROUP BY team, year
)
SELECT t.team, t.year, CAST(t.players AS BIGINT) AS players, t.payroll,
       CAST(t.payroll AS DOUBLE) / nullif(CAST(t.cap AS DOUBLE), 0) AS payroll_share,
       m.median_salary_prop
FROM t LEFT JOIN m ON t.team IS NOT DISTINCT FROM m.team AND t.year = m.year"""
