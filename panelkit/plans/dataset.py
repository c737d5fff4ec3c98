"""The flagship table: player-season statistics with salary as a share of the cap.

Plan shape (one lazy plan, no loop over seasons)::

    advanced stints -> current versions -> aggregate(name, year) -+
                                                                  +- join(name, year)
    basic stints ----> current versions -> aggregate(name, year) -+        |
                                                                     normalise name
    salary pages -> latest good fetch -> extract rows -> parse -> normalise name
                                                                           |
                                                       inner join(key, year) (shuffle)
                                                                           |
    cap history -> parse -> append later seasons -> one row per year -> broadcast left join
                                                                           |
                                                      salary_prop -> minutes filter
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.combine import join_on_normalized_key, lookup_join
from panelkit.operators.shaping import filter_min_exposure, holdout_split, share_of_cap
from panelkit.sources.schemas import ADVANCED_MEASURE_COLUMNS, BASIC_COUNT_COLUMNS

MIN_MINUTES = 500
HOLDOUT_SEASON = 2020

DATASET_COLUMNS = (
    ["name", "year"]
    + ADVANCED_MEASURE_COLUMNS
    + ["minutes_played_total"]
    + BASIC_COUNT_COLUMNS
    + ["age", "minutes_played", "games_played", "games_started", "team", "salary", "cap", "salary_prop"]
)
# Numeric columns of the dataset in column order: the correlation matrix's axes.
NUMERIC_COLUMNS = [c for c in DATASET_COLUMNS if c not in ("name", "team")]


def salary_keys(salaries: DataFrame) -> DataFrame:
    """Salary rows with a name, keyed by the normalised name."""
    return salaries.where(F.col("name").isNotNull()).withColumn("key", normalize_name("name"))


def paid_player_seasons(stats: DataFrame, salaries: DataFrame, caps: DataFrame) -> DataFrame:
    """Statistics joined to salaries on (normalised name, year), with the cap and
    ``salary_prop``, before any minutes filter.

    Every matching pair is one row: a key listed twice multiplies rows. The
    join shuffles both sides on (key, year); the key is rewritten after the
    collapse, so the aggregate's partitioning cannot be reused. A very hot key
    is split by AQE's skew-join handling. The cap table has one row per
    season, so it is broadcast."""
    pay = salaries.where(F.col("name").isNotNull()).select("name", "year", "team", "salary")
    joined = join_on_normalized_key(stats, pay).drop("name").withColumnRenamed("key", "name")
    joined = lookup_join(joined, F.broadcast(caps), "year", "cap")
    return joined.withColumn("salary_prop", share_of_cap("salary", "cap")).withColumnRenamed("age_y", "age")


def salary_share_dataset(
    stats: DataFrame,
    salaries: DataFrame,
    caps: DataFrame,
    min_minutes: float = MIN_MINUTES,
    exposure: str = "minutes_played",
) -> DataFrame:
    """The analysis table: :func:`paid_player_seasons` above ``min_minutes``.

    By default the threshold tests the box-score feed's mean minutes per stint
    (so two 400-minute stints fall out); ``exposure="minutes_played_total"``
    tests the season total instead. The filter sits on statistics columns, so
    Catalyst applies it before the salary join."""
    paid = paid_player_seasons(stats, salaries, caps)
    return filter_min_exposure(paid, exposure, min_minutes).select(*DATASET_COLUMNS)


def training_split(dataset: DataFrame, holdout: int = HOLDOUT_SEASON) -> tuple[DataFrame, DataFrame]:
    """``(training, holdout)`` by season."""
    return holdout_split(dataset, "year", holdout)


# --- reference SQL (DuckDB) ---------------------------------------------------

def name_key_sql(expr: str) -> str:
    """The join key in DuckDB: ``strip_accents`` for decomposable letters, then
    the letters without a decomposition, punctuation, spaces and case."""
    from panelkit.functions.text import LATIN_SPECIAL_FOLDS

    out = f"strip_accents(CAST({expr} AS VARCHAR))"
    for ch, base in LATIN_SPECIAL_FOLDS.items():
        out = f"replace({out}, '{ch}', '{base.replace(chr(39), chr(39) * 2)}')"
    return f"lower(replace(translate({out}, '*.''', ''), ' ', '_'))"


def _paid_sql() -> str:
    from panelkit.plans.salaries import CAP_TABLE_SQL, SALARY_TABLE_SQL
    from panelkit.plans.stats import SEASON_STATS_SQL

    return f"""WITH stats AS ({SEASON_STATS_SQL}),
pay AS (SELECT {name_key_sql('name')} AS key, year, team, salary FROM ({SALARY_TABLE_SQL}) WHERE name IS NOT NULL),
caps AS ({CAP_TABLE_SQL}),
s AS (SELECT * REPLACE ({name_key_sql('name')} AS name) FROM stats)
SELECT s.* RENAME (age_y AS age), pay.team, pay.salary, caps.cap,
  CAST(pay.salary AS DOUBLE) / nullif(CAST(caps.cap AS DOUBLE), 0) AS salary_prop
FROM s JOIN pay ON s.name = pay.key AND s.year = pay.year
LEFT JOIN caps ON s.year = caps.year"""


PAID_PLAYER_SEASONS_SQL = _paid_sql()
SALARY_SHARE_DATASET_SQL = (
    f"SELECT {', '.join(DATASET_COLUMNS)} FROM ({PAID_PLAYER_SEASONS_SQL}) WHERE minutes_played > {MIN_MINUTES}"
)
SALARY_SHARE_BY_TOTAL_MINUTES_SQL = (
    f"SELECT {', '.join(DATASET_COLUMNS)} FROM ({PAID_PLAYER_SEASONS_SQL}) WHERE minutes_played_total > {MIN_MINUTES}"
)
TRAINING_SPLIT_SQL = f"SELECT * FROM ({SALARY_SHARE_DATASET_SQL}) WHERE year IS DISTINCT FROM {HOLDOUT_SEASON}"
