"""Season statistics: stints collapsed to one row per player-season, both feeds joined.

Grouping is on the raw name exactly as stored, as in the original pipeline:
namesakes merge and two spellings of one player stay apart. The key columns
are parameters, so a caller with a stable player code can group on that
instead (:func:`season_stats` with ``key="slug"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.collapse import (
    group_mean,
    group_sum,
    per_unit_rates,
    weight_concentration,
    weight_total,
    weighted_means,
)
from panelkit.operators.combine import join_with_suffixes
from panelkit.operators.shaping import drop_columns, select_numeric
from panelkit.operators.versions import current_stints
from panelkit.sources.schemas import ADVANCED_MEASURE_COLUMNS, BASIC_COUNT_COLUMNS

FIRST_SEASON, LAST_SEASON = 2011, 2020
# Per-stint means carried over by the box-score collapse instead of rates.
BASIC_MEAN_COLUMNS = ["age", "minutes_played", "games_played", "games_started"]


def collapse_advanced(stints: DataFrame, key: str = "name", weight: str = "minutes_played") -> DataFrame:
    """One row per (key, year) of the advanced feed.

    Each measure is minutes-weighted; ``minutes_played_total`` is the summed
    minutes, ``proportion`` the sum of squared minute shares and ``age`` the
    plain mean. ``games_played`` and the minutes themselves are not output.
    Measures are every numeric column other than the keys, age, games and
    minutes, so extra numeric columns of the feed are collapsed too."""
    keys = [key, "year"]
    measures = select_numeric(drop_columns(stints, keys),
                              exclude=["age", "games_played", weight])
    return stints.groupBy(*keys).agg(
        *group_mean(["age"]),
        weight_total(weight, f"{weight}_total"),
        weight_concentration(weight, "proportion"),
        *weighted_means(measures, weight),
    )


def collapse_basic(
    stints: DataFrame, key: str = "name", exposure: str = "minutes_played", carry: str = "mean"
) -> DataFrame:
    """One row per (key, year) of the box-score feed.

    Count columns become per-48-minute rates of summed counts over summed
    minutes (null for zero minutes). ``age``, minutes, games and starts are
    carried as per-stint means (``carry="mean"``), or as sums with ``carry="sum"``
    (0 when all are null), the variant an earlier draft used."""
    keys = [key, "year"]
    counts = select_numeric(drop_columns(stints, keys),
                            exclude=BASIC_MEAN_COLUMNS)
    carried = group_mean(BASIC_MEAN_COLUMNS) if carry == "mean" else group_sum(BASIC_MEAN_COLUMNS)
    return stints.groupBy(*keys).agg(*per_unit_rates(counts, exposure), *carried)


def season_stats(
    advanced_stints: DataFrame,
    basic_stints: DataFrame,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
    key: str = "name",
) -> DataFrame:
    """Both collapsed feeds joined on (key, year) within ``[first, last]``.

    Clashing columns get ``_x`` (advanced) and ``_y`` (basic); in practice only
    ``age``. Both sides are aggregates hash-partitioned on (key, year), so the
    join reuses that partitioning and adds no shuffle. The season filter is
    applied to the stints and reaches the Parquet scans."""
    in_range = F.col("year").between(first, last)
    adv = collapse_advanced(current_stints(advanced_stints.where(in_range), require_name=key == "name"), key)
    bas = collapse_basic(current_stints(basic_stints.where(in_range), require_name=key == "name"), key)
    return join_with_suffixes(adv, bas, [key, "year"])


def feed_join_losses(advanced_stints: DataFrame, basic_stints: DataFrame,
                     first: int = FIRST_SEASON, last: int = LAST_SEASON) -> DataFrame:
    """Player-seasons present in only one collapsed feed, with the feed that has
    them. A full outer join of the two key sets keeps this one shuffle each."""
    in_range = F.col("year").between(first, last)
    adv = current_stints(advanced_stints.where(in_range)).select("name", "year").distinct()
    bas = current_stints(basic_stints.where(in_range)).select("name", "year").distinct()
    a = adv.withColumn("_a", F.lit(True))
    b = bas.withColumn("_b", F.lit(True))
    both = a.join(b, ["name", "year"], "full")
    return both.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "name", "year", F.when(F.col("_a"), F.lit("advanced")).otherwise(F.lit("basic")).alias("side")
    )


# --- reference SQL (DuckDB, over views named after the landed tables) -------

def _current_sql(table: str, first: int, last: int, require_name: bool = True) -> str:
    name_test = "AND name IS NOT NULL" if require_name else ""
    return f"""SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY slug, year, team ORDER BY loaded_at DESC) AS _rn
  FROM {table} WHERE team <> 'TOT' AND year BETWEEN {first} AND {last}
) WHERE _rn = 1 {name_test}"""


def _season_stats_sql(key: str, first: int = FIRST_SEASON, last: int = LAST_SEASON) -> str:
    w = "minutes_played"
    need = key == "name"
    adv_measures = ",\n    ".join(
        f"coalesce(sum({c} * {w}) / nullif(sum({w}), 0), 0.0) AS {c}" for c in ADVANCED_MEASURE_COLUMNS
    )
    rates = ",\n    ".join(
        f"(CAST(sum({c}) AS DOUBLE) / nullif(CAST(sum({w}) AS DOUBLE), 0)) * 48 AS {c}" for c in BASIC_COUNT_COLUMNS
    )
    return f"""WITH adv_cur AS ({_current_sql('advanced_stints', first, last, need)}),
bas_cur AS ({_current_sql('basic_stints', first, last, need)}),
adv AS (
  SELECT {key}, year, avg(age) AS age_x,
    CAST(sum({w}) AS DOUBLE) AS minutes_played_total,
    coalesce(CAST(sum({w} * {w}) AS DOUBLE) / nullif(CAST(sum({w}) AS DOUBLE) * CAST(sum({w}) AS DOUBLE), 0), 0.0) AS proportion,
    {adv_measures}
  FROM adv_cur GROUP BY {key}, year
),
bas AS (
  SELECT {key}, year,
    {rates},
    avg(age) AS age_y, avg(minutes_played) AS minutes_played,
    avg(games_played) AS games_played, avg(games_started) AS games_started
  FROM bas_cur GROUP BY {key}, year
)
SELECT * FROM adv JOIN bas USING ({key}, year)"""


SEASON_STATS_SQL = _season_stats_sql("name")
SEASON_STATS_BY_SLUG_SQL = _season_stats_sql("slug")


def _collapse_sql(table: str, body: str, first: int | None = None, last: int | None = None) -> str:
    cur = _current_sql(table, first or 0, last or 9999)
    return f"WITH cur AS ({cur}) {body}"


_W = "minutes_played"
COLLAPSE_ADVANCED_SEASONS_SQL = _collapse_sql("advanced_stints", f"""SELECT name, year, avg(age) AS age,
  CAST(sum({_W}) AS DOUBLE) AS minutes_played_total,
  coalesce(CAST(sum({_W} * {_W}) AS DOUBLE) / nullif(CAST(sum({_W}) AS DOUBLE) * CAST(sum({_W}) AS DOUBLE), 0), 0.0) AS proportion,
  {", ".join(f"coalesce(sum({c} * {_W}) / nullif(sum({_W}), 0), 0.0) AS {c}" for c in ADVANCED_MEASURE_COLUMNS)}
FROM cur GROUP BY name, year""")

_RATES_SQL = ", ".join(
    f"(CAST(sum({c}) AS DOUBLE) / nullif(CAST(sum({_W}) AS DOUBLE), 0)) * 48 AS {c}" for c in BASIC_COUNT_COLUMNS
)
COLLAPSE_BASIC_SEASONS_SQL = _collapse_sql("basic_stints", f"""SELECT name, year, {_RATES_SQL},
  avg(age) AS age, avg(minutes_played) AS minutes_played, avg(games_played) AS games_played,
  avg(games_started) AS games_started
FROM cur GROUP BY name, year""")
COLLAPSE_BASIC_TOTALS_SQL = _collapse_sql("basic_stints", f"""SELECT name, year, {_RATES_SQL},
  CAST(coalesce(sum(age), 0) AS BIGINT) AS age, CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played,
  CAST(coalesce(sum(games_played), 0) AS BIGINT) AS games_played,
  CAST(coalesce(sum(games_started), 0) AS BIGINT) AS games_started
FROM cur GROUP BY name, year""")

FEED_JOIN_LOSSES_SQL = f"""WITH a AS (SELECT DISTINCT name, year FROM ({_current_sql('advanced_stints', FIRST_SEASON, LAST_SEASON)})),
b AS (SELECT DISTINCT name, year FROM ({_current_sql('basic_stints', FIRST_SEASON, LAST_SEASON)}))
SELECT name, year, 'advanced' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT name, year, 'basic' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)"""

TRADED_PLAYER_SEASONS_SQL = f"""SELECT name, year, count(*) AS n_stints
FROM ({_current_sql('basic_stints', 0, 9999)}) GROUP BY name, year HAVING count(*) >= 2"""

STINT_MINUTE_SHARES_SQL = f"""WITH cur AS ({_current_sql('advanced_stints', 0, 9999)})
SELECT slug, name, year, team, minutes_played,
  sum(minutes_played) OVER (PARTITION BY name, year) AS minutes_played_total,
  CAST(minutes_played AS DOUBLE) / nullif(CAST(sum(minutes_played) OVER (PARTITION BY name, year) AS DOUBLE), 0) AS proportion
FROM cur"""
