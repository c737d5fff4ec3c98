"""Which player a line of the salary listing belongs to.

Names alone lose pay in two ways: namesakes share it, and a misspelt name finds
nobody. Positions tell namesakes apart, and names that are one character off are
found through the forms that they have in common when one character is left out,
so that no name is compared with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import normalize_name
from panelkit.operators.positions import materialize
from panelkit.plans.dataset import name_key_sql
from panelkit.plans.salaries import SALARY_TABLE_SQL
from panelkit.plans.stats import _current_sql

#: Listed positions and the players' positions that they may mean.
POSITIONS = {"PG": ["PG"], "SG": ["SG"], "SF": ["SF"], "PF": ["PF"], "C": ["C"],
             "G": ["PG", "SG"], "F": ["SF", "PF", "C"]}
NAME = ["year", "name_key"]


def _short_forms(key: str) -> Column:
    """A name and all that is left of it without one of its characters. Two names
    have one of these in common if a single insertion, deletion or replacement
    turns one into the other."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(
        F.substring(F.col(key), F.lit(1), i - 1), F.substring(F.col(key), i + 1, F.length(key))))
    return F.array_distinct(F.array_append(F.when(F.length(key) > 0, shorter).otherwise(F.array().cast("array<string>")), F.col(key)))


def near_names(left: DataFrame, right: DataFrame, by: str) -> DataFrame:
    """Pairs of keys that are one character apart, within equal values of ``by``:
    ``by``, left_key and right_key. Each side has ``by`` and name_key."""
    a, b = (df.select(by, F.col("name_key").alias(key)).distinct().withColumn("form", F.explode(_short_forms(key)))
            for df, key in ((left, "left_key"), (right, "right_key")))
    met = a.join(b, [by, "form"]).select(by, "left_key", "right_key").distinct()
    return met.where(F.levenshtein("left_key", "right_key") == 1)


def players_by_name(stints: DataFrame) -> DataFrame:
    """Each player-season under every name key that its current stints have:
    slug, year, name_key and all its positions."""
    named = stints.select("slug", "year", normalize_name("name").alias("name_key"), "positions")
    positions = named.groupBy("slug", "year").agg(
        F.array_distinct(F.flatten(F.collect_set("positions"))).alias("positions"))
    return named.select("slug", *NAME).distinct().join(positions, ["slug", "year"])


def _candidates(players: DataFrame, prefix: str) -> DataFrame:
    """One row per season and name, however many namesakes it has: how many
    there are, how many could be meant by each listed position, and one of them."""
    choices = {"any": F.lit(True)} | {p: F.arrays_overlap("positions", F.lit(own)) for p, own in POSITIONS.items()}
    options = [F.struct(F.count_if(fits).alias("n"), F.max(F.when(fits, F.col("slug"))).alias("slug")) for fits in choices.values()]
    return players.groupBy(*NAME).agg(F.map_from_arrays(F.lit(list(choices)), F.array(*options)).alias(prefix))


def link_salaries(salaries: DataFrame, stints: DataFrame) -> DataFrame:
    """The listing with the player (slug) whom each row belongs to.

    Candidates are the season's players under the listed name (link "exact"), or,
    if there are none, those whose name is one character off and who are not listed
    under any of their own names (link "near"). Of several, those who play in the
    listed position remain. Rows are "ambiguous" if not exactly one remains, and
    "none" without candidates."""
    listed = materialize(salaries.where("name is not null").withColumn("name_key", normalize_name("name")))
    players = materialize(players_by_name(stints))
    names = listed.select(*NAME).distinct()
    unlisted = players.join(players.join(names, NAME, "left_semi").select("slug", "year").distinct(), ["slug", "year"], "left_anti")
    unknown = names.join(players, NAME, "left_anti")
    pairs = near_names(unknown, unlisted, "year")
    reached = pairs.join(unlisted.withColumnRenamed("name_key", "right_key"), ["year", "right_key"]).select(
        "slug", "year", F.col("left_key").alias("name_key"), "positions").distinct()
    out = listed.join(_candidates(players, "exact"), NAME, "left").join(_candidates(reached, "near"), NAME, "left")
    comma = F.locate(",", "name_raw") > 0
    position = F.when(comma, F.trim(F.substring_index("name_raw", ",", -1)))
    found = F.coalesce("exact", "near")
    one = F.when(found["any"]["n"] == 1, found["any"]).otherwise(F.try_element_at(found, position))
    slug = F.when(one["n"] == 1, one["slug"])
    link = (F.when(found.isNull(), "none").when(slug.isNull(), "ambiguous")
            .when(F.col("exact").isNotNull(), "exact").otherwise("near"))
    return out.select("year", "page_no", "row_no", "name", "salary", slug.alias("slug"), link.alias("link"))


# --- the same result as DuckDB SQL over the landed tables -----------------------

_FITS = " OR ".join(f"(l.position = '{p}' AND list_has_any(c.positions, {own}))" for p, own in POSITIONS.items())
LINK_SALARIES_SQL = f"""WITH listed AS (
  SELECT year, page_no, row_no, name, salary, {name_key_sql('name')} AS key,
    CASE WHEN contains(name_raw, ',') THEN trim(string_split(name_raw, ',')[-1]) END AS position
  FROM ({SALARY_TABLE_SQL}) WHERE name IS NOT NULL
),
stints AS (SELECT slug, year, {name_key_sql('name')} AS key, positions FROM ({_current_sql('basic_stints', 0, 9999)})),
players AS (
  SELECT slug, year, list(DISTINCT key) AS keys, flatten(list(positions)) AS positions FROM stints GROUP BY slug, year
),
unlisted AS (
  SELECT * FROM players p WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.year = p.year AND list_contains(p.keys, l.key))
),
exact AS (SELECT l.year, l.key, p.slug, p.positions FROM (SELECT DISTINCT year, key FROM listed) l
  JOIN players p ON l.year = p.year AND list_contains(p.keys, l.key)),
near AS (
  SELECT DISTINCT l.year, l.key, p.slug, p.positions FROM (SELECT DISTINCT year, key FROM listed) l
  JOIN (SELECT *, unnest(keys) AS own FROM unlisted) p ON l.year = p.year
    AND abs(length(l.key) - length(p.own)) <= 1 AND levenshtein(l.key, p.own) = 1
  WHERE NOT EXISTS (SELECT 1 FROM exact e WHERE e.year = l.year AND e.key = l.key)
),
candidates AS (SELECT *, 'exact' AS link FROM exact UNION ALL SELECT *, 'near' FROM near),
counted AS (
  SELECT l.year, l.page_no, l.row_no, count(c.slug) AS n, max(c.slug) AS slug, max(c.link) AS link,
    count(*) FILTER (WHERE {_FITS}) AS fit, max(c.slug) FILTER (WHERE {_FITS}) AS fit_slug
  FROM listed l LEFT JOIN candidates c ON c.year = l.year AND c.key = l.key GROUP BY ALL
)
SELECT l.year, l.page_no, l.row_no, l.name, l.salary,
  CASE WHEN n = 1 THEN c.slug WHEN fit = 1 THEN fit_slug END AS slug,
  CASE WHEN n = 0 THEN 'none' WHEN n = 1 OR fit = 1 THEN link ELSE 'ambiguous' END AS link
FROM listed l JOIN counted c USING (year, page_no, row_no)"""
