"""Salary listings from stored page fetches, and the yearly salary cap.

Pages are parsed where they lie: the current fetch of each page is chosen from
the fetch metadata alone, and everything after it is a projection and an
explode, so the parse scales with the number of executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.text import parse_currency, parse_whole_number, season_end_year, strip_after_comma
from panelkit.operators.combine import append_rows
from panelkit.operators.shaping import drop_header_rows
from panelkit.operators.versions import latest_versions, versions_as_of
from panelkit.sources.markup import has_table_row, page_count, table_records

PAGE_KEY = ["year", "page_no"]
GOOD_STATUS = 200
# Header texts of the listing table and the columns they become.
SALARY_COLUMNS = {"RK": "rk", "NAME": "name_raw", "TEAM": "team", "SALARY": "salary_raw"}
# Seasons missing from the cap file, appended after its last line.
LATER_CAPS = [(2019, 101869000), (2020, 109140000)]


def latest_fetch() -> list[Column]:
    """The order of a page's fetches: latest first, ties to the larger id."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc()]


def _winning_fetches(good: DataFrame) -> DataFrame:
    """``(year, page_id)`` of the latest good fetch of each listing page (ties
    on ``fetched_at`` go to the larger ``page_id``), chosen from the fetch
    metadata alone: a partial top-1 per map task and one small row per page."""
    meta = good.select(*PAGE_KEY, "fetched_at", "page_id")
    winners = latest_versions(meta, PAGE_KEY, latest_fetch())
    return winners.select("year", "page_id")


def listing_rows(pages: DataFrame) -> DataFrame:
    """All table rows (headers included) of already-current pages, with cell
    counts: ``year, page_no, row_no, n_cells, n_header, ragged, rk, name_raw,
    team, salary_raw``."""
    return table_records(pages, PAGE_KEY, SALARY_COLUMNS)


def salary_rows(fetches: DataFrame) -> DataFrame:
    """:func:`listing_rows` of the current fetch of each page.

    Every good fetch is parsed where it lies (a projection and an explode,
    parallel over the input splits), and the extracted rows, far smaller than
    the documents, are then semi-joined to the winning fetches. No plan
    shuffles the HTML, whatever the number of pages."""
    good = fetches.where(F.col("http_status") == GOOD_STATUS)
    rows = table_records(good, ["page_id", *PAGE_KEY], SALARY_COLUMNS)
    current = rows.join(_winning_fetches(good), ["year", "page_id"], "left_semi")
    return current.drop("page_id")


def salary_rows_as_of(fetches: DataFrame, states: Mapping[str, Column]) -> DataFrame:
    """:func:`salary_rows` in several states of the fetch table, named by ``state``
    (see :func:`~panelkit.operators.versions.versions_as_of`). Each page is parsed
    once, whatever the number of states."""
    good = fetches.where(F.col("http_status") == GOOD_STATUS)
    rows = table_records(good, ["page_id", *PAGE_KEY], SALARY_COLUMNS)
    winners = versions_as_of(good.select(*PAGE_KEY, "fetched_at", "page_id"), PAGE_KEY, latest_fetch(), states)
    return rows.join(winners.select("year", "page_id", "state"), ["year", "page_id"]).drop("page_id")


def typed_salaries(rows: DataFrame) -> DataFrame:
    """Listing rows typed: repeated header rows dropped, ``name`` the listed
    name before its first comma and ``salary`` the parsed amount (null when the
    text is not money). Ragged rows are flagged, not dropped."""
    kept = drop_header_rows(rows, "rk", "RK")
    return kept.select(
        "year", "page_no", "row_no", "rk", "name_raw",
        strip_after_comma("name_raw").alias("name"),
        "team", "salary_raw",
        parse_currency("salary_raw").alias("salary"),
        "ragged",
    )


def salary_table(fetches: DataFrame) -> DataFrame:
    """Typed salary rows of the latest good fetch of every page."""
    return typed_salaries(salary_rows(fetches))


def fetch_page_counts(fetches: DataFrame) -> DataFrame:
    """The page count each fetch reports."""
    return fetches.select("page_id", "year", "page_no", page_count("html").alias("page_count"))


def page_manifest(fetches: DataFrame) -> DataFrame:
    """Every page a season's listing should have, and whether a good fetch of
    it exists. The page count comes from the current fetch of page 1; page k
    lives at page 1's URL followed by ``page/k``."""
    listings = fetches.where((F.col("page_no") == 1) & (F.col("http_status") == GOOD_STATUS))
    # Counts are read where the pages lie, so that no document is joined.
    counted = listings.select("year", "page_id", F.col("url").alias("_url"), page_count("html").alias("_n"))
    first = counted.join(_winning_fetches(listings), ["year", "page_id"], "left_semi").where(F.col("_n") >= 1)
    pages = first.select("year", "_url", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("page_no"))
    fetched = (
        fetches.where(F.col("http_status") == GOOD_STATUS)
        .select(*PAGE_KEY).distinct().withColumn("fetched", F.lit(True))
    )
    out = pages.join(fetched, PAGE_KEY, "left")
    return out.select(
        "year",
        F.col("page_no").cast("int").alias("page_no"),
        F.when(F.col("page_no") == 1, F.col("_url"))
        .otherwise(F.concat(F.col("_url"), F.lit("page/"), F.col("page_no").cast("string")))
        .alias("url"),
        F.coalesce(F.col("fetched"), F.lit(False)).alias("fetched"),
    )


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Fetches that yield no salary rows (failed status, or no table) and
    whether a later good fetch with a table replaced them."""
    marked = fetches.select(
        "page_id", *PAGE_KEY, "http_status", "fetched_at", has_table_row("html").alias("_table")
    )
    good = marked.where((F.col("http_status") == GOOD_STATUS) & F.col("_table"))
    latest_good = good.groupBy(*PAGE_KEY).agg(F.max("fetched_at").alias("_good_at"))
    bad = marked.where((F.col("http_status") != GOOD_STATUS) | ~F.col("_table"))
    out = bad.join(latest_good, PAGE_KEY, "left")
    return out.select(
        "page_id", "year", "page_no", "http_status",
        F.when(F.col("http_status") != GOOD_STATUS, F.lit("status")).otherwise(F.lit("no_table")).alias("reason"),
        F.coalesce(F.col("_good_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def cap_table(spark: SparkSession, cap_history: DataFrame, later_caps=LATER_CAPS) -> DataFrame:
    """One cap per season end year: labels parsed (``1999-00`` is 2000), amounts
    parsed, the later seasons appended after the file, and where a year
    repeats the last line wins. The result has one row per season, so its size
    is bounded by the number of seasons whatever the input size."""
    parsed = cap_history.select(
        season_end_year("Year").alias("year"),
        parse_whole_number("Cap", "$, ", trim=False).alias("cap"),
        F.col("line_no"),
    )
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("cap", T.LongType())])
    lines = append_rows(spark, parsed, [{"year": y, "cap": c} for y, c in later_caps], "line_no", schema)
    return (
        lines.where(F.col("year").isNotNull())
        .groupBy("year").agg(F.max_by("cap", "line_no").alias("cap"))
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

# Character references that occur in listing cells, decoded with &amp; last.
_SQL_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&amp;", "&")]


def _sql_decode(expr: str) -> str:
    for ent, ch in _SQL_ENTITIES:
        expr = f"replace({expr}, '{ent}', '{ch.replace(chr(39), chr(39) * 2)}')"
    return expr


CURRENT_PAGES_SQL = """SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year, page_no ORDER BY fetched_at DESC, page_id DESC) AS _rn
  FROM salary_pages WHERE http_status = 200
) WHERE _rn = 1"""

_SQL_CLEAN = r"regexp_replace(html, '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>', '', 'g')"
_SQL_ROWS = (
    rf"list_transform(regexp_extract_all({_SQL_CLEAN}, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), "
    rf"lambda r: list_transform(regexp_extract_all(r, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1), "
    + "lambda c: " + _sql_decode("regexp_replace(c, '<[^>]*>', '', 'g')") + "))"
)

SALARY_ROWS_SQL = f"""WITH docs AS (
  SELECT year, page_no, {_SQL_ROWS} AS rows FROM ({CURRENT_PAGES_SQL})
), ex AS (
  SELECT year, page_no, rows[1] AS header, unnest(rows) AS cells, generate_subscripts(rows, 1) - 1 AS row_no
  FROM docs
)
SELECT year, page_no, CAST(row_no AS INTEGER) AS row_no,
  CAST(len(cells) AS INTEGER) AS n_cells, CAST(len(header) AS INTEGER) AS n_header,
  len(cells) <> len(header) AS ragged,
  cells[list_position(header, 'RK')] AS rk,
  cells[list_position(header, 'NAME')] AS name_raw,
  cells[list_position(header, 'TEAM')] AS team,
  cells[list_position(header, 'SALARY')] AS salary_raw
FROM ex"""

SALARY_TABLE_SQL = f"""SELECT year, page_no, row_no, rk, name_raw, split_part(name_raw, ',', 1) AS name, team, salary_raw,
  CASE WHEN regexp_full_match(trim(replace(replace(salary_raw, '$', ''), ',', '')), '[0-9]+')
       THEN TRY_CAST(trim(replace(replace(salary_raw, '$', ''), ',', '')) AS BIGINT) END AS salary,
  ragged
FROM ({SALARY_ROWS_SQL}) WHERE rk IS DISTINCT FROM 'RK'"""

CAP_TABLE_SQL = """WITH lines AS (
  SELECT CASE WHEN regexp_full_match(trim("Year"), '[0-9]{4}-[0-9]{2}') THEN CAST(substr(trim("Year"), 1, 4) AS INTEGER) + 1
              WHEN regexp_full_match(trim("Year"), '[0-9]{4}') THEN CAST(trim("Year") AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(replace(replace(replace("Cap", '$', ''), ',', ''), ' ', ''), '[0-9]+')
              THEN TRY_CAST(replace(replace(replace("Cap", '$', ''), ',', ''), ' ', '') AS BIGINT) END AS cap,
         line_no AS pos
  FROM cap_history
  UNION ALL SELECT 2019, 101869000, 9000000000000000001
  UNION ALL SELECT 2020, 109140000, 9000000000000000002
)
SELECT CAST(year AS INTEGER) AS year, CAST(arg_max(cap, pos) AS BIGINT) AS cap FROM lines WHERE year IS NOT NULL GROUP BY year"""

FAILED_PAGE_FETCHES_SQL = f"""WITH m AS (
  SELECT page_id, year, page_no, http_status, fetched_at, regexp_matches({_SQL_CLEAN}, '(?i)<tr\\b') AS has_table
  FROM salary_pages
), good AS (
  SELECT year, page_no, max(fetched_at) AS good_at FROM m WHERE http_status = 200 AND has_table GROUP BY year, page_no
)
SELECT m.page_id, m.year, m.page_no, m.http_status,
  CASE WHEN m.http_status <> 200 THEN 'status' ELSE 'no_table' END AS reason,
  coalesce(good.good_at > m.fetched_at, false) AS recovered
FROM m LEFT JOIN good USING (year, page_no)
WHERE m.http_status <> 200 OR NOT m.has_table"""

_SQL_PAGE_COUNT = (
    "TRY_CAST(trim(regexp_replace(regexp_replace(regexp_extract(" + _SQL_CLEAN + ", "
    "'(?is)<[a-z][a-z0-9]*[^>]*\\sclass\\s*=\\s*\"(?:[^\"]*\\s)?page-numbers(?:\\s[^\"]*)?\"[^>]*>(.*?)</div', 1), "
    "'<[^>]*>', '', 'g'), '(?s)^.*of', '')) AS INTEGER)"
)

PAGE_COUNTS_SQL = f"SELECT page_id, year, page_no, {_SQL_PAGE_COUNT} AS page_count FROM salary_pages"

SALARY_PAGE_MANIFEST_SQL = f"""WITH first AS (
  SELECT year, url, {_SQL_PAGE_COUNT} AS n FROM ({CURRENT_PAGES_SQL}) WHERE page_no = 1
), pages AS (
  SELECT year, url, CAST(unnest(range(1, n + 1)) AS INTEGER) AS page_no FROM first WHERE n >= 1
), good AS (SELECT DISTINCT year, page_no FROM salary_pages WHERE http_status = 200)
SELECT p.year, p.page_no,
  CASE WHEN p.page_no = 1 THEN p.url ELSE p.url || 'page/' || CAST(p.page_no AS VARCHAR) END AS url,
  good.year IS NOT NULL AS fetched
FROM pages p LEFT JOIN good ON p.year = good.year AND p.page_no = good.page_no"""

CURRENT_SALARY_PAGES_SQL = f"SELECT year, page_no, page_id, url, fetched_at, html FROM ({CURRENT_PAGES_SQL})"

RAGGED_SALARY_ROWS_SQL = f"""SELECT year, page_no, row_no, n_cells, n_header FROM ({SALARY_ROWS_SQL})
WHERE rk IS DISTINCT FROM 'RK' AND n_cells <> n_header"""

UNPARSED_SALARY_AMOUNTS_SQL = f"SELECT year, page_no, row_no, name, salary_raw FROM ({SALARY_TABLE_SQL}) WHERE salary IS NULL"
