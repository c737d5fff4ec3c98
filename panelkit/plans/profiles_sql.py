"""Reference SQL (DuckDB) for the profiles of the training split.

Each statement states what a profile job returns by a different route than
the Spark plan (range joins against bin edges, DuckDB's own quantiles, a
long-form self-join for correlations), over views named after the landed
tables.
"""

from __future__ import annotations

from panelkit.plans.dataset import NUMERIC_COLUMNS, SALARY_SHARE_DATASET_SQL, TRAINING_SPLIT_SQL
from panelkit.plans.salaries import SALARY_TABLE_SQL
from panelkit.plans.stats import FIRST_SEASON, LAST_SEASON, SEASON_STATS_SQL, _current_sql

QUARTILE_FEATURES = ["player_efficiency_rating", "points", "assists", "turnover_percentage", "personal_fouls"]


def _histogram_sql(col: str, bins: int, by_year: bool) -> str:
    g = "year, " if by_year else ""
    gsel = "v.year, " if by_year else ""
    gjoin = "ON v.year = e.year AND" if by_year else "ON"
    return f"""WITH v AS (
  SELECT {g}CAST({col} AS DOUBLE) AS x FROM ({TRAINING_SPLIT_SQL}) WHERE {col} IS NOT NULL AND NOT isnan({col})
), b AS (
  SELECT {g}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v {"GROUP BY year" if by_year else "HAVING count(*) > 0"}
), e AS (
  SELECT {g}CAST(i AS INTEGER) AS bin, CAST(i AS DOUBLE) * ((hi - lo) / {bins}) + lo AS bin_lo,
    CASE WHEN i + 1 = {bins} THEN hi ELSE CAST(i + 1 AS DOUBLE) * ((hi - lo) / {bins}) + lo END AS bin_hi
  FROM b, range(0, {bins}) t(i)
)
SELECT {"e.year, " if by_year else ""}e.bin, e.bin_lo, e.bin_hi, count(v.x) AS count
FROM e LEFT JOIN v {gjoin} v.x >= e.bin_lo AND (v.x < e.bin_hi OR (e.bin = {bins - 1} AND v.x <= e.bin_hi))
GROUP BY {"e.year, " if by_year else ""}e.bin, e.bin_lo, e.bin_hi"""


SHARE_HISTOGRAM_SQL = _histogram_sql("salary_prop", 30, False)
SHARE_HISTOGRAM_BY_SEASON_SQL = _histogram_sql("salary_prop", 10, True)
VORP_HISTOGRAM_SQL = _histogram_sql("value_over_replacement_player", 30, False)
WIN_SHARES_HISTOGRAM_SQL = _histogram_sql("win_shares", 30, False)

MEDIAN_SHARE_BY_SEASON_SQL = f"""WITH t AS ({TRAINING_SPLIT_SQL})
SELECT y.year, m.median_salary_prop FROM (SELECT DISTINCT year FROM t) y
LEFT JOIN (SELECT year, quantile_cont(salary_prop, 0.5) AS median_salary_prop FROM t
           WHERE salary_prop IS NOT NULL GROUP BY year) m ON y.year = m.year"""

_LONG_FEATURES = " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS x, salary_prop FROM t WHERE {f} IS NOT NULL"
    for f in QUARTILE_FEATURES
)
_EDGES = f"""WITH t AS ({TRAINING_SPLIT_SQL}), long AS ({_LONG_FEATURES}),
edges AS (
  SELECT feature, quantile_cont(x, 0.0) AS e0, quantile_cont(x, 0.25) AS e1, quantile_cont(x, 0.5) AS e2,
         quantile_cont(x, 0.75) AS e3, quantile_cont(x, 1.0) AS e4 FROM long GROUP BY feature
), binned AS (
  SELECT long.feature, long.salary_prop,
    CAST(1 + (x > e1)::INT + (x > e2)::INT + (x > e3)::INT AS INTEGER) AS bin
  FROM long JOIN edges USING (feature)
), every AS (
  SELECT feature, CAST(b AS INTEGER) AS bin,
    [e0, e1, e2, e3, e4][b] AS bin_lo, [e0, e1, e2, e3, e4][b + 1] AS bin_hi
  FROM edges, range(1, 5) r(b)
)"""

FEATURE_QUARTILE_COUNTS_SQL = f"""{_EDGES}
SELECT every.feature, every.bin, every.bin_lo, every.bin_hi, count(binned.bin) AS n
FROM every LEFT JOIN binned ON every.feature = binned.feature AND every.bin = binned.bin
GROUP BY ALL"""

RESPONSE_BY_QUARTILE_SQL = f"""{_EDGES},
q AS (
  SELECT feature, bin, count(*) AS n, quantile_cont(salary_prop, 0.25) AS q1, quantile_cont(salary_prop, 0.5) AS median,
         quantile_cont(salary_prop, 0.75) AS q3
  FROM binned WHERE salary_prop IS NOT NULL GROUP BY feature, bin
), w AS (
  SELECT q.feature, q.bin,
    least(min(b.salary_prop) FILTER (WHERE b.salary_prop >= q1 - 1.5 * (q3 - q1)), q1) AS whisker_lo,
    greatest(max(b.salary_prop) FILTER (WHERE b.salary_prop <= q3 + 1.5 * (q3 - q1)), q3) AS whisker_hi
  FROM q JOIN binned b ON q.feature = b.feature AND q.bin = b.bin AND b.salary_prop IS NOT NULL
  GROUP BY q.feature, q.bin, q1, q3
), o AS (
  SELECT w.feature, w.bin, count(*) FILTER (WHERE b.salary_prop < whisker_lo OR b.salary_prop > whisker_hi) AS n_outliers
  FROM w JOIN binned b ON w.feature = b.feature AND w.bin = b.bin AND b.salary_prop IS NOT NULL
  GROUP BY w.feature, w.bin
)
SELECT every.feature, every.bin, every.bin_lo, every.bin_hi, coalesce(q.n, 0) AS n, q.q1, q.median, q.q3,
  w.whisker_lo, w.whisker_hi, coalesce(o.n_outliers, 0) AS n_outliers
FROM every LEFT JOIN q USING (feature, bin) LEFT JOIN w USING (feature, bin) LEFT JOIN o USING (feature, bin)"""


def _correlation_sql(lower_only: bool) -> str:
    unpivot = " UNION ALL ".join(
        f"SELECT rid, {i} AS idx, '{c}' AS col, CAST({c} AS DOUBLE) AS v FROM t WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))"
        for i, c in enumerate(NUMERIC_COLUMNS)
    )
    pairs = "\n".join(
        f"SELECT '{a}' AS col_a, {i} AS idx_a, '{b}' AS col_b, {j} AS idx_b" + (" UNION ALL" if k < len(NUMERIC_COLUMNS) ** 2 - 1 else "")
        for k, (i, a, j, b) in enumerate((i, a, j, b) for i, a in enumerate(NUMERIC_COLUMNS) for j, b in enumerate(NUMERIC_COLUMNS))
    )
    where = "WHERE p.idx_a > p.idx_b" if lower_only else ""
    return f"""WITH t AS (SELECT row_number() OVER () AS rid, * FROM ({TRAINING_SPLIT_SQL})),
long AS ({unpivot}),
c AS (
  SELECT a.idx AS idx_a, b.idx AS idx_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND min(a.v) < max(a.v) AND min(b.v) < max(b.v)
         THEN greatest(-1.0, least(1.0, regr_sxy(b.v, a.v) / sqrt(regr_sxx(b.v, a.v) * regr_syy(b.v, a.v)))) END AS corr
  FROM long a JOIN long b ON a.rid = b.rid GROUP BY a.idx, b.idx
), p AS ({pairs})
SELECT p.col_a, p.col_b, coalesce(c.n, 0) AS n, c.corr
FROM p LEFT JOIN c ON p.idx_a = c.idx_a AND p.idx_b = c.idx_b {where}"""


CORRELATION_MATRIX_SQL = _correlation_sql(False)
CORRELATION_LOWER_TRIANGLE_SQL = _correlation_sql(True)

_PAIRS = [
    ("value_over_replacement_player", "salary_prop"),
    ("win_shares", "salary_prop"),
    ("win_shares", "value_over_replacement_player"),
    ("player_efficiency_rating", "salary_prop"),
]
SCATTER_ASSOCIATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, year, count(*) AS n,
  CASE WHEN count(*) >= 2 AND min({x}) < max({x}) THEN regr_slope({y}, {x}) END AS slope,
  CASE WHEN count(*) >= 2 AND min({x}) < max({x}) AND min({y}) < max({y})
       THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END AS corr
FROM ({TRAINING_SPLIT_SQL}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY year"""
    for x, y in _PAIRS
)


def _grid_sql(x: str, y: str, x_range: tuple[float, float] | None = None, bins: int = 20) -> str:
    view = f" AND {x} BETWEEN {x_range[0]} AND {x_range[1]}" if x_range else ""
    if x_range:
        xb = f"SELECT {x_range[0]} AS lo, {x_range[1]} AS hi"
    else:
        xb = ("SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo, "
              "CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM r")
    yb = ("SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo, "
          "CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS hi FROM r")

    def edges(b):
        return (f"SELECT CAST(i AS INTEGER) AS bin, CAST(i AS DOUBLE) * ((hi - lo) / {bins}) + lo AS e_lo, "
                f"CASE WHEN i + 1 = {bins} THEN hi ELSE CAST(i + 1 AS DOUBLE) * ((hi - lo) / {bins}) + lo END AS e_hi "
                f"FROM ({b}), range(0, {bins}) t(i)")

    def inside(v, e):
        return f"{v} >= {e}.e_lo AND ({v} < {e}.e_hi OR ({e}.bin = {bins - 1} AND {v} <= {e}.e_hi))"

    return f"""WITH r AS (
  SELECT year, CAST({x} AS DOUBLE) AS x, CAST({y} AS DOUBLE) AS y FROM ({TRAINING_SPLIT_SQL})
  WHERE {x} IS NOT NULL AND {y} IS NOT NULL{view}
), ex AS ({edges(xb)}), ey AS ({edges(yb)})
SELECT r.year, ex.bin AS x_bin, ey.bin AS y_bin, ex.e_lo AS x_lo, ex.e_hi AS x_hi, ey.e_lo AS y_lo, ey.e_hi AS y_hi,
  count(*) AS count
FROM r JOIN ex ON {inside('r.x', 'ex')} JOIN ey ON {inside('r.y', 'ey')}
GROUP BY ALL"""


PER_SHARE_SCATTER_GRID_SQL = _grid_sql("player_efficiency_rating", "salary_prop", (0.0, 30.0))
VORP_SHARE_SCATTER_GRID_SQL = _grid_sql("value_over_replacement_player", "salary_prop")
WIN_SHARES_SHARE_SCATTER_GRID_SQL = _grid_sql("win_shares", "salary_prop")
WIN_SHARES_VORP_SCATTER_GRID_SQL = _grid_sql("win_shares", "value_over_replacement_player")

FLAGSHIP_PREVIEW_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY year NULLS FIRST, name NULLS FIRST, team NULLS FIRST,
  salary NULLS FIRST) AS INTEGER) AS rank, * FROM ({SALARY_SHARE_DATASET_SQL})
ORDER BY year NULLS FIRST, name NULLS FIRST, team NULLS FIRST, salary NULLS FIRST LIMIT 5"""

READ_SEASON_RANGE_SQL = f"SELECT * FROM basic_stints WHERE year BETWEEN {FIRST_SEASON} AND {LAST_SEASON}"

_STAGES = {
    "stints_basic": f"({_current_sql('basic_stints', 0, 9999, require_name=False)})",
    "stints_advanced": f"({_current_sql('advanced_stints', 0, 9999, require_name=False)})",
    "player_seasons": f"({SEASON_STATS_SQL})",
    "salary_rows": f"({SALARY_TABLE_SQL})",
    "flagship_rows": f"({SALARY_SHARE_DATASET_SQL})",
}
SEASON_COVERAGE_REPORT_SQL = "WITH years AS (SELECT year FROM basic_stints UNION SELECT year FROM advanced_stints " \
    "UNION SELECT year FROM salary_pages)\nSELECT years.year, " + ", ".join(
        f"coalesce((SELECT count(*) FROM {q} s WHERE s.year = years.year), 0) AS {name}" for name, q in _STAGES.items()
    ) + " FROM years"

