"""What late data did to the dataset.

Stints and pages are delivered for months after their season, some as corrections
of earlier ones. Comparing the dataset as it was on a date with the present one
shows which seasons' figures have moved since a report was written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.combine import union_by_name
from panelkit.operators.positions import materialize
from panelkit.operators.quantiles import group_median
from panelkit.operators.shaping import with_constant
from panelkit.operators.versions import COMBINED_TEAM, versions_as_of
from panelkit.plans.dataset import SALARY_SHARE_DATASET_SQL, salary_share_dataset
from panelkit.plans.salaries import salary_rows_as_of, typed_salaries
from panelkit.plans.stats import FIRST_SEASON, LAST_SEASON, season_stats
from panelkit.sources.schemas import STINT_KEY

#: The date of the snapshot that the default report compares with.
SNAPSHOT = dt.datetime(2020, 4, 24, tzinfo=dt.timezone.utc)
STATES = ("then", "now")


def late_data_effect(advanced_stints: DataFrame, basic_stints: DataFrame, fetches: DataFrame, caps: DataFrame,
                     snapshot: dt.datetime = SNAPSHOT) -> DataFrame:
    """Per season, the dataset's rows and median share of the cap from what had
    arrived before ``snapshot`` ("then") and from everything ("now").

    The raw tables are read once: both states' versions of every stint and page are
    chosen together and stored. A season that the dataset lacked then has 0 rows and
    no median."""
    def states(arrived_at: str):
        return {"then": F.col(arrived_at) < F.lit(snapshot), "now": F.lit(True)}

    def versions(stints: DataFrame) -> DataFrame:
        seen = stints.where((F.col("team") != COMBINED_TEAM) & F.col("year").between(FIRST_SEASON, LAST_SEASON))
        return materialize(versions_as_of(seen, STINT_KEY, [F.col("loaded_at").desc()], states("loaded_at")))

    advanced, basic = versions(advanced_stints), versions(basic_stints)
    listed = materialize(salary_rows_as_of(fetches, states("fetched_at")))

    def shares(state: str) -> DataFrame:
        adv, bas, rows = (t.where(F.col("state") == state).drop("state") for t in (advanced, basic, listed))
        share = F.col("salary_prop")
        return salary_share_dataset(season_stats(adv, bas), typed_salaries(rows), caps).select(
            "year", *[(share if s == state else F.lit(None).cast("double")).alias(s) for s in STATES])

    both = materialize(union_by_name([with_constant(shares(s), "state", s) for s in STATES]))
    out = both.groupBy("year").agg(*[F.count_if(F.col("state") == s).alias(f"rows_{s}") for s in STATES])
    for s in STATES:
        out = out.join(group_median(both, ["year"], s, f"median_share_{s}"), "year", "left")
    return out


# --- the same result as DuckDB SQL over the landed tables -----------------------

def _state_sql(condition: str) -> str:
    """Rows and median per season of the dataset over the rows that had arrived."""
    tables = [("advanced_stints", "loaded_at"), ("basic_stints", "loaded_at"), ("salary_pages", "fetched_at")]
    seen = ", ".join(f"{t} AS (SELECT * FROM {t} WHERE {at} {condition})" for t, at in tables)
    return f"""WITH {seen}
SELECT year, count(*) AS n, median(salary_prop) AS share FROM ({SALARY_SHARE_DATASET_SQL}) GROUP BY year"""


LATE_DATA_EFFECT_SQL = f"""SELECT year, coalesce(t.n, 0) AS rows_then, coalesce(n.n, 0) AS rows_now,
  t.share AS median_share_then, n.share AS median_share_now
FROM ({_state_sql(f"< TIMESTAMPTZ '{SNAPSHOT.isoformat()}'")}) t
FULL JOIN ({_state_sql("IS NOT NULL")}) n USING (year)"""
