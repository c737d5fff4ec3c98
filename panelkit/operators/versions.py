"""Current-version selection for feeds that deliver corrections as new rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.sources.schemas import STINT_KEY

COMBINED_TEAM = "TOT"


def latest_versions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` (give it descending
    columns for "latest").

    ``row_number() = 1`` plans as a partial ``WindowGroupLimit`` before the
    shuffle and a final one after it, so each map task already drops all but
    one row per key: a key re-delivered millions of times costs one row of
    shuffle per task, not a hot partition."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def latest_documents(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                     document: str, row_id: str) -> DataFrame:
    """:func:`latest_versions` of rows that carry a whole ``document``. The rows are
    chosen without it and then picked by their unique ``row_id``, so that documents are
    neither sorted nor, where the ids fit in a broadcast, moved."""
    chosen = latest_versions(df.drop(document), keys, order_by).select(row_id)
    return df.join(chosen, row_id, "left_semi").select(*df.columns)


def versions_as_of(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                   states: Mapping[str, Column], state: str = "state") -> DataFrame:
    """The rows that :func:`latest_versions` keeps in several states of a table.

    ``states`` maps the name of a state to the condition for a row to have been
    there. All states come from one scan and one shuffle; each row of the result
    names its state, so a version that is current in two of them stands there
    twice."""
    there = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in states.items()]))
    return latest_versions(df.withColumn(state, F.explode(there)), [*keys, state], order_by)


def current_rows(df: DataFrame, keys: Sequence[str] = STINT_KEY, loaded_at: str = "loaded_at") -> DataFrame:
    """One row per stint key, the one with the latest ``loaded_at``. Rows equal
    in key and load time are copies of one delivery, so any of them serves."""
    return latest_versions(df, keys, [F.col(loaded_at).desc()])


def current_stints(df: DataFrame, require_name: bool = True) -> DataFrame:
    """Team stints as currently delivered: combined-totals rows dropped, the
    latest version of each (slug, year, team), and (by default) rows without a
    name dropped. The name test comes after version selection, so a latest
    version without a name is not replaced by an older one that has one."""
    cur = current_rows(df.where(F.col("team") != COMBINED_TEAM))
    return cur.where(F.col("name").isNotNull()) if require_name else cur
