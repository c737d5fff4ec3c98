"""Medians over any run of seasons from small summaries, one stored per season.

A summary is a mergeable quantile sketch with a stamp of what it was made from.
When a delivery changes a season, only that season is read again and only its
summary is replaced."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.combine import union_by_name
from panelkit.operators.positions import materialize
from panelkit.plans.storage import path_exists, write_partitions

#: Size of the sketches: a few thousand values, whatever a season holds. Ranks are
#: within 0.2 % of the exact ones, also after merging.
SKETCH_SIZE = 2000


def season_stamps(deliveries: Sequence[tuple[DataFrame, Sequence[str]]], caps: DataFrame) -> DataFrame:
    """(year, stamp): a text that changes with the rows of a season in one of the
    tables, or with its cap. Each table comes with the columns that tell its
    deliveries apart; no other column is read."""
    sums = [df.groupBy("year").agg(F.count(F.lit(1)).alias(f"n{i}"), F.sum(F.shiftright(F.xxhash64(*key), 24)).alias(f"sum{i}"))
            for i, (df, key) in enumerate(deliveries)]
    seen = union_by_name([*sums, caps.select("year", "cap")])
    parts = [F.coalesce(F.max(c).cast("string"), F.lit("")) for c in seen.columns if c != "year"]
    return seen.groupBy("year").agg(F.concat_ws("/", *parts).alias("stamp"))


def refresh_summaries(path: str, stamps: DataFrame, values: Callable[[list[int]], DataFrame]) -> list[int]:
    """Bring the summaries stored at ``path`` up to date; returns the seasons that
    had changed. ``values`` gives (year, value) for a list of seasons."""
    spark = stamps.sparkSession
    stamps = materialize(stamps)
    new = stamps
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(F.col("year").alias("known"), F.col("stamp").alias("old"))
        new = stamps.join(stored, (F.col("year") == F.col("known")) & (F.col("stamp") == F.col("old")), "left_anti")
    changed = sorted(r.year for r in new.select("year").collect())  # one row per season
    if changed:
        sketches = values(changed).where("value is not null").groupBy("year").agg(
            F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
        # A season that has lost all its values gets an empty summary.
        write_partitions(stamps.where(F.col("year").isin(changed)).join(sketches, "year", "left"), path)
    return changed


def range_medians(summaries: DataFrame, value: str) -> DataFrame:
    """For each first and last season, the number of values from one to the other
    and their approximate median, from the stored summaries alone."""
    kept = summaries.where("n > 0")
    first, last = (kept.select(F.col("year").alias(name)) for name in ("first_year", "last_year"))
    ranges = first.join(last, F.col("first_year") <= F.col("last_year"))
    merged = ranges.join(kept, F.col("year").between(F.col("first_year"), F.col("last_year"))).groupBy("first_year", "last_year").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("first_year", "last_year", "n",
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias(f"approx_median_{value}"))
