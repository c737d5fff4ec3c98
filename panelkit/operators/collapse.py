"""Grouped aggregates that collapse several stints into one entity-season row.

Everything is a single ``groupBy(...).agg(...)`` per feed: Spark plans it as a
partial (map-side) hash aggregate, a shuffle of one row per key per task, and
a final merge, so a hot key costs no more than a cold one. Weighted means are
written as a ratio of sums, which avoids the window-then-aggregate double pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.shaping import per_unit_rate


def group_sum(cols: Sequence[str], zero_if_empty: bool = True) -> list[Column]:
    """Sums that skip nulls; an all-null group gives 0 when ``zero_if_empty``."""
    return [
        (F.coalesce(F.sum(c), F.lit(0)) if zero_if_empty else F.sum(c)).alias(c) for c in cols
    ]


def group_mean(cols: Sequence[str]) -> list[Column]:
    """Plain means of the non-null values; null for an all-null group."""
    return [F.avg(c).alias(c) for c in cols]


def weighted_means(cols: Sequence[str], weight: str) -> list[Column]:
    """``sum(x * w) / sum(w)`` per measure. A null ``x`` adds nothing to the
    numerator but its weight stays in the denominator; a zero total weight or
    an all-null measure gives 0.0."""
    total = F.sum(weight)
    return [
        F.coalesce(F.try_divide(F.sum(F.col(c) * F.col(weight)), total), F.lit(0.0)).alias(c)
        for c in cols
    ]


def weight_total(weight: str, alias: str) -> Column:
    return F.sum(weight).cast("double").alias(alias)


def weight_concentration(weight: str, alias: str = "proportion") -> Column:
    """``sum(w^2) / sum(w)^2``: the sum of squared shares, 0.0 for zero weight."""
    w = F.col(weight)
    total = F.sum(w).cast("double")
    return F.coalesce(F.try_divide(F.sum(w * w).cast("double"), total * total), F.lit(0.0)).alias(alias)


def per_unit_rates(cols: Sequence[str], exposure: str, scale: float = 48) -> list[Column]:
    """Per-``scale`` rates from summed counts over summed exposure."""
    m = F.sum(exposure)
    return [per_unit_rate(F.sum(c), m, scale).alias(c) for c in cols]


def group_size(df: DataFrame, keys: Sequence[str], min_count: int = 1, alias: str = "count") -> DataFrame:
    """Rows per key, keeping keys with at least ``min_count`` rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) >= min_count)


def group_share(
    df: DataFrame, keys: Sequence[str], col: str, total_alias: str, share_alias: str
) -> DataFrame:
    """Attach each row's group total of ``col`` and its share of that total.

    The totals come from a partial aggregate joined back on the keys rather
    than from a window, so a hot group never has to sit in one task: the join
    side holds one row per group, and AQE splits a skewed partition of the
    detail side."""
    totals = df.groupBy(*keys).agg(F.sum(col).alias(total_alias))
    out = df.join(totals, list(keys), "inner")
    return out.withColumn(
        share_alias, F.try_divide(F.col(col).cast("double"), F.col(total_alias).cast("double"))
    )


def weighted_mean(df: DataFrame, keys: Sequence[str], weight: str, cols: Sequence[str]) -> DataFrame:
    """One row per key: the ``weight``-weighted mean of each of ``cols``
    (see :func:`weighted_means`), from one partial aggregate."""
    return df.groupBy(*keys).agg(*weighted_means(cols, weight))


def group_total(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Each row with its group's total of ``col`` repeated on it (an aggregate
    joined back on the keys, so a hot group is never sorted in one task)."""
    alias = alias or f"{col}_total"
    totals = df.groupBy(*keys).agg(F.sum(col).alias(alias))
    return df.join(totals, list(keys), "inner")
