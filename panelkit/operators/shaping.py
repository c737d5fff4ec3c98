"""Projections, filters and row-wise derivations (narrow transformations)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_numeric(df: DataFrame, exclude: Sequence[str] = (), keep: Sequence[str] = ()) -> list[str]:
    """Names of integer and floating columns, in schema order, minus ``exclude``.

    Measures are chosen by type, so new numeric columns of a feed flow through
    without code changes. Naming an excluded column that is not numeric raises,
    as does a missing ``keep`` column."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    missing = [c for c in exclude if c not in numeric]
    if missing:
        raise ValueError(f"cannot exclude non-numeric or unknown columns: {missing}")
    absent = [c for c in keep if c not in df.columns]
    if absent:
        raise ValueError(f"unknown columns: {absent}")
    return [c for c in numeric if c not in exclude]


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Tag every row with a constant, such as its season."""
    return df.withColumn(name, F.lit(value))


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns by exact name; an unknown name raises instead of passing."""
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def drop_header_rows(df: DataFrame, col: str, token: str) -> DataFrame:
    """Remove header rows repeated inside the data; rows with a null marker stay."""
    return df.where(~F.col(col).eqNullSafe(token))


def filter_min_exposure(df: DataFrame, col: str = "minutes_played", threshold: float = 500) -> DataFrame:
    """Keep rows strictly above an exposure threshold."""
    return df.where(F.col(col) > threshold)


def holdout_split(df: DataFrame, col: str = "year", value=2020) -> tuple[DataFrame, DataFrame]:
    """``(training, holdout)``: rows whose ``col`` differs from ``value`` (nulls
    included) and rows equal to it."""
    hit = F.col(col).eqNullSafe(value)
    return df.where(~hit), df.where(hit)


def scale_columns(df: DataFrame, cols: Sequence[str], by: Column | str) -> DataFrame:
    w = F.col(by) if isinstance(by, str) else by
    return df.withColumns({c: F.col(c) * w for c in cols})


def per_unit_rate(total: Column, exposure: Column, scale: float = 48) -> Column:
    """``total / exposure * scale``, dividing first; null when exposure is 0."""
    return F.try_divide(total, exposure) * F.lit(scale)


def share_of_cap(amount: Column | str, cap: Column | str) -> Column:
    """``amount / cap``; null if either is null or the cap is 0."""
    a = F.col(amount) if isinstance(amount, str) else amount
    c = F.col(cap) if isinstance(cap, str) else cap
    return F.try_divide(a.cast("double"), c.cast("double"))


def update_where(df: DataFrame, cond: Column, col: str, value) -> DataFrame:
    """Overwrite one column in the rows matching ``cond``; others unchanged."""
    v = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(col, F.when(cond, v).otherwise(F.col(col)))


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps its own best ``n`` and only those reach the final merge."""
    ordered = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    top = df.orderBy(*ordered).limit(n)
    # The window runs over the n kept rows only.
    return top.select(F.row_number().over(Window.orderBy(*ordered)).alias(rank_col), *df.columns)


def cast_columns(df: DataFrame, types: Mapping[str, str | T.DataType]) -> DataFrame:
    """Cast the named columns; an unknown name raises instead of adding a
    column."""
    unknown = [c for c in types if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})
