"""Joins, unions and positional alignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions.text import normalize_name
from panelkit.operators.positions import with_row_positions
from panelkit.sources.tables import from_records


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
    how: str = "inner",
) -> DataFrame:
    """Equi-join on ``on``; other columns present on both sides get suffixes.

    When both inputs are aggregates grouped on ``on``, their hash partitioning
    is reused and the join adds no shuffle."""
    clash = (set(left.columns) & set(right.columns)) - set(on)
    lr = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rr = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lr.join(rr, list(on), how)


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    order_by: Column | str | None = None,
    alias: str | None = None,
) -> DataFrame:
    """Attach ``dim.value`` by ``key``; a miss gives null and the row count never
    changes. Where ``dim`` repeats a key, give ``order_by``: the row last in it wins."""
    if order_by is None:
        one = dim.select(key, F.col(value).alias(alias or value))
    else:
        order = F.col(order_by) if isinstance(order_by, str) else order_by
        one = dim.groupBy(key).agg(F.max_by(F.col(value), order).alias(alias or value))
    return df.join(one, key, "left")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def append_rows(
    spark: SparkSession, df: DataFrame, rows: Sequence[dict], order_col: str, schema: T.StructType | None = None
) -> DataFrame:
    """Append literal rows after ``df``. ``order_col`` becomes a
    ``struct(source, position)`` so that appended rows sort after every
    original row: 0 for ``df`` (with its own ``order_col`` value), 1 for the
    appended rows in the order given."""
    sch = schema or T.StructType([f for f in df.schema.fields if f.name != order_col])
    with_pos = T.StructType(sch.fields + [T.StructField("_position", T.LongType())])
    data = [tuple(r.get(f.name) for f in sch.fields) + (i,) for i, r in enumerate(rows)]
    extra = from_records(spark, data, with_pos).select(
        *sch.names,
        F.struct(F.lit(1).alias("source"), F.col("_position").alias("position")).alias(order_col),
    )
    base = df.withColumn(
        order_col, F.struct(F.lit(0).alias("source"), F.col(order_col).cast("long").alias("position"))
    )
    return base.unionByName(extra, allowMissingColumns=True)


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
    pos_col: str = "pos",
) -> DataFrame:
    """Put two tables side by side by row position in the given orders; the
    shorter side is padded with nulls. Positions come from a distributed
    numbering (range-sorted partitions plus per-partition offsets), never from
    an unpartitioned window."""
    lp = with_row_positions(left, left_order, pos_col)
    rp = with_row_positions(right, right_order, pos_col)
    return lp.join(rp, pos_col, "full")


def join_on_normalized_key(
    left: DataFrame,
    right: DataFrame,
    name: str = "name",
    on: Sequence[str] = ("year",),
    key: str = "key",
) -> DataFrame:
    """Inner equi-join on the normalised form of ``name`` plus ``on``. A key
    listed twice on one side multiplies rows, as an equi-join does. The left
    side keeps its ``name``; the right side's ``name`` is dropped. AQE picks
    the join strategy from the measured sizes."""
    lk = left.withColumn(key, normalize_name(name))
    rk = right.withColumn(key, normalize_name(name)).drop(name)
    return lk.join(rk, [key, *on], "inner")


def join_on_name_age(left: DataFrame, right: DataFrame, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """The suffixing join on name and season with age as an extra key; ages
    are compared as doubles, so a mean age of 25.0 matches a count of 25."""
    lr = left.withColumn("age", F.col("age").cast("double"))
    rr = right.withColumn("age", F.col("age").cast("double"))
    return join_with_suffixes(lr, rr, ["name", "year", "age"], suffixes)
