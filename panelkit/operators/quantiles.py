"""Exact and approximate quantiles per group, without holding a group in one task.

Spark's ``percentile``/``median`` keep every distinct value of a group in one
task's memory at the final merge, which fails when one season holds a third
of all rows. :func:`exact_quantiles` instead:

1. counts each distinct (group, value) pair (a partial aggregate, so a value
   repeated millions of times becomes one row per task);
2. range-partitions those pairs on (group, value) and sorts each partition, so
   a large group is spread over many tasks in order;
3. computes, inside each task, every value's count of smaller values within
   its partition (pandas over Arrow batches);
4. materialises that once, so every later step sees the same partitions;
5. derives each partition's offset within its group from a table with one row
   per (partition, group) and finds the values at the ranks the interpolation
   needs with a lookup of a (group x probability)-sized table.

The interpolation is linear at position ``p * (n - 1)`` of the sorted values,
written as NumPy does it, so results equal ``numpy.quantile`` and
``pandas.Series.quantile`` bit for bit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.positions import materialize


def _null_safe_on(left: str, right: str, keys: Sequence[str]) -> Column | None:
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def _and(*conds: Column | None) -> Column:
    out = None
    for c in conds:
        if c is not None:
            out = c if out is None else out & c
    return out


def lerp(a: Column, b: Column, t: Column) -> Column:
    """NumPy's linear interpolation: exact at both ends, symmetric around 0.5."""
    return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def _prefix_counts(nkeys: int):
    """Per task: each row's count of earlier rows of its group in this
    partition. Groups are contiguous because the partition is sorted; a group
    may continue from one Arrow batch into the next."""

    def run(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry_hash, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            c = pdf["_c"].to_numpy(dtype=np.int64)
            if nkeys:
                h = pd.util.hash_pandas_object(pdf.iloc[:, :nkeys], index=False).to_numpy()
            else:
                h = np.zeros(len(pdf), dtype=np.uint64)
            starts = np.ones(len(pdf), dtype=bool)
            starts[1:] = h[1:] != h[:-1]
            starts[0] = carry_hash is None or h[0] != carry_hash
            # Run 0 may continue the previous batch's group; every later run
            # starts in this batch.
            run_id = np.cumsum(starts) - (1 if starts[0] else 0)
            excl = np.cumsum(c) - c
            run_base = excl[starts] if starts[0] else np.concatenate(([0], excl[starts]))
            before = excl - run_base[run_id]
            if not starts[0]:
                before[run_id == 0] += carry
            out = pdf.copy()
            out["_part"] = np.int32(part)
            out["_before"] = before
            last = run_id == run_id[-1]
            carry = int(before[last][-1] + c[last][-1])
            carry_hash = h[-1]
            yield out

    return run


def ranked_values(df: DataFrame, groups: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """``(values, slices)``. ``values``: one row per distinct non-null (group,
    value) with its count ``_c``, its partition ``_part`` and ``_before``, the
    number of smaller values of its group in that partition. ``slices``: per
    (partition, group), ``_cnt`` values of which ``_off`` lie in earlier
    partitions; at most one row per partition plus one per group. NaN counts
    as null."""
    v = F.col(value).cast("double")
    base = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    distinct = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged = distinct.repartitionByRange(*groups, "_v").sortWithinPartitions(*groups, "_v")
    fields = [f for f in distinct.schema.fields] + [
        T.StructField("_part", T.IntegerType()), T.StructField("_before", T.LongType())
    ]
    values = materialize(ranged.mapInPandas(_prefix_counts(len(groups)), T.StructType(fields)))
    counts = values.groupBy("_part", *groups).agg(F.sum("_c").alias("_cnt"))
    w = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return values, slices


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    p_col: str = "p",
    out_col: str = "quantile",
) -> DataFrame:
    """One row per (group, p) for groups with at least one non-null value:
    the exact p-quantile with linear interpolation, and the group's count
    ``n``."""
    groups = list(groups)
    values, slices = ranked_values(df, groups, value)
    totals = slices.groupBy(*groups).agg(F.sum("_cnt").alias("_n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    targets = totals.select(*groups, "_n", F.explode(probs_arr).alias(p_col))
    targets = targets.withColumn("_pos", F.col(p_col) * (F.col("_n") - 1).cast("double"))
    ranks = targets.select(
        *groups, p_col, "_n", "_pos",
        F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_r"),
    ).withColumn("_which", F.when(F.col("_r") == F.floor("_pos"), 0).otherwise(1))
    ranks = ranks.dropDuplicates([*groups, p_col, "_which"])
    # Which partition holds each wanted rank: both sides are small.
    r, sl = ranks.alias("r"), slices.alias("s")
    in_slice = (F.col("s._off") <= F.col("r._r")) & (F.col("r._r") < F.col("s._off") + F.col("s._cnt"))
    located = r.join(sl, _and(_null_safe_on("r", "s", groups), in_slice)).select(
        *[F.col(f"r.{g}").alias(g) for g in groups], F.col(f"r.{p_col}").alias(p_col),
        "r._n", "r._pos", "r._which", "s._part", (F.col("r._r") - F.col("s._off")).alias("_local"),
    )
    # The value at that rank: an equi-join on the partition against a table
    # of (groups x probabilities x 2) rows, which AQE broadcasts when its
    # measured size is small. Otherwise both sides shuffle on the partition
    # number, and the range partitioning has already balanced the values.
    v, lo = values.alias("v"), located.alias("l")
    at = (F.col("v._before") <= F.col("l._local")) & (F.col("l._local") < F.col("v._before") + F.col("v._c"))
    cond = _and(F.col("v._part") == F.col("l._part"), _null_safe_on("v", "l", groups), at)
    found = v.join(lo, cond).select(
        *[F.col(f"l.{g}").alias(g) for g in groups], F.col(f"l.{p_col}").alias(p_col),
        "l._n", "l._pos", "l._which", "v._v",
    )
    agg = found.groupBy(*groups, p_col).agg(
        F.first("_n").alias("n"),
        F.first("_pos").alias("_pos"),
        F.max(F.when(F.col("_which") == 0, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_b"),
    )
    t = F.col("_pos") - F.floor("_pos")
    return agg.select(
        *groups, p_col, "n",
        lerp(F.col("_a"), F.coalesce(F.col("_b"), F.col("_a")), t).alias(out_col),
    )


def approx_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = 10000,
    p_col: str = "p",
    out_col: str = "quantile",
) -> DataFrame:
    """One row per (group, p): a quantile whose rank is within ``n / accuracy``
    of the exact one (Greenwald-Khanna sketches, merged map-side, so memory per
    group is bounded whatever its size)."""
    v = F.col(value).cast("double")
    base = df.select(*groups, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = base.groupBy(*groups).agg(
        F.percentile_approx("_v", probs_arr, accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        *groups, F.posexplode(F.arrays_zip(probs_arr.alias(p_col), F.col("_q").alias(out_col))).alias("_i", "_z"), "n"
    ).select(*groups, F.col(f"_z.{p_col}").alias(p_col), "n", F.col(f"_z.{out_col}").alias(out_col))


def group_median(df: DataFrame, keys: Sequence[str], col: str, alias: str = "median") -> DataFrame:
    """Exact median of ``col`` per key (the middle pair averaged), for keys
    with at least one non-null value; a hot key is spread over many tasks."""
    q = exact_quantiles(df, keys, col, [0.5], out_col=alias)
    return q.select(*keys, alias)
