"""Profiles of a table: counts, histograms, quantile bins, box plots, scatter
grids, associations and correlations, each returned as a small DataFrame.

Binning takes two passes: aggregate the bounds or edges, attach them back
(scalar subquery for global bounds, a join on the group key otherwise), then
aggregate the binned rows. No step collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.positions import materialize
from panelkit.operators.quantiles import exact_quantiles

# The five probabilities of quartile edges.
QUARTILE_PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _finite(c: Column) -> Column:
    """The value as a double, with NaN as null."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def value_counts(df: DataFrame, col: str, count_col: str = "n", rank_col: str = "rank") -> DataFrame:
    """Rows per non-null value, largest first then by value, ranked from 1.
    The ranking window runs over the (small) aggregated table only."""
    from pyspark.sql import Window

    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    order = [F.col(count_col).desc(), F.col(col).asc()]
    return counts.select(col, count_col, F.row_number().over(Window.orderBy(*order)).alias(rank_col))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (null, or NaN for floating columns), zeros
    included, from one aggregate over the table."""
    cols = list(cols or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)

    def missing(c):
        test = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            test = test | F.isnan(c)
        return F.count_if(test).alias(c)

    wide = df.agg(*[missing(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, nulls)")


# --- equal-width bins ---------------------------------------------------------

def _bounds(vals: DataFrame, groups: Sequence[str], x: str) -> DataFrame:
    """Per group: min and max, widened to +-0.5 when equal."""
    b = vals.groupBy(*groups).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    return b.select(
        *groups,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    )


def bin_edge(i: Column, lo: Column, hi: Column, n: int) -> Column:
    """``edge(i) = i * ((hi - lo) / n) + lo``, with ``edge(n) = hi`` exactly."""
    return F.when(i >= n, hi).otherwise(i.cast("double") * ((hi - lo) / F.lit(float(n))) + lo)


def bin_index(x: Column, lo: Column, hi: Column, n: int) -> Column:
    """The bin i with ``edge(i) <= x < edge(i+1)``; the maximum goes in the last
    bin. An arithmetic estimate is corrected by one against the exact edges,
    so membership always agrees with the reported bin bounds."""
    est = F.least(F.greatest(((x - lo) * (F.lit(float(n)) / (hi - lo))).cast("int"), F.lit(0)), F.lit(n - 1))
    down = x < bin_edge(est, lo, hi, n)
    up = (x >= bin_edge(est + 1, lo, hi, n)) & (est < n - 1)
    return F.when(down, est - 1).when(up, est + 1).otherwise(est)


def _attach(vals: DataFrame, bounds: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Bounds onto the rows: a scalar subquery without groups (evaluated once,
    no join), else a join on the group key (AQE broadcasts it when small)."""
    if not groups:
        s = bounds.select(F.struct("_lo", "_hi")).scalar()
        return vals.withColumns({"_lo": s["_lo"], "_hi": s["_hi"]})
    return vals.join(bounds, list(groups), "inner")


def histogram(df: DataFrame, col: str, bins: int = 30, groups: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of ``col`` per group over the group's own range:
    one row per bin 0..bins-1, empty bins with count 0."""
    groups = list(groups)
    vals = df.select(*groups, _finite(F.col(col)).alias("_x")).where(F.col("_x").isNotNull())
    bounds = _bounds(vals, groups, "_x")
    binned = _attach(vals, bounds, groups).select(
        *groups, bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("bin")
    )
    counts = binned.groupBy(*groups, "bin").agg(F.count(F.lit(1)).alias("count"))
    every = bounds.select(*groups, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = every.join(counts, [*groups, "bin"], "left")
    return out.select(
        *groups,
        F.col("bin").cast("int").alias("bin"),
        bin_edge(F.col("bin"), F.col("_lo"), F.col("_hi"), bins).alias("bin_lo"),
        bin_edge(F.col("bin") + 1, F.col("_lo"), F.col("_hi"), bins).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def scatter_grid(
    df: DataFrame,
    facet: str,
    x: str,
    y: str,
    bins: int = 20,
    x_range: tuple[float, float] | None = None,
) -> DataFrame:
    """A scatter plot's data as counts on a ``bins x bins`` grid per facet.

    Bounds are shared by all facets: the min and max of each axis over the
    rows used (both values non-null), or a fixed ``x_range`` viewport that also
    filters the rows. Only cells holding rows are returned."""
    rows = df.select(facet, _finite(F.col(x)).alias("_x"), _finite(F.col(y)).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull()
    )
    if x_range is not None:
        rows = rows.where(F.col("_x").between(float(x_range[0]), float(x_range[1])))
    # Each axis's bounds are one scalar subquery, attached once as a struct
    # column so that the many references below read a column, not a subquery.
    yb = _bounds(rows.select(F.col("_y").alias("_v")), [], "_v")
    rows = rows.withColumn("_yb", yb.select(F.struct("_lo", "_hi")).scalar())
    if x_range is None:
        xb = _bounds(rows.select(F.col("_x").alias("_v")), [], "_v")
        rows = rows.withColumn("_xb", xb.select(F.struct("_lo", "_hi")).scalar())
    else:
        rows = rows.withColumn("_xb", F.struct(F.lit(float(x_range[0])).alias("_lo"),
                                                F.lit(float(x_range[1])).alias("_hi")))
    xlo, xhi, ylo, yhi = (F.col(f"{a}.{b}") for a in ("_xb", "_yb") for b in ("_lo", "_hi"))
    cells = rows.select(
        facet, "_xb", "_yb",
        bin_index(F.col("_x"), xlo, xhi, bins).alias("x_bin"),
        bin_index(F.col("_y"), ylo, yhi, bins).alias("y_bin"),
    ).groupBy(facet, "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("count"), F.first("_xb").alias("_xb"), F.first("_yb").alias("_yb")
    )
    return cells.select(
        facet,
        F.col("x_bin").cast("int").alias("x_bin"),
        F.col("y_bin").cast("int").alias("y_bin"),
        bin_edge(F.col("x_bin"), xlo, xhi, bins).alias("x_lo"),
        bin_edge(F.col("x_bin") + 1, xlo, xhi, bins).alias("x_hi"),
        bin_edge(F.col("y_bin"), ylo, yhi, bins).alias("y_lo"),
        bin_edge(F.col("y_bin") + 1, ylo, yhi, bins).alias("y_hi"),
        "count",
    )


# --- quantile bins and box plots -------------------------------------------------

def _long_features(df: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (input row, feature): ``feature``, ``_x`` and ``extra``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), _finite(F.col(f)).alias("_x")) for f in features])
    return df.select(*extra, F.explode(pairs).alias("_f")).select("_f.feature", "_f._x", *extra)


def quartile_edges(df: DataFrame, features: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Per feature, edges ``e0..e4`` (quantiles 0, .25, .5, .75, 1 of its
    non-null values). Exact by default; with ``approx_accuracy`` the edges come
    from bounded-memory sketches with rank error ``n / approx_accuracy``."""
    from panelkit.operators.quantiles import approx_quantiles

    long = _long_features(df, features)
    if approx_accuracy is None:
        q = exact_quantiles(long, ["feature"], "_x", QUARTILE_PROBS)
    else:
        q = approx_quantiles(long, ["feature"], "_x", QUARTILE_PROBS, approx_accuracy)
    wide = q.groupBy("feature").agg(
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"e{i}") for i, p in enumerate(QUARTILE_PROBS)]
    )
    dup = (F.col("e0") == F.col("e1")) | (F.col("e1") == F.col("e2")) | (F.col("e2") == F.col("e3")) | (
        F.col("e3") == F.col("e4")
    )
    # Equal edges leave a bin empty by construction: the job fails rather
    # than reporting bins that do not partition the values.
    check = F.when(dup, F.raise_error(F.concat(F.lit("duplicate quartile edges for "), F.col("feature"))))
    return wide.select("feature", *[F.coalesce(check, F.col(f"e{i}")).alias(f"e{i}") for i in range(5)])


def quartile_bin(x: Column) -> Column:
    """Bin 1..4 of ``x`` under edges ``e0..e4``: (e0,e1] with e0 included,
    (e1,e2], (e2,e3], (e3,e4]; tied values share a bin."""
    return (
        F.lit(1)
        + (x > F.col("e1")).cast("int")
        + (x > F.col("e2")).cast("int")
        + (x > F.col("e3")).cast("int")
    )


def quartile_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per (feature, bin 1..4): the bin's bounds and its number of rows."""
    edges = quartile_edges(df, features)
    long = _long_features(df, features).where(F.col("_x").isNotNull())
    binned = long.join(F.broadcast(edges), "feature").select("feature", quartile_bin(F.col("_x")).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    every = edges.select("feature", F.explode(F.array(
        *[F.struct(F.lit(i + 1).alias("bin"), F.col(f"e{i}").alias("bin_lo"), F.col(f"e{i + 1}").alias("bin_hi"))
          for i in range(4)]
    )).alias("_b")).select("feature", "_b.*")
    out = every.join(counts, ["feature", "bin"], "left")
    return out.select("feature", F.col("bin").cast("int"), "bin_lo", "bin_hi",
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def box_stats(df: DataFrame, groups: Sequence[str], col: str, whis: float = 1.5,
              approx_accuracy: int | None = None) -> DataFrame:
    """Box-plot statistics of ``col`` per group: ``n``, quartiles, whiskers (the
    extreme values within ``whis`` IQRs of the box, never inside it) and the
    number of values outside the whiskers. Groups without values are absent."""
    from panelkit.operators.quantiles import approx_quantiles

    groups = list(groups)
    vals = df.select(*groups, _finite(F.col(col)).alias("_y")).where(F.col("_y").isNotNull())
    probs = [0.25, 0.5, 0.75]
    if approx_accuracy is None:
        q = exact_quantiles(vals, groups, "_y", probs)
    else:
        q = approx_quantiles(vals, groups, "_y", probs, approx_accuracy)
    wide = q.groupBy(*groups).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(name)
          for p, name in zip(probs, ["q1", "median", "q3"])],
    )
    iqr = F.col("q3") - F.col("q1")
    wide = wide.withColumns({"_lo_fence": F.col("q1") - whis * iqr, "_hi_fence": F.col("q3") + whis * iqr})
    # One row per group. Its size depends on the caller's groups, so AQE
    # chooses from the measured size: a broadcast when small, else a shuffle.
    joined = vals.join(wide, groups, "inner")
    y = F.col("_y")
    tails = joined.groupBy(*groups).agg(
        F.min(F.when(y >= F.col("_lo_fence"), y)).alias("_wlo"),
        F.max(F.when(y <= F.col("_hi_fence"), y)).alias("_whi"),
        F.count_if((y < F.col("_lo_fence")) | (y > F.col("_hi_fence"))).alias("n_outliers"),
    )
    out = wide.join(tails, groups, "inner")
    return out.select(
        *groups, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def response_by_quartile(df: DataFrame, features: Sequence[str], response: str,
                         approx_accuracy: int | None = None) -> DataFrame:
    """Box-plot statistics of ``response`` within each quartile bin of each
    feature. All four bins of every feature appear; a bin without response
    values has ``n = 0`` and null statistics."""
    # Both the bins and the result use the edges: stored, they are searched once.
    edges = materialize(quartile_edges(df, features, approx_accuracy))
    long = _long_features(df, features, [response]).where(F.col("_x").isNotNull())
    binned = long.join(F.broadcast(edges), "feature").select(
        "feature", quartile_bin(F.col("_x")).alias("bin"), response
    )
    stats = box_stats(binned, ["feature", "bin"], response, approx_accuracy=approx_accuracy)
    every = edges.select("feature", F.explode(F.array(
        *[F.struct(F.lit(i + 1).alias("bin"), F.col(f"e{i}").alias("bin_lo"), F.col(f"e{i + 1}").alias("bin_hi"))
          for i in range(4)]
    )).alias("_b")).select("feature", "_b.*")
    out = every.join(stats, ["feature", "bin"], "left")
    return out.select(
        "feature", F.col("bin").cast("int"), "bin_lo", "bin_hi",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "q1", "median", "q3", "whisker_lo", "whisker_hi",
        F.when(F.col("n").isNull(), F.lit(0)).otherwise(F.col("n_outliers")).cast("long").alias("n_outliers"),
    )


# --- associations and correlation ---------------------------------------------

def associations(df: DataFrame, facet: str, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Per (x, y, facet): rows where both are non-null, the least-squares slope
    of y on x (null when x is constant or n < 2) and the Pearson correlation
    (null when either is constant or n < 2). One aggregate for all pairs."""
    aggs = []
    for i, (x, y) in enumerate(pairs):
        xc, yc = _finite(F.col(x)), _finite(F.col(y))
        aggs += [
            F.regr_count(yc, xc).alias(f"_n{i}"),
            F.regr_sxx(yc, xc).alias(f"_sxx{i}"),
            F.regr_syy(yc, xc).alias(f"_syy{i}"),
            F.regr_sxy(yc, xc).alias(f"_sxy{i}"),
        ]
    wide = df.groupBy(facet).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(x).alias("x"), F.lit(y).alias("y"),
            F.col(f"_n{i}").alias("n"),
            F.when((F.col(f"_n{i}") >= 2) & (F.col(f"_sxx{i}") > 0),
                   F.col(f"_sxy{i}") / F.col(f"_sxx{i}")).alias("slope"),
            F.when((F.col(f"_n{i}") >= 2) & (F.col(f"_sxx{i}") > 0) & (F.col(f"_syy{i}") > 0),
                   F.col(f"_sxy{i}") / F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}"))).alias("corr"),
        )
        for i, (x, y) in enumerate(pairs)
    ])
    return wide.select(facet, F.explode(rows).alias("_r")).select(
        "_r.x", "_r.y", facet, F.col("_r.n").cast("long").alias("n"), "_r.slope", "_r.corr"
    )


def _pair_moments(k: int):
    """Per Arrow batch, the pairwise-complete moments of k centred columns as
    k*k rows: count, sums, sums of squares and products, and extremes (to tell
    a constant column exactly). Work per row is O(k^2), done by NumPy."""

    def run(batches):
        n_ = np.zeros((k, k), dtype=np.int64)
        sx = np.zeros((k, k)); sy = np.zeros((k, k))
        sxx = np.zeros((k, k)); syy = np.zeros((k, k)); sxy = np.zeros((k, k))
        mnx = np.full((k, k), np.inf); mxx = np.full((k, k), -np.inf)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            a = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(a)
            mf = m.astype(np.float64)
            z = np.where(m, a, 0.0)
            n_ += (mf.T @ mf).astype(np.int64)
            sx += z.T @ mf
            sy += mf.T @ z
            sxx += (z * z).T @ mf
            syy += mf.T @ (z * z)
            sxy += z.T @ z
            for j in range(k):
                both = m & m[:, [j]]
                if both.any():
                    mnx[:, j] = np.minimum(mnx[:, j], np.where(both, a, np.inf).min(axis=0))
                    mxx[:, j] = np.maximum(mxx[:, j], np.where(both, a, -np.inf).max(axis=0))
        if not seen:
            return
        i, j = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": i.ravel().astype(np.int32), "j": j.ravel().astype(np.int32),
            "n": n_.ravel(), "sx": sx.ravel(), "sy": sy.ravel(), "sxx": sxx.ravel(),
            "syy": syy.ravel(), "sxy": sxy.ravel(),
            "minx": np.where(np.isfinite(mnx), mnx, np.nan).ravel(),
            "maxx": np.where(np.isfinite(mxx), mxx, np.nan).ravel(),
            # The y extremes of pair (i, j) are the x extremes of pair (j, i).
            "miny": np.where(np.isfinite(mnx.T), mnx.T, np.nan).ravel(),
            "maxy": np.where(np.isfinite(mxx.T), mxx.T, np.nan).ravel(),
        })

    return run


_MOMENTS = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("n", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ["sx", "sy", "sxx", "syy", "sxy", "minx", "maxx", "miny", "maxy"]],
])


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal
    included), each pair over the rows where both are non-null (NaN counts as
    null). ``corr`` is null when n < 2 or either column is constant there, as far as doubles can tell.

    Columns are centred on their means (one scalar subquery), each task folds
    its rows into k*k moment sums with NumPy, and Spark merges the k*k-row
    partials with an ordinary aggregate: the shuffle is k*k rows per task,
    whatever the row count."""
    k = len(cols)
    named = df.select(*[_finite(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    means = named.select(F.struct(*[F.avg(f"_c{i}").alias(f"_c{i}") for i in range(k)])).scalar()
    centred = named.withColumn("_m", means).select(
        *[(F.col(f"_c{i}") - F.col(f"_m._c{i}")).alias(f"_c{i}") for i in range(k)]
    )
    parts = centred.mapInPandas(_pair_moments(k), _MOMENTS)
    m = parts.groupBy("i", "j").agg(
        F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in ["sx", "sy", "sxx", "syy", "sxy"]],
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"),
    )
    n = F.col("n").cast("double")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (F.col("n") >= 2) & (F.col("minx") < F.col("maxx")) & (F.col("miny") < F.col("maxy"))
    # A variance this small beside its own terms is what rounding left of them.
    same = F.col("i") == F.col("j")
    ok = ok & (same | ((vx > 1e-12 * F.col("sxx")) & (vy > 1e-12 * F.col("syy"))))
    raw = F.when(same, F.lit(1.0)).otherwise(F.try_divide(cxy, F.sqrt(vx * vy)))
    names = F.array(*[F.lit(c) for c in cols])
    return m.select(
        F.get(names, F.col("i")).alias("col_a"),
        F.get(names, F.col("j")).alias("col_b"),
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw))).alias("corr"),
        F.col("i").alias("index_a"), F.col("j").alias("index_b"),
    )


def corr_lower_triangle(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each pair of ``cols`` once, without the diagonal: the rows of
    :func:`corr_matrix` whose first column comes later in ``cols``."""
    m = corr_matrix(df, cols)
    return m.where(F.col("index_a") > F.col("index_b")).drop("index_a", "index_b")


def facet_histogram(df: DataFrame, facet: str, col: str, bins: int = 10) -> DataFrame:
    """One equal-width histogram of ``col`` per ``facet`` value, each over that
    facet's own range."""
    return histogram(df, col, bins, groups=[facet])


def facet_scatter(df: DataFrame, facet: str, x: str, y: str, bins: int = 20,
                  xlim: tuple[float, float] | None = None) -> DataFrame:
    """A faceted scatter plot's data as counts on a shared grid; ``xlim`` is a
    fixed x viewport that also filters the rows."""
    return scatter_grid(df, facet, x, y, bins, x_range=xlim)


def facet_association(df: DataFrame, facet: str, x: str, y: str) -> DataFrame:
    """Slope and correlation of ``y`` on ``x`` per ``facet`` value."""
    return associations(df, facet, [(x, y)])


def quantile_bins(df: DataFrame, col: str, q: int = 4, bin_col: str | None = None) -> DataFrame:
    """Label each row with its q-quantile bin 1..q of ``col``, as ``qcut``
    does: bins are (e[i-1], e[i]] with the minimum in bin 1, tied values share
    a bin, nulls get no bin, and equal edges fail the job. The edges are exact
    quantiles (one row of q + 1 values, attached as a scalar subquery)."""
    bin_col = bin_col or f"{col}_bin"
    probs = [i / q for i in range(q + 1)]
    vals = df.select(_finite(F.col(col)).alias("_x"))
    edges = exact_quantiles(vals, [], "_x", probs).agg(
        F.array_sort(F.collect_list(F.struct("p", "quantile"))).alias("_e")
    ).select(F.transform("_e", lambda e: e["quantile"]).alias("_e"))
    e = F.col("_edges")
    inner = F.slice(e, 2, q - 1)
    dup = F.exists(F.sequence(F.lit(1), F.lit(q)), lambda i: F.get(e, i) == F.get(e, i - 1))
    x = _finite(F.col(col))
    label = F.when(x.isNotNull(), F.lit(1) + F.size(F.filter(inner, lambda v: x > v)))
    out = df.withColumn("_edges", edges.scalar())
    checked = F.when(dup & x.isNotNull(), F.raise_error(F.lit(f"duplicate quantile edges for {col}")))
    return out.withColumn(bin_col, F.coalesce(checked.cast("int"), label)).drop("_edges")


def response_by_quantile(df: DataFrame, features: Sequence[str], response: str,
                         approx_accuracy: int | None = None) -> DataFrame:
    """Box-plot statistics of ``response`` within each quartile bin of each
    feature (see :func:`response_by_quartile`)."""
    return response_by_quartile(df, features, response, approx_accuracy)
