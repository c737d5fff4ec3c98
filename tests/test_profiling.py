"""Profiles against NumPy and pandas on invented columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators import profiling as prof
from panelkit.operators.quantiles import approx_quantiles, exact_quantiles, ranked_values
from panelkit.operators.regression import least_squares, predict


def frame(spark, cols: dict):
    names = list(cols)
    rows = list(zip(*[cols[n] for n in names]))
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    g = rng.choice(["a", "b", "c"], 3000).tolist() + ["hot"] * 4000 + ["single"]
    x = np.round(rng.normal(0, 4, 3000), 1).tolist() + [2.0] * 3990 + [1.0] * 10 + [9.0]
    x[5] = None
    df = spark.createDataFrame(list(zip(g, x)), "g string, x double").repartition(6)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, ["g"], "x", probs).collect()
    pdf = pd.DataFrame({"g": g, "x": x})
    assert len(got) == 5 * len(probs)
    for r in got:
        vals = pdf[pdf.g == r.g].x.dropna().to_numpy()
        assert r.n == len(vals)
        assert r["quantile"] == np.quantile(vals, r.p)


def test_hot_group_is_spread_over_tasks(spark):
    """A group holding almost every row, with many distinct values, is split
    across range partitions and its quantiles stay exact."""
    rng = np.random.default_rng(11)
    x = np.round(rng.normal(0, 1, 20050), 4).tolist()
    g = ["hot"] * 20000 + ["cold"] * 50
    df = spark.createDataFrame(list(zip(g, x)), "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _, slices = ranked_values(df, ["g"], "x")
        hot_parts = slices.where(F.col("g") == "hot").count()
        got = exact_quantiles(df, ["g"], "x", probs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert hot_parts > 1
    pdf = pd.DataFrame({"g": g, "x": x})
    for r in got:
        assert r["quantile"] == np.quantile(pdf[pdf.g == r.g].x.to_numpy(), r.p)


def test_median_even_count_and_empty_group(spark):
    df = spark.createDataFrame([("y", 1.0), ("y", 2.0), ("y", 3.0), ("y", 10.0), ("z", None)], "g string, x double")
    got = {r.g: r["quantile"] for r in exact_quantiles(df, ["g"], "x", [0.5]).collect()}
    assert got == {"y": 2.5}


def test_approx_quantiles_rank_error(spark):
    vals = [float(i) for i in range(10001)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    (r,) = approx_quantiles(df, [], "x", [0.5], accuracy=1000).collect()
    assert abs(r["quantile"] - 5000) <= 0.01 * len(vals)


def test_histogram_matches_numpy(spark):
    x = [0.0, 1.0, 2.0, 3.0, 4.0, None, 0.3, 0.1 + 0.2, 2.9999999999999996]
    df = frame(spark, {"x": x})
    got = prof.histogram(df, "x", 7).orderBy("bin").collect()
    counts, edges = np.histogram([v for v in x if v is not None], bins=7)
    assert [r["count"] for r in got] == counts.tolist()
    assert [r.bin_lo for r in got] == edges[:-1].tolist() and got[-1].bin_hi == edges[-1]


def test_histogram_constant_and_groups(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0), (2, 0.0), (2, 1.0), (2, 2.0), (2, 3.0), (2, 4.0)],
                               "g int, x double")
    got = {(r.g, r.bin): (r["count"], r.bin_lo, r.bin_hi) for r in prof.histogram(df, "x", 2, ["g"]).collect()}
    assert got[(1, 0)] == (0, 2.5, 3.0) and got[(1, 1)] == (2, 3.0, 3.5)
    assert got[(2, 0)][0] == 2 and got[(2, 1)][0] == 3


def test_quartile_bins_like_qcut(spark):
    x = [1, 2, 2, 2, 3, 4, 5, 6, 7]
    df = frame(spark, {"f": [float(v) for v in x]})
    got = prof.quartile_counts(df, ["f"]).orderBy("bin").collect()
    cats = pd.qcut(pd.Series(x), 4)
    assert [r.n for r in got] == cats.value_counts(sort=False).tolist() == [4, 1, 2, 2]
    assert [r.bin_lo for r in got] == [1.0, 2.0, 3.0, 5.0] and got[-1].bin_hi == 7.0


def test_duplicate_edges_fail(spark):
    df = frame(spark, {"f": [1.0, 1.0, 1.0, 1.0, 2.0]})
    with pytest.raises(Exception, match="duplicate quartile edges"):
        prof.quartile_counts(df, ["f"]).collect()


def test_box_stats(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, y double")
    (r,) = prof.box_stats(df, ["g"], "y").collect()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.n_outliers) == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_response_by_quartile_keeps_empty_bins(spark):
    df = frame(spark, {"f": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0], "y": [None, None, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0]})
    got = {r.bin: r for r in prof.response_by_quartile(df, ["f"], "y").collect()}
    assert got[1].n == 0 and got[1].median is None and got[1].n_outliers == 0
    assert got[4].n == 2 and got[4].median == 5.5


def test_corr_matrix_pairwise(spark):
    a = [1.0, 2.0, 3.0, None, 9.0]
    b = [1.0, 3.0, 2.0, 9.0, None]
    c = [5.0, 5.0, 5.0, 5.0, 5.0]
    df = frame(spark, {"a": a, "b": b, "c": c})
    got = {(r.col_a, r.col_b): r for r in prof.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")].n == 3 and got[("a", "b")].corr == pytest.approx(0.5)
    assert got[("b", "a")].corr == pytest.approx(0.5)
    assert got[("a", "a")].corr == 1.0 and got[("a", "a")].n == 4
    assert got[("a", "c")].corr is None and got[("c", "c")].corr is None


def test_corr_matches_pandas(spark):
    rng = np.random.default_rng(7)
    data = {k: rng.normal(size=400) * s + m for k, s, m in [("x", 1, 2015), ("y", 5e6, 1e7), ("z", 0.1, 0)]}
    data["z"][::7] = np.nan
    pdf = pd.DataFrame(data)
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None).values.tolist(), "x double, y double, z double")
    got = {(r.col_a, r.col_b): r.corr for r in prof.corr_matrix(df, ["x", "y", "z"]).collect()}
    exp = pdf.corr()
    for (a, b), v in got.items():
        assert v == pytest.approx(exp.loc[a, b], abs=1e-12)


def test_associations(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 4.0), (1, 3.0, 7.0), (2, 1.0, 1.0), (2, 1.0, 2.0)],
                               "year int, x double, y double")
    got = {r.year: r for r in prof.associations(df, "year", [("x", "y")]).collect()}
    assert got[1].slope == pytest.approx(2.5) and got[1].n == 3
    assert got[2].slope is None and got[2].corr is None


def test_scatter_grid_counts(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (1, 30.0, 1.0), (2, 15.0, 0.5), (2, 31.0, 0.2), (2, None, 0.1)],
                               "year int, x double, y double")
    got = prof.scatter_grid(df, "year", "x", "y", 20, x_range=(0.0, 30.0)).collect()
    assert sum(r["count"] for r in got) == 3
    cells = {(r.year, r.x_bin, r.y_bin) for r in got}
    assert cells == {(1, 0, 0), (1, 19, 19), (2, 10, 10)}


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x1, x2 = rng.normal(size=300), rng.normal(size=300)
    y = 0.3 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.1, size=300)
    df = frame(spark, {"y": y.tolist(), "x1": x1.tolist(), "x2": x2.tolist()})
    coef = least_squares(df, "y", ["x1", "x2"])
    got = {r.term: r.coefficient for r in coef.collect()}
    exp, *_ = np.linalg.lstsq(np.column_stack([np.ones(300), x1, x2]), y, rcond=None)
    assert [got["intercept"], got["x1"], got["x2"]] == pytest.approx(exp.tolist(), abs=1e-9)
    pred = predict(df, coef, ["x1", "x2"]).select("predicted").collect()
    assert pred[0].predicted == pytest.approx(exp[0] + exp[1] * x1[0] + exp[2] * x2[0])


def test_collinear_regression_fails(spark):
    df = frame(spark, {"y": [1.0, 2.0, 3.0, 4.0], "a": [1.0, 2.0, 3.0, 4.0], "b": [2.0, 4.0, 6.0, 8.0]})
    with pytest.raises(Exception, match="not unique"):
        least_squares(df, "y", ["a", "b"]).collect()
