"""Table operators on small hand-built rows, checked against pandas or by hand."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelkit.operators.collapse import group_total, weighted_mean
from panelkit.operators.combine import join_on_name_age, join_on_normalized_key
from panelkit.operators.positions import row_ordinal
from panelkit.operators.profiling import (
    corr_lower_triangle,
    facet_association,
    facet_histogram,
    facet_scatter,
    quantile_bins,
)
from panelkit.operators.quantiles import group_median
from panelkit.operators.shaping import cast_columns
from panelkit.sources.markup import extract_html_table, extract_page_count
from panelkit.sources.tables import from_records


def test_from_records_accepts_rows_and_columns(spark):
    a = from_records(spark, [(2019, 101869000), (2020, 109140000)], "year int, cap bigint")
    b = from_records(spark, {"year": [2019, 2020], "cap": [101869000, 109140000]}, "year int, cap bigint")
    assert sorted(a.collect()) == sorted(b.collect())
    with pytest.raises(ValueError):
        from_records(spark, {"year": [2019], "cap": []}, "year int, cap bigint")


def test_join_on_normalized_key_matches_spellings(spark):
    stats = spark.createDataFrame([("Luka Dončić", 2020, 1.0), ("D'Angelo Russell", 2020, 2.0),
                                   ("Nobody Here", 2020, 3.0)], "name string, year int, v double")
    pay = spark.createDataFrame([("Luka Doncic", 2020, 10), ("DAngelo Russell", 2020, 20),
                                 ("DAngelo Russell", 2020, 21)], "name string, year int, salary int")
    got = sorted((r.name, r.salary) for r in join_on_normalized_key(stats, pay).collect())
    # A key listed twice multiplies rows; an unmatched name drops out.
    assert got == [("D'Angelo Russell", 20), ("D'Angelo Russell", 21), ("Luka Dončić", 10)]


def test_join_on_name_age(spark):
    a = spark.createDataFrame([("x", 2019, 25.0, 1.0), ("x", 2019, 26.0, 2.0)], "name string, year int, age double, v double")
    b = spark.createDataFrame([("x", 2019, 25, 9.0)], "name string, year int, age bigint, v double")
    (r,) = join_on_name_age(a, b).collect()
    assert (r.age, r.v_x, r.v_y) == (25.0, 1.0, 9.0)


def test_weighted_mean_and_group_total(spark):
    df = spark.createDataFrame([("a", 10.0, 1.0), ("a", 30.0, 3.0), ("b", 0.0, None)], "k string, w double, x double")
    got = {r.k: r.x for r in weighted_mean(df, ["k"], "w", ["x"]).collect()}
    assert got == {"a": pytest.approx(2.5), "b": 0.0}
    tot = {(r.k, r.w): r.w_total for r in group_total(df, ["k"], "w").collect()}
    assert tot == {("a", 10.0): 40.0, ("a", 30.0): 40.0, ("b", 0.0): 0.0}


def test_row_ordinal_matches_pandas(spark):
    rng = np.random.default_rng(5)
    g = rng.choice(["hot", "a", None], 500, p=[0.8, 0.15, 0.05]).tolist()
    v = rng.permutation(500).tolist()
    df = spark.createDataFrame(list(zip(g, v)), "g string, v long").repartition(5)
    got = {(r.g, r.v): r.ordinal for r in row_ordinal(df, ["g"], ["v"]).collect()}
    pdf = pd.DataFrame({"g": g, "v": v}).fillna({"g": "<null>"})
    pdf["o"] = pdf.groupby("g")["v"].rank(method="first").astype(int) - 1
    want = {(None if r.g == "<null>" else r.g, r.v): r.o for r in pdf.itertuples()}
    assert got == want
    whole = [r.ordinal for r in row_ordinal(df, [], ["v"]).orderBy("v").collect()]
    assert whole == list(range(500))


def test_quantile_bins_like_qcut(spark):
    x = [1.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None]
    df = spark.createDataFrame([(v,) for v in x], "x double")
    got = [r.x_bin for r in quantile_bins(df, "x", 4).orderBy(F.col("x").asc_nulls_last()).collect()]
    want = pd.qcut(pd.Series(x), 4, labels=False) + 1
    assert got == [None if pd.isna(w) else int(w) for w in want]
    tied = spark.createDataFrame([(1.0,)] * 5 + [(2.0,)], "x double")
    with pytest.raises(Exception, match="duplicate quantile edges"):
        quantile_bins(tied, "x", 4).collect()


def test_group_median(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 3.0), ("c", None)], "k string, x double")
    assert {r.k: r.median for r in group_median(df, ["k"], "x").collect()} == {"a": 2.5, "b": 3.0}


def test_facet_wrappers_agree_with_pandas(spark):
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame({"f": rng.choice([1, 2], 300), "x": rng.normal(0, 1, 300), "y": rng.normal(0, 1, 300)})
    df = spark.createDataFrame(pdf)
    h = facet_histogram(df, "f", "x", 10)
    assert h.groupBy("f").agg(F.sum("count").alias("n")).orderBy("f").collect() == [
        (1, int((pdf.f == 1).sum())), (2, int((pdf.f == 2).sum()))]
    s = facet_scatter(df, "f", "x", "y", 5, xlim=(0.0, 1.0))
    assert s.agg(F.sum("count")).first()[0] == int(pdf.x.between(0.0, 1.0).sum())
    a = {r.f: r for r in facet_association(df, "f", "x", "y").collect()}
    for f, part in pdf.groupby("f"):
        assert a[f].corr == pytest.approx(part.x.corr(part.y))
        assert a[f].slope == pytest.approx(np.polyfit(part.x, part.y, 1)[0])
    tri = corr_lower_triangle(df, ["x", "y", "f"])
    assert sorted((r.col_a, r.col_b) for r in tri.collect()) == [("f", "x"), ("f", "y"), ("y", "x")]


def test_cast_columns_rejects_unknown(spark):
    df = spark.createDataFrame([("1", 2)], "a string, b int")
    assert cast_columns(df, {"a": "int"}).dtypes == [("a", "int"), ("b", "int")]
    with pytest.raises(ValueError):
        cast_columns(df, {"zz": "int"})


def test_extract_html_table_and_page_count(spark):
    # A made-up listing page.
    page = ("<div class='page-numbers'>Page 1 of 3</div><table><tr><th>RK</th><th>NAME</th></tr>"
            "<tr><td>1</td><td>A &amp; B</td></tr></table>")
    pages = spark.createDataFrame([(7, page)], "page_id long, html string")
    cells = {(r.row_idx, r.col_idx): (r.header, r.value) for r in extract_html_table(pages, "html", ["page_id"]).collect()}
    assert cells[(1, 1)] == ("NAME", "A & B") and cells[(1, 0)] == ("RK", "1")
    assert extract_page_count(pages).first().page_count == 3


def test_quantile_bins_agree_with_quartile_counts(spark):
    """Labelling rows by quartile and counting them gives the per-bin counts of
    the quartile profile over the training split."""
    from landed import data_dir
    from panelkit import jobs
    from panelkit.operators.profiling import quartile_counts

    train = jobs.training_split(spark, data_dir("sf0.01"))
    labelled = quantile_bins(train, "points", 4).where(F.col("points_bin").isNotNull())
    got = {r.points_bin: r["count"] for r in labelled.groupBy("points_bin").count().collect()}
    want = {r.bin: r.n for r in quartile_counts(train, ["points"]).collect()}
    assert got == want
