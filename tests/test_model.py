"""The salary regression and its held-out error against a direct NumPy fit of
the same rows, and the team view against hand-built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from landed import data_dir, duck
from panelkit import jobs
from panelkit.plans import model
from panelkit.plans.dataset import SALARY_SHARE_DATASET_SQL, TRAINING_SPLIT_SQL
from panelkit.plans.teams import team_share_by_season

PREDICTORS = jobs.REGRESSION_PREDICTORS


def _complete(df, cols):
    return df.dropna(subset=cols)


def test_regression_and_holdout_error_match_numpy(spark):
    con = duck("sf0.01")
    cols = ["salary_prop", *PREDICTORS]
    train = _complete(con.execute(f"SELECT {', '.join(cols)} FROM ({TRAINING_SPLIT_SQL})").df(), cols)
    x = np.column_stack([np.ones(len(train)), train[PREDICTORS].to_numpy(float)])
    beta = np.linalg.lstsq(x, train["salary_prop"].to_numpy(float), rcond=None)[0]

    coef = {r.term: r for r in jobs.salary_share_regression(spark, data_dir("sf0.01")).collect()}
    assert list(coef) == ["intercept", *PREDICTORS]
    for term, want in zip(coef, beta):
        assert coef[term].coefficient == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert coef[term].n_train == len(train)

    hold = con.execute(f"SELECT * FROM ({SALARY_SHARE_DATASET_SQL}) WHERE year = 2020").df()
    hold = _complete(hold, PREDICTORS)
    pred = np.column_stack([np.ones(len(hold)), hold[PREDICTORS].to_numpy(float)]) @ beta
    resid = (hold["salary_prop"].to_numpy(float) - pred)
    resid = resid[~np.isnan(resid)]
    got = jobs.salary_share_holdout_rmse(spark, data_dir("sf0.01")).first()
    assert got.n == len(resid) > 0
    assert got.rmse == pytest.approx(float(np.sqrt(np.mean(resid ** 2))), rel=1e-6)
    assert got.mae == pytest.approx(float(np.mean(np.abs(resid))), rel=1e-6)


@pytest.fixture(scope="module")
def seasons():
    """The dataset as pandas: training seasons and the held-out one."""
    rows = duck("sf0.01").execute(SALARY_SHARE_DATASET_SQL).df()
    return rows[rows.year != 2020], rows[rows.year == 2020]


def _fitted(rows, columns, response):
    x = np.column_stack([np.ones(len(rows)), rows[columns].to_numpy(float)])
    beta = np.linalg.lstsq(x, rows[response].to_numpy(float), rcond=None)[0]
    return lambda new: np.column_stack([np.ones(len(new)), new[columns].to_numpy(float)]) @ beta


def test_dropping_a_predictor_equals_refitting_without_it(spark, seasons):
    rows = _complete(seasons[0], ["salary_prop", *PREDICTORS])
    found = {r.dropped: r for r in jobs.predictor_drop_effect(spark, data_dir("sf0.01")).collect()}
    assert set(found) == {"none", *PREDICTORS}
    for dropped, r in found.items():
        kept = [c for c in PREDICTORS if c != dropped]
        error = sum(((s.salary_prop - _fitted(rows[rows.year != y], kept, "salary_prop")(s)) ** 2).sum() for y, s in rows.groupby("year"))
        assert r.n == len(rows) and r.rmse == pytest.approx((error / len(rows)) ** 0.5, rel=1e-9)


def test_a_constant_predictor_has_no_unique_fit(spark):
    rows = [(y, i / 7, 0.1, float(i * i)) for y in (2011, 2012) for i in range(20)]
    with pytest.raises(ValueError, match="not unique"):
        model.predictor_drop_effect(spark.createDataFrame(rows, "year int, a double, b double, y double"), "y", ["a", "b"])


def test_all_statistics_predict_better_than_the_mean(spark, seasons):
    found = jobs.salary_share_from_all_statistics(spark, data_dir("sf0.01")).toPandas()
    assert len(found) == len(seasons[1]) and np.isfinite(found.predicted).all()
    paid = found.dropna(subset="salary_prop")
    mean = seasons[0].salary_prop.mean()
    assert ((paid.salary_prop - paid.predicted) ** 2).mean() < 0.5 * ((paid.salary_prop - mean) ** 2).mean()


def test_missing_and_repeated_statistics_still_give_predictions(spark):
    """``b`` repeats ``a``, ``c`` is always null, and some held-out rows lack values."""
    schema = "name string, year int, team string, a double, b double, c double, salary long, cap long, salary_prop double"
    train = [("x", 2011 + i % 3, "t", float(i), float(i), None, 1, 1, 2.0 * i if i % 9 else None) for i in range(60)]
    held = [("p", 2020, "t", 10.0, 10.0, None, 1, 1, None), ("q", 2020, "t", None, float("nan"), 5.0, 9, 9, 0.1)]
    found = {r.name: r.predicted for r in model.share_from_all_statistics(
        spark.createDataFrame(train, schema), spark.createDataFrame(held, schema), "salary_prop").collect()}
    assert found["p"] == pytest.approx(20, rel=0.05)
    assert found["q"] == pytest.approx(np.mean([2 * i for i in range(60) if i % 9]))


def test_forecasts_learn_from_consecutive_seasons(spark, seasons):
    values = ["salary_prop", *PREDICTORS]
    later = seasons[0][["name", "year", "salary_prop"]].rename(columns={"salary_prop": "later"})
    pairs = _complete(seasons[0].merge(later.assign(year=later.year - 1), on=["name", "year"]), [*values, "later"])
    last = _complete(seasons[0][seasons[0].year == 2019], values)
    found = jobs.next_season_share_forecast(spark, data_dir("sf0.01")).toPandas()
    assert np.allclose(np.sort(found.forecast), np.sort(_fitted(pairs, values, "later")(last)), rtol=1e-6)


def test_repeated_names_make_all_pairs(spark):
    """Two players of one name in both seasons are four pairs; their mean is learnt."""
    rows = [(n, y, "t", float(i), s) for i, (n, y, s) in enumerate([
        ("a", 2018, 1.0), ("a", 2018, 2.0), ("a", 2019, 3.0), ("a", 2019, 5.0), ("b", 2017, 4.0), ("b", 2018, 7.0), ("c", 2019, None)])]
    table = spark.createDataFrame(rows, "name string, year int, team string, p double, salary_prop double")
    pairs = [(1, 0, 3), (1, 0, 5), (2, 1, 3), (2, 1, 5), (4, 4, 7)]
    x = np.array([[1, s, p] for s, p, _ in pairs])
    beta = np.linalg.lstsq(x, np.array([later for *_, later in pairs]), rcond=None)[0]
    found = model.next_season_forecast(table, "salary_prop", ["p"], 2019).collect()
    assert sorted(r.forecast for r in found) == pytest.approx(sorted([beta @ [1, 3, 2], beta @ [1, 5, 3]]))


def test_team_share_by_season_on_small_rows(spark):
    schema = T.StructType([
        T.StructField("team", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("salary", T.LongType()), T.StructField("cap", T.LongType()),
        T.StructField("salary_prop", T.DoubleType()),
    ])
    rows = [
        ("AAA", 2015, 10, 100, 0.1), ("AAA", 2015, 30, 100, 0.3), ("AAA", 2015, 20, 100, 0.2),
        ("AAA", 2015, 40, 100, 0.4),
        # Same team, other season, without a cap: no share of it.
        ("AAA", 2016, 5, None, None),
        # Rows without a team stay together as one group.
        (None, 2015, 1, 100, 0.01), (None, 2015, 3, 100, 0.03),
    ]
    got = {(r.team, r.year): r for r in team_share_by_season(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {("AAA", 2015), ("AAA", 2016), (None, 2015)}
    a = got[("AAA", 2015)]
    assert (a.players, a.payroll) == (4, 100)
    assert a.payroll_share == pytest.approx(1.0)
    assert a.median_salary_prop == pytest.approx(0.25)
    b = got[("AAA", 2016)]
    assert (b.players, b.payroll, b.payroll_share, b.median_salary_prop) == (1, 5, None, None)
    c = got[(None, 2015)]
    assert (c.players, c.payroll) == (2, 4)
    assert c.median_salary_prop == pytest.approx(0.02)
