"""Models of what players are paid: which predictors help, what all statistics
say about the held-out season, and what the next season will bring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.moments import fit, known, left_out_rmse, moments
from panelkit.operators.regression import least_squares, predict
from panelkit.operators.shaping import select_numeric

#: Candidates for the penalty per row; the season left out decides.
PENALTIES = (1e-4, 1e-3, 1e-2, 3e-2, 1e-1, 3e-1, 1.0, 3.0)
#: Numbers that say what was paid, and the season itself, are no predictors.
NOT_PREDICTORS = ["year", "salary", "cap"]
NO_COLUMN = "none"
IDENTITY = ["name", "year", "team"]


def predictor_drop_effect(training: DataFrame, response: str, predictors: Sequence[str]) -> DataFrame:
    """How well the regression predicts seasons that it was not fitted on, with all
    ``predictors`` and without each of them: dropped, n and rmse.

    All models use the rows in which no value is missing, and one scan of them. A
    minimiser that is not unique fails the job."""
    columns = [*predictors, response]
    found = moments(training.where(F.forall(F.array(*[known(c) for c in columns]), lambda x: x.isNotNull())), columns, "year")
    if not found.groups:
        raise ValueError("no row has all predictors")
    n = round(found.total[0, 0])
    rows = [(c, n, left_out_rmse(found.without([c]))) for c in (NO_COLUMN, *predictors)]
    return training.sparkSession.createDataFrame(rows, "dropped string, n long, rmse double")


def share_from_all_statistics(training: DataFrame, holdout: DataFrame, response: str) -> DataFrame:
    """Predictions of ``response`` for the ``holdout`` rows from every statistic.

    Many statistics say nearly the same, and some are missing. Coefficients are
    therefore drawn towards 0 (ridge regression), by the penalty that predicts
    left-out training seasons best, and a missing value counts as the mean. Only a
    training table without any response is an error."""
    paid = training.where(known(response).isNotNull())
    predictors = select_numeric(training, exclude=[*NOT_PREDICTORS, response])
    found = moments(paid, [*predictors, response], "year")
    if not found.groups:
        raise ValueError(f"no training row has a {response}")
    penalty = min(PENALTIES, key=lambda p: left_out_rmse(found, p)) if len(found.groups) > 1 else PENALTIES[-1]
    intercept, *weights = fit(found.total, penalty).tolist()
    value = F.lit(intercept)
    for c, w in zip(predictors, weights):
        value = value + found.scales[c].of(c) * w
    scale = found.scales[response]
    return holdout.select(*IDENTITY, response, (value * scale.deviation + scale.mean).alias("predicted"))


def next_season_forecast(training: DataFrame, response: str, predictors: Sequence[str], season: int) -> DataFrame:
    """Forecasts of next season's ``response`` for the rows of ``season``.

    The model learns from all pairs of consecutive seasons under one name: this
    season's response and ``predictors`` against the later response. A name that
    stands twice in a season makes a pair with each. Rows with a missing value are
    neither learnt from nor forecast."""
    values = [response, *predictors]
    later = training.select(F.col("name"), (F.col("year") - 1).alias("year"), F.col(response).alias("later"))
    pairs = training.select("name", "year", *values).join(later, ["name", "year"])
    complete = F.forall(F.array(*[known(c) for c in values]), lambda x: x.isNotNull())
    rows = training.where((F.col("year") == season) & complete)
    return predict(rows, least_squares(pairs, "later", values), values, "forecast").select(*IDENTITY, response, "forecast")
