"""Ordinary least squares over a whole table.

The normal equations of centred data are summed by one JVM aggregate (partial
per task, one row merged), then the small (p+1)x(p+1) system is solved by
NumPy inside a task: the data never leaves the executors and nothing is
collected. Centring on the means (a scalar subquery) keeps the sums well
conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTERCEPT = "intercept"

COEFFICIENTS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("n_train", T.LongType()),
])


def _solve(predictors: list[str]):
    p = len(predictors)

    def run(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                n = int(row["n"])
                xx = np.array([[row[f"xx_{min(a, b)}_{max(a, b)}"] for b in range(p)] for a in range(p)])
                xy = np.array([row[f"xy_{a}"] for a in range(p)])
                mx = np.array([row[f"m_{a}"] for a in range(p)])
                if n <= p or np.linalg.matrix_rank(xx) < p:
                    raise ValueError("least-squares minimiser is not unique: predictors are collinear or too few rows")
                beta = np.linalg.solve(xx, xy)
                b0 = row["m_y"] - float(mx @ beta)
                yield pd.DataFrame({
                    "term": [INTERCEPT, *predictors],
                    "coefficient": [b0, *beta.tolist()],
                    "n_train": [n] * (p + 1),
                })

    return run


def least_squares(df: DataFrame, response: str, predictors: Sequence[str]) -> DataFrame:
    """Coefficients minimising the squared error of ``response`` on
    ``predictors`` plus an intercept, over rows where all are non-null (repeats
    counted). One row per term, intercept first, with the rows used. A
    non-unique minimiser fails the job."""
    predictors = list(predictors)
    cols = [response, *predictors]
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).where(
        F.greatest(*[F.isnan(c) | F.col(c).isNull() for c in cols]) == F.lit(False)
    )
    # The means are one scalar subquery, attached once as a struct column.
    rows = rows.withColumn("_m", rows.select(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar())
    centred = rows.select("_m", *[(F.col(c) - F.col(f"_m.{c}")).alias(c) for c in cols])
    aggs: list[Column] = [F.count(F.lit(1)).alias("n")]
    for a in range(len(predictors)):
        for b in range(a, len(predictors)):
            aggs.append(F.sum(F.col(predictors[a]) * F.col(predictors[b])).alias(f"xx_{a}_{b}"))
        aggs.append(F.sum(F.col(predictors[a]) * F.col(response)).alias(f"xy_{a}"))
    aggs.append(F.first("_m").alias("_m"))
    sums = centred.agg(*aggs).select(
        "*",
        F.col(f"_m.{response}").alias("m_y"),
        *[F.col(f"_m.{c}").alias(f"m_{i}") for i, c in enumerate(predictors)],
    ).drop("_m")
    return sums.coalesce(1).mapInPandas(_solve(predictors), COEFFICIENTS)


def predict(df: DataFrame, coefficients: DataFrame, predictors: Sequence[str], alias: str = "predicted") -> DataFrame:
    """``intercept + sum(coefficient * predictor)`` per row. The coefficients
    reach the rows as one array-valued scalar subquery, not a join."""
    predictors = list(predictors)
    order = F.array(*[F.lit(t) for t in [INTERCEPT, *predictors]])
    coef = coefficients.select(
        F.transform(order, lambda t: F.element_at(
            F.map_from_entries(F.collect_list(F.struct("term", "coefficient"))), t
        )).alias("c")
    ).scalar()
    c0 = F.col("_coef")
    pred = c0[0]
    for i, c in enumerate(predictors):
        pred = pred + c0[i + 1] * F.col(c)
    return df.withColumn("_coef", coef).withColumn(alias, pred).drop("_coef")
